"""Null-safe joins, including a salted join for skewed keys."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

ROWS_PER_TASK = 2_000_000
MAX_HOT_KEYS = 10_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def salted_join(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    size: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left-join ``rows`` to ``per_key``, a table with one row per key, salting hot keys to mitigate skew.

    The ``size`` column of ``per_key`` holds each key's approximate row count. Its row is replicated into one salt
    bucket per ``rows_per_task`` rows. The salt is a hash of row content and partition ID, so it also spreads
    duplicate rows and is stable across task retries. Only the ``MAX_HOT_KEYS`` largest keys are broadcast and
    salted. The remaining keys are too small a fraction of the data to cause skew and use salt 0, so the result
    matches an unsalted join.
    """
    num_buckets = greatest(ceil(col(size) / rows_per_task), lit(1))
    hot_keys = per_key.select(*keys, num_buckets.alias("_ways")).filter(
        col("_ways") > 1
    )
    hot_keys = hot_keys.orderBy(desc("_ways")).limit(MAX_HOT_KEYS)
    hashable_cols = (
        name
        for name, dtype in rows.dtypes
        if not re.search(r"\b(map<|variant\b)", dtype)
    )
    salt = coalesce(
        pmod(xxhash64(spark_partition_id(), *hashable_cols), col("_ways")), lit(0)
    )
    salted = (
        null_safe_join(rows, broadcast(hot_keys), keys, "left")
        .withColumn("_salt", salt)
        .drop("_ways")
    )
    replicated = per_key.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    ).drop(size)
    return null_safe_join(salted, replicated, [*keys, "_salt"], "left").drop("_salt")
