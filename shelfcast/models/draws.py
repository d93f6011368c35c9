"""Random forest sampling with MLlib's own samplers, so a seed yields the same forest however it is trained.

The samplers are not part of Spark's public API. The tests compare the resulting forests with MLlib's.
"""

from __future__ import annotations

import json
import math
import threading
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession

ROWS_PER_DRAW = 1000
# Cached counts cover this multiple of the requested rows, because partition sizes vary slightly between folds.
ROW_HEADROOM_FACTOR = 1.02
# Marks the end of an array's class descriptor in Java serialization. The length and the elements follow.
ARRAY_MARKER = b"xp"


def bootstrap_counts(
    spark: SparkSession, partitions: int, rows: int, trees: int, seed: int
) -> RDD[tuple[int, np.ndarray]]:
    """Return each partition's index and the bootstrap counts of its first ``rows`` rows, indexed by tree and row."""
    jvm = spark._jvm
    num_batches = max(math.ceil(rows / ROWS_PER_DRAW), 1)
    counts_per_batch = ROWS_PER_DRAW * trees
    # A partition's counts come from one random stream in row order, so a batch of rows can be sampled as a single row.
    placeholder_rdd = spark.range(
        partitions * num_batches, numPartitions=partitions
    )._jdf.rdd()
    sampler = jvm.org.apache.spark.ml.tree.impl.BaggedPoint
    default_weight_func = getattr(sampler, "convertToBaggedRDD$default$5")()
    bagged_rdd = sampler.convertToBaggedRDD(
        placeholder_rdd, 1.0, counts_per_batch, True, default_weight_func, seed
    )
    encoder = jvm.org.apache.spark.sql.Encoders.javaSerialization(
        bagged_rdd.elementClassTag()
    )
    header = ARRAY_MARKER + counts_per_batch.to_bytes(4, "big")

    def deserialize_counts(
        partition_index: int, points: Iterator[Row]
    ) -> Iterator[tuple[int, np.ndarray]]:
        batches = (
            np.frombuffer(
                point, ">i4", counts_per_batch, point.index(header) + len(header)
            )
            for (point,) in points
        )
        yield partition_index, np.concatenate(
            [batch.astype(np.uint8).reshape(-1, trees).T.copy() for batch in batches],
            axis=1,
        )

    serialized_df = DataFrame(
        spark._jsparkSession.createDataset(bagged_rdd, encoder).toDF(), spark
    )
    return serialized_df.rdd.mapPartitionsWithIndex(deserialize_counts)


class BootstrapCache:
    """Caches ``bootstrap_counts`` on disk. They depend only on the seed and the layout, so folds can share them."""

    def __init__(self) -> None:
        self._kept, self._drawing = [], threading.Lock()

    def counts(
        self, spark: SparkSession, partitions: int, rows: int, trees: int, seed: int
    ) -> RDD:
        """Return cached ``bootstrap_counts`` for at least ``rows`` rows, computing them on a cache miss."""
        with self._drawing:
            for cache_key, row_capacity, counts in self._kept:
                if cache_key == (partitions, trees, seed) and row_capacity >= rows:
                    return counts
            row_capacity = (
                math.ceil(rows * ROW_HEADROOM_FACTOR / ROWS_PER_DRAW) * ROWS_PER_DRAW
            )
            counts = bootstrap_counts(
                spark, partitions, row_capacity, trees, seed
            ).persist(StorageLevel.DISK_ONLY)
            self._kept.append(((partitions, trees, seed), row_capacity, counts))
            counts.count()
            return counts

    def close(self) -> None:
        """Unpersist all cached counts."""
        while self._kept:
            self._kept.pop()[-1].unpersist()


def sample_feature_subsets(
    spark: SparkSession, num_features: int, size: int, seed: int
) -> Iterator[list[int]]:
    """Yield a random subset of ``size`` candidate split features for each successive node."""
    jvm = spark._jvm
    next_seed = jvm.java.util.Random(seed).nextLong
    iter_features = jvm.PythonUtils.toSeq(list(range(num_features))).iterator
    sample = jvm.org.apache.spark.util.random.SamplingUtils.reservoirSampleAndCount
    int_class_tag = jvm.scala.reflect.ClassTag.Int()
    array_to_string = jvm.java.util.Arrays.toString
    while True:
        yield json.loads(
            array_to_string(
                sample(iter_features(), size, next_seed(), int_class_tag)._1()
            )
        )


def get_mllib_tree_order(spark: SparkSession, trees: Iterable[int]) -> list[int]:
    """Return the tree indices in the order MLlib enqueues their next nodes, which is Scala map iteration order."""
    mutable_map = spark._jvm.scala.collection.mutable.HashMap()
    for tree in trees:
        mutable_map.update(tree, tree)
    immutable_map = getattr(spark._jvm.scala.collection.immutable.Map, "from")(
        mutable_map
    )
    return json.loads(immutable_map.keysIterator().mkString("[", ",", "]"))
