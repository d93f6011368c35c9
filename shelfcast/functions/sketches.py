"""Approximate aggregates based on sketches, which merge across tasks in bounded memory."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, hll_sketch_estimate, xxhash64

# Log2 of the number of HyperLogLog buckets; gives a standard error of 0.8%.
SKETCH_BITS = 14


def approx_distinct_rows(*columns: str) -> Column:
    """Return an aggregate that estimates the distinct combinations of ``columns``, treating null as a value."""
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = xxhash64(*columns, *(col(name).isNull() for name in columns))
    return hll_sketch_estimate(hll_sketch_agg(row_hash, SKETCH_BITS))
