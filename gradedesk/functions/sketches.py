"""Mergeable approximate distinct counts.

Theta sketches retain the smallest hashes, so an estimate depends only on the set of values, not on
order or duplicates. They are exact up to 2**14 distinct values and have a 0.8% standard error above that.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

_LOG2_SIZE = 14
_PARTITIONS_PER_SHARD = 256


def distinct_sketch(hashes: Column | str) -> Column:
    """Aggregate 64-bit hashes into a theta sketch. Hash strings first, because sketches skip empty strings."""
    return theta_sketch_agg(hashes, _LOG2_SIZE)


def merge_sketches(sketch: Column | str) -> Column:
    """Aggregate sketches into their union, ignoring nulls."""
    return theta_union_agg(sketch, _LOG2_SIZE)


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count from a sketch."""
    return theta_sketch_estimate(sketch)


def sketch_shard() -> Column:
    """Return a salt column for grouping, so no task has to merge a hot key's sketches from every input partition."""
    return floor(spark_partition_id() / _PARTITIONS_PER_SHARD).alias("shard")
