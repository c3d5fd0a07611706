"""High-cardinality aggregations, with nearly as many groups as rows.

Spark partially aggregates each input split before the shuffle, then aggregates each shuffle partition. At high
cardinality the partial aggregation saves nothing, and the memory use of both stages grows with the table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from gradedesk.session import tasks_to_hold

_SAMPLES_PER_TASK = 100


def aggregate_partitioned(
    df: DataFrame, key: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute `aggregate(df)` in partitions of bounded size. Every grouping in `aggregate` must include `key`.

    The input is first repartitioned by key, with the partition count based on its row count. Hot keys, which could
    fill half a partition, are aggregated without repartitioning. They are detected by sampling, which affects only
    load balance, not the result. `df` is read more than once, so checkpoint it if it is expensive to compute.
    """
    row_count = df.count()
    num_partitions = tasks_to_hold(df, row_count)
    if num_partitions == 1:
        return aggregate(df)
    key_hash = xxhash64(*key)
    sample = df.select(*key).sample(
        min(1.0, _SAMPLES_PER_TASK * num_partitions / row_count), seed=0
    )
    hot_key_counts = (
        sample.groupBy(key_hash).count().filter(col("count") >= _SAMPLES_PER_TASK / 2)
    )
    hot_hashes = [value for value, _ in hot_key_counts.collect()]
    if not hot_hashes:
        return aggregate(df.repartition(num_partitions, *key))
    is_hot = key_hash.isin(hot_hashes)
    return aggregate(df.filter(~is_hot).repartition(num_partitions, *key)).unionByName(
        aggregate(df.filter(is_hot))
    )
