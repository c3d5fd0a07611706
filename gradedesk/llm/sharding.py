"""Proportional stratified interleaving into shards of equal row count that preserve the corpus distribution."""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    get,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType

from gradedesk.operators.columns import array_literal
from gradedesk.session import get_shuffle_partitions
from gradedesk.workspace import materialize_checkpoint

_BUCKET_KEYS = ["stratum", "bucket"]
_PHASES = 2**20


def interleave_shards(
    df: DataFrame,
    num_shards: int,
    *,
    stratum: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the row's contiguous zero-based position within its shard.

    The rows of each stratum are shuffled by a seeded hash of `key` and ranked. All rows are then
    sorted by rank divided by stratum size, which distributes every stratum evenly, and split into
    `num_shards` ranges whose sizes differ by at most one. Any contiguous slice of a shard therefore
    follows the corpus distribution. The result doesn't depend on how the input is partitioned.

    Both rankings are split into ranges that are numbered in parallel, so a stratum may be of any size.

    Null is treated as a separate stratum. Rows with duplicate or null keys are retained and ordered by
    a content hash. Other columns are preserved; existing `shard` or `slot` columns are replaced. With
    fewer rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    range_bits = (8 * get_shuffle_partitions(df)).bit_length()
    row = struct("*")
    key_hash = xxhash64(lit(seed), key)
    hashed_df = df.drop("shard", "slot").select(
        row.alias("row"),
        xxhash64(lit(seed), stratum).alias("stratum"),
        shiftright(key_hash, 64 - range_bits).alias("bucket"),
        key_hash.alias("draw"),
        xxhash64(row.cast("string")).alias("content"),
    )
    bucket_stats_df = materialize_checkpoint(_compute_bucket_stats(hashed_df))
    bucket_window = Window.partitionBy(*_BUCKET_KEYS).orderBy("draw", "content")
    ranked_df = hashed_df.join(bucket_stats_df, _BUCKET_KEYS).withColumn(
        "rank", col("first_rank") + row_number().over(bucket_window) - 1
    )

    *band_offsets, num_rows = _compute_band_offsets(bucket_stats_df, 2**range_bits)
    band_window = Window.partitionBy("band").orderBy("fraction", "stratum")
    position = (
        get(array_literal(band_offsets, LongType()), "band")
        + row_number().over(band_window)
        - 1
    )
    return (
        _with_fractional_rank(ranked_df, 2**range_bits)
        .withColumn("position", position)
        .withColumn(
            "shard", expr(f"int(position * {num_shards} div {max(num_rows, 1)})")
        )
        .select(
            "row.*",
            "shard",
            expr(
                f"position - (shard * {num_rows}L + {num_shards - 1}) div {num_shards}"
            ).alias("slot"),
        )
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of `interleave_shards` as Parquet to `output_dir/shard=n`. `output_dir` must not exist yet.

    Multiple tasks can write to one shard; reading its files in name order returns its rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _compute_bucket_stats(hashed_df: DataFrame) -> DataFrame:
    """Compute `count`, `first_rank` and `stratum_size` for each stratum and hash bucket."""
    stratum_window = Window.partitionBy("stratum")
    first_rank = F.sum("count").over(stratum_window.orderBy("bucket")) - col("count")
    counts_df = hashed_df.groupBy(*_BUCKET_KEYS).count()
    return counts_df.withColumns(
        {"first_rank": first_rank, "stratum_size": F.sum("count").over(stratum_window)}
    )


def _with_fractional_rank(ranked_df: DataFrame, num_bands: int) -> DataFrame:
    """Add the fractional rank and its `band`. A per-stratum phase offset keeps small strata from clustering."""
    phase = (pmod("stratum", lit(_PHASES)) + 0.5) / _PHASES
    fraction = (col("rank") + phase) / col("stratum_size")
    return ranked_df.withColumns(
        {
            "fraction": fraction,
            "band": least((fraction * num_bands).cast("int"), lit(num_bands - 1)),
        }
    )


def _compute_band_offsets(bucket_stats_df: DataFrame, num_bands: int) -> list[int]:
    """Return each band's starting offset, followed by the total row count, without scanning the input rows."""
    ranks = explode(sequence("first_rank", col("first_rank") + col("count") - 1))
    sizes = dict(
        _with_fractional_rank(bucket_stats_df.withColumn("rank", ranks), num_bands)
        .groupBy("band")
        .count()
        .collect()
    )
    return list(
        accumulate((sizes.get(band, 0) for band in range(num_bands)), initial=0)
    )
