"""Context counts stored in a Spark table that scales with the corpus, plus the training and scoring passes over it.

Except for the shortest, all contexts of a byte end in the same four bytes. The table is bucketed by that suffix, so
each event finds all its counts in a single bucket. Two-byte (order-2) contexts are few enough to broadcast.
"""

from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    monotonically_increasing_id,
    sequence,
)

from gradedesk.llm.batches import Batches, map_batches, to_list
from gradedesk.llm.context_mixing import (
    ByteCounts,
    ContextCounts,
    Mixer,
    assign_buckets,
    iter_events,
    last_bytes,
    merge_counts,
)
from gradedesk.workspace import materialize_parquet

_FRAGMENT_BYTES_PER_BUCKET = 2**19
_BATCHES_PER_CHUNK = 4
_IDS_PER_AGGREGATION = 2**16
_PACKED_BUCKET_SCHEMA = "bucket long, parcel binary"


@dataclass(frozen=True)
class ContextTable:
    """`rows` holds one block (`parcel`) of counted events per `bucket`; `shortest` holds the order-2 counts."""

    rows: DataFrame
    buckets: int
    shortest: Broadcast


def _pack(matrix: np.ndarray) -> bytes:
    """Serialize an int64 matrix using byte shuffling (grouping bytes by significance) and zstd compression."""
    byte_planes = np.ascontiguousarray(matrix).view(np.uint8).reshape(-1, 8).T.tobytes()
    return np.array(matrix.shape, np.int64).tobytes() + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _unpack(parcel: bytes) -> np.ndarray:
    height, width = np.frombuffer(parcel, np.int64, 2).tolist()
    byte_planes = np.frombuffer(
        pa.decompress(parcel[16:], 8 * height * width, "zstd"), np.uint8
    )
    return byte_planes.reshape(8, -1).T.copy().view(np.int64).reshape(height, width)


def _unpack_blocks(blocks: pa.Table) -> np.ndarray:
    return np.hstack([_unpack(block) for block in to_list(blocks["parcel"])])


def _pack_by_bucket(buckets: np.ndarray, matrix: np.ndarray) -> pa.Table:
    """Group the columns of `matrix` by bucket and pack each group into one block."""
    order = np.argsort(buckets, kind="stable")
    bucket_ids, starts = np.unique(buckets[order], return_index=True)
    groups = np.split(matrix.take(order, axis=1), starts, axis=1)[1:]
    return pa.table(
        {"bucket": bucket_ids, "parcel": pa.array(map(_pack, groups), pa.binary())}
    )


def _estimate_num_buckets(fragments: DataFrame) -> int:
    return (
        fragments.agg(F.sum(length("fragment"))).first()[0] or 0
    ) // _FRAGMENT_BYTES_PER_BUCKET + 1


def _partition_events(
    fragments: DataFrame, tag_col: str, buckets: int, num_replicas: int = 1
) -> DataFrame:
    """Pack events by bucket, tagging each with its fragment's `tag_col` value, which also salts the bucket key."""

    def partition_batches(batches: Batches) -> Batches:
        for batch in map(pa.concat_batches, batched(batches, _BATCHES_PER_CHUNK)):
            for events, fragment_indices in iter_events(batch["fragment"]):
                tags = batch[tag_col].to_numpy()[fragment_indices]
                salted_buckets = (
                    assign_buckets(events, buckets) * num_replicas + tags % num_replicas
                )
                yield from _pack_by_bucket(
                    salted_buckets, np.vstack([events, tags])
                ).to_batches()

    return map_batches(
        fragments.select("fragment", tag_col), partition_batches, _PACKED_BUCKET_SCHEMA
    )


def count_contexts(fragments: DataFrame) -> ContextTable:
    """Build the context count table from a DataFrame with `fragment` and `count` columns."""

    def merge_bucket(blocks: pa.Table) -> pa.Table:
        return pa.table(
            {
                "bucket": blocks["bucket"][:1],
                "parcel": [_pack(merge_counts(_unpack_blocks(blocks)))],
            }
        )

    def count_order2_contexts(batches: Batches) -> Batches:
        for batch in batches:
            for windows, _prefix_hashes, counts in map(
                _unpack, to_list(batch["parcel"])
            ):
                yield pa.record_batch(
                    list(merge_counts(np.array([last_bytes(windows, 3), counts]))),
                    ["key", "count"],
                )

    num_buckets = _estimate_num_buckets(fragments)
    rows = materialize_parquet(
        _partition_events(fragments, "count", num_buckets)
        .groupBy("bucket")
        .applyInArrow(merge_bucket, _PACKED_BUCKET_SCHEMA)
    )
    totals = (
        map_batches(rows, count_order2_contexts, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count"))
        .toArrow()
    )
    order2_counts = ByteCounts(*(column.to_numpy() for column in totals.columns))
    return ContextTable(
        rows, num_buckets, fragments.sparkSession.sparkContext.broadcast(order2_counts)
    )


def train_mixer(table: ContextTable, num_partitions: int) -> Mixer:
    """Train one mixer per partition and average them. Each bucket gets one online pass in random order."""
    order2_counts = table.shortest
    num_partitions = min(num_partitions, table.buckets)

    def train_partition(batches: Batches) -> Batches:
        mixer = Mixer()
        for batch in batches:
            for bucket, block in zip(*map(to_list, batch.columns), strict=True):
                counted = _unpack(block)
                mixer.learn(
                    counted, ContextCounts(counted, order2_counts.value), seed=bucket
                )
        state = mixer.experience()
        yield pa.record_batch({"place": np.arange(len(state)), "value": state})

    partitioned = table.rows.repartitionById(
        num_partitions, (col("bucket") % num_partitions).cast("int")
    )
    states = map_batches(
        partitioned.sortWithinPartitions("bucket"),
        train_partition,
        "place long, value double",
    )
    merged_state = (
        states.groupBy("place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("place")
    )
    return (
        Mixer().adopt(merged_state["value"].to_numpy())
        if len(merged_state)
        else Mixer()
    )


def with_bits(fragments: DataFrame, table: ContextTable, mixer: Mixer) -> DataFrame:
    """Add a `bits` column with the code length of each row's `fragment`.

    If the input is much larger than the table, the table's buckets are replicated to maintain parallelism.
    """
    order2_counts = table.shortest

    def score_bucket(event_blocks: pa.Table, count_blocks: pa.Table) -> pa.Table:
        if not len(event_blocks):
            return count_blocks.slice(0, 0)
        events, (ids,) = np.split(_unpack_blocks(event_blocks), [2])
        counts = ContextCounts(
            (
                _unpack_blocks(count_blocks)
                if len(count_blocks)
                else np.zeros((3, 0), np.int64)
            ),
            order2_counts.value,
        )
        return _pack_by_bucket(
            ids // _IDS_PER_AGGREGATION,
            np.array([ids, mixer.costs(events, counts).view(np.int64)]),
        )

    def sum_bits_by_fragment(blocks: pa.Table) -> pa.Table:
        ids, bits = _unpack_blocks(blocks)
        unique_ids, inverse = np.unique(ids, return_inverse=True)
        return pa.table(
            {
                "fragment_id": unique_ids,
                "bits": np.bincount(inverse, bits.view(np.float64)),
            }
        )

    with_ids = materialize_parquet(
        fragments.withColumn("fragment_id", monotonically_increasing_id())
    )
    num_replicas = max(1, _estimate_num_buckets(with_ids) // table.buckets)
    first_replica = col("bucket") * num_replicas
    replicated_counts = table.rows.select(
        explode(sequence(first_replica, first_replica + num_replicas - 1)).alias(
            "bucket"
        ),
        "parcel",
    )
    bucketed_events = _partition_events(
        with_ids, "fragment_id", table.buckets, num_replicas
    )
    event_costs = (
        bucketed_events.groupBy("bucket")
        .cogroup(replicated_counts.groupBy("bucket"))
        .applyInArrow(score_bucket, _PACKED_BUCKET_SCHEMA)
    )
    fragment_costs = event_costs.groupBy("bucket").applyInArrow(
        sum_bits_by_fragment, "fragment_id long, bits double"
    )
    # Single-byte words have no events: their full cost is attributed to the boundary fragment.
    return (
        with_ids.join(fragment_costs.hint("merge"), "fragment_id", "left")
        .fillna({"bits": 0.0})
        .drop("fragment_id")
    )
