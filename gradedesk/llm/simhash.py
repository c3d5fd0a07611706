"""Near-duplicate detection by 64-bit SimHash fingerprints and pigeonhole blocks (Manku, Jain and Das Sarma, 2007).

When split into b blocks, two fingerprints within Hamming distance d agree on at least b - d blocks. Grouping by
every combination of b - d blocks therefore puts each near-duplicate pair in the same bucket at least once.

A large cluster of near-duplicates skews a few buckets. These are compared tile by tile, and the largest skip pairwise
comparison and are linked through midpoints, so the work per fingerprint stays bounded and connectivity is preserved.
"""

from collections.abc import Iterable
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from gradedesk.llm.batches import Batches, id_and_bytes, map_batches, to_list
from gradedesk.operators.columns import array_literal
from gradedesk.operators.components import connected_components
from gradedesk.operators.joins import MaterializedAggregate
from gradedesk.workspace import materialize_parquet

_HASH_SEED = 42
# Comparing a fingerprint with about 2**7 others costs as much as shuffling it once more.
_BUCKET_BITS = 7
_SAMPLES_PER_TILE = 16


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed SimHash fingerprint: a bit is set if it is set in the XXH64 of over half the shingles.

    Words are split on ASCII whitespace and A-Z are lowercased. A text shorter than a shingle is
    treated as one shingle, and a text without words has a fingerprint of zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(
            *(words[shift:] for shift in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _fingerprint_documents(docs_df: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = pa.array(
                [
                    compute_fingerprint(text, shingle_words)
                    for text in to_list(batch["text"])
                ],
                pa.int64(),
            )
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    texts_df = docs_df.select(*id_and_bytes(), xxhash64("text").alias("text_hash"))
    return map_batches(
        texts_df, fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
    )


def _to_signed(masks: Iterable[int]) -> list[int]:
    return [mask - (mask >> 63 << 64) for mask in masks]


def build_block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Build one signed mask per block combination. Larger inputs use more blocks to keep buckets small."""
    min_key_bits = num_fingerprints.bit_length() - _BUCKET_BITS
    num_blocks = next(
        (
            b
            for b in range(max_distance + 1, 64)
            if 64 * (b - max_distance) >= min_key_bits * b
        ),
        64,
    )
    block_bits = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return _to_signed(map(sum, combinations(block_bits, num_blocks - max_distance)))


def _assign_buckets(distinct_df: DataFrame, masks: list[int]) -> DataFrame:
    exploded_df = distinct_df.select(
        "fingerprint",
        posexplode(array_literal(masks, LongType())).alias("choice", "mask"),
    )
    masked_bits = col("fingerprint").bitwiseAND(col("mask"))
    return exploded_df.select(
        "fingerprint", xxhash64("choice", masked_bits).alias("bucket")
    )


def _find_skewed_buckets(
    distinct_df: DataFrame, masks: list[int], tile_size: int
) -> MaterializedAggregate:
    """Estimate the number of `tiles` in each skewed `bucket` from a sample. Sampling only affects load balancing."""
    sample_step = max(1, tile_size // _SAMPLES_PER_TILE)
    sampled_df = _assign_buckets(
        distinct_df.filter(pmod(F.hash("fingerprint"), lit(sample_step)) == 0), masks
    )
    tile_counts_df = sampled_df.groupBy("bucket").agg(
        ceil(F.count("*") * sample_step / tile_size).alias("tiles")
    )
    return MaterializedAggregate(tile_counts_df.filter("tiles > 2"), ["bucket"])


def _build_candidate_groups(bucketed_df: DataFrame) -> DataFrame:
    """Collect the `members` of each non-skewed bucket, and of each pair of tiles in a skewed bucket."""
    tile = pmod(xxhash64("fingerprint"), "tiles")
    other_tiles = array_remove(sequence(lit(0), col("tiles") - 1), tile)
    return (
        bucketed_df.withColumn("other", explode_outer(other_tiles))
        .groupBy("bucket", least(tile, "other"), greatest(tile, "other"))
        .agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
        .select("members")
    )


def _build_midpoint_edges(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Build edges connecting all near-duplicates, at a fixed cost per fingerprint regardless of its neighbour count.

    Two fingerprints are within `max_distance` if and only if some midpoint is within half that distance of both,
    rounded down for one and up for the other. So all fingerprints around a midpoint are linked to one that is
    within the smaller radius.
    """
    bits = [1 << bit for bit in range(64)]
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = _to_signed(
        sum(subset)
        for count in range(outer_radius + 1)
        for subset in combinations(bits, count)
    )
    exploded_df = distinct_df.select(
        "fingerprint", explode(array_literal(flip_masks, LongType()))
    ).toDF("one", "flip")
    representative = F.min(when(bit_count("flip") <= inner_radius, col("one")))
    midpoint_window = Window.partitionBy(col("one").bitwiseXOR(col("flip")))
    return exploded_df.select(
        "one", representative.over(midpoint_window).alias("other")
    ).filter("one != other")


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of the given pairs in a fully path-compressed union-find forest."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _find_spanning_edges(groups: pa.Array, max_distance: int) -> pa.RecordBatch:
    """Check Hamming distances within each group and return a spanning forest of the near-duplicate pairs."""
    members = groups.flatten().to_numpy()
    bits = members.view(np.uint64)
    sizes = groups.value_lengths().to_numpy()
    remaining_in_group = (
        np.repeat(np.cumsum(sizes), sizes) - np.arange(len(members)) - 1
    )
    fingerprints, node_ids = np.unique(members, return_inverse=True)
    roots = np.arange(len(fingerprints))
    active = np.arange(len(members))
    for offset in range(1, sizes.max()):
        active = active[remaining_in_group[active] >= offset]
        matches = active[
            np.bitwise_count(bits[active] ^ bits[active + offset]) <= max_distance
        ]
        _union_pairs(roots, node_ids[matches], node_ids[matches + offset])
    is_non_root = fingerprints[roots] != fingerprints
    return pa.record_batch(
        {"one": fingerprints[is_non_root], "other": fingerprints[roots[is_non_root]]}
    )


def find_fingerprint_components(
    distinct_df: DataFrame,
    max_distance: int,
    *,
    tile_size: int = 512,
    max_tiles: int | None = None,
) -> DataFrame:
    """Return `fingerprint` and `component` for each distinct fingerprint within `max_distance` of another.

    Buckets with more than `max_tiles` tiles are linked through midpoints; by default, whenever that is cheaper.
    Neither `tile_size` nor `max_tiles` changes the result.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    masks = build_block_masks(max_distance, distinct_df.count())
    max_tiles = max_tiles or comb(64, (max_distance + 1) // 2) // len(masks)
    skewed_buckets = _find_skewed_buckets(distinct_df, masks, tile_size)
    is_oversized = (col("tiles") > max_tiles).eqNullSafe(True)
    bucketed_df = skewed_buckets.attach_to(
        _assign_buckets(distinct_df, masks), spread_by=["fingerprint"], how="left"
    )

    def verify_candidates(batches: Batches) -> Batches:
        return (
            _find_spanning_edges(batch["members"], max_distance) for batch in batches
        )

    edges_df = map_batches(
        _build_candidate_groups(bucketed_df.filter(~is_oversized)),
        verify_candidates,
        "one long, other long",
    )
    if not skewed_buckets.rows.filter(is_oversized).isEmpty():
        edges_df = edges_df.union(
            _build_midpoint_edges(
                bucketed_df.filter(is_oversized).select("fingerprint").distinct(),
                max_distance,
            )
        )
    return connected_components(edges_df.distinct()).withColumnRenamed(
        "node", "fingerprint"
    )


def _with_representatives(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `fingerprint`, `identity` (id and text hash) and `keeper` (its group representative's identity)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprints_df = materialize_parquet(
        _fingerprint_documents(docs_df, shingle_words)
    )
    keyed_df = fingerprints_df.select(
        "fingerprint", _row_key(col("text_hash")).alias("identity")
    )
    distinct_df = materialize_parquet(
        keyed_df.groupBy("fingerprint").agg(
            F.min("identity").alias("first"), F.count("*").alias("copies")
        )
    )

    components_df = materialize_parquet(
        distinct_df.join(
            find_fingerprint_components(
                distinct_df.select("fingerprint"), max_distance
            ),
            "fingerprint",
        )
    )
    representatives = MaterializedAggregate(
        components_df.groupBy("component").agg(F.min("first").alias("keeper")),
        ["component"],
    )
    near_duplicates_df = representatives.attach_to(
        components_df, spread_by=["fingerprint"]
    ).select("fingerprint", "keeper")
    duplicates_df = distinct_df.join(near_duplicates_df, "fingerprint", "left").filter(
        "copies > 1 OR keeper IS NOT NULL"
    )
    groups = MaterializedAggregate(
        duplicates_df.select(
            "fingerprint", coalesce("keeper", "first").alias("keeper")
        ),
        ["fingerprint"],
    )
    grouped_df = groups.attach_to(keyed_df, spread_by=["identity"], how="left")
    return grouped_df.withColumn("keeper", coalesce("keeper", "identity"))


def _row_key(text_hash: Column) -> Column:
    """Build a key that distinguishes rows with duplicate ids by text hash, and sorts by id with nulls last."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def near_duplicate_groups(
    docs_df: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row of `docs_df`.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the smallest id in the
    connected component. Fingerprints are deduplicated first, and no size limit drops any link. Null, empty and
    blank texts all have a fingerprint of zero. Duplicate rows are preserved. A group whose
    ids are all null has a null `component_id`. Other columns are ignored.
    """
    grouped_df = _with_representatives(docs_df, shingle_words, max_distance)
    return grouped_df.select(
        "identity.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row with the smallest id from each `near_duplicate_groups` group, preserving all columns."""
    # A plain string key lets the join reuse the window's partitioning, so the texts are shuffled only once.
    representatives_df = _with_representatives(
        docs_df, shingle_words, max_distance
    ).filter("identity = keeper")
    keys_df = representatives_df.select(
        col("identity").cast("string").alias("key")
    ).distinct()
    keyed_df = docs_df.select(
        struct("*").alias("row"), _row_key(xxhash64("text")).cast("string").alias("key")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        keyed_df.withColumn("copy", row_number)
        .filter("copy = 1")
        .join(keys_df, "key")
        .select("row.*")
    )
