"""Deterministic, size-limited sampling for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, xxhash64

from gradedesk.workspace import materialize_parquet

_HASH_RANGE = 2**40


def in_fold(fold: int, *, of: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `of`, equals `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def sample_ids(candidates: DataFrame, limit: int, *, seed: int) -> DataFrame:
    """Sample at most `limit` rows from `candidates`, which must have one row per `doc_id`.

    The ids with the lowest seeded hashes are selected. A prefilter leaves only about `2 * limit` rows to sort.
    """
    id_hash = pmod(xxhash64(lit(seed), "doc_id"), lit(_HASH_RANGE))
    fraction = min(1.0, (2 * limit + 100) / max(1, candidates.count()))
    return materialize_parquet(
        candidates.filter(id_hash < fraction * _HASH_RANGE)
        .orderBy(id_hash, "doc_id")
        .limit(limit)
    )


def with_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `text` to rows from `sample_ids`. The sample is bounded, so it is broadcast to avoid shuffling the texts."""
    return docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
