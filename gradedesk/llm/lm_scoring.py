"""Train a context-mixing language model on a corpus and use it to score documents.

Training aggregates the fragment counts of all training texts into a distributed table that grows with the corpus.
The context counts (also a distributed table) and the mixer are then learned from it in parallel. Scoring looks up
frequent fragments in a bounded broadcast table and joins the rest to the model tables, so texts are never shuffled.
"""

import math
from dataclasses import dataclass
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    posexplode,
    when,
)

from gradedesk.llm.batches import Batches, id_and_bytes, map_batches, to_list
from gradedesk.llm.context_mixing import Mixer, word_mask, split_fragments
from gradedesk.llm.context_table import (
    ContextTable,
    count_contexts,
    train_mixer,
    with_bits,
)
from gradedesk.operators.joins import salted_join
from gradedesk.session import get_shuffle_partitions
from gradedesk.workspace import materialize_parquet

_BATCHES_PER_AGGREGATION = 8
_MAX_FREQUENT_FRAGMENT_LENGTH = 32
_FRAGMENTS_PER_LEARNER = 100_000


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `fragments` has columns `fragment`, `is_word` and `count`; `frequent` also stores `bits`."""

    fragments: DataFrame
    contexts: ContextTable
    mixer: Mixer
    frequent: Broadcast
    train_tokens: int
    distinct_tokens: int


def _count_fragments(docs: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        fragments, _token_counts = split_fragments(to_list(batch["text"]))
        return pa.table(
            {
                "fragment": fragments.dictionary,
                "count": np.bincount(fragments.indices.to_numpy()),
            }
        )

    def count_partition(batches: Batches) -> Batches:
        for tables in batched(map(count_batch, batches), _BATCHES_PER_AGGREGATION):
            totals = (
                pa.concat_tables(tables)
                .group_by("fragment", use_threads=False)
                .aggregate([("count", "sum")])
            )
            for batch in totals.to_batches():
                fragments = batch["fragment"]
                counts = batch["count_sum"]
                yield pa.record_batch(
                    {
                        "fragment": fragments,
                        "is_word": word_mask(fragments),
                        "count": counts,
                    }
                )

    partial_counts = map_batches(
        docs.select(id_and_bytes()),
        count_partition,
        "fragment binary, is_word boolean, count long",
    )
    return partial_counts.groupBy("fragment", "is_word").agg(
        F.sum("count").alias("count")
    )


def train_language_model(
    docs: DataFrame, *, max_frequent: int = 2**19
) -> LanguageModel:
    """Train a model on the full `text` of every row. Null text is treated as empty, and rows are not deduplicated.

    Counts are stored per context, with no limit on the number of contexts. Up to `max_frequent` fragments of at most
    32 bytes are broadcast, which affects scoring performance but not results. Without training text, the model
    assigns a cost of one bit to every input bit.
    """
    fragments = materialize_parquet(_count_fragments(docs))
    magnitude = floor(log2("count"))
    count = col("count")
    aggregations = {
        "fragments": F.count("*"),
        "words": count_if("is_word"),
        "tokens": F.sum(when(col("is_word"), count).otherwise(0)),
    }
    by_magnitude = fragments.groupBy(magnitude.alias("magnitude"))
    buckets = sorted(
        by_magnitude.agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        ).collect(),
        reverse=True,
    )
    num_fragments, vocab_size, num_tokens = (
        sum(row[name] for row in buckets) for name in aggregations
    )

    contexts = count_contexts(fragments)
    mixer = train_mixer(
        contexts,
        min(get_shuffle_partitions(docs), num_fragments // _FRAGMENTS_PER_LEARNER + 1),
    )

    running_totals = accumulate(row.fragments for row in buckets)
    top_magnitudes = [
        row.magnitude
        for row, total in zip(buckets, running_totals, strict=True)
        if total <= max_frequent
    ]
    frequent = fragments.filter(
        magnitude.isin(top_magnitudes)
        & (length("fragment") <= _MAX_FREQUENT_FRAGMENT_LENGTH)
    )
    lookup = (
        with_bits(frequent.select("fragment", "count"), contexts, mixer)
        .toArrow()
        .combine_chunks()
    )
    return LanguageModel(
        fragments,
        contexts,
        mixer,
        docs.sparkSession.sparkContext.broadcast(lookup),
        num_tokens,
        vocab_size,
    )


def _score_frequent_fragments(
    batch: pa.RecordBatch, frequent: pa.Table
) -> pa.RecordBatch:
    """Sum each document's statistics over its frequent fragments, and list its rare fragments for a later join."""
    fragments, token_counts = split_fragments(to_list(batch["text"]))
    unique_fragments = fragments.dictionary
    matches = frequent.select(["count", "bits"]).take(
        pc.index_in(unique_fragments, frequent["fragment"])
    )
    counts = matches["count"].fill_null(0).to_numpy()
    bits = matches["bits"].fill_null(0).to_numpy()
    is_rare = counts == 0

    word_ids, boundary_ids = np.split(fragments.indices.to_numpy(), 2)
    doc_offsets = np.cumsum(token_counts) - token_counts
    rare_token_counts = np.add.reduceat(is_rare[word_ids], doc_offsets, dtype=np.int64)
    rare_boundary_counts = np.add.reduceat(
        is_rare[boundary_ids], doc_offsets, dtype=np.int64
    )
    rare_offsets = np.r_[0, np.cumsum(rare_token_counts + rare_boundary_counts)].astype(
        np.int32
    )
    ordered_ids = np.c_[boundary_ids, word_ids].ravel()
    columns = {
        "doc_id": batch["doc_id"],
        "n_tokens": token_counts,
        "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
        "bits": np.add.reduceat(bits[word_ids] + bits[boundary_ids], doc_offsets),
        "n_known": token_counts - rare_token_counts,
        "log_counts": np.add.reduceat(np.log10(counts + 1)[word_ids], doc_offsets),
        "rare_fragments": pa.ListArray.from_arrays(
            rare_offsets, unique_fragments.take(ordered_ids[is_rare[ordered_ids]])
        ),
    }
    return pa.record_batch(columns)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full `text` of each document, returning one row per input row. The model is not updated.

    Text is split into tokens on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null or empty
    text has only the end token. `score` is the model's log10 probability of the tokens, and `bits_per_byte` is
    the negative log2 probability divided by (byte length + 1). `base_score` is the log10 probability under a
    unigram model with add-one smoothing, `n_known` counts the tokens seen in training, and `train_tokens` is the
    total number of training tokens. Duplicate rows and null ids are scored normally; other columns are ignored.
    """
    frequent = model.frequent

    def score_partition(batches: Batches) -> Batches:
        return (_score_frequent_fragments(batch, frequent.value) for batch in batches)

    stats_schema = "doc_id long, n_tokens long, n_bytes long, bits double, n_known long, log_counts double"
    frequent_stats = map_batches(
        docs.select(id_and_bytes()),
        score_partition,
        f"{stats_schema}, rare_fragments array<binary>",
    )
    doc_stats = materialize_parquet(
        frequent_stats.withColumn("row", monotonically_increasing_id())
    )

    occurrences = doc_stats.select(
        "row", posexplode("rare_fragments").alias("place", "fragment")
    )
    word_counts = (
        model.fragments.filter("is_word").select("fragment", "count").hint("merge")
    )
    scores = with_bits(
        occurrences.select("fragment").distinct().join(word_counts, "fragment", "left"),
        model.contexts,
        model.mixer,
    )
    scored_occurrences = salted_join(
        occurrences, scores.hint("merge"), ["fragment"], spread_by=["row", "place"]
    )
    rare_stats = scored_occurrences.groupBy("row").agg(
        F.count("count").alias("rare_n_known"),
        F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
        F.sum("bits").alias("rare_bits"),
    )

    def total(name: str) -> Column:
        return col(name) + coalesce(f"rare_{name}", lit(0))

    log_denominator = math.log10(model.train_tokens + model.distinct_tokens + 1)
    return doc_stats.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        total("n_known").alias("n_known"),
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        (total("log_counts") - col("n_tokens") * log_denominator).alias("base_score"),
        (-math.log10(2) * total("bits")).alias("score"),
        (total("bits") / (col("n_bytes") + 1)).alias("bits_per_byte"),
    )
