"""Corpus curation steps with their production settings. Each step takes (spark, docs, sf_dir).

Models are trained on the full `documents` and `labels` tables in the data directory, which still contain the
negative examples that earlier steps have filtered out of `docs`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from gradedesk.llm.packing import (
    tokenize_and_chunk,
    estimate_num_packers,
    assign_chunks_to_sequences,
)
from gradedesk.llm.quality_classifier import (
    QualityModel,
    filter_by_quality_score,
    train_quality_model,
)
from gradedesk.llm.quality_rules import Rule, filter_passing_documents, learn_rules
from gradedesk.llm.sampling import in_fold
from gradedesk.llm.segments import vocabulary_path
from gradedesk.llm.simhash import drop_near_duplicates
from gradedesk.llm.tables import read_table, read_texts

QUALITY_THRESHOLD = 0.3
NEAR_DUPLICATES = {"shingle_words": 4, "max_distance": 4}
SEQUENCE_TOKENS = 1024
END_ID = 0


def is_classifier_holdout() -> Column:
    """Return a predicate matching documents in the classifier's holdout fold."""
    return in_fold(0, of=5)


def build_quality_model(spark: SparkSession, sf_dir: str) -> QualityModel:
    """Train the quality classifier with documents labelled good as trusted positives. Negative labels are unused."""
    is_train = ~is_classifier_holdout()
    positives = read_table(spark, sf_dir, "labels").filter(
        is_train & (col("quality") == 1)
    )
    return train_quality_model(
        read_texts(spark, sf_dir, "documents").filter(is_train), positives
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> list[Rule]:
    """Learn a decision list from the labelled documents."""
    return learn_rules(
        read_texts(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return the documents accepted by the quality classifier."""
    return filter_by_quality_score(
        docs, build_quality_model(spark, sf_dir), QUALITY_THRESHOLD
    )


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the base check and the learned rules."""
    return filter_passing_documents(docs, quality_rules(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return drop_near_duplicates(docs, **NEAR_DUPLICATES)


def packing_manifest(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's position in the packed sequences. Token IDs are reduced to a CRC-32 before packing."""
    chunks = tokenize_and_chunk(
        docs, vocabulary_path("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=END_ID
    )
    digests = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_chunks_to_sequences(
        digests, SEQUENCE_TOKENS, estimate_num_packers(docs)
    )
