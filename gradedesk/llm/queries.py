"""Queries that apply the operators to the tables in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    format_string,
    length,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
)

from gradedesk.llm import bpe, curation
from gradedesk.llm.hash_forest import find_nearest_neighbours
from gradedesk.llm.html_extraction import extract_main_text, induce_wrappers
from gradedesk.llm.lm_scoring import score_documents, train_language_model
from gradedesk.llm.quality_rules import evaluate_documents
from gradedesk.llm.sampling import in_fold
from gradedesk.llm.segments import vocabulary_path
from gradedesk.llm.sharding import interleave_shards
from gradedesk.llm.simhash import near_duplicate_groups
from gradedesk.llm.tables import read_table, read_texts
from gradedesk.llm.url_filter import (
    SiteRule,
    classify_urls,
    mine_block_rules,
    url_host,
    url_path,
)
from gradedesk.operators.joins import salted_join
from gradedesk.workspace import materialize_parquet

NUM_SHARDS = 16
NUM_NEIGHBOURS = 20
QUERY_ID_STEP = 20
SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)
# Hostname keywords that indicate gambling, adult, pharmacy, advertising and spam sites.
UNWANTED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def stratified_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 16 shards of equal row count, stratified by source, and report each text's size and CRC."""
    text = coalesce("text", lit(""))
    digests = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        "source",
    )
    return interleave_shards(digests, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def harmonic_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of every document chunk after packing into 1,024-token sequences."""
    return curation.packing_manifest(
        spark, read_texts(spark, sf_dir, "documents"), sf_dir
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))
    encoded = bpe.encode_documents(read_texts(spark, sf_dir, "documents"), ranks)
    return bpe.decode_documents(encoded, ranks).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a context-mixing language model trained on six of seven folds."""
    docs = read_texts(spark, sf_dir, "documents")
    is_holdout = in_fold(2, of=7)
    scores = score_documents(docs, train_language_model(docs.filter(~is_holdout)))
    return scores.select("doc_id", is_holdout.alias("held_out"), *scores.columns[1:])


def label_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `url` and `blocked` for pages labelled by their document or by a blocklisted hostname keyword.

    The last number in a page's URL path is its document id. Toxic and low-quality documents are blocked.
    """
    url = col("url")
    is_blocked_host = url_host(url).rlike(
        rf"(?<![a-z])({'|'.join(UNWANTED_HOST_WORDS)})(?![a-z])"
    )
    doc_id = regexp_extract(url_path(url), r"(?<![0-9])([0-9]++)[^0-9]*+$", 1).try_cast(
        "long"
    )
    pages_with_doc_id = pages.select("page_id", "url", doc_id.alias("doc_id"))
    labelled_pages = salted_join(
        pages_with_doc_id, labels, ["doc_id"], spread_by=["page_id"]
    )
    labelled_urls = labelled_pages.select(
        "url", ((col("toxic") == 1) | (col("quality") == 0)).alias("blocked")
    )
    return labelled_urls.union(pages.filter(is_blocked_host).select("url", lit(True)))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL using the site rules, falling back to rules mined from the labelled URLs."""
    pages = read_table(spark, sf_dir, "pages")
    labelled_urls = materialize_parquet(
        label_urls(pages, read_table(spark, sf_dir, "labels"))
    )
    return classify_urls(pages, SITE_RULES, mine_block_rules(labelled_urls))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page using wrappers induced from all pages."""
    pages = read_texts(spark, sf_dir, "pages")
    return extract_main_text(pages, induce_wrappers(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_texts(spark, sf_dir, "documents"), **curation.NEAR_DUPLICATES
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 inner-product neighbours of each one whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), NUM_NEIGHBOURS
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base check and the learned rules."""
    return evaluate_documents(
        read_texts(spark, sf_dir, "documents"), curation.quality_rules(spark, sf_dir)
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained with one of five folds held out."""
    score = curation.build_quality_model(spark, sf_dir).score(col("text"))
    docs = read_texts(spark, sf_dir, "documents")
    scored = docs.select(
        "doc_id",
        curation.is_classifier_holdout().alias("held_out"),
        score.alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= curation.QUALITY_THRESHOLD).cast("int")
    )
