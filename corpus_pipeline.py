"""Build packed training sequences from raw documents: classify, apply quality rules, deduplicate and pack."""

from pyspark.sql import DataFrame, SparkSession

from gradedesk.llm import curation
from gradedesk.llm.tables import read_texts
from gradedesk.workspace import materialize_parquet

STAGES = [
    ("quality_classifier", curation.filter_by_classifier),
    ("quality_rules", curation.filter_by_rules),
    ("simhash_near_dedup", curation.deduplicate),
    ("packing", curation.packing_manifest),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packing manifest.

    Each stage is materialized as Parquet in the shared scratch directory, so losing an executor only reruns
    that executor's tasks. Null and empty texts are dropped no later than the quality rules stage, and duplicate
    rows are dropped during deduplication. An empty table produces an empty result.
    """
    docs = read_texts(spark, sf_dir, "documents")
    for _name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir))
    return docs
