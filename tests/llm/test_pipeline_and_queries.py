"""Tests for each pipeline stage and for invariants shared by all queries."""

import re

import pytest

import corpus_pipeline
from gradedesk.llm import queries
from gradedesk.llm.__main__ import main
from gradedesk.llm.tables import read_table
from gradedesk.workspace import materialize_parquet
from tests.llm.corpus import generate_prose, add_conflicting_columns, write_corpus
from tests.support import get_physical_plan

NATIVE_QUERIES = [
    queries.stratified_shards,
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.quality_scores,
]
PYTHON_UDF_QUERIES = [
    queries.harmonic_packing,
    queries.bpe_round_trip,
    queries.language_model_scores,
    queries.page_texts,
    queries.simhash_groups,
    queries.embedding_neighbours,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", NATIVE_QUERIES + PYTHON_UDF_QUERIES)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_queries_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, sample_dir, query
):
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop",
        get_physical_plan(query(spark, sample_dir)),
    )


def test_cli_writes_complete_result(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(1, "one"), (2, "two")])
    output_path = str(tmp_path / "shards")
    main(["stratified_shards", "--sf-dir", data_dir, "--output", output_path])
    assert spark.read.parquet(output_path).count() == 2


def test_each_stage_filters_out_expected_documents(spark, tmp_path):
    clean = [(n, generate_prose(n, 150)) for n in range(200)]
    low_quality = [
        (n, generate_prose(n, 150).replace(" ", "$$$ ")) for n in range(200, 250)
    ]
    too_short = [(300, generate_prose(300, 9)), (301, ""), (302, None)]
    duplicates = [
        (400, clean[0][1]),
        (401, clean[1][1].replace("a", "A", 1) + " "),
        clean[2],
    ]
    labels = [(n, int(n < 200)) for n in range(0, 250, 2)]
    data_dir = write_corpus(
        tmp_path, documents=clean + low_quality + too_short + duplicates, labels=labels
    )

    input_df = docs_df = add_conflicting_columns(
        read_table(spark, data_dir, "documents")
    )
    remaining_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize_parquet(stage(spark, docs_df, data_dir))
        remaining_ids[name] = sorted(row.doc_id for row in docs_df.collect())
    assert [
        n for n in remaining_ids["quality_classifier"] if n not in (301, 302)
    ] == sorted([*range(200), 2, 300, 400, 401])
    assert remaining_ids["quality_rules"] == sorted([*range(200), 2, 400, 401])
    assert (
        remaining_ids["simhash_near_dedup"]
        == sorted(set(remaining_ids["packing"]))
        == list(range(200))
    )
