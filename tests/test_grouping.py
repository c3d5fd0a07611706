"""Tests that high-cardinality aggregations run in tasks of bounded size. All test data is synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id

from gradedesk import session
from gradedesk.queries.catalog import QUERIES
from gradedesk.queries.sql import duckdb_sql
from tests.support import (
    assert_same_rows,
    run_sql,
    get_shuffle_row_counts,
    write_data_folder,
)

NUM_PEOPLE = 2000
NUM_DUPLICATES = 6000
ROWS_PER_TASK = 250


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a skewed dataset with two duplicate records per person, plus one hot key with many duplicates."""
    person_ids = [
        *range(NUM_PEOPLE),
        *range(NUM_PEOPLE),
        *[NUM_PEOPLE] * NUM_DUPLICATES,
    ]
    students = [
        (row_id, f"Ф{person_id}", "И", "Ф", "К", person_id % 101)
        for row_id, person_id in enumerate(person_ids)
    ]
    return write_data_folder(tmp_path_factory.mktemp("crowded"), students=students)


def assert_bounded_tasks(spark, monkeypatch, data_dir, query_name):
    monkeypatch.setattr(session, "_MOST_ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    result = QUERIES[query_name](spark, data_dir)
    assert_same_rows(result, run_sql(data_dir, duckdb_sql(query_name))[1])
    partition_sizes = (
        result.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(count for _, count in partition_sizes) <= ROWS_PER_TASK / 2
    assert max(get_shuffle_row_counts(lambda: result)) < NUM_DUPLICATES


def test_duplicate_counting_scales_task_count_with_table_size(
    spark, monkeypatch, crowded_dir
):
    assert_bounded_tasks(spark, monkeypatch, crowded_dir, "duplicate_score_records")


def test_transcript_aggregation_scales_task_count_with_table_size(
    spark, monkeypatch, crowded_dir
):
    assert_bounded_tasks(spark, monkeypatch, crowded_dir, "student_transcripts")
