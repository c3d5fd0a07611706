"""Verify the physical plan properties that the queries rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2

from gradedesk.operators.appeals import validation
from gradedesk.operators.joins import MaterializedAggregate
from gradedesk.operators.scores import uploads
from gradedesk.plans import score_edits, score_table
from gradedesk.queries.catalog import QUERIES
from gradedesk.queries.scores.inputs import create_scratch_score_table
from gradedesk.queries.sql import duckdb_sql
from gradedesk.schemas import STUDENT_REQUESTS
from gradedesk.session import settings
from gradedesk.sources.csv_uploads import read_uploads
from gradedesk.sources.net_changes import defer
from gradedesk.sources.tables import read_for_parsing, read_table, table_path
from tests.awkward_data import HEADER, NOW
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    read_rows,
    run_sql,
    get_shuffle_row_counts,
    write_data_folder,
    write_files,
)

LARGE_ROW_COUNT = 10_000


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        yield


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    low_scores_plan = get_physical_plan(
        QUERIES["low_scores_by_course"](spark, sample_dir)
    )
    assert re.search(
        r"PushedFilters: .*LessThan\(score,30\).*EqualTo\(course,", low_scores_plan
    )
    assert "struct<faculty:string,score:int>" in get_physical_plan(
        QUERIES["average_by_faculty"](spark, sample_dir)
    )


def test_small_change_set_pushes_id_range_down_to_scan(spark, sample_dir):
    changed_df = MaterializedAggregate(spark.range(40, 43), ["id"]).pair_with(
        read_table(spark, sample_dir, "students")
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(id,40\), LessThanOrEqual\(id,42\)",
        get_physical_plan(changed_df),
    )


def test_validation_parses_each_body_once_in_jvm_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        validation.select_accepted_appeals(
            validation.validate_requests(
                read_table(spark, sample_dir, "appeal_requests")
            )
        )
    )
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_csv_id_assignment_does_not_shuffle_lines(spark, tmp_path):
    folder = write_files(tmp_path / "uploads", {"a.csv": f"{HEADER}\nА,а,Ф,К,1\n"})
    parsed_df = uploads.parse_lines(read_uploads(spark, folder))
    plan = get_physical_plan(
        uploads.assign_record_ids(
            parsed_df, uploads.build_file_receipts(parsed_df), first_id=1
        )
    )
    assert not re.search(r"\bExchange", plan)


def test_read_after_batch_edits_is_plain_scan(spark, awkward_dir):
    location = create_scratch_score_table(spark, awkward_dir)
    requests_df = read_table(spark, awkward_dir, "student_requests")
    for edit in (
        score_edits.patch_records,
        score_edits.delete_records,
        score_edits.apply_calls,
    ):
        edit(requests_df, location)
        assert not re.search(
            "Join|Exchange|Union",
            get_physical_plan(score_table.read_scores(spark, location)),
        )


def test_small_micro_batch_does_not_shuffle_table_or_change_backlog(spark, sample_dir):
    ids = sorted(row[0] for row in read_rows(sample_dir, "students"))
    table = score_table.open_score_table(
        spark, create_scratch_score_table(spark, sample_dir)
    )

    def patch_scores(student_ids, first_seq):
        requests = [
            (seq, NOW, "PUT", key, '{"score": 1}')
            for seq, key in enumerate(student_ids, first_seq)
        ]
        with table.one_commit():
            score_edits.process_record_requests(
                table, create_df(spark, requests, STUDENT_REQUESTS), defer
            )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        patch_scores(ids[::5], first_seq=0)
        counts = get_shuffle_row_counts(
            lambda: patch_scores([ids[0], ids[-1]], first_seq=len(ids))
        )
    assert 0 < max(counts) < 100


@pytest.mark.parametrize(
    "name", ["students_patch", "students_update_non_null", "students_paged_export"]
)
def test_full_records_are_shuffled_once_without_broadcast(
    spark, sample_dir, as_if_large, name
):
    counts = get_shuffle_row_counts(lambda: QUERIES[name](spark, sample_dir))
    id_only_shuffles = 0 if name == "students_paged_export" else 1
    assert (
        sum(count >= len(read_rows(sample_dir, "students")) for count in counts)
        == 1 + id_only_shuffles
    )


def test_previews_apply_partial_window_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"row_number\(\), 5, Partial",
        get_physical_plan(QUERIES["faculty_previews"](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "low_score_listings",
        "page_requests",
        "rejected_request_recovery",
        "student_row_history",
    ],
)
def test_ordered_queries_avoid_single_partition_and_cartesian_product(
    spark, awkward_dir, as_if_large, name
):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    assert not re.search("SinglePartition|CartesianProduct|NestedLoopJoin|Python", plan)


@pytest.mark.parametrize(
    "name", ["frequent_subscribers_approx", "report_delay_quantiles_approx"]
)
def test_sketch_queries_do_not_coalesce_scan_partitions(spark, sample_dir, name):
    assert "Coalesce" not in get_physical_plan(QUERIES[name](spark, sample_dir))


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write synthetic records and requests that patch or delete every tenth record in scrambled order."""
    students = [
        (key, f"Ф{key}", "И", "Ф", "К", key % 101)
        for key in range(1, LARGE_ROW_COUNT + 1)
    ]
    operations = [("PUT", '{"score": 1}'), ("DELETE", None), ("PUT", '{"course": "Л"}')]
    request_specs = [
        (seq, *operations[seq % 3], seq * 7910 % LARGE_ROW_COUNT)
        for seq in range(LARGE_ROW_COUNT // 10)
    ]
    requests = [
        (seq, NOW, method, key, body) for seq, method, body, key in request_specs
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("busy"), students=students, student_requests=requests
    )


def assert_table_not_shuffled(spark, data_dir, name, broadcast_limit="2k"):
    results = []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        counts = get_shuffle_row_counts(
            lambda: results.append(QUERIES[name](spark, data_dir)) or results[0]
        )
    assert 0 < max(counts) < LARGE_ROW_COUNT / 2
    assert_same_rows(results[0], run_sql(data_dir, duckdb_sql(name))[1])


def test_request_stream_avoids_table_shuffle_when_ids_exceed_broadcast_limit(
    spark, busy_dir
):
    assert_table_not_shuffled(spark, busy_dir, "students_service_stream")


def test_cycle_avoids_table_shuffle_when_ids_exceed_broadcast_limit(spark, busy_dir):
    assert_table_not_shuffled(spark, busy_dir, "students_service_end_to_end")


def test_merge_avoids_table_shuffle_when_ids_exceed_broadcast_limit(spark, busy_dir):
    assert_table_not_shuffled(spark, busy_dir, "students_service_merge")


def test_cycle_avoids_table_shuffle_when_ids_far_exceed_broadcast_limit(
    spark, busy_dir
):
    assert_table_not_shuffled(
        spark, busy_dir, "students_service_end_to_end", broadcast_limit="64"
    )


def test_merge_avoids_table_shuffle_when_ids_far_exceed_broadcast_limit(
    spark, busy_dir
):
    assert_table_not_shuffled(
        spark, busy_dir, "students_service_merge", broadcast_limit="64"
    )


def test_merge_avoids_table_shuffle_when_auto_broadcast_is_disabled(spark, busy_dir):
    assert_table_not_shuffled(
        spark, busy_dir, "students_service_merge", broadcast_limit="-1"
    )


@pytest.mark.parametrize("name", ["students_service_merge", "students_service_replies"])
@pytest.mark.parametrize(
    ("broadcast_limit", "regrouped"), [("10MB", True), ("2k", False)]
)
def test_matched_records_are_shuffled_separately_only_under_broadcast_limit(
    spark, tmp_path, name, broadcast_limit, regrouped
):
    # Synthetic records and requests; 700 of the 1,000 requested ids exist.
    students = [(key, f"Ф{key}", "И", "Ф", "К", key % 101) for key in range(300, 2000)]
    requests = [
        (key, NOW, "GET" if key % 2 else "PUT", key, '{"score": 1}')
        for key in range(1000)
    ]
    data_dir = write_data_folder(tmp_path, students=students, student_requests=requests)
    results = []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        counts = get_shuffle_row_counts(
            lambda: results.append(QUERIES[name](spark, data_dir)) or results[0]
        )
    assert (700 in counts) == regrouped
    assert_same_rows(results[0], run_sql(data_dir, duckdb_sql(name))[1])


@pytest.mark.parametrize(
    ("files_per_core", "large_files", "dealt_out"),
    [(8, 0, False), (8, 1, True), (2, 0, True)],
)
def test_raw_requests_are_repartitioned_only_for_few_or_skewed_files(
    spark, tmp_path, files_per_core, large_files, dealt_out
):
    cores = spark.sparkContext.defaultParallelism
    # Use hashes as synthetic bodies so the files stay large after compression.
    requests_df = spark.range(3000 * cores).select(
        col("id").alias("seq"), sha2(F.bin("id"), 512).alias("body")
    )
    file_counts = [files_per_core * cores, *[1] * large_files]
    for file_count in file_counts:
        requests_df.repartition(file_count).write.parquet(
            table_path(str(tmp_path), "student_requests"), mode="append"
        )
    loaded_df = read_for_parsing(spark, str(tmp_path), "student_requests")
    assert ("Exchange" in get_physical_plan(loaded_df)) == (dealt_out and cores > 1)
    assert_same_rows(
        loaded_df.select(requests_df.columns), requests_df.collect() * len(file_counts)
    )
