"""Verify the score jobs' side outputs and their behavior when rerun or interrupted.

All names are synthetic test data.
"""

import pytest
from pyspark.errors import AnalysisException

from gradedesk.operators.scores import selection, statistics
from gradedesk.plans import (
    score_cycle,
    score_edits,
    score_loads,
    score_table,
    single_records,
)
from gradedesk.plans.score_table import open_score_table, read_scores
from gradedesk.queries.catalog import QUERIES
from gradedesk.queries.sql import duckdb_sql
from gradedesk.schemas import (
    REPORT_REQUESTS,
    STUDENT_BATCHES,
    STUDENT_CHANGES,
    STUDENT_REQUESTS,
    STUDENTS,
)
from gradedesk.session import settings
from gradedesk.sources.csv_uploads import read_uploads
from gradedesk.sources.tables import read_table, table_path
from tests import brute_force
from tests.awkward_data import HEADER, NOW, VALID_RECORD, record_body
from tests.support import (
    assert_same_rows,
    create_df,
    read_rows,
    run_sql,
    stopped_before_commit,
    write_files,
)

EXISTING_ROWS = [(3, "А", "а", "Ф", "К", 10), (7, "Б", "б", "Ф", "К", 20)]
NEW_RECORD = tuple(VALID_RECORD.values())
UPLOAD_FILES = {
    "а+б 1.csv": f"{HEADER}\r\nВ,в,Ф,К,101\r\n\r\n,г,Ф,К,5",
    "б/nested.csv": '\N{BYTE ORDER MARK}Оценка,Курс,Факультет,Имя,Фамилия\n1,"К, ""2""",Ф,д,Д\n',
    "bad.csv": f"{HEADER}\nЕ,е,Ф,К,1\n\nЕ,е,Ф\nЕ,е,Ф,К,5.0\n",
    "semicolons.csv": HEADER.replace(",", ";") + "\nЖ;ж;Ф;К;1\n",
}
UPLOADED_RECORDS = [
    ("В", "в", "Ф", "К", 101),
    ("", "г", "Ф", "К", 5),
    ("Д", "д", "Ф", 'К, "2"', 1),
]


@pytest.fixture
def location(spark, tmp_path):
    table = open_score_table(spark, str(tmp_path / "scores"))
    table.append(create_df(spark, EXISTING_ROWS, STUDENTS))
    return table.location


@pytest.fixture
def csv_folder(tmp_path):
    return write_files(tmp_path / "мои uploads", UPLOAD_FILES)


def read_score_log(spark, location, name):
    return open_score_table(spark, location).read_log(name)


def make_student_requests(spark, *rows):
    return create_df(
        spark, [(seq, NOW, *row) for seq, row in enumerate(rows, 1)], STUDENT_REQUESTS
    )


def with_ids(records, first_id):
    return [(new_id, *record) for new_id, record in enumerate(records, first_id)]


def test_each_file_loads_atomically_using_its_header_and_gets_a_receipt(
    spark, csv_folder, location
):
    receipts = [
        ("а+б 1.csv", "loaded", 2, 2, 0, None),
        ("б/nested.csv", "loaded", 1, 1, 0, None),
        ("bad.csv", "bad_line", 3, 0, 2, 4),
        ("semicolons.csv", "missing_column", 1, 0, 0, None),
    ]
    assert_same_rows(score_loads.check_csv_folder(spark, csv_folder), receipts)
    assert_same_rows(score_loads.load_csv_folder(spark, csv_folder, location), receipts)
    assert_same_rows(
        read_score_log(spark, location, score_loads.LOAD_RECEIPTS), receipts
    )
    assert_same_rows(
        read_scores(spark, location), EXISTING_ROWS + with_ids(UPLOADED_RECORDS, 8)
    )


def test_file_split_across_partitions_preserves_line_order(spark, tmp_path, location):
    lines = [HEADER] + [
        "" if number % 7 == 0 or 500 < number < 5000 else f"А,а,Ф,К,{number}"
        for number in range(6000)
    ]
    folder = write_files(tmp_path / "uploads", {"long.csv": "\n".join(lines) + "\n"})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert_same_rows(
            read_uploads(spark, folder).select("line_no", "line_text"),
            enumerate(lines, 1),
        )
        score_loads.reload_csv_folder(spark, folder, location)
    scores = [int(line.split(",")[-1]) for line in lines[1:] if line]
    assert_same_rows(
        read_scores(spark, location).select("id", "score"), enumerate(scores, 1)
    )


def test_reload_is_idempotent_and_missing_folder_does_not_truncate_table(
    spark, csv_folder, location
):
    for _run in range(2):
        score_loads.reload_csv_folder(spark, csv_folder, location)
    with pytest.raises(AnalysisException):
        score_loads.reload_csv_folder(spark, csv_folder + "-mistyped", location)
    assert_same_rows(read_scores(spark, location), with_ids(UPLOADED_RECORDS, 1))


def test_checked_load_appends_valid_lines_and_quarantines_invalid_lines(
    spark, csv_folder, location
):
    score_loads.load_csv_folder_checked(spark, csv_folder, location)
    assert_same_rows(
        read_scores(spark, location),
        EXISTING_ROWS + with_ids([("Е", "е", "Ф", "К", 1), UPLOADED_RECORDS[2]], 8),
    )
    assert_same_rows(
        read_score_log(spark, location, score_loads.REJECTED_LINES),
        [
            ("а+б 1.csv", 2, "В,в,Ф,К,101", "out_of_range"),
            ("а+б 1.csv", 4, ",г,Ф,К,5", "bad_length"),
            ("bad.csv", 4, "Е,е,Ф", "short_line"),
            ("bad.csv", 5, "Е,е,Ф,К,5.0", "bad_score"),
            ("semicolons.csv", 2, "Ж;ж;Ф;К;1", "missing_column"),
        ],
    )


def test_null_rejects_whole_batch_on_append_but_only_its_record_on_insert(
    spark, location
):
    batches_df = create_df(
        spark,
        [(1, 9, *NEW_RECORD), (2, 9, None, *NEW_RECORD[1:]), (3, 4, *NEW_RECORD)],
        STUDENT_BATCHES,
    )
    score_edits.append_batches(batches_df, location)
    assert_same_rows(
        read_score_log(spark, location, score_edits.REJECTED_BATCHES), [(9, 2, 1)]
    )
    assert_same_rows(
        score_edits.insert_records(batches_df, location).select("seq", "id"),
        [(1, 9), (3, 10)],
    )
    assert_same_rows(
        read_score_log(spark, location, score_edits.REJECTED_RECORDS),
        [(2, None, *NEW_RECORD[1:])],
    )
    assert_same_rows(
        read_scores(spark, location), EXISTING_ROWS + with_ids([NEW_RECORD] * 3, 8)
    )


def test_created_records_are_stored_under_returned_ids(spark, location):
    created_df = score_edits.create_records(
        make_student_requests(spark, ("POST", None, "{"), ("POST", 3, record_body())),
        location,
    )
    assert_same_rows(created_df.select("seq", "id"), [(1, None), (2, 8)])
    assert_same_rows(read_scores(spark, location), [*EXISTING_ROWS, (8, *NEW_RECORD)])
    rejected_df = read_score_log(spark, location, score_edits.REJECTED_REQUESTS)
    assert_same_rows(
        rejected_df.select("seq", "body", "errors"), [(1, "{", [("body", "malformed")])]
    )


def test_every_patch_and_correction_logs_an_outcome(spark, location):
    patches_df = make_student_requests(
        spark,
        ("PUT", 99, '{"score": 101}'),
        ("PUT", 99, '{"score": null}'),
        ("PUT", 3, '{"score": 1, "course": null}'),
        ("PUT", 3, "{}"),
    )
    score_edits.patch_records(patches_df, location)
    outcomes_df = read_score_log(spark, location, score_edits.PATCH_OUTCOMES).select(
        "seq", "outcome"
    )
    assert_same_rows(
        outcomes_df, enumerate(["invalid", "not_found", "null_violation", "applied"], 1)
    )

    changes = [(1, 3, "", None, None, None, 0)] * 2 + [
        (2, None, *NEW_RECORD),
        (3, 99, *NEW_RECORD),
    ]
    score_edits.correct_records(create_df(spark, changes, STUDENT_CHANGES), location)
    outcomes_df = read_score_log(
        spark, location, score_edits.CORRECTION_OUTCOMES
    ).select("seq", "found")
    assert_same_rows(outcomes_df, [(1, True), (2, False), (3, False)])
    assert_same_rows(
        read_scores(spark, location), [(3, "", "а", "Ф", "К", 0), EXISTING_ROWS[1]]
    )


def test_single_records_are_added_updated_and_removed(spark, location):
    assert_same_rows(single_records.remove_record(spark, location, 7), [(7, True)])
    assert_same_rows(single_records.remove_record(spark, location, 7), [(7, False)])
    assert_same_rows(
        single_records.add_record(spark, location, *NEW_RECORD), [(4, *NEW_RECORD)]
    )
    assert_same_rows(
        single_records.update_record(spark, location, 4, score=0),
        [(4, *NEW_RECORD[:-1], 0)],
    )
    assert_same_rows(single_records.update_record(spark, location, 7, score=0), [])


def test_ids_reset_after_table_is_cleared(spark, location):
    post_request = ("POST", None, record_body())
    score_edits.apply_calls(make_student_requests(spark, post_request), location)
    score_table.clear_scores(spark, location)
    score_edits.apply_calls(
        make_student_requests(spark, post_request, post_request), location
    )
    assert_same_rows(read_scores(spark, location), [(1, *NEW_RECORD)])


def test_interrupted_delete_leaves_table_unchanged(spark, location):
    with stopped_before_commit(location):
        score_edits.delete_records(
            make_student_requests(spark, ("DELETE", 3, None)), location
        )
    assert_same_rows(read_scores(spark, location), EXISTING_ROWS)


def test_request_log_is_applied_exactly_once_when_interrupted_replayed_or_extended(
    spark, location
):
    request_log = [
        ("POST", None, record_body()),
        ("DELETE", 8, None),
        ("GET", 8, None),
        ("PUT", 3, '{"score": 0}'),
    ]
    with stopped_before_commit(location):
        score_edits.apply_calls(
            make_student_requests(spark, *request_log[:3]), location
        )
    assert_same_rows(read_scores(spark, location), EXISTING_ROWS)
    for rows in (
        request_log,
        request_log,
        [*request_log, ("POST", None, record_body()), ("HEAD", 3, None)],
    ):
        score_edits.apply_calls(make_student_requests(spark, *rows), location)
    assert_same_rows(
        read_scores(spark, location),
        [(3, "А", "а", "Ф", "К", 0), EXISTING_ROWS[1], (9, *NEW_RECORD)],
    )
    rejected_df = read_score_log(spark, location, score_edits.REJECTED_REQUESTS).select(
        "seq", "outcome"
    )
    assert_same_rows(rejected_df, [(3, "not_found"), (6, "ignored")])


def test_late_request_is_quarantined_once(spark, location):
    def make_post_requests(*seqs):
        return create_df(
            spark,
            [(seq, NOW, "POST", None, record_body(score=seq)) for seq in seqs],
            STUDENT_REQUESTS,
        )

    for seqs in ([10], [5, 11], [5, 10, 11]):
        score_edits.apply_calls(make_post_requests(*seqs), location)
    assert_same_rows(
        read_scores(spark, location).filter("id > 7").select("id", "score"),
        [(8, 10), (9, 11)],
    )
    assert_same_rows(
        read_score_log(spark, location, score_edits.LATE_REQUESTS),
        make_post_requests(5),
    )


@pytest.mark.parametrize(
    "log",
    [
        score_loads.LOAD_RECEIPTS,
        score_edits.PATCH_OUTCOMES,
        score_edits.CORRECTION_OUTCOMES,
    ],
)
def test_interrupted_job_logs_nothing_and_rerun_logs_one_outcome_per_input(
    spark, csv_folder, location, log
):
    patch_df = make_student_requests(spark, ("PUT", 3, '{"score": 0}'))
    change_df = create_df(spark, [(1, 3, *NEW_RECORD)], STUDENT_CHANGES)
    job, input_count = {
        score_loads.LOAD_RECEIPTS: (
            lambda: score_loads.load_csv_folder(spark, csv_folder, location),
            len(UPLOAD_FILES),
        ),
        score_edits.PATCH_OUTCOMES: (
            lambda: score_edits.patch_records(patch_df, location),
            1,
        ),
        score_edits.CORRECTION_OUTCOMES: (
            lambda: score_edits.correct_records(change_df, location),
            1,
        ),
    }[log]
    with stopped_before_commit(location):
        job()
    assert_same_rows(read_scores(spark, location), EXISTING_ROWS)
    assert not open_score_table(spark, location).has_log(log)
    job()
    assert read_score_log(spark, location, log).count() == input_count
    assert sorted(read_scores(spark, location).collect()) != EXISTING_ROWS


def test_log_replay_matches_sequential_request_processing(
    spark, awkward_dir, as_if_large
):
    replies, expected_rows = brute_force.replay_requests(
        read_rows(awkward_dir, "students"), read_rows(awkward_dir, "student_requests")
    )
    assert len({outcome for _seq, outcome, *_record in replies}) == 8
    assert_same_rows(QUERIES["students_service_replies"](spark, awkward_dir), replies)
    assert_same_rows(
        QUERIES["students_service_merge"](spark, awkward_dir), expected_rows
    )


def test_restarted_cycle_resumes_without_duplicate_load(spark, awkward_dir, tmp_path):
    location = str(tmp_path / "cycle")

    def run_cycle():
        lines_df, requests_df = (
            read_table(spark, awkward_dir, name)
            for name in ("score_csv_lines", "student_requests")
        )
        return score_cycle.run_cycle(
            table_path(awkward_dir, "students"), lines_df, requests_df, location
        )

    for _stage in ("loaded", "changed"):
        with stopped_before_commit(location, after=2):
            run_cycle()
    _columns, expected = run_sql(awkward_dir, duckdb_sql("students_service_end_to_end"))
    assert_same_rows(run_cycle(), expected)
    assert_same_rows(run_cycle(), expected)


def test_export_contains_each_record_once_with_page_and_position(
    spark, awkward_dir, tmp_path
):
    score_table.export_pages(
        read_table(spark, awkward_dir, "students"), str(tmp_path / "pages")
    )
    records = sorted(read_rows(awkward_dir, "students"))
    expected = [
        (*record, index // 100 * 100, index % 100 + 1)
        for index, record in enumerate(records)
    ]
    assert_same_rows(
        spark.read.json(str(tmp_path / "pages")).select(
            *STUDENTS.names, "page_skip", "item_no"
        ),
        expected,
    )


def test_rejected_page_requests_are_reported(spark, location, tmp_path):
    page_args = [(-1, None), (0, 1001), (1, None)]
    requests_df = create_df(
        spark,
        [(n, "page", None, None, None, *pair) for n, pair in enumerate(page_args)],
        REPORT_REQUESTS,
    )
    pages_df = score_table.serve_pages(
        read_scores(spark, location), requests_df, str(tmp_path / "refused")
    )
    assert_same_rows(pages_df, [(2, 1, *EXISTING_ROWS[1])])
    rejected_df = spark.read.json(str(tmp_path / "refused")).select(
        "request_id", "refusal"
    )
    assert_same_rows(rejected_df, [(0, "negative_skip"), (1, "bad_limit")])


@pytest.mark.parametrize(
    ("skip", "limit"), [(0, 1), (150, 1000), (12_345, 7), (29_990, 100), (2**40, 100)]
)
def test_page_returns_expected_rows_at_any_offset(spark, sample_dir, skip, limit):
    actual = selection.page(
        read_table(spark, sample_dir, "students"), skip, limit
    ).collect()
    assert actual == sorted(read_rows(sample_dir, "students"))[skip : skip + limit]


def test_out_of_range_arguments_are_rejected(spark):
    students_df = create_df(spark, EXISTING_ROWS, STUDENTS)
    for kwargs in ({"skip": -1}, {"limit": 0}, {"limit": 1001}):
        with pytest.raises(ValueError, match=next(iter(kwargs))):
            selection.page(students_df, **kwargs)
    for threshold in (-1, 101):
        with pytest.raises(ValueError, match="threshold"):
            selection.low_scores(students_df, "К", threshold)


def test_zero_average_is_distinguished_from_unknown_faculty(spark):
    students_df = create_df(spark, [(1, "А", "а", "Ф", "К", 0)], STUDENTS)
    assert_same_rows(
        statistics.faculty_average(students_df, "Ф"), [("Ф", True, 1, 0.0, 0.0)]
    )
    assert_same_rows(
        statistics.faculty_average(students_df, "ф"), [("ф", False, 0, None, 0.0)]
    )
