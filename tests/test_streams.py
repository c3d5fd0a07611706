"""Verify that a stream restarted after a mid-batch crash produces the same result as an uninterrupted run."""

import itertools
import json

import pytest

from gradedesk.plans import score_edits, score_loads, single_records
from gradedesk.queries.catalog import QUERIES
from gradedesk.queries.scores.inputs import create_scratch_score_table
from gradedesk.queries.sql import duckdb_sql
from gradedesk.schemas import SCORE_FIELDS, STUDENT_REQUESTS
from gradedesk.sources.landing import CORRUPT_LINES
from gradedesk.sources.net_changes import current_rows
from gradedesk.sources.stored_table import StoredTable
from gradedesk.sources.tables import read_table
from gradedesk.streaming import appeals, scores
from gradedesk.streaming.replay import (
    Replay,
    assign_delivery_by_range,
    assign_delivery_by_hash,
)
from tests import brute_force
from tests.awkward_data import NOW, VALID_RECORD, record_body
from tests.support import (
    assert_same_rows,
    create_df,
    read_rows,
    run_sql,
    stopped_before_commit,
    write_files,
)


def with_crash_and_restart(stream_job, location):
    """Wrap `stream_job` so its second run crashes just before committing to `location`, then restarts."""
    start_counter = itertools.count(1)

    def start_stream(spark, **kwargs):
        if next(start_counter) == 2:
            with stopped_before_commit(location):
                stream_job(spark, **kwargs).awaitTermination()
        return stream_job(spark, **kwargs)

    return start_stream


@pytest.fixture
def expected(awkward_dir):
    return lambda name: run_sql(awkward_dir, duckdb_sql(name))[1]


@pytest.fixture
def scattered(spark, awkward_dir):
    return lambda name, key: Replay.of_records(
        read_table(spark, awkward_dir, name), assign_delivery_by_hash(key, deliveries=2)
    )


def test_intake_stream_recovers_from_crash(spark, scattered, expected, tmp_path):
    store_path = str(tmp_path / "store")
    quarantine_path = str(tmp_path / "quarantine")
    job = with_crash_and_restart(appeals.stream_intake, store_path)
    scattered("appeal_requests", "request_id").run(
        job, store=store_path, quarantine=quarantine_path
    )
    assert_same_rows(
        StoredTable(spark, store_path).read().drop("appeal_id"),
        expected("accepted_appeals"),
    )
    errors_df = (
        StoredTable(spark, quarantine_path)
        .read()
        .selectExpr("request_id", "inline(errors)")
    )
    assert_same_rows(errors_df, expected("appeals_quarantine"))


def test_hourly_counts_stream_recovers_from_crash(spark, scattered, expected, tmp_path):
    location = str(tmp_path / "counts")
    job = with_crash_and_restart(appeals.stream_hourly_counts, location)
    scattered("appeal_requests", "request_id").run(job, location=location)
    assert_same_rows(
        current_rows(StoredTable(spark, location)),
        expected("issue_hourly_counts_stream"),
    )


def test_episodes_stream_recovers_from_crash(spark, scattered, expected, tmp_path):
    location = str(tmp_path / "episodes")
    scattered("appeals", "appeal_id").run(
        with_crash_and_restart(appeals.stream_episodes, location), location=location
    )
    assert_same_rows(
        current_rows(StoredTable(spark, location)), expected("appeal_episodes_stream")
    )


def test_corrections_stream_and_summary_recover_from_crash(
    spark, awkward_dir, scattered, expected, tmp_path
):
    location = create_scratch_score_table(spark, awkward_dir)
    summary_path = str(tmp_path / "summary")
    job = with_crash_and_restart(scores.stream_corrections, location)
    scattered("student_changes", "seq").run(
        job, location=location, faculty_summary=summary_path
    )
    assert_same_rows(
        current_rows(StoredTable(spark, location)), expected("students_update_stream")
    )
    assert_same_rows(
        StoredTable(spark, summary_path).read().drop("score_total"),
        expected("faculty_average_stream"),
    )


def test_running_stream_updates_summary_after_each_file(spark, tmp_path):
    location = str(tmp_path / "scores")
    summary_path = str(tmp_path / "summary")
    single_records.add_record(spark, location, **VALID_RECORD)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    checkpoint_dir = str(tmp_path / "progress")
    stream = scores.stream_corrections(
        spark,
        str(landing_dir),
        location,
        checkpoint_dir,
        "100 milliseconds",
        1,
        summary_path,
    )
    try:
        for change, expected_summary in [
            ({"seq": 2, "score": 0}, ("Ф", 1, 0, 0.0)),
            ({"seq": 1, "score": 50, "faculty": "Я"}, ("Я", 1, 0, 0.0)),
        ]:
            staging_file = tmp_path / "draft"
            staging_file.write_text(json.dumps(change | {"student_id": 1}))
            staging_file.rename(landing_dir / f"{change['seq']}.json")
            # The first call may return based on a directory listing that started just before the file arrived.
            stream.processAllAvailable()
            stream.processAllAvailable()
            assert_same_rows(
                StoredTable(spark, summary_path).read(), [expected_summary]
            )
    finally:
        stream.stop()


def test_request_stream_recovers_from_crash(spark, awkward_dir):
    location = create_scratch_score_table(spark, awkward_dir)
    requests_df = read_table(spark, awkward_dir, "student_requests")
    replay = Replay.of_records(
        requests_df, assign_delivery_by_range(requests_df, "seq", deliveries=2)
    )
    replay.run(with_crash_and_restart(scores.stream_calls, location), location=location)

    replies, expected_rows = brute_force.replay_requests(
        read_rows(awkward_dir, "students"), read_rows(awkward_dir, "student_requests")
    )
    assert_same_rows(current_rows(StoredTable(spark, location)), expected_rows)
    rejected_df = (
        StoredTable(spark, location)
        .read_log(score_edits.REJECTED_REQUESTS)
        .select("seq", "outcome")
    )
    success_outcomes = ("created", "applied", "deleted", "found")
    assert_same_rows(
        rejected_df,
        [
            (seq, outcome)
            for seq, outcome, *_record in replies
            if outcome not in success_outcomes
        ],
    )
    assert StoredTable(spark, location).read_log(score_edits.LATE_REQUESTS).isEmpty()


def test_late_request_is_quarantined(spark, tmp_path):
    location = str(tmp_path / "scores")
    requests_df = create_df(
        spark,
        [(seq, NOW, "POST", None, record_body(score=seq)) for seq in (1, 2)],
        STUDENT_REQUESTS,
    )
    Replay.of_records(requests_df, -requests_df.seq).run(
        scores.stream_calls, location=location
    )
    table = StoredTable(spark, location)
    assert_same_rows(current_rows(table).select("id", "score"), [(1, 2)])
    assert_same_rows(
        table.read_log(score_edits.LATE_REQUESTS), requests_df.filter("seq = 1")
    )


@pytest.mark.parametrize(
    "job", [scores.stream_calls, scores.stream_corrections, appeals.stream_episodes]
)
def test_corrupt_lines_are_quarantined_and_valid_lines_are_processed(
    spark, tmp_path, job
):
    # One synthetic line that is valid as a request, a correction and an appeal, plus a deliberately truncated copy.
    fields = {
        "seq": 1,
        "student_id": 1,
        "http_method": "PUT",
        "body": '{"score": 1}',
        "score": 1,
    }
    line = json.dumps(
        fields | {"phone": "8", "issues": [], "created_at": NOW.isoformat()}
    )
    landing_dir = write_files(
        tmp_path / "landing", {"1.json": "\n".join([line[:30], line, "{}"])}
    )
    location = str(tmp_path / "table")
    if job is not appeals.stream_episodes:
        single_records.add_record(spark, location, **VALID_RECORD)
    job(spark, landing_dir, location, str(tmp_path / "progress")).awaitTermination()

    table = StoredTable(spark, location)
    assert_same_rows(table.read_log(CORRUPT_LINES), [(line[:30],), ("{}",)])
    assert_same_rows(
        current_rows(table).select(
            "appeal_count" if job is appeals.stream_episodes else "score"
        ),
        [(1,)],
    )
    assert ("RocksDB" in (tmp_path / "progress/offsets/0").read_text()) == (
        job is scores.stream_corrections
    )


def test_csv_upload_stream_recovers_from_crash(spark, awkward_dir, tmp_path):
    location = str(tmp_path / "scores")
    lines = read_rows(awkward_dir, "score_csv_lines")
    replay = Replay.of_uploads(
        read_table(spark, awkward_dir, "score_csv_lines"),
        assign_delivery_by_hash("file_id", deliveries=2),
    )
    replay.run(
        with_crash_and_restart(scores.stream_csv_uploads, location), location=location
    )

    table = StoredTable(spark, location)
    records = brute_force.loadable_records(lines)
    assert_same_rows(
        table.read().select(*SCORE_FIELDS), [record[2:] for record in records]
    )
    assert_same_rows(table.read().select("id"), zip(range(1, len(records) + 1)))
    assert table.read_log(score_loads.LOAD_RECEIPTS).count() == len(
        {line[0] for line in lines}
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_streamed_files_get_consecutive_ids_in_line_order(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    inserted_rows = sorted(
        QUERIES["scores_csv_load_stream"](spark, data_dir).collect(),
        key=lambda row: row.id,
    )
    records = brute_force.loadable_records(read_rows(data_dir, "score_csv_lines"))
    file_order = list(dict.fromkeys(row.file_id for row in inserted_rows))
    records.sort(key=lambda record: file_order.index(record[0]))
    first_id = max((row[0] for row in read_rows(data_dir, "students")), default=0) + 1
    assert inserted_rows == [
        (*record[:2], new_id, *record[2:])
        for new_id, record in enumerate(records, first_id)
    ]
