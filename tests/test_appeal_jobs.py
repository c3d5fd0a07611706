"""Tests for the appeal jobs: stored output, idempotency and crash recovery.

All people, numbers and addresses are fictitious, and malformed input is intentional.
"""

import json
import re

import pytest
from pyspark.sql.functions import col

from gradedesk.plans import appeal_store, subscriber_directory
from gradedesk.queries.catalog import QUERIES
from gradedesk.queries.sql import duckdb_sql
from gradedesk.schemas import APPEALS, STORED_APPEALS
from gradedesk.sources.stored_table import StoredTable
from gradedesk.sources.tables import read_table
from tests.awkward_data import MAIL, NETWORK, NOW, appeal_body
from tests.support import (
    assert_same_rows,
    read_rows,
    run_sql,
    stopped_before_commit,
    write_files,
)

UUID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def quarantine(tmp_path):
    return str(tmp_path / "quarantine")


def make_request_line(request_id, body):
    return (
        json.dumps(
            {"request_id": request_id, "received_at": NOW.isoformat(), "body": body}
        )
        + "\n"
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", ["appeals_intake", "appeals_intake_stream"])
def test_stores_each_valid_request_with_unique_id(
    request, spark, far_time_zone, name, folder
):
    data_dir = request.getfixturevalue(folder)
    ingested_df = QUERIES[name](spark, data_dir)
    assert ingested_df.schema == STORED_APPEALS
    assert_same_rows(
        ingested_df.drop("appeal_id"),
        run_sql(data_dir, duckdb_sql("accepted_appeals"))[1],
    )
    appeal_ids = [appeal.appeal_id for appeal in ingested_df.collect()]
    assert len(set(appeal_ids)) == len(appeal_ids)
    assert all(map(UUID.fullmatch, appeal_ids))


def test_accepted_and_quarantined_requests_reconcile_with_input(
    spark, awkward_dir, quarantine, caplog
):
    caplog.set_level("INFO", "gradedesk")
    for _run in range(2):
        appeal_store.quarantine_rejected(
            read_table(spark, awkward_dir, "appeal_requests"), quarantine
        )
    requests = read_rows(awkward_dir, "appeal_requests")
    accepted_ids = {
        row[0] for row in run_sql(awkward_dir, duckdb_sql("accepted_appeals"))[1]
    }
    rejected_rows = [row for row in requests if row[0] not in accepted_ids]
    assert_same_rows(
        StoredTable(spark, quarantine).read().drop("errors"), rejected_rows
    )
    assert (
        f"{len(requests)} requests: {len(accepted_ids)} accepted, {len(rejected_rows)} rejected"
        in caplog.messages
    )


def test_stores_ingested_appeals_as_plain_json_lines(
    spark, tmp_path, store, quarantine
):
    landing_dir = write_files(
        tmp_path / "landing", {"1.json": make_request_line(1, appeal_body())}
    )
    appeal = appeal_store.run_intake(spark, landing_dir, store, quarantine).first()
    [line] = [
        line
        for path in tmp_path.glob("store/data/**/*.json")
        for line in path.read_text("utf-8").splitlines()
    ]
    assert "Ёлкина" in line
    assert json.loads(line) == {
        "request_id": 1,
        "appeal_id": appeal.appeal_id,
        "lastname": "Ёлкина",
        "firstname": "Яна",
        "birth_date": "1990-06-15",
        "phone": "+70005550100",
        "email": "Yana@example.org",
        "issues": [MAIL, NETWORK],
        "issue_datetime": "2023-03-01T07:00:00.000000",
        "created_at": "2023-03-12T02:30:00.000000",
    }


def test_stores_timestamp_shifted_before_year_one_by_utc_offset(
    spark, tmp_path, store, quarantine
):
    line = make_request_line(1, appeal_body(issue_datetime="0001-01-01T00:00+03:00"))
    ingested_df = appeal_store.run_intake(
        spark, write_files(tmp_path / "landing", {"1.json": line}), store, quarantine
    )
    assert_same_rows(
        ingested_df.select(col("issue_datetime").cast("string")),
        [("0000-12-31 21:00:00",)],
    )


def test_intake_supports_international_email_validation(
    spark, tmp_path, store, quarantine
):
    lines = [
        make_request_line(n, appeal_body(email=email))
        for n, email in enumerate(["Яна <я@ПРИМЕР.рф>", "a@b.test"])
    ]
    landing_dir = write_files(tmp_path / "landing", {"1.json": "".join(lines)})
    ingested_df = appeal_store.run_intake(
        spark, landing_dir, store, quarantine, international_emails=True
    )
    assert_same_rows(ingested_df.select("email"), [("я@пример.рф",)])
    assert StoredTable(spark, quarantine).read().first().errors == [
        ("email", "reserved_domain")
    ]


def test_intake_stores_requests_exactly_once_after_crash(
    spark, tmp_path, store, quarantine
):
    malformed_lines = [
        '{"request_id": 3, "rece',
        json.dumps({"request_id": 4, "body": appeal_body()}),
    ]
    first_batch = (
        make_request_line(1, appeal_body())
        + make_request_line(2, appeal_body(phone=""))
        + "\n".join(malformed_lines)
    )
    landing_dir = write_files(tmp_path / "landing", {"1.json": first_batch})
    with stopped_before_commit(store):
        appeal_store.run_intake(spark, landing_dir, store, quarantine)
    retry_rows = appeal_store.run_intake(
        spark, landing_dir, store, quarantine
    ).collect()
    write_files(tmp_path / "landing", {"2.json": make_request_line(5, appeal_body())})
    incremental_rows = appeal_store.run_intake(
        spark, landing_dir, store, quarantine
    ).collect()

    assert [appeal.request_id for appeal in retry_rows + incremental_rows] == [1, 5]
    assert_same_rows(StoredTable(spark, store).read(), retry_rows + incremental_rows)
    assert_same_rows(
        StoredTable(spark, quarantine).read().select("request_id", "body", "errors"),
        [
            (2, appeal_body(phone=""), [("phone", "bad_format")]),
            (None, malformed_lines[0], [("request", "malformed")]),
            (4, appeal_body(), [("request", "malformed")]),
        ],
    )


def test_intake_deduplicates_requests_without_reading_stored_json(
    spark, tmp_path, store, quarantine
):
    lines = make_request_line(1, appeal_body()) + make_request_line(2, "{")
    landing_dir = write_files(tmp_path / "landing", {"1.json": lines, "2.json": lines})
    assert_same_rows(
        appeal_store.run_intake(spark, landing_dir, store, quarantine).select(
            "request_id"
        ),
        [(1,)],
    )
    assert StoredTable(spark, quarantine).read().count() == 1

    stored_files = [
        *tmp_path.glob("store/data/**/*.json"),
        *tmp_path.glob("quarantine/data/**/*.json"),
    ]
    assert len(stored_files) >= 2
    for path in stored_files:
        path.write_text("reading this would fail")
    write_files(
        tmp_path / "landing", {"3.json": lines + make_request_line(3, appeal_body())}
    )
    assert_same_rows(
        appeal_store.run_intake(spark, landing_dir, store, quarantine).select(
            "request_id"
        ),
        [(3,)],
    )


def test_point_lookup_of_ingested_appeal_reads_one_bucket(
    spark, awkward_dir, store, quarantine
):
    appeal_store.store_appeals(read_table(spark, awkward_dir, "appeals"), store)
    appeal = appeal_store.ingest_requests(
        read_table(spark, awkward_dir, "appeal_requests"), store, quarantine
    ).first()
    all_files = StoredTable(spark, store).read().inputFiles()
    for appeal_id, expected in (
        (appeal.appeal_id, [appeal]),
        (appeal.appeal_id.upper(), []),
    ):
        fetched_df = appeal_store.fetch_appeal(spark, store, appeal_id)
        assert_same_rows(fetched_df, expected)
        assert len(fetched_df.inputFiles()) <= 2 < len(all_files) / 10


def test_legacy_folder_import_is_idempotent(spark, tmp_path, store, quarantine):
    document = appeal_body(appeal_id="один", created_at="2023-03-02").replace(
        ", ", ",\n"
    )
    files = {
        "appeal_один.json": document,
        "appeal_один (1).json": document,
        "notes.txt": "позвонить",
    }
    files |= {"empty+%20.json": "", "_hidden.json": ""}
    legacy_dir = write_files(tmp_path / "old", files)
    for outcome in ("imported", "present"):
        outcomes_df = appeal_store.import_folder(
            spark, legacy_dir, store, quarantine
        ).select("file_name", "outcome")
        assert_same_rows(
            outcomes_df,
            zip(files, [outcome, "misnamed", *["unreadable"] * 3], strict=True),
        )
        appeals_df = StoredTable(spark, store).read()
        assert_same_rows(
            appeals_df.select("appeal_id", "phone"), [("один", "+7 (000) 555-01-00")]
        )
        assert_same_rows(
            StoredTable(spark, quarantine).read().drop("outcome"),
            list(files.items())[1:],
        )


def test_stored_json_fields_match_appeals_schema(spark, awkward_dir, tmp_path, store):
    appeal_store.store_appeals(read_table(spark, awkward_dir, "appeals"), store)
    lines = [
        line
        for path in tmp_path.glob("store/data/*/bucket=*/*.json")
        for line in path.read_bytes().splitlines()
    ]
    assert {tuple(json.loads(line)) for line in lines} == {tuple(APPEALS.names)}


def test_overlapping_and_interrupted_upserts_count_each_request_once(
    spark, awkward_dir, tmp_path
):
    location = str(tmp_path / "directory")
    appeals_df, requests_df = (
        read_table(spark, awkward_dir, name) for name in ("appeals", "appeal_requests")
    )
    subscriber_directory.build_directory(appeals_df, location)
    with stopped_before_commit(location):
        subscriber_directory.upsert_requests(
            requests_df.filter(col("request_id") > 50), location
        )
    subscriber_directory.upsert_requests(
        requests_df.filter(col("request_id") < 100), location
    )
    subscriber_directory.build_directory(appeals_df, location)
    subscriber_directory.upsert_requests(requests_df, location)
    _columns, expected = run_sql(awkward_dir, duckdb_sql("subscriber_directory_upsert"))
    assert_same_rows(subscriber_directory.read_directory(spark, location), expected)
