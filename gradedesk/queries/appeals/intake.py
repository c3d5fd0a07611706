"""Queries that ingest appeals in batch or streaming mode and read them back."""

from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, lit, struct

from gradedesk.functions.times import epoch_micros
from gradedesk.operators.appeals import archive
from gradedesk.plans import appeal_store, subscriber_directory
from gradedesk.schemas import APPEALS
from gradedesk.sources.json_lines import write_json_lines
from gradedesk.sources.tables import read_for_parsing, read_table, table_path
from gradedesk.streaming.appeals import stream_intake
from gradedesk.streaming.replay import Replay, assign_delivery_by_hash
from gradedesk.workspace import create_scratch_folder


def appeals_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all requests to a landing folder, ingest them, and return receipts for the valid ones."""
    folder = create_scratch_folder(spark, "intake")
    write_json_lines(
        read_for_parsing(spark, data_dir, "appeal_requests"), f"{folder}/landing"
    )
    return appeal_store.run_intake(
        spark, f"{folder}/landing", f"{folder}/store", f"{folder}/quarantine"
    )


def appeals_intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the requests as a stream that is stopped and resumed, and return the stored appeals."""
    folder = create_scratch_folder(spark, "intake")
    replay = Replay.of_records(
        read_for_parsing(spark, data_dir, "appeal_requests"),
        assign_delivery_by_hash("request_id"),
    )
    replay.run(
        stream_intake, store=f"{folder}/store", quarantine=f"{folder}/quarantine"
    )
    return appeal_store.open_appeal_store(spark, f"{folder}/store").read()


def appeals_intake_incremental(
    spark: SparkSession, data_dir: str, first_run_until: str = "2024-01-15"
) -> DataFrame:
    """Ingest requests before the cutoff into an existing store, rerun on all requests, and return daily counts."""
    folder = create_scratch_folder(spark, "intake")
    store = f"{folder}/store"
    quarantine = f"{folder}/quarantine"
    appeal_store.open_appeal_store(
        spark, store, start_from=table_path(data_dir, "appeals")
    )
    requests = read_for_parsing(spark, data_dir, "appeal_requests")
    first_batch = requests.filter(
        col("received_at") < lit(first_run_until).cast("timestamp_ntz")
    )
    appeal_store.ingest_requests(first_batch, store, quarantine)
    appeal_store.ingest_requests(requests, store, quarantine)
    return archive.compute_daily_totals(
        appeal_store.open_appeal_store(spark, store).read()
    )


def appeals_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected requests and read back every field that failed validation."""
    requests = read_for_parsing(spark, data_dir, "appeal_requests")
    return appeal_store.quarantine_rejected(
        requests, create_scratch_folder(spark, "quarantine")
    )


def appeals_json_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the appeals to a JSON store and read them back."""
    stored = appeal_store.store_appeals(
        read_table(spark, data_dir, "appeals"), create_scratch_folder(spark, "appeals")
    )
    return stored.select(APPEALS.names)


def appeals_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each lookup from a JSON store, returning the matching appeal or a not-found result."""
    store = create_scratch_folder(spark, "appeals")
    appeal_store.store_appeals(read_table(spark, data_dir, "appeals"), store)
    return appeal_store.fetch_appeals(
        read_table(spark, data_dir, "appeal_lookups"), store
    )


def appeal_fetch_one(
    spark: SparkSession, data_dir: str, first_append_until: str = "2023-12-01"
) -> DataFrame:
    """Populate a JSON store in two appends, then look up the oldest and newest appeals and two invalid ids."""
    store = create_scratch_folder(spark, "appeals")
    appeals = read_table(spark, data_dir, "appeals")
    is_before_cutoff = col("created_at") < lit(first_append_until).cast("timestamp_ntz")
    for predicate in (is_before_cutoff, ~is_before_cutoff):
        appeal_store.store_appeals(appeals.filter(predicate), store)

    boundary_id_exprs = (
        F.min(struct(sign * epoch_micros(col("created_at")), "appeal_id"))["appeal_id"]
        for sign in (1, -1)
    )
    oldest_id, newest_id = appeals.agg(*boundary_id_exprs).first()
    lookup_ids = {"unknown": "no-such-appeal"}
    if oldest_id is not None:
        lookup_ids |= {
            "oldest": oldest_id,
            "newest": newest_id,
            "padded": f"{oldest_id} ",
        }

    def run_lookup(label: str, appeal_id: str) -> DataFrame:
        return appeal_store.fetch_appeal(spark, store, appeal_id).agg(
            lit(label).alias("call"),
            lit(appeal_id).alias("appeal_id"),
            (count("*") > 0).alias("found"),
            *(first(name).alias(name) for name in APPEALS.names[1:]),
        )

    return reduce(DataFrame.union, starmap(run_lookup, lookup_ids.items()))


def appeal_files_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the legacy per-appeal files into the appeal store and return each file's outcome."""
    folder = create_scratch_folder(spark, "import")
    appeal_store.open_appeal_store(
        spark, f"{folder}/store", start_from=table_path(data_dir, "appeals")
    )
    files = read_for_parsing(spark, data_dir, "appeal_files")
    return appeal_store.import_files(files, f"{folder}/store", f"{folder}/quarantine")


def subscriber_directory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from stored appeals, upsert accepted requests, and return each subscriber's latest contact details."""
    location = create_scratch_folder(spark, "directory")
    subscriber_directory.build_directory(
        read_table(spark, data_dir, "appeals"), location
    )
    subscriber_directory.upsert_requests(
        read_for_parsing(spark, data_dir, "appeal_requests"), location
    )
    return subscriber_directory.read_directory(spark, location)
