"""Ingest appeals into the appeal store and look them up."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, inline, lit, struct, xxhash64

from gradedesk.operators.appeals import archive, validation
from gradedesk.schemas import QUARANTINED_REQUESTS, STORED_APPEALS
from gradedesk.sources.landing import read_appeal_requests, read_whole_files
from gradedesk.sources.stored_table import BucketSpec, StoredTable
from gradedesk.workspace import materialize_checkpoint

_log = logging.getLogger(__name__)

# Parquet log of the requests in a store or quarantine table, so deduplication never has to parse the table's JSON.
_PROCESSED_REQUESTS = "handled_requests"


def open_appeal_store(
    spark: SparkSession, store: str, start_from: str | None = None, buckets: int = 32
) -> StoredTable:
    """Open the appeal store. If absent, create it as JSON, or as Parquet seeded from `start_from`.

    A lookup by id reads a single bucket. `buckets` is fixed at creation; use thousands for a large store.
    """
    layout = {
        "file_format": "parquet" if start_from else "json",
        "buckets": BucketSpec("appeal_id", buckets),
    }
    return StoredTable.open(
        spark, store, STORED_APPEALS, start_from=start_from, **layout
    )


def open_quarantine(spark: SparkSession, quarantine: str) -> StoredTable:
    """Open the JSON table of rejected requests, creating it if absent."""
    return StoredTable.open(spark, quarantine, QUARANTINED_REQUESTS, file_format="json")


def store_appeals(appeals: DataFrame, store: str) -> DataFrame:
    """Append already prepared appeals without validation and return the stored rows."""
    return open_appeal_store(appeals.sparkSession, store).append(
        appeals.to(STORED_APPEALS)
    )


def _validate_and_log(
    requests: DataFrame, international_emails: bool = False
) -> DataFrame:
    """Validate and checkpoint the requests, and log the accepted and rejected counts."""
    observation = Observation()
    is_accepted = validation.is_accepted()
    counts = {
        "requests": F.count("*"),
        "accepted": count_if(is_accepted),
        "rejected": count_if(~is_accepted),
    }
    validated = validation.validate_requests(requests, international_emails)
    validated = materialize_checkpoint(
        validated.observe(
            observation, *(count.alias(name) for name, count in counts.items())
        )
    )
    _log.info(
        "%(requests)d requests: %(accepted)d accepted, %(rejected)d rejected",
        observation.get,
    )
    return validated


def _dedup_key() -> Column:
    """Return the deduplication key: the request id, or a hash of the text for a malformed line without one."""
    return coalesce("request_id", xxhash64(lit("line"), "body")).alias("known_as")


def _filter_unprocessed(requests: DataFrame, *tables: StoredTable) -> DataFrame:
    """Return the earliest delivery of each request that is not already in any of the `tables`."""
    earliest = F.min(struct("received_at", "body", "request_id")).alias("earliest")
    pending = (
        requests.groupBy(_dedup_key()).agg(earliest).select("known_as", "earliest.*")
    )
    if processed_logs := [
        table.read_log(_PROCESSED_REQUESTS)
        for table in tables
        if table.has_log(_PROCESSED_REQUESTS)
    ]:
        id_bounds = Observation()
        request_id = col("request_id")
        pending = materialize_checkpoint(
            pending.observe(
                id_bounds,
                F.min(request_id).alias("lowest"),
                F.max(request_id).alias("highest"),
            )
        )
        in_range = (
            request_id.between(id_bounds.get["lowest"], id_bounds.get["highest"])
            | request_id.isNull()
        )
        pending = pending.join(
            reduce(DataFrame.union, processed_logs).filter(in_range).select("known_as"),
            "known_as",
            "left_anti",
        )
    return pending.drop("known_as")


def _append_requests(
    table: StoredTable, rows: DataFrame, validated: DataFrame
) -> DataFrame:
    with table.one_commit():
        table.log(
            _PROCESSED_REQUESTS,
            validated.select(_dedup_key(), "request_id"),
            regroup=False,
        )
        return table.append(rows)


def ingest_requests(
    requests: DataFrame, store: str, quarantine: str, international_emails: bool = False
) -> DataFrame:
    """Clean and store the valid `requests` under new ids, and quarantine the rest with their errors.

    Requests are deduplicated within and across runs. Returns the receipts of the new appeals,
    which are read back from the store and therefore contain the persisted ids.
    """
    spark = requests.sparkSession
    appeal_table = open_appeal_store(spark, store)
    quarantine_table = open_quarantine(spark, quarantine)
    validated = _validate_and_log(
        _filter_unprocessed(requests, appeal_table, quarantine_table),
        international_emails,
    )
    rejected = validation.select_rejected_requests(validated)
    valid = validated.filter(validation.is_accepted())
    _append_requests(quarantine_table, rejected, rejected)
    return _append_requests(
        appeal_table,
        validation.add_appeal_id(validation.select_accepted_appeals(validated)),
        valid,
    )


def run_intake(
    spark: SparkSession,
    landing: str,
    store: str,
    quarantine: str,
    international_emails: bool = False,
) -> DataFrame:
    """Ingest new requests from a landing folder and return their receipts. Reruns are idempotent."""
    return ingest_requests(
        read_appeal_requests(spark, landing), store, quarantine, international_emails
    )


def quarantine_rejected(requests: DataFrame, quarantine: str) -> DataFrame:
    """Quarantine new, invalid `requests` without storing the valid ones. Returns one row per invalid field."""
    quarantine_table = open_quarantine(requests.sparkSession, quarantine)
    rejected = validation.select_rejected_requests(
        _validate_and_log(_filter_unprocessed(requests, quarantine_table))
    )
    return _append_requests(quarantine_table, rejected, rejected).select(
        "request_id", inline("errors")
    )


def fetch_appeal(spark: SparkSession, store: str, appeal_id: str) -> DataFrame:
    """Return the appeal with exactly this id, or an empty DataFrame. Only the id's bucket is read."""
    return StoredTable(spark, store).find(appeal_id)


def fetch_appeals(lookups: DataFrame, store: str) -> DataFrame:
    """Look up a batch of appeals by id in a single scan of an existing store."""
    return archive.lookup_appeals(
        StoredTable(lookups.sparkSession, store).read(), lookups
    )


def import_files(files: DataFrame, store: str, quarantine: str) -> DataFrame:
    """Import the appeals in `files(file_name, file_text)` that aren't stored yet, and return each file's outcome.

    Unreadable and misnamed files are quarantined with their text. Writes to both tables are idempotent.
    """
    spark = files.sparkSession
    validated = materialize_checkpoint(
        archive.validate_files(files, open_appeal_store(spark, store).read())
    )
    rejected = validated.filter(col("outcome").isin("unreadable", "misnamed")).select(
        "file_name", "file_text", "outcome"
    )
    quarantine_table = StoredTable.open(
        spark, quarantine, rejected.schema, file_format="json"
    )
    quarantine_table.append(
        rejected.join(quarantine_table.read(), ["file_name", "file_text"], "left_anti")
    )
    store_appeals(validated.filter(col("outcome") == "imported"), store)
    return validated.drop("file_text")


def import_folder(
    spark: SparkSession, folder: str, store: str, quarantine: str
) -> DataFrame:
    """Merge a folder of one JSON file per appeal into the store, and return each file's outcome."""
    return import_files(read_whole_files(spark, folder), store, quarantine)
