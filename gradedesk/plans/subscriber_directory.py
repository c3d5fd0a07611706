"""Maintain the directory table, which holds one row per subscriber with their latest contact details."""

from pyspark.sql import DataFrame, SparkSession

from gradedesk.operators.appeals import validation
from gradedesk.operators.appeals.subscribers import (
    merge_directory_entries,
    to_directory_entries,
)
from gradedesk.operators.joins import MaterializedAggregate, filter_new_keys
from gradedesk.schemas import STORED_APPEALS, SUBSCRIBER_DIRECTORY
from gradedesk.sources.stored_table import Step, StoredTable

_PROCESSED_REQUESTS = "handled_requests"
_BUILD_STEP = Step("build", 1)


def _open_directory(spark: SparkSession, location: str) -> StoredTable:
    return StoredTable.open(spark, location, SUBSCRIBER_DIRECTORY, key=["subscriber"])


def _upsert_subscribers(directory: StoredTable, appeals: DataFrame) -> None:
    entries = MaterializedAggregate(
        merge_directory_entries(to_directory_entries(appeals.to(STORED_APPEALS))),
        directory.key,
    )
    merged = merge_directory_entries(
        entries.matching(directory.read()).unionByName(entries.rows)
    )
    directory.replace(entries.not_matching(directory.read()).unionByName(merged))


def build_directory(appeals: DataFrame, location: str) -> None:
    """Backfill the directory from appeals stored before the first request upsert. Subsequent calls are no-ops."""
    directory = _open_directory(appeals.sparkSession, location)
    if not directory.has_seen(_BUILD_STEP):
        with directory.one_commit(_BUILD_STEP):
            _upsert_subscribers(directory, appeals)


def upsert_requests(requests: DataFrame, location: str) -> None:
    """Upsert subscribers from the valid `requests`, skipping requests that were already processed."""
    directory = _open_directory(requests.sparkSession, location)
    if directory.has_log(_PROCESSED_REQUESTS):
        requests = filter_new_keys(
            requests, directory.read_log(_PROCESSED_REQUESTS), "request_id"
        )
    with directory.one_commit():
        directory.log(_PROCESSED_REQUESTS, requests.select("request_id"))
        _upsert_subscribers(
            directory,
            validation.select_accepted_appeals(validation.validate_requests(requests)),
        )


def read_directory(spark: SparkSession, location: str) -> DataFrame:
    """Return each subscriber's latest contact details, appeal count, and first and last appeal timestamps."""
    return StoredTable(spark, location).read().drop("request_id", "appeal_id")
