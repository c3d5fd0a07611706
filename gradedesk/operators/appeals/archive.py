"""Lookups, legacy file imports and duplicate detection for stored appeals."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from gradedesk.functions.errors import first_error_code
from gradedesk.functions.json_members import as_text, as_texts, with_json_members
from gradedesk.functions.times import epoch_micros, iso_date, iso_time
from gradedesk.operators.columns import select_no_pushdown
from gradedesk.operators.joins import MaterializedAggregate, lookup
from gradedesk.operators.ordering import add_group_row_number
from gradedesk.schemas import APPEAL_FIELDS, APPEALS
from gradedesk.workspace import materialize_checkpoint

_PARSERS = {"birth_date": iso_date, "issue_datetime": iso_time, "created_at": iso_time}


def lookup_appeals(appeals: DataFrame, lookups: DataFrame) -> DataFrame:
    """Deduplicate `lookups` and return a `found` flag and the stored appeal for each."""
    distinct_lookups = lookups.select("lookup_id", "appeal_id").distinct()
    results = lookup(
        distinct_lookups,
        appeals.withColumn("found", lit(True)),
        ["appeal_id"],
        spread_by=["lookup_id"],
    )
    return results.fillna(False, ["found"]).select("lookup_id", "found", *APPEALS.names)


def compute_daily_totals(stored_appeals: DataFrame) -> DataFrame:
    """Count stored appeals, appeals created from requests and distinct ids per day.

    The number of distinct ids should equal the number of stored appeals.
    """
    return stored_appeals.groupBy(
        col("created_at").cast("date").alias("created_date")
    ).agg(
        count("*").alias("stored_appeals"),
        count("request_id").alias("new_appeals"),
        count_distinct("appeal_id").alias("distinct_ids"),
    )


def validate_files(files: DataFrame, appeals: DataFrame) -> DataFrame:
    """Assign an `outcome` to each row of `files(file_name, file_text)`, plus the nine appeal columns if imported.

    The outcome is `unreadable` (not a complete, well-typed document), `misnamed` (not named
    `appeal_<appeal_id>.json`), `present` (already in `appeals`) or `imported`. Only the first two keep `file_text`.
    """
    members = col("members")
    documents = (
        with_json_members(files, col("file_text"), APPEALS.names)
        .withColumns(
            {
                name: (as_texts if name == "issues" else as_text)(members[name])
                for name in APPEALS.names
            }
        )
        .withColumns({name: parse(col(name)) for name, parse in _PARSERS.items()})
    )
    expected_name = concat(lit("appeal_"), "appeal_id", lit(".json"))
    error_code = first_error_code(
        unreadable=reduce(operator.or_, map(isnull, APPEALS.names)),
        misnamed=col("file_name") != expected_name,
    )
    rejected_text = when(col("fault").isNotNull(), col("file_text")).alias("file_text")
    # Join on the file name because it is unique, whereas any number of files may share an appeal id.
    existing_files = appeals.select(
        expected_name.alias("file_name"), lit("present").alias("if_stored")
    )
    appeal_columns = (
        when(col("outcome") == "imported", col(name)).alias(name)
        for name in APPEALS.names
    )
    return (
        select_no_pushdown(
            documents.withColumn("fault", error_code),
            "file_name",
            rejected_text,
            "fault",
            *APPEALS.names,
        )
        .join(existing_files, "file_name", "left")
        .withColumn("outcome", coalesce("fault", "if_stored", lit("imported")))
        .select("file_name", "file_text", "outcome", *appeal_columns)
    )


def find_resubmissions(appeals: DataFrame) -> DataFrame:
    """Return appeals that duplicate an earlier one on all seven submitted fields, with the original's id.

    Appeals are compared by the SHA-256 digest of those fields to keep the shuffled rows narrow.
    """
    normalized = appeals.withColumn(
        "issue_datetime", epoch_micros(col("issue_datetime"))
    )
    fingerprints = materialize_checkpoint(
        normalized.select(
            sha2(to_json(struct(*APPEAL_FIELDS)), 256).alias("content"),
            epoch_micros(col("created_at")).alias("micros"),
            "appeal_id",
        )
    )
    originals = (
        fingerprints.groupBy("content")
        .agg(
            F.min(struct("micros", "appeal_id")).alias("original"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
        .select(
            "content",
            col("original.appeal_id").alias("original_id"),
            col("original.micros").alias("since"),
        )
    )
    with_originals = MaterializedAggregate(originals, ["content"]).attach_to(
        fingerprints, spread_by=["appeal_id"]
    )
    duplicates = materialize_checkpoint(
        with_originals.filter(col("appeal_id") != col("original_id")).drop("content")
    )
    seconds_after = call_function("div", col("micros") - col("since"), lit(1_000_000))
    return add_group_row_number(
        duplicates, "repeat_no", ["original_id"], ["micros", "appeal_id"]
    ).select(
        "appeal_id", "original_id", "repeat_no", seconds_after.alias("seconds_after")
    )
