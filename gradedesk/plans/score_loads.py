"""Load uploaded CSV files into the score table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gradedesk import schemas
from gradedesk.functions.score_rules import LOW_SCORE
from gradedesk.operators.scores import listings, selection, uploads
from gradedesk.operators.scores.inserts import assign_ids, get_max_id
from gradedesk.plans.score_table import clear_scores, open_for_batch, read_scores
from gradedesk.sources.csv_uploads import (
    list_uploads,
    number_lines,
    scan_text,
    write_uploads,
)
from gradedesk.sources.stored_table import StoredTable
from gradedesk.workspace import materialize_checkpoint

LOAD_RECEIPTS = "load_receipts"
LINE_ORIGINS = "line_origins"
REJECTED_LINES = "refused_lines"


def _cast_file_id_to_string(df: DataFrame) -> DataFrame:
    """Cast `file_id` to string for logging, since a table may be loaded from both folders and numbered archives."""
    return df.withColumn("file_id", col("file_id").cast("string"))


def load_valid_files(
    table: StoredTable,
    lines: DataFrame,
    *,
    listing: DataFrame | None = None,
    trace_lines: bool = False
) -> DataFrame:
    """Append each valid file in `lines`, assigning consecutive ids by file and line. Each line is parsed once.

    Returns a receipt for every file in `lines` or `listing`. The receipts are logged to `LOAD_RECEIPTS`
    in the same commit. With `trace_lines`, the lineage of each new id is logged to `LINE_ORIGINS`.
    """
    parsed = materialize_checkpoint(uploads.parse_lines(lines).drop("line_text"))
    receipts = materialize_checkpoint(uploads.build_file_receipts(parsed))
    new_records = uploads.assign_record_ids(
        parsed, receipts, get_max_id(table.read()) + 1
    )
    if listing is not None:
        receipts = uploads.with_unread_files(receipts, listing)
    with table.one_commit():
        if trace_lines:
            table.log(
                LINE_ORIGINS,
                _cast_file_id_to_string(new_records).select(schemas.LINE_ORIGINS.names),
                regroup=False,
            )
        table.append(new_records.select(schemas.STUDENTS.names))
        return table.log(LOAD_RECEIPTS, _cast_file_id_to_string(receipts))


def read_line_origins(spark: SparkSession, location: str) -> DataFrame:
    """Return the source `file_id`, `line_no` and `record_no` of each `id` loaded with `trace_lines`."""
    table = StoredTable(spark, location)
    if not table.has_log(LINE_ORIGINS):
        return table.read().limit(0).to(schemas.LINE_ORIGINS)
    return table.read_log(LINE_ORIGINS)


def load_valid_lines(
    lines: DataFrame, location: str, unread_files: DataFrame | None = None
) -> DataFrame:
    """Append each well-formed, in-bounds record in `lines`, even if its file also contains invalid records.

    Invalid records are logged with their raw text to `REJECTED_LINES`, along with any `unread_files`. Returns
    the outcome of every record, including the id and fields of those that were loaded.
    """
    table = open_for_batch(lines.sparkSession, location)
    validated = materialize_checkpoint(uploads.validate_csv_records(lines))
    is_valid = col("outcome") == "loaded"
    new_records = assign_ids(
        validated.filter(is_valid).drop("line_text"), uploads.LINE_KEY, table.read()
    )
    rejected = validated.filter(~is_valid).select(
        *uploads.LINE_KEY, "line_text", "outcome"
    )
    if unread_files is not None:
        rejected = rejected.unionByName(unread_files, allowMissingColumns=True)
    with table.one_commit():
        table.log(REJECTED_LINES, _cast_file_id_to_string(rejected))
        appended = table.append(new_records)
    loaded = appended.select(*uploads.LINE_KEY, "outcome", "id", *schemas.SCORE_FIELDS)
    return loaded.unionByName(rejected.drop("line_text"), allowMissingColumns=True)


def _read_lines_and_listing(
    spark: SparkSession, csv_folder: str
) -> tuple[DataFrame, DataFrame]:
    scanned = scan_text(spark, csv_folder)
    return number_lines(scanned, csv_folder), list_uploads(scanned, csv_folder)


def check_csv_folder(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Dry-run a load, returning each upload's row count or rejection reason."""
    lines, listing = _read_lines_and_listing(spark, csv_folder)
    return uploads.with_unread_files(
        materialize_checkpoint(uploads.build_file_receipts(uploads.parse_lines(lines))),
        listing,
    )


def load_csv_folder(
    spark: SparkSession, csv_folder: str, location: str, trace_lines: bool = False
) -> DataFrame:
    """Load each upload atomically and return its receipt. Does not check bounds or deduplicate."""
    lines, listing = _read_lines_and_listing(spark, csv_folder)
    return load_valid_files(
        open_for_batch(spark, location), lines, listing=listing, trace_lines=trace_lines
    )


def export_faculty_files(students: DataFrame, csv_folder: str) -> None:
    """Write one CSV file per faculty to a new folder, in the format that `load_csv_folder` reads."""
    write_uploads(uploads.build_faculty_csv_lines(students), csv_folder)


def load_csv_folder_checked(
    spark: SparkSession, csv_folder: str, location: str
) -> DataFrame:
    """Load the valid lines of all uploads, log the rejected ones, and return each line's outcome."""
    lines, listing = _read_lines_and_listing(spark, csv_folder)
    return load_valid_lines(
        lines,
        location,
        uploads.find_unread_files(listing, lines.filter(col("line_no") == 1)),
    )


def reload_csv_folder(spark: SparkSession, csv_folder: str, location: str) -> DataFrame:
    """Truncate the table, reset the id sequence and reload from the uploads. Returns the receipts."""
    # Read the uploads before truncating, so that a mistyped path doesn't leave the table empty.
    lines, listing = _read_lines_and_listing(spark, csv_folder)
    clear_scores(spark, location)
    return load_valid_files(open_for_batch(spark, location), lines, listing=listing)


def report_from_csv(
    spark: SparkSession,
    csv_folder: str,
    location: str,
    preview_faculty: str,
    average_faculty: str,
    course: str,
    threshold: int = LOW_SCORE,
) -> DataFrame:
    """Load the uploads and return the standard score report for the resulting table."""
    selection.check_threshold(threshold)
    load_csv_folder(spark, csv_folder, location)
    students = read_scores(spark, location)
    return listings.score_report(
        students, preview_faculty, average_faculty, course, threshold
    )
