"""Queries that validate and load uploaded CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gradedesk.operators.ordering import add_group_row_number
from gradedesk.operators.scores import uploads
from gradedesk.operators.scores.inserts import get_max_id
from gradedesk.plans import score_loads
from gradedesk.plans.score_table import read_scores
from gradedesk.queries.scores import inputs
from gradedesk.schemas import SCORE_FIELDS
from gradedesk.sources.csv_uploads import parse_upload_file_id
from gradedesk.sources.tables import read_table
from gradedesk.streaming.replay import Replay, assign_delivery_by_hash
from gradedesk.streaming.scores import stream_csv_uploads
from gradedesk.workspace import create_scratch_folder


def scores_csv_load_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load, returning each upload's row count, or its error and first invalid line."""
    return uploads.build_file_receipts(
        uploads.parse_lines(read_table(spark, data_dir, "score_csv_lines"))
    )


def csv_table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile uploaded records with the table, showing which already exist and how many copies are missing."""
    return uploads.reconcile(
        read_table(spark, data_dir, "score_csv_lines"),
        read_table(spark, data_dir, "students"),
    )


def csv_repeat_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that match an earlier one line for line and would duplicate its rows."""
    return uploads.find_duplicate_uploads(
        read_table(spark, data_dir, "score_csv_lines")
    )


def scores_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all valid uploads and return the resulting table."""
    location = inputs.create_scratch_score_table(spark, data_dir)
    score_loads.load_csv_folder(
        spark, inputs.restore_uploads(spark, data_dir), location
    )
    return read_scores(spark, location)


def scores_csv_load_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads with row-level validation and return each line's outcome."""
    lines = read_table(spark, data_dir, "score_csv_lines")
    return score_loads.load_valid_lines(
        lines, inputs.create_scratch_score_table(spark, data_dir)
    )


def scores_truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the table, reload it from the uploads, and return its rows."""
    location = inputs.create_scratch_score_table(spark, data_dir)
    score_loads.reload_csv_folder(
        spark, inputs.restore_uploads(spark, data_dir), location
    )
    return read_scores(spark, location)


def scores_csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads into a new table and return the standard score report."""
    return score_loads.report_from_csv(
        spark,
        inputs.restore_uploads(spark, data_dir),
        create_scratch_folder(spark, "scores"),
        preview_faculty=inputs.FEATURED_FACULTY,
        average_faculty=inputs.COMPARED_FACULTY,
        course=inputs.FEATURED_COURSE,
    )


def scores_csv_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the uploads as a stream and return the inserted records with their source file and line."""
    location = inputs.create_scratch_score_table(spark, data_dir)
    lines = read_table(spark, data_dir, "score_csv_lines")
    previous_max_id = get_max_id(read_scores(spark, location))
    Replay.of_uploads(lines, assign_delivery_by_hash("file_id")).run(
        stream_csv_uploads, location=location
    )

    # The stream tracks file names and record numbers; map them to the archive's own file ids and line numbers.
    origins = score_loads.read_line_origins(spark, location).select(
        "id",
        parse_upload_file_id(col("file_id")).alias("file_id"),
        (col("record_no") + 1).alias("place"),
    )
    non_empty_lines = lines.filter(col("line_text") != "").select(*uploads.LINE_KEY)
    numbered_lines = add_group_row_number(
        non_empty_lines, "place", ["file_id"], ["line_no"]
    )
    new_records = read_scores(spark, location).filter(col("id") > previous_max_id)
    records_with_origins = origins.join(numbered_lines, ["file_id", "place"]).join(
        new_records, "id"
    )
    return records_with_origins.select(*uploads.LINE_KEY, "id", *SCORE_FIELDS)
