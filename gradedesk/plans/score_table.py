"""Open, truncate, compact and export the score table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gradedesk.operators.scores import quality, read_calls
from gradedesk.operators.scores.selection import DEFAULT_PAGE_SIZE
from gradedesk.schemas import STUDENTS
from gradedesk.sources.json_lines import write_json_lines
from gradedesk.sources.net_changes import NET_CHANGES, current_rows, rewrite
from gradedesk.sources.stored_table import StoredTable

# High-water mark that prevents reusing the id of a record that was created and then deleted.
LAST_CREATED_ID = "last_created_id"


def open_score_table(
    spark: SparkSession, location: str, start_from: str | None = None
) -> StoredTable:
    """Open the score table. If it doesn't exist, create it empty or seed it from the Parquet data at `start_from`."""
    return StoredTable.open(
        spark, location, STUDENTS, key=["id"], start_from=start_from
    )


def open_for_batch(spark: SparkSession, location: str) -> StoredTable:
    """Open the score table for a batch job, first merging any pending changes from its change log."""
    table = open_score_table(spark, location)
    if table.has_log(NET_CHANGES):
        rewrite(table)
    return table


def read_scores(spark: SparkSession, location: str) -> DataFrame:
    """Read all current records from an existing score table."""
    return current_rows(StoredTable(spark, location))


def read_log(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a named log, such as `load_receipts` or `refused_calls`, from any stored table."""
    return StoredTable(spark, location).read_log(name)


def clear_scores(spark: SparkSession, location: str) -> None:
    """Truncate the score table and reset the id sequence to 1."""
    table = open_score_table(spark, location)
    with table.one_commit():
        table.truncate()
        table.drop_log(NET_CHANGES)
        table.set_mark(LAST_CREATED_ID, None)


def compact_table(spark: SparkSession, location: str) -> None:
    """Compact any stored table into one folder to speed up reads after many appends or a long-running stream."""
    rewrite(StoredTable(spark, location))


def export_pages(
    students: DataFrame, folder: str, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Write each record with its page and position as JSON to a new folder, and summarize the written pages."""
    paginated = quality.paginate(students, page_size)
    write_json_lines(paginated, folder)
    return quality.page_health(
        students.sparkSession.read.json(folder, paginated.schema, mode="FAILFAST")
    )


def serve_pages(students: DataFrame, requests: DataFrame, refusals: str) -> DataFrame:
    """Serve the page requests in `requests`, writing rejected ones as JSON to the new folder `refusals`."""
    validated_requests = read_calls.validate_page_requests(requests)
    write_json_lines(validated_requests.filter(col("refusal").isNotNull()), refusals)
    return read_calls.answer_pages(students, validated_requests)
