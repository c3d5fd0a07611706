"""Streaming jobs that maintain the stored score table. See `batches` for the common arguments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from gradedesk.functions.averages import mean_score
from gradedesk.operators.joins import MaterializedAggregate
from gradedesk.operators.scores import corrections, statistics
from gradedesk.plans.score_edits import process_record_requests
from gradedesk.plans.score_loads import load_valid_files
from gradedesk.plans.score_table import open_for_batch, open_score_table
from gradedesk.schemas import FACULTY_SUMMARY, STUDENT_CHANGES, STUDENT_REQUESTS
from gradedesk.sources.csv_uploads import number_lines, scan_text
from gradedesk.sources.files import rebalance_for_write
from gradedesk.sources.landing import (
    CORRUPT_RECORD,
    read_records,
    quarantine_corrupt_records,
)
from gradedesk.sources.net_changes import REMOVED, current_rows, defer, rewrite
from gradedesk.sources.stored_table import Step, StoredTable
from gradedesk.streaming.batches import (
    make_idempotent_job,
    for_each_batch,
    for_each_update,
)
from gradedesk.workspace import materialize_checkpoint


def stream_csv_uploads(
    spark: SparkSession,
    landing: str,
    location: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Load each incoming CSV upload atomically and exactly once.

    An upload must be complete when it appears in the landing folder, for example through an atomic rename.
    """
    table = open_for_batch(spark, location)
    load_job = make_idempotent_job(
        table,
        lambda text_df: load_valid_files(
            table, number_lines(text_df, landing), trace_lines=True
        ),
    )
    return for_each_batch(
        scan_text(spark, landing, streaming=True), load_job, checkpoint, interval
    )


def stream_calls(
    spark: SparkSession,
    landing: str,
    location: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply incoming create, patch and delete requests.

    Later files should contain higher `seq` values than earlier ones. Late requests can no longer be
    applied and are quarantined, as are corrupt records. Duplicate requests are applied only once.
    """
    table = open_score_table(spark, location)
    apply_job = make_idempotent_job(
        table,
        lambda batch_df: process_record_requests(
            table, quarantine_corrupt_records(table, batch_df.distinct()), defer
        ),
    )
    requests_df = read_records(
        spark,
        landing,
        STUDENT_REQUESTS,
        required=["seq", "http_method"],
        streaming=True,
    )
    return for_each_batch(requests_df, apply_job, checkpoint, interval)


def _merge_totals(summary_table: StoredTable, totals_df: DataFrame, step: Step) -> None:
    row_count = col("row_count")
    averages_df = totals_df.withColumns(
        {
            "avg_score": mean_score(col("score_total"), row_count),
            REMOVED: row_count == 0,
        }
    )
    make_idempotent_job(
        summary_table, lambda changes_df: rewrite(summary_table, changes_df)
    )(averages_df, step)


def stream_corrections(
    spark: SparkSession,
    landing: str,
    location: str,
    checkpoint: str,
    interval: str | None = None,
    state_partitions: int | None = None,
    faculty_summary: str | None = None,
) -> StreamingQuery:
    """Apply corrections that may be late, out of order or duplicated, keeping each field's latest value.

    The streaming state tracks the highest `seq` for each corrected field. If a `faculty_summary` path is
    given, per-faculty row counts and mean scores are updated there incrementally from the corrected records.
    """
    table = open_score_table(spark, location)
    summary_table = (
        StoredTable.open(spark, faculty_summary, FACULTY_SUMMARY, key=["faculty"])
        if faculty_summary
        else None
    )
    if summary_table:
        _merge_totals(
            summary_table,
            statistics.faculty_totals(current_rows(table)),
            Step("first count", 1),
        )

    def apply_corrections(updates_df: DataFrame, step: Step) -> None:
        if table.has_seen(step):
            return
        with table.one_commit(step):
            latest_updates = MaterializedAggregate(
                quarantine_corrupt_records(table, updates_df), ["id"]
            )
            affected_df = latest_updates.onto(current_rows(table, latest_updates))
            # Commit the summary first: if the batch is retried, it still needs the pre-update records.
            if summary_table:
                affected_df = materialize_checkpoint(rebalance_for_write(affected_df))
                _merge_totals(
                    summary_table,
                    corrections.update_faculty_totals(
                        summary_table.read(), affected_df
                    ),
                    step,
                )
            defer(
                table,
                corrections.apply_new_values(affected_df).withColumn(
                    REMOVED, lit(False)
                ),
            )

    changes_df = read_records(
        spark, landing, STUDENT_CHANGES, required=["seq"], streaming=True
    )
    latest_values_df = changes_df.groupBy(
        col("student_id").alias("id"), CORRUPT_RECORD
    ).agg(corrections.latest_non_null_values())
    return for_each_update(
        latest_values_df, apply_corrections, checkpoint, interval, state_partitions
    )
