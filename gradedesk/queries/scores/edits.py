"""Queries that modify a score table in batch or streaming mode and track its change history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gradedesk.operators.scores import corrections, inserts, record_calls
from gradedesk.plans import score_cycle, score_edits
from gradedesk.plans.score_table import open_score_table, read_scores
from gradedesk.queries.scores.inputs import create_scratch_score_table
from gradedesk.sources.stored_table import StoredTable
from gradedesk.sources.tables import read_for_parsing, read_table, table_path
from gradedesk.streaming.replay import (
    Replay,
    assign_delivery_by_range,
    assign_delivery_by_hash,
)
from gradedesk.streaming.scores import stream_calls, stream_corrections
from gradedesk.workspace import materialize_checkpoint, create_scratch_folder


def students_table_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a score table, append the records, then reopen it and read all rows."""
    location = create_scratch_folder(spark, "scores")
    open_score_table(spark, location).append(read_table(spark, data_dir, "students"))
    return open_score_table(spark, location).read()


def students_bulk_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each complete batch and return the inserted records."""
    batches = read_table(spark, data_dir, "student_batches")
    return score_edits.append_batches(
        batches, create_scratch_score_table(spark, data_dir)
    )


def check_student_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level validation errors for the submitted records and patches."""
    return record_calls.get_body_errors(
        read_for_parsing(spark, data_dir, "student_requests")
    )


def students_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each POST request and, if it was valid, the record it created."""
    requests = read_for_parsing(spark, data_dir, "student_requests")
    return score_edits.create_records(
        requests, create_scratch_score_table(spark, data_dir)
    )


def students_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all PUT requests and return the table with the number of patches applied to each record."""
    requests = read_for_parsing(spark, data_dir, "student_requests")
    return score_edits.patch_records(
        requests, create_scratch_score_table(spark, data_dir)
    )


def students_update_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all corrections and return the table with the number of changes targeting each record."""
    changes = read_table(spark, data_dir, "student_changes")
    return score_edits.correct_records(
        changes, create_scratch_score_table(spark, data_dir)
    )


def students_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the DELETE requests and return whether each removed a record, along with the final row count."""
    location = create_scratch_score_table(spark, data_dir)
    outcomes = score_edits.delete_records(
        read_table(spark, data_dir, "student_requests"), location
    )
    return outcomes.withColumn(
        "rows_left", lit(read_scores(spark, location).count()).cast("long")
    )


def students_delete_then_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the deletes, then the single-row inserts, and return the table. New records include their `seq`."""
    location = create_scratch_score_table(spark, data_dir)
    score_edits.delete_records(
        read_table(spark, data_dir, "student_requests"), location
    )
    remaining = read_scores(spark, location)
    inserted = score_edits.insert_records(
        read_table(spark, data_dir, "student_batches"), location
    )
    return remaining.unionByName(inserted, allowMissingColumns=True)


def students_service_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the mixed request log and return each response, with the record's state right after that request."""
    students = read_table(spark, data_dir, "students")
    requests = materialize_checkpoint(
        record_calls.validate_record_requests(
            read_for_parsing(spark, data_dir, "student_requests")
        ).drop("body")
    )
    referenced_ids = record_calls.get_referenced_ids(requests)
    matched_records = referenced_ids.regroup_if_few(referenced_ids.matching(students))
    return record_calls.build_responses(
        record_calls.replay(matched_records, requests, inserts.get_max_id(students))
    )


def students_service_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the mixed request log and return the resulting table."""
    location = create_scratch_score_table(spark, data_dir)
    score_edits.apply_calls(
        read_for_parsing(spark, data_dir, "student_requests"), location
    )
    return read_scores(spark, location)


def students_service_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the mixed request log as a stream that is stopped and resumed, and return the resulting table."""
    location = create_scratch_score_table(spark, data_dir)
    requests = read_for_parsing(spark, data_dir, "student_requests")
    Replay.of_records(requests, assign_delivery_by_range(requests, "seq")).run(
        stream_calls, location=location
    )
    return read_scores(spark, location)


def students_service_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a table's statistics after it is opened, loaded, modified and truncated."""
    return score_cycle.run_cycle(
        table_path(data_dir, "students"),
        read_table(spark, data_dir, "score_csv_lines"),
        read_for_parsing(spark, data_dir, "student_requests"),
        create_scratch_folder(spark, "scores"),
    )


def student_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each record's version history from the corrections."""
    changes = read_table(spark, data_dir, "student_changes")
    return corrections.build_row_history(
        read_table(spark, data_dir, "students"), changes
    )


def faculty_average_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each faculty's row count and mean score before and after the corrections."""
    changes = read_table(spark, data_dir, "student_changes")
    return corrections.faculty_average_shift(
        read_table(spark, data_dir, "students"), changes
    )


def students_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the corrections as an out-of-order stream that is stopped and resumed, and return the resulting table."""
    location = create_scratch_score_table(spark, data_dir)
    replay = Replay.of_records(
        read_table(spark, data_dir, "student_changes"), assign_delivery_by_hash("seq")
    )
    replay.run(
        stream_corrections,
        location=location,
        state_partitions=replay.state_partitions(),
    )
    return read_scores(spark, location)


def faculty_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the corrections as a stream and return the faculty summary that it maintains."""
    location = create_scratch_score_table(spark, data_dir)
    summary_location = create_scratch_folder(spark, "faculty-summary")
    replay = Replay.of_records(
        read_table(spark, data_dir, "student_changes"), assign_delivery_by_hash("seq")
    )
    replay.run(
        stream_corrections,
        location=location,
        state_partitions=replay.state_partitions(),
        faculty_summary=summary_location,
    )
    return StoredTable(spark, summary_location).read().drop("score_total")
