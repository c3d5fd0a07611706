"""Insert, update or delete a single score record.

As with streaming writes, changes go to the change log without rewriting the table. Each call is a separate
commit, so use `score_edits` for more than a few records.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from gradedesk.operators.scores.inserts import get_max_id
from gradedesk.operators.scores.selection import by_id
from gradedesk.plans.score_table import open_score_table
from gradedesk.schemas import SCORE_FIELDS, STUDENTS
from gradedesk.sources.net_changes import REMOVED, current_view, defer


def _with_values(record: DataFrame, *values: str | int | None) -> DataFrame:
    updates = {
        name: lit(value)
        for name, value in zip(SCORE_FIELDS, values, strict=True)
        if value is not None
    }
    return record.withColumns(updates).to(STUDENTS)


def add_record(
    spark: SparkSession,
    location: str,
    lastname: str,
    firstname: str,
    faculty: str,
    course: str,
    score: int,
) -> DataFrame:
    """Insert one record, without checking its bounds, and return it with its new id."""
    values = lastname, firstname, faculty, course, score
    if None in values:
        raise ValueError("a new record needs all five fields")
    table = open_score_table(spark, location)
    new_id = get_max_id(current_view(table)) + 1
    record = _with_values(spark.range(new_id, new_id + 1, numPartitions=1), *values)
    defer(table, record.withColumn(REMOVED, lit(False)))
    return record


def update_record(
    spark: SparkSession,
    location: str,
    student_id: int,
    lastname: str | None = None,
    firstname: str | None = None,
    faculty: str | None = None,
    course: str | None = None,
    score: int | None = None,
) -> DataFrame:
    """Update the given fields of one record and return it. The result is empty if the id doesn't exist."""
    table = open_score_table(spark, location)
    record = _with_values(
        by_id(current_view(table), student_id),
        lastname,
        firstname,
        faculty,
        course,
        score,
    )
    defer(table, record.withColumn(REMOVED, lit(False)))
    return record


def remove_record(spark: SparkSession, location: str, student_id: int) -> DataFrame:
    """Delete one record and return whether it existed."""
    table = open_score_table(spark, location)
    record = by_id(current_view(table), student_id)
    defer(table, record.withColumn(REMOVED, lit(True)))
    return record.agg(
        lit(student_id).cast("long").alias("student_id"),
        (count("*") > 0).alias("deleted"),
    )
