"""Numbered, labelled listings of score records, and the report assembled from them."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from gradedesk.functions.labels import course_label, low_score_label, preview_label
from gradedesk.functions.score_rules import LOW_SCORE
from gradedesk.operators.ordering import add_row_number, add_group_row_number
from gradedesk.operators.scores import selection, statistics
from gradedesk.workspace import materialize_checkpoint

PREVIEW_SIZE = 5


def _first_records(students: DataFrame, size: int) -> DataFrame:
    # Spark applies the row_number limit per partition before the shuffle, so even a large faculty shuffles few rows.
    row_number = F.row_number().over(Window.partitionBy("faculty").orderBy("id"))
    first_rows = students.withColumn("item_no", row_number).filter(
        col("item_no") <= size
    )
    return first_rows.select(
        "faculty", col("item_no").cast("long"), "id", preview_label().alias("label")
    )


def faculty_preview(
    students: DataFrame, faculty: str, size: int = PREVIEW_SIZE
) -> DataFrame:
    """Return one faculty's first `size` records by id as a numbered listing."""
    return _first_records(selection.by_faculty(students, faculty), size)


def faculty_previews(students: DataFrame, size: int = PREVIEW_SIZE) -> DataFrame:
    """Return each faculty's first `size` records by id as a numbered listing, with the faculty's row count."""
    faculty_counts = students.groupBy("faculty").agg(count("*").alias("faculty_rows"))
    return _first_records(students, size).join(faculty_counts, "faculty")


def course_listing(students: DataFrame) -> DataFrame:
    """List the distinct courses, numbered in order of first appearance."""
    courses = materialize_checkpoint(
        students.groupBy("course").agg(F.min("id").alias("first_id"))
    )
    return add_row_number(courses, "item_no", ["first_id"]).select(
        "course", "item_no", course_label().alias("label")
    )


def low_score_listings(students: DataFrame, threshold: int = LOW_SCORE) -> DataFrame:
    """List the records with a score below `threshold`, numbered by id within each course."""
    low_scores = add_group_row_number(
        selection.filter_below_threshold(students, threshold),
        "item_no",
        ["course"],
        ["id"],
    )
    return low_scores.select(
        "course", "item_no", "id", low_score_label().alias("label")
    )


def score_report(
    students: DataFrame,
    preview_faculty: str,
    average_faculty: str,
    course: str,
    threshold: int = LOW_SCORE,
) -> DataFrame:
    """Build the standard report with the columns `section`, `item_no`, `label` and `amount`.

    The sections are the total row count, a preview of `preview_faculty` and its row count, the courses, every
    faculty's mean, the low scores in `course`, and the mean of `average_faculty` (0 if it has no rows).
    """
    low_scores = low_score_listings(
        selection.low_scores(students, course, threshold), threshold
    )
    faculty_stats = materialize_checkpoint(
        statistics.faculty_means(statistics.faculty_totals(students))
    )

    def sum_or_zero(value: Column) -> Column:
        return coalesce(F.sum(value).cast("double"), lit(0.0))

    metrics = faculty_stats.agg(
        lit(1).cast("long").alias("item_no"),
        sum_or_zero(col("row_count")).alias("loaded"),
        sum_or_zero(when(col("faculty") == preview_faculty, col("row_count"))).alias(
            "faculty_total"
        ),
        sum_or_zero(when(col("faculty") == average_faculty, col("avg_score"))).alias(
            "one_average"
        ),
    ).unpivot("item_no", None, "section", "amount")
    averages = faculty_stats.select(
        col("faculty").alias("label"), col("avg_score").alias("amount")
    )
    listings = {
        "preview": faculty_preview(students, preview_faculty),
        "courses": course_listing(students),
        "averages": add_row_number(averages, "item_no", ["label"]),
        "low_scores": low_scores,
    }
    sections = [
        metrics,
        *(
            listing.withColumn("section", lit(name))
            for name, listing in listings.items()
        ),
    ]
    report = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sections
    )
    return report.select("section", "item_no", "label", "amount")
