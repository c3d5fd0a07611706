"""Exact statistics over all rows of the score table, including duplicates and out-of-range scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    grouping,
    grouping_id,
    lit,
    when,
)

from gradedesk.functions.averages import mean_score
from gradedesk.functions.score_rules import LOW_SCORE
from gradedesk.operators.scores.selection import by_faculty

_GRAINS_BY_GROUPING_ID = ["pair", "faculty", "course", "all"]


def _mean_or_zero(score_total: Column, row_count: Column) -> Column:
    return coalesce(mean_score(score_total, row_count), lit(0.0))


def faculty_totals(students: DataFrame) -> DataFrame:
    """Compute `row_count` and `score_total` per faculty, the additive aggregates used to derive means."""
    return students.groupBy("faculty").agg(
        count("*").alias("row_count"), F.sum("score").alias("score_total")
    )


def faculty_means(totals: DataFrame) -> DataFrame:
    """Return `faculty`, `row_count` and `avg_score` from the output of `faculty_totals`."""
    mean = mean_score(col("score_total"), col("row_count"))
    return totals.select("faculty", "row_count", mean.alias("avg_score"))


def average_by_faculty(students: DataFrame) -> DataFrame:
    """Compute the mean score per faculty."""
    return faculty_means(faculty_totals(students)).select("faculty", "avg_score")


def faculty_average(students: DataFrame, faculty: str) -> DataFrame:
    """Return one row with a faculty's row count and mean score.

    For an unknown faculty `found` is false, `average_score` is null and `average_or_zero` is 0.
    """
    score_total = F.sum("score")
    row_count = count("*")
    return by_faculty(students, faculty).agg(
        lit(faculty).alias("faculty"),
        (row_count > 0).alias("found"),
        row_count.alias("row_count"),
        mean_score(score_total, row_count).alias("average_score"),
        _mean_or_zero(score_total, row_count).alias("average_or_zero"),
    )


def distinct_courses(students: DataFrame) -> DataFrame:
    """Return the distinct course names."""
    return students.select("course").distinct()


def score_statistics(students: DataFrame) -> DataFrame:
    """Return one row with the record count and the mean, maximum and minimum score."""
    return students.agg(
        count("*").alias("total_students"),
        _mean_or_zero(F.sum("score"), count("*")).alias("average_score"),
        F.max("score").alias("max_score"),
        F.min("score").alias("min_score"),
    )


def table_statistics(students: DataFrame) -> DataFrame:
    """Return one row with the record, faculty and course counts, the mean score and the maximum id."""
    group_totals = students.groupingSets(
        [["faculty"], ["course"]], "faculty", "course"
    ).agg(
        (grouping("course") == 1).alias("is_faculty"),
        count("*").alias("rows"),
        F.sum("score").alias("total"),
        F.max("id").alias("max_id"),
    )
    is_faculty = col("is_faculty")
    row_count, score_total = (
        F.sum(when(is_faculty, col(name))) for name in ("rows", "total")
    )
    return group_totals.agg(
        coalesce(row_count, lit(0)).alias("total_students"),
        count_if(is_faculty).alias("unique_faculties"),
        count_if(~is_faculty).alias("unique_courses"),
        _mean_or_zero(score_total, row_count).alias("average_score"),
        F.max("max_id").alias("max_id"),
    )


def faculty_course_statistics(students: DataFrame) -> DataFrame:
    """Compute score statistics per (faculty, course) pair, per faculty, per course and overall.

    The cube runs on pre-aggregated pairs, so the records are aggregated once rather than four times.
    """
    pair_stats = students.groupBy("faculty", "course").agg(
        count("*").alias("rows"),
        count_if(col("score") < LOW_SCORE).alias("low"),
        F.min("score").alias("lowest"),
        F.max("score").alias("highest"),
        F.sum("score").alias("total"),
    )
    cube = pair_stats.cube("faculty", "course").agg(
        get(lit(_GRAINS_BY_GROUPING_ID), grouping_id().cast("int")).alias("grain"),
        F.sum("rows").alias("row_count"),
        F.sum("low").alias("low_rows"),
        F.min("lowest").alias("min_score"),
        F.max("highest").alias("max_score"),
        mean_score(F.sum("total"), F.sum("rows")).alias("avg_score"),
    )
    return cube.select(
        "grain",
        "faculty",
        "course",
        "row_count",
        "low_rows",
        "min_score",
        "max_score",
        "avg_score",
    )


def course_score_quartiles(students: DataFrame) -> DataFrame:
    """Compute exact, uninterpolated quartiles and the fraction of low scores per course.

    Both are derived from per-course histograms, so a large course costs no more than a small one.
    """
    score = col("score")
    course_window = Window.partitionBy("course")
    histogram = (
        students.groupBy("course", "score")
        .agg(count("*").alias("rows"))
        .withColumns(
            {
                "so_far": F.sum("rows").over(course_window.orderBy(score)),
                "size": F.sum("rows").over(course_window),
            }
        )
    )

    def compute_quartile(quartile: int) -> Column:
        return F.min(when(col("so_far") * 4 >= col("size") * quartile, score))

    return histogram.groupBy("course").agg(
        F.sum("rows").alias("row_count"),
        compute_quartile(1).alias("q1_score"),
        compute_quartile(2).alias("median_score"),
        compute_quartile(3).alias("q3_score"),
        (
            F.sum(when(score < LOW_SCORE, col("rows")).otherwise(0)) / F.sum("rows")
        ).alias("low_share"),
    )
