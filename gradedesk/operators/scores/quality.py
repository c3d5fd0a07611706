"""Data quality checks for problems that unvalidated loads and corrections introduce into the score table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, first, inline, lit, struct

from gradedesk.functions.labels import normalize_label
from gradedesk.functions.score_rules import (
    bounds_code,
    first_bounds_error,
    bounds_check_value,
)
from gradedesk.operators.grouping import aggregate_partitioned
from gradedesk.operators.scores.selection import DEFAULT_PAGE_SIZE, with_position
from gradedesk.schemas import SCORE_FIELDS


def audit_bounds(students: DataFrame) -> DataFrame:
    """Return one row per out-of-bounds field, with the offending length or score."""
    checks = (
        struct(
            lit(field).alias("field"),
            bounds_code(field).alias("code"),
            bounds_check_value(field).alias("measured"),
        )
        for field in SCORE_FIELDS
    )
    invalid_records = students.filter(first_bounds_error().isNotNull())
    return invalid_records.select("id", inline(array(*checks))).filter(
        col("code").isNotNull()
    )


def find_duplicate_records(students: DataFrame) -> DataFrame:
    """Find groups of records that are identical except for their id."""
    aggregates = (
        count("*").alias("copies"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    groups = aggregate_partitioned(
        students, SCORE_FIELDS, lambda df: df.groupBy(*SCORE_FIELDS).agg(*aggregates)
    )
    return groups.filter(col("copies") > 1)


def find_spelling_variants(students: DataFrame) -> DataFrame:
    """Find faculty and course names that differ only in case or whitespace, each with its most frequent spelling."""
    spellings = (
        students.unpivot([], ["faculty", "course"], "field", "spelling")
        .groupBy("field", "spelling")
        .agg(
            normalize_label(col("spelling")).alias("folded"),
            count("*").alias("row_count"),
        )
    )
    variant_window = (
        Window.partitionBy("field", "folded")
        .orderBy(desc("row_count"), "spelling")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    variant_stats = spellings.withColumns(
        {
            "usual_spelling": first("spelling").over(variant_window),
            "variants": count("*").over(variant_window),
        }
    )
    return variant_stats.filter(col("variants") > 1).drop("variants")


def paginate(students: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Add `page_skip`, the page's row offset, and `item_no`, the 1-based position within the page."""
    if page_size < 1:
        raise ValueError(f"page_size must be positive, got {page_size}")
    index_in_page = col("position") % page_size
    indexed = with_position(students)
    return indexed.withColumns(
        {"page_skip": col("position") - index_in_page, "item_no": index_in_page + 1}
    ).drop("position")


def page_health(paginated: DataFrame) -> DataFrame:
    """Summarize each page from `paginate`. A page with an invalid row can't be served to clients that check bounds."""
    pages = paginated.groupBy("page_skip").agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        count("*").alias("row_count"),
        count(first_bounds_error()).alias("bad_rows"),
    )
    return pages.withColumn("servable", col("bad_rows") == 0)
