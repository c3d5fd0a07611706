"""Batch processing of read requests. The request keys may be arbitrarily skewed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    when,
)

from gradedesk.functions.errors import first_error_code
from gradedesk.functions.score_rules import LOW_SCORE, MAX_SCORE, MIN_SCORE
from gradedesk.operators.joins import MaterializedAggregate, lookup
from gradedesk.operators.scores import statistics
from gradedesk.operators.scores.selection import (
    DEFAULT_PAGE_SIZE,
    MAX_PAGE_SIZE,
    with_position,
)
from gradedesk.schemas import SCORE_FIELDS


def _filter_by_route(requests: DataFrame, route: str) -> DataFrame:
    return requests.filter(col("route") == route)


def answer_lookups(students: DataFrame, requests: DataFrame) -> DataFrame:
    """Return a `found` flag and the matching record's fields for each GET in the record `requests`."""
    get_requests = requests.filter(col("http_method") == "GET").select(
        "seq", "student_id"
    )
    records = students.withColumn("student_id", col("id"))
    joined = lookup(get_requests, records, ["student_id"], spread_by=["seq"])
    return joined.select(
        "seq", "student_id", col("id").isNotNull().alias("found"), *SCORE_FIELDS
    )


def answer_faculty_averages(students: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the faculty's row count and mean score for each `faculty_average` request.

    `found` distinguishes an unknown faculty from a mean of 0.
    """
    average_requests = _filter_by_route(requests, "faculty_average").select(
        "request_id", "faculty"
    )
    means = MaterializedAggregate(
        statistics.faculty_means(statistics.faculty_totals(students)), ["faculty"]
    )
    return means.attach_to(
        average_requests, spread_by=["request_id"], how="left"
    ).select(
        "request_id",
        "faculty",
        col("row_count").isNotNull().alias("found"),
        coalesce("row_count", lit(0)).alias("row_count"),
        col("avg_score").alias("average_score"),
        coalesce("avg_score", lit(0.0)).alias("average_or_zero"),
    )


def _count_below_thresholds(students: DataFrame) -> DataFrame:
    """Compute `row_count` and `first_id` per course and valid threshold, omitting pairs with no rows."""
    lowest_threshold = greatest(col("score") + 1, lit(MIN_SCORE)).alias("start")
    histogram = (
        students.filter(col("score") < MAX_SCORE)
        .groupBy("course", lowest_threshold)
        .agg(count("*").alias("rows"), F.min("id").alias("id"))
    )
    course_window = Window.partitionBy("course").orderBy("start")
    cumulative = histogram.withColumns(
        {
            "row_count": F.sum("rows").over(course_window),
            "first_id": F.min("id").over(course_window),
            "end": lead("start", default=MAX_SCORE + 1).over(course_window) - 1,
        }
    )
    return cumulative.select(
        "course",
        explode(sequence("start", "end")).alias("threshold"),
        "row_count",
        "first_id",
    )


def count_low_score_results(students: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the count and minimum id of the matching records for each `low_scores` request.

    Requests are joined to per-course histograms rather than to individual records.
    """
    threshold = coalesce("threshold", lit(LOW_SCORE)).alias("threshold")
    low_score_requests = _filter_by_route(requests, "low_scores").select(
        "request_id", "course", threshold
    )
    joined = lookup(
        low_score_requests,
        _count_below_thresholds(students),
        ["course", "threshold"],
        spread_by=["request_id"],
    )
    is_accepted = col("threshold").between(MIN_SCORE, MAX_SCORE)
    return joined.select(
        "request_id",
        "course",
        "threshold",
        is_accepted.alias("accepted"),
        when(is_accepted, coalesce("row_count", lit(0))).alias("row_count"),
        "first_id",
    )


def validate_page_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults to the `page` requests and add a `refusal` code for out-of-range parameters."""
    page_requests = _filter_by_route(requests, "page").select(
        "request_id",
        coalesce("page_skip", lit(0)).alias("page_skip"),
        coalesce("page_limit", lit(DEFAULT_PAGE_SIZE)).alias("page_limit"),
    )
    error_code = first_error_code(
        negative_skip=col("page_skip") < 0,
        bad_limit=~col("page_limit").between(1, MAX_PAGE_SIZE),
    )
    return page_requests.withColumn("refusal", error_code)


def answer_pages(students: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the records for each request accepted by `validate_page_requests`, numbered from 1 per page.

    The table is numbered once and split into blocks. Each request joins only the few blocks that
    it overlaps, so the cost of a page does not depend on its offset.
    """
    skip = col("page_skip")
    limit = col("page_limit")
    block_size = lit(DEFAULT_PAGE_SIZE)
    first_block = call_function("div", skip, block_size)
    last_block = first_block + call_function(
        "div", skip % block_size + limit - 1, block_size
    )
    request_blocks = requests.filter(col("refusal").isNull()).withColumn(
        "block", explode(sequence(first_block, last_block))
    )
    records = with_position(students).withColumn(
        "block", call_function("div", col("position"), block_size)
    )
    return (
        lookup(
            request_blocks, records, ["block"], spread_by=["request_id"], how="inner"
        )
        .withColumn("item_no", col("position") - skip + 1)
        .filter(col("item_no").between(1, limit))
        .select("request_id", "item_no", "id", *SCORE_FIELDS)
    )
