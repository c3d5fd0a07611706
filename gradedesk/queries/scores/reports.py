"""Read-only queries on the score table: listings, statistics and responses to read requests."""

from pyspark.sql import DataFrame, SparkSession

from gradedesk.functions.score_rules import LOW_SCORE
from gradedesk.operators.scores import listings, read_calls, selection, statistics
from gradedesk.plans import score_table
from gradedesk.queries.scores import inputs
from gradedesk.sources.tables import read_table
from gradedesk.workspace import create_scratch_folder


def average_by_faculty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score per faculty, rounded to two decimal places."""
    return statistics.average_by_faculty(read_table(spark, data_dir, "students"))


def faculty_average(
    spark: SparkSession, data_dir: str, faculty: str = inputs.COMPARED_FACULTY
) -> DataFrame:
    """Return one faculty's row count and mean score, and whether it has any records."""
    return statistics.faculty_average(read_table(spark, data_dir, "students"), faculty)


def score_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the table's row count and its mean, maximum and minimum score."""
    return statistics.score_statistics(read_table(spark, data_dir, "students"))


def table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the table's row count, exact distinct faculty and course counts, and mean score."""
    return statistics.table_statistics(read_table(spark, data_dir, "students")).drop(
        "max_id"
    )


def faculty_course_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score statistics by faculty and course, with subtotals for each and a grand total."""
    return statistics.faculty_course_statistics(read_table(spark, data_dir, "students"))


def course_score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each course's exact score quartiles and share of low scores."""
    return statistics.course_score_quartiles(read_table(spark, data_dir, "students"))


def distinct_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct course names."""
    return statistics.distinct_courses(read_table(spark, data_dir, "students"))


def students_by_faculty(
    spark: SparkSession, data_dir: str, faculty: str = inputs.FEATURED_FACULTY
) -> DataFrame:
    """Return the records for one faculty."""
    return selection.by_faculty(read_table(spark, data_dir, "students"), faculty)


def low_scores_by_course(
    spark: SparkSession,
    data_dir: str,
    course: str = inputs.FEATURED_COURSE,
    threshold: int = LOW_SCORE,
) -> DataFrame:
    """Return the records for one course with a score below `threshold`."""
    return selection.low_scores(
        read_table(spark, data_dir, "students"), course, threshold
    )


def students_page(
    spark: SparkSession,
    data_dir: str,
    skip: int = 0,
    limit: int = selection.DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of the table, ordered by id."""
    return selection.page(read_table(spark, data_dir, "students"), skip, limit)


def course_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numbered list of courses in order of first appearance."""
    return listings.course_listing(read_table(spark, data_dir, "students"))


def faculty_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each faculty's first five records as numbered lines, along with its row count."""
    return listings.faculty_previews(read_table(spark, data_dir, "students"))


def low_score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numbered list of all low scores for each course."""
    return listings.low_score_listings(read_table(spark, data_dir, "students"))


def students_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching record or a not-found result for each GET request."""
    requests = read_table(spark, data_dir, "student_requests")
    return read_calls.answer_lookups(read_table(spark, data_dir, "students"), requests)


def faculty_average_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each request for a faculty's mean score."""
    requests = read_table(spark, data_dir, "report_requests")
    return read_calls.answer_faculty_averages(
        read_table(spark, data_dir, "students"), requests
    )


def low_score_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that each request for a course's low scores would return."""
    requests = read_table(spark, data_dir, "report_requests")
    return read_calls.count_low_score_results(
        read_table(spark, data_dir, "students"), requests
    )


def page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each page request. Out-of-bounds requests are logged as rejected and return no page."""
    requests = read_table(spark, data_dir, "report_requests")
    rejected_folder = f"{create_scratch_folder(spark, 'pages')}/refused"
    return score_table.serve_pages(
        read_table(spark, data_dir, "students"), requests, rejected_folder
    )


def students_paged_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the table as paginated JSON and report which pages contain out-of-bounds records."""
    return score_table.export_pages(
        read_table(spark, data_dir, "students"),
        f"{create_scratch_folder(spark, 'export')}/pages",
    )
