"""Filter score records by id, faculty or course, and paginate them. String comparisons are exact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gradedesk.functions.score_rules import LOW_SCORE, MAX_SCORE, MIN_SCORE
from gradedesk.operators.ordering import add_row_number

DEFAULT_PAGE_SIZE = 100
MAX_PAGE_SIZE = 1000
# A top-k sends `skip + limit` rows from every partition to one task, so use it only for small offsets.
_SHALLOW_PAGE_END = 2000


def by_id(students: DataFrame, student_id: int) -> DataFrame:
    """Return the record with this id, or an empty DataFrame."""
    return students.filter(col("id") == student_id)


def by_faculty(students: DataFrame, faculty: str) -> DataFrame:
    """Return all records for a faculty, or an empty DataFrame if it is unknown."""
    return students.filter(col("faculty") == faculty)


def check_threshold(threshold: int) -> None:
    """Raise `ValueError` if `threshold` is outside the valid score range."""
    if not MIN_SCORE <= threshold <= MAX_SCORE:
        raise ValueError(
            f"threshold must be between {MIN_SCORE} and {MAX_SCORE}, got {threshold}"
        )


def filter_below_threshold(
    students: DataFrame, threshold: int = LOW_SCORE
) -> DataFrame:
    """Return the records with a score strictly below `threshold`."""
    check_threshold(threshold)
    return students.filter(col("score") < threshold)


def low_scores(
    students: DataFrame, course: str, threshold: int = LOW_SCORE
) -> DataFrame:
    """Return a course's records with a score strictly below `threshold`."""
    return filter_below_threshold(students, threshold).filter(col("course") == course)


def with_position(students: DataFrame) -> DataFrame:
    """Add `position`, the zero-based row number in id order. Ids have gaps, so they can't serve as offsets."""
    return add_row_number(students, "position", ["id"], first=0)


def page(
    students: DataFrame, skip: int = 0, limit: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return up to `limit` records in id order, starting at offset `skip`."""
    if skip < 0:
        raise ValueError(f"skip must not be negative, got {skip}")
    if not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"limit must be between 1 and {MAX_PAGE_SIZE}, got {limit}")
    if skip + limit <= _SHALLOW_PAGE_END:
        return students.orderBy("id").offset(skip).limit(limit)
    start_id = (
        with_position(students.select("id"))
        .filter(col("position") == skip)
        .agg(F.min("id"))
        .first()[0]
    )
    return students.filter(col("id") >= lit(start_id)).orderBy("id").limit(limit)
