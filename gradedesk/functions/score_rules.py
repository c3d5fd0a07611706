"""Validation rules for score records, and score parsing from JSON and CSV."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, length, lit, rint, when, xxhash64

from gradedesk.functions.json_members import as_number, as_text
from gradedesk.schemas import PERSON_KEY, SCORE_FIELDS

# Inclusive bounds per field: length in code points for strings, numeric value for the score.
BOUNDS = {
    "lastname": (1, 100),
    "firstname": (1, 100),
    "faculty": (1, 50),
    "course": (1, 100),
    "score": (0, 100),
}
MIN_SCORE, MAX_SCORE = BOUNDS["score"]
# Default threshold; scores strictly below it are considered low.
LOW_SCORE = 30


def bounds_check_value(field: str) -> Column:
    """Return the value to check against the bounds of `field`: the score itself or the string length."""
    return col(field) if field == "score" else length(field)


def in_bounds(field: str) -> Column:
    """Check whether the column `field` is within its bounds. Return null for a null value."""
    return bounds_check_value(field).between(*BOUNDS[field])


def bounds_code(field: str) -> Column:
    """Return `out_of_range` (scores) or `bad_length` (strings) if `field` is out of bounds, otherwise null."""
    return when(~in_bounds(field), "out_of_range" if field == "score" else "bad_length")


def first_bounds_error() -> Column:
    """Return the error code of the first out-of-bounds field, or null if there is none."""
    return coalesce(*map(bounds_code, SCORE_FIELDS))


def is_complete() -> Column:
    """Check whether all five fields of the record are non-null."""
    return reduce(operator.and_, (col(field).isNotNull() for field in SCORE_FIELDS))


def person_key() -> dict[str, Column]:
    """Return a 128-bit person hash as two columns, which shuffle and sort much faster than three strings."""
    return {
        f"person_{half}": xxhash64(lit(half), *PERSON_KEY) for half in ("high", "low")
    }


def parse_json_score(member: Column) -> Column:
    """Parse a whole number from a JSON value such as `85`, `85.0`, `"85"` or a boolean; return null if invalid.

    The result is a double, so arbitrarily large numbers can still be reported as out of range.
    """
    number = as_number(member)
    has_valid_format = coalesce(
        as_text(member).rlike(r"\A\s*[+-]?[0-9]+(\.0+)?\s*\z"), lit(True)
    )
    return when(has_valid_format & (number == rint(number)), number)


def csv_score(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as a 32-bit integer; return null if invalid."""
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("int"))
