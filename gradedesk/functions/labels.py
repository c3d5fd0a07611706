"""Format labels for numbered listings and normalize labels for comparison."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string, lower, regexp_replace, trim


def preview_label() -> Column:
    """Format `item_no` and the record's columns as `1. Lastname Firstname - Course: 85`."""
    return format_string(
        "%s. %s %s - %s: %s", "item_no", "lastname", "firstname", "course", "score"
    )


def course_label() -> Column:
    """Format `item_no` and `course` as `1. Course`."""
    return format_string("%s. %s", "item_no", "course")


def low_score_label() -> Column:
    """Format `item_no` and the record's columns as `1. Lastname Firstname (Faculty): 12`."""
    return format_string(
        "%s. %s %s (%s): %s", "item_no", "lastname", "firstname", "faculty", "score"
    )


def normalize_label(label: Column) -> Column:
    """Lowercase the label, collapse whitespace to single spaces and trim it."""
    return trim(regexp_replace(lower(label), r"[ \t\n\r\u00a0]+", " "))
