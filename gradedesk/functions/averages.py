"""Mean score calculation and rounding for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import format_number, lit, replace, try_divide


def round_to_two_decimals(value: Column) -> Column:
    """Round a double to two decimals, using half-even rounding on its exact binary value.

    Spark's `round` and `bround` use the shortest decimal representation, so they treat 61.275
    as a tie even though the double is slightly smaller. `format_number` uses the exact value.
    """
    return replace(format_number(value, 2), lit(",")).cast("double")


def mean_score(total: Column, row_count: Column) -> Column:
    """Return `total / row_count` rounded to two decimals, or null if there are no rows.

    Using an integer total makes the result independent of Spark's summation order.
    """
    return round_to_two_decimals(try_divide(total, row_count))
