"""Build validation error codes and collect them into `array<struct<field, code>>` columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit, struct, when


def first_error_code(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null. Chain `otherwise` to set a default."""
    (code, condition), *rest = conditions.items()
    case_expr = when(condition, code)
    for code, condition in rest:
        case_expr = case_expr.when(condition, code)
    return case_expr


def error_list(codes: Mapping[str, Column]) -> Column:
    """Build an array of `(field, code)` structs for fields with a non-null code, in input order."""
    entries = [
        struct(lit(field).alias("field"), code.alias("code"))
        for field, code in codes.items()
    ]
    return F.filter(array(*entries), lambda entry: entry["code"].isNotNull())


def body_errors(is_malformed: Column, codes: Mapping[str, Column]) -> Column:
    """Return one error per invalid field, or only `(body, malformed)` if the request body can't be parsed."""
    return (
        when(is_malformed, error_list({"body": lit("malformed")}))
        .when(coalesce(*codes.values()).isNull(), array())
        .otherwise(error_list(codes))
    )
