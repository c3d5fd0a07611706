"""Helpers that avoid re-evaluating expensive column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    from_json,
    inline,
    lit,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, DataType


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like `withColumn`, but block predicate pushdown so downstream filters reuse the computed value.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    parse a JSON body once per field reference. Filters on a generator's output can't be pushed below it.
    """
    return df.withColumn(name, explode(array(expr)))


def select_no_pushdown(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Like `select`, but block predicate pushdown for every column. See `with_column_no_pushdown`."""
    return df.select(*columns).select(inline(array(struct("*"))))


def let(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once however often `func` references it, even inside lambdas."""
    return transform(array(expr), lambda x: func(x))[0]


def array_literal(items: list, item_type: DataType) -> Column:
    """Build a constant array, sent to the JVM as a single JSON literal regardless of its length."""
    return from_json(lit(json.dumps(items)), ArrayType(item_type))
