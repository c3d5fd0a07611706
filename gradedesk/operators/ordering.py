"""Row numbers and running aggregates over ordered data that is too large for one task.

A window function processes an entire group, or an entire table, in one task. These operators first
range-partition the rows into ranges of similar size. Each range is windowed independently, and one
summary row per range carries state across the boundaries. The range bounds come from a sample, which
affects only partition balance, never the result. They are embedded in the plan as literals, so a
retried task assigns exactly the same row numbers.

The input is scanned more than once, so checkpoint it if it is expensive to compute. Key columns must
be numeric, boolean or string; nulls sort first.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    last,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import LongType

from gradedesk.operators.columns import array_literal, with_column_no_pushdown
from gradedesk.session import tasks_for, tasks_to_hold

_RANGE_ID = "_slice"
_SAMPLES_PER_RANGE = 60


def _choose_range_bounds(
    keys: DataFrame, get_task_count: Callable[[DataFrame, int], int]
) -> list[Row]:
    """Sample distinct, ascending bounds that split the rows evenly into at most one range per task."""
    row_count = keys.count()
    range_count = get_task_count(keys, row_count)
    if range_count == 1:
        return []
    sample = keys.sample(
        min(1.0, _SAMPLES_PER_RANGE * range_count / row_count), seed=0
    ).collect()
    sample.sort(key=lambda key: [(value is not None, value) for value in key])
    return list(
        dict.fromkeys(
            sample[len(sample) * i // range_count] for i in range(1, range_count)
        )
    )


class _KeyRanges:
    """Contiguous key ranges of a DataFrame. `cuts[n]` is the exclusive upper bound of range n."""

    def __init__(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        get_task_count: Callable[[DataFrame, int], int] = tasks_for,
    ):
        keys = df.select(*key_cols)
        bounds = _choose_range_bounds(keys, get_task_count)
        self.count = len(bounds) + 1
        self.cuts = array_literal([bound.asDict() for bound in bounds], keys.schema)
        # Binary search for each row's range, unrolled so that it runs in generated code.
        self.rows = df.withColumn(_RANGE_ID, lit(0))
        for power in reversed(range(len(bounds).bit_length())):
            probe = col(_RANGE_ID) + 2**power
            at_or_above_bound = get(self.cuts, probe - 1) <= struct(*key_cols)
            self.rows = self.rows.withColumn(
                _RANGE_ID, when(at_or_above_bound, probe).otherwise(col(_RANGE_ID))
            )
        self.rows = with_column_no_pushdown(self.rows, _RANGE_ID, col(_RANGE_ID))

    def distributed(self) -> DataFrame:
        """Repartition the rows into one partition per range."""
        return self.rows.repartitionById(self.count, _RANGE_ID)

    def totals_before(self, value: Column) -> list[int]:
        """Return, for each range, the sum of `value` over all preceding ranges (exclusive prefix sum)."""
        totals = (
            dict(self.rows.groupBy(_RANGE_ID).agg(F.sum(value)).collect())
            if self.count > 1
            else {}
        )
        return list(
            accumulate(
                (totals.get(range_id, 0) for range_id in range(self.count - 1)),
                initial=0,
            )
        )


def partition_by_range(
    df: DataFrame, output_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Partition `df` into `order_by` ranges small enough to sort in memory, adding the range id as `output_col`."""
    return (
        _KeyRanges(df, order_by, tasks_to_hold)
        .distributed()
        .withColumnRenamed(_RANGE_ID, output_col)
    )


def add_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    *,
    first: int = 1,
    weight: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers as `output_col`, starting at `first` and ordered by the unique key `order_by`.

    If `weight` names a column, each row reserves that many numbers and is assigned the first of them.
    """
    ranges = _KeyRanges(df, order_by)
    increment = col(weight) if weight else lit(1)
    offsets = array_literal(
        [first + total for total in ranges.totals_before(increment)], LongType()
    )
    window = (
        Window.partitionBy(_RANGE_ID)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    row_number = get(offsets, col(_RANGE_ID)) + (
        F.sum(increment).over(window) - increment
    )
    return ranges.distributed().withColumn(output_col, row_number).drop(_RANGE_ID)


def add_group_row_number(
    df: DataFrame, output_col: str, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number within each group as `output_col`, ordered by the unique key `order_by`."""
    return add_preceding_state(df, group_by, order_by, count=output_col).withColumn(
        output_col, col(output_col) + 1
    )


def add_preceding_state(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *,
    count: str | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows of each row's group, ordered by the unique key `order_by`.

    `count` names a new column for the number of preceding rows. `latest` maps new column names to
    expressions; each new column holds the last non-null value of its expression among those rows.
    """
    latest = latest or {}
    ranges = _KeyRanges(df, [*group_by, *order_by])
    window = (
        Window.partitionBy(_RANGE_ID, *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    state_cols = {
        name: last(value, ignorenulls=True).over(window)
        for name, value in latest.items()
    }
    if count:
        state_cols[count] = F.count("*").over(window)
    windowed = ranges.distributed().withColumns(state_cols)
    if ranges.count == 1:
        return windowed.drop(_RANGE_ID)

    # Only a range's first group can have rows in earlier ranges, so there is at most one boundary state per range.
    boundary_states = broadcast(
        _compute_boundary_states(ranges, group_by, order_by, latest)
    )
    joined = windowed.join(
        boundary_states, struct(_RANGE_ID, *group_by) == col("_into"), "left"
    )
    merged_cols = {name: coalesce(name, col("_carry")[name]) for name in latest}
    if count:
        merged_cols[count] = col(count) + coalesce(col("_carry._rows"), lit(0))
    return joined.withColumns(merged_cols).drop(_RANGE_ID, "_into", "_carry")


def _compute_boundary_states(
    ranges: _KeyRanges,
    group_by: Sequence[str],
    order_by: Sequence[str],
    latest: Mapping[str, Column],
) -> DataFrame:
    """For each range that starts mid-group, compute the state that group accumulated in earlier ranges."""
    upper_bound = get(ranges.cuts, col(_RANGE_ID))
    in_boundary_group = struct(*group_by) == struct(
        *(upper_bound[name].alias(name) for name in group_by)
    )
    last_values = (
        max_by(value, when(value.isNotNull(), struct(*order_by))).alias(name)
        for name, value in latest.items()
    )
    partials = (
        ranges.rows.filter(in_boundary_group)
        .groupBy(_RANGE_ID, *group_by)
        .agg(F.count("*").alias("_rows"), *last_values)
    )
    window = Window.partitionBy(*group_by).orderBy(_RANGE_ID)
    state = struct(
        F.sum("_rows").over(window).alias("_rows"),
        *(last(name, ignorenulls=True).over(window).alias(name) for name in latest),
    )
    return partials.select(
        struct((col(_RANGE_ID) + 1).alias(_RANGE_ID), *group_by).alias("_into"),
        state.alias("_carry"),
    )
