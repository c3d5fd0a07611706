"""Spark session setup and configuration helpers for sizing job parallelism."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MIN_ROWS_PER_TASK = 25_000
_TARGET_ROWS_PER_TASK = 250_000
_MOST_ROWS_PER_TASK = 1_000_000
# Above this partition count, Spark by default buffers and sorts each task's entire shuffle output.
_MAX_UNBUFFERED_SHUFFLE_PARTITIONS = 200
_SETTINGS = {
    # Jobs checkpoint intermediate results, which would otherwise accumulate in a long-running stream.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of every column expression costs more than running many of the small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "gradedesk", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from spark-submit or `overrides`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the shuffle partition count configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))


def is_partition_coalescing_enabled(rows: DataFrame) -> bool:
    """Return whether AQE shuffle partition coalescing is enabled for the DataFrame's session."""
    config_keys = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    return all(
        rows.sparkSession.conf.get(name).lower() == "true" for name in config_keys
    )


def tasks_for(rows: DataFrame, row_count: int) -> int:
    """Return the task count for `row_count` rows: the shuffle partition count, or fewer to avoid tiny tasks."""
    max_tasks = (
        row_count // _MIN_ROWS_PER_TASK
        if is_partition_coalescing_enabled(rows)
        else row_count
    )
    return max(1, min(get_shuffle_partitions(rows), max_tasks))


def tasks_to_hold(rows: DataFrame, row_count: int) -> int:
    """Like `tasks_for`, but exceed the shuffle partition count if needed to fit each task's rows in memory."""
    target_tasks = min(
        math.ceil(row_count / _TARGET_ROWS_PER_TASK), _MAX_UNBUFFERED_SHUFFLE_PARTITIONS
    )
    return max(
        tasks_for(rows, row_count),
        target_tasks,
        math.ceil(row_count / _MOST_ROWS_PER_TASK),
    )
