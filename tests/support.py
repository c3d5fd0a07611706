"""Helpers for building inputs and comparing results."""

import io
import itertools
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradedesk.schemas import INPUT_TABLES
from gradedesk.sources.stored_table import StoredTable
from gradedesk.sources.tables import table_path

# Force small inputs through the large-data code paths: many partitions, salted joins and no automatic broadcasts.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# A time zone with a half-hour offset and daylight saving time, in which 2023-03-12 02:30 doesn't exist.
NON_UTC_CONF = {"spark.sql.session.timeZone": "America/St_Johns"}
_SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def _to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from the given tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_data_folder(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the input tables to `data_dir` as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def write_files(base_dir: Path, files: Mapping[str, str | bytes]) -> str:
    """Write each file verbatim to its relative path under `base_dir`, encoding strings as UTF-8."""
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(base_dir)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read the rows of an input table without Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, table_name)).to_pylist()
    ]


def run_sql(data_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run `query` on `data_dir` with DuckDB and return its schema, in Spark `dtypes` format, and its rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        result = connection.sql(query)
        types = [
            _SPARK_TYPES.get(name, name)
            for name in map(str.lower, map(str, result.types))
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def _to_hashable(value: object) -> object:
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual_counts, expected_counts = (
        Counter(
            map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
        )
        for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=repr)[:3]}; "
            f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
        )


def evaluate_column_function(
    spark: SparkSession, texts: Iterable[str], column_func: Callable[[Column], Column]
) -> dict:
    """Apply `column_func` to each text and return the results keyed by text."""
    return dict(
        create_df(spark, zip(texts), "text string")
        .select("text", column_func(col("text")))
        .collect()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of `df`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffle_row_counts(job: Callable[[], DataFrame | None]) -> list[float]:
    """Return the row count of each shuffle in the DataFrames that `job` writes, checkpoints or returns.

    Counts are accurate to three significant digits.
    """
    captured_dfs = []

    def make_spy(method: Callable) -> Callable:
        return lambda df: captured_dfs.append(df) or method(df)

    write = property(make_spy(ClassicFrame.write.fget))
    checkpoint = make_spy(ClassicFrame.checkpoint)
    with mock.patch.multiple(ClassicFrame, write=write, checkpoint=checkpoint):
        captured_dfs.append(job())
    counts = []
    for df in (df.select("*") for df in captured_dfs if df is not None):
        df.collect()
        counts += map(
            float,
            re.findall(
                r"ShuffleQueryStage .*rowCount=([\d.E+]+)", get_physical_plan(df)
            ),
        )
    return counts


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_before_commit(location: str, after: int = 0) -> Iterator[None]:
    """Crash the enclosed job after it writes rows to the table at `location` but before it commits them.

    Table creation and the first `after` commits to the table succeed.
    """
    original_commit = StoredTable._commit
    commit_counter = itertools.count()

    def commit_or_crash(table: StoredTable) -> None:
        if (
            table.location == location
            and StoredTable(table.spark, location).exists()
            and next(commit_counter) >= after
        ):
            raise SimulatedCrash("simulated stop")
        original_commit(table)

    with mock.patch.object(StoredTable, "_commit", commit_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="simulated stop"
        ):
            yield
