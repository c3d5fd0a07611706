"""Versioned Parquet or JSON tables with atomic commits.

Overwriting a folder deletes the old data before the new data is durable. Instead, every write goes to a new folder
under `<location>/data`, and a small manifest under `<location>/versions` then lists the folders that make up the
table and its logs. Reads are plain scans of those folders, so a failed job's partial writes are never visible.

A table supports one writer at a time. Files are never overwritten or deleted.
"""

import json
import zlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32
from pyspark.sql.types import StructType

from gradedesk.sources import json_lines
from gradedesk.sources.files import Folder, rebalance_for_write

_ROWS_DATASET = "rows"
_BUCKET = "bucket"


class BucketSpec(NamedTuple):
    """Hash-partitions a table into `number` bucket folders by the CRC-32 of a string column."""

    column: str
    number: int


class Step(NamedTuple):
    """Identifies a writer's unit of work, such as a micro-batch. Numbers increase monotonically per writer.

    The table records the step of each commit, so a writer can skip work that is already committed.
    """

    writer: str
    number: int


def _version_file(version: int) -> str:
    return f"{version:010d}.json"


def _find_latest_version(versions: Folder) -> int:
    """Find the latest version by exponential search, relying on versions being consecutive from 1.

    This avoids listing the thousands of manifests that a stream can produce.
    """

    def is_missing(version: int) -> bool:
        return not versions.has(_version_file(version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def _new_dataset_metadata(schema: StructType) -> dict:
    return {
        "schema": schema.toNullable().jsonValue(),
        "format": "parquet",
        "buckets": None,
        "folders": [],
    }


def _is_external_folder(folder: str) -> bool:
    """Return whether `folder` is an external dataset. These are listed by URI, and managed folders by name."""
    return ":" in folder


class StoredTable:
    """The latest version of the table at `location`, with its rows, named Parquet logs and progress markers."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._versions = Folder(spark, f"{location}/versions")
        self._number = _find_latest_version(self._versions)
        self._state = (
            json.loads(self._versions.read_text(_version_file(self._number)))
            if self._number
            else None
        )
        self._drafting = False

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        location: str,
        schema: StructType,
        *,
        key: Sequence[str] = (),
        file_format: str = "parquet",
        buckets: BucketSpec | None = None,
        start_from: str | None = None,
    ) -> "StoredTable":
        """Open the table, creating it if it doesn't exist. An existing table is not modified.

        A new table is empty, or initialized from the unpartitioned dataset at `start_from`. That dataset is
        read in place, never copied or modified, so it must remain unchanged.
        """
        table = cls(spark, location)
        if not table.exists():
            folders = [Folder(spark, start_from).existing_uri()] if start_from else []
            dataset = _new_dataset_metadata(schema) | {
                "format": file_format,
                "buckets": buckets,
                "folders": folders,
            }
            table._state = {
                "key": list(key),
                "datasets": {_ROWS_DATASET: dataset},
                "marks": {},
            }
            table._commit()
        elif table.schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"{location} holds {table.schema.simpleString()}, not {schema.simpleString()}"
            )
        return table

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._state is not None

    @property
    def schema(self) -> StructType:
        """The schema that the table was created with."""
        return StructType.fromJson(self._datasets[_ROWS_DATASET]["schema"])

    @property
    def key(self) -> list[str]:
        """The primary key columns, or an empty list if the table was created without a key."""
        return self._state["key"]

    def mark(self, name: str) -> int | None:
        """Return the value of a progress marker, such as a writer's last committed step, or None if unset."""
        return self._state["marks"].get(name) if self.exists() else None

    def has_seen(self, step: Step | None) -> bool:
        """Return whether `step`, or a later step from the same writer, has been committed."""
        last_committed = self.mark(step.writer) if step else None
        return last_committed is not None and last_committed >= step.number

    def read(self) -> DataFrame:
        """Read a snapshot of this version. Later writes don't affect the returned DataFrame.

        Use `net_changes.current_rows` instead for a table that receives streaming upserts or deletes.
        """
        return self._scan(self._datasets[_ROWS_DATASET])

    def find(self, value: str) -> DataFrame:
        """Return the rows whose bucket column equals `value`, pruning all other buckets."""
        dataset = self._datasets[_ROWS_DATASET]
        column, num_buckets = dataset["buckets"]
        bucket = f"{_BUCKET}={zlib.crc32(value.encode()) % num_buckets}"
        data_folder = Folder(self.spark, f"{self.location}/data")
        candidate_folders = [
            folder if _is_external_folder(folder) else f"{folder}/{bucket}"
            for folder in dataset["folders"]
        ]
        existing_folders = [
            folder
            for folder in candidate_folders
            if _is_external_folder(folder) or data_folder.has(folder)
        ]
        return self._scan(dataset | {"folders": existing_folders}).filter(
            col(column) == value
        )

    def has_log(self, name: str) -> bool:
        """Return whether the log `name` exists, even if it is empty."""
        return name in self._datasets

    def read_log(self, name: str) -> DataFrame:
        """Read all rows of a log, such as the table's receipts or rejected records."""
        if not self.has_log(name):
            raise FileNotFoundError(f"{self.location} has no log called {name}")
        return self._scan(self._datasets[name])

    @contextmanager
    def one_commit(self, step: Step | None = None) -> Iterator[None]:
        """Commit all writes in the block, together with `step`, as one atomic transaction.

        Outside a transaction, each write is committed separately.
        """
        previous_state = deepcopy(self._state)
        is_outermost = not self._drafting
        self._drafting = True
        try:
            yield
            if step:
                self._state["marks"][step.writer] = step.number
            if is_outermost:
                self._commit()
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._drafting = not is_outermost

    def append(self, df: DataFrame) -> DataFrame:
        """Append `df` and return the written rows, including any extra columns that table reads omit."""
        extra_fields = (
            field for field in df.schema if field.name not in self.schema.names
        )
        return self._add(
            _ROWS_DATASET, df.to(StructType([*self.schema, *extra_fields]))
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Like `append`, but replace all existing rows. `df` may be derived from the rows it replaces."""
        with self.one_commit():
            self.truncate()
            return self.append(df)

    def truncate(self) -> None:
        """Remove all rows, keeping the table, its logs and its progress markers."""
        with self.one_commit():
            self._datasets[_ROWS_DATASET]["folders"] = []

    def log(self, name: str, df: DataFrame, *, regroup: bool = True) -> DataFrame:
        """Append `df` to the log `name` and return the written rows. `regroup` rebalances to avoid small files."""
        return self._add(name, rebalance_for_write(df) if regroup else df)

    def drop_log(self, name: str) -> None:
        """Remove the log `name` from the manifest, if it exists."""
        with self.one_commit():
            self._datasets.pop(name, None)

    def set_mark(self, name: str, value: int | None) -> None:
        """Set a progress marker, which persists across versions until it is set again."""
        with self.one_commit():
            self._state["marks"][name] = value

    @property
    def _datasets(self) -> dict[str, dict]:
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.location}")
        return self._state["datasets"]

    def _scan(self, dataset: dict) -> DataFrame:
        schema = StructType.fromJson(dataset["schema"])
        if not dataset["folders"]:
            return self.spark.range(0).select().to(schema).limit(0)
        paths = [
            folder if _is_external_folder(folder) else f"{self.location}/data/{folder}"
            for folder in dataset["folders"]
        ]
        return self.spark.read.load(
            paths, dataset["format"], schema, mode="FAILFAST", recursiveFileLookup=True
        )

    def _add(self, name: str, df: DataFrame) -> DataFrame:
        folder = f"{self._number + 1:010d}-{name}-{uuid4().hex}"
        with self.one_commit():
            dataset = self._datasets.setdefault(name, _new_dataset_metadata(df.schema))
            writer = df.write
            if dataset["buckets"]:
                column, num_buckets = dataset["buckets"]
                bucketed = df.withColumn(_BUCKET, crc32(column) % num_buckets)
                writer = bucketed.hint("rebalance", _BUCKET).write.partitionBy(_BUCKET)
            options = json_lines.WRITE_OPTIONS if dataset["format"] == "json" else {}
            writer.save(f"{self.location}/data/{folder}", dataset["format"], **options)
            dataset["folders"].append(folder)
        return self._scan(
            _new_dataset_metadata(df.schema)
            | {"format": dataset["format"], "folders": [folder]}
        )

    def _commit(self) -> None:
        self._versions.publish_text(
            _version_file(self._number + 1), json.dumps(self._state)
        )
        self._number += 1
