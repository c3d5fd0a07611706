"""Readers for landing folders, where upstream systems deliver JSON files for batch and streaming ingestion."""

from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    replace,
    struct,
    to_json,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from gradedesk.operators.columns import select_no_pushdown
from gradedesk.schemas import APPEAL_REQUESTS
from gradedesk.sources.files import Folder
from gradedesk.sources.stored_table import StoredTable
from gradedesk.workspace import materialize_checkpoint

CORRUPT_RECORD = "damaged"
CORRUPT_LINES = "damaged_lines"


def landing_reader(
    spark: SparkSession, *, streaming: bool
) -> DataFrameReader | DataStreamReader:
    """Return a batch or streaming reader with recursive file lookup enabled."""
    # By default, a stream ignores files modified more than a week before the newest file.
    reader = (
        spark.readStream.option("maxFileAge", "36500d") if streaming else spark.read
    )
    return reader.option("recursiveFileLookup", True)


def read_records(
    spark: SparkSession,
    landing_path: str,
    schema: StructType,
    *,
    required: Sequence[str] = (),
    streaming: bool = False
) -> DataFrame:
    """Read JSON Lines records from a landing folder using `schema`.

    A line that doesn't match `schema`, or lacks a `required` value, has its text in the extra `CORRUPT_RECORD`
    column and nulls in all other columns.
    """
    read_schema = StructType([*schema, StructField(CORRUPT_RECORD, StringType())])
    records = landing_reader(spark, streaming=streaming).json(
        landing_path, schema=read_schema, columnNameOfCorruptRecord=CORRUPT_RECORD
    )
    corrupt_record = coalesce(
        CORRUPT_RECORD,
        *(when(isnull(name), to_json(struct(*schema.names))) for name in required)
    )
    data_columns = (
        when(corrupt_record.isNull(), col(name)).alias(name) for name in schema.names
    )
    # Corrupt record detection must not depend on which columns a job selects.
    return select_no_pushdown(
        records, *data_columns, corrupt_record.alias(CORRUPT_RECORD)
    )


def quarantine_corrupt_records(table: StoredTable, records: DataFrame) -> DataFrame:
    """Append corrupt records to the table's `CORRUPT_LINES` log and return the valid records."""
    records = materialize_checkpoint(records)
    corrupt_lines = records.filter(isnotnull(CORRUPT_RECORD)).select(
        col(CORRUPT_RECORD).alias("line")
    )
    if not corrupt_lines.isEmpty():
        table.log(CORRUPT_LINES, corrupt_lines)
    return records.filter(isnull(CORRUPT_RECORD)).drop(CORRUPT_RECORD)


def read_appeal_requests(
    spark: SparkSession, landing_path: str, *, streaming: bool = False
) -> DataFrame:
    """Read JSON Lines appeal requests from a landing folder.

    A corrupt line becomes a request with a null id and the raw line as its body, so it is quarantined downstream.
    """
    records = read_records(spark, landing_path, APPEAL_REQUESTS, streaming=streaming)
    return records.select(
        "request_id", "received_at", coalesce(CORRUPT_RECORD, "body").alias("body")
    )


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the small UTF-8 files directly in `folder` as one `(file_name, file_text)` row each.

    Spark skips files whose names start with `_` or a dot, so their `file_text` is empty.
    """
    raw_files = spark.read.text(folder, wholetext=True)
    hidden_names = [
        path for path in Folder(spark, folder).hidden_entries() if "/" not in path
    ]
    file_names = create_text_df(
        spark,
        [
            *hidden_names,
            *(unquote(uri.rpartition("/")[2]) for uri in raw_files.inputFiles()),
        ],
        "file_name",
    )
    file_contents = raw_files.select(
        decode_path(col("_metadata.file_name")), "value"
    ).toDF("file_name", "file_text")
    return file_names.join(file_contents, "file_name", "left").fillna("")


def create_text_df(
    spark: SparkSession, values: list[str], column_name: str
) -> DataFrame:
    """Create a single-column DataFrame from a list of strings, such as a folder listing."""
    return spark.createDataFrame(pa.table({column_name: pa.array(values, pa.string())}))


def decode_path(path: Column) -> Column:
    """Percent-decode a path from Spark's file metadata."""
    return url_decode(replace(path, lit("+"), lit("%2B")))
