"""Readers for input tables, each stored as `<name>.parquet` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from gradedesk.schemas import INPUT_TABLES
from gradedesk.sources.files import repartition_if_small


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw text, repartitioning small inputs to parallelize parsing across cores."""
    return repartition_if_small(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )
