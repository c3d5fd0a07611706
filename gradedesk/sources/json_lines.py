"""JSON Lines datasets: one UTF-8 document per line, with ISO dates and unescaped Cyrillic."""

from pyspark.sql import DataFrame

# Spark's default format would truncate timestamps to milliseconds.
WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_json_lines(rows: DataFrame, folder: str, *partition_by: str) -> None:
    """Write `rows` to a new folder as JSON Lines, partitioned by the `partition_by` columns."""
    rows.write.options(**WRITE_OPTIONS).partitionBy(list(partition_by)).json(folder)
