"""Read and write folders of uploaded UTF-8 CSV files as `lines(file_id, line_no, line_text)`.

An upload is a single file, or an `upload=<name>` folder whose part files, in name order, form one logical file.
Its `file_id` is its path relative to the uploads folder, so uploads are loaded in name order.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_replace,
    row_number,
    sequence,
    substring,
    substring_index,
    when,
)

from gradedesk.functions.csv_fields import (
    format_csv_record,
    field_texts,
    has_valid_quoting,
    has_unclosed_quote,
)
from gradedesk.operators.joins import MaterializedAggregate
from gradedesk.operators.ordering import partition_by_range
from gradedesk.sources.csv_spans import (
    merge_lines_across_blocks,
    merge_lines_within_blocks,
)
from gradedesk.sources.files import Folder
from gradedesk.sources.landing import decode_path, landing_reader, create_text_df
from gradedesk.workspace import materialize_checkpoint

_BLOCK_KEY = ["path", "block"]
_BYTE_ORDER_MARK = "\ufeff"
_SIGN_BIT = -(2**63)


def scan_text(
    spark: SparkSession, folder: str, *, streaming: bool = False
) -> DataFrame:
    """Read the lines of all files with their source `path` and `block` offset; see `number_lines`."""
    raw_lines = landing_reader(spark, streaming=streaming).text(folder, lineSep="\n")
    return raw_lines.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )


def _file_id(path: Column, folder: Folder) -> Column:
    relative_path = regexp_replace(
        path, rf"\A[^/]*(//[^/]*)?(/[^/]+){{{folder.depth()}}}/", ""
    )
    return decode_path(
        regexp_replace(relative_path, r"((?:\A|/)upload=[^/]+)/[^/]+\z", "$1")
    )


def _add_block_sequence_numbers(scanned: DataFrame) -> DataFrame:
    """Add `line_no`, which is consecutive within each block, and `record_no`, which skips empty lines.

    Empty lines are temporarily duplicated while a second id is generated. The difference between the two ids
    is the running count of empty lines.
    """
    is_empty = col("line_text").isin("", "\r")
    return (
        scanned.withColumn("line_no", monotonically_increasing_id())
        .withColumn("copy", explode(sequence(lit(0), is_empty.cast("int"))))
        .withColumn("with_copies", monotonically_increasing_id())
        .filter(col("copy") == 0)
        .withColumn(
            "record_no",
            when(~is_empty, col("line_no") - (col("with_copies") - col("line_no"))),
        )
        .drop("copy", "with_copies")
    )


def _strip_carriage_return(line: Column) -> Column:
    """Strip a trailing carriage return at the byte level, so that invalid UTF-8 is preserved."""
    stripped = substring(line.cast("binary"), 1, octet_length(line) - 1).cast("string")
    return when(line.endswith("\r"), stripped).otherwise(line)


def _sum_preceding_blocks(value: Column, file_id: Column) -> Column:
    """Return the cumulative sum of `value` over the preceding blocks of the same file."""
    return (
        F.sum(value).over(
            Window.partitionBy(file_id).orderBy(length("path"), "path", "block")
        )
        - value
    )


def _number_plain_lines(scanned: DataFrame, file_id: Column) -> DataFrame:
    def compute_offset(sequence_column: str) -> Column:
        return _sum_preceding_blocks(count(sequence_column), file_id) - F.min(
            sequence_column
        )

    lines = materialize_checkpoint(_add_block_sequence_numbers(scanned))
    blocks = lines.groupBy(_BLOCK_KEY).agg(
        file_id.alias("file_id"),
        (compute_offset("line_no") + 1).alias("line_shift"),
        compute_offset("record_no").alias("record_shift"),
    )
    return (
        MaterializedAggregate(blocks, _BLOCK_KEY)
        .attach_to(lines, spread_by=["line_no"])
        .select(
            "file_id",
            (col("line_no") + col("line_shift")).alias("line_no"),
            (col("record_no") + col("record_shift")).alias("record_no"),
            "line_text",
        )
    )


def _number_multiline_records(scanned: DataFrame, file_id: Column) -> DataFrame:
    fragments, segments = merge_lines_within_blocks(scanned)
    blocks = segments.groupBy(_BLOCK_KEY).agg(
        file_id.alias("file_id"),
        (_sum_preceding_blocks(F.sum("lines"), file_id) - F.min("stretch") + 1).alias(
            "line_shift"
        ),
        F.max(F.max("opens")).over(Window.partitionBy(file_id)).alias("spans"),
    )
    return merge_lines_across_blocks(
        fragments,
        MaterializedAggregate(blocks, _BLOCK_KEY).attach_to(
            segments, spread_by=["stretch"]
        ),
    )


def number_lines(scanned: DataFrame, folder: str) -> DataFrame:
    """Assign `file_id`, `line_no` and `record_no` to the unshuffled output of `scan_text`.

    `line_no` numbers a file's lines from 1, and `record_no` numbers its non-empty lines from 0. Large files
    are read as parallel blocks. A line's number is its position in its block plus the line counts of the
    preceding blocks, so lines are shuffled only where a quoted field may cross a block boundary.
    """
    all_quotes_closed = scanned.filter(has_unclosed_quote(col("line_text"))).isEmpty()
    assign_numbers = (
        _number_plain_lines if all_quotes_closed else _number_multiline_records
    )
    numbered = assign_numbers(
        scanned, _file_id(col("path"), Folder(scanned.sparkSession, folder))
    )
    return numbered.withColumn("line_text", _strip_carriage_return(col("line_text")))


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read all uploads in `folder` as one row per record, with lines numbered from 1 within each file."""
    return number_lines(scan_text(spark, folder), folder)


def list_uploads(scanned: DataFrame, folder: str) -> DataFrame:
    """Return the `file_id` and `hidden` flag of every upload in a `scan_text` source, including empty ones.

    Spark skips files whose names start with `_` or a dot, as those prefixes mark incomplete files.
    """
    spark = scanned.sparkSession
    visible = create_text_df(spark, scanned.inputFiles(), "path").select(
        _file_id(col("path"), Folder(spark, folder))
    )
    hidden = create_text_df(spark, Folder(spark, folder).hidden_entries(), "file_id")
    return hidden.withColumn("hidden", lit(True)).union(
        visible.distinct().withColumn("hidden", lit(False))
    )


def _upload_name(file_id: Column) -> Column:
    """Encode a signed id as 16 hex digits, preserving sort order."""
    return lpad(F.hex(file_id.bitwiseXOR(_SIGN_BIT)), 16, "0")


def parse_upload_file_id(path: Column) -> Column:
    """Parse the numeric file id from the path of an upload written by `write_uploads`."""
    return (
        conv(substring_index(path, "upload=", -1), 16, -10)
        .cast("long")
        .bitwiseXOR(_SIGN_BIT)
    )


def _escape_leading_bom(parts: DataFrame) -> DataFrame:
    """Double a byte-order mark at the start of a part file's data, because readers strip the first one."""
    text = col("line_text")
    is_first = (
        row_number().over(Window.partitionBy("file_id", "part").orderBy("line_no")) == 1
    )
    escaped = when(
        is_first & text.startswith(_BYTE_ORDER_MARK),
        concat(lit(_BYTE_ORDER_MARK), text),
    )
    return parts.withColumn("line_text", escaped.otherwise(text))


def write_uploads(lines: DataFrame, folder: str, *partition_by: str) -> None:
    """Write `lines`, one record per row, to a new folder as uploads ordered by their numeric file ids.

    Large files are written in parallel as part files. `partition_by` adds partition directories. Records that
    a reader would split or merge because of a bare line feed or an unclosed quote are requoted.
    """
    text = col("line_text")
    parts = partition_by_range(lines, "part", ["file_id", "line_no"])
    needs_requoting = (
        text.contains("\n") | has_unclosed_quote(text)
    ) & ~has_valid_quoting(text)
    requoted = when(
        needs_requoting, nullif(format_csv_record(field_texts(text)), lit(""))
    )
    parts = parts.withColumn("line_text", coalesce(requoted.otherwise(text), lit('""')))
    upload_lines = _escape_leading_bom(parts).withColumn(
        "upload", _upload_name(col("file_id"))
    )
    sorted_lines = upload_lines.sortWithinPartitions(
        *partition_by, "upload", "line_no"
    ).select(*partition_by, "upload", "line_text")
    sorted_lines.write.option("maxRecordsPerFile", 0).partitionBy(
        *partition_by, "upload"
    ).text(folder, lineSep="\r\n")
