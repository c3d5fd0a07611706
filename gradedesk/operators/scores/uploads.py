"""Parse and validate score records in uploaded CSV files.

The input is `lines(file_id, line_no, line_text)`. A file's lowest-numbered line is its header and every
other non-empty line is a record. Lines are validated within their partitions, so one large file
parallelizes as well as many small ones.

Lines read from a folder are pre-numbered: `line_no` starts at 1, and `record_no` gives each
record's position in its file. This avoids searching for the header and sorting the records.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    exists,
    get,
    greatest,
    is_valid_utf8,
    lit,
    min_by,
    sha2,
    size,
    substring,
    when,
)

from gradedesk.functions.csv_fields import (
    column_index,
    csv_field,
    field_texts,
    split_raw_fields,
    unquote,
)
from gradedesk.functions.errors import first_error_code
from gradedesk.functions.score_rules import csv_score, first_bounds_error
from gradedesk.operators.joins import MaterializedAggregate
from gradedesk.operators.ordering import add_row_number, add_group_row_number
from gradedesk.schemas import SCORE_FIELDS
from gradedesk.workspace import materialize_checkpoint

# Maps each field to its CSV header name.
CSV_COLUMNS = {
    "lastname": "Фамилия",
    "firstname": "Имя",
    "faculty": "Факультет",
    "course": "Курс",
    "score": "Оценка",
}
LINE_KEY = ("file_id", "line_no")


def _has_record_numbers(lines: DataFrame) -> bool:
    return "record_no" in lines.columns


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line number and the column index of each field."""
    candidates = (
        lines.filter(col("line_no") == 1) if _has_record_numbers(lines) else lines
    )
    headers = candidates.groupBy("file_id").agg(
        F.min("line_no").alias("header_no"),
        min_by("line_text", "line_no").alias("header"),
    )
    indexes = array(
        *(column_index(col("names"), name) for name in CSV_COLUMNS.values())
    )
    return (
        headers.withColumn("names", field_texts(col("header")))
        .select("file_id", "header_no", indexes.alias("indexes"))
        .withColumn("lacks_column", exists("indexes", lambda index: index.isNull()))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding `is_record`, the five fields and a `fault` code if it cannot be loaded.

    The codes are `not_utf8`, `missing_column` (set on all lines of the file), `short_line` and `bad_score`.
    """
    is_record = (col("line_no") > col("header_no")) & (col("line_text") != "")
    tokenized = (
        MaterializedAggregate(_parse_headers(lines), ["file_id"])
        .attach_to(lines, spread_by=["line_no"])
        .withColumns(
            {"is_record": is_record, "raw": split_raw_fields(col("line_text"))}
        )
    )
    field_values = {
        field: unquote(get("raw", col("indexes")[i]))
        for i, field in enumerate(CSV_COLUMNS)
    }
    error_code = first_error_code(
        not_utf8=~is_valid_utf8("line_text"),
        missing_column=col("lacks_column"),
        short_line=col("is_record") & (size("raw") <= array_max("indexes")),
        bad_score=col("is_record") & col("score").isNull(),
    )
    typed = tokenized.withColumns(field_values).withColumn(
        "score", csv_score(col("score"))
    )
    return typed.select(
        *lines.columns, "is_record", *SCORE_FIELDS, error_code.alias("fault")
    )


def build_file_receipts(parsed: DataFrame) -> DataFrame:
    """Summarize `parse_lines` output per file: its outcome, row counts and first invalid line, if any."""
    file_errors = {
        code: bool_or(col("fault").eqNullSafe(code))
        for code in ("not_utf8", "missing_column")
    }
    bad_line_no = when(col("fault") != "missing_column", col("line_no"))
    outcome = first_error_code(
        **file_errors, bad_line=count(bad_line_no) > 0
    ).otherwise("loaded")
    return parsed.groupBy("file_id").agg(
        outcome.alias("outcome"),
        count_if("is_record").alias("record_count"),
        when(outcome == "loaded", count_if("is_record"))
        .otherwise(0)
        .alias("rows_loaded"),
        count(bad_line_no).alias("bad_lines"),
        F.min(bad_line_no).alias("first_bad_line"),
    )


def find_unread_files(listing: DataFrame, read_files: DataFrame) -> DataFrame:
    """Return files in `listing(file_id, hidden)` but not in `read_files`, labeled `hidden_name` or `empty_file`."""
    outcome = (
        first_error_code(hidden_name=col("hidden"))
        .otherwise("empty_file")
        .alias("outcome")
    )
    return listing.join(read_files, "file_id", "left_anti").select("file_id", outcome)


def with_unread_files(receipts: DataFrame, listing: DataFrame) -> DataFrame:
    """Add a row to `receipts` for each file returned by `find_unread_files`."""
    all_receipts = receipts.unionByName(
        find_unread_files(listing, receipts), allowMissingColumns=True
    )
    return all_receipts.fillna(0, ["record_count", "rows_loaded", "bad_lines"])


def build_faculty_csv_lines(students: DataFrame) -> DataFrame:
    """Build CSV lines for one file per faculty: a header, then records in id order. `file_id` is their minimum id."""
    files = MaterializedAggregate(
        students.groupBy("faculty").agg(F.min("id").alias("file_id")), ["faculty"]
    )
    csv_line = concat_ws(
        ",", *(csv_field(col(field).cast("string")) for field in SCORE_FIELDS)
    )
    records = files.attach_to(students, spread_by=["id"]).select(
        "file_id", col("id").alias("line_no"), csv_line
    )
    # A null line number sorts before every id.
    headers = files.rows.select(
        "file_id", lit(None), lit(",".join(CSV_COLUMNS.values()))
    )
    return records.union(headers).toDF(*LINE_KEY, "line_text")


def _loadable_files(receipts: DataFrame) -> DataFrame:
    return receipts.filter(col("outcome") == "loaded").select("file_id", "rows_loaded")


def _get_file_records(files: DataFrame, parsed: DataFrame) -> DataFrame:
    return MaterializedAggregate(files, ["file_id"]).attach_to(
        parsed.filter("is_record"), spread_by=["line_no"]
    )


def assign_record_ids(
    parsed: DataFrame, receipts: DataFrame, first_id: int
) -> DataFrame:
    """Return the records of loadable files with consecutive ids from `first_id`, assigned in file and line order.

    Pre-numbered lines aren't shuffled, since only a starting id per file is needed.
    """
    files = _loadable_files(receipts)
    if not _has_record_numbers(parsed):
        return add_row_number(
            _get_file_records(files, parsed), "id", LINE_KEY, first=first_id
        )
    files = add_row_number(
        files, "first_id", ["file_id"], first=first_id, weight="rows_loaded"
    )
    return _get_file_records(files, parsed).withColumn(
        "id", col("first_id") + (col("record_no") - 1)
    )


def validate_csv_records(lines: DataFrame) -> DataFrame:
    """Return each record with its `outcome`: a parse error, a bounds error or `loaded`, in that precedence."""
    outcome = coalesce("fault", first_bounds_error(), lit("loaded"))
    records = parse_lines(lines).filter("is_record")
    return records.select(
        *LINE_KEY, "line_text", outcome.alias("outcome"), *SCORE_FIELDS
    )


def reconcile(lines: DataFrame, students: DataFrame) -> DataFrame:
    """Count the file rows, table rows and missing rows for each distinct record in the loadable files."""
    parsed = parse_lines(lines)
    records = _get_file_records(_loadable_files(build_file_receipts(parsed)), parsed)
    combined = records.select(*SCORE_FIELDS, "line_no").unionByName(
        students, allowMissingColumns=True
    )
    return (
        combined.groupBy(*SCORE_FIELDS)
        .agg(count("line_no").alias("file_rows"), count("id").alias("table_rows"))
        .filter(col("file_rows") > 0)
        .withColumn(
            "missing_rows", greatest(col("file_rows") - col("table_rows"), lit(0))
        )
    )


def find_duplicate_uploads(lines: DataFrame) -> DataFrame:
    """Map each file to the first file with an identical sequence of lines.

    A file's fingerprint sums the SHA-256 digests of its (position, text) pairs. Sums are
    order-independent, so no task needs to hold a whole file.
    """
    numbered = add_group_row_number(lines, "place", ["file_id"], ["line_no"])
    digests = numbered.select(
        "file_id", sha2(concat_ws(":", "place", "line_text"), 256).alias("digest")
    )
    digest_chunks = (
        conv(substring("digest", start, 16), 16, 10).cast("decimal(28,0)")
        for start in range(1, 64, 16)
    )
    files = materialize_checkpoint(
        digests.groupBy("file_id").agg(
            count("*").alias("line_count"),
            concat_ws(":", *map(F.sum, digest_chunks)).alias("fingerprint"),
        )
    )
    first_files = MaterializedAggregate(
        files.groupBy("fingerprint").agg(F.min("file_id").alias("first_file_id")),
        ["fingerprint"],
    )
    return first_files.attach_to(files, spread_by=["file_id"]).select(
        "file_id",
        "line_count",
        "first_file_id",
        (col("file_id") != col("first_file_id")).alias("is_repeat"),
    )
