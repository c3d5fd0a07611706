"""Parse CSV lines whose column count and order vary between files.

Spark's CSV reader applies one header to all files in a read and can't distinguish missing fields from empty
ones, so uploads are read as text and split here. A field that starts with a double quote may contain commas,
line breaks and doubled quotes; if unclosed, it runs to the end of its line. Quotes elsewhere are literal.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    size,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf',((?:"{_QUOTED_CONTENT}"?+)?+[^,]*+)'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_CONTENT})"?+(.*)'
_UNCLOSED_QUOTE = rf'(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'


def _may_open_quote(line: Column) -> Column:
    """Pre-filter with a byte search, so most lines skip the decoding that a regex requires."""
    return line.startswith('"') | line.contains(',"')


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return _may_open_quote(line) & line.rlike(rf"\A{_UNCLOSED_QUOTE}")


def has_valid_quoting(record: Column) -> Column:
    """Check whether every field is either fully quoted or free of quotes and line feeds."""
    return concat(lit(","), record).rlike(
        rf'\A(?:,(?:"{_QUOTED_CONTENT}"|[^",\n]*+))*+\z'
    )


def has_unescaped_quote(line: Column) -> Column:
    """Check whether a line has an unescaped double quote, meaning it can't be entirely inside a quoted field."""
    return line.contains('"') & ~line.rlike(rf"\A{_QUOTED_CONTENT}\z")


def closes_quote(line: Column) -> Column:
    """Check whether a line starting inside a quoted field closes it with a quote before a comma or end of line."""
    may_close = line.contains('",') | line.endswith('"') | line.endswith('"\r')
    return may_close & line.rlike(rf'\A{_QUOTED_CONTENT}"(?:,|\r?\z)')


def reopens_quote(line: Column) -> Column:
    """Check whether a line starting inside a quoted field closes it and ends inside another one."""
    return _may_open_quote(line) & line.rlike(
        rf'\A{_QUOTED_CONTENT}",{_UNCLOSED_QUOTE}'
    )


def csv_field(text: Column) -> Column:
    """Format a string as a CSV field, quoting it if needed. Null becomes an empty field."""
    escaped = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    needs_quotes = (
        text.contains(",")
        | text.contains("\n")
        | text.contains('"')
        | text.contains("\r")
    )
    return when(needs_quotes, escaped).otherwise(coalesce(text, lit("")))


def format_csv_record(values: Column) -> Column:
    """Format an array of strings as a CSV record, quoting fields as needed."""
    return array_join(transform(values, csv_field), ",")


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes."""
    regex_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD))
    return when(line.contains('"'), regex_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Unquote and unescape a raw field. Any text after the closing quote is kept unchanged."""
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED_FIELD, 2)
    stripped = substring(field.cast("binary"), 2, octet_length(field) - 2).cast(
        "string"
    )
    text = when(field.endswith('"') & ~stripped.contains('"'), stripped).otherwise(
        concat(unescaped, suffix)
    )
    return when(field.startswith('"'), text).otherwise(field)


def field_texts(line: Column) -> Column:
    """Parse a line into an array of unquoted field values."""
    return transform(split_raw_fields(line), unquote)


def column_index(header: Column, name: str) -> Column:
    """Return the zero-based index of the last column named `name`, or null if there is none."""
    reverse_pos = array_position(reverse(header), name)
    return when(reverse_pos > 0, size(header) - reverse_pos).cast("int")
