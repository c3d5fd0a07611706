"""Strict parsing of JSON object members, bypassing Spark's permissive defaults.

Members are stored as variants to distinguish a missing member from an explicit null, and the number 85
from the string "85".
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    from_json,
    get,
    is_variant_null,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    struct,
    to_variant_object,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from gradedesk.operators.columns import let

_SURROGATE = r"u[dD][89a-fA-F]\p{XDigit}{2}"
_SURROGATE_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_UP_TO_LONE_SURROGATE = (
    rf"(?s)\G((?:[^\\]++|{_SURROGATE_PAIR}|\\(?!{_SURROGATE}).)*+)\\{_SURROGATE}"
)

# The variant parser fails at 1,000 digits or nesting levels and on very long names and strings.
# Inputs shorter than this can't reach those limits.
_MIN_LENGTH_FOR_PARSER_LIMITS = 1000
# Member names of 100 or more characters are blanked before the fallback parse, so input can't collide with
# the sentinel and corrupt-record field names.
_MAX_NAME_LENGTH = 99
_SEAL, _REFUSED = (
    name.ljust(_MAX_NAME_LENGTH + 1, "_") for name in ("seal", "refused")
)
_UNLIMITED_PARSER_OPTIONS = {
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
    **dict.fromkeys(("allowSingleQuotes", "allowNonNumericNumbers"), "false"),
    "columnNameOfCorruptRecord": _REFUSED,
}
_STRING_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
# Matches any JSON string. The capture groups exclude the content of long member names.
_STRING = rf'(?s)(")(?:{_STRING_CHARACTER}{{{_MAX_NAME_LENGTH + 1},}}+(?="\s*+:)|((?:[^"\\]++|\\.)*+))("?)'


def _replace_lone_surrogates(text: Column) -> Column:
    """Replace unpaired surrogates with U+FFFD. They would otherwise decode to `?`, which many rules accept."""
    replaced = regexp_replace(text, _UP_TO_LONE_SURROGATE, "$1\ufffd")
    return when(text.contains("\\ud") | text.contains("\\uD"), replaced).otherwise(text)


def _parse_members_without_limits(
    text: Column, sentinel: Column, names: Sequence[str]
) -> Column:
    """Build the `members` struct with a slower fallback parser that skips unknown members of any size."""

    def parse_members(document: Column) -> Column:
        def parse_member(name: str) -> Column:
            # A value nested too deeply to copy as a string would overflow the stack as a variant.
            # Any nested value works as a placeholder.
            too_deep = from_json(
                document,
                f"`{name}` string, `{_REFUSED}` string",
                _UNLIMITED_PARSER_OPTIONS,
            )[_REFUSED].isNotNull()
            placeholder = to_variant_object(array(array(lit(0))))
            value = from_json(document, f"`{name}` variant", _UNLIMITED_PARSER_OPTIONS)[
                name
            ]
            return when(too_deep, placeholder).otherwise(value).alias(name)

        wrapped_json = concat(
            lit("["),
            document,
            lit(f',{{"{_SEAL}":'),
            sentinel.cast("string"),
            lit("}]"),
        )
        items = from_json(
            wrapped_json, f"array<struct<{_SEAL}: long>>", _UNLIMITED_PARSER_OPTIONS
        )
        is_single_object = document.rlike(r"\A\s*+\{") & (
            get(items, 1)[_SEAL] == sentinel
        )
        return when(is_single_object, struct(*map(parse_member, names)))

    return let(regexp_replace(text, _STRING, "$1$2$3"), parse_members)


def with_json_members(df: DataFrame, text: Column, names: Sequence[str]) -> DataFrame:
    """Add a `members` struct with one variant per name, or null if `text` isn't a single valid JSON object.

    Duplicate keys resolve to the last value. Spark only supports this through a session config, which is
    enabled here; its only effect is that `parse_json` no longer fails on duplicate keys.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores content after the first value, so detect it by wrapping the input in an array with a
    # trailing sentinel. The sentinel is the hash of the input, so the input can't spoof it.
    raw_json = col("_json")
    sentinel = xxhash64("_json")
    wrapped_variant = try_parse_json(
        concat(lit("["), raw_json, lit(","), sentinel.cast("string"), lit("]"))
    )
    schema_ddl = ", ".join(f"`{name}`: variant" for name in names)
    sentinel_matches = try_variant_get("members", "$[1]", "long") == sentinel
    needs_fallback = isnull("members") & (
        octet_length(raw_json) >= _MIN_LENGTH_FOR_PARSER_LIMITS
    )
    members = when(
        sentinel_matches, try_variant_get("members", "$[0]", f"struct<{schema_ddl}>")
    )
    members = members.when(
        needs_fallback, _parse_members_without_limits(raw_json, sentinel, names)
    )
    parsed_df = df.withColumn("_json", _replace_lone_surrogates(text)).withColumn(
        "members", wrapped_variant
    )
    return parsed_df.withColumn("members", members).drop("_json")


def is_explicit_null(member: Column) -> Column:
    """Check whether the member is present and set to JSON null."""
    return is_variant_null(member)


def is_missing(member: Column) -> Column:
    """Check whether the member is absent or null."""
    return member.isNull() | is_variant_null(member)


def as_text(member: Column) -> Column:
    """Return the value of a JSON string, or null for any other type.

    Any variant casts to string, but only a string casts to binary.
    """
    return try_variant_get(member, "$", "binary").cast("string")


def as_texts(member: Column) -> Column:
    """Return the elements of a JSON array containing only strings, or null for any other value."""
    items = try_variant_get(member, "$", "array<binary>").cast("array<string>")
    return when(~exists(items, lambda item: item.isNull()), items)


def as_number(member: Column) -> Column:
    """Cast a JSON number, boolean or numeric string to double. Return null for any other value."""
    return try_variant_get(member, "$", "double")
