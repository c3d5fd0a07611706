"""Validation of submitted appeals: `requests(request_id, received_at, body)`.

Each request is validated against its own `received_at`, so results don't depend on when a job
runs. These transformations never shuffle or fail on a bad record, and all support streaming DataFrames.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    inline,
    isnull,
    lit,
    size,
    struct,
    uuid,
    when,
)

from gradedesk.functions.appeal_rules import (
    APPEAL_RULES,
    FieldRule,
    first_unknown_issue,
)
from gradedesk.functions.errors import body_errors, error_list, first_error_code
from gradedesk.functions.json_members import is_missing, with_json_members
from gradedesk.functions.times import age_in_years, iso_date, iso_time
from gradedesk.operators.appeals.emails import with_international_emails
from gradedesk.operators.columns import select_no_pushdown
from gradedesk.schemas import APPEAL_FIELDS


def _error_code(field: str) -> Column:
    return col(f"{field}_code")


def _value_if_valid(field: str) -> Column:
    return when(_error_code(field).isNull(), col(field)).alias(field)


def apply_rules(requests: DataFrame, rules: Mapping[str, FieldRule]) -> DataFrame:
    """Add `malformed` and, for each rule, the cleaned `<field>` and its first error as `<field>_code`.

    `malformed` (the body is not a JSON object), `missing` and `bad_type` take precedence over rule-specific errors.
    """
    members = col("members")
    parsed = with_json_members(requests, col("body"), list(rules))
    extracted = parsed.withColumns(
        {f"{field}_given": rule.read(members[field]) for field, rule in rules.items()}
    )
    cleaned = extracted.withColumns(
        {field: rule.clean(col(f"{field}_given")) for field, rule in rules.items()}
    )
    is_malformed = members.isNull()
    error_codes = (
        first_error_code(
            malformed=is_malformed,
            missing=is_missing(members[field]),
            bad_type=isnull(f"{field}_given"),
        )
        .otherwise(rule.fault(col(field), col("received_at")))
        .alias(f"{field}_code")
        for field, rule in rules.items()
    )
    return cleaned.select(
        *requests.columns, is_malformed.alias("malformed"), *rules, *error_codes
    )


def validate_requests(
    requests: DataFrame, international_emails: bool = False
) -> DataFrame:
    """Return each request's `errors` and its seven cleaned fields, with invalid fields set to null.

    The raw `body` is kept only for rejected requests. A record without a `request_id` or `received_at`
    can't be validated and is rejected as a malformed `request`. Email addresses must be plain
    ASCII unless `international_emails` is set.
    """
    missing_metadata = isnull("request_id") | isnull("received_at")
    errors = when(
        missing_metadata, error_list({"request": lit("malformed")})
    ).otherwise(
        body_errors(
            col("malformed"), {field: _error_code(field) for field in APPEAL_FIELDS}
        )
    )
    if international_emails:
        with_codes = with_international_emails(
            apply_rules(requests, APPEAL_RULES | {"email": FieldRule()})
        )
    else:
        with_codes = apply_rules(requests, APPEAL_RULES)
    validated = with_codes.withColumn("errors", errors)
    rejected_body = when(~is_accepted(), col("body")).alias("body")
    return select_no_pushdown(
        validated,
        "request_id",
        "received_at",
        rejected_body,
        *map(_value_if_valid, APPEAL_FIELDS),
        "errors",
    )


def is_accepted() -> Column:
    """Return a predicate that is true for rows from `validate_requests` with no errors."""
    return size("errors") == 0


def select_accepted_appeals(validated: DataFrame) -> DataFrame:
    """Return accepted requests as cleaned appeals, using `received_at` as `created_at`."""
    return validated.filter(is_accepted()).select(
        "request_id", *APPEAL_FIELDS, col("received_at").alias("created_at")
    )


def select_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return one row per rejected request, with its raw body and all its errors."""
    return validated.filter(~is_accepted()).select(
        "request_id", "received_at", "body", "errors"
    )


def add_appeal_id(appeals: DataFrame) -> DataFrame:
    """Add a random UUID as `appeal_id`. It is nondeterministic, so write the rows and read them back before use."""
    return appeals.withColumn("appeal_id", uuid())


def _check_parsed(value: Column, _received_at: Column) -> Column:
    return first_error_code(bad_format=value.isNull())


def conform_to_schema(requests: DataFrame) -> DataFrame:
    """Parse the seven JSON fields into typed but uncleaned columns, listing `problems` such as `phone:bad_type`."""
    rules = {field: FieldRule(read=rule.read) for field, rule in APPEAL_RULES.items()}
    rules |= {
        "birth_date": FieldRule(_check_parsed, clean=iso_date),
        "issue_datetime": FieldRule(_check_parsed, clean=iso_time),
    }
    schema_errors = (
        when(~col("malformed"), concat(lit(f"{field}:"), _error_code(field)))
        for field in APPEAL_FIELDS
    )
    return apply_rules(requests, rules).select(
        "request_id",
        "malformed",
        *APPEAL_FIELDS,
        array_compact(array(*schema_errors)).alias("problems"),
    )


def _validate_fields(requests: DataFrame, *fields: str) -> DataFrame:
    return apply_rules(requests, {field: APPEAL_RULES[field] for field in fields})


def check_names(requests: DataFrame) -> DataFrame:
    """Return two rows per request, for the last and first name, each with the valid name or an error `code`."""
    fields = ("lastname", "firstname")
    field_results = (
        struct(
            lit(field).alias("field"),
            _value_if_valid(field).alias("valid_name"),
            _error_code(field).alias("code"),
        )
        for field in fields
    )
    return _validate_fields(requests, *fields).select(
        "request_id", inline(array(*field_results))
    )


def check_field(requests: DataFrame, field: str) -> DataFrame:
    """Return each request's cleaned value for `field` if valid, otherwise its error `code`."""
    return _validate_fields(requests, field).select(
        "request_id", _value_if_valid(field), _error_code(field).alias("code")
    )


def check_issues(requests: DataFrame) -> DataFrame:
    """Return each request's deduplicated issues if valid, otherwise the error `code` and first unknown issue."""
    unknown_issue = first_unknown_issue(col("issues")).alias("first_offender")
    return _validate_fields(requests, "issues").select(
        "request_id",
        _value_if_valid("issues"),
        unknown_issue,
        _error_code("issues").alias("code"),
    )


def check_issue_times(requests: DataFrame) -> DataFrame:
    """Return each request's `issue_datetime` in UTC and any error `code`. Future timestamps are still returned."""
    error_code = _error_code("issue_datetime").alias("code")
    return _validate_fields(requests, "issue_datetime").select(
        "request_id", "issue_datetime", error_code
    )


def check_birth_dates(requests: DataFrame) -> DataFrame:
    """Return each request's birth date and age if plausible, otherwise the error `code`."""
    validated = _validate_fields(requests, "birth_date").withColumn(
        "birth_date", _value_if_valid("birth_date")
    )
    age = age_in_years(col("birth_date"), col("received_at"))
    return validated.select(
        "request_id",
        "birth_date",
        age.alias("age"),
        _error_code("birth_date").alias("code"),
    )


def check_international_emails(requests: DataFrame) -> DataFrame:
    """Validate each email as an internationalized address, returning its normalized forms or the error `code`."""
    validated = with_international_emails(apply_rules(requests, {"email": FieldRule()}))
    return validated.select(
        "request_id",
        "email",
        "ascii_email",
        "display_name",
        _error_code("email").alias("code"),
    )
