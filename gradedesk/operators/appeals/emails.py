"""Validation and normalization of internationalized email addresses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    isnull,
    length,
    octet_length,
    when,
)

from gradedesk.functions import international_emails as emails
from gradedesk.functions.appeal_rules import MAX_EMAIL_LENGTH
from gradedesk.functions.errors import first_error_code

# Maximum length of the raw input, including any display name.
_MAX_TEXT_LENGTH = 2048


def with_international_emails(df: DataFrame) -> DataFrame:
    """Validate the raw `email` where `email_code` is null, normalizing it if valid and setting the code otherwise.

    The error codes are `bad_format`, `bad_mailbox`, `bad_domain`, `reserved_domain` and `too_long`.
    Valid rows also get `display_name` and `ascii_email`, the form for mail servers without Unicode
    support. `ascii_email` is null if the local part is not ASCII.
    """
    address = col("address")
    local_part = col("parts.mailbox")
    ascii_domain = col("parts.ascii_domain")
    is_intl = emails.is_internationalized(address)
    parts = when(
        is_intl, emails.parse_unicode_address(when(is_intl, address))
    ).otherwise(emails.parse_ascii_address(address))
    normalized = concat_ws("@", emails.normalize_local_part(local_part), "parts.domain")
    smtp_address = concat_ws("@", emails.normalize_local_part(local_part), ascii_domain)
    max_byte_length = greatest(
        *map(octet_length, ("address", "normalized", "on_the_wire"))
    )
    error_code = first_error_code(
        bad_format=~address.rlike(r"\A[^@]++@[^@]++\z"),
        bad_mailbox=~emails.is_valid_local_part(local_part),
        bad_domain=~emails.is_valid_hostname(ascii_domain),
        reserved_domain=emails.is_reserved_domain(ascii_domain),
        too_long=(max_byte_length > MAX_EMAIL_LENGTH)
        | (length("email") > _MAX_TEXT_LENGTH),
    )
    is_valid = isnull("email_code")
    email_columns = {
        "email": when(is_valid, col("normalized")),
        "ascii_email": when(
            is_valid & local_part.rlike(r"\A\p{ASCII}+\z"), col("on_the_wire")
        ),
        "display_name": when(
            is_valid & col("email").contains("<"),
            emails.extract_display_name(col("email")),
        ),
    }
    return (
        df.withColumn("address", emails.extract_address(col("email")))
        .withColumn("parts", parts)
        .withColumns({"normalized": normalized, "on_the_wire": smtp_address})
        .withColumn("email_code", coalesce("email_code", error_code))
        .withColumns(email_columns)
        .select(*df.columns, "ascii_email", "display_name")
    )
