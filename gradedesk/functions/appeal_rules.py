"""Normalization and validation rules for support appeal fields."""

import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    btrim,
    concat,
    get,
    instr,
    left,
    length,
    lit,
    regexp_replace,
    right,
    size,
    sort_array,
    substr,
    translate,
)

from gradedesk.functions.errors import first_error_code
from gradedesk.functions.json_members import as_text, as_texts
from gradedesk.functions.times import age_in_years, iso_date, iso_time

# Allowed issue types: no network access, phone not working, email not arriving.
ALLOWED_ISSUES = ("нет доступа к сети", "не работает телефон", "не приходят письма")
# A capitalized Cyrillic word; one trailing newline is allowed.
NAME_PATTERN = r"\A[А-ЯЁ][а-яё]+\n?\z"
# A Russian phone number with punctuation removed: +7 or 8, then ten digits.
PHONE_PATTERN = r"\A(\+7|8)\p{Nd}{10}\z"
# Maximum plausible subscriber age in years, and maximum deliverable email address length in characters.
MAX_AGE = 150
MAX_EMAIL_LENGTH = 254

WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
LOCAL_PART_CHARACTERS = r"A-Za-z0-9!#$%&'*+\-/=?^_`{|}~"
DOMAIN_LABEL = r"[a-z0-9]++(?:-++[a-z0-9]++)*+"
_LOCAL_PART = rf"[{LOCAL_PART_CHARACTERS}]++(?:\.[{LOCAL_PART_CHARACTERS}]++)*+"
_EMAIL_PATTERN = rf"\A{_LOCAL_PART}@{DOMAIN_LABEL}(?:\.{DOMAIN_LABEL})++\z"


class FieldRule(NamedTuple):
    """Extraction, normalization and validation steps for one field of an appeal body.

    `read` extracts the value from its JSON member and returns null on a type mismatch. `clean` normalizes
    it for storage. `fault` takes the cleaned value and the received timestamp and returns an error code,
    or null if the value is valid. The defaults accept any string unchanged.
    """

    fault: Callable[[Column, Column], Column] = lambda _value, _received_at: lit(None)
    clean: Callable[[Column], Column] = lambda value: value
    read: Callable[[Column], Column] = as_text


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so homoglyphs such as the Kelvin sign are never mapped to ASCII."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def strip_phone(phone: Column) -> Column:
    """Remove all characters except Unicode decimal digits and plus signs."""
    return regexp_replace(phone, r"[^\p{Nd}+]+", "")


def subscriber_key(phone: Column) -> Column:
    """Return the last ten characters of a cleaned phone number, so its +7 and 8 forms share a key."""
    return right(phone, lit(10))


def normalize_email(email: Column) -> Column:
    """Trim the address and lowercase its domain, preserving the case of the local part."""
    address = btrim(email, lit(WHITESPACE))
    at_pos = instr(address, "@")
    return concat(left(address, at_pos), ascii_lower(substr(address, at_pos + 1)))


def first_unknown_issue(issues: Column) -> Column:
    """Return the first issue not in `ALLOWED_ISSUES`, or null if there is none."""
    return get(array_except(issues, lit(list(ALLOWED_ISSUES))), 0)


def sorted_distinct_issues(issues: Column) -> Column:
    """Return the distinct non-null issues, sorted by code point."""
    return sort_array(array_except(issues, array(lit(None).cast("string"))))


def _validate_name(name: Column, _received_at: Column) -> Column:
    return first_error_code(empty=name == "", bad_format=~name.rlike(NAME_PATTERN))


def _validate_birth_date(birth_date: Column, received_at: Column) -> Column:
    return first_error_code(
        bad_format=birth_date.isNull(),
        not_in_past=birth_date >= received_at.cast("date"),
        too_old=age_in_years(birth_date, received_at) > MAX_AGE,
    )


def _validate_phone(phone: Column, _received_at: Column) -> Column:
    return first_error_code(bad_format=~phone.rlike(PHONE_PATTERN))


def _validate_email(email: Column, _received_at: Column) -> Column:
    return first_error_code(
        bad_format=(length(email) > MAX_EMAIL_LENGTH) | ~email.rlike(_EMAIL_PATTERN)
    )


def _validate_issues(issues: Column, _received_at: Column) -> Column:
    return first_error_code(
        empty=size(issues) == 0, not_allowed=first_unknown_issue(issues).isNotNull()
    )


def _validate_issue_time(noticed_at: Column, received_at: Column) -> Column:
    return first_error_code(
        bad_format=noticed_at.isNull(), in_future=noticed_at > received_at
    )


APPEAL_RULES = {
    "lastname": FieldRule(_validate_name),
    "firstname": FieldRule(_validate_name),
    "birth_date": FieldRule(_validate_birth_date, clean=iso_date),
    "phone": FieldRule(_validate_phone, clean=strip_phone),
    "email": FieldRule(_validate_email, clean=normalize_email),
    "issues": FieldRule(_validate_issues, clean=array_distinct, read=as_texts),
    "issue_datetime": FieldRule(_validate_issue_time, clean=iso_time),
}
