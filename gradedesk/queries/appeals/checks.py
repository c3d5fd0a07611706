"""Queries that validate submitted appeals without storing them."""

from pyspark.sql import DataFrame, SparkSession

from gradedesk.operators.appeals import intake_quality, validation
from gradedesk.sources.tables import read_for_parsing


def appeals_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw request body into seven typed columns, flagging missing fields and type mismatches."""
    return validation.conform_to_schema(
        read_for_parsing(spark, data_dir, "appeal_requests")
    )


def check_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each last and first name is a capitalized Cyrillic word."""
    return validation.check_names(read_for_parsing(spark, data_dir, "appeal_requests"))


def check_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each birth date is a valid, plausible date in the past, and derive the age."""
    return validation.check_birth_dates(
        read_for_parsing(spark, data_dir, "appeal_requests")
    )


def clean_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate phone numbers and strip punctuation from the valid ones."""
    return validation.check_field(
        read_for_parsing(spark, data_dir, "appeal_requests"), "phone"
    )


def check_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ASCII email addresses, trimming the valid ones and lowercasing their domains."""
    return validation.check_field(
        read_for_parsing(spark, data_dir, "appeal_requests"), "email"
    )


def check_emails_international(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate emails against the international rules, which allow display names and reject reserved domains."""
    return validation.check_international_emails(
        read_for_parsing(spark, data_dir, "appeal_requests")
    )


def international_form_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate emails from the international form, which accepts any script, against the international rules."""
    return validation.check_international_emails(
        read_for_parsing(spark, data_dir, "international_requests")
    )


def check_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's deduplicated issue list, or its first invalid issue type."""
    return validation.check_issues(read_for_parsing(spark, data_dir, "appeal_requests"))


def check_issue_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert issue timestamps to UTC and flag those that were in the future when reported."""
    return validation.check_issue_times(
        read_for_parsing(spark, data_dir, "appeal_requests")
    )


def intake_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily request failure rates by field and error."""
    return intake_quality.compute_error_rates(
        validation.validate_requests(
            read_for_parsing(spark, data_dir, "appeal_requests")
        )
    )


def rejected_request_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which rejected subscribers retried successfully within a day and which need a follow-up call."""
    return intake_quality.find_successful_retries(
        validation.validate_requests(
            read_for_parsing(spark, data_dir, "appeal_requests")
        )
    )
