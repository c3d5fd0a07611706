"""Explicit schemas. No schema is inferred from data, and all `timestamp_ntz` values are in UTC."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampNTZType()


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SCORE = {
    "lastname": _TEXT,
    "firstname": _TEXT,
    "faculty": _TEXT,
    "course": _TEXT,
    "score": _INT,
}
_CONTACT = {
    "lastname": _TEXT,
    "firstname": _TEXT,
    "birth_date": DateType(),
    "phone": _TEXT,
    "email": _TEXT,
}
_APPEAL = {**_CONTACT, "issues": ArrayType(_TEXT), "issue_datetime": _TIME}

SCORE_FIELDS = tuple(_SCORE)
CONTACT_FIELDS = tuple(_CONTACT)
APPEAL_FIELDS = tuple(_APPEAL)

# Score records have one row per score; these columns identify the student.
PERSON_KEY = ("lastname", "firstname", "faculty")

STUDENTS = _struct(id=_LONG, **_SCORE)
SCORE_CSV_LINES = _struct(file_id=_LONG, line_no=_LONG, line_text=_TEXT)
STUDENT_BATCHES = _struct(seq=_LONG, batch_id=_LONG, **_SCORE)
STUDENT_REQUESTS = _struct(
    seq=_LONG, received_at=_TIME, http_method=_TEXT, student_id=_LONG, body=_TEXT
)
STUDENT_CHANGES = _struct(seq=_LONG, student_id=_LONG, **_SCORE)
REPORT_REQUESTS = _struct(
    request_id=_LONG,
    route=_TEXT,
    faculty=_TEXT,
    course=_TEXT,
    threshold=_INT,
    page_skip=_LONG,
    page_limit=_INT,
)

APPEAL_REQUESTS = _struct(request_id=_LONG, received_at=_TIME, body=_TEXT)
APPEALS = _struct(appeal_id=_TEXT, **_APPEAL, created_at=_TIME)
APPEAL_FILES = _struct(file_name=_TEXT, file_text=_TEXT)
APPEAL_LOOKUPS = _struct(lookup_id=_LONG, asked_at=_TIME, appeal_id=_TEXT)

# request_id is null for appeals that were imported rather than submitted.
STORED_APPEALS = _struct(request_id=_LONG, appeal_id=_TEXT, **_APPEAL, created_at=_TIME)
QUARANTINED_REQUESTS = _struct(
    request_id=_LONG,
    received_at=_TIME,
    body=_TEXT,
    errors=ArrayType(_struct(field=_TEXT, code=_TEXT)),
)
# request_id and appeal_id come from the subscriber's latest appeal and break ties with later-arriving appeals.
SUBSCRIBER_DIRECTORY = _struct(
    subscriber=_TEXT,
    **_CONTACT,
    appeal_count=_LONG,
    first_at=_TIME,
    last_at=_TIME,
    request_id=_LONG,
    appeal_id=_TEXT
)
EPISODES = _struct(
    subscriber=_TEXT,
    started_at=_TIME,
    ended_at=_TIME,
    appeal_count=_LONG,
    issues=ArrayType(_TEXT),
)
HOURLY_COUNTS = _struct(
    hour_start=_TIME, issue=_TEXT, appeal_count=_LONG, first_received_at=_TIME
)
FACULTY_SUMMARY = _struct(
    faculty=_TEXT, row_count=_LONG, score_total=_LONG, avg_score=DoubleType()
)
LINE_ORIGINS = _struct(id=_LONG, file_id=_TEXT, line_no=_LONG, record_no=_LONG)

INPUT_TABLES = {
    "students": STUDENTS,
    "score_csv_lines": SCORE_CSV_LINES,
    "student_batches": STUDENT_BATCHES,
    "student_requests": STUDENT_REQUESTS,
    "student_changes": STUDENT_CHANGES,
    "report_requests": REPORT_REQUESTS,
    "appeal_requests": APPEAL_REQUESTS,
    "international_requests": APPEAL_REQUESTS,
    "appeals": APPEALS,
    "appeal_files": APPEAL_FILES,
    "appeal_lookups": APPEAL_LOOKUPS,
}
