"""CRUD requests on individual score records: `requests(seq, http_method, student_id, body)`.

POST creates a record, GET reads one, PUT patches one and DELETE removes one. Requests are ordered only by `seq`.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    isnull,
    lit,
    max_by,
    size,
    struct,
    when,
)

from gradedesk.functions.errors import body_errors, first_error_code
from gradedesk.functions.json_members import (
    as_text,
    is_explicit_null,
    is_missing,
    with_json_members,
)
from gradedesk.functions.score_rules import bounds_code, parse_json_score
from gradedesk.operators.columns import select_no_pushdown
from gradedesk.operators.joins import MaterializedAggregate
from gradedesk.operators.ordering import add_row_number, add_preceding_state
from gradedesk.operators.scores.corrections import add_found_flag
from gradedesk.schemas import SCORE_FIELDS
from gradedesk.workspace import materialize_checkpoint

REJECTION_OUTCOMES = ("ignored", "invalid", "not_found", "null_violation")


def method_is(*methods: str) -> Column:
    """Check whether the request's `http_method` exactly matches one of `methods`."""
    return col("http_method").isin(*methods)


def is_valid() -> Column:
    """Check whether a request from `validate_record_requests` has no errors."""
    return size("errors") == 0


def creates_record() -> Column:
    """Check whether a request from `validate_record_requests` creates a record."""
    return method_is("POST") & is_valid()


def validate_record_requests(requests: DataFrame) -> DataFrame:
    """Parse the body's five fields and add `errors` and `sets_null` (true if any field is explicitly null).

    A POST requires all five fields, while a PUT may omit any. Other requests have no errors.
    The raw `body` is kept only for invalid requests.
    """
    has_body = method_is("POST", "PUT")
    parsed = with_json_members(requests, when(has_body, col("body")), SCORE_FIELDS)
    members = {field: col("members")[field] for field in SCORE_FIELDS}
    values = {
        field: parse_json_score(member) if field == "score" else as_text(member)
        for field, member in members.items()
    }
    missing_code = when(method_is("POST"), "missing")
    error_codes = {
        field: when(is_missing(member), missing_code)
        .when(isnull(field), "bad_type")
        .otherwise(bounds_code(field))
        for field, member in members.items()
    }
    validated = parsed.withColumns(values).withColumns(
        {
            "errors": body_errors(has_body & isnull("members"), error_codes),
            "sets_null": reduce(operator.or_, map(is_explicit_null, members.values())),
            "score": col("score").try_cast("int"),
        }
    )
    invalid_body = when(~is_valid(), col("body")).alias("body")
    return select_no_pushdown(
        validated,
        "seq",
        "http_method",
        "student_id",
        invalid_body,
        *SCORE_FIELDS,
        "errors",
        "sets_null",
    )


def get_body_errors(requests: DataFrame) -> DataFrame:
    """Return one row per invalid field in each POST and PUT body."""
    return validate_record_requests(requests.filter(method_is("POST", "PUT"))).select(
        "seq", "http_method", inline("errors")
    )


def patch_outcomes(students: DataFrame, patches: DataFrame) -> DataFrame:
    """Return the `outcome` of each validated PUT against the current table, reading only the table's ids."""
    flagged = add_found_flag(
        patches.select("seq", "student_id", "errors", "sets_null"), students
    )
    outcome = first_error_code(
        invalid=~is_valid(), not_found=~col("found"), null_violation=col("sets_null")
    )
    return flagged.select(
        "seq", "student_id", outcome.otherwise("applied").alias("outcome"), "errors"
    )


def resolve_deletes(students: DataFrame, requests: DataFrame) -> DataFrame:
    """Add a `deleted` flag that is true for the first delete request on each existing record."""
    first_requests = requests.groupBy(col("student_id").alias("id")).agg(
        F.min("seq").alias("seq")
    )
    applied_deletes = first_requests.join(students, "id").select(
        "seq", lit(True).alias("deleted")
    )
    return requests.join(applied_deletes, "seq", "left").fillna(False, ["deleted"])


def get_referenced_ids(requests: DataFrame) -> MaterializedAggregate:
    """Return the distinct ids of the stored records that the validated `requests` may reference."""
    return MaterializedAggregate(
        requests.filter(~creates_record())
        .select(col("student_id").alias("id"))
        .distinct(),
        ["id"],
    )


def _build_events(existing: DataFrame, requests: DataFrame, last_id: int) -> DataFrame:
    """Key the requests by record `id` and add a create event with a null `seq` for each `existing` record."""
    create_requests = add_row_number(
        requests.filter(creates_record()), "id", ["seq"], first=last_id + 1
    )
    other_requests = requests.filter(~creates_record()).withColumn(
        "id", col("student_id")
    )
    create_events = create_requests.unionByName(
        existing, allowMissingColumns=True
    ).withColumn("is_birth", lit(True))
    return create_events.unionByName(other_requests.withColumn("is_birth", lit(False)))


def replay(existing: DataFrame, requests: DataFrame, last_id: int) -> DataFrame:
    """Compute each validated request's `outcome`, `id` and record as if the requests ran sequentially.

    New records get consecutive ids after `last_id`. Since ids are never reused, a record exists
    exactly when the latest create or DELETE event for its id is a create, and each field holds the
    last value written to it. Both are running values, so no loop over a record's requests is needed.

    `existing` holds the records matching `get_referenced_ids`. `requests` is read several times
    and should be checkpointed.
    """
    is_create = col("is_birth")
    is_write = is_create | (method_is("PUT") & is_valid() & ~col("sets_null"))
    written_values = {field: when(is_write, col(field)) for field in SCORE_FIELDS}
    state = {f"earlier_{field}": value for field, value in written_values.items()}
    state["exists"] = when(is_create, True).when(method_is("DELETE"), False)
    events = add_preceding_state(
        materialize_checkpoint(_build_events(existing, requests, last_id)),
        ["id"],
        ["seq"],
        latest=state,
    )

    outcome = first_error_code(
        ignored=~method_is("POST", "GET", "PUT", "DELETE"),
        invalid=~is_valid(),
        created=is_create,
        not_found=~col("exists").eqNullSafe(True),
        null_violation=col("sets_null"),
        applied=method_is("PUT"),
        deleted=method_is("DELETE"),
    ).otherwise("found")
    current_values = {
        field: coalesce(value, f"earlier_{field}")
        for field, value in written_values.items()
    }
    results = events.filter(col("seq").isNotNull()).withColumns(
        {"outcome": outcome, **current_values}
    )
    return results.select(*requests.columns, "outcome", "id")


def build_responses(replayed: DataFrame) -> DataFrame:
    """Build a response for each request from `replay`: its outcome and the resulting record, if any."""
    has_record = col("outcome").isin("created", "applied", "found")
    record_columns = (
        when(has_record, col(name)).alias(name) for name in ("id", *SCORE_FIELDS)
    )
    return replayed.select("seq", "outcome", *record_columns)


def compute_net_changes(replayed: DataFrame) -> DataFrame:
    """Return the final state of each record changed by `replay`, with `deleted` as a tombstone flag."""
    state = struct(*SCORE_FIELDS, (col("outcome") == "deleted").alias("deleted"))
    changes = replayed.filter(col("outcome").isin("created", "applied", "deleted"))
    return (
        changes.groupBy("id")
        .agg(max_by(state, "seq").alias("state"))
        .select("id", "state.*")
    )
