"""Insert, update and delete records in the stored score table.

Each job commits its outcome or rejection logs atomically with the rows, so an interrupted job persists neither.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from gradedesk.functions.score_rules import is_complete
from gradedesk.operators.joins import MaterializedAggregate, filter_new_keys
from gradedesk.operators.scores import corrections, inserts, record_calls
from gradedesk.operators.scores.record_calls import creates_record, method_is
from gradedesk.plans.score_table import LAST_CREATED_ID, open_for_batch
from gradedesk.schemas import SCORE_FIELDS
from gradedesk.sources.net_changes import REMOVED, current_rows, current_view, rewrite
from gradedesk.sources.stored_table import StoredTable
from gradedesk.workspace import materialize_checkpoint

REJECTED_BATCHES = "refused_batches"
REJECTED_RECORDS = "refused_records"
REJECTED_REQUESTS = "refused_calls"
LATE_REQUESTS = "late_calls"
PATCH_OUTCOMES = "patch_outcomes"
CORRECTION_OUTCOMES = "correction_outcomes"

_REJECTED_REQUEST_COLUMNS = [
    "seq",
    "http_method",
    "student_id",
    "body",
    "errors",
    "outcome",
]
_LAST_REQUEST_SEQ = "last_call_seq"
_PROCESSED_REQUESTS = "handled_calls"


def append_batches(batches: DataFrame, location: str) -> DataFrame:
    """Append batches of typed records, rejecting a whole batch if any field is null. Returns the added rows."""
    table = open_for_batch(batches.sparkSession, location)
    accepted, rejected = inserts.split_complete_batches(batches)
    new_records = inserts.assign_ids(accepted, ["batch_id", "seq"], table.read())
    with table.one_commit():
        table.log(REJECTED_BATCHES, rejected)
        return table.append(
            new_records.select("id", *SCORE_FIELDS, "batch_id", "seq", "batch_rows")
        )


def insert_records(records: DataFrame, location: str) -> DataFrame:
    """Insert typed records in `seq` order, rejecting only those with a null field. Returns the new rows with their ids."""
    table = open_for_batch(records.sparkSession, location)
    records = records.select("seq", *SCORE_FIELDS)
    with table.one_commit():
        table.log(REJECTED_RECORDS, records.filter(~is_complete()))
        inserted = table.append(
            inserts.assign_ids(records.filter(is_complete()), ["seq"], table.read())
        )
    return inserted.select("seq", "id", *SCORE_FIELDS)


def create_records(requests: DataFrame, location: str) -> DataFrame:
    """Insert a record for each valid POST. Returns a `created` flag and the new record, if any, per POST."""
    table = open_for_batch(requests.sparkSession, location)
    validated = record_calls.validate_record_requests(
        requests.filter(method_is("POST"))
    )
    posts = materialize_checkpoint(validated.withColumn("created", creates_record()))
    valid = posts.filter("created").select("seq", "created", *SCORE_FIELDS)
    rejected = posts.filter(~col("created"))
    with table.one_commit():
        table.log(
            REJECTED_REQUESTS,
            rejected.withColumn("outcome", lit("invalid")).select(
                _REJECTED_REQUEST_COLUMNS
            ),
        )
        inserted = table.append(inserts.assign_ids(valid, ["seq"], table.read()))
    created = inserted.select("seq", "created", "id", *SCORE_FIELDS)
    return created.unionByName(
        rejected.select("seq", "created"), allowMissingColumns=True
    )


def patch_records(requests: DataFrame, location: str) -> DataFrame:
    """Update only the fields present in each valid PUT, and log every patch to `PATCH_OUTCOMES`.

    Returns the stored table with a `patches_applied` count for each record.
    """
    table = open_for_batch(requests.sparkSession, location)
    patches = materialize_checkpoint(
        record_calls.validate_record_requests(requests.filter(method_is("PUT"))).drop(
            "body"
        )
    )
    applicable = patches.filter(record_calls.is_valid() & ~col("sets_null"))
    with table.one_commit():
        table.log(PATCH_OUTCOMES, record_calls.patch_outcomes(table.read(), patches))
        return table.replace(
            corrections.apply_changes_with_counts(
                table.read(), applicable, "patches_applied"
            )
        )


def correct_records(changes: DataFrame, location: str) -> DataFrame:
    """Apply typed corrections and record in `CORRECTION_OUTCOMES` which ids were found.

    A null keeps the existing value. Returns the stored table with a `changes_applied` count for each record.
    """
    table = open_for_batch(changes.sparkSession, location)
    distinct_changes = changes.select("seq", "student_id", *SCORE_FIELDS).distinct()
    with table.one_commit():
        requests = changes.select("seq", "student_id").distinct()
        table.log(
            CORRECTION_OUTCOMES, corrections.add_found_flag(requests, table.read())
        )
        return table.replace(
            corrections.apply_changes_with_counts(
                table.read(), distinct_changes, "changes_applied"
            )
        )


def delete_ids(requests: DataFrame, location: str) -> DataFrame:
    """Delete the records referenced by `requests(seq, student_id)`. Returns a `deleted` flag per request."""
    table = open_for_batch(requests.sparkSession, location)
    outcomes = record_calls.resolve_deletes(
        table.read(), requests.select("seq", "student_id")
    )
    ids_to_delete = MaterializedAggregate(
        requests.select(col("student_id").alias("id")).distinct(), ["id"]
    )
    table.replace(ids_to_delete.not_matching(table.read()))
    return outcomes


def delete_records(requests: DataFrame, location: str) -> DataFrame:
    """Delete the record referenced by each DELETE request. Returns a `deleted` flag for each."""
    return delete_ids(requests.filter(method_is("DELETE")), location)


def apply_calls(requests: DataFrame, location: str) -> None:
    """Merge a log of create, patch and delete requests into the table as if they ran sequentially.

    The table tracks every processed `seq` and skips only those, so a log can be reapplied, even after
    it has grown. Unprocessed requests below the `seq` high-water mark are logged to `LATE_REQUESTS`,
    and rejected requests to `REJECTED_REQUESTS`. Created ids aren't reused until the table is cleared.
    """
    table = open_for_batch(requests.sparkSession, location)
    with table.one_commit():
        process_record_requests(table, requests, rewrite)


def process_record_requests(
    table: StoredTable,
    requests: DataFrame,
    write_changes: Callable[[StoredTable, DataFrame], None],
) -> None:
    """Run the `apply_calls` logic within an open commit, passing each record's net change to `write_changes`."""
    if (high_water_mark := table.mark(_LAST_REQUEST_SEQ)) is not None:
        earlier_requests = requests.filter(col("seq") <= high_water_mark)
        late_requests = table.log(
            LATE_REQUESTS,
            filter_new_keys(
                earlier_requests, table.read_log(_PROCESSED_REQUESTS), "seq"
            ),
        )
        requests = requests.filter(col("seq") > high_water_mark)
    else:
        late_requests = requests.limit(0)

    observation = Observation()
    metrics = (
        F.max("seq").alias("last_seq"),
        count_if(creates_record()).alias("created"),
    )
    validated = materialize_checkpoint(
        record_calls.validate_record_requests(requests).observe(observation, *metrics)
    )
    table.log(
        _PROCESSED_REQUESTS, validated.select("seq").union(late_requests.select("seq"))
    )
    if observation.get["last_seq"] is None:
        return

    last_id = inserts.get_max_id(current_view(table), table.mark(LAST_CREATED_ID))
    referenced_ids = record_calls.get_referenced_ids(validated)
    existing = referenced_ids.regroup_if_few(current_rows(table, referenced_ids))
    replayed = materialize_checkpoint(
        record_calls.replay(existing, validated, last_id).filter(
            col("outcome") != "found"
        )
    )
    rejected = replayed.filter(col("outcome").isin(*record_calls.REJECTION_OUTCOMES))
    table.log(REJECTED_REQUESTS, rejected.select(_REJECTED_REQUEST_COLUMNS))
    write_changes(
        table,
        record_calls.compute_net_changes(replayed).withColumnRenamed(
            "deleted", REMOVED
        ),
    )
    table.set_mark(_LAST_REQUEST_SEQ, observation.get["last_seq"])
    table.set_mark(LAST_CREATED_ID, last_id + observation.get["created"])
