"""Streaming jobs for support appeals. See `batches` for the common arguments.

None of the jobs sets a watermark: a problem of any age may be reported, so late data is never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gradedesk.operators.appeals import episodes, trends, validation
from gradedesk.plans.appeal_store import ingest_requests
from gradedesk.schemas import APPEALS, EPISODES, HOURLY_COUNTS
from gradedesk.sources.landing import (
    read_appeal_requests,
    read_records,
    quarantine_corrupt_records,
)
from gradedesk.sources.net_changes import REMOVED, current_rows, defer, rewrite
from gradedesk.sources.stored_table import Step, StoredTable
from gradedesk.streaming.batches import (
    make_idempotent_job,
    for_each_batch,
    for_each_update,
)


def stream_intake(
    spark: SparkSession,
    landing: str,
    store: str,
    quarantine: str,
    checkpoint: str,
    interval: str | None = None,
    international_emails: bool = False,
) -> StreamingQuery:
    """Ingest incoming appeal requests, writing each exactly once to either the store or the quarantine."""

    def ingest_batch(requests_df: DataFrame, _step: Step) -> None:
        ingest_requests(requests_df, store, quarantine, international_emails)

    return for_each_batch(
        read_appeal_requests(spark, landing, streaming=True),
        ingest_batch,
        checkpoint,
        interval,
    )


def stream_hourly_counts(
    spark: SparkSession,
    landing: str,
    location: str,
    checkpoint: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain a table of accepted request counts by issue and the hour in which it occurred."""
    counts_table = StoredTable.open(
        spark, location, HOURLY_COUNTS, key=["hour_start", "issue"]
    )
    appeals_df = validation.select_accepted_appeals(
        validation.validate_requests(
            read_appeal_requests(spark, landing, streaming=True)
        )
    )
    upsert_job = make_idempotent_job(
        counts_table, lambda updates_df: rewrite(counts_table, updates_df)
    )
    return for_each_update(
        trends.compute_hourly_counts(appeals_df),
        upsert_job,
        checkpoint,
        interval,
        state_partitions,
    )


def stream_episodes(
    spark: SparkSession,
    landing: str,
    location: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally sessionize incoming appeals into episodes of repeated contact per subscriber.

    Spark finalizes session windows once the watermark passes, so the stored table holds the state instead.
    This lets an arbitrarily late appeal extend an episode or merge two episodes.
    """
    episodes_table = StoredTable.open(
        spark, location, EPISODES, key=["subscriber", "started_at"]
    )

    def update_episodes(batch_df: DataFrame) -> None:
        contacts = episodes.aggregate_daily_contacts(
            quarantine_corrupt_records(episodes_table, batch_df)
        )
        changes_df = episodes.compute_episode_changes(
            current_rows(episodes_table, contacts), contacts.rows
        )
        defer(episodes_table, changes_df.withColumnRenamed("absorbed", REMOVED))

    appeals_df = read_records(
        spark, landing, APPEALS, required=["phone", "created_at"], streaming=True
    )
    return for_each_batch(
        appeals_df,
        make_idempotent_job(episodes_table, update_episodes),
        checkpoint,
        interval,
    )
