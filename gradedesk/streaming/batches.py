"""Helpers for running a batch job on each micro-batch with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gradedesk.session import SHUFFLE_PARTITIONS, settings, get_shuffle_partitions
from gradedesk.sources.stored_table import Step, StoredTable
from gradedesk.workspace import materialize_checkpoint

BatchJob = Callable[[DataFrame, Step], None]

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def make_idempotent_job(
    table: StoredTable, write_fn: Callable[[DataFrame], object]
) -> BatchJob:
    """Return a job that runs `write_fn` in a single commit to `table` and skips already committed batches."""

    def job(batch_df: DataFrame, step: Step) -> None:
        if not table.has_seen(step):
            with table.one_commit(step):
                write_fn(batch_df)

    return job


def _start(
    writer: DataStreamWriter, job: BatchJob, checkpoint: str, interval: str | None
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        job(batch_df, Step(f"stream {query_id}", batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.trigger(**trigger)
        .foreachBatch(process_batch)
        .start(checkpointLocation=checkpoint)
    )


def for_each_batch(
    stream_df: DataFrame, job: BatchJob, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that runs `job` on each micro-batch, tracking progress in the `checkpoint` folder.

    With a trigger `interval` such as "1 minute", the query runs until stopped. Without one, it processes
    the available data and terminates. After a failure, Spark replays the last batch with the same step,
    which lets the job detect a batch it has already processed.
    """
    return _start(stream_df.writeStream, job, checkpoint, interval)


def for_each_update(
    aggregated_df: DataFrame,
    job: BatchJob,
    checkpoint: str,
    interval: str | None,
    state_partitions: int | None,
) -> StreamingQuery:
    """Like `for_each_batch`, but for a streaming aggregation in update mode: batches hold only updated groups.

    State is stored off-heap in RocksDB unless the session configures another provider. `state_partitions`
    defaults to the session's shuffle partition count and cannot be changed after the first run.
    """

    def process_updates(batch_df: DataFrame, step: Step) -> None:
        # Evaluating a batch updates the state store, so materialize it exactly once, even if the job skips it.
        job(materialize_checkpoint(batch_df), step)

    spark = aggregated_df.sparkSession
    state_conf = {
        SHUFFLE_PARTITIONS: str(
            state_partitions or get_shuffle_partitions(aggregated_df)
        ),
        _STATE_STORE: spark.conf.get(_STATE_STORE, _ROCKS_DB),
    }
    with settings(spark, state_conf):
        return _start(
            aggregated_df.writeStream.outputMode("update"),
            process_updates,
            checkpoint,
            interval,
        )
