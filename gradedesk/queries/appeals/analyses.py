"""Queries that analyze appeals by subscriber, issue type and time."""

from pyspark.sql import DataFrame, SparkSession

from gradedesk.operators.appeals import archive, forecast, subscribers, trends
from gradedesk.plans.model_reports import report_metrics
from gradedesk.sources.net_changes import current_rows
from gradedesk.sources.stored_table import StoredTable
from gradedesk.sources.tables import read_for_parsing, read_table
from gradedesk.streaming.appeals import stream_episodes, stream_hourly_counts
from gradedesk.streaming.replay import Replay, assign_delivery_by_hash
from gradedesk.workspace import create_scratch_folder


def appeal_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored appeals that duplicate an earlier appeal."""
    return archive.find_resubmissions(read_table(spark, data_dir, "appeals"))


def issue_mix_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute which issue types co-occur in each age group."""
    return trends.compute_issue_mix_by_age(read_table(spark, data_dir, "appeals"))


def outage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely outages by area, issue type and hour."""
    return trends.outage_spikes(read_table(spark, data_dir, "appeals"))


def report_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reporting delay quantiles for each issue type."""
    return trends.estimate_report_delay_quantiles(
        read_table(spark, data_dir, "appeals")
    )


def rolling_subscribers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct subscriber counts over rolling 1-, 7- and 28-day windows."""
    return subscribers.estimate_rolling_subscribers(
        read_table(spark, data_dir, "appeals")
    )


def frequent_subscribers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the phone numbers that account for a significant share of all appeals."""
    return subscribers.find_frequent_subscribers(read_table(spark, data_dir, "appeals"))


def subscriber_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each appeal to a customer or household, linked by shared phone numbers and addresses."""
    return subscribers.resolve_identities(read_table(spark, data_dir, "appeals"))


def appeal_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the appeal volume forecast per issue type on the latest two weeks, and report error metrics."""
    evaluation = forecast.backtest_volume(read_table(spark, data_dir, "appeals"))
    return report_metrics(evaluation, create_scratch_folder(spark, "forecast-measures"))


def issue_hourly_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the requests as a stream and return the stored hourly counts per issue type."""
    location = create_scratch_folder(spark, "hourly-counts")
    replay = Replay.of_records(
        read_for_parsing(spark, data_dir, "appeal_requests"),
        assign_delivery_by_hash("request_id"),
    )
    replay.run(
        stream_hourly_counts,
        location=location,
        state_partitions=replay.state_partitions(),
    )
    return StoredTable(spark, location).read()


def appeal_episodes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the appeals as an out-of-order stream and return the stored episodes of repeated contact."""
    location = create_scratch_folder(spark, "episodes")
    replay = Replay.of_records(
        read_table(spark, data_dir, "appeals"), assign_delivery_by_hash("appeal_id")
    )
    replay.run(stream_episodes, location=location)
    return current_rows(StoredTable(spark, location))
