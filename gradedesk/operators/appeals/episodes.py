"""Sessionization of each subscriber's appeals into episodes with gaps of at most 24 hours."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_set,
    count_if,
    explode,
    flatten,
    isnull,
    lit,
)

from gradedesk.functions.appeal_rules import sorted_distinct_issues, subscriber_key
from gradedesk.functions.times import hours
from gradedesk.operators.joins import MaterializedAggregate

_MAX_GAP_HOURS = 24


def _episode_aggregations() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("appeal_count").alias("appeal_count"),
        sorted_distinct_issues(flatten(collect_set("issues"))).alias("issues"),
    ]


def aggregate_daily_contacts(appeals: DataFrame) -> MaterializedAggregate:
    """Pre-aggregate appeals to one row per subscriber and day, using the episode schema.

    A subscriber's appeals on the same day always share an episode, so even a hot key reduces to one row per day.
    """
    contacts = appeals.select(
        subscriber_key(col("phone")).alias("subscriber"),
        col("created_at").cast("date").alias("day"),
        col("created_at").alias("started_at"),
        col("created_at").alias("ended_at"),
        lit(1).alias("appeal_count"),
        sorted_distinct_issues(col("issues")).alias("issues"),
    )
    return MaterializedAggregate(
        contacts.groupBy("subscriber", "day").agg(*_episode_aggregations()).drop("day"),
        ["subscriber"],
    )


def compute_episode_changes(episodes: DataFrame, contacts: DataFrame) -> DataFrame:
    """Compute the changes needed to merge new `contacts` into their subscribers' existing `episodes`.

    `contacts` come from `aggregate_daily_contacts` and may arrive arbitrarily late. The result has a
    row for each new or extended episode, and a row with `absorbed` set for each existing episode
    that was merged into one with an earlier start.
    """
    existing = episodes.withColumn("known_start", col("started_at"))
    subscriber_window = Window.partitionBy("subscriber").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        subscriber_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        existing.unionByName(contacts, allowMissingColumns=True)
        .withColumn(
            "after_gap", col("started_at") - previous_end > hours(_MAX_GAP_HOURS)
        )
        .withColumn("episode", count_if("after_gap").over(subscriber_window))
        .groupBy("subscriber", "episode")
        .agg(
            *_episode_aggregations(),
            collect_set("known_start").alias("known_starts"),
            bool_or(isnull("known_start")).alias("changed"),
        )
        .filter("changed")
    )
    start_times = explode(array_union(array("started_at"), "known_starts"))
    return merged.withColumn("start", start_times).select(
        "subscriber",
        col("start").alias("started_at"),
        "ended_at",
        "appeal_count",
        "issues",
        (col("start") != merged["started_at"]).alias("absorbed"),
    )
