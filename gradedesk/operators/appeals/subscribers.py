"""Subscriber-level views of appeals, keyed by the last ten characters of the phone number."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    date_add,
    explode,
    inline,
    lit,
    lower,
    sequence,
    struct,
    when,
    xxhash64,
)

from gradedesk.functions.appeal_rules import subscriber_key
from gradedesk.functions.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    merge_sketches,
    sketch_shard,
)
from gradedesk.operators.components import connected_components
from gradedesk.operators.joins import MaterializedAggregate
from gradedesk.schemas import CONTACT_FIELDS
from gradedesk.workspace import materialize_checkpoint

_TRAILING_DAYS = (1, 7, 28)


def to_directory_entries(appeals: DataFrame) -> DataFrame:
    """Convert each appeal to a directory entry, keeping its `request_id` and `appeal_id`."""
    return appeals.select(
        subscriber_key(col("phone")).alias("subscriber"),
        *CONTACT_FIELDS,
        lit(1).cast("long").alias("appeal_count"),
        col("created_at").alias("first_at"),
        col("created_at").alias("last_at"),
        "request_id",
        "appeal_id",
    )


def merge_directory_entries(entries: DataFrame) -> DataFrame:
    """Merge entries into one per subscriber, keeping the contact details of the latest appeal.

    Timestamp ties prefer submitted appeals over imported ones, then the higher id. The output has the
    same schema as the input, so newer appeals can be merged into a directory incrementally, in any order.
    """
    latest = F.max(struct("last_at", "request_id", "appeal_id", *CONTACT_FIELDS))
    merged = entries.groupBy("subscriber").agg(
        latest.alias("latest"),
        F.sum("appeal_count").alias("appeal_count"),
        F.min("first_at").alias("first_at"),
    )
    return merged.select("*", "latest.*").select(entries.columns)


def resolve_identities(appeals: DataFrame) -> DataFrame:
    """Group appeals that are transitively linked by a shared phone number or email address.

    Appeals with the same phone are collapsed into one node up front, and only addresses shared by
    several nodes produce edges, so the graph is much smaller than the table.
    """
    phone = subscriber_key(col("phone"))
    email = lower("email")
    node = (
        when(phone != "", concat(lit("phone:"), phone))
        .when(email != "", concat(lit("email:"), email))
        .otherwise(concat(lit("appeal:"), "appeal_id"))
    )
    contacts = appeals.select("appeal_id", node.alias("node"), email.alias("email"))
    group_aggs = (
        F.min("group_id").alias("group_id"),
        F.sum("group_size").alias("group_size"),
    )
    node_emails = materialize_checkpoint(
        contacts.groupBy("node", "email").agg(
            F.min("appeal_id").alias("group_id"), count("*").alias("group_size")
        )
    )

    shared_emails = (
        node_emails.filter(col("email") != "")
        .groupBy("email")
        .agg(F.min("node").alias("other"), count("*").alias("nodes"))
        .filter(col("nodes") > 1)
    )
    edges = MaterializedAggregate(shared_emails, ["email"]).attach_to(
        node_emails.withColumnRenamed("node", "one"), spread_by=["one"]
    )
    components = connected_components(edges.filter(col("one") != col("other")))
    nodes = materialize_checkpoint(
        node_emails.groupBy("node")
        .agg(*group_aggs)
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    groups = MaterializedAggregate(
        nodes.groupBy("component").agg(*group_aggs), ["component"]
    )
    node_groups = groups.attach_to(
        nodes.select("node", "component"), spread_by=["node"]
    ).drop("component")
    appeal_groups = MaterializedAggregate(node_groups, ["node"]).attach_to(
        contacts, spread_by=["appeal_id"]
    )
    return appeal_groups.select("appeal_id", "group_id", "group_size")


def estimate_rolling_subscribers(appeals: DataFrame) -> DataFrame:
    """Return each day's appeal count and estimated distinct subscribers over the trailing 1, 7 and 28 days.

    Appeals are scanned once to build daily sketches, which are then merged for the longer windows.
    """
    daily_sketches = (
        appeals.groupBy(col("created_at").cast("date").alias("day"), sketch_shard())
        .agg(
            count("*").alias("appeals"),
            distinct_sketch(xxhash64(subscriber_key(col("phone")))).alias("sketch"),
        )
        .groupBy("day")
        .agg(
            F.sum("appeals").alias("appeals"), merge_sketches("sketch").alias("sketch")
        )
    )
    day_offset = col("age")
    estimates = (
        estimate_distinct_count(
            merge_sketches(when(day_offset < window_days, col("sketch")))
        ).alias(f"subscribers_{window_days}d")
        for window_days in _TRAILING_DAYS
    )
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(_TRAILING_DAYS) - 1)))
        )
        .groupBy(date_add("day", day_offset).alias("created_date"))
        .agg(
            F.sum(when(day_offset == 0, col("appeals"))).alias("appeal_count"),
            *estimates,
        )
        .filter(col("appeal_count").isNotNull())
    )


def find_frequent_subscribers(
    appeals: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return every subscriber with more than `min_share` of all appeals, and none with less than half that share.

    A frequent-items sketch avoids shuffling a row for each of the many infrequent subscribers. With m
    counters, its count error is at most 3.5 / m of the total, which is kept under a quarter of `min_share`.
    Per-task sketches are merged in two stages, so this scales to any number of input partitions.
    """
    num_counters = lit(math.ceil(20 / min_share))
    sketch = call_function(
        "approx_top_k_accumulate", subscriber_key(col("phone")), num_counters
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    most_frequent = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / min_share))
    )
    # Group by a constant so that empty input yields no rows instead of merging zero sketches.
    return (
        appeals.groupBy(sketch_shard())
        .agg(sketch.alias("sketch"), count("*").alias("appeals"))
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("appeals").alias("total_appeals"))
        .select(
            inline(most_frequent).alias("subscriber", "appeal_estimate"),
            "total_appeals",
        )
        .filter(col("appeal_estimate") > 0.75 * min_share * col("total_appeals"))
    )
