"""Issue trends by time, age group and area. An appeal counts once for each distinct issue it lists."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    left,
    lit,
    pmod,
    when,
)

from gradedesk.functions.appeal_rules import sorted_distinct_issues, subscriber_key
from gradedesk.functions.sketches import sketch_shard
from gradedesk.functions.times import (
    age_in_years,
    epoch_micros,
    hour_start,
    seconds_between,
)

_HOURS_PER_WEEK = 168
_MICROS_PER_HOUR = 3_600_000_000
_DELAY_PERCENTILES = (50, 90, 99)


def explode_issues(appeals: DataFrame) -> DataFrame:
    """Explode `issues` into one row per appeal and distinct non-null `issue`."""
    return appeals.withColumn("issue", explode(array_distinct("issues"))).filter(
        col("issue").isNotNull()
    )


def compute_hourly_counts(appeals: DataFrame) -> DataFrame:
    """Count appeals per issue and hour of occurrence, with the time the first one was received."""
    return (
        explode_issues(appeals)
        .groupBy(hour_start(col("issue_datetime")).alias("hour_start"), "issue")
        .agg(
            count("*").alias("appeal_count"),
            F.min("created_at").alias("first_received_at"),
        )
    )


def compute_issue_mix_by_age(appeals: DataFrame) -> DataFrame:
    """Compute the count and share of each issue combination within each ten-year age bucket."""
    age = age_in_years(col("birth_date"), col("created_at"))
    decade = (age - pmod(age, lit(10))).alias("age_decade")
    issue_set_counts = appeals.groupBy(
        decade,
        concat_ws("; ", sorted_distinct_issues(col("issues"))).alias("issue_set"),
    ).agg(count("*").alias("appeal_count"))
    decade_total = F.sum("appeal_count").over(Window.partitionBy("age_decade"))
    return issue_set_counts.withColumn(
        "decade_share", col("appeal_count") / decade_total
    )


def outage_spikes(
    appeals: DataFrame, min_subscribers: int = 5, spike_factor: int = 8
) -> DataFrame:
    """Find hours in which unusually many distinct subscribers in one area experienced the same issue.

    A spike requires at least `min_subscribers` and at least `spike_factor` times the preceding week's hourly mean.
    """
    subscriber = subscriber_key(col("phone"))
    area_code = left(subscriber, lit(3)).alias("area")
    hourly_counts = (
        explode_issues(appeals)
        .groupBy(
            area_code, "issue", hour_start(col("issue_datetime")).alias("hour_start")
        )
        .agg(count_distinct(subscriber).alias("subscribers"))
    )
    prior_week_window = (
        Window.partitionBy("area", "issue")
        .orderBy(epoch_micros(col("hour_start")))
        .rangeBetween(-_HOURS_PER_WEEK * _MICROS_PER_HOUR, -_MICROS_PER_HOUR)
    )
    subscriber_count = col("subscribers")
    baseline = (
        coalesce(F.sum(subscriber_count).over(prior_week_window), lit(0))
        / _HOURS_PER_WEEK
    )
    return hourly_counts.withColumn("baseline", baseline).filter(
        (subscriber_count >= min_subscribers)
        & (subscriber_count >= spike_factor * col("baseline"))
    )


def estimate_report_delay_quantiles(
    appeals: DataFrame, sketch_size: int = 2**14
) -> DataFrame:
    """Estimate per-issue percentiles of the delay in seconds between noticing an issue and reporting it.

    Each estimate is an observed delay from a KLL sketch, with a rank error of about `3 / sketch_size` at 99%
    confidence. Per-task sketches are merged in two stages, so this scales to any number of input partitions.
    """
    delay = seconds_between(col("issue_datetime"), col("created_at"))
    issue_sketches = (
        explode_issues(appeals.select("issues", delay.alias("delay")))
        .groupBy("issue", sketch_shard())
        .agg(
            count("*").alias("appeals"),
            kll_sketch_agg_bigint("delay", sketch_size).alias("sketch"),
        )
        .groupBy("issue")
        .agg(
            F.sum("appeals").alias("appeal_count"),
            kll_merge_agg_bigint("sketch", sketch_size).alias("sketch"),
        )
    )

    def estimate_percentile(percentile: int) -> Column:
        quantile = kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100))
        return when(kll_sketch_get_n_bigint("sketch") > 0, quantile).alias(
            f"p{percentile}_seconds"
        )

    return issue_sketches.select(
        "issue", "appeal_count", *map(estimate_percentile, _DELAY_PERCENTILES)
    )
