"""Daily appeal volume forecasts per issue.

Each forecast is the weekday's mean volume times the issue's recent growth factor. Outliers from
outage days are capped first, since they say little about next week's staffing needs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    dayofweek,
    explode,
    least,
    lit,
    median,
    sequence,
    sqrt,
    when,
)

from gradedesk.operators.appeals.trends import explode_issues
from gradedesk.operators.evaluation import Evaluation
from gradedesk.workspace import materialize_checkpoint

_RECENT_DAYS = 28
# Pseudocount added to both observed and expected volume to shrink the growth factor towards 1.
_GROWTH_PRIOR = 100


def _build_dense_daily_counts(appeals: DataFrame) -> DataFrame:
    """Return the zero-filled `actual_count` per issue and day, with `days_back` counted from the last day."""
    dated_appeals = appeals.select(
        col("created_at").cast("date").alias("forecast_date"), "issues"
    )
    date_range = dated_appeals.agg(
        F.min("forecast_date"), F.max("forecast_date")
    ).first()
    first_day, last_day = (lit(day).cast("date") for day in date_range)
    counts = materialize_checkpoint(
        explode_issues(dated_appeals)
        .groupBy("issue", "forecast_date")
        .agg(count("*").alias("actual_count"))
    )
    date_spine = (
        counts.select("issue")
        .distinct()
        .withColumn("forecast_date", explode(sequence(first_day, last_day)))
    )
    return (
        date_spine.join(counts, ["issue", "forecast_date"], "left")
        .fillna(0, ["actual_count"])
        .withColumn("days_back", datediff(last_day, "forecast_date"))
    )


def backtest_volume(appeals: DataFrame, horizon_days: int = 14) -> Evaluation:
    """Hold out the last `horizon_days` and forecast them from the preceding days.

    The metrics compare the total absolute error against a baseline of each weekday's uncapped training mean.
    """
    issue_window = Window.partitionBy("issue")
    weekday_window = Window.partitionBy("issue", dayofweek("forecast_date"))
    is_training = col("days_back") >= horizon_days
    training_count = when(is_training, col("actual_count"))
    # Treat counts up to 25% above the weekday median plus three Poisson standard deviations as normal.
    outlier_cap = 1.25 * col("median") + 3 * sqrt(col("median") + 1)

    def weekday_mean(volume: Column) -> Column:
        return coalesce(avg(volume).over(weekday_window), lit(0.0))

    def smoothed_recent_total(column_name: str) -> Column:
        is_recent = is_training & (col("days_back") < horizon_days + _RECENT_DAYS)
        return (
            F.sum(when(is_recent, col(column_name))).over(issue_window) + _GROWTH_PRIOR
        )

    forecasts = materialize_checkpoint(
        _build_dense_daily_counts(appeals)
        .withColumn("trained", F.max(training_count).over(issue_window) > 0)
        .withColumn("median", median(training_count).over(weekday_window))
        .withColumn("capped", when(is_training, least(training_count, outlier_cap)))
        .withColumns(
            {
                "usual": weekday_mean(col("capped")),
                "baseline": weekday_mean(training_count),
            }
        )
        .withColumn(
            "forecast_count",
            F.round(
                col("usual")
                * smoothed_recent_total("capped")
                / smoothed_recent_total("usual"),
                6,
            ),
        )
        .filter(col("trained") & ~is_training)
    )
    metrics = forecasts.agg(
        count("*").alias("held_out_rows"),
        F.sum(F.abs(col("forecast_count") - col("actual_count"))).alias(
            "absolute_error"
        ),
        F.sum(F.abs(col("baseline") - col("actual_count"))).alias(
            "baseline_absolute_error"
        ),
    )
    return Evaluation(
        forecasts.select("forecast_date", "issue", "actual_count", "forecast_count"),
        metrics,
    )
