"""Intake data quality reports, computed from the output of `validation.validate_requests`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, inline, struct, when

from gradedesk.functions.appeal_rules import subscriber_key
from gradedesk.functions.times import epoch_micros, hours
from gradedesk.operators.appeals.validation import is_accepted
from gradedesk.operators.ordering import add_preceding_state
from gradedesk.workspace import materialize_checkpoint


def compute_error_rates(validated: DataFrame) -> DataFrame:
    """Compute failure counts and rates per day, field and error code, with daily request and rejection totals.

    Requests are pre-aggregated by their combination of errors, which has low cardinality.
    """
    combination_counts = validated.groupBy(
        col("received_at").cast("date").alias("received_date"), "errors"
    ).count()
    day_window = Window.partitionBy("received_date")
    with_totals = combination_counts.withColumns(
        {
            "day_requests": F.sum("count").over(day_window),
            "day_rejected": F.sum(when(~is_accepted(), col("count"))).over(day_window),
        }
    )
    return (
        with_totals.select("*", inline("errors"))
        .groupBy("received_date", "field", "code")
        .agg(
            F.sum("count").alias("failures"),
            F.max("day_requests").alias("day_requests"),
            F.max("day_rejected").alias("day_rejected"),
        )
        .withColumn("failure_share", col("failures") / col("day_requests"))
    )


def find_successful_retries(validated: DataFrame, within_hours: int = 24) -> DataFrame:
    """Match each rejected request with a valid phone to the subscriber's next accepted one within `within_hours`.

    Each subscriber's requests are scanned in reverse time order, carrying along the last accepted
    request seen, which avoids a self-join on hot keys. On timestamp ties, rejections sort first
    because only a strictly later acceptance counts, and the lowest request id sorts last.
    """
    timeline = validated.filter(col("phone").isNotNull()).select(
        "request_id",
        "received_at",
        subscriber_key(col("phone")).alias("subscriber"),
        (-epoch_micros(col("received_at"))).alias("time_backwards"),
        is_accepted().alias("accepted"),
        bitwise_not("request_id").alias("id_backwards"),
    )
    accepted_request = when(col("accepted"), struct("request_id", "received_at"))
    reverse_order = ["time_backwards", "accepted", "id_backwards"]
    with_next = add_preceding_state(
        materialize_checkpoint(timeline),
        ["subscriber"],
        reverse_order,
        latest={"next": accepted_request},
    )
    in_retry_window = col("next.received_at") - col("received_at") <= hours(
        within_hours
    )
    return with_next.filter(~col("accepted")).select(
        "request_id",
        "subscriber",
        when(in_retry_window, col("next.request_id")).alias("recovered_by"),
        when(in_retry_window, col("next.received_at")).alias("recovered_at"),
    )
