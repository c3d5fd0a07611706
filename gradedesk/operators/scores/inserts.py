"""Id assignment and batch validation for new score records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from gradedesk.functions.score_rules import is_complete
from gradedesk.operators.joins import MaterializedAggregate
from gradedesk.operators.ordering import add_row_number


def get_max_id(students: DataFrame, lower_bound: int | None = None) -> int:
    """Return the maximum of the existing ids and `lower_bound`, or 0 if there is neither."""
    # Predicate pushdown lets the scan skip row groups that contain no higher id.
    candidates = (
        students if lower_bound is None else students.filter(col("id") > lower_bound)
    )
    return candidates.agg(coalesce(F.max("id"), lit(lower_bound or 0))).first()[0]


def assign_ids(
    records: DataFrame, order_by: Sequence[str], students: DataFrame
) -> DataFrame:
    """Add a consecutive `id`, ordered by `order_by` and starting after the maximum id in `students`.

    Deleted ids above the current maximum are therefore reused, while lower gaps are not filled.
    """
    return add_row_number(records, "id", order_by, first=get_max_id(students) + 1)


def split_complete_batches(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows of batches with no null fields, with `batch_rows` added, and one row per rejected batch."""
    counts = count("*").alias("batch_rows"), count_if(~is_complete()).alias(
        "incomplete_rows"
    )
    batch_stats = MaterializedAggregate(
        batches.groupBy("batch_id").agg(*counts), ["batch_id"]
    )
    is_rejected = col("incomplete_rows") > 0
    accepted = (
        batch_stats.attach_to(batches, spread_by=["seq"])
        .filter(~is_rejected)
        .drop("incomplete_rows")
    )
    return accepted, batch_stats.rows.filter(is_rejected)
