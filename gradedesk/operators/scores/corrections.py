"""Corrections to score records: `changes(seq, student_id, five fields)`, where null leaves a field unchanged.

Changes are not validated, so 0, empty strings and out-of-bounds values are applied like any other value.
A change may be delivered more than once, and changes may be heavily skewed toward a single record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from gradedesk.functions.averages import mean_score
from gradedesk.operators.joins import MaterializedAggregate, lookup
from gradedesk.operators.ordering import add_preceding_state
from gradedesk.operators.scores.statistics import faculty_totals
from gradedesk.schemas import SCORE_FIELDS
from gradedesk.workspace import materialize_checkpoint


def latest_non_null_values(fields: Sequence[str] = SCORE_FIELDS) -> Column:
    """Aggregate a group of changes into the struct `new`, holding each field's latest non-null value by `seq`.

    Applying the struct is equivalent to applying the changes in order. As a plain aggregate, it supports
    partial aggregation before the shuffle and also works on streams.
    """
    latest_values = (
        max_by(field, when(col(field).isNotNull(), col("seq"))).alias(field)
        for field in fields
    )
    return struct(*latest_values).alias("new")


def _aggregate_by_record(
    changes: DataFrame, *aggregates: Column
) -> MaterializedAggregate:
    return MaterializedAggregate(
        changes.groupBy(col("student_id").alias("id")).agg(*aggregates), ["id"]
    )


def _corrected_value(field: str) -> Column:
    return coalesce(col("new")[field], field).alias(field)


def apply_new_values(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Apply the `new` values that have already been joined to `records`, keeping `extra_cols`."""
    return records.select("id", *map(_corrected_value, SCORE_FIELDS), *extra_cols)


def apply_changes_with_counts(
    students: DataFrame, changes: DataFrame, count_col: str
) -> DataFrame:
    """Apply already deduplicated changes in one join, returning every record with its change count in `count_col`."""
    joined = _aggregate_by_record(
        changes, latest_non_null_values(), count("*").alias(count_col)
    ).onto(students)
    return apply_new_values(joined, count_col).fillna(0, [count_col])


def add_found_flag(requests: DataFrame, students: DataFrame) -> DataFrame:
    """Add `found` to each request (identified by `seq`), indicating whether its `student_id` exists in `students`."""
    existing_ids = students.select(
        col("id").alias("student_id"), lit(True).alias("found")
    )
    return lookup(requests, existing_ids, ["student_id"], spread_by=["seq"]).fillna(
        False, ["found"]
    )


def _compute_faculty_deltas(affected_records: DataFrame) -> DataFrame:
    """Compute each faculty's rows moved in, rows moved out and score total delta from records with `new` values."""
    faculty_changed = col("new.faculty") != col("faculty")
    retraction = struct(lit(-1).alias("sign"), "faculty", "score")
    addition = struct(
        lit(1).alias("sign"), _corrected_value("faculty"), _corrected_value("score")
    )
    sign = col("sign")
    return (
        affected_records.select(
            faculty_changed.alias("moved"), inline(array(retraction, addition))
        )
        .groupBy("faculty")
        .agg(
            count_if(col("moved") & (sign > 0)).alias("moved_in"),
            count_if(col("moved") & (sign < 0)).alias("moved_out"),
            F.sum(col("score").cast("long") * sign).alias("gain"),
        )
    )


def _apply_faculty_deltas(totals: DataFrame, deltas: DataFrame, how: str) -> DataFrame:
    updated_cols = {
        "rows_after": col("row_count") + col("moved_in") - col("moved_out"),
        "total_after": col("score_total") + col("gain"),
    }
    return deltas.join(totals, "faculty", how).fillna(0).withColumns(updated_cols)


def faculty_average_shift(students: DataFrame, changes: DataFrame) -> DataFrame:
    """Compare each faculty's row count and mean score before and after the changes. Only changed records are joined."""
    affected_records = _aggregate_by_record(
        changes, latest_non_null_values(["faculty", "score"])
    ).pair_with(students)
    return _apply_faculty_deltas(
        faculty_totals(students), _compute_faculty_deltas(affected_records), "full"
    ).select(
        "faculty",
        col("row_count").alias("rows_before"),
        "rows_after",
        "moved_in",
        "moved_out",
        mean_score(col("score_total"), col("row_count")).alias("avg_before"),
        mean_score(col("total_after"), col("rows_after")).alias("avg_after"),
    )


def update_faculty_totals(totals: DataFrame, affected_records: DataFrame) -> DataFrame:
    """Incrementally update `faculty_totals`, returning only the faculties with affected records."""
    updated = _apply_faculty_deltas(
        totals, _compute_faculty_deltas(affected_records), "left"
    )
    return updated.select(
        "faculty",
        col("rows_after").alias("row_count"),
        col("total_after").alias("score_total"),
    )


def _effective_changes(students: DataFrame, changes: DataFrame) -> DataFrame:
    """Return `id`, `seq` and the `before` and `after` row images for each change, excluding no-ops."""
    stored = students.select("id", struct(*SCORE_FIELDS).alias("stored"))
    deduplicated = changes.distinct().withColumnRenamed("student_id", "id")
    matched = lookup(deduplicated, stored, ["id"], spread_by=["seq"], how="inner")
    previous_cols = {f"earlier_{field}": col(field) for field in SCORE_FIELDS}
    with_previous = add_preceding_state(
        materialize_checkpoint(matched), ["id"], ["seq"], latest=previous_cols
    )
    before = {
        field: coalesce(f"earlier_{field}", f"stored.{field}") for field in SCORE_FIELDS
    }
    return with_previous.select(
        "id",
        "seq",
        struct(*(value.alias(field) for field, value in before.items())).alias(
            "before"
        ),
        struct(
            *(coalesce(field, value).alias(field) for field, value in before.items())
        ).alias("after"),
    ).filter(col("before") != col("after"))


def build_row_history(students: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of every record, with each version valid from `from_seq` until `to_seq`.

    Version 0 is the stored row. Only the changes are sorted; unchanged records pass straight through.
    """
    effective_changes = materialize_checkpoint(_effective_changes(students, changes))
    superseded = add_preceding_state(
        effective_changes.drop("after"),
        ["id"],
        ["seq"],
        count="version_no",
        latest={"from_seq": col("seq")},
    ).select("id", "version_no", "from_seq", col("seq").alias("to_seq"), "before.*")
    latest_changes = effective_changes.groupBy("id").agg(
        count("*").alias("version_no"),
        F.max("seq").alias("from_seq"),
        max_by("after", "seq").alias("after"),
    )
    current = MaterializedAggregate(
        latest_changes.select("id", "version_no", "from_seq", "after.*"), ["id"]
    )
    unchanged = current.not_matching(students).withColumn("version_no", lit(0))
    changed = superseded.unionByName(current.rows, allowMissingColumns=True)
    return changed.unionByName(unchanged, allowMissingColumns=True)
