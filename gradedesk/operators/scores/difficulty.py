"""Course mean scores adjusted for student ability.

The model is `score = mean + person effect + course effect`, fitted by ridge regression. Given the
course effects, each person effect has a closed form. Substituting it leaves a positive definite
system in the course effects alone, which the preconditioned conjugate gradient method solves in a few
iterations. The vectors are DataFrames, so neither people nor courses have to fit on one machine.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit

from gradedesk.functions.score_rules import in_bounds, person_key
from gradedesk.operators.joins import MaterializedAggregate
from gradedesk.session import tasks_for
from gradedesk.workspace import cached, materialize_parquet

_MAX_ITERATIONS = 1000
# Floor for the relative error's denominator, because a relative tolerance cannot be met for a mean of 0.
_MIN_MEAN = 1e-4


def _person_total(value: Column) -> Column:
    """Sum `value` over a per-person window, which holds at most one row per course."""
    return F.sum(value).over(Window.partitionBy(*person_key()))


def _subtract_person_effect(value: Column) -> Column:
    """Subtract the person effect's contribution from a person-course `value`."""
    return value - col("share") * _person_total(value)


def _aggregate_person_courses(students: DataFrame, penalty: float) -> DataFrame:
    """Aggregate in-bounds scores by person and course into `rows`, `total` and `share` (the person effect weight)."""
    return (
        students.filter(in_bounds("score"))
        .withColumns(person_key())
        .groupBy(*person_key(), "course")
        .agg(count("*").alias("rows"), F.sum("score").alias("total"))
        .repartition(tasks_for(students, students.count()), *person_key())
        .withColumn("share", col("rows") / (_person_total(col("rows")) + penalty))
    )


def _initial_state(person_courses: DataFrame, penalty: float) -> DataFrame:
    """Build the per-course state: summary statistics, matrix row sum and diagonal, and solver vectors at effect 0."""
    row_count, share = col("rows"), col("share")
    global_mean = person_courses.agg(
        coalesce(F.sum("total") / F.sum(row_count), lit(0.0))
    ).first()[0]
    return (
        person_courses.withColumn(
            "residual", _subtract_person_effect(col("total") - row_count * global_mean)
        )
        .groupBy("course")
        .agg(
            F.sum(row_count).alias("row_count"),
            (F.sum("total") / F.sum(row_count)).alias("raw_mean"),
            (penalty * (F.sum(share) + 1)).alias("row_sum"),
            (F.sum(row_count * (1 - share)) + penalty).alias("diagonal"),
            lit(global_mean).alias("adjusted_mean"),
            F.sum("residual").alias("residual"),
            lit(0.0).alias("direction"),
        )
    )


def _add_matrix_vector_product(
    state: DataFrame, person_courses: DataFrame, penalty: float
) -> DataFrame:
    """Add `response`, the system matrix times `direction`. This is the only scan of `person_courses` per iteration."""
    joined = MaterializedAggregate(
        state.select("course", "direction"), ["course"]
    ).attach_to(person_courses, spread_by=list(person_key()))
    contributions = joined.select(
        "course", _subtract_person_effect(col("rows") * col("direction")).alias("push")
    )
    course_totals = contributions.groupBy("course").agg(F.sum("push").alias("push"))
    product = col("push") + penalty * col("direction")
    return (
        state.join(course_totals, "course").withColumn("response", product).drop("push")
    )


def _solve(person_courses: DataFrame, penalty: float, tolerance: float) -> DataFrame:
    """Run preconditioned conjugate gradient iterations until the relative error bound is within `tolerance`.

    The matrix has positive row sums and no positive off-diagonal entries, so each course's error is
    bounded by the largest ratio of a residual to its row sum. The preconditioner is the diagonal plus a
    common `shift` of all courses, which is the direction that would otherwise converge most slowly.
    """
    residual = col("residual")
    direction = col("direction")
    scaled_residual = residual / col("diagonal")
    common_shift = F.sum(residual) / F.sum("row_sum")
    iteration_metrics = (
        common_shift,
        F.sum(residual * scaled_residual) + F.sum(residual) * common_shift,
        F.max(F.abs(residual) / col("row_sum"))
        / greatest(F.min(F.abs("adjusted_mean")), lit(_MIN_MEAN)),
    )
    state = materialize_parquet(_initial_state(person_courses, penalty))
    previous_rho = float("inf")
    for _iteration in range(_MAX_ITERATIONS):
        shift, rho, relative_error = state.agg(*iteration_metrics).first()
        if relative_error is None or relative_error <= tolerance:
            return state
        with_direction = state.withColumn(
            "direction", scaled_residual + shift + direction * (rho / previous_rho)
        )
        state = materialize_parquet(
            _add_matrix_vector_product(with_direction, person_courses, penalty)
        )
        step_size = rho / state.agg(F.sum(direction * col("response"))).first()[0]
        state = state.withColumns(
            {
                "adjusted_mean": col("adjusted_mean") + direction * step_size,
                "residual": residual - col("response") * step_size,
            }
        )
        previous_rho = rho
    raise RuntimeError(
        f"the course effects did not settle within {_MAX_ITERATIONS} passes"
    )


def fit_course_difficulty(
    students: DataFrame, penalty: float = 5.0, tolerance: float = 5e-4
) -> DataFrame:
    """Return `row_count`, `raw_mean` and `adjusted_mean` for each course with in-bounds scores.

    `penalty` is the L2 regularization strength for all effects. Every adjusted mean is within the
    relative `tolerance` of its exact value.
    """
    if penalty <= 0:
        raise ValueError(f"penalty must be positive, got {penalty}")
    # Caching keeps the aggregates partitioned and sorted by person, which avoids reshuffling them every iteration.
    with cached(_aggregate_person_courses(students, penalty)) as person_courses:
        return _solve(person_courses, penalty, tolerance).select(
            "course", "row_count", "raw_mean", "adjusted_mean"
        )
