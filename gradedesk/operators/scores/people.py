"""Per-person aggregations of the score table. A person is identified by first name, last name and faculty."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    grouping,
    max_by,
    row_number,
    sort_array,
    when,
    xxhash64,
)

from gradedesk.functions.averages import mean_score
from gradedesk.functions.score_rules import LOW_SCORE, in_bounds
from gradedesk.functions.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    merge_sketches,
    sketch_shard,
)
from gradedesk.operators.grouping import aggregate_partitioned
from gradedesk.operators.joins import MaterializedAggregate
from gradedesk.schemas import PERSON_KEY
from gradedesk.workspace import materialize_checkpoint


def transcripts(students: DataFrame) -> DataFrame:
    """Return each person's row, course and retake counts, mean score, and courses whose latest score is low."""
    return aggregate_partitioned(students, PERSON_KEY, _build_transcripts)


def _build_transcripts(students: DataFrame) -> DataFrame:
    person_courses = students.groupBy(*PERSON_KEY, "course").agg(
        count("*").alias("attempts"),
        F.sum("score").alias("total"),
        max_by("score", "id").alias("latest"),
    )
    with_failing = person_courses.withColumn(
        "failing", when(col("latest") < LOW_SCORE, col("course"))
    )
    return with_failing.groupBy(*PERSON_KEY).agg(
        F.sum("attempts").alias("score_rows"),
        count("*").alias("course_count"),
        count_if(col("attempts") > 1).alias("retaken_courses"),
        sort_array(collect_list("failing")).alias("failing_courses"),
        mean_score(F.sum("total"), F.sum("attempts")).alias("avg_score"),
    )


def top_students(
    students: DataFrame, max_rank: int = 10, min_rows: int = 5
) -> DataFrame:
    """Return the people ranked up to `max_rank` in each faculty by mean in-bounds score. Ties share a rank.

    Only people with at least `min_rows` in-bounds scores are ranked. Ranks are computed over distinct
    means rather than people, so even a very large tie does not skew a single task.
    """
    person_means = materialize_checkpoint(
        students.filter(in_bounds("score"))
        .groupBy(*PERSON_KEY)
        .agg(
            count("*").alias("score_rows"),
            (F.sum("score") / count("*")).alias("mean_score"),
        )
        .filter(col("score_rows") >= min_rows)
    )
    rank_window = Window.partitionBy("faculty").orderBy(desc("mean_score"))
    top_means = (
        person_means.groupBy("faculty", "mean_score")
        .agg(count("*").alias("tied"))
        .withColumn("step", row_number().over(rank_window))
        .filter(col("step") <= max_rank)
        .select(
            "faculty",
            "mean_score",
            (F.sum("tied").over(rank_window) - col("tied") + 1).alias("place"),
        )
        .filter(col("place") <= max_rank)
    )
    ranked = MaterializedAggregate(top_means, ["faculty", "mean_score"]).attach_to(
        person_means, spread_by=PERSON_KEY
    )
    return ranked.select(
        "faculty", "lastname", "firstname", "score_rows", "mean_score", "place"
    )


def estimate_distinct_counts(students: DataFrame) -> DataFrame:
    """Estimate distinct person and course counts per faculty, and merge the sketches for a grand total."""
    hashed = students.select(
        "faculty",
        xxhash64(*PERSON_KEY).alias("people"),
        xxhash64("course").alias("courses"),
    )
    sketches = (distinct_sketch(name).alias(name) for name in ("people", "courses"))
    shards = hashed.groupBy("faculty", sketch_shard()).agg(
        count("*").alias("rows"), *sketches
    )
    return (
        shards.rollup("faculty")
        .agg(
            (grouping("faculty") == 1).alias("is_total"),
            F.sum("rows").alias("row_count"),
            estimate_distinct_count(merge_sketches("people")).alias("people_estimate"),
            estimate_distinct_count(merge_sketches("courses")).alias("course_estimate"),
        )
        .select(
            "is_total", "faculty", "row_count", "people_estimate", "course_estimate"
        )
    )
