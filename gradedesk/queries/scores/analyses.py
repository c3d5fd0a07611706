"""Queries that analyze the score table: data quality checks, per-student summaries and score models."""

from pyspark.sql import DataFrame, SparkSession

from gradedesk.operators.scores import difficulty, people, prediction, quality
from gradedesk.plans.model_reports import report_metrics
from gradedesk.sources.tables import read_table
from gradedesk.workspace import create_scratch_folder


def students_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all stored field values that are out of bounds."""
    return quality.audit_bounds(read_table(spark, data_dir, "students"))


def duplicate_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records stored under different ids."""
    return quality.find_duplicate_records(read_table(spark, data_dir, "students"))


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find faculty and course names that reports group separately because of case or whitespace differences."""
    return quality.find_spelling_variants(read_table(spark, data_dir, "students"))


def student_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each student's courses, retakes, mean score and courses they are still failing."""
    return people.transcripts(read_table(spark, data_dir, "students"))


def faculty_top_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten students per faculty by mean score, including ties."""
    return people.top_students(read_table(spark, data_dir, "students"))


def distinct_people_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct student and course counts, per faculty and overall."""
    return people.estimate_distinct_counts(read_table(spark, data_dir, "students"))


def course_difficulty_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each course's mean score for students of average ability."""
    return difficulty.fit_course_difficulty(read_table(spark, data_dir, "students"))


def score_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each record's score and report the holdout error."""
    evaluation = prediction.predict_scores(read_table(spark, data_dir, "students"))
    return report_metrics(evaluation, create_scratch_folder(spark, "score-measures"))


def low_score_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a low score for each record and report holdout metrics."""
    evaluation = prediction.predict_low_score_risk(
        read_table(spark, data_dir, "students")
    )
    return report_metrics(evaluation, create_scratch_folder(spark, "risk-measures"))
