"""Default arguments and scratch copies of the inputs for the score queries."""

from pyspark.sql import SparkSession

from gradedesk.plans.score_table import open_score_table
from gradedesk.sources.csv_uploads import write_uploads
from gradedesk.sources.tables import read_table, table_path
from gradedesk.workspace import create_scratch_folder

FEATURED_FACULTY = "Факультет вельтроники"
COMPARED_FACULTY = "Институт зорметрии"
FEATURED_COURSE = "Основы тарнологии"


def create_scratch_score_table(spark: SparkSession, data_dir: str) -> str:
    """Create a scratch score table seeded from the data folder's `students` and return its location."""
    return open_score_table(
        spark, create_scratch_folder(spark, "scores"), table_path(data_dir, "students")
    ).location


def restore_uploads(spark: SparkSession, data_dir: str) -> str:
    """Write the data folder's `score_csv_lines` as CSV uploads to a new folder and return its path."""
    folder = f"{create_scratch_folder(spark, 'uploads')}/csv"
    write_uploads(read_table(spark, data_dir, "score_csv_lines"), folder)
    return folder
