"""Run the full lifecycle of a score table as a job that can be restarted at any point."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gradedesk.operators.scores.statistics import table_statistics
from gradedesk.plans.score_edits import apply_calls
from gradedesk.plans.score_loads import load_valid_files
from gradedesk.plans.score_table import clear_scores, open_for_batch, open_score_table
from gradedesk.sources.stored_table import Step, StoredTable

STAGE_STATISTICS = "stage_statistics"


def run_cycle(
    start_from: str, lines: DataFrame, requests: DataFrame, location: str
) -> DataFrame:
    """Initialize the table from `start_from`, load the CSV `lines`, apply the `requests` and clear the table.

    Returns the stored table's statistics after each stage. A stage is complete once its statistics
    are logged, and incomplete stages are safe to retry, so a restarted job resumes where it stopped.
    """
    spark = lines.sparkSession

    def load_once() -> None:
        table = open_for_batch(spark, location)
        step = Step("cycle load", 1)
        if not table.has_seen(step):
            with table.one_commit(step):
                load_valid_files(table, lines)

    stages = {
        "opened": lambda: open_score_table(spark, location, start_from),
        "loaded": load_once,
        "changed": lambda: apply_calls(requests, location),
        "cleared": lambda: clear_scores(spark, location),
    }
    for stage_index, (stage, run_stage) in enumerate(stages.items()):
        completion_step = Step("cycle", stage_index)
        if not StoredTable(spark, location).has_seen(completion_step):
            run_stage()
            table = StoredTable(spark, location)
            with table.one_commit(completion_step):
                table.log(
                    STAGE_STATISTICS,
                    table_statistics(table.read()).select(
                        lit(stage).alias("stage"), "*"
                    ),
                )
    return StoredTable(spark, location).read_log(STAGE_STATISTICS)
