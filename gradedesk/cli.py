"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gradedesk.operators.scores import listings, selection, statistics
from gradedesk.plans import (
    appeal_store,
    score_cycle,
    score_edits,
    score_loads,
    score_table,
    single_records,
    subscriber_directory,
)
from gradedesk.queries.catalog import QUERIES
from gradedesk.session import build_session
from gradedesk.sources.net_changes import current_rows
from gradedesk.sources.stored_table import StoredTable
from gradedesk.streaming import appeals as appeal_streams
from gradedesk.streaming import scores as score_streams

JOBS = {
    "open-scores": score_table.open_score_table,
    "check-csv": score_loads.check_csv_folder,
    "load-csv": score_loads.load_csv_folder,
    "load-csv-checked": score_loads.load_csv_folder_checked,
    "reload-csv": score_loads.reload_csv_folder,
    "export-csv": score_loads.export_faculty_files,
    "report-from-csv": score_loads.report_from_csv,
    "append-batches": score_edits.append_batches,
    "insert-records": score_edits.insert_records,
    "create-records": score_edits.create_records,
    "patch-records": score_edits.patch_records,
    "correct-records": score_edits.correct_records,
    "delete-records": score_edits.delete_records,
    "apply-calls": score_edits.apply_calls,
    "run-cycle": score_cycle.run_cycle,
    "clear-scores": score_table.clear_scores,
    "add-record": single_records.add_record,
    "update-record": single_records.update_record,
    "remove-record": single_records.remove_record,
    "records": score_table.read_scores,
    "record": selection.by_id,
    "page": selection.page,
    "faculty": selection.by_faculty,
    "faculty-preview": listings.faculty_preview,
    "low-scores": selection.low_scores,
    "faculty-average": statistics.faculty_average,
    "faculty-averages": statistics.average_by_faculty,
    "courses": statistics.distinct_courses,
    "score-statistics": statistics.score_statistics,
    "table-statistics": statistics.table_statistics,
    "report": listings.score_report,
    "export-pages": score_table.export_pages,
    "serve-pages": score_table.serve_pages,
    "open-appeals": appeal_store.open_appeal_store,
    "intake": appeal_store.run_intake,
    "import-appeals": appeal_store.import_folder,
    "appeal": appeal_store.fetch_appeal,
    "fetch-appeals": appeal_store.fetch_appeals,
    "build-directory": subscriber_directory.build_directory,
    "upsert-directory": subscriber_directory.upsert_requests,
    "log": score_table.read_log,
    "compact": score_table.compact_table,
    "stream-csv": score_streams.stream_csv_uploads,
    "stream-calls": score_streams.stream_calls,
    "stream-corrections": score_streams.stream_corrections,
    "stream-intake": appeal_streams.stream_intake,
    "stream-hourly-counts": appeal_streams.stream_hourly_counts,
    "stream-episodes": appeal_streams.stream_episodes,
}


def add_subcommands(subparsers, functions: dict[str, Callable]) -> None:
    """Register a subcommand for each function, with options derived from its signature."""
    for name, function in functions.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=function, output=None)
        signature = inspect.signature(function)
        for parameter in signature.parameters.values():
            if parameter.annotation is not SparkSession:
                _add_option(subparser, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="a new folder for the whole result as Parquet"
            )
            subparser.add_argument(
                "--show",
                type=int,
                default=100,
                help="rows to print when there is no --output",
            )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    value_type = int if parameter.annotation in (int, int | None) else str
    if parameter.annotation is DataFrame:
        parser.add_argument(
            flag, required=True, help="a stored table or a Parquet dataset"
        )
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is inspect.Parameter.empty:
        parser.add_argument(flag, type=value_type, required=True)
    else:
        parser.add_argument(
            flag,
            type=value_type,
            default=parameter.default,
            help="default: %(default)s",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs, with predefined queries under the `query` subcommand."""
    parser = argparse.ArgumentParser(
        prog="gradedesk",
        description="Spark jobs for score records and support appeals.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    add_subcommands(subparsers, JOBS)
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over the tables of a data folder."
    )
    add_subcommands(query_parser.add_subparsers(required=True, metavar="NAME"), QUERIES)
    return parser


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, args: argparse.Namespace
) -> object:
    if parameter.annotation is SparkSession:
        return spark
    value = getattr(args, parameter.name)
    if parameter.annotation is not DataFrame:
        return value
    table = StoredTable(spark, value)
    return current_rows(table) if table.exists() else spark.read.parquet(value)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    run_command(build_parser().parse_args(argv))


def run_command(args: argparse.Namespace) -> None:
    """Run a parsed subcommand, then write, show or await its result."""
    logging.basicConfig()
    logging.getLogger("gradedesk").setLevel(logging.INFO)
    spark = build_session()
    parameters = inspect.signature(args.function).parameters
    result = args.function(
        **{
            name: _resolve_argument(spark, parameter, args)
            for name, parameter in parameters.items()
        }
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.show, truncate=False)
