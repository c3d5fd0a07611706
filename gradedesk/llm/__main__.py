"""Command-line interface for the training data queries: `python -m gradedesk.llm NAME --sf-dir FOLDER`."""

import argparse
import inspect
from collections.abc import Sequence

from gradedesk.cli import add_subcommands, run_command
from gradedesk.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    query_functions = {
        name: query
        for name, query in functions
        if "sf_dir" in inspect.signature(query).parameters
    }
    parser = argparse.ArgumentParser(prog="gradedesk.llm", description=queries.__doc__)
    add_subcommands(
        parser.add_subparsers(required=True, metavar="NAME"), query_functions
    )
    run_command(parser.parse_args(argv))


if __name__ == "__main__":
    main()
