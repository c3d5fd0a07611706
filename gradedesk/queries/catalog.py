"""Registry of predefined queries by name, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gradedesk.queries.appeals import analyses as appeal_analyses
from gradedesk.queries.appeals import checks, intake
from gradedesk.queries.scores import analyses as score_analyses
from gradedesk.queries.scores import edits, loads, reports

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        reports,
        loads,
        edits,
        score_analyses,
        checks,
        intake,
        appeal_analyses,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
