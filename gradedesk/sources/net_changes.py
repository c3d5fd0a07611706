"""Upserts and deletes by key. Batch jobs rewrite the table, while streams keep a merge-on-read log of net changes.

Changes have one row per key. Each row is an upsert, or a delete if `REMOVED` is true.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gradedesk.operators.joins import MaterializedAggregate
from gradedesk.sources.stored_table import StoredTable

REMOVED = "_removed"
NET_CHANGES = "net_changes"


def _drop_deleted(changes: DataFrame) -> DataFrame:
    return (
        changes.filter(~col(REMOVED)).drop(REMOVED)
        if REMOVED in changes.columns
        else changes
    )


def current_view(
    table: StoredTable, key_filter: MaterializedAggregate | None = None
) -> DataFrame:
    """Return a lazy version of `current_rows`, for callers that select only a few rows or columns.

    The table and its changes are first restricted to the keys in `key_filter`, so a small batch shuffles neither.
    """
    filter_by_keys = key_filter.matching if key_filter else lambda df: df
    if not table.has_log(NET_CHANGES):
        return filter_by_keys(table.read())
    changes = filter_by_keys(table.read_log(NET_CHANGES))
    return (
        filter_by_keys(table.read())
        .join(changes, table.key, "left_anti")
        .unionByName(_drop_deleted(changes))
    )


def current_rows(
    table: StoredTable, key_filter: MaterializedAggregate | None = None
) -> DataFrame:
    """Return the table's rows with net changes applied, optionally restricted to the keys in `key_filter`.

    With no pending changes, this is a plain scan. Otherwise only rows that may have changed are shuffled.
    """
    if key_filter or not table.has_log(NET_CHANGES):
        return current_view(table, key_filter)
    changes = table.read_log(NET_CHANGES)
    return (
        MaterializedAggregate(changes.select(table.key), table.key)
        .not_matching(table.read())
        .unionByName(_drop_deleted(changes))
    )


def defer(table: StoredTable, changes: DataFrame) -> None:
    """Merge a stream's `changes` into the net changes log without rewriting the table's rows."""
    if table.has_log(NET_CHANGES):
        latest_changes = MaterializedAggregate(changes, table.key)
        changes = latest_changes.not_matching(table.read_log(NET_CHANGES)).unionByName(
            latest_changes.rows
        )
    with table.one_commit():
        table.drop_log(NET_CHANGES)
        table.log(NET_CHANGES, changes, regroup=False)


def rewrite(table: StoredTable, changes: DataFrame | None = None) -> None:
    """Write a new table version with the pending net changes and any additional `changes` applied."""
    merged_rows = current_rows(table)
    if changes is not None:
        latest_changes = MaterializedAggregate(changes, table.key)
        merged_rows = latest_changes.not_matching(merged_rows).unionByName(
            _drop_deleted(latest_changes.rows)
        )
    with table.one_commit():
        table.replace(merged_rows)
        table.drop_log(NET_CHANGES)
