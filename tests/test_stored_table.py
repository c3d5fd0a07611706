"""Verify that stored tables commit atomically, skip already committed steps and never modify existing files."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from gradedesk.sources.net_changes import REMOVED, current_rows, defer, rewrite
from gradedesk.sources.stored_table import Step, StoredTable
from gradedesk.streaming.batches import make_idempotent_job
from tests.support import assert_same_rows, create_df

SCHEMA = "id long, name string"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable.open(
        spark, str(tmp_path / "table"), create_df(spark, [], SCHEMA).schema, key=["id"]
    )


def reopen_table(table):
    return StoredTable.open(table.spark, table.location, table.schema)


def test_new_table_is_empty_and_rows_persist_after_reopen(spark, table):
    assert (table.read().columns, table.read().count()) == (["id", "name"], 0)
    table.append(create_df(spark, [(1, "a")], SCHEMA))
    assert_same_rows(reopen_table(table).read(), [(1, "a")])


def test_raises_on_missing_table_missing_dataset_or_schema_mismatch(
    spark, table, tmp_path
):
    with pytest.raises(FileNotFoundError):
        StoredTable.open(
            spark,
            str(tmp_path / "elsewhere"),
            table.schema,
            start_from=str(tmp_path / "nothing"),
        )
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "elsewhere")).read()
    with pytest.raises(ValueError, match="holds"):
        StoredTable.open(spark, table.location, create_df(spark, [], "id int").schema)


def test_failed_write_preserves_previous_version(spark, table):
    table.append(create_df(spark, [(1, "a")], SCHEMA))
    failing_df = spark.range(100, numPartitions=4).withColumn(
        "name", when(col("id") == 99, raise_error("stop"))
    )
    with pytest.raises(PySparkException), table.one_commit(Step("a", 1)):
        table.log("outcomes", spark.range(3))
        table.replace(failing_df)
    for table_handle in (table, reopen_table(table)):
        assert_same_rows(table_handle.read(), [(1, "a")])
        assert not table_handle.has_log("outcomes") and not table_handle.has_seen(
            Step("a", 1)
        )


def test_concurrent_writer_is_rejected(spark, table):
    concurrent_writer = reopen_table(table)
    table.append(create_df(spark, [(1, "a")], SCHEMA))
    with pytest.raises(FileExistsError):
        concurrent_writer.append(create_df(spark, [(2, "b")], SCHEMA))
    assert_same_rows(reopen_table(table).read(), [(1, "a")])


def test_step_writes_are_idempotent(spark, table):
    for row_id, step in enumerate(
        [Step("a", 0), Step("a", 0), Step("a", 2), Step("a", 1), Step("b", 0)]
    ):
        reopened_table = reopen_table(table)
        make_idempotent_job(reopened_table, reopened_table.append)(
            create_df(spark, [(row_id, step.writer)], SCHEMA), step
        )
    assert_same_rows(reopen_table(table).read(), [(0, "a"), (2, "a"), (4, "b")])


def test_writes_do_not_affect_seed_dataset_or_earlier_snapshots(spark, tmp_path):
    seed_df = create_df(spark, [(1, "a"), (2, "b")], SCHEMA)
    seed_path = str(tmp_path / "start")
    seed_df.write.parquet(seed_path)
    table = StoredTable.open(
        spark, str(tmp_path / "table"), seed_df.schema, key=["id"], start_from=seed_path
    )
    snapshot_df = table.read()
    rewrite(
        table,
        create_df(
            spark,
            [(key, None, True) for key in (1, 9, None)],
            f"{SCHEMA}, {REMOVED} boolean",
        ),
    )
    assert_same_rows(table.read(), [(2, "b")])
    table.truncate()
    assert table.read().count() == 0
    assert_same_rows(snapshot_df, seed_df)
    assert_same_rows(spark.read.parquet(seed_path), seed_df)


def test_mixed_inserts_upserts_and_deletes_match_reference_dict(spark, table):
    rng = random.Random(2)
    expected = {}
    for write_index in range(20):
        if write_index % 4 == 0:
            rows = [
                (key, f"added {write_index}")
                for key in range(12)
                if key not in expected
            ]
            rewrite(table, create_df(spark, rows, SCHEMA).coalesce(1))
            expected.update(rows)
        else:
            changes = [
                (key, f"merged {write_index}", rng.random() < 0.5)
                for key in rng.sample(range(14), 2)
            ]
            defer(
                table,
                create_df(spark, changes, f"{SCHEMA}, {REMOVED} boolean").coalesce(1),
            )
            expected |= {key: name for key, name, _removed in changes}
            for key in [key for key, _name, removed in changes if removed]:
                del expected[key]
        if write_index in (7, 15, 19):
            assert_same_rows(current_rows(table), expected.items())
    rewrite(table)
    assert_same_rows(reopen_table(table).read(), expected.items())
