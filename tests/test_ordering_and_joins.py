"""Tests that skew-safe operators match their single-task reference implementations."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    last,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from gradedesk.operators.components import connected_components
from gradedesk.operators.joins import MaterializedAggregate, lookup, salted_join
from gradedesk.operators.ordering import (
    add_row_number,
    add_group_row_number,
    add_preceding_state,
)
from gradedesk.session import settings
from tests import brute_force
from tests.support import assert_same_rows, create_df, get_physical_plan

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half its rows on one hot key, some null keys, and a dense `seq` with a few outliers."""
    row_id = col("id")
    return spark.range(NUM_ROWS, numPartitions=5).select(
        when(row_id % 2 == 0, "hot")
        .when(row_id % 7 != 0, (row_id % 301).cast("string"))
        .alias("key"),
        when(row_id % 100 == 0, xxhash64(row_id)).otherwise(row_id).alias("seq"),
        when(pmod(F.hash(row_id), lit(900)) == 0, row_id).alias("rare"),
        (row_id % 4).alias("weight"),
    )


def get_max_partition_size(df):
    with_partition_id = df.select(
        spark_partition_id().alias("part"), xxhash64(*df.columns).alias("content")
    )
    return max(
        size
        for _partition_id, size, _hash in with_partition_id.groupBy("part")
        .agg(count("*"), F.max("content"))
        .collect()
    )


def test_row_numbers_are_consecutive_and_partitions_are_balanced(skewed, as_if_large):
    actual = add_row_number(skewed, "n", ["key", "seq"], first=2**40)
    row_number = F.row_number().over(Window.orderBy("key", "seq")).cast("long")
    assert_same_rows(actual, skewed.withColumn("n", row_number + (2**40 - 1)))
    assert get_max_partition_size(actual) < NUM_ROWS / 4


def test_weighted_row_numbers(skewed, as_if_large):
    expected = skewed.withColumn(
        "n", F.sum("weight").over(Window.orderBy("seq")) - col("weight") + 1
    )
    assert_same_rows(add_row_number(skewed, "n", ["seq"], weight="weight"), expected)


@pytest.mark.parametrize("partitions", ["1", "8", "300"])
def test_preceding_state_propagates_across_partitions(
    spark, skewed, as_if_large, partitions
):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.select(
        "*",
        last("rare", ignorenulls=True).over(preceding_window),
        count("*").over(preceding_window),
    ).collect()
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert_same_rows(
            add_preceding_state(
                skewed, ["key"], ["seq"], count="n", latest={"seen": col("rare")}
            ),
            expected,
        )


def test_group_row_number_splits_hot_key_across_partitions(skewed, as_if_large):
    assert (
        get_max_partition_size(add_group_row_number(skewed, "n", ["key"], ["seq"]))
        < NUM_ROWS / 4
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("join", [lookup, salted_join])
def test_salted_joins_match_plain_joins_and_distribute_hot_key(
    spark, skewed, as_if_large, join, how
):
    lookup_df = create_df(
        spark,
        [(key, len(key)) for key in ["hot", "unused", *map(str, range(200))]],
        "key string, size int",
    )
    actual = join(skewed, lookup_df, ["key"], spread_by=["seq"], how=how)
    assert_same_rows(actual, skewed.join(lookup_df, "key", how))
    assert get_max_partition_size(actual) < NUM_ROWS / 3
    assert join(
        skewed.limit(0), lookup_df, ["key"], spread_by=["seq"], how=how
    ).isEmpty()


@pytest.mark.parametrize(
    ("limit", "broadcast"), [("10MB", True), ("1k", False), ("-1", False)]
)
def test_aggregate_is_broadcast_only_within_threshold(spark, skewed, limit, broadcast):
    counts = skewed.groupBy("key").count()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined = MaterializedAggregate(counts, ["key"]).attach_to(
            skewed, spread_by=["seq"]
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined)) == broadcast
        assert_same_rows(joined, skewed.join(counts, "key"))


def test_long_chain_converges_to_single_component(spark):
    chain = spark.range(100_000).select(
        col("id").alias("one"), (col("id") + 1).alias("other")
    )
    assert_same_rows(
        connected_components(chain).groupBy("component").count().drop("component"),
        [(100_001,)],
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(f"chain{n:04d}", f"chain{n + 1:04d}") for n in range(1000)]
    edges += [("hub", f"leaf{n}") for n in range(500)] + [("alone", "alone")]
    edges += [(str(rng.randrange(900)), str(rng.randrange(900))) for _ in range(500)]
    groups = defaultdict(list)
    for node, component in connected_components(
        create_df(spark, edges, "one string, other string")
    ).collect():
        groups[component].append(node)
    assert sorted(map(sorted, groups.values())) == sorted(
        map(sorted, brute_force.components(edges))
    )
    assert all(component in nodes for component, nodes in groups.items())


@pytest.mark.parametrize("limit", ["8", "2k"])
@pytest.mark.parametrize("key", [["key"], ["text", "key"]])
def test_keys_above_broadcast_threshold_match_exactly_regardless_of_filter_saturation(
    spark, limit, key
):
    values = [None, *range(-1500, 1500), 3, 3, 4, 4]
    df = create_df(
        spark,
        [(n, v, f"{v}") for n, v in enumerate([*values, 2**62])],
        "n long, key long, text string",
    )
    keys = create_df(
        spark,
        [(v, f"{v}") for v in values if not v or v % 3 == 0],
        "key int, text string",
    ).select(key)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        aggregate = MaterializedAggregate(keys, key)
        assert_same_rows(aggregate.matching(df), df.join(keys, key, "left_semi"))
        assert_same_rows(aggregate.not_matching(df), df.join(keys, key, "left_anti"))
