"""Tests that KeyFilter stays selective and compact, and returns the same rows as semi and anti joins."""

import pytest
from pyspark.sql.functions import col, xxhash64

from gradedesk.operators.joins import MaterializedAggregate
from gradedesk.operators.key_filter import KeyFilter
from gradedesk.session import settings
from tests.support import assert_same_rows, create_df, get_shuffle_row_counts


def test_shuffles_under_one_percent_of_unmatched_rows_with_low_broadcast_threshold(
    spark,
):
    row_count, key_count = 200_000, 10_000
    df = spark.range(row_count).withColumn("text", col("id").cast("string"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        aggregate = MaterializedAggregate(
            spark.range(0, row_count, row_count // key_count), ["id"]
        )
        shuffle_counts = get_shuffle_row_counts(
            lambda: aggregate.matching(df)
        ) + get_shuffle_row_counts(lambda: aggregate.not_matching(df))
    assert key_count <= max(shuffle_counts) < key_count + (row_count - key_count) / 100


def test_saturated_filter_matches_exactly(spark):
    df = create_df(
        spark, enumerate([None, *range(-1500, 1500), 3, 4]), "n long, key long"
    )
    keys = create_df(spark, zip([None, *range(-1500, 1500, 3), 3]), "key long")
    saturated_filter = KeyFilter(keys, keys.count(), max_bytes=8)
    assert_same_rows(saturated_filter.matching(df), df.join(keys, "key", "left_semi"))
    assert_same_rows(
        saturated_filter.not_matching(df), df.join(keys, "key", "left_anti")
    )


def assert_equals_plain_joins(key_filter, df, keys):
    assert_same_rows(key_filter.matching(df), df.join(keys, keys.columns, "left_semi"))
    assert_same_rows(
        key_filter.not_matching(df), df.join(keys, keys.columns, "left_anti")
    )


def test_clustered_keys_across_int64_range_match_exactly_without_shuffle(spark):
    values = [
        start + offset
        for start in (-(2**63), -2500, 2**60, 2**63 - 5000)
        for offset in range(5000)
    ]
    df = create_df(spark, enumerate([None, *values, *values[:9]]), "n long, key long")
    keys = create_df(
        spark, zip([None, *values[::3], values[0], values[-1], 9000]), "key long"
    )
    bitmap = KeyFilter(keys, keys.count(), max_bytes=8192)
    assert (
        get_shuffle_row_counts(lambda: bitmap.matching(df))
        + get_shuffle_row_counts(lambda: bitmap.not_matching(df))
        == []
    )
    assert_equals_plain_joins(bitmap, df, keys)


@pytest.mark.parametrize(
    ("table_type", "others"),
    [("long", [2**32 + 4]), ("double", [4.5, -0.5, float("nan")])],
)
def test_wider_numeric_types_match_only_equal_integer_keys(spark, table_type, others):
    df = create_df(
        spark, enumerate([-2, -1, 0, 4, 5, *others]), f"n long, key {table_type}"
    )
    bitmap = KeyFilter(
        create_df(spark, zip(range(-200, 200, 2)), "key int"), 200, max_bytes=8192
    )
    assert_same_rows(bitmap.matching(df).select("n"), zip([0, 2, 3]))
    assert_same_rows(
        bitmap.not_matching(df).select("n"), zip([1, *range(4, 5 + len(others))])
    )


def test_sparse_keys_match_exactly_and_shuffle_under_one_percent_of_unmatched_rows(
    spark,
):
    row_count, key_count = 40_000, 2_000
    df = spark.range(row_count).withColumn("key", xxhash64("id"))
    keys = df.filter(col("id") < key_count).select("key")
    bloom = KeyFilter(keys, key_count, max_bytes=2**26)
    shuffle_counts = get_shuffle_row_counts(
        lambda: bloom.matching(df)
    ) + get_shuffle_row_counts(lambda: bloom.not_matching(df))
    assert key_count <= max(shuffle_counts) < key_count + (row_count - key_count) / 100
    assert_equals_plain_joins(bloom, df, keys)
