"""Tests for sharding by stratified interleaving."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from gradedesk.llm.queries import stratified_shards
from gradedesk.llm.sharding import interleave_shards, write_shards
from gradedesk.session import SHUFFLE_PARTITIONS, settings
from tests.llm.corpus import (
    generate_edge_case_documents,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, create_df

SCHEMA = "doc_id long, source string"
SOURCE_COUNTS = {"hot": 2000, "second": 700, None: 290, "rare": 17}
ROWS = list(
    enumerate(source for source, size in SOURCE_COUNTS.items() for _ in range(size))
)


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_each_shard_and_its_first_half_preserve_source_distribution(spark, as_if_large):
    rows = interleave_shards(create_df(spark, ROWS, SCHEMA), 16).collect()
    assert_balanced_and_contiguous(rows, 16)
    for num_parts, subset in (
        (16, rows),
        (32, [row for row in rows if row.slot < len(ROWS) / 32]),
    ):
        counts = Counter((row.shard, row.source) for row in subset)
        for source, size in SOURCE_COUNTS.items():
            assert all(
                abs(counts[shard, source] - size / num_parts) < 2.5
                for shard in range(16)
            )


def test_order_depends_on_seed_but_not_partitioning(spark):
    baseline = interleave_shards(create_df(spark, ROWS, SCHEMA), 4).collect()
    with settings(spark, {SHUFFLE_PARTITIONS: "3"}):
        assert_same_rows(
            interleave_shards(create_df(spark, ROWS[::-1], SCHEMA).repartition(5), 4),
            baseline,
        )
    assert (
        len(
            set(baseline)
            & set(
                interleave_shards(create_df(spark, ROWS, SCHEMA), 4, seed=1).collect()
            )
        )
        < 30
    )


@pytest.mark.parametrize("shards", [3, 50])
def test_sharding_handles_duplicate_and_null_keys_and_preserves_columns(spark, shards):
    input_df = add_conflicting_columns(
        create_df(
            spark, [(1, "a")] * 9 + [(None, "a"), (None, None), (2, None)], SCHEMA
        )
    )
    sharded_df = interleave_shards(input_df.selectExpr("*", "'old' AS shard"), shards)
    assert_balanced_and_contiguous(sharded_df.collect(), shards)
    assert_same_rows(sharded_df.drop("shard", "slot"), input_df)


def test_shard_files_are_sorted_by_slot(spark, as_if_large, tmp_path):
    write_shards(
        interleave_shards(create_df(spark, ROWS, SCHEMA), 2), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(len(ROWS) // 2))


def test_query_computes_lengths_and_checksums_for_edge_cases(spark, tmp_path):
    docs = generate_edge_case_documents()
    rows = stratified_shards(spark, write_corpus(tmp_path, documents=docs)).collect()
    assert_balanced_and_contiguous(rows, 16)
    encoded = {doc_id: (text or "").encode() for doc_id, text in docs}
    assert_same_rows(
        [row[:4] for row in rows],
        [(n, len(b) + 1, zlib.crc32(b), "rows") for n, b in encoded.items()],
    )
