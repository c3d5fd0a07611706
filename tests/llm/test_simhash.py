"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from collections import defaultdict

import pytest
import xxhash

from gradedesk.llm.queries import simhash_groups
from gradedesk.llm.simhash import (
    build_block_masks,
    drop_near_duplicates,
    find_fingerprint_components,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    create_documents_df,
    lower_words,
    generate_edge_case_documents,
    generate_prose,
    write_corpus,
)
from tests.support import assert_same_rows, create_df, get_physical_plan


def reference_fingerprint(text):
    words = lower_words(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints):
    groups = []
    for value in set(fingerprints):
        connected = [
            group
            for group in groups
            if any(((value ^ other) % 2**64).bit_count() <= 4 for other in group)
        ]
        groups = [group for group in groups if group not in connected] + [
            frozenset({value}.union(*connected))
        ]
    return set(groups)


def flip_random_bits(value, rng, num_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def test_query_matches_brute_force_on_edge_cases_and_near_duplicates(spark, tmp_path):
    docs = generate_edge_case_documents() + [
        (1000 + n, f"{generate_prose(n % 3, 600)} {generate_prose(n, n // 2)}")
        for n in range(45)
    ]
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    groups = reference_groups(fingerprints.values())
    min_doc_ids = {
        value: min(n for n in fingerprints if fingerprints[n] in group)
        for group in groups
        for value in group
    }
    assert max(map(len, groups)) > 3
    actual_df = simhash_groups(spark, write_corpus(tmp_path, documents=docs))
    assert_same_rows(
        actual_df,
        [
            (doc_id, f"{value:016x}", min_doc_ids[value])
            for doc_id, value in fingerprints.items()
        ],
    )


@pytest.mark.parametrize("max_tiles", [None, 3], ids=["tiles", "midpoints"])
def test_finds_connected_components_with_skewed_buckets_and_long_chains(
    spark, as_if_large, max_tiles
):
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(60):
        chain.append(flip_random_bits(chain[-1], rng, 5 if step == 30 else 4))
    values = {
        value - 2**63
        for value in [
            *chain,
            *(flip_random_bits(centre, rng, rng.randint(3, 6)) for _ in range(700)),
        ]
    }
    components = defaultdict(set)
    fingerprints_df = create_df(spark, zip(values), "fingerprint long")
    for value, component in find_fingerprint_components(
        fingerprints_df, 4, tile_size=32, max_tiles=max_tiles
    ).collect():
        components[component].add(value)
    assert set(map(frozenset, components.values())) == {
        group for group in reference_groups(values) if len(group) > 1
    }


@pytest.mark.parametrize(
    ("fingerprints", "choices"), [(0, 5), (10**8, 15), (10**10, 35)]
)
def test_at_least_one_block_mask_matches_at_hamming_distance_four(
    fingerprints, choices
):
    masks = build_block_masks(4, fingerprints)
    rng = random.Random(0)
    assert len(masks) == choices
    assert all(
        any(not mask & bits for mask in masks)
        for bits in (flip_random_bits(0, rng, 4) for _ in range(2000))
    )


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text_a, text_b, text_c, text_d = (generate_prose(seed, 300) for seed in range(4))
    rows = [
        (5, text_a),
        (5, text_a),
        (7, text_a.replace("a", "A")),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (8, None),
        (9, " "),
    ]
    docs_df = create_documents_df(spark, [*rows, (7, text_d)])
    expected_components = [
        (5, 5),
        (5, 5),
        (7, 5),
        (None, 5),
        (5, 5),
        (None, None),
        (8, 8),
        (9, 8),
        (7, 7),
    ]
    assert_same_rows(
        near_duplicate_groups(docs_df).drop("fingerprint"), expected_components
    )
    expected_df = create_documents_df(
        spark, [(5, text_a), (5, text_b), (None, text_c), (8, None), (7, text_d)]
    )
    assert_same_rows(drop_near_duplicates(docs_df), expected_df)


def test_deduplication_shuffles_text_once(spark, as_if_large):
    plan = get_physical_plan(
        drop_near_duplicates(create_documents_df(spark, [(1, "one"), (2, "two")]))
    )
    assert len(re.findall(r"\) Exchange\nInput .*\b(?:text|row)#", plan)) == 1
