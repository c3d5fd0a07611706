"""Tests comparing tree-reduced BPE with tiktoken and a sequential reference implementation."""

import hashlib
import itertools

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gradedesk.llm.bpe import (
    TreeEncoder,
    decode_documents,
    encode_documents,
    merge_by_rank,
    read_ranks,
)
from gradedesk.llm.queries import bpe_round_trip
from gradedesk.llm.segments import SPLIT_PATTERN, SegmentCache, vocabulary_path
from tests.llm.corpus import (
    create_documents_df,
    generate_edge_case_documents,
    write_corpus,
)
from tests.support import assert_same_rows, create_df

SHORT_STRINGS = [
    bytes(letters)
    for size in (2, 3, 4)
    for letters in itertools.product(b"ab", repeat=size)
]
EDGE_CASE_TEXTS = st.text("  \n\t\x1c\x85\u00a0\u2003''stdlA1.,é你😀«—", max_size=30)
DETERMINISTIC_SETTINGS = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library_ids(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def reference_bpe_merge(data, ranks):
    tokens = [bytes([value]) for value in data]
    while pairs := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(itertools.pairwise(tokens))
        if a + b in ranks
    ]:
        pos = min(pairs)[1]
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tuple(tokens)


@DETERMINISTIC_SETTINGS
@given(
    st.lists(st.sampled_from(SHORT_STRINGS), unique=True),
    st.text("ab", max_size=40),
    st.text("ab", max_size=40),
)
def test_join_matches_encoding_of_concatenated_bytes_for_any_vocabulary(
    merges, left, right
):
    ranks = {token: rank for rank, token in enumerate([b"a", b"b", *merges])}
    encoder = TreeEncoder(ranks)
    concatenated = (left + right).encode()
    joined = encoder.join(encoder.reduce(left.encode()), encoder.reduce(right.encode()))
    assert (
        joined
        == merge_by_rank(concatenated, ranks)
        == reference_bpe_merge(concatenated, ranks)
    )


@DETERMINISTIC_SETTINGS
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=5))
def test_segmentation_preserves_token_ids(ranks, library_ids, texts):
    token_ids, offsets = SegmentCache(TreeEncoder(ranks).encode).encode(pa.array(texts))
    assert [
        token_ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
    ] == list(map(library_ids, texts))


def test_long_word_encoding_matches_tiktoken(ranks, library_ids):
    text = "b" + "a" * 20_001 + "ab" * 5000
    assert TreeEncoder(ranks).encode(text.encode()) == library_ids(text)


def test_round_trip_query_matches_tiktoken_on_edge_cases(spark, tmp_path, library_ids):
    def build_expected_row(doc_id, text):
        token_ids = library_ids(text)
        parts = " ".join(map(str, token_ids)), text
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(part.encode()).hexdigest() for part in parts),
        )

    docs = generate_edge_case_documents()
    result_df = bpe_round_trip(spark, write_corpus(tmp_path, documents=docs))
    assert_same_rows(
        result_df, [build_expected_row(doc_id, text or "") for doc_id, text in docs]
    )


def test_round_trip_preserves_duplicate_rows_and_invalid_utf8(spark, ranks):
    docs_df = create_documents_df(spark, [(1, "a"), (1, "a"), (None, "b")]).selectExpr(
        "doc_id", "text || string(x'ff20c3') AS text"
    )
    decoded_df = decode_documents(encode_documents(docs_df, ranks), ranks).select(
        "doc_id", "decoded"
    )
    assert_same_rows(
        decoded_df, [(1, b"a\xff \xc3"), (1, b"a\xff \xc3"), (None, b"b\xff \xc3")]
    )


def test_decode_skips_null_and_unknown_token_ids(spark, ranks):
    token_ids_df = create_df(
        spark,
        [(None,), ([],), ([ranks[b"a"], None, -1, 10**6, ranks[b"b"]],)],
        "token_ids array<int>",
    )
    assert_same_rows(
        decode_documents(token_ids_df, ranks).select("decoded"),
        [(b"",), (b"",), (b"ab",)],
    )
