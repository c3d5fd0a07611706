"""Tests for harmonic packing, using whole-document tokenization as the reference."""

import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from gradedesk.llm.packing import (
    NUM_SIZE_CLASSES,
    tokenize_and_chunk,
    pack_documents,
    piece_lengths,
    assign_chunks_to_sequences,
)
from gradedesk.llm.queries import harmonic_packing
from gradedesk.llm.segments import vocabulary_path
from tests.llm.corpus import (
    create_documents_df,
    generate_edge_case_documents,
    add_conflicting_columns,
)
from tests.support import create_df, read_rows

VOCABULARY_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(vocabulary_path(VOCABULARY_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def pack_token_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def group_contiguous_pieces(chunks, key_col, offset_col):
    """Group chunks by `key_col`, asserting that each group is contiguous and starts at offset 0."""
    groups = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        assert chunk[offset_col] == sum(
            previous.length for previous in groups[chunk[key_col]]
        )
        groups[chunk[key_col]].append(chunk)
    return groups


@pytest.mark.parametrize(
    ("tokens", "slack", "lengths"),
    [
        (1, 32, [1]),
        (2048, 32, [1024, 1024]),
        (992, 32, [992]),
        (700, 32, [512, 188]),
        (1724, 1024, [1024, 700]),
    ],
)
def test_splits_remainder_only_when_it_wastes_capacity(tokens, slack, lengths):
    assert piece_lengths(tokens, 1024, slack) == lengths


def test_packs_each_sample_token_once_with_little_padding(spark, sample_dir, ids_of):
    chunks = harmonic_packing(spark, sample_dir).collect()
    chunks_by_doc = group_contiguous_pieces(chunks, "doc_id", "start")
    for doc_id, text, *_ in read_rows(sample_dir, "documents"):
        token_ids = ids_of(text)
        assert sum(chunk.length for chunk in chunks_by_doc[doc_id]) == len(token_ids)
        for chunk in chunks_by_doc[doc_id]:
            assert chunk.doc_tokens == len(token_ids)
            assert chunk.ids_crc32 == zlib.crc32(
                pack_token_ids(token_ids[chunk.start : chunk.start + chunk.length])
            )
    seq_lengths = [
        sum(chunk.length for chunk in group)
        for group in group_contiguous_pieces(chunks, "sequence_id", "offset").values()
    ]
    assert max(seq_lengths) == 1024
    assert sum(seq_lengths) > 0.98 * 1024 * len(seq_lengths)


@pytest.mark.parametrize("capacity", [5, 100])
def test_sequence_of_size_class_k_has_k_chunks(spark, as_if_large, capacity):
    num_buckets = 3
    rows = [(n // 2, 0, n // 2 % capacity + 1) for n in range(4000)]
    chunks_df = add_conflicting_columns(
        create_df(spark, rows, "doc_id long, start long, length long")
    )
    num_incomplete = 0
    for group in group_contiguous_pieces(
        assign_chunks_to_sequences(chunks_df, capacity, num_buckets).collect(),
        "sequence_id",
        "offset",
    ).values():
        (size_class,) = {
            min(capacity // chunk.length, NUM_SIZE_CLASSES) for chunk in group
        }
        assert sum(chunk.length for chunk in group) <= capacity
        num_incomplete += size_class < NUM_SIZE_CLASSES and len(group) != size_class
    assert num_incomplete <= num_buckets * NUM_SIZE_CLASSES


def test_edge_case_documents_round_trip_through_packed_sequences(spark, ids_of):
    docs = [
        *generate_edge_case_documents(),
        (None, "no id"),
        (900, "twice"),
        (900, "twice"),
    ]
    token_ids = {doc_id: ids_of(text) for doc_id, text in docs}
    total_tokens = 0
    sequences_df = pack_documents(
        create_documents_df(spark, docs),
        vocabulary_path(VOCABULARY_FILE),
        64,
        end_id=0,
        pad_id=7,
    )
    for sequence in sequences_df.collect():
        expected_ids = [
            n
            for span in sequence.spans
            for n in token_ids[span.doc_id][span.start : span.start + span.length]
        ]
        assert sequence.ids == pack_token_ids(
            expected_ids + [7] * (64 - len(expected_ids))
        )
        total_tokens += sequence.n_tokens
    assert total_tokens == sum(len(token_ids[doc_id]) for doc_id, _text in docs)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_and_chunk(
            create_documents_df(spark, []),
            vocabulary_path("word_bpe_49k.json"),
            64,
            end_id=0,
        )
