"""Byte-level BPE tokenization implemented as a tree reduction.

Encodings form a monoid: the empty encoding is the identity, and `join(encode(a), encode(b)) == encode(a + b)`.
A text can therefore be split in half recursively and the encodings of the halves joined bottom-up.

The join relies on this invariant: a token sequence is the encoding of its bytes if and only if every adjacent
pair, encoded in isolation, yields the same two tokens. This holds because the first merge across a boundary
in the full text would also occur with only the two tokens at that boundary present.
"""

import base64
import heapq
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from gradedesk.llm.batches import (
    Batches,
    unflatten_bytes,
    flatten_bytes,
    id_and_bytes,
    map_batches,
)
from gradedesk.llm.segments import SPLIT_PATTERN, SegmentCache

Tokens = tuple[bytes, ...]

_LEAF_BYTES = 6
_WINDOW_CACHE_SIZE = 2**17
_MAX_CACHED_WINDOW_LENGTH = 32


def read_ranks(path: str) -> dict[bytes, int]:
    """Load the token-to-rank mapping from a `.tiktoken` file. A token's rank is also its ID."""
    entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def merge_by_rank(data: bytes, ranks: dict[bytes, int]) -> Tokens:
    """Apply standard BPE: merge the lowest-rank adjacent pair, leftmost first, until no merges remain."""
    size = len(data)
    end_of = list(range(1, size + 1))
    start_of = list(range(-1, size))
    merge_heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int, middle: int) -> None:
        if (
            start >= 0
            and middle < size
            and (rank := ranks.get(data[start : end_of[middle]])) is not None
        ):
            heapq.heappush(merge_heap, (rank, start, middle, end_of[middle]))

    for middle in range(1, size):
        push_candidate(middle - 1, middle)
    while merge_heap:
        _rank, start, middle, end = heapq.heappop(merge_heap)
        if end_of[start] == middle and end_of[middle] == end:
            end_of[start], end_of[middle], start_of[end] = end, 0, start
            push_candidate(start_of[start], start)
            push_candidate(start, end)
    return tuple(data[start:end] for start, end in enumerate(end_of) if end)


class TreeEncoder:
    """Divide-and-conquer encoder that runs standard BPE only on leaves and on windows around split boundaries."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._find_matches = regex.compile(SPLIT_PATTERN).findall
        self._remembered = lru_cache(_WINDOW_CACHE_SIZE)(
            lambda data: merge_by_rank(data, ranks)
        )

    def _window(self, data: bytes) -> Tokens:
        return (
            self._remembered(data)
            if len(data) <= _MAX_CACHED_WINDOW_LENGTH
            else merge_by_rank(data, self._ranks)
        )

    def _stable(self, first: bytes, second: bytes) -> bool:
        return self._window(first + second) == (first, second)

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Join two encodings by re-encoding a window at their boundary, doubling it until both edges are stable."""
        if not left or not right or self._stable(left[-1], right[0]):
            return left + right
        lookback = lookahead = 1
        while True:
            window = self._window(b"".join(left[-lookback:] + right[:lookahead]))
            if lookback < len(left) and not self._stable(
                left[-lookback - 1], window[0]
            ):
                lookback *= 2
            elif lookahead < len(right) and not self._stable(
                window[-1], right[lookahead]
            ):
                lookahead *= 2
            else:
                return left[:-lookback] + window + right[lookahead:]

    def reduce(self, data: bytes) -> Tokens:
        """Recursively encode one match of the split pattern."""
        if len(data) <= _LEAF_BYTES:
            return self._remembered(data)
        middle = len(data) // 2
        return self.join(self.reduce(data[:middle]), self.reduce(data[middle:]))

    def encode(self, text: bytes) -> list[int]:
        """Encode text as token IDs. Tokens never span split pattern matches, and in-vocabulary matches skip BPE."""
        ids = []
        for match in self._find_matches(text.decode(errors="surrogateescape")):
            data = match.encode(errors="surrogateescape")
            ids += map(
                self._ranks.__getitem__,
                (data,) if data in self._ranks else self.reduce(data),
            )
        return ids


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Tokenize the full `text` without a shuffle, returning `doc_id` and `token_ids` for each input row.

    No special tokens are used. Null or empty text produces no tokens, and invalid UTF-8 bytes are preserved.
    Duplicate rows and rows with a null `doc_id` are encoded as usual; other columns are ignored.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Batches) -> Batches:
        cache = SegmentCache(TreeEncoder(broadcast_ranks.value).encode)
        for batch in batches:
            ids, offsets = cache.encode(batch["text"])
            token_ids = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
            yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": token_ids})

    return map_batches(
        docs.select(id_and_bytes()), encode, "doc_id long, token_ids array<int>"
    )


def decode_documents(encoded_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, replacing any existing column of that name.

    Token bytes are stored contiguously in one buffer, so every internal node of the reduction tree, including
    a whole document, is a slice of that buffer and needs no further copying. Null lists, null IDs and
    out-of-vocabulary IDs decode to empty bytes.
    """
    id_to_token = {rank: token for token, rank in ranks.items()}
    unknown_id = max(id_to_token) + 1
    vocab = pa.array(
        [id_to_token.get(rank, b"") for rank in range(unknown_id + 1)],
        pa.large_binary(),
    )
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocab)

    @arrow_udf("binary")
    def decode(token_ids: pa.Array) -> pa.Array:
        ids = token_ids.flatten().fill_null(unknown_id).to_numpy()
        data, token_offsets = flatten_bytes(
            broadcast_vocab.value.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        lengths = token_ids.value_lengths().fill_null(0).to_numpy()
        return unflatten_bytes(data, token_offsets[np.r_[0, np.cumsum(lengths)]])

    return encoded_df.withColumn("decoded", decode("token_ids"))
