"""Cache tokenization results so that each distinct word is encoded once.

Byte-level BPE tokenizers first split text by `SPLIT_PATTERN`, then encode each match independently. Some of
these boundaries can be detected from two adjacent bytes. Splitting there yields segments, mostly single words,
whose token ids are context-independent and can be cached.
"""

import os
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from gradedesk.llm.batches import unflatten_bytes, flatten_bytes, to_list

# The pre-tokenization pattern of the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BYTES = np.arange(256)
_ASCII_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])
_ASCII_OTHER = (_BYTES < 0x80) & ~_ASCII_LETTER
# All non-ASCII whitespace starts with one of these four UTF-8 lead bytes.
_STARTS_VISIBLE = (_BYTES > 0x20) & ~np.isin(_BYTES, (0xC2, 0xE1, 0xE2, 0xE3))

_MAX_CACHE_BYTES = 80 * 1024**2
_CACHE_ENTRY_BYTES = 130


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def _segment_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets that are guaranteed to be `SPLIT_PATTERN` match boundaries.

    These are text boundaries, spaces before a visible character, and ASCII non-letters that follow an ASCII letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == 0x20) & _STARTS_VISIBLE[data[1:]]
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[1:-1] |= _ASCII_LETTER[data[:-1]] & _ASCII_OTHER[data[1:]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class SegmentCache:
    """Encodes full texts with a per-segment encoder, caching its results in bounded memory."""

    def __init__(self, encode_segment: Callable[[bytes], list[int]]):
        self._encode_segment = encode_segment
        self._packed_ids: dict[bytes, bytes] = {}
        self._size = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all `texts` and the n + 1 offsets that delimit each text's ids."""
        data, text_offsets = flatten_bytes(texts)
        segment_offsets = _segment_bounds(data, text_offsets)
        segments = unflatten_bytes(data, segment_offsets).dictionary_encode()
        packed_ids, packed_offsets = flatten_bytes(
            self._look_up(to_list(segments.dictionary)).take(segments.indices)
        )
        return (
            packed_ids.view(np.int32),
            packed_offsets[np.searchsorted(segment_offsets, text_offsets)] // 4,
        )

    def _look_up(self, segments: list[bytes]) -> pa.Array:
        cache = self._packed_ids
        if self._size > _MAX_CACHE_BYTES:
            cache.clear()
            self._size = 0
        cache_misses = [segment for segment in segments if segment not in cache]
        for segment in cache_misses:
            cache[segment] = array("i", self._encode_segment(segment)).tobytes()
        self._size += _CACHE_ENTRY_BYTES * len(cache_misses) + 3 * sum(
            map(len, cache_misses)
        )
        return pa.array(list(map(cache.__getitem__, segments)), pa.large_binary())
