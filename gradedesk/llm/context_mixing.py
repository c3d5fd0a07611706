"""Bit-level logistic context mixing for text (Mahoney, 2005), vectorized over arrays of bits.

Each predictor counts the zeros and ones that follow a context: the last few bytes plus the known bits of the
current byte. A mixer combines the predictors' log-odds using weights learned online, and a gate selects the
weight set based on the context counts. A final adaptive calibration stage corrects the mixer's remaining bias.

Text is normalized to lowercase words, each followed by a space, plus an end token. A token's first two bytes
are predicted from the end of the previous token, and its remaining bytes from the token itself. Each token thus
yields two *fragments*: a boundary such as `the qu` and a word such as `quick `. A fragment's cost does not
depend on its position, so each distinct fragment is processed once and weighted by its frequency.

An *event* is a predicted byte with its contexts, stored as a column of two longs: a window holding the six preceding
bytes and the byte itself, and a 64-bit hash of any earlier bytes of the fragment. *Counted* events have a third
row holding their counts.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from gradedesk.llm.batches import unflatten_bytes, flatten_bytes

# Cannot collide with a word, and is long enough to fill a boundary fragment's context.
_END_TOKEN = b"\n\n\n"
_SEAM_CONTEXT, _SEAM_PREDICTED = 4, 2
_BOUNDARY_BYTES = _SEAM_CONTEXT + _SEAM_PREDICTED
_SPACE = 0x20
# Left-pads windows that extend past the start of a fragment. Fragments never contain tabs.
_PADDING = 0x09

# Context length of each predictor, in bytes. One additional predictor uses the entire fragment prefix.
_ORDERS = (2, 4, 6)
NUM_PREDICTORS = len(_ORDERS) + 1
_NUM_EVIDENCE_LEVELS = 8
_NUM_GATES = 2 * _NUM_EVIDENCE_LEVELS**2
_NUM_REFINER_BINS = 24
_LOGIT_LIMIT = 12.0
_LEARNING_RATE = 0.08
_BYTES_PER_STEP = 2048
_BYTES_PER_LOOKUP = 2**16
_BYTES_PER_SLICE = 2**19
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float32
)
# For each byte value and bit position, the preceding bits prefixed with a sentinel 1.
_BIT_PREFIXES = (np.arange(256, 512)[:, None] >> np.arange(8, 0, -1)).astype(np.intp)


def split_fragments(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all word fragments followed by an equal number of boundary fragments, and each text's token count."""
    streams = [b" ".join([*text.lower().split(), _END_TOKEN, b""]) for text in texts]
    data = np.frombuffer(b"".join([_END_TOKEN, b" ", *streams]), np.uint8)
    starts = np.flatnonzero(data == _SPACE) + 1
    boundaries = np.lib.stride_tricks.sliding_window_view(data, _BOUNDARY_BYTES)[
        starts[:-1] - _SEAM_CONTEXT
    ]
    arrays = [
        unflatten_bytes(data, starts),
        unflatten_bytes(boundaries.ravel(), _BOUNDARY_BYTES * np.arange(len(starts))),
    ]
    return pa.concat_arrays(arrays).dictionary_encode(), np.array(
        [stream.count(b" ") for stream in streams]
    )


def word_mask(fragments: pa.Array) -> np.ndarray:
    """Return a boolean mask of the word fragments. Only boundary fragments have a space before their last byte."""
    data, offsets = flatten_bytes(fragments)
    return (np.diff(offsets) != _BOUNDARY_BYTES) | (
        data.take(offsets[:-1] + _SEAM_CONTEXT - 1, mode="clip") != _SPACE
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _GOLDEN_RATIO
    return (values ^ (values >> np.uint64(29))) * _GOLDEN_RATIO


def iter_events(fragments: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the fragments' events in chunks, along with each event's fragment index."""
    data, offsets = flatten_bytes(fragments)
    fragment_indices = np.repeat(
        np.arange(len(fragments), dtype=np.int32), np.diff(offsets)
    )
    byte_positions = np.arange(len(data)) - offsets[fragment_indices]
    prefix_sums = np.r_[
        np.uint64(0),
        np.cumsum(
            _mix_hash(_mix_hash((256 * byte_positions + data + 1).view(np.uint64)))
        ),
    ]
    predicted = np.flatnonzero(
        byte_positions
        >= np.where(word_mask(fragments), _SEAM_PREDICTED, _SEAM_CONTEXT)[
            fragment_indices
        ]
    )

    for start in range(0, len(predicted), _BYTES_PER_SLICE):
        indices = predicted[start : start + _BYTES_PER_SLICE]
        prefix_lengths = byte_positions[indices]
        windows = np.zeros(len(indices), np.int64)
        for lag in range(_ORDERS[-1], -1, -1):
            windows = windows << 8 | np.where(
                lag <= prefix_lengths, data.take(indices - lag, mode="clip"), _PADDING
            )
        prefix_hashes = (
            prefix_sums[indices - np.minimum(prefix_lengths, _ORDERS[-1])]
            - prefix_sums[indices - prefix_lengths]
        )
        yield np.array([windows, prefix_hashes.view(np.int64)]), fragment_indices[
            indices
        ]


def last_bytes(windows: np.ndarray, count: int) -> np.ndarray:
    """Return the last `count` bytes of each window."""
    return windows & ((1 << 8 * count) - 1)


def assign_buckets(events: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each event to a hash bucket. Events sharing any context other than the shortest get the same bucket."""
    hashes = _mix_hash(last_bytes(events[0] >> 8, _ORDERS[1]).view(np.uint64))
    return (hashes >> np.uint64(32)).view(np.int64) % num_buckets


def _distinct_columns(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct columns and the inverse indices that map each input column to them."""
    order = np.lexsort(matrix[::-1])
    sorted_matrix = matrix.take(order, axis=1)
    is_new = np.ones(len(order), bool)
    inverse = np.empty_like(order)
    is_new[1:] = (sorted_matrix[:, 1:] != sorted_matrix[:, :-1]).any(axis=0)
    inverse[order] = np.cumsum(is_new) - 1
    return sorted_matrix.compress(is_new, axis=1), inverse


def merge_counts(counted: np.ndarray) -> np.ndarray:
    """Group columns by all rows but the last, and sum the counts in the last row."""
    distinct, inverse = _distinct_columns(counted[:-1])
    return np.vstack([distinct, np.bincount(inverse, counted[-1]).astype(np.int64)])


class ByteCounts:
    """Counts for a single predictor. Each key is a context ID followed by a byte."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self._keys, inverse = np.unique(keys, return_inverse=True)
        self._before = np.r_[0, np.cumsum(np.bincount(inverse, counts))]

    def _below(self, keys: np.ndarray) -> np.ndarray:
        return self._before[np.searchsorted(self._keys, keys)]

    def seen(self, keys: np.ndarray) -> np.ndarray:
        """Return the zero and one counts for each bit of each key's byte. Bytes sharing a prefix are contiguous."""
        keys, inverse = np.unique(keys, return_inverse=True)
        bit_counts = np.empty((len(keys), 8, 2), np.float32)
        low = self._below(keys & -256)
        high = self._below((keys | 255) + 1)
        for bit_index in range(8):
            bit = 128 >> bit_index
            middle = self._below(keys & -bit | bit)
            is_one = (keys & bit) > 0
            bit_counts[:, bit_index, 0], bit_counts[:, bit_index, 1] = (
                middle - low,
                high - middle,
            )
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return bit_counts.take(inverse, axis=0).reshape(-1, 2)


def _rank(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return each value's 1-based position in `sorted_values`, or 0 if it is missing."""
    positions = np.searchsorted(sorted_values, values, "right")
    return (
        positions * (sorted_values[positions - 1] == values)
        if len(sorted_values)
        else positions
    )


class ContextCounts:
    """All predictors' counts for one bucket, built from its `counted` events and the global order-2 counts."""

    def __init__(self, counted: np.ndarray, order2_counts: ByteCounts):
        windows, prefix_hashes, counts = counted
        self._histories = np.unique_counts(windows >> 8).values
        self._earlier = np.unique_counts(prefix_hashes).values
        self._predictors = [
            order2_counts,
            *(
                ByteCounts(keys, counts)
                for keys in self._keys(windows, prefix_hashes)[1:]
            ),
        ]

    def _keys(self, windows: np.ndarray, prefix_hashes: np.ndarray) -> list[np.ndarray]:
        full_context_ids = _rank(windows >> 8, self._histories) * (
            len(self._earlier) + 1
        ) + _rank(prefix_hashes, self._earlier)
        return [
            *(last_bytes(windows, order + 1) for order in _ORDERS),
            full_context_ids << 8 | last_bytes(windows, 1),
        ]

    def seen(self, events: np.ndarray) -> np.ndarray:
        """Return the counts of zeros and ones observed after each context, per predictor and event bit."""
        return np.array(
            [
                counts.seen(keys)
                for counts, keys in zip(
                    self._predictors, self._keys(*events), strict=True
                )
            ]
        )


class BitBatch(NamedTuple):
    """A mini-batch of bits, each with its `event` index, `value`, bit prefix (`known`) and context counts (`seen`)."""

    event: np.ndarray
    in_word: np.ndarray
    value: np.ndarray
    known: np.ndarray
    seen: np.ndarray


def _iter_bit_batches(events: np.ndarray, counts: ContextCounts) -> Iterator[BitBatch]:
    for chunk_start in range(0, events.shape[1], _BYTES_PER_LOOKUP):
        chunk = events[:, chunk_start : chunk_start + _BYTES_PER_LOOKUP]
        bit_counts = counts.seen(chunk)
        for batch_start in range(0, chunk.shape[1], _BYTES_PER_STEP):
            windows = chunk[0, batch_start : batch_start + _BYTES_PER_STEP]
            byte, prev_byte, second_prev_byte = (
                windows >> shift & 255 for shift in (0, 8, 16)
            )
            yield BitBatch(
                np.repeat(chunk_start + batch_start + np.arange(len(windows)), 8),
                np.repeat((prev_byte != _SPACE) & (second_prev_byte != _SPACE), 8),
                _BITS[byte].ravel(),
                _BIT_PREFIXES[byte].ravel(),
                bit_counts[:, 8 * batch_start : 8 * (batch_start + _BYTES_PER_STEP)],
            )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def _evidence_levels(totals: np.ndarray) -> np.ndarray:
    """Compute each count's number of base-4 digits from its float exponent, capped at the highest level."""
    return (((totals.view(np.int32) >> 23) - 125) >> 1).clip(
        0, _NUM_EVIDENCE_LEVELS - 1
    )


class Mixer:
    """Gated logistic mixer with a final calibration stage (the refiner)."""

    def __init__(self):
        self._weights = np.full(
            (NUM_PREDICTORS, _NUM_GATES), 1 / NUM_PREDICTORS, np.float32
        )
        self._squared_slopes = np.full((NUM_PREDICTORS, _NUM_GATES), 1.0)
        self._gate_use = np.zeros(_NUM_GATES)
        self._errors = np.zeros(256 * _NUM_REFINER_BINS)
        self._variances = np.zeros(256 * _NUM_REFINER_BINS)

    def _mix(
        self, batch: BitBatch, *, counted: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-predictor log-odds, gate indices, mixed log-odds and refiner table indices."""
        zeros, ones = np.moveaxis(batch.seen, -1, 0)
        if counted:
            zeros = zeros - (1 - batch.value)
            ones = ones - batch.value
        inputs = np.log((ones + np.float32(0.4)) / (zeros + np.float32(0.4)))
        levels = _evidence_levels(zeros[-2:] + ones[-2:])
        gates = (
            (batch.in_word * _NUM_EVIDENCE_LEVELS + levels[0]) * _NUM_EVIDENCE_LEVELS
            + levels[1]
        ).astype(np.intp)
        logits = (
            (inputs * self._weights.take(gates, axis=1))
            .sum(axis=0)
            .clip(-_LOGIT_LIMIT, _LOGIT_LIMIT)
        )
        bins = np.minimum(
            (logits + _LOGIT_LIMIT).astype(np.intp), _NUM_REFINER_BINS - 1
        )
        return inputs, gates, logits, batch.known * _NUM_REFINER_BINS + bins

    def learn(self, counted: np.ndarray, counts: ContextCounts, *, seed: int) -> None:
        """Run one online training pass over the `counted` events in random order.

        Frequent events are repeated with their weight split across the copies, so each mini-batch is representative.
        """
        repeats = np.ceil(counted[2] / (2 * counted[2].mean())).astype(np.intp)
        order = np.random.default_rng(seed).permutation(
            np.repeat(np.arange(len(repeats)), repeats)
        )
        sample_weights = (counted[2] / repeats)[order]
        for batch in _iter_bit_batches(counted[:2].take(order, axis=1), counts):
            self._learn_step(batch, sample_weights)

    def _learn_step(self, batch: BitBatch, sample_weights: np.ndarray) -> None:
        """Predict a mini-batch of training bits, then update the weights (AdaGrad) and the refiner from the errors.

        Uses leave-one-out counts; otherwise target leakage would make the longest context look perfectly predictive.
        """
        inputs, gates, logits, refiner_indices = self._mix(batch, counted=True)
        weight = sample_weights[batch.event]
        probability = _sigmoid(logits)
        error = weight * (batch.value - probability)
        gradients = np.array(
            [np.bincount(gates, error * row, _NUM_GATES) for row in inputs]
        )
        self._squared_slopes += gradients**2
        self._weights += _LEARNING_RATE * gradients / np.sqrt(self._squared_slopes)
        self._gate_use += np.bincount(gates, weight, _NUM_GATES)
        self._errors += np.bincount(refiner_indices, error, len(self._errors))
        self._variances += np.bincount(
            refiner_indices,
            weight * probability * (1 - probability),
            len(self._variances),
        )

    def experience(self) -> np.ndarray:
        """Return the learned state as a vector that can be summed across mixers trained on different data."""
        return np.r_[
            (self._weights * self._gate_use).ravel(),
            self._gate_use,
            self._errors,
            self._variances,
        ]

    def adopt(self, state: np.ndarray) -> Self:
        """Load a sum of state vectors. Each gate's weights are averaged across mixers, weighted by gate usage."""
        offsets = np.cumsum([self._weights.size, _NUM_GATES, len(self._errors)])
        weighted_sums, self._gate_use, self._errors, self._variances = np.split(
            state.astype(float), offsets
        )
        used = self._gate_use > 0
        self._weights[:, used] = (
            weighted_sums.reshape(NUM_PREDICTORS, _NUM_GATES)[:, used]
            / self._gate_use[used]
        )
        return self

    def costs(self, events: np.ndarray, counts: ContextCounts) -> np.ndarray:
        """Return the code length of each event, in bits."""
        distinct, inverse = _distinct_columns(events)
        bits = np.zeros(distinct.shape[1])
        corrections = (
            (self._errors / (self._variances + 20)).clip(-1, 1).astype(np.float32)
        )
        for batch in _iter_bit_batches(distinct, counts):
            _inputs, _gates, logits, refiner_indices = self._mix(batch, counted=False)
            log_loss = np.log2(
                1
                + np.exp(
                    (logits + corrections.take(refiner_indices)) * (1 - 2 * batch.value)
                )
            )
            bits[batch.event[::8]] = np.einsum("ij->i", log_loss.reshape(-1, 8))
        return bits[inverse]
