"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, 1985).

A chunk longer than 1/(k+1) and at most 1/k of the capacity belongs to size class k, and a sequence of that class
holds exactly k chunks. A chunk's position therefore follows from its index within its class, so packing needs
no search for free space and no coordination between workers.
"""

import codecs
import json
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    floor,
    least,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from gradedesk.llm.batches import Batches, unflatten_bytes, id_and_bytes, map_batches
from gradedesk.llm.segments import SegmentCache

NUM_SIZE_CLASSES = 12
_DOCUMENTS_PER_PACKER = 2000
# Byte-level vocabularies map each byte to its Latin-1 character, and space and non-printable bytes to U+0100 onwards.
_INVISIBLE_BYTES = [
    value for value in range(256) if value == 0x20 or not chr(value).isprintable()
]
_BYTE_SYMBOLS = "".join(
    chr(256 + _INVISIBLE_BYTES.index(n) if n in _INVISIBLE_BYTES else n)
    for n in range(256)
)


def piece_lengths(num_tokens: int, capacity: int, slack: int) -> list[int]:
    """Return a document's chunk lengths: full sequences followed by the remainder.

    If the remainder would leave more than `slack` tokens of its slot in a sequence unused, a chunk that exactly
    fills a slot of the next size class is split off. Setting `slack` to `capacity` never splits the remainder.
    """
    num_full, remainder = divmod(num_tokens, capacity)
    lengths = [capacity] * num_full
    while remainder:
        size_class = capacity // remainder
        fits = (
            size_class >= NUM_SIZE_CLASSES
            or capacity // size_class - remainder <= slack
        )
        lengths.append(remainder if fits else capacity // (size_class + 1))
        remainder -= lengths[-1]
    return lengths


def _read_tokenizer(path: str) -> str:
    """Return the JSON of a `tokenizers` file, validating that it splits text the way `SegmentCache` assumes."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        not is_supported
        or config["normalizer"]
        or not all(token["special"] for token in config["added_tokens"])
    ):
        raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")
    return tokenizer_json


def _segment_encoder(tokenizer_json: str) -> Callable[[bytes], list[int]]:
    """Build a function that encodes a segment as token ids.

    Letters with an optional leading space are one match of the split pattern, so they skip the costly pre-tokenizer.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    apply_bpe = tokenizer.model.tokenize

    def encode(segment: bytes) -> list[int]:
        text = segment.decode(errors="replace")
        if text.removeprefix(" ").isalpha():
            return [
                token.id
                for token in apply_bpe(
                    codecs.charmap_decode(segment, "strict", _BYTE_SYMBOLS)[0]
                )
            ]
        return tokenizer.encode(text, add_special_tokens=False).ids

    return encode


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, *, end_id: int, slack: int = 32
) -> DataFrame:
    """Tokenize each `text` without truncation, append `end_id`, and split the ids into chunks using `piece_lengths`.

    Each chunk has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens` and `ids`, encoded
    as little-endian uint32. Null or empty text yields only the end id. Special token strings are treated as
    ordinary text. Duplicate rows and null document ids are chunked normally; other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        _read_tokenizer(tokenizer_path)
    )

    def chunk_partition(batches: Batches) -> Batches:
        cache = SegmentCache(_segment_encoder(tokenizer_json.value))
        for batch in batches:
            ids, doc_offsets = cache.encode(batch["text"])
            ids = np.insert(ids, doc_offsets[1:], end_id).astype("<u4")
            doc_tokens = np.diff(doc_offsets) + 1
            chunk_lengths = [
                piece_lengths(num_tokens, capacity, slack)
                for num_tokens in doc_tokens.tolist()
            ]
            doc_indices = np.repeat(
                np.arange(len(chunk_lengths)), list(map(len, chunk_lengths))
            )
            chunk_offsets = np.cumsum(
                [0, *(length for lengths in chunk_lengths for length in lengths)]
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": chunk_offsets[:-1] - (doc_offsets[doc_indices] + doc_indices),
                "length": np.diff(chunk_offsets),
                "doc_tokens": doc_tokens[doc_indices],
                "ids": unflatten_bytes(ids.view(np.uint8), 4 * chunk_offsets),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(docs.select(id_and_bytes()), chunk_partition, schema)


def estimate_num_packers(docs: DataFrame) -> int:
    """Return the number of independent packers, scaled with the corpus to keep each packer's workload small."""
    return max(1, docs.count() // _DOCUMENTS_PER_PACKER)


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int, num_packers: int
) -> DataFrame:
    """Add each chunk's `sequence_id` and `offset` in one shuffle. Chunks are contiguous within a sequence.

    Chunks are hash-partitioned across `num_packers` packers. Each fills its own sequences and leaves at most one
    incomplete per size class. The last class holds all small chunks, as many per sequence as are guaranteed to fit.
    Sequence ids are unique but not consecutive. Existing `sequence_id` and `offset` columns are replaced, and all
    other columns are preserved.
    """
    length = col("piece.length")
    classified = chunks.drop("sequence_id", "offset").select(
        struct("*").alias("piece"),
        least(floor(capacity / col("length")), lit(NUM_SIZE_CLASSES)).alias(
            "size_class"
        ),
        pmod(xxhash64("doc_id", "start"), lit(num_packers)).alias("lane"),
    )
    window = Window.partitionBy("lane", "size_class").orderBy(
        "piece.doc_id", "piece.start", "piece.length"
    )
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = classified.repartition("lane").withColumns(
        {
            "pieces_before": count("*").over(window) - 1,
            "tokens_before": F.sum(length).over(window) - length,
        }
    )
    bin_by_count = floor(col("pieces_before") / col("size_class"))
    bin_by_size = floor(
        col("tokens_before")
        / min(capacity, capacity - capacity // NUM_SIZE_CLASSES + 1)
    )
    binned = ranked.withColumn(
        "bin",
        when(col("size_class") < NUM_SIZE_CLASSES, bin_by_count).otherwise(bin_by_size),
    )
    sequence_start = F.min("tokens_before").over(
        Window.partitionBy("lane", "size_class", "bin")
    )
    return binned.select(
        "piece.*",
        (
            (col("bin") * num_packers + col("lane")) * NUM_SIZE_CLASSES
            + col("size_class")
            - 1
        ).alias("sequence_id"),
        (col("tokens_before") - sequence_start).alias("offset"),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    *,
    end_id: int,
    pad_id: int = 0,
    slack: int = 32,
) -> DataFrame:
    """Return packed sequences with `sequence_id`, `ids` padded to `capacity`, `n_tokens` and their chunks' `spans`."""
    chunks = tokenize_and_chunk(
        docs, tokenizer_path, capacity, end_id=end_id, slack=slack
    )
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = assign_chunks_to_sequences(
        chunks, capacity, estimate_num_packers(docs)
    ).groupBy("sequence_id")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    ).select(
        "sequence_id",
        rpad(concatenated_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
        "n_tokens",
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("spans"),
    )
