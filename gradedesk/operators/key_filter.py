"""Semi and anti joins between a large table and a key set that is too large to broadcast.

Sufficiently dense integer keys are broadcast as an exact bitmap, which avoids shuffling the table. All other keys use
a broadcast Bloom filter as a pre-filter, so only the rows that pass it are shuffled and joined with the actual keys.
The filter's type and size affect the shuffle volume, never the result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from gradedesk.operators.columns import let
from gradedesk.workspace import materialize_checkpoint

_BLOCK = "_filter_block"
_WORDS = "_filter_words"
_WORD_BYTES = 8
_WORDS_PER_BLOCK = 64
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
# Lower than the per-key memory cost of a broadcast join's hash table.
_MAX_BITMAP_BYTES_PER_KEY = 32


def _pack_blocks(masks: DataFrame) -> DataFrame:
    """Pack masks into one array of words per block. One row per word would make the broadcast several times larger."""

    def to_dense_array(word_map: Column) -> Column:
        slots = sequence(lit(0), lit(_WORDS_PER_BLOCK - 1))
        return transform(
            slots, lambda slot: coalesce(try_element_at(word_map, slot), lit(0))
        )

    words = (
        masks.repartition(_BLOCK)
        .groupBy(_BLOCK, "slot")
        .agg(bit_or("mask").alias("word"))
    )
    words_by_slot = map_from_entries(collect_list(struct("slot", "word")))
    return words.groupBy(_BLOCK).agg(let(words_by_slot, to_dense_array).alias(_WORDS))


def _cast_key_columns(keys: DataFrame) -> list[Column]:
    """Cast the key columns to their types in `keys`, because equal numbers of different types hash differently."""
    return [col(field.name).try_cast(field.dataType) for field in keys.schema]


def _bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with one bit set, at the position given by the lowest six bits of `value`."""
    return call_function(
        "shiftleft", lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )


def _block_index(word_index: Column) -> Column:
    return call_function("div", word_index, lit(_WORDS_PER_BLOCK))


def _bitmap_word_and_mask(keys: DataFrame) -> tuple[Column, Column]:
    """Return the bitmap word index and bit mask for an integer key. The pair is unique to that key."""
    key_value = _cast_key_columns(keys)[0].cast("long")
    return shiftrightunsigned(key_value, 6), _bit_mask(key_value)


def _bloom_word_and_mask(keys: DataFrame, word_count: int) -> tuple[Column, Column]:
    """Return the word index and bit mask for a key in a Bloom filter of `word_count` words."""
    key_hash = xxhash64(*_cast_key_columns(keys))
    bit_masks = (_bit_mask(shiftright(key_hash, 6 * i)) for i in range(_BITS_PER_KEY))
    word_index = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % word_count
    return word_index, reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)


def _bitmap_fits(keys: DataFrame, max_bytes: int) -> bool:
    """Check that `keys` is one integer column whose bitmap fits in `max_bytes` (estimated to within a few percent)."""
    if len(keys.columns) > 1 or not isinstance(keys.schema[0].dataType, IntegralType):
        return False
    word_index, _ = _bitmap_word_and_mask(keys)
    block_count = keys.agg(approx_count_distinct(_block_index(word_index))).first()[0]
    return block_count * _WORDS_PER_BLOCK * _WORD_BYTES <= max_bytes


class KeyFilter:
    """Membership filter for the `key_count` rows of `keys`, stored as a table of blocks of 64-bit words.

    Each key sets bits in only one word, so a single broadcast join tests membership. A bitmap stores only non-empty
    blocks and is used if they fit in `max_bytes`. A Bloom filter takes two bytes per key and has a false positive
    rate below 1%. The rate rises only when the filter size is capped by `max_bytes`.
    """

    def __init__(self, keys: DataFrame, key_count: int, max_bytes: int):
        self._is_exact = _bitmap_fits(
            keys, min(key_count * _MAX_BITMAP_BYTES_PER_KEY, max_bytes)
        )
        word_count = max(1, min(key_count // _KEYS_PER_WORD, max_bytes // _WORD_BYTES))
        word_index, self._mask = (
            _bitmap_word_and_mask(keys)
            if self._is_exact
            else _bloom_word_and_mask(keys, word_count)
        )
        self._block = _block_index(word_index)
        self._slot = (word_index % _WORDS_PER_BLOCK).cast("int")
        self._keys = keys.withColumn(_BLOCK, self._block)
        masks = self._keys.select(
            _BLOCK, self._slot.alias("slot"), self._mask.alias("mask")
        )
        self._blocks = materialize_checkpoint(
            _pack_blocks(masks.filter(col(_BLOCK).isNotNull()))
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` that match a key (left semi join)."""
        return (
            self._looked_up(df, present=True)
            if self._is_exact
            else self._compared(df, "left_semi")
        )

    def not_matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` that match no key (left anti join). With a Bloom filter, `df` is scanned twice."""
        if self._is_exact:
            return self._looked_up(df, present=False)
        definite_misses = (
            self._with_words(df).filter(~self._may_match()).drop(_BLOCK, _WORDS)
        )
        return self._compared(df, "left_anti").unionByName(definite_misses)

    def _with_words(self, df: DataFrame) -> DataFrame:
        return df.join(broadcast(self._blocks), self._block == col(_BLOCK), "left")

    def _may_match(self) -> Column:
        return get(_WORDS, self._slot).bitwiseAND(self._mask).eqNullSafe(self._mask)

    def _looked_up(self, df: DataFrame, *, present: bool) -> DataFrame:
        key_col = self._keys.columns[0]
        # Follow join semantics: neither null nor 3.5 matches 3, and the join key becomes the first column.
        is_match = (
            self._may_match() & (col(key_col) == _cast_key_columns(self._keys)[0])
        ).eqNullSafe(True)
        filtered = self._with_words(df).filter(is_match if present else ~is_match)
        return filtered.select(
            key_col, *(name for name in df.columns if name != key_col)
        )

    def _compared(self, df: DataFrame, how: str) -> DataFrame:
        candidates = self._with_words(df).filter(self._may_match()).drop(_WORDS)
        # Including the block column in the join keys stops Catalyst from pushing this join below the filter.
        join_keys = self._keys.columns
        return candidates.join(self._keys.repartition(*join_keys), join_keys, how).drop(
            _BLOCK
        )
