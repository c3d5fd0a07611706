"""Document-level text statistics as built-in Spark expressions. Null text is treated as empty."""

from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from gradedesk.operators.columns import let

_WORD = r"[^\x20\x09-\x0D]+"
_WINDOW_WORDS = 5


def _count_duplicates(items: Column) -> Column:
    """Count the items that duplicate an earlier item."""
    return size(items) - size(array_distinct(items))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries with a non-unique key. Entries must sort by key first, so that duplicates are adjacent."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (key(entry) == key(get(sorted_entries, i - 1))) | (
                key(entry) == key(get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(sort_array(entries), filter_duplicates)


def _candidate_repeat_starts(word_hashes: Column) -> Column:
    """Return the start positions of windows with a repeated 32-bit hash, packing hash and position in one long to sort."""

    def pack_entry(first_hash: Column, i: Column) -> Column:
        shifted = (
            shiftleft(word_hashes[i + offset], 5 * offset)
            for offset in range(1, _WINDOW_WORDS)
        )
        return (
            reduce(lambda acc, x: acc.bitwiseXOR(x), shifted, first_hash)
            .bitwiseAND(-(2**32))
            .bitwiseOR(i)
        )

    first_hashes = F.slice(
        word_hashes, 1, greatest(size(word_hashes) - (_WINDOW_WORDS - 1), lit(0))
    )
    candidates = _entries_with_duplicate_keys(
        transform(first_hashes, pack_entry), lambda packed: shiftright(packed, 32)
    )
    return transform(
        candidates, lambda packed: packed.bitwiseAND(2**32 - 1).cast("int")
    )


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts, lambda start, i: least(lit(_WINDOW_WORDS), start - get(starts, i - 1))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated 5-gram. Hashes only select candidates for the exact comparison."""

    def build_entry(start: Column) -> Column:
        ngram = concat_ws(
            " ", *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )
        return struct(ngram.alias("window"), start.alias("start"))

    candidates = let(
        transform(words, lambda word: xxhash64(word)), _candidate_repeat_starts
    )
    repeated = _entries_with_duplicate_keys(
        transform(candidates, build_entry), lambda entry: entry["window"]
    )
    return let(sort_array(repeated["start"]), _count_covered_words)


def _make_pattern_counter(pattern: str) -> Callable[[Column, Column], Column]:
    return lambda text, words: regexp_count(text, lit(pattern))


_COUNTS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(concat_ws("", words)),
    "n_symbols": _make_pattern_counter(r"[#*$%&|<>]"),
    "n_capitals": _make_pattern_counter(r"\p{Lu}"),
    "n_digits": _make_pattern_counter(r"[0-9]"),
    "n_exclamations": _make_pattern_counter(r"[!?]"),
    "n_lines": lambda text, words: size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: let(_non_blank_lines(text), _count_duplicates),
    "n_repeat_words": lambda text, words: _count_repeated_words(words),
    "n_echoes": lambda text, words: size(
        F.filter(words, lambda word, i: word == get(words, i - 1))
    ),
}


def text_counts(text: Column, names: Iterable[str]) -> Column:
    """Return a struct of the requested counts, as longs. The text is tokenized only once.

    Words are separated by ASCII whitespace, and blank lines are ignored. `n_dup_lines` counts lines
    that duplicate an earlier line; `n_echoes` counts words that repeat the preceding word.
    """

    def build_counts(full_text: Column, words: Column) -> Column:
        return struct(
            *(
                _COUNTS[name](full_text, words).cast("long").alias(name)
                for name in dict.fromkeys(names)
            )
        )

    full_text = coalesce(text.cast("string"), lit(""))
    return let(
        regexp_extract_all(full_text, lit(_WORD), 0),
        lambda words: build_counts(full_text, words),
    )


class Ratio(NamedTuple):
    """A smoothed ratio of two counts. `padding` is added to the denominator to avoid extreme values for short texts."""

    part: str
    whole: str
    padding: int

    def of(self, counts: Column) -> Column:
        """Compute the ratio from a struct returned by `text_counts`."""
        return counts[self.part] / (counts[self.whole] + self.padding)


# Word and line lengths are deliberately excluded: they reflect language and genre rather than text quality.
FEATURES = {
    "symbols_per_word": Ratio("n_symbols", "n_words", 5),
    "exclamations_per_word": Ratio("n_exclamations", "n_words", 5),
    "echo_share": Ratio("n_echoes", "n_words", 5),
    "repeat_share": Ratio("n_repeat_words", "n_words", 5),
    "capital_share": Ratio("n_capitals", "word_chars", 25),
    "digit_share": Ratio("n_digits", "word_chars", 25),
    "duplicate_line_share": Ratio("n_dup_lines", "n_lines", 2),
}


def get_required_counts(features: Iterable[str]) -> list[str]:
    """Return the names of the counts required by the given `FEATURES`."""
    return [
        name
        for feature in features
        for name in (FEATURES[feature].part, FEATURES[feature].whole)
    ]


def feature_vector(text: Column) -> Column:
    """Return all `FEATURES` of a text as an array, in declaration order."""
    counts = text_counts(text, get_required_counts(FEATURES))
    return let(
        counts,
        lambda bound_counts: array(
            *(ratio.of(bound_counts) for ratio in FEATURES.values())
        ),
    )
