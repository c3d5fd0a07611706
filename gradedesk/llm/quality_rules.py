"""Learn quality rules as a decision list, using sequential covering with reduced-error pruning (Cohen, 1995).

Rules are learned one at a time. Each is grown condition by condition on two thirds of the examples, then pruned
to the prefix that performs best on the remaining third. The examples it covers are removed before the next rule
is learned. All counting runs in Spark, and the final list compiles to a single CASE expression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import and_, itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    when,
)

from gradedesk.llm.sampling import sample_ids, with_texts
from gradedesk.llm.text_statistics import FEATURES, get_required_counts, text_counts
from gradedesk.operators.columns import let, select_no_pushdown
from gradedesk.sources.files import rebalance_for_write
from gradedesk.workspace import materialize_parquet

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_MIN_WORDS = 10
_MAX_REPEAT_PERCENT = 20
# Thresholds are multiples of 1/100 up to 4, which bounds the histogram size.
_BINS_PER_UNIT = 100
_MAX_BIN = 400
# Smooth precision with this many pseudo-examples at the base rate, so low-support conditions can't win by chance.
_PRIOR_EXAMPLES = 20


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on a feature: `>=` if `at_least` is true, otherwise `<`."""

    feature: str
    at_least: bool
    threshold: float

    def holds(self, counts: Column) -> Column:
        """Evaluate the condition on a struct from `text_counts`."""
        value = FEATURES[self.feature].of(counts)
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, counts: Column) -> Column:
    return reduce(and_, (condition.holds(counts) for condition in rule), lit(True))


def _first_matching_rule(rules: Sequence[Rule], counts: Column) -> Column:
    """Return the first matching rejection rule as a string, or null if none matches."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(_covers(rule, counts), " AND ".join(map(str, rule)))
    return case_expr


def _fails_base_check(counts: Column) -> Column:
    num_words = counts["n_words"]
    return (num_words < _MIN_WORDS) | (
        100 * counts["n_repeat_words"] > _MAX_REPEAT_PERCENT * num_words
    )


def _iter_candidate_splits(
    examples: DataFrame, min_support: int
) -> Iterator[tuple[tuple[float, int], bool, Condition]]:
    """Yield each candidate's score (m-estimate, then margin), whether it covers only bad examples, and its condition."""
    bin_exprs = (
        floor(ratio.of(col("counts")) * _BINS_PER_UNIT) for ratio in FEATURES.values()
    )
    binned = examples.select(
        "bad", posexplode(array(*bin_exprs)).alias("feature", "step")
    )
    histograms = binned.groupBy("feature", least("step", lit(_MAX_BIN))).agg(
        count_if("bad"), count("*")
    )
    for name, (_index, group) in zip(
        FEATURES, groupby(sorted(histograms.collect()), itemgetter(0)), strict=False
    ):
        bins = [row[1:] for row in group]
        total_bad = sum(map(itemgetter(1), bins))
        total_rows = sum(map(itemgetter(2), bins))
        bad_below = rows_below = 0
        for (bin_index, num_bad, num_rows), (next_bin, *_counts) in pairwise(bins):
            bad_below = bad_below + num_bad
            rows_below = rows_below + num_rows
            threshold = (bin_index + 1 + next_bin) // 2 / _BINS_PER_UNIT
            split_counts = {
                False: (bad_below, rows_below),
                True: (total_bad - bad_below, total_rows - rows_below),
            }
            for at_least, (support, coverage) in split_counts.items():
                if (
                    support >= min_support
                    and support * total_rows > coverage * total_bad
                ):
                    precision = (support + _PRIOR_EXAMPLES * total_bad / total_rows) / (
                        coverage + _PRIOR_EXAMPLES
                    )
                    yield (
                        precision,
                        next_bin - bin_index,
                    ), support == coverage, Condition(name, at_least, threshold)


def _grow_rule(examples: DataFrame, min_support: int, max_conditions: int) -> Rule:
    rule, is_pure = (), False
    while not is_pure and len(rule) < max_conditions:
        splits = _iter_candidate_splits(
            examples.filter(_covers(rule, col("counts"))), min_support
        )
        if not (best_split := max(splits, key=itemgetter(0), default=None)):
            break
        _score, is_pure, condition = best_split
        rule += (condition,)
    return rule


def _prune_rule(rule: Rule, examples: DataFrame) -> tuple[Rule, float]:
    """Return the shortest prefix with the best smoothed precision on the pruning set, and its overall precision."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    is_bad = col("bad")
    in_pruning_set = col("pruning")

    def build_metrics(covered: Column) -> Column:
        pruning_score = (count_if(covered & in_pruning_set & is_bad) + 1) / (
            count_if(covered & in_pruning_set) + 2
        )
        precision = count_if(covered & is_bad) / greatest(count_if(covered), lit(1))
        return struct(pruning_score.alias("worth"), precision.alias("precision"))

    metrics = examples.select(
        *(build_metrics(_covers(prefix, col("counts"))) for prefix in prefixes)
    ).first()
    prefix, best_metrics = max(
        zip(prefixes, metrics, strict=True), key=lambda pair: pair[1].worth
    )
    return prefix, best_metrics.precision


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    min_support: int = 3,
    min_precision: float = 0.9,
    max_conditions: int = 4,
    seed: int = 0,
) -> list[Rule]:
    """Learn ordered rules that reject documents whose `labels.quality` is 0, from at most `max_examples` labels.

    Learning stops at the first rule that covers fewer than `min_support` bad examples or has precision below
    `min_precision`. Null labels and ids are ignored, and an id with conflicting labels counts as good. The list
    is empty if either class has no examples.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.max("quality") == 0).alias("bad"))
    )
    examples = with_texts(sample_ids(doc_labels, max_examples, seed=seed), docs).select(
        "bad",
        (pmod(F.hash("doc_id", lit(seed)), lit(3)) == 0).alias("pruning"),
        text_counts(col("text"), get_required_counts(FEATURES)).alias("counts"),
    )
    uncovered = materialize_parquet(rebalance_for_write(examples))
    rules = []
    while unpruned_rule := _grow_rule(
        uncovered.filter(~col("pruning")), min_support, max_conditions
    ):
        rule, precision = _prune_rule(unpruned_rule, uncovered)
        if precision < min_precision or not precision:
            break
        rules.append(rule)
        uncovered = uncovered.filter(~_covers(rule, col("counts")))
    return rules


def _counts_for_rules(rules: Sequence[Rule], base_counts: Sequence[str]) -> Column:
    features = (condition.feature for rule in rules for condition in rule)
    return text_counts(col("text"), [*base_counts, *get_required_counts(features)])


def evaluate_documents(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row's `doc_id`, `BASE_COUNTS`, `base_failed`, `kept` and the first `rule` that rejects it.

    A text fails the base check if it has fewer than 10 words (including null and empty text), or if more than 20% of
    its words are in repeated 5-grams. It is kept if it passes the check and no rule rejects it. Duplicate rows and
    null ids are evaluated normally; other columns are ignored. No shuffle is required.
    """
    counts = col("counts")
    base_failed = _fails_base_check(counts)
    rule = _first_matching_rule(rules, counts)
    return select_no_pushdown(
        docs, "doc_id", _counts_for_rules(rules, BASE_COUNTS).alias("counts")
    ).select(
        "doc_id",
        *(counts[name].alias(name) for name in BASE_COUNTS),
        base_failed.alias("base_failed"),
        (~base_failed & rule.isNull()).alias("kept"),
        rule.alias("rule"),
    )


def filter_passing_documents(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows of `docs` that `evaluate_documents` marks as `kept`, preserving all columns."""
    required_counts = _counts_for_rules(rules, ["n_words", "n_repeat_words"])
    return docs.filter(
        let(
            required_counts,
            lambda counts: ~_fails_base_check(counts)
            & _first_matching_rule(rules, counts).isNull(),
        )
    )
