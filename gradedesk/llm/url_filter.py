"""URL filtering by explicit site rules, falling back to association rules mined from labelled URLs."""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    isnull,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from gradedesk.functions.appeal_rules import ascii_lower
from gradedesk.operators.columns import select_no_pushdown
from gradedesk.operators.joins import MaterializedAggregate
from gradedesk.session import tasks_for
from gradedesk.workspace import materialize_parquet

_HOST_PATH_QUERY = r"://([^/?#]*+)([^?#]*+)([^#]*+)"


class SiteRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, applied to paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the host (first `://` up to `/`, `?` or `#`), lowercasing A-Z. Empty if the URL is null or has no `://`."""
    return ascii_lower(_url_component(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path (end of the host up to `?` or `#`). Empty if the URL is null or has no `://`."""
    return _url_component(url, 2)


def _url_component(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_PATH_QUERY, group)


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct alphabetic tokens, sorted and prefixed with their component, as in `host:casino`."""

    def tokenize(component: str, group: int) -> Column:
        tokens = regexp_extract_all(
            ascii_lower(_url_component(url, group)), lit(r"\p{L}+"), 0
        )
        return transform(tokens, lambda token: concat(lit(f"{component}:"), token))

    return sort_array(
        array_distinct(
            concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
        )
    )


def _match_itemsets(df: DataFrame, itemsets_df: DataFrame) -> DataFrame:
    """Join each row to the itemsets whose `items` are a subset of its `tokens`.

    Uses an inverted index that lists each itemset only under its `anchor`, its least frequent item.
    """
    postings_df = df.withColumn("anchor", explode("tokens"))
    candidates_df = MaterializedAggregate(itemsets_df, ["anchor"]).attach_to(
        postings_df, spread_by=df.columns
    )
    return candidates_df.filter(size(array_except("items", "tokens")) == 0)


def _count_itemset_support(baskets_df: DataFrame, itemsets_df: DataFrame) -> DataFrame:
    """Count the matching URLs (`seen`) and matching blocked URLs (`hits`) for each itemset."""
    by_itemset = _match_itemsets(baskets_df, itemsets_df).groupBy(*itemsets_df.columns)
    return by_itemset.agg(F.sum("urls").alias("seen"), F.sum("blocked").alias("hits"))


def _find_frequent_items(baskets_df: DataFrame, min_hits: int) -> DataFrame:
    """Return the frequent tokens with `seen` and `hits`, one representative `token` per set of equivalents (`twins`).

    Tokens are equivalent if they occur in the same URLs, detected by comparing two sums of 64-bit basket hashes.
    """
    checksums = {
        name: xxhash64(lit(name), "tokens", "batch").cast("decimal(20, 0)")
        for name in ("mark", "check")
    }
    by_token = (
        baskets_df.withColumns(checksums)
        .withColumn("token", explode("tokens"))
        .groupBy("token")
    )
    totals_df = by_token.agg(
        F.sum("urls").alias("seen"),
        F.sum("blocked").alias("hits"),
        *(F.sum(name).alias(name) for name in checksums),
    )
    by_signature = totals_df.filter(col("hits") >= min_hits).groupBy(
        "seen", "hits", *checksums
    )
    return by_signature.agg(
        F.min("token").alias("token"), collect_list("token").alias("twins")
    ).drop(*checksums)


def _items_and_anchor(entries: Column) -> list[Column]:
    return [
        sort_array(entries["token"]).alias("items"),
        array_min(entries)["token"].alias("anchor"),
    ]


def _mine_with_fp_growth(
    baskets_df: DataFrame, blocked_df: DataFrame, min_hits: int
) -> Iterator[DataFrame]:
    """Yield the itemsets of `entries` that are frequent within `blocked_df` alone, with counts over all baskets."""
    repeated_entries = array_repeat("entries", col("blocked").cast("int"))
    transactions_df = blocked_df.select(explode(repeated_entries).alias("items"))
    if (num_transactions := transactions_df.count()) >= min_hits:
        fp_growth = FPGrowth(
            minSupport=(min_hits - 0.5) / num_transactions,
            numPartitions=tasks_for(transactions_df, num_transactions),
        )
        yield _count_itemset_support(
            baskets_df,
            fp_growth.fit(transactions_df).freqItemsets.select(
                *_items_and_anchor(col("items"))
            ),
        )


def _mine_levelwise(
    baskets_df: DataFrame,
    blocked_df: DataFrame,
    frequent_items_df: DataFrame,
    min_hits: int,
    is_confident: Column,
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets that occur in `blocked_df` and may be minimal rules, with counts over all baskets.

    An itemset is extended only while it is below the confidence threshold and each of its tokens excludes an allowed
    URL. A token that excludes none could also be dropped from every superset without reducing confidence.
    """
    allowed_count = col("seen") - col("hits")
    items = col("items")
    transactions_df = blocked_df.select(
        "entries", col("entries.token").alias("tokens")
    ).distinct()
    frontier_df = frequent_items_df.select(
        array("token").alias("items"), col("token").alias("anchor"), "seen", "hits"
    )
    if blocked_df.isEmpty():
        return
    while not frontier_df.isEmpty():
        # Entries are sorted by ascending frequency. Adding only those before the anchor generates each itemset once.
        rarer_tokens = F.slice(
            "tokens", 1, (array_position("tokens", col("anchor")) - 1).cast("int")
        )
        extensions_df = (
            _match_itemsets(transactions_df, frontier_df)
            .select("items", explode(rarer_tokens).alias("anchor"))
            .distinct()
        )
        supersets_df = extensions_df.withColumn(
            "items", sort_array(array_append(items, col("anchor")))
        )
        subsets_df = supersets_df.withColumn(
            "part", explode(transform(items, lambda item: array_remove(items, item)))
        )
        candidates_df = (
            subsets_df.join(
                frontier_df.select(items.alias("part"), allowed_count.alias("allowed")),
                "part",
            )
            .groupBy("items", "anchor")
            .agg(count("*").alias("parts"), F.min("allowed").alias("allowed_before"))
            .filter(col("parts") == size(items))
        )
        is_viable = (col("hits") >= min_hits) & (allowed_count < col("allowed_before"))
        level_df = materialize_parquet(
            _count_itemset_support(baskets_df, candidates_df)
            .filter(is_viable)
            .select(frontier_df.columns)
        )
        yield level_df
        frontier_df = level_df.filter(~is_confident)


def _filter_minimal_rules(rules_df: DataFrame) -> DataFrame:
    """Drop rules that are supersets of another rule. An equi-join on subsets one token shorter removes most of them."""
    subsets_df = rules_df.select("items", explode("items").alias("item"))
    subsets_df = subsets_df.select(
        "items", array_except("items", array("item")).alias("shorter")
    )
    redundant_df = subsets_df.join(
        rules_df.select(col("items").alias("shorter")), "shorter", "left_semi"
    )
    remaining_df = rules_df.join(redundant_df, "items", "left_anti")
    supersets_df = _match_itemsets(
        remaining_df.select(col("items").alias("tokens")), remaining_df
    ).filter(size("items") < size("tokens"))
    return remaining_df.join(
        supersets_df.select(col("tokens").alias("items")), "items", "left_anti"
    )


def _expand_equivalent_tokens(
    rules_df: DataFrame, frequent_items_df: DataFrame
) -> DataFrame:
    """Expand each rule into the Cartesian product of its tokens' equivalents (`twins`)."""

    def extend_itemsets(acc: Column, entry: Column) -> Column:
        def append_each_equivalent(itemset: Column) -> Column:
            return transform(entry["twins"], lambda token: array_append(itemset, token))

        return flatten(transform(acc, append_each_equivalent))

    equivalents_df = frequent_items_df.select(
        "token", struct("seen", "token", "twins").alias("entry")
    )
    by_rule = (
        rules_df.withColumn("token", explode("items"))
        .join(equivalents_df, "token")
        .groupBy("items", "seen", "hits")
    )
    entries_df = by_rule.agg(sort_array(collect_list("entry")).alias("entries"))
    itemsets = aggregate(
        "entries", array(array()).cast("array<array<string>>"), extend_itemsets
    )
    expanded_df = entries_df.select(explode(itemsets).alias("chosen"), "seen", "hits")
    return expanded_df.select(
        sort_array("chosen").alias("items"),
        col("chosen")[0].alias("anchor"),
        "seen",
        "hits",
    )


def _mine_multi_token_rules(
    baskets_df: DataFrame,
    frequent_items_df: DataFrame,
    min_hits: int,
    is_confident: Column,
    max_tokens: int,
) -> Iterator[DataFrame]:
    """Yield the minimal itemsets that meet the confidence threshold, built from items that don't meet it alone."""
    exploded_df = baskets_df.filter("blocked > 0").withColumn(
        "token", explode("tokens")
    )
    blocked_df = materialize_parquet(
        MaterializedAggregate(frequent_items_df.select("token", "seen"), ["token"])
        .attach_to(exploded_df, spread_by=["tokens", "batch"])
        .groupBy("tokens", "batch", "blocked")
        .agg(sort_array(collect_list(struct("seen", "token"))).alias("entries"))
    )
    # A frequent itemset either occurs in a long basket, or is frequent among the short baskets alone.
    is_long = size("entries") > max_tokens
    itemset_dfs = [
        *_mine_with_fp_growth(baskets_df, blocked_df.filter(~is_long), min_hits),
        *_mine_levelwise(
            baskets_df,
            blocked_df.filter(is_long),
            frequent_items_df,
            min_hits,
            is_confident,
        ),
    ]
    if (
        itemset_dfs
        and not (
            rules_df := materialize_parquet(
                reduce(DataFrame.unionByName, itemset_dfs)
                .filter(is_confident)
                .distinct()
            )
        ).isEmpty()
    ):
        yield _expand_equivalent_tokens(
            _filter_minimal_rules(rules_df), frequent_items_df
        )


def mine_block_rules(
    labelled_df: DataFrame,
    *,
    min_support: float = 0.002,
    min_count: int = 4,
    min_confidence: float = 0.9,
    max_tokens: int = 10,
) -> DataFrame:
    """Mine association rules "a URL with all these tokens is blocked" from rows of `url` and a boolean `blocked`.

    A rule must hold for at least `min_count` blocked URLs and `min_support` of all labelled URLs, at least
    `min_confidence` of the URLs it matches must be blocked, and it must not be a superset of another rule.
    All such rules are returned, as `items`, `anchor`, `support` and `confidence`.

    Single-token rules are extracted first, and tokens that always co-occur are collapsed into one. FP-growth then
    mines the blocked URLs with up to `max_tokens` frequent tokens left. Since n tokens yield 2**n itemsets, longer
    URLs use a level-wise search, which can stop early. `max_tokens` therefore affects the cost but not the result.

    Rows with a null `url` or `blocked` are ignored. URLs are deduplicated, and count as blocked if any of their rows is.
    """
    urls_df = (
        labelled_df.dropna(subset=["url", "blocked"])
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
    )
    # Aggregate URLs with identical tokens, salted into batches small enough to explode back into one row per URL.
    salt = pmod(xxhash64("url"), lit(labelled_df.count() // 10_000 + 1))
    baskets_df = materialize_parquet(
        urls_df.groupBy(
            url_tokens(col("url")).alias("tokens"), salt.alias("batch")
        ).agg(count("*").alias("urls"), count_if("blocked").alias("blocked"))
    )
    num_urls = baskets_df.agg(F.sum("urls")).first()[0] or 1
    min_hits = max(min_count, math.ceil(min_support * num_urls), 1)
    confidence = col("hits") / col("seen")
    is_confident = confidence >= min_confidence
    frequent_items_df = materialize_parquet(_find_frequent_items(baskets_df, min_hits))
    single_token_df = frequent_items_df.filter(is_confident).withColumn(
        "anchor", explode("twins")
    )
    single_token_df = single_token_df.select(
        array("anchor").alias("items"), "anchor", "seen", "hits"
    )
    multi_token_dfs = _mine_multi_token_rules(
        baskets_df,
        frequent_items_df.filter(~is_confident),
        min_hits,
        is_confident,
        max_tokens,
    )
    metrics = (col("hits") / num_urls).alias("support"), confidence.alias("confidence")
    return reduce(DataFrame.unionByName, multi_token_dfs, single_token_df).select(
        "items", "anchor", *metrics
    )


def _longest_matching_rule(
    site_rules: Sequence[SiteRule], host: Column, path: Column
) -> Column:
    """Return the `name` and `verdict` of the longest matching rule. Ties go to the rule listed first."""
    best_match = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(site_rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        outcome = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(is_match, outcome)
    return best_match


def classify_urls(
    pages_df: DataFrame, site_rules: Sequence[SiteRule], mined_rules_df: DataFrame
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the matching site `rule`, the `verdict` and the best `mined_rule` for every row.

    A matching site rule takes precedence. Otherwise a URL is blocked if a mined rule matches, and allowed if none
    does. Null and malformed URLs are allowed. Duplicate rows are preserved; other columns are ignored.
    """
    url = coalesce("url", lit(""))
    urls_df = pages_df.select("page_id", url.alias("url"))
    matched_df = _match_itemsets(
        select_no_pushdown(urls_df, "*", url_tokens(url).alias("tokens")),
        mined_rules_df,
    )
    best_items = F.max(struct("confidence", "support", "items"))["items"]
    blocked_urls = MaterializedAggregate(
        matched_df.groupBy("url").agg(
            array_join(best_items, " & ").alias("mined_rule")
        ),
        ["url"],
    )
    classified_df = blocked_urls.attach_to(urls_df, spread_by=["page_id"], how="left")
    classified_df = classified_df.withColumns(
        {"host": url_host(url), "path": url_path(url)}
    )
    mined_verdict = when(isnull("mined_rule"), "allow").otherwise("block")
    return classified_df.withColumn(
        "site", _longest_matching_rule(site_rules, col("host"), col("path"))
    ).select(
        "page_id",
        "host",
        "path",
        col("site.name").alias("rule"),
        coalesce("site.verdict", mined_verdict).alias("verdict"),
        "mined_rule",
    )
