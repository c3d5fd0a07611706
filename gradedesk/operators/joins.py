"""Joins that handle data skew, where one join key holds a large share of the rows.

`spread_by` always names columns that distinguish rows with the same key; their hash is used as the salt.
"""

import math
import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from gradedesk.operators.key_filter import KeyFilter
from gradedesk.session import get_shuffle_partitions
from gradedesk.sources.files import rebalance_for_write
from gradedesk.workspace import materialize_checkpoint

_SALT = "_salt"
_MIN_HOT_KEY_FRACTION = 1e-4
_SAMPLE_FRACTION = 1 / 32
_MIN_SAMPLE_OCCURRENCES = 4
# Salts are hash-partitioned, so too few of them would be distributed unevenly across tasks.
_MIN_SALT_COUNT = 64
# A key filter capped at the broadcast threshold would quickly saturate and let the whole table into the shuffle.
_FILTER_ALLOWANCE_BYTES = 64 * 1024**2


def _salt_count(df: DataFrame) -> int:
    return max(get_shuffle_partitions(df), _MIN_SALT_COUNT)


def lookup(
    calls: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left"
) -> DataFrame:
    """Join `calls`, which may be skewed on any key, to a much larger `table` with few rows per key.

    Only matching table rows are replicated, once per salt in use. When `calls` is small, its keys
    are broadcast and the table isn't shuffled at all, which a plain outer join can't achieve.
    """
    salted = calls.withColumn(
        _SALT, pmod(xxhash64(*spread_by), lit(_salt_count(calls)))
    )
    matches = salted.select(*key, _SALT).distinct().join(table, list(key))
    return salted.join(matches.repartition(*key, _SALT), [*key, _SALT], how).drop(_SALT)


def _find_hot_keys(df: DataFrame, key_expr: Column) -> list:
    """Return key values that could fill half a partition. Counts are sampled, which affects only load balance."""
    min_share = max(0.5 / get_shuffle_partitions(df), _MIN_HOT_KEY_FRACTION)
    observation = Observation()
    sampled = df.select(key_expr.alias("value")).sample(_SAMPLE_FRACTION, seed=0)
    counts = (
        sampled.observe(observation, count("*").alias("size"))
        .groupBy("value")
        .agg(count("*").alias("seen"))
    )
    top_keys = (
        counts.filter(col("seen") >= _MIN_SAMPLE_OCCURRENCES)
        .orderBy(desc("seen"))
        .limit(math.ceil(1 / min_share))
    )
    return [
        row.value
        for row in top_keys.collect()
        if row.seen >= min_share * observation.get["size"]
    ]


def salted_join(
    details: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner"
) -> DataFrame:
    """Join `details` to a large `table` with one row per key, salting hot keys to spread them across tasks.

    Every row takes part in the join; the initial sampling pass only decides which keys are salted.
    """
    key_hash = xxhash64(
        *(col(name).cast(details.schema[name].dataType) for name in key)
    )
    hot_hashes = _find_hot_keys(details, key_hash)
    num_salts = (
        when(key_hash.isin(hot_hashes), _salt_count(details)).otherwise(1).cast("long")
    )
    salted = details.withColumn(_SALT, pmod(xxhash64(*spread_by), num_salts))
    replicated = table.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*key, _SALT], how).drop(_SALT)


def filter_new_keys(df: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Return rows of `df` whose integer `key` isn't in the large `history`, scanning only the key range of `df`."""
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    return df.join(
        history.select(key).filter(col(key).between(min_key, max_key)), key, "left_anti"
    )


def _broadcast_limit(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _total_bytes(columns: Sequence[str]) -> Column:
    row_bytes = octet_length(struct(*columns).cast("string")) + 8 * len(columns)
    return coalesce(F.sum(row_bytes), lit(0))


class MaterializedAggregate:
    """An aggregate by `key`, materialized with size statistics so it can be joined back to a large table.

    Spark can't estimate the size of an aggregate and would shuffle the large table before learning
    it. The aggregate is broadcast only if its measured size is within the session's
    `spark.sql.autoBroadcastJoinThreshold`; otherwise a shuffle join is used. When only its keys are
    needed, a `KeyFilter` of bounded size keeps most or all of the table out of that shuffle.
    """

    def __init__(self, df: DataFrame, key: Sequence[str]):
        self.key = list(key)
        metrics = {
            "row_bytes": _total_bytes(df.columns),
            "key_bytes": _total_bytes(key),
            "size": count("*"),
        }
        if isinstance(df.schema[key[0]].dataType, IntegralType):
            metrics |= {"lowest": F.min(key[0]), "highest": F.max(key[0])}
        observation = Observation()
        self.rows = materialize_checkpoint(
            df.observe(
                observation, *(expr.alias(name) for name, expr in metrics.items())
            )
        )
        stats = observation.get
        broadcast_limit = _broadcast_limit(df.sparkSession)
        self._rows_are_small = stats["row_bytes"] <= broadcast_limit
        self._keys_are_small = stats["key_bytes"] <= broadcast_limit
        self._size = stats["size"]
        self._limit = broadcast_limit
        self._key_range = (
            (stats["lowest"], stats["highest"]) if "lowest" in stats else None
        )

    def attach_to(
        self, details: DataFrame, *, spread_by: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join the aggregate to `details`, which may be skewed, using a broadcast or salted join."""
        if self._rows_are_small:
            return details.join(broadcast(self.rows), self.key, how)
        return salted_join(details, self.rows, self.key, spread_by=spread_by, how=how)

    def pair_with(self, table: DataFrame) -> DataFrame:
        """Inner join `table`, which has one row per key, to the aggregate."""
        if self._rows_are_small:
            return self._in_key_range(table).join(broadcast(self.rows), self.key)
        return self.matching(table).join(self.rows, self.key)

    def onto(self, table: DataFrame) -> DataFrame:
        """Left join `table`, which has one row per key, to the aggregate, keeping every row of `table`."""
        return table.join(
            broadcast(self.rows) if self._rows_are_small else self.rows,
            self.key,
            "left",
        )

    def matching(self, table: DataFrame) -> DataFrame:
        """Return rows of `table` whose key is in the aggregate (semi join)."""
        if self._filter:
            return self._filter.matching(self._in_key_range(table))
        return self._in_key_range(table).join(self._keys(), self.key, "left_semi")

    def not_matching(self, table: DataFrame) -> DataFrame:
        """Return rows of `table` whose key isn't in the aggregate (anti join). `table` may be read twice."""
        if self._filter:
            return self._filter.not_matching(table)
        return table.join(self._keys(), self.key, "left_anti")

    def regroup_if_few(self, matches: DataFrame) -> DataFrame:
        """Rebalance `matches` to avoid small files if there are few keys. With many keys, the shuffle isn't worth it."""
        return rebalance_for_write(matches) if self._keys_are_small else matches

    @cached_property
    def _filter(self) -> KeyFilter | None:
        if self._keys_are_small:
            return None
        return KeyFilter(
            self.rows.select(self.key),
            self._size,
            max(self._limit, _FILTER_ALLOWANCE_BYTES),
        )

    def _in_key_range(self, table: DataFrame) -> DataFrame:
        """Filter `table` to the key range, if known. Unlike a join, this is pushed down so the scan skips row groups."""
        return (
            table.filter(col(self.key[0]).between(*self._key_range))
            if self._key_range
            else table
        )

    def _keys(self) -> DataFrame:
        return broadcast(self.rows.select(self.key))
