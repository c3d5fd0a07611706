"""Approximate maximum inner product search using an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree hashes vectors to random-hyperplane bit strings and stores them in a sorted array, so a prefix maps to a
contiguous range. A query starts at its longest matching prefix in every tree. Prefixes are then shortened one bit
at a time across all trees until there are enough candidates, which are scored exactly.

Vectors are partitioned into shards and queries into blocks, both of bounded size. Each task searches one shard's
forest for one block of queries, and Spark merges the per-shard results.
"""

from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from gradedesk.session import get_shuffle_partitions
from gradedesk.workspace import materialize_parquet

_HASH_BITS = 32
_VALUES_PER_SIDE = 2**20
_VALUES_IN_CACHE = 2**15
_CALIBRATION_NEIGHBOURS = 640


def _normalize_query(query: np.ndarray) -> np.ndarray:
    """Scale the query to unit norm and append a zero to match the indexed vectors' extra dimension."""
    scaled = query / np.abs(query).max()
    return np.append(scaled / np.linalg.norm(scaled), 0).astype(np.float32)


def _hash_strings(projections: np.ndarray) -> np.ndarray:
    return np.packbits(projections > 0).view(">u4").astype(np.int64)


class HashForest:
    """An LSH forest index over the rows of a matrix."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self.vectors = vectors
        # Add a dimension that gives every vector unit norm, so a small angle implies a large inner product.
        scaled = vectors / np.abs(vectors).max()
        squared_norms = np.einsum("ij,ij->i", scaled, scaled)
        self._lifted = (
            np.c_[scaled, np.sqrt(squared_norms.max() - squared_norms)]
            / np.sqrt(squared_norms.max())
        ).astype(np.float32)
        shape = trees * _HASH_BITS, self._lifted.shape[1]
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        self._tree_keys = np.arange(trees, dtype=np.int64) << _HASH_BITS
        hashes = np.array(
            [
                _hash_strings(self._lifted @ planes.T)
                for planes in np.split(self._planes, trees)
            ]
        )
        order = np.argsort(hashes, axis=1)
        self._keys = (
            self._tree_keys[:, None] + np.take_along_axis(hashes, order, axis=1)
        ).ravel()
        self._rows = order.ravel()

    def candidates(self, query: np.ndarray, min_candidates: int) -> np.ndarray:
        """Return sorted row indices of the longest hash prefix matches: at least `min_candidates`, or all rows."""
        keys = self._tree_keys + _hash_strings(self._planes @ _normalize_query(query))
        positions = np.searchsorted(self._keys, keys)
        min_xor_distance = (
            self._keys.take([positions - 1, positions], mode="clip") ^ keys
        ).min()

        def get_prefix_ranges(suffix_bits: int) -> np.ndarray:
            prefixes = keys >> suffix_bits << suffix_bits
            return np.searchsorted(
                self._keys, prefixes[:, None] + (0, 1 << suffix_bits)
            )

        # Skip levels with too few entries (even counting duplicates) without scanning them.
        levels = range(int(min_xor_distance).bit_length(), _HASH_BITS)
        is_candidate = np.zeros(len(self.vectors), bool)
        for suffix_bits in levels[
            bisect_left(
                levels,
                min_candidates,
                key=lambda level: np.diff(get_prefix_ranges(level)).sum(),
            ) :
        ]:
            is_candidate[
                np.concatenate(
                    [
                        self._rows[start:end]
                        for start, end in get_prefix_ranges(suffix_bits).tolist()
                    ]
                )
            ] = True
            if np.count_nonzero(is_candidate) >= min_candidates:
                return np.flatnonzero(is_candidate)
        return np.arange(len(self.vectors))

    def best(
        self, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` of the sorted `rows` by inner product, and their scores. Ties go to the lower index.

        A float32 pass first prunes rows that fall below the k-th best score by more than the rounding error.
        """
        if len(rows) > k:
            unit_query = _normalize_query(query)
            chunk_size = _VALUES_IN_CACHE // len(query) + 1
            chunks = (
                self._lifted.take(rows[start : start + chunk_size], axis=0)
                for start in range(0, len(rows), chunk_size)
            )
            approx_scores = np.concatenate([chunk @ unit_query for chunk in chunks])
            rows = rows[
                approx_scores
                >= np.partition(approx_scores, -k)[-k]
                - 4 * len(unit_query) * np.finfo(np.float32).eps
            ]
        scores = np.einsum("ij,j->i", self.vectors[rows], query)
        top_k = np.argsort(-scores, kind="stable")[:k]
        return rows[top_k], scores[top_k]

    def calibrate(self, queries: np.ndarray, k: int, recall: float) -> int:
        """Estimate the candidate count needed to reach `recall`, using brute-force search on a sample of `queries`."""
        sample_queries = queries[:: -(-len(queries) * k // _CALIBRATION_NEIGHBOURS)]
        ground_truth = [
            (query, self.best(query, np.arange(len(self.vectors)), k)[0])
            for query in sample_queries
        ]

        def measure_recall(min_candidates: int) -> float:
            return np.mean(
                [
                    np.isin(neighbours, self.candidates(query, min_candidates))
                    for query, neighbours in ground_truth
                ]
            )

        candidate_counts = (
            np.geomspace(k, max(k, len(self.vectors)), 32).round().astype(int)
        )
        return candidate_counts[
            bisect_left(candidate_counts[:-1], recall, key=measure_recall)
        ]


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `id` and `vector` (cast to doubles) for valid rows, deduplicated by ID."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_rows = vectors.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return materialize_parquet(
        valid_rows.groupBy(col("vec_id").cast("long").alias("id")).agg(
            F.min(vector).alias("vector")
        )
    )


def _estimate_num_partitions(vectors: DataFrame, values_per_partition: int) -> int:
    return (
        vectors.agg(F.sum(size("vector"))).first()[0] or 0
    ) // values_per_partition + 1


def _to_ids_and_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.sort_by("id")
    return rows["id"].to_numpy(), pc.list_flatten(rows["vector"]).to_numpy().reshape(
        len(rows), -1
    )


def _search_shard(
    group: pa.Table, k: int, num_shards: int, trees: int, recall: float, seed: int
) -> pa.Table:
    """Find the nearest neighbours for one block of queries within one shard."""
    query_rows = group.filter(group["is_query"])
    index_rows = group.filter(pc.invert(group["is_query"]))
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(query_rows) and len(index_rows):
        (query_ids, queries), (ids, vectors) = _to_ids_and_matrix(
            query_rows
        ), _to_ids_and_matrix(index_rows)
        forest = HashForest(vectors, trees, seed)
        # Calibrate for this shard's share of the global top k, which needs fewer candidates than a full top k.
        min_candidates = max(
            4 * k, forest.calibrate(queries, -(-k // num_shards) + 1, recall)
        )
        for query_id, query in zip(query_ids, queries, strict=True):
            rows = forest.candidates(query, min_candidates)
            rows, scores = forest.best(query, rows[ids[rows] != query_id], k)
            results.append((np.full(len(rows), query_id), ids[rows], scores))
    return pa.table(
        list(map(np.concatenate, zip(*results, strict=True))),
        ["query_id", "vec_id", "score"],
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    trees: int = 64,
    recall: float = 0.96,
    values_per_task: int = _VALUES_PER_SIDE,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score` (the exact inner product).

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Every vector is indexed, and each task
    calibrates its candidate count on a query sample to reach `recall`. A task holds about `values_per_task` vector
    components from each input. Self-matches by ID are excluded, and ties go to the smaller ID.

    Rows with a null ID are dropped, as are vectors that are null, all zeros or contain a null or non-finite value.
    For duplicate IDs, the smallest vector is kept. Only vectors with the same dimension are compared.
    """
    if k < 1 or trees < 1:
        raise ValueError("k and trees must be at least 1")
    valid_vectors = _select_valid_vectors(vectors)
    valid_queries = _select_valid_vectors(queries)
    num_shards = _estimate_num_partitions(valid_vectors, values_per_task)
    num_blocks = _estimate_num_partitions(valid_queries, values_per_task)

    def assign_partition(num_partitions: int) -> Column:
        return pmod(xxhash64("id"), lit(num_partitions)).cast("int")

    def explode_partitions(num_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(num_partitions - 1)))

    def search(group: pa.Table) -> pa.Table:
        return _search_shard(group, k, num_shards, trees, recall, seed)

    replicated = (
        valid_vectors.withColumn("block", explode_partitions(num_blocks)).withColumns(
            {"shard": assign_partition(num_shards), "is_query": lit(False)}
        ),
        valid_queries.withColumn("shard", explode_partitions(num_shards)).withColumns(
            {"block": assign_partition(num_blocks), "is_query": lit(True)}
        ),
    )
    num_tasks = min(num_shards * num_blocks, get_shuffle_partitions(vectors))
    task_id = (
        (col("block").cast("long") * num_shards + col("shard")) % num_tasks
    ).cast("int")
    combined = (
        replicated[0]
        .unionByName(replicated[1])
        .withColumns({"task": task_id, "length": size("vector")})
    )
    groups = combined.repartitionById(num_tasks, "task").groupBy(
        "task", "shard", "block", "length"
    )
    shard_results = groups.applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
