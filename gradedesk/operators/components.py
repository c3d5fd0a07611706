"""Connected components by iterative graph contraction."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from gradedesk.operators.joins import MaterializedAggregate
from gradedesk.workspace import materialize_parquet

_ENDPOINT_COLUMNS = ["one", "other"]


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum of itself, its minimum neighbour and that neighbour's minimum neighbour.

    Nodes are ordered by a seeded hash, so chains shrink by a constant factor regardless of their
    numbering. Looking two hops ahead collapses a star in a single iteration.
    """

    def rank_key(column_name: str) -> Column:
        return struct(
            xxhash64(column_name, lit(seed)).alias("rank"),
            col(column_name).alias("name"),
        )

    directed_edges = (
        edges.select(_ENDPOINT_COLUMNS)
        .union(edges.select(_ENDPOINT_COLUMNS[::-1]))
        .toDF("node", "neighbour")
    )
    min_neighbours = MaterializedAggregate(
        directed_edges.groupBy("node").agg(
            F.min(rank_key("neighbour"))["name"].alias("best")
        ),
        ["node"],
    )
    two_hop_paths = min_neighbours.attach_to(
        min_neighbours.rows.toDF("start", "node"), spread_by=["start"]
    )
    representative = least(rank_key("start"), rank_key("node"), rank_key("best"))[
        "name"
    ]
    return two_hop_paths.select(
        col("start").alias("node"), representative.alias("leader")
    )


def _contract(edges: DataFrame, representatives: MaterializedAggregate) -> DataFrame:
    """Replace each endpoint with its representative, dropping self-loops and duplicate edges."""
    for endpoint in _ENDPOINT_COLUMNS:
        edges = representatives.attach_to(
            edges.withColumn("node", col(endpoint)), spread_by=_ENDPOINT_COLUMNS
        )
        edges = edges.withColumnRenamed("leader", f"{endpoint}_leader")
    endpoints = [col(f"{endpoint}_leader") for endpoint in _ENDPOINT_COLUMNS]
    return (
        edges.filter(endpoints[0] != endpoints[1])
        .select(least(*endpoints), greatest(*endpoints))
        .toDF(*_ENDPOINT_COLUMNS)
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the undirected `edges(one, other)` to a `component`, identified by one of its nodes.

    Each iteration contracts neighbourhoods into their representatives, leaving a much smaller graph,
    so a chain of n nodes needs about log n iterations. This follows the local contraction algorithm
    of Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018).
    """
    graph = materialize_parquet(edges.select(_ENDPOINT_COLUMNS))
    levels = []
    for seed in count():
        levels.append(
            MaterializedAggregate(_choose_representatives(graph, seed), ["node"])
        )
        graph = materialize_parquet(_contract(graph, levels[-1]))
        if graph.isEmpty():
            break

    labels = levels.pop()
    for level in reversed(levels):
        propagated = labels.attach_to(
            level.rows.toDF("member", "node"), spread_by=["member"], how="left"
        )
        labels = MaterializedAggregate(
            propagated.select("member", coalesce("leader", "node")).toDF(
                "node", "leader"
            ),
            ["node"],
        )
    return labels.rows.toDF("node", "component")
