"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least

from riskframe.llm.tables import compact_partitions, materialize_compacted
from riskframe.operators.joins import join_lookup
from riskframe.storage import ScratchFolder, scratch_scope


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``id`` to its ``component``, the minimum id reachable from it. The minimum ids themselves are omitted.

    ``input_edges`` has two columns of node ids. The number of iterations grows logarithmically with the longest path,
    and the edge count never increases.
    """
    scratch_dir = ScratchFolder(input_edges.sparkSession)
    edges = scratch_dir.hold(compact_partitions(_canonicalise_edges(input_edges)))
    while True:
        num_nodes, num_unconverged = _get_convergence_stats(edges)
        if not num_unconverged:
            return edges.toDF("id", "component")
        previous_dir = scratch_dir
        scratch_dir = ScratchFolder(input_edges.sparkSession)
        with scratch_scope():
            edges = scratch_dir.hold(
                compact_partitions(
                    _small_star(
                        materialize_compacted(_large_star(edges, num_nodes)), num_nodes
                    )
                )
            )
        previous_dir.remove()


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the larger id to the smaller, and deduplicate."""
    non_loop_edges = edges.toDF("one", "other").filter("one != other")
    return non_loop_edges.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS neighbour"
    ).distinct()


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _get_convergence_stats(edges: DataFrame) -> Row:
    """Count all nodes and the unconverged ones, which have a smaller neighbour but are not leaves of a star."""
    node_stats = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    return node_stats.selectExpr(
        "count(*)", "count_if(smallest < node AND degree > 1)"
    ).first()


def _with_min_neighbour(edges: DataFrame, num_nodes: int) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.min(least("node", "neighbour")).alias("smallest")
    )
    return join_lookup(
        edges, min_neighbours, ["node"], spread_by="neighbour", at_most=num_nodes
    )


def _large_star(edges: DataFrame, num_nodes: int) -> DataFrame:
    larger_neighbours = _with_min_neighbour(_symmetrise_edges(edges), num_nodes).filter(
        "neighbour > node"
    )
    return _canonicalise_edges(larger_neighbours.select("neighbour", "smallest"))


def _small_star(edges: DataFrame, num_nodes: int) -> DataFrame:
    return _canonicalise_edges(
        _with_min_neighbour(edges, num_nodes).selectExpr(
            "explode(array(node, neighbour))", "smallest"
        )
    )
