"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cryoledger.operators.joins import balanced_join
from cryoledger.operators.projection import union_by_name
from cryoledger.workspace import materialize, materialize_with_metrics


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component, as ``(node, root)``.

    ``input_edges`` has the columns ``a`` and ``b``. Root nodes get no row of their own.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), which never increase the number of edges. Each step is a
    per-node minimum and a join, so no task has to hold a node's entire neighbourhood.
    """
    edges = input_edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    while True:
        edges = materialize(edges.distinct())
        symmetric_edges = edges.union(edges.select("other", "node"))
        neighbour_stats, metrics = materialize_with_metrics(
            symmetric_edges.groupBy("node").agg(
                F.min("other").alias("lowest"), F.count("*").alias("degree")
            ),
            F.expr("count_if(lowest < node AND degree > 1) AS unsettled"),
        )
        if not metrics["unsettled"]:
            return edges.withColumnRenamed("other", "root")
        edges = _small_star(_large_star(edges, neighbour_stats))


def _large_star(edges: DataFrame, neighbour_stats: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint's neighbourhood."""
    min_neighbours = neighbour_stats.selectExpr(
        "node AS other", "least(node, lowest) AS lowest"
    )
    joined = balanced_join(edges, min_neighbours, ["other"], few_on_right=True)
    return joined.selectExpr("node", "lowest AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    joined = balanced_join(edges, min_neighbours, ["node"], few_on_right=True)
    return joined.selectExpr(
        "IF(other = lowest, node, other) AS node", "lowest AS other"
    )


def trace_to_roots(parents: DataFrame) -> DataFrame:
    """Add each node's ``root`` and the number of ``steps`` to it.

    ``parents`` has one ``(node, parent)`` row per node; a root is an ID without a row. Both new
    columns are null for a node whose path leads to a cycle.

    Uses pointer jumping: each iteration doubles the distance covered by unresolved nodes. Depths
    are contiguous, so once an iteration resolves no nodes, all remaining paths lead to cycles.
    """
    all_nodes = unresolved = materialize(
        parents.selectExpr(
            "node", "parent", "parent AS root", "1L AS steps", "false AS done"
        )
    )
    resolved_dfs = []
    while True:
        ancestors = all_nodes.selectExpr(
            "node AS root",
            "root AS next_root",
            "steps AS next_steps",
            "done AS next_done",
        )
        updated, metrics = materialize_with_metrics(
            balanced_join(
                unresolved, ancestors, ["root"], "left", few_on_right=True
            ).selectExpr(
                "node",
                "parent",
                "coalesce(next_root, root) AS root",
                "steps + coalesce(next_steps, 0) AS steps",
                "coalesce(next_done, true) AS done",
            ),
            F.expr("count_if(done) AS finished"),
            F.expr("count_if(NOT done) AS climbing"),
        )
        resolved_dfs.append(updated.filter("done"))
        unresolved = updated.filter("NOT done")
        if not (metrics["finished"] and metrics["climbing"]):
            return union_by_name(
                [*resolved_dfs, unresolved.select("node", "parent")]
            ).drop("done")
        all_nodes = union_by_name([*resolved_dfs, unresolved])
