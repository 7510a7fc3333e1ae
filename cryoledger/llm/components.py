"""Incremental connected components, updated as new edges are found."""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cryoledger.operators.graph import connected_components
from cryoledger.operators.joins import balanced_join
from cryoledger.workspace import materialize, materialize_with_metrics

# Use single-pass union-find in one task up to this many edges, and star contraction above it.
LINKS_PER_TASK = 500_000


def merge_components(
    new_edges: DataFrame, prior_components: DataFrame | None = None
) -> DataFrame:
    """Return each linked ``node``, its ``component`` (minimum node ID) and component size ``kin``.

    ``new_edges`` has columns ``a`` and ``b``; ``prior_components`` is an earlier result to extend.
    """
    edges = (
        new_edges
        if prior_components is None
        else new_edges.union(prior_components.select("node", "component"))
    )
    edges, metrics = materialize_with_metrics(edges, F.count("*").alias("links"))
    if metrics["links"] <= LINKS_PER_TASK:
        schema = "node bigint, component bigint, kin bigint"
        return materialize(edges.coalesce(1).mapInArrow(_union_find, schema))
    node_roots = connected_components(edges)
    members = node_roots.union(node_roots.selectExpr("root AS node", "root")).toDF(
        "node", "component"
    )
    sizes = node_roots.groupBy(F.col("root").alias("component")).agg(
        F.expr("count(*) + 1 AS kin")
    )
    with_sizes = balanced_join(
        members.distinct(), sizes, ["component"], few_on_right=True
    )
    return materialize(with_sizes.select("node", "component", "kin"))


def with_component_columns(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component`` and its size, ``kin``. An isolated ``node`` forms a singleton component."""
    return nodes.join(components, "node", "left").withColumns(
        {
            "component": F.coalesce("component", "node"),
            "kin": F.coalesce("kin", F.lit(1)),
        }
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for batch in batches:
        for edge in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            if min_root != max_root:
                parents[max_root] = min_root
    if nodes := list({*parents, *parents.values()}):
        roots = [find_root(node) for node in nodes]
        sizes = list(map(Counter(roots).get, roots))
        yield pa.record_batch({"node": nodes, "component": roots, "kin": sizes})
