"""Connected components using large-star/small-star (Kiveris et al., 2014). Edges are never collected to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelmill.llm.frames import attach
from modelmill.session import checkpoint_dataframe


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    The number of iterations is logarithmic in the longest path. Neighbours are aggregated with ``min`` and never
    collected into a list, so node degree is not limited.
    """
    edges = _canonicalize_edges(edges)
    while not _is_star_forest(edges):
        # Large-star links each node's larger neighbours to its minimum neighbour; small-star links the smaller ones.
        min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("lowest")
        )
        edges = attach(edges, min_neighbours, ["root"], "left").select(
            "node", F.coalesce("lowest", "root").alias("root")
        )
        joined = attach(
            edges, edges.groupBy("node").agg(F.min("root").alias("lowest")), ["node"]
        )
        edges = _canonicalize_edges(
            joined.select(F.explode(F.array("node", "root")), "lowest")
        )
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("a", "b").filter("a != b")
    return checkpoint_dataframe(
        pairs.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
        ).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to at most one root and no root has an outgoing edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) as (node, points)")
    node_stats = endpoints.groupBy("node").agg(
        F.sum("points").alias("out"), (1 - F.min("points")).alias("is_root")
    )
    return not node_stats.filter("out + is_root > 1").count()
