"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from holdfast.functions.sql import aliased_columns
from holdfast.sources.scratch import stage_as_parquet


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (`node`, `other`), return each `node` with its `root`, the smallest node in its component.

    Roots have no row of their own. The edge count never grows, and a chain of n nodes takes about log n iterations,
    each staged as Parquet. A node's neighbours are only aggregated, never collected into a list.
    """
    edges = input_edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    while True:
        edges = stage_as_parquet(edges.distinct(), "component-edges")
        symmetric_edges = edges.selectExpr(
            "stack(2, node, root, root, node) AS (centre, neighbour)"
        )
        # At convergence every component is a star, so a node with a smaller neighbour has no other neighbours.
        aggregations = aliased_columns(
            lowest="least(centre, min(neighbour))",
            unsettled="min(neighbour) < centre AND count(*) > 1",
        )
        active_nodes = stage_as_parquet(
            symmetric_edges.groupBy("centre")
            .agg(*aggregations)
            .filter("unsettled")
            .drop("unsettled"),
            "component-centres",
        )
        if active_nodes.isEmpty():
            return edges
        large_star_edges = edges.join(active_nodes, expr("root = centre"), "left")
        large_star_edges = large_star_edges.selectExpr(
            "node", "coalesce(lowest, root) AS root"
        )
        min_roots = large_star_edges.groupBy("node").agg(F.min("root").alias("lowest"))
        edges = large_star_edges.join(min_roots, "node").selectExpr(
            "if(root = lowest, node, root) AS node", "lowest AS root"
        )
