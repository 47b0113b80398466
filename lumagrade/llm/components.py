"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lumagrade.llm.corpus import stored
from lumagrade.operators.joins import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, omitting nodes that would map to themselves.

    Input edges link a ``node`` to a smaller ``root``. The number of iterations is logarithmic in component
    size. No step collects a node's neighbours: minima use partial aggregation, and joins split skewed keys
    from high-degree nodes.
    """
    edges = stored(edges.select("node", "root").filter("root < node").distinct())
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)).distinct())
    return edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = lookup_join(
        edges,
        _get_min_neighbours(edges).withColumnRenamed("node", "root"),
        "root",
        "left",
    )
    return edges_with_min.selectExpr("node", "coalesce(smallest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = lookup_join(edges, _get_min_neighbours(edges), "node")
    return edges_with_min.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a root has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(has_root) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .count()
        == 0
    )
