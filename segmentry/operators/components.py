"""Connected components by alternating large-star and small-star passes.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of passes is logarithmic in the length of the longest path, and the
number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.operators.skew import salted_join
from segmentry.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``edges`` has two columns of node ids. Root nodes have no output row of their own.
    """
    edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while True:
        edges = materialize(edges)
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf."""
    return (
        edges.selectExpr("stack(2, node, true, root, false) AS (node, points_down)")
        .groupBy("node")
        .agg(F.expr("max(points_down) AND count(*) > 1 AS unsettled"))
        .agg(F.expr("count_if(unsettled) = 0"))
        .first()[0]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of itself and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = salted_join(edges, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    edges = materialize(edges)
    min_neighbours = edges.groupBy("node").agg(
        F.min("root").alias("lowest"), F.count("*").alias("count")
    )
    return (
        salted_join(edges, min_neighbours.drop("count"), ["node"], sizes=min_neighbours)
        .selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )
