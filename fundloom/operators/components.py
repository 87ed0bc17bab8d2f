"""Connected components, based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from fundloom.operators.groups import find_first_of_duplicates
from fundloom.operators.joins import join_null_safe
from fundloom.session import materialize


def build_edges_by_key(node_keys: DataFrame) -> DataFrame:
    """Build an edge from each `node` to the smallest node with the same `key`, avoiding an edge for every pair."""
    min_nodes = find_first_of_duplicates(node_keys, "neighbour", ["key"], "node")
    return join_null_safe(node_keys, min_nodes, ["key"]).select("node", "neighbour")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its `component`, the smallest reachable node. These root nodes are omitted from the result.

    Each iteration redirects the edges (`node`, `neighbour`) to smaller nodes without adding any, until every
    component is a star. The number of iterations is logarithmic in the length of the longest path.
    """
    non_loop_edges = edges.filter(col("node") != col("neighbour"))
    edges = materialize(
        non_loop_edges.select(
            greatest("node", "neighbour").alias("node"),
            least("node", "neighbour").alias("neighbour"),
        )
    )
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if edges.filter("moved").isEmpty():
            return edges.select("node", col("neighbour").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's minimum neighbour."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("neighbour").alias("onward")
    )
    return join_null_safe(
        edges.withColumnRenamed("neighbour", "via"), min_neighbours, ["via"], "left"
    ).select(
        "node",
        coalesce("onward", "via").alias("neighbour"),
        col("onward").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours to that minimum."""
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))
    is_redirected = col("neighbour") != col("smallest")
    return (
        join_null_safe(edges, min_neighbours, ["node"])
        .select(
            when(is_redirected, col("neighbour")).otherwise(col("node")).alias("node"),
            col("smallest").alias("neighbour"),
            (col("moved") | is_redirected).alias("moved"),
        )
        .groupBy("node", "neighbour")
        .agg(bool_or("moved").alias("moved"))
    )
