"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from clickmill.llm.rows import with_group_minimum
from clickmill.sources.storage import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("centre", "neighbour").union(edges.select("root", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_minimum(
        _symmetrize_edges(edges),
        "centre",
        least("centre", "neighbour"),
        "root",
        ["neighbour"],
    )
    return edges_with_min.filter(col("neighbour") > col("centre")).select(
        col("neighbour").alias("node"), "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = with_group_minimum(edges, "node", col("root"), "least", ["root"])
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return edges_with_min.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    neighbour_bounds = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.min("neighbour").alias("least"), F.max("neighbour").alias("most"))
    )
    return neighbour_bounds.filter("least < centre AND least < most").count() == 0


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. Each step is materialized, so losing an executor recomputes at most one step.
    No step collects all of a node's neighbours in a single task.
    """
    endpoints = edge_list.toDF("one", "other").filter("one != other")
    edges = endpoints.select(
        greatest(*endpoints.columns).alias("node"),
        least(*endpoints.columns).alias("root"),
    )
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "edges")), "edges"
        )
    return edges
