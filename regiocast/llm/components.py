"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from regiocast.llm.tables import stored


def connected_components(input_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until the graph is a star forest, which takes a logarithmic number of iterations.
    Each step is a min aggregation with map-side combine followed by a join, so the neighbours of a
    high-degree node are never collected in a single task.
    """
    endpoints = [
        greatest(*input_df.columns).alias("node"),
        least(*input_df.columns).alias("root"),
    ]
    edges_df = stored(
        input_df.select(*endpoints).where("node > root").distinct(), "components"
    )
    while not _is_star_forest(edges_df):
        edges_df = stored(_small_star(_large_star(edges_df)), "components")
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints_df = edges_df.select("node", lit(1).alias("points")).union(
        edges_df.select("root", lit(0))
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees_df.where("points = 1 AND links > 1").isEmpty()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = stored(
        _min_neighbours(edges_df), "components"
    ).withColumnRenamed("node", "root")
    joined_df = edges_df.join(min_neighbours_df, "root", "left")
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    joined_df = edges_df.join(stored(_min_neighbours(edges_df), "components"), "node")
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined_df.select(node.alias("node"), col("least").alias("root")).distinct()
