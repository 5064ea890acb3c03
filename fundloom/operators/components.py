"""Connected components by star contraction.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count
grows with the logarithm of a component's size rather than with its diameter, and the number of
edges never increases.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from fundloom.operators.joins import lookup_join
from fundloom.workspace import stage


def find_connected_components(
    edges_df: DataFrame, materialise: Callable[[DataFrame], DataFrame] = stage
) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``edges_df`` holds undirected edges ``a``, ``b`` of any orderable type. Root nodes have no row
    of their own in the output. ``materialise`` writes each iteration's result to a table.
    """
    oriented_df = materialise(_orient_edges(edges_df.toDF("node", "root")))
    while not _is_forest_of_stars(oriented_df):
        oriented_df = materialise(_small_star(_large_star(oriented_df)))
    return oriented_df


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    """Direct each edge from its larger node to its smaller, dropping self-loops and duplicates."""
    return (
        edges_df.filter(col("node") != col("root"))
        .select(
            greatest("node", "root").alias("node"), least("node", "root").alias("root")
        )
        .distinct()
    )


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("node", "root")
    return lookup_join(edges_df, min_neighbours_df, ["root"]).select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        lookup_join(edges_df, _get_min_neighbours(edges_df), ["node"], "inner")
        .select(source_node.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("points", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees_df.filter((col("points") == 1) & (col("links") > 1)).isEmpty()
