"""Compute the connected components of a graph from its edge list."""

import numpy as np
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

from footfall.operators.joins import join_lookup_table
from footfall.sources.workspace import Store


def connected_components(input_edges: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` with a neighbour to its component's ``root`` (smallest node). Edges are pairs of numeric ids.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until the graph is a star forest, which takes a
    logarithmic number of iterations even for a chain. Neighbours are reduced to their minimum before each shuffle and
    never collected, so there is no limit on node degree. Each iteration is materialized to truncate the lineage.
    """
    src, dst = (input_edges[name] for name in input_edges.columns)
    edges = input_edges.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("other")
    )
    edges = store(edges.distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    roots = edges.select("other").distinct().select(col("other").alias("node"), "other")
    return edges.unionByName(roots).withColumnRenamed("other", "root")


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for a graph that fits in a single task's memory."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src, dst = src[roots_differ], dst[roots_differ]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "other")
    return join_lookup_table(edges, min_neighbours, ["other"]).select(
        "node", coalesce("lowest", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_src = when(col("other") == col("lowest"), col("node")).otherwise(col("other"))
    joined = join_lookup_table(edges, _min_neighbours(edges), ["node"])
    return joined.select(new_src.alias("node"), col("lowest").alias("other")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("other", "node")).alias("is_larger", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_larger").alias("is_larger"), count("*").alias("degree")
    )
    return degrees.filter((col("is_larger") == 1) & (col("degree") > 1)).count() == 0
