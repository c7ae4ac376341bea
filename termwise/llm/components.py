"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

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

from termwise.operators.joins import null_safe_join


def connected_components(
    pairs: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component.

    ``pairs`` has two id columns, and ``checkpoint`` truncates the lineage after each iteration.
    A node's neighbours are reduced to their minimum before any shuffle and are never collected.
    """
    edges = checkpoint(_orient_edges(pairs).distinct())
    while not _is_star_forest(edges):
        # Large star: connect each node's larger neighbours to its minimum neighbour.
        min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
        edges = null_safe_join(edges, min_neighbours, ["root"]).select(
            "node", coalesce("lowest", "root")
        )
        edges = edges.toDF("node", "root")
        # Small star: connect each node and its smaller neighbours to its minimum neighbour.
        joined = null_safe_join(edges, _min_neighbours(edges), ["node"])
        source = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
        edges = checkpoint(
            _orient_edges(joined.select(source.alias("moved"), "lowest")).distinct()
        )
    return edges


def _orient_edges(pairs: DataFrame) -> DataFrame:
    src, dst = pairs.columns
    return pairs.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has exactly one, and no incoming edges."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter((col("points") == 1) & (col("edges") > 1)).count() == 0
