"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps
grows with the logarithm of a component's size rather than with its diameter, and no step
collects a node's neighbours into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import shuffle_lookup_join
from tillhouse.storage import materialize


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = shuffle_lookup_join(
        edges, min_neighbours, ["low"], "left", spread_by=["high"]
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = shuffle_lookup_join(
        edges, _min_neighbours(edges), ["high"], spread_by=["low"]
    )
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.bool_or(F.col("end") == "high").alias("leaf")
    )
    return degrees.filter(F.col("leaf") & (F.col("edges") > 1)).isEmpty()


def find_component_roots(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected ``node`` to its component's ``root`` (smallest node). Roots have no row of their own."""
    endpoints = [
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    ]
    edges = materialize(
        df.filter(F.col(src_col) != F.col(dst_col)).select(endpoints).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
