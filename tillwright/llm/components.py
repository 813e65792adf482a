"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of the edges (a, b); the component is its smallest id.

    Alternating star contraction: every node hands its neighbours the smallest id it knows, first to the larger
    ones, then to the smaller ones, until each component is a star around its smallest id. The number of rounds grows
    with the logarithm of the longest path. Each round is checkpointed, so its plan stays short and a lost executor
    costs one round at most.
    """
    checkpoint_root(edges.sparkSession)
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    stars = edges.where("a <> b").select(larger.alias("u"), smaller.alias("v")).distinct().checkpoint()
    before = None
    while (state := _state(stars)) != before:
        before = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = small.unionByName(least.withColumnRenamed("m", "v")).distinct().checkpoint()
    roots = stars.select(F.col("v").alias("id")).distinct().withColumn("component", F.col("id"))
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
