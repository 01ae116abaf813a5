"""Connected components of a large graph of links, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each node of ``links`` (columns a, b) reaches: columns node, root.

    Alternates two steps: every node hands its larger neighbours, then its smaller ones,
    to its smallest neighbour.  The links shrink to stars around the smallest nodes in a
    number of passes that grows with the logarithm of the graph's size.  Neighbours are
    never gathered into lists, and each pass is staged in the shared folder.  Self links
    and repeated links are allowed; an empty table gives an empty result.
    """
    edges = stage(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _all_stars(edges):
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        edges = stage(
            larger.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(lowest).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())


def _all_stars(edges: DataFrame) -> bool:
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    sums = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return sums.where("up > 1 OR up + down > 1").isEmpty()
