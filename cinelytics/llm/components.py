"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.session import materialize


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with m, the smallest of u and all its neighbours."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.join(least, "u")


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Returns ``(node, root)``, ``root`` being the smallest node that ``node`` can reach.

    ``links`` has two columns of the same orderable type, one undirected link a row; nulls, repeats
    and links of a node with itself add nothing. Nodes without a link to another are not returned.
    Every contraction is written to the shared checkpoint folder, so a lost executor costs one step.
    A hub's links are only aggregated and joined, never gathered.
    """
    a, b = links.columns
    edges = materialize(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), spark, "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        far = _smallest_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        near = _smallest_neighbour(far)
        star = near.select(F.col("v").alias("u"), F.col("m").alias("v")).union(near.select("u", F.col("m").alias("v")))
        edges = materialize(star.where("u > v").distinct(), spark, "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("u", "v") % 1_000_003)).first()
        if now == before or not now[0]:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
