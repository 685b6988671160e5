"""Connected components of a link table, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanehouse.session import checkpointed


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _summary(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))).first()
    return row[0], row[1]


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (long columns ``a``, ``b``).

    The component is the smallest node reachable. Alternating star contraction: every round links a
    node's larger neighbours, then its smaller ones, to its least neighbour. The least neighbour is a
    combined aggregate joined back to the links, so a node with very many links is split over tasks.
    Every round is written to the shared checkpoint folder. Self-links and repeated links are allowed;
    a null end drops the link.
    """
    current = checkpointed(spark, edges.where("a <> b")
                           .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _summary(current)
    while True:
        around = _both_ways(current)
        least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(down, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(down.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        current = checkpointed(spark, small, "links")
        after = _summary(current)
        if after == before:
            break
        before = after
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
