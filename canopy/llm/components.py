"""Connected components of a link table, by alternating large and small stars.

Each round points every node's larger (then smaller) neighbours at the least
neighbour, so components shrink to stars in a few rounds whatever their shape.
Rounds only join and aggregate; nothing is gathered on the driver but a count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.rows import written


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Links (a > b) after one star operation."""
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if large:
        both = both.unionByName(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
    joined = both.join(least, "u")
    moved = joined.where(F.col("v") > F.col("u")) if large else joined
    made = moved.select(F.col("v").alias("a"), F.col("m").alias("b"))
    if not large:
        made = made.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return made.where("a <> b").distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the
    least node reachable.  Loops and repeated or reversed links are harmless;
    an empty table gives an empty table."""
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now = written(spark, ordered, "links")
    state = None
    while True:
        # Equal sums of hashes mean that a round changed no link.
        total = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(total) == state or not total[0]:
            break
        state = tuple(total)
        now = written(spark, _star(_star(now, True), False), "links")
    return (now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
