"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.session import checkpoint_root


def _towards_smallest(links: DataFrame) -> DataFrame:
    """One round: every node hands its smallest neighbour to its larger ones, then to its smaller ones."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    below = large.groupBy("a").agg(F.min("b").alias("least"))
    moved = large.join(below, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(below.select("a", F.col("least").alias("b"))).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every linked node, the smallest node of its component: columns ``node`` and ``component``.

    ``links`` has two columns of one type; nodes without links do not appear. The
    number of rounds grows with the logarithm of a component's size, and each round's
    links are kept in the checkpoint folder, so a lost executor costs one round at most.
    """
    checkpoint_root(links.sparkSession)
    first, second = links.columns
    links = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where("a <> b").distinct().checkpoint()
    state = None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != state:
        state = now
        links = _towards_smallest(links).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b"), F.col("b")).distinct())
