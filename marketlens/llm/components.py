"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b): the smallest node it is connected to.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each
    step is an aggregation and a join, so a node with very many links is
    combined before the shuffle and split in the join. The number of rounds
    grows with the logarithm of the graph's size. No links give no rows.
    """
    links = _checkpoint(links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while (now := _signature(links)) != before:
        before = now
        links = _checkpoint(_tie_smaller(_tie_larger(links)))
    leaves = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _checkpoint(links: DataFrame) -> DataFrame:
    return reliable_checkpoint(links.distinct())


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _tie_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(smallest, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))


def _tie_smaller(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    tied = links.join(smallest, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return tied.unionByName(smallest.select("a", F.col("least").alias("b")))
