"""Connected components of links between documents, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.llm.storage import store

LINKS_PER_FILE = 1_000_000


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a`` and ``b``, integers): the smallest node that
    it reaches.

    Each round connects the larger neighbours of a node to the smallest one (large star), then its smaller neighbours
    and itself to the smallest (small star). Links never grow in number, and after a number of rounds that grows with
    the logarithm of the longest path, every node is linked to its component's smallest node alone. As their number is
    known after the first round, later rounds write few files.
    """
    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    links = store(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    before, now = None, state(links)
    while now != before:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        files = 1 + now[0] // LINKS_PER_FILE
        links = store(small.filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .union(least).distinct().repartition(files), "links")
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
