"""Cheapest connections over flight legs (up to three legs, one currency)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def legs(flights: DataFrame) -> DataFrame:
    """Cheapest non-null price per (departure, arrival, currency); loops and NULLs left out."""
    return (flights.filter(F.col("departure").isNotNull() & F.col("arrival").isNotNull()
                           & F.col("currency").isNotNull() & F.col("price").isNotNull()
                           & (F.col("departure") != F.col("arrival")))
            .groupBy("departure", "arrival", "currency").agg(F.min("price").cast("long").alias("price")))


def cheapest_connections(flights: DataFrame) -> DataFrame:
    """Least fare between places with 1 to 3 legs in one currency, visiting no place twice.

    The legs table has one row per (departure, arrival, currency), so it is
    bounded by the places and currencies, not by the quotes. Itineraries are
    built by min-plus joins on it:

    * 1 leg: the leg itself.
    * 2 legs o->a->d: a differs from o and d by construction; keep o != d.
    * 3 legs o->a->b->d: the best two-leg prefix o->a->b must avoid a == d.
      For each (o, b) the two cheapest prefixes with distinct middle places
      are kept, so for every d at least one of them avoids d; this keeps the
      search exact without listing all paths.

    ``legs`` is the fewest legs among itineraries reaching the best price.
    """
    lg = legs(flights)
    l1 = lg.select(F.col("departure").alias("o"), F.col("arrival").alias("d"), "currency",
                   F.col("price").alias("p"), F.lit(1).alias("k"))
    a = lg.select(F.col("departure").alias("o"), F.col("arrival").alias("m"), "currency",
                  F.col("price").alias("p1"))
    b = lg.select(F.col("departure").alias("m"), F.col("arrival").alias("d"), "currency",
                  F.col("price").alias("p2"))
    two = (a.join(b, ["m", "currency"]).filter(F.col("o") != F.col("d"))
           .select("o", "m", "d", "currency", (F.col("p1") + F.col("p2")).alias("p")))
    l2 = two.groupBy("o", "d", "currency").agg(F.min("p").alias("p")).withColumn("k", F.lit(2))
    # two best prefixes o->m->x per (o, x, currency), distinct middles m
    w = Window.partitionBy("o", "d", "currency").orderBy("p", "m")
    top2 = (two.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 2)
            .select("o", F.col("m").alias("a"), F.col("d").alias("x"), "currency", F.col("p").alias("pp")))
    last = lg.select(F.col("departure").alias("x"), F.col("arrival").alias("d"), "currency",
                     F.col("price").alias("p3"))
    three = (top2.join(last, ["x", "currency"])
             .filter((F.col("d") != F.col("o")) & (F.col("d") != F.col("a")))
             .groupBy("o", "d", "currency").agg(F.min(F.col("pp") + F.col("p3")).alias("p"))
             .withColumn("k", F.lit(3)))
    allk = l1.unionByName(l2).unionByName(three)
    best = allk.groupBy("o", "d", "currency").agg(F.min(F.struct("p", "k")).alias("_b"))
    return best.select(F.col("o").alias("origin"), F.col("d").alias("destination"), "currency",
                       F.col("_b.p").alias("best_price"), F.col("_b.k").cast("int").alias("legs"))
