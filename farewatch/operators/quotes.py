"""Flight quote analytics over the decoded flight quote feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewatch.functions.columns import (epoch_ms_ts, quote_second, utc_date_of_ms, utc_date_of_ts,
                                         utc_time_string)
from farewatch.operators.history import running_total, with_previous

ROUTE = ["departure", "arrival", "currency"]
FLIGHT = ["airline", "flightno", "departure", "arrival"]
QUOTE_FIELDS = ["airline", "flightno", "departure", "arrival", "price", "currency", "update_timestamp"]
LISTING = ["airline", "departure", "arrival", "flightno", "price", "currency"]


def listing(flights: DataFrame) -> DataFrame:
    """Every decoded quote with airline, route, flight number, price and currency."""
    return flights.select(*LISTING)


def quote_dates(flights: DataFrame) -> DataFrame:
    """Epoch-millisecond update time as whole seconds, a UTC time string and a UTC date."""
    sec = quote_second("update_timestamp")
    return flights.select("topic_partition", "record_offset", "update_timestamp",
                          sec.alias("quote_second"), utc_time_string(sec).alias("quote_time"),
                          utc_date_of_ms("update_timestamp").alias("quote_date"))


def route_fare_stats(flights: DataFrame) -> DataFrame:
    """Count, spread and average of prices per route and currency."""
    return flights.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("quotes"), F.count("price").alias("priced"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"), F.stddev_samp("price").alias("stddev_price"),
        F.countDistinct("airline", "flightno").alias("flights"))


def cheapest_flight_per_route(flights: DataFrame) -> DataFrame:
    """Lowest price per route and currency, with every (airline, flightno) quoting it.

    Quotes are reduced to one row per (route, flight) by partial aggregation
    before the per-route minimum is taken, so a busy route costs one row per
    flight, not per quote.
    """
    per_flight = (flights.filter(F.col("price").isNotNull())
                  .groupBy(*ROUTE, "airline", "flightno").agg(F.min("price").alias("price")))
    best = F.min("price").over(Window.partitionBy(*ROUTE))
    return (per_flight.withColumn("_best", best).filter(F.col("price") == F.col("_best"))
            .select(*ROUTE, "airline", "flightno", "price"))


def latest_quote_per_flight(flights: DataFrame) -> DataFrame:
    """Current quote of each flight: greatest update time, ties by record order.

    One aggregate of ``max(struct(order..., values...))``: partial aggregation
    keeps one candidate per flight per task, so a hot flight is no bottleneck,
    and repeated export rows need no de-duplication.
    """
    best = F.max(F.struct("update_timestamp", "record_ts", "topic_partition", "record_offset",
                          "price", "currency")).alias("_b")
    return (flights.filter(F.col("update_timestamp").isNotNull()).groupBy(*FLIGHT).agg(best)
            .select(*FLIGHT, "_b.price", "_b.currency", "_b.update_timestamp"))


def dedup_quotes(flights: DataFrame) -> DataFrame:
    """One row per distinct quote content, identified by its earliest message."""
    first = F.min(F.struct("record_ts", "topic_partition", "record_offset")).alias("_f")
    return (flights.groupBy(*QUOTE_FIELDS).agg(first)
            .select("_f.topic_partition", "_f.record_offset", "_f.record_ts", *QUOTE_FIELDS))


def currency_mix(flights: DataFrame) -> DataFrame:
    """Quotes per route and currency, and their share of the route's quotes."""
    per = flights.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("quotes"))
    total = F.sum("quotes").over(Window.partitionBy("departure", "arrival"))
    return per.withColumn("share", F.col("quotes") / total)


def fare_rollup(flights: DataFrame) -> DataFrame:
    """Counts and average price with subtotals by currency, departure and arrival."""
    r = flights.rollup("currency", "departure", "arrival").agg(
        F.count(F.lit(1)).alias("quotes"), F.count("price").alias("priced"),
        F.avg("price").alias("avg_price"), F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1)
             .when(F.col("_g") == 3, 2).otherwise(3))
    return r.select(level.alias("level"), "currency", "departure", "arrival", "quotes", "priced",
                    "avg_price")


def reopened_days(flights: DataFrame) -> DataFrame:
    """Per quote day: quotes, quotes that arrived on a later day, and the most days late."""
    d = (flights.filter(F.col("update_timestamp").isNotNull())
         .select(utc_date_of_ms("update_timestamp").alias("quote_date"),
                 utc_date_of_ts("record_ts").alias("arrival_date")))
    days = F.datediff("arrival_date", "quote_date")
    return d.groupBy("quote_date").agg(
        F.count(F.lit(1)).alias("quotes"), F.count(F.when(days > 0, 1)).alias("late_quotes"),
        F.greatest(F.max(days), F.lit(0)).cast("int").alias("max_days_late"))


def fare_histogram(flights: DataFrame, width: int = 50) -> DataFrame:
    """Quotes per currency and price bucket of ``width``."""
    bucket = (F.floor(F.col("price") / width) * width).cast("int")
    return (flights.filter(F.col("price").isNotNull())
            .groupBy("currency", bucket.alias("bucket_low")).agg(F.count(F.lit(1)).alias("quotes")))


def airline_fare_summary(flights: DataFrame) -> DataFrame:
    """Per airline: quotes, flights, routes, main currency and the average price in it."""
    per_cur = flights.groupBy("airline", "currency").agg(
        F.count(F.lit(1)).alias("n"), F.avg("price").alias("avg_price_main"))
    rank = F.row_number().over(Window.partitionBy("airline").orderBy(F.desc("n"), F.asc("currency")))
    main = (per_cur.filter(F.col("currency").isNotNull()).withColumn("_r", rank)
            .filter(F.col("_r") == 1)
            .select(F.col("airline").alias("_a"), F.col("currency").alias("main_currency"), "avg_price_main"))
    base = flights.groupBy("airline").agg(
        F.count(F.lit(1)).alias("quotes"), F.countDistinct("flightno").alias("flights"),
        F.countDistinct("departure", "arrival").alias("routes"))
    return (base.join(main, base["airline"].eqNullSafe(main["_a"]), "left")
            .select("airline", "quotes", "flights", "routes", "main_currency", "avg_price_main"))


def price_change_events(flights: DataFrame) -> DataFrame:
    """Each change of a flight's price in update order, with the old and new price.

    Repeated export rows need no de-duplication: a copy sits next to its
    original in the order and carries the same price, so it emits nothing.
    """
    order = ["update_timestamp", "record_ts", "topic_partition", "record_offset"]
    priced = flights.filter("update_timestamp is not null and price is not null").select(*FLIGHT, *order, "price")
    q = with_previous(priced, FLIGHT, order, ["price"]).withColumn("old_price", F.col("previous.price"))
    return (q.filter(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("price")))
            .select(*FLIGHT, "update_timestamp", "old_price", F.col("price").alias("new_price"),
                    "record_offset", "topic_partition"))


def daily_route_fares(flights: DataFrame) -> DataFrame:
    """Daily count and price range per route and currency, by the quote's own day."""
    return (flights.withColumn("quote_date", utc_date_of_ms("update_timestamp"))
            .groupBy(*ROUTE, "quote_date").agg(
                F.count(F.lit(1)).alias("quotes"), F.min("price").alias("min_price"),
                F.max("price").alias("max_price"), F.avg("price").cast("double").alias("avg_price")))


def top_cheapest_routes(flights: DataFrame, k: int = 5) -> DataFrame:
    """Per departure and currency, the ``k`` arrivals with the lowest average price."""
    avg = flights.groupBy(*ROUTE).agg(F.avg("price").alias("avg_price"))
    avg = avg.filter(F.col("arrival").isNotNull() & F.col("avg_price").isNotNull())
    w = Window.partitionBy("departure", "currency").orderBy("avg_price", "arrival")
    return (avg.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("departure", "currency", F.col("rank").cast("int"), "arrival", "avg_price"))


def sliding_avg_fare(flights: DataFrame, length: str = "1 day", slide: str = "6 hours") -> DataFrame:
    """Average price per route and currency over sliding windows of the quote time."""
    q = flights.filter(F.col("update_timestamp").isNotNull()).withColumn(
        "_t", epoch_ms_ts("update_timestamp"))
    return (q.groupBy(F.window("_t", length, slide).alias("w"), *ROUTE)
            .agg(F.count(F.lit(1)).alias("quotes"), F.avg("price").alias("avg_price"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *ROUTE, "quotes", "avg_price"))


def hourly_avg_fare(flights: DataFrame) -> DataFrame:
    """Average price per route, currency and one-hour tumbling window of the quote time."""
    return sliding_avg_fare(flights, "1 hour", "1 hour")


def quote_sessions(flights: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """Bursts of quotes per flight, split where consecutive quotes are more than ``gap_ms`` apart.

    Gaps are taken between the stored numbers, so quotes with times beyond the range of timestamps count too.
    """
    quoted = flights.filter("update_timestamp is not null").select(*FLIGHT, "update_timestamp", "price")
    q = with_previous(quoted, FLIGHT, ["update_timestamp"], ["update_timestamp"])
    gap = F.try_subtract("update_timestamp", F.col("previous.update_timestamp"))  # NULL: none before, or too far to count
    opens = F.when(gap <= gap_ms, 0).otherwise(1)
    return (running_total(q, FLIGHT, ["update_timestamp"], opens, "session").groupBy(*FLIGHT, "session").agg(
        F.min("update_timestamp").alias("first_update"), F.max("update_timestamp").alias("last_update"),
        F.count(F.lit(1)).alias("quotes"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price")).drop("session"))


def approx_fare_quantiles(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per route and currency.

    ``percentile_approx`` keeps a mergeable quantile summary per group (rank
    error about 1/accuracy), so groups of any size need bounded memory.
    """
    pct = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (flights.filter(F.col("price").isNotNull()).groupBy(*ROUTE)
            .agg(F.count(F.lit(1)).alias("quotes"), pct.alias("_p"))
            .select(*ROUTE, "quotes", F.col("_p")[0].cast("int").alias("p50"),
                    F.col("_p")[1].cast("int").alias("p90"), F.col("_p")[2].cast("int").alias("p99")))


def approx_distinct_flights(flights: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct flights and airlines per departure, from HLL sketches.

    The sketches are fixed-size and mergeable (about 0.8% standard error at
    ``lg_config_k`` 14) and count small sets exactly. A flight is hashed from
    (airline, flightno, arrival) when all three are present.
    """
    flight_id = F.when(F.col("airline").isNotNull() & F.col("flightno").isNotNull()
                       & F.col("arrival").isNotNull(),
                       F.to_json(F.struct("airline", "flightno", "arrival")))
    return flights.groupBy("departure").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.hll_sketch_estimate(F.hll_sketch_agg(flight_id, lg_config_k)).alias("flights"),
        F.hll_sketch_estimate(F.hll_sketch_agg("airline", lg_config_k)).alias("airlines"))
