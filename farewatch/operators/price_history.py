"""Prices over time: what hotels cost when a flight was quoted, and when a route's cheapest trip fell.

One hotel, city or route may hold a large part of all messages. Hotel prices are therefore ordered by range over several
tasks; for lows, messages are put in order within each day, and over the whole time only the day's new lows are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewatch.functions.columns import utc_date_of_ts
from farewatch.operators.history import in_order, running_total, with_previous
from farewatch.operators.pricing import FLIGHT_ID, ROUTE_USD, hotel_cities
from farewatch.operators.skew import pair_join
from farewatch.session import run_folder

HOTEL = ["hotel_name", "rating", "city", "country"]


def _slot_spans(messages: DataFrame) -> DataFrame:
    """When each hotel had which price: from ``since`` until before ``until`` (NULL: for good), counted in priced messages of
    its city, once for each ``slot`` of ``size`` messages that this touches."""
    steps = with_previous(messages, HOTEL, ["seq"], ["seq", "price"])
    ended = steps.filter("previous is not null").select(*HOTEL, F.col("previous.seq").alias("since"),
                                                        F.col("seq").alias("until"), F.col("previous.price"))
    last = messages.groupBy(*HOTEL).agg(F.max(F.struct("seq", "price")).alias("_l")).select(
        *HOTEL, F.col("_l.seq").alias("since"), F.lit(None).cast("long").alias("until"), "_l.price")
    # With as many messages in a slot as the city has hotels, a slot holds about two prices of each.
    cities = last.groupBy("city").agg(F.count("*").alias("size"), F.max("since").alias("end"))
    slots = F.sequence(F.expr("since div size"), F.expr("coalesce(until - 1, end) div size"))
    return ended.unionByName(last).join(cities, "city").withColumn("slot", F.explode(slots)).drop("end")


def known_price_pairs(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Every flight quote with every hotel of its arrival city, at the hotel's latest price when the quote arrived.

    A city's flights and hotel prices are put in one order of time, in which each flight gets the number of prices before
    it. Flights then meet only the prices of their own slot of that count, so that the work follows the number of pairs,
    however often hotels change their prices.
    """
    f = flights.filter("arrival is not null").select(
        "record_ts", "topic_partition", "record_offset", F.col("arrival").alias("city"), "departure", "currency",
        F.col("price").alias("flight_price"), F.lit(True).alias("is_flight"))
    h = hotel_cities(hotels).filter("price is not null").select("record_ts", "topic_partition", "record_offset", *HOTEL,
                                                                "price", F.lit(False).alias("is_flight"))
    order = ["record_ts", "is_flight", "topic_partition", "record_offset"]
    both = in_order(f.unionByName(h, allowMissingColumns=True), ["city"], order)
    counted = running_total(both, ["city"], order, F.when(F.col("is_flight"), 0).otherwise(1), "seq")
    path = run_folder(flights.sparkSession, "price-slots")
    _slot_spans(counted.filter("not is_flight").select(*HOTEL, "seq", "price")).write.parquet(path)
    spans = flights.sparkSession.read.parquet(path)
    sizes = spans.groupBy("city").agg(F.first("size").alias("size"))
    asked = (counted.filter("is_flight and seq > 0").join(sizes, "city").withColumn("slot", F.expr("seq div size"))
             .select(F.col("topic_partition").alias("flight_partition"), F.col("record_offset").alias("flight_offset"),
                     "city", "slot", "seq", "departure", "currency", "flight_price"))
    prices = spans.withColumnRenamed("price", "hotel_price").drop("size")
    return pair_join(asked, prices, ["city", "slot"], FLIGHT_ID, [*HOTEL, "since"]).filter(
        "seq >= since and (until is null or seq < until)").select(
        *FLIGHT_ID, "departure", F.col("city").alias("arrival"), "currency", "hotel_name", "rating", "country",
        "flight_price", "hotel_price", (F.col("flight_price") + F.col("hotel_price")).alias("trip_price"))


def new_lows(prices: DataFrame, key: list[str]) -> DataFrame:
    """``key``, ``record_ts`` and ``PRICE_USD`` wherever a price is below all earlier ones of its key."""
    rows = (prices.filter("PRICE_USD is not null").groupBy(*key, "record_ts").agg(F.min("PRICE_USD").alias("PRICE_USD"))
            .withColumn("day", utc_date_of_ts("record_ts")))
    for group in ([*key, "day"], key):
        earlier = Window.partitionBy(*group).orderBy("record_ts").rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn("low", F.min("PRICE_USD").over(earlier)).filter("low is null or PRICE_USD < low")
    return rows.select(*key, "record_ts", "PRICE_USD")


def cheapest_trip_history(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """When each route's cheapest flight plus hotel was first known and each time it fell, with the price before."""
    f = new_lows(flights.filter("ARRIVAL is not null"), ROUTE_USD)
    h = new_lows(hotels.filter("CITY is not null").withColumnRenamed("CITY", "ARRIVAL"), ["ARRIVAL"])
    changes = f.withColumnRenamed("PRICE_USD", "flight").unionByName(
        f.select(*ROUTE_USD).distinct().join(h.withColumnRenamed("PRICE_USD", "hotel"), "ARRIVAL"),
        allowMissingColumns=True).groupBy(*ROUTE_USD, "record_ts").agg(F.min("flight").alias("flight"),
                                                                     F.min("hotel").alias("hotel"))
    time = Window.partitionBy(*ROUTE_USD).orderBy("record_ts")
    total = F.min("flight").over(time) + F.min("hotel").over(time)
    return (changes.withColumn("TOTAL_PRICE", total).filter("TOTAL_PRICE is not null")
            .select(*ROUTE_USD, F.col("record_ts").alias("changed_at"),
                    F.lag("TOTAL_PRICE").over(time).alias("old_price"), "TOTAL_PRICE"))
