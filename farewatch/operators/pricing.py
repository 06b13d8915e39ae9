"""Fare and trip-price jobs.

Trip prices pair every flight with every hotel quote of its arrival city. The
pair count grows with flights x hotels per city, so the aggregate jobs never
build the pairs: each side is first summarised per join key (min, or sum and
count), and the small summaries are joined (eager aggregation). For MIN,
``min(f + h) = min(f) + min(h)``; for AVG,
``avg(f + h) = (sum_f * n_h + sum_h * n_f) / (n_f * n_h)``. Work is linear in
the quotes, hot cities cost nothing extra (partial aggregation absorbs them
before the shuffle) and adaptive execution broadcasts the summaries once
their measured size is small. Only the pair-listing jobs, whose output *is*
the pairs, run the equi-join on the raw messages; a hot city there is
split over tasks (``farewatch.operators.skew``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.functions.columns import exact_sum, pair_mean, sum_parts, truncated_avg, utc_date_of_ms, utc_date_of_ts
from farewatch.operators.hotels import KEY, with_attributes
from farewatch.operators.skew import pair_join, stream_pair_join

ROUTE_USD = ["DEPARTURE", "ARRIVAL", "CURRENCY"]
FLIGHT_ID, HOTEL_ID = ["flight_partition", "flight_offset"], ["hotel_partition", "hotel_offset"]


# --------------------------------------------------------------------------
# USD topics: average fare and cheapest trip


def avg_fare_summary(flights: DataFrame) -> DataFrame:
    """Sum and count of non-null fares per (DEPARTURE, ARRIVAL, CURRENCY)."""
    return flights.groupBy(*ROUTE_USD).agg(F.sum("PRICE_USD").alias("price_sum"),
                                           F.count("PRICE_USD").alias("price_count"))


def avg_fare_from_summary(summary: DataFrame) -> DataFrame:
    return summary.select("DEPARTURE", "ARRIVAL",
                          truncated_avg(F.col("price_sum"), F.col("price_count")).alias("AVERAGE_PRICE"),
                          "CURRENCY")


def avg_fare(flights: DataFrame) -> DataFrame:
    """Average fare per route and currency, truncated toward zero to an INT."""
    return avg_fare_from_summary(avg_fare_summary(flights))


def flight_usd_min(flights: DataFrame) -> DataFrame:
    return flights.groupBy(*ROUTE_USD).agg(F.min("PRICE_USD").alias("flight_min"))


def hotel_usd_min(hotels: DataFrame) -> DataFrame:
    return (hotels.filter(F.col("CITY").isNotNull())
            .groupBy("CITY").agg(F.min("PRICE_USD").alias("hotel_min")))


def cheapest_trip_from_summaries(flight_min: DataFrame, hotel_min: DataFrame) -> DataFrame:
    """Join the per-route and per-city minima; NULL price when a side has none."""
    j = flight_min.join(hotel_min, flight_min["ARRIVAL"] == hotel_min["CITY"], "inner")
    return j.select("DEPARTURE", "ARRIVAL",
                    (F.col("flight_min") + F.col("hotel_min")).alias("TOTAL_PRICE"), "CURRENCY")


def cheapest_trip(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Cheapest flight plus destination hotel ever quoted, per route and flight currency."""
    return cheapest_trip_from_summaries(flight_usd_min(flights), hotel_usd_min(hotels))


def trip_pairs(flights: DataFrame, hotels: DataFrame, stream_parts: int | None = None) -> DataFrame:
    """Every pairing of a USD flight fare with a hotel price in its arrival city.

    For streams, ``stream_parts`` says over how many tasks the flights of a city are spread; tables are split by their
    number of pairs.
    """
    f = flights.filter(F.col("ARRIVAL").isNotNull()).select(
        F.col("topic_partition").alias("flight_partition"), F.col("record_offset").alias("flight_offset"),
        "DEPARTURE", "ARRIVAL", "CURRENCY", F.col("PRICE_USD").alias("flight_price"))
    h = hotels.filter(F.col("CITY").isNotNull()).select(
        F.col("topic_partition").alias("hotel_partition"), F.col("record_offset").alias("hotel_offset"),
        F.col("CITY").alias("ARRIVAL"), F.col("PRICE_USD").alias("hotel_price"))
    if stream_parts:
        pairs = stream_pair_join(f, h, ["ARRIVAL"], FLIGHT_ID, stream_parts)
    else:
        pairs = pair_join(f, h, ["ARRIVAL"], FLIGHT_ID, HOTEL_ID)
    return pairs.select(
        "flight_partition", "flight_offset", "hotel_partition", "hotel_offset", "DEPARTURE", "ARRIVAL",
        "CURRENCY", "flight_price", "hotel_price",
        (F.col("flight_price") + F.col("hotel_price")).alias("TRIP_PRICE"))


def trip_pair_counts(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Pairs and priced pairs per route and currency, from per-side counts."""
    f = flights.groupBy(*ROUTE_USD).agg(F.count(F.lit(1)).alias("nf"), F.count("PRICE_USD").alias("pf"))
    h = (hotels.filter(F.col("CITY").isNotNull()).groupBy("CITY")
         .agg(F.count(F.lit(1)).alias("nh"), F.count("PRICE_USD").alias("ph")))
    return f.join(h, f["ARRIVAL"] == h["CITY"], "inner").select(
        *ROUTE_USD, (F.col("nf") * F.col("nh")).alias("pairs"),
        (F.col("pf") * F.col("ph")).alias("priced_pairs"))


# --------------------------------------------------------------------------
# Quote topics: daily trip prices


def with_arrival_date(flights: DataFrame) -> DataFrame:
    """ARRIVAL_DATE: the UTC day of the flight quote's update time."""
    return flights.withColumn("ARRIVAL_DATE", utc_date_of_ms("update_timestamp"))


def hotel_cities(hotels: DataFrame) -> DataFrame:
    """Hotel quotes with their city cut out of the packed key; NULL cities dropped."""
    return with_attributes(hotels).filter(F.col("city").isNotNull())


def flight_day_summary(flights: DataFrame) -> DataFrame:
    return (with_arrival_date(flights)
            .groupBy("departure", "arrival", "ARRIVAL_DATE")
            .agg(F.sum("price").alias("f_sum"), F.count("price").alias("f_n")))


def hotel_city_summary(hotels: DataFrame) -> DataFrame:
    """Sum and number of prices per city. The sum is the same in whatever order prices are added."""
    parts = hotel_cities(hotels).groupBy("city").agg(*sum_parts(F.col("price")), F.count("price").alias("h_n"))
    return parts.select("city", exact_sum().alias("h_sum"), "h_n")


def daily_trip_avg_from_summaries(flight_days: DataFrame, city_hotels: DataFrame) -> DataFrame:
    j = flight_days.join(city_hotels, flight_days["arrival"] == city_hotels["city"], "inner")
    return j.select(pair_mean(F.col("f_sum"), F.col("f_n"), F.col("h_sum"), F.col("h_n")).alias("TOTAL_PRICE"),
                    F.col("departure").alias("DEPARTURE"), F.col("arrival").alias("ARRIVAL"), "ARRIVAL_DATE")


def daily_trip_avg(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Mean flight-plus-hotel price per route and day of the flight quote."""
    return daily_trip_avg_from_summaries(flight_day_summary(flights), hotel_city_summary(hotels))


def daily_cheapest_trip(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Cheapest flight plus destination hotel per route and day of the flight quote."""
    f = (with_arrival_date(flights).groupBy("departure", "arrival", "ARRIVAL_DATE")
         .agg(F.min("price").alias("f_min")))
    h = hotel_cities(hotels).groupBy("city").agg(F.min("price").alias("h_min"))
    j = f.join(h, f["arrival"] == h["city"], "inner")
    return j.select((F.col("f_min").cast("double") + F.col("h_min")).alias("TOTAL_PRICE"),
                    F.col("departure").alias("DEPARTURE"), F.col("arrival").alias("ARRIVAL"),
                    "ARRIVAL_DATE")


def trip_avg_by_rating(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Pairs and mean trip price per route and hotel star rating."""
    f = flights.groupBy("departure", "arrival").agg(
        F.count(F.lit(1)).alias("f_c"), F.sum("price").alias("f_sum"), F.count("price").alias("f_n"))
    h = hotel_cities(hotels).groupBy("city", "rating").agg(
        F.count(F.lit(1)).alias("h_c"), *sum_parts(F.col("price")), F.count("price").alias("h_n")).withColumn("h_sum", exact_sum())
    j = f.join(h, f["arrival"] == h["city"], "inner")
    return j.select("departure", "arrival", "rating", (F.col("f_c") * F.col("h_c")).alias("pairs"),
                    pair_mean(F.col("f_sum"), F.col("f_n"), F.col("h_sum"), F.col("h_n")).alias("TOTAL_PRICE"))


def trip_pairs_packed_key(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Every pairing of a flight quote with a hotel quote of its arrival city."""
    f = flights.filter(F.col("arrival").isNotNull()).select(
        F.col("topic_partition").alias("flight_partition"), F.col("record_offset").alias("flight_offset"),
        "departure", "arrival", F.col("price").alias("f_price"))
    h = hotel_cities(hotels).select(
        F.col("topic_partition").alias("hotel_partition"), F.col("record_offset").alias("hotel_offset"),
        F.col("city").alias("arrival"), F.col(KEY).alias("hotel_key"), F.col("price").alias("h_price"))
    return pair_join(f, h, ["arrival"], FLIGHT_ID, HOTEL_ID).select(
        "flight_partition", "flight_offset", "hotel_partition", "hotel_offset", "departure", "arrival",
        "hotel_key", (F.col("f_price").cast("double") + F.col("h_price")).alias("trip_price"))


def cheapest_trip_details(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Cheapest flight plus hotel per route, naming every flight and hotel achieving it.

    A pair reaches ``min(f) + min(h)`` exactly when the flight quotes the
    route's lowest fare and the hotel its city's lowest price, so only those
    tied minima are paired: first reduced to distinct (route, flight) and
    (city, hotel) rows by partial aggregation, then ranked per group.
    """
    f = (flights.filter(F.col("price").isNotNull() & F.col("arrival").isNotNull())
         .groupBy("departure", "arrival", "airline", "flightno").agg(F.min("price").alias("f_price")))
    f = (f.withColumn("_best", F.min("f_price").over(Window.partitionBy("departure", "arrival")))
         .filter(F.col("f_price") == F.col("_best")).drop("_best"))
    h = (hotel_cities(hotels).filter(F.col("price").isNotNull())
         .groupBy("city", KEY).agg(F.min("price").alias("h_price")))
    h = (h.withColumn("_best", F.min("h_price").over(Window.partitionBy("city")))
         .filter(F.col("h_price") == F.col("_best")).drop("_best"))
    return f.join(h, f["arrival"] == h["city"], "inner").select(
        "departure", "arrival", "airline", "flightno", KEY,
        (F.col("f_price").cast("double") + F.col("h_price")).alias("trip_price"))


def flight_date(flight_time: str) -> Column:
    """The calendar date of a flight's local time; NULL unless that is a real date and time."""
    real = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"
    return F.when(F.col(flight_time).rlike(real),
                  F.try_to_timestamp(F.substring(flight_time, 1, 10), F.lit("yyyy-MM-dd")).cast("date"))


def fare_by_days_ahead(flights: DataFrame) -> DataFrame:
    """Fares per route, currency and number of days between the message and the flight, NULL if FLIGHTTIME isn't a time."""
    return (flights.withColumn("days_ahead", F.datediff(flight_date("FLIGHTTIME"), utc_date_of_ts("record_ts")))
            .groupBy(*ROUTE_USD, "days_ahead").agg(
                F.count(F.lit(1)).alias("quotes"), F.min("PRICE_USD").alias("low_price"),
                truncated_avg(F.sum("PRICE_USD"), F.count("PRICE_USD")).alias("AVERAGE_PRICE")))
