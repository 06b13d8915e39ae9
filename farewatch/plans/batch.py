"""Batch jobs over the stored feeds in ``data_dir``.

Every job reads whole tables, decodes them with the declared schemas and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farewatch.operators import hotels as hotel_ops
from farewatch.operators import pricing, quality, quotes, routes, transforms, trip_table, trips, upserts
from farewatch.operators import booking, price_history, standing
from farewatch.operators.forecast import fare_forecast as _fare_forecast
from farewatch.operators.forecast import forecast_accuracy
from farewatch.session import run_folder
from farewatch.sinks.messages import encode_appends, encode_upserts, read_messages, write_messages
from farewatch.sources.decode import (FEEDS, FLIGHT_QUOTES, FLIGHT_USD, HOTEL_QUOTES, HOTEL_USD,
                                      bad_messages, decode_records)
from farewatch.sources.tables import QUOTE_TABLES, UPSERT_TABLE, WORDS_SCHEMA, read_records, read_table


ROUTE_PRICE = ("departure", "arrival", "currency", "price")


def decoded(spark: SparkSession, data_dir: str, feed: str, extra: tuple[str, ...] = (),
            dedup: bool = True, fields: tuple[str, ...] | None = None) -> DataFrame:
    """A decoded feed (``flight_usd``, ``hotel_usd``, ``flight_quotes`` or ``hotel_quotes``)."""
    spec = FEEDS[feed]
    return decode_records(read_records(spark, data_dir, spec.table), spec, extra, dedup, fields)


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


# ---- decoding and feed health ----------------------------------------------------------

def _decode_feed(spark: SparkSession, data_dir: str, feed: str, quarantine: str | None) -> DataFrame:
    """A decoded feed; with ``quarantine``, its bad messages are written to that new folder with their reasons."""
    if quarantine:
        bad_messages(read_records(spark, data_dir, FEEDS[feed].table), FEEDS[feed]).write.parquet(quarantine)
    return decoded(spark, data_dir, feed)


def decode_flight_usd(spark, data_dir, quarantine: str | None = None):
    return _decode_feed(spark, data_dir, "flight_usd", quarantine)


def decode_hotel_usd(spark, data_dir, quarantine: str | None = None):
    return _decode_feed(spark, data_dir, "hotel_usd", quarantine)


def decode_flight_quotes(spark, data_dir, quarantine: str | None = None):
    return _decode_feed(spark, data_dir, "flight_quotes", quarantine)


def decode_hotel_quotes(spark, data_dir, quarantine: str | None = None):
    return _decode_feed(spark, data_dir, "hotel_quotes", quarantine)


def quarantine_messages(spark, data_dir):
    """Every undecodable message of the four quote topics, with its reason."""
    return _union([bad_messages(read_records(spark, data_dir, s.table), s) for s in FEEDS.values()])


def feed_quality_report(spark, data_dir):
    """Stored rows, messages, decode outcomes and resent messages per quote topic."""
    return _union([quality.quality_report(read_records(spark, data_dir, s.table), s) for s in FEEDS.values()])


def feed_schema_drift(spark, data_dir):
    """Undeclared fields, unexpected types and missing fields per quote topic and day."""
    return _union([quality.schema_drift(read_records(spark, data_dir, s.table), s) for s in FEEDS.values()])


def hourly_feed_volume(spark, data_dir):
    """Records and stored rows per topic and UTC hour."""
    return _union([quality.hourly_volume(read_records(spark, data_dir, t), t)
                   for t in (*QUOTE_TABLES, UPSERT_TABLE)])


def feed_lag_stats(spark, data_dir):
    """Delivery lag quantiles per quote topic and UTC day of arrival."""
    return _union([quality.lag_stats(decoded(spark, data_dir, s.name, extra=("record_ts",)), s.table)
                   for s in (FLIGHT_QUOTES, HOTEL_QUOTES)])


def feed_schemas(spark, data_dir):
    """The declared columns of the four decoded feeds, in order, from the decoded DataFrames."""
    rows = []
    for spec in FEEDS.values():
        fields = decoded(spark, data_dir, spec.name).schema.fields[2:]
        if spec in (FLIGHT_USD, HOTEL_USD):
            fields = [*fields, T.StructField("proctime", T.TimestampType())]
        rows += [(spec.name, i + 1, f.name, f.dataType.simpleString(), True) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "feed string, position int, column_name string, data_type string, "
                                       "nullable boolean")


def register_feeds(spark: SparkSession, data_dir: str) -> None:
    """Register the decoded feeds as temporary views named after the feeds."""
    for name in FEEDS:
        decoded(spark, data_dir, name).drop("topic_partition", "record_offset").createOrReplaceTempView(name)


HOTEL_LOW_PRICES_SQL = ("SELECT CITY, COUNT(*) AS quotes, MIN(PRICE_USD) AS low_price "
                        "FROM hotel_usd GROUP BY CITY")


def sql_over_feeds(spark, data_dir, statement: str = HOTEL_LOW_PRICES_SQL):
    """Run a caller's SQL statement over the decoded feeds registered by name."""
    register_feeds(spark, data_dir)
    return spark.sql(statement)


def stamp_processing_time(spark, data_dir):
    """Decoded USD flight fares with the processing time of the run."""
    return decoded(spark, data_dir, "flight_usd").withColumn("proctime", F.current_timestamp())


# ---- listing and transforms -------------------------------------------------------------

def quote_listing(spark, data_dir):
    return quotes.listing(decoded(spark, data_dir, "flight_quotes"))


def words(spark, data_dir):
    df = read_table(spark, data_dir, "words")
    return df.select(*[df[f.name].cast(f.dataType) for f in WORDS_SCHEMA.fields])


def even_upper(spark, data_dir):
    return transforms.even_upper(words(spark, data_dir))


def user_function_even_upper(spark, data_dir, predicate=transforms.even_id, mapper=transforms.upper_word,
                             schema: str = "id bigint, word string"):
    return transforms.apply_row_functions(words(spark, data_dir), predicate, mapper, schema)


# ---- USD topics --------------------------------------------------------------------------

def avg_fare(spark, data_dir):
    return pricing.avg_fare(decoded(spark, data_dir, "flight_usd",
                                    fields=("DEPARTURE", "ARRIVAL", "CURRENCY", "PRICE_USD")))


def fare_by_days_ahead(spark, data_dir):
    return pricing.fare_by_days_ahead(decoded(spark, data_dir, "flight_usd", extra=("record_ts",)))


def cheapest_trip(spark, data_dir):
    return pricing.cheapest_trip(decoded(spark, data_dir, "flight_usd", dedup=False),
                                 decoded(spark, data_dir, "hotel_usd", dedup=False))


def trip_pairs(spark, data_dir):
    return pricing.trip_pairs(decoded(spark, data_dir, "flight_usd"), decoded(spark, data_dir, "hotel_usd"))


def cheapest_trip_history(spark, data_dir):
    """When each route's cheapest trip was first known, and each time it fell."""
    return price_history.cheapest_trip_history(
        decoded(spark, data_dir, "flight_usd", extra=("record_ts",), dedup=False),
        decoded(spark, data_dir, "hotel_usd", extra=("record_ts",), dedup=False))


def trip_pair_counts(spark, data_dir):
    return pricing.trip_pair_counts(decoded(spark, data_dir, "flight_usd"), decoded(spark, data_dir, "hotel_usd"))


# ---- quote topics: trips -------------------------------------------------------------------

def daily_trip_avg(spark, data_dir):
    return pricing.daily_trip_avg(decoded(spark, data_dir, "flight_quotes"),
                                  decoded(spark, data_dir, "hotel_quotes"))


def daily_cheapest_trip(spark, data_dir):
    return pricing.daily_cheapest_trip(decoded(spark, data_dir, "flight_quotes", dedup=False),
                                       decoded(spark, data_dir, "hotel_quotes", dedup=False))


def trip_avg_by_rating(spark, data_dir):
    return pricing.trip_avg_by_rating(decoded(spark, data_dir, "flight_quotes"),
                                      decoded(spark, data_dir, "hotel_quotes"))


def trip_pairs_packed_key(spark, data_dir):
    return pricing.trip_pairs_packed_key(decoded(spark, data_dir, "flight_quotes"),
                                         decoded(spark, data_dir, "hotel_quotes"))


def hot_city_pairs(spark, data_dir):
    """Every flight quote with every hotel of its arrival city at the price known at that moment."""
    return price_history.known_price_pairs(
        decoded(spark, data_dir, "flight_quotes", extra=("record_ts",), fields=ROUTE_PRICE),
        decoded(spark, data_dir, "hotel_quotes", extra=("record_ts",), fields=(hotel_ops.KEY, "price")))


def cheapest_trip_details(spark, data_dir):
    return pricing.cheapest_trip_details(decoded(spark, data_dir, "flight_quotes", dedup=False),
                                         decoded(spark, data_dir, "hotel_quotes", dedup=False))


# ---- quote topics: flights -------------------------------------------------------------------

def quote_dates(spark, data_dir):
    return quotes.quote_dates(decoded(spark, data_dir, "flight_quotes"))


def route_fare_stats(spark, data_dir):
    return quotes.route_fare_stats(decoded(spark, data_dir, "flight_quotes", fields=("airline", "flightno", *ROUTE_PRICE)))


def cheapest_flight_per_route(spark, data_dir):
    return quotes.cheapest_flight_per_route(decoded(spark, data_dir, "flight_quotes", dedup=False))


def latest_quote_per_flight(spark, data_dir):
    return quotes.latest_quote_per_flight(decoded(spark, data_dir, "flight_quotes", extra=("record_ts",),
                                                  dedup=False))


def dedup_flight_quotes(spark, data_dir):
    return quotes.dedup_quotes(decoded(spark, data_dir, "flight_quotes", extra=("record_ts",), dedup=False))


def fare_standing(spark, data_dir):
    """How many quotes of its route were cheaper than each quote, or as cheap, in the 30 days before it."""
    return standing.fare_standing(dedup_flight_quotes(spark, data_dir))


def book_or_wait(spark, data_dir):
    """The chance that each quote's route is cheaper on average in the week after it."""
    return booking.book_or_wait(dedup_flight_quotes(spark, data_dir))


def currency_mix_per_route(spark, data_dir):
    return quotes.currency_mix(decoded(spark, data_dir, "flight_quotes", fields=ROUTE_PRICE))


def fare_rollup(spark, data_dir):
    return quotes.fare_rollup(decoded(spark, data_dir, "flight_quotes"))


def reopened_days(spark, data_dir):
    return quotes.reopened_days(decoded(spark, data_dir, "flight_quotes", extra=("record_ts",)))


def fare_histogram(spark, data_dir):
    return quotes.fare_histogram(decoded(spark, data_dir, "flight_quotes", fields=("currency", "price")))


def airline_fare_summary(spark, data_dir):
    return quotes.airline_fare_summary(decoded(spark, data_dir, "flight_quotes"))


def price_change_events(spark, data_dir):
    return quotes.price_change_events(decoded(spark, data_dir, "flight_quotes", extra=("record_ts",),
                                              dedup=False))


def daily_route_fares(spark, data_dir):
    return quotes.daily_route_fares(decoded(spark, data_dir, "flight_quotes"))


def top_cheapest_routes(spark, data_dir):
    return quotes.top_cheapest_routes(decoded(spark, data_dir, "flight_quotes"))


def sliding_avg_fare_window(spark, data_dir):
    return quotes.sliding_avg_fare(decoded(spark, data_dir, "flight_quotes"))


def flight_quote_sessions(spark, data_dir):
    return quotes.quote_sessions(decoded(spark, data_dir, "flight_quotes", fields=(*quotes.FLIGHT, "price", "update_timestamp")))


def approx_fare_quantiles(spark, data_dir):
    return quotes.approx_fare_quantiles(decoded(spark, data_dir, "flight_quotes", fields=ROUTE_PRICE))


def approx_distinct_flights(spark, data_dir):
    return quotes.approx_distinct_flights(decoded(spark, data_dir, "flight_quotes"))


def cheapest_connections(spark, data_dir):
    return routes.cheapest_connections(decoded(spark, data_dir, "flight_quotes", dedup=False))


def fare_forecast(spark, data_dir):
    return _fare_forecast(decoded(spark, data_dir, "flight_quotes"))


def fare_forecast_accuracy(spark, data_dir):
    """Errors of the daily fare forecast by the number of quotes that a route had to learn from."""
    return forecast_accuracy(decoded(spark, data_dir, "flight_quotes", fields=(*ROUTE_PRICE, "update_timestamp")))


# ---- places ------------------------------------------------------------------------------------

def _arrival_counts(spark, data_dir):
    return (decoded(spark, data_dir, "flight_quotes").filter(F.col("arrival").isNotNull())
            .groupBy("arrival").agg(F.count(F.lit(1)).alias("quotes")))


def _city_counts(spark, data_dir):
    return (hotel_ops.with_attributes(decoded(spark, data_dir, "hotel_quotes"))
            .filter(F.col("city").isNotNull()).groupBy("city")
            .agg(F.count(F.lit(1)).alias("quotes"), F.countDistinct("hotel_name").alias("hotels")))


def unmatched_arrivals(spark, data_dir):
    """Arrival places no hotel city matches: their quotes never reach a trip price."""
    cities = _city_counts(spark, data_dir).select("city")
    a = _arrival_counts(spark, data_dir)
    return a.join(cities, a["arrival"] == cities["city"], "left_anti")


def unmatched_hotel_cities(spark, data_dir):
    """Hotel cities no flight arrives at."""
    arrivals = _arrival_counts(spark, data_dir).select("arrival")
    c = _city_counts(spark, data_dir)
    return c.join(arrivals, c["city"] == arrivals["arrival"], "left_anti")


def city_spelling_mismatches(spark, data_dir):
    """Arrival and city texts that differ but name the same place once normalised.

    The Python normaliser runs on the distinct texts only (places, not quotes).
    """
    from farewatch.functions.columns import normal_form_udf
    from farewatch.session import ship_package

    ship_package(spark)
    a = _arrival_counts(spark, data_dir).withColumnRenamed("quotes", "flight_quotes")
    c = _city_counts(spark, data_dir).select(F.col("city").alias("hotel_city"),
                                             F.col("quotes").alias("hotel_quotes"))
    a = a.withColumn("_n", normal_form_udf("arrival"))
    c = c.withColumn("_n2", normal_form_udf("hotel_city"))
    j = a.join(c, (a["_n"] == c["_n2"]) & (a["arrival"] != c["hotel_city"]), "inner")
    return j.select("arrival", "hotel_city", "flight_quotes", "hotel_quotes")


def place_directory(spark, data_dir):
    """Every spelling of a place in the four quote topics, with the place's most mentioned one.

    Spellings that are equal without white space, case and the way accents are composed name one place.
    """
    from farewatch.functions.columns import normal_form_udf
    from farewatch.session import ship_package

    ship_package(spark)
    flights = _union([decoded(spark, data_dir, feed, fields=ends).select(F.explode(F.array(*ends)).alias("spelling"))
                      for feed, ends in (("flight_usd", ("DEPARTURE", "ARRIVAL")), ("flight_quotes", ("departure", "arrival")))])
    hotels = decoded(spark, data_dir, "hotel_usd", fields=("CITY",)).select(F.col("CITY").alias("spelling")).unionByName(
        hotel_ops.with_attributes(decoded(spark, data_dir, "hotel_quotes", fields=(hotel_ops.KEY,)))
        .select(F.col("city").alias("spelling")))
    spellings = (flights.withColumn("flight", F.lit(1)).unionByName(hotels, allowMissingColumns=True)
                 .filter("spelling is not null").groupBy("spelling")
                 .agg(F.count("flight").alias("flight_mentions"), F.count("*").alias("mentions"))
                 .withColumn("place", F.replace(normal_form_udf("spelling"), F.lit(" "), F.lit("")))
                 .filter("place != ''"))
    main = spellings.groupBy("place").agg(F.min(F.struct(-F.col("mentions"), "spelling")).getField("spelling").alias("main_name"))
    return spellings.join(main, "place").select("spelling", "main_name", "flight_mentions",
                                                (F.col("mentions") - F.col("flight_mentions")).alias("hotel_mentions"))


# ---- hotels ------------------------------------------------------------------------------------

def hotel_attributes(spark, data_dir):
    return hotel_ops.attributes(decoded(spark, data_dir, "hotel_quotes"))


def hotel_price_by_city_rating(spark, data_dir):
    return hotel_ops.price_by_city_rating(decoded(spark, data_dir, "hotel_quotes"))


def breakfast_premium(spark, data_dir):
    return hotel_ops.breakfast_premium(decoded(spark, data_dir, "hotel_quotes"))


def cheapest_hotel_per_city(spark, data_dir):
    return hotel_ops.cheapest_hotel_per_city(decoded(spark, data_dir, "hotel_quotes", dedup=False))


def cheapest_return_trip(spark, data_dir):
    """Cheapest flight out, flight back and hotel nights, per route and length of stay, and when to leave."""
    return trips.cheapest_return_trip(decoded(spark, data_dir, "flight_usd", dedup=False), decoded(spark, data_dir, "hotel_usd", dedup=False))


def withdraw_quotes(spark, data_dir, start: str = "2026-02-10 00:00:00", end: str = "2026-02-11 00:00:00", destination: str | None = None):
    """Corrections of the daily trip prices after taking back all quotes stored from ``start`` until before ``end`` (UTC), which
    are published to ``destination`` as keyed upserts and deletes."""
    withdrawn = (F.col("record_ts") >= F.lit(upserts.as_instant(start))) & (F.col("record_ts") < F.lit(upserts.as_instant(end)))
    path = run_folder(spark, "withdraw_quotes")
    trips.withdrawal(decoded(spark, data_dir, "flight_quotes", extra=("record_ts",)),
                     decoded(spark, data_dir, "hotel_quotes", extra=("record_ts",)), withdrawn).write.parquet(path)
    rows = spark.read.parquet(path)
    messages = encode_upserts(rows.withColumnRenamed("new_price", "TOTAL_PRICE"), trips.TRIP_DAY, ["TOTAL_PRICE", *trips.TRIP_DAY], deleted=F.col("op") == "delete")
    publish(messages, destination, spark, "withdraw_quotes-messages")
    return rows


# ---- upsert topic -------------------------------------------------------------------------------

def upsert_log(spark, data_dir):
    return read_records(spark, data_dir, UPSERT_TABLE)


def upsert_latest(spark, data_dir, table: str | None = None):
    """The latest value per key after merging the upsert topic into the stored table in the folder ``table``."""
    return upserts.merge_log(spark, table or run_folder(spark, "upsert_latest"), upsert_log(spark, data_dir))


def trip_price_table(spark, data_dir, table: str | None = None):
    """The stored table of daily trip prices in the folder ``table`` after merging the upsert topic into it."""
    table = table or run_folder(spark, "trip_price_table")
    trip_table.merge_load(spark, table, upsert_log(spark, data_dir))
    return trip_table.read_table(spark, table)


def trip_topic_audit(spark, data_dir):
    """Published daily trip prices against those computed from the quotes."""
    return trip_table.audit(trip_price_table(spark, data_dir), daily_trip_avg(spark, data_dir))


def upsert_as_of(spark, data_dir, moment: str | datetime = "2026-02-15 00:00:00"):
    return upserts.upsert_table_as_of(upsert_log(spark, data_dir), moment)


def upsert_snapshot_diff(spark, data_dir, t1: str = "2026-02-01 00:00:00", t2: str = "2026-03-01 00:00:00"):
    log = upsert_log(spark, data_dir)
    return upserts.snapshot_diff(upserts.upsert_table_as_of(log, t1), upserts.upsert_table_as_of(log, t2))


def upsert_log_changelog(spark, data_dir):
    return upserts.changelog(upsert_log(spark, data_dir))


# ---- published messages --------------------------------------------------------------------------

def publish(df: DataFrame, destination: str | None, spark: SparkSession, name: str,
            fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Write messages to ``destination`` (a fresh run folder when None) and return them as written."""
    dest = destination or run_folder(spark, name)
    write_messages(df, dest, fmt, options)
    return read_messages(spark, dest) if fmt != "kafka" else df


def avg_fare_messages(spark, data_dir, destination: str | None = None):
    rows = avg_fare(spark, data_dir)
    msgs = encode_upserts(rows, pricing.ROUTE_USD, ["DEPARTURE", "ARRIVAL", "AVERAGE_PRICE", "CURRENCY"])
    return publish(msgs, destination, spark, "avg_fare_messages")


def cheapest_trip_messages(spark, data_dir, destination: str | None = None):
    rows = cheapest_trip(spark, data_dir)
    msgs = encode_upserts(rows, pricing.ROUTE_USD, ["DEPARTURE", "ARRIVAL", "TOTAL_PRICE", "CURRENCY"])
    return publish(msgs, destination, spark, "cheapest_trip_messages")


def daily_trip_messages(spark, data_dir, destination: str | None = None):
    rows = daily_trip_avg(spark, data_dir)
    msgs = encode_upserts(rows, ["DEPARTURE", "ARRIVAL", "ARRIVAL_DATE"],
                          ["TOTAL_PRICE", "DEPARTURE", "ARRIVAL", "ARRIVAL_DATE"])
    return publish(msgs, destination, spark, "daily_trip_messages")


def append_messages(spark, data_dir, destination: str | None = None):
    msgs = encode_appends(decoded(spark, data_dir, "flight_quotes"), FLIGHT_QUOTES.field_names,
                          ids=["topic_partition", "record_offset"])
    return publish(msgs, destination, spark, "append_messages")
