"""Continuous jobs over record streams.

Each ``start_*`` function takes record streams (from files or from the bus),
an output folder and a checkpoint folder, and starts the streaming queries
of one job; the caller picks the trigger. Progress lives in the checkpoint,
so a stopped job resumes where it stopped: the source offsets, the state
stores (RocksDB) and the per-batch outputs written with overwrite make every
trigger exactly-once on the written tables.

Design notes
------------
* Trip prices (cheapest and daily mean) cannot be streamed as a join of two
  unbounded streams followed by an aggregate. Each side is summarised by key,
  and the small summaries are joined per trigger.
* Records that the source repeats are told by one bit per offset, and sums,
  counts and both sides of joins lie in stored tables by key, of which a
  trigger touches what its own rows belong to (``farewatch.streaming.state``).
* Nothing expires and no watermark drops data, except in the explicitly
  bounded ``start_late_quote_windows``.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farewatch.functions.columns import SUM_PARTS, epoch_ms_ts, exact_sum, sum_parts, utc_date_of_ts
from farewatch.operators import pricing, quotes
from farewatch.operators.hotels import KEY
from farewatch.operators.keyed_table import KeyedTable
from farewatch.session import path_exists
from farewatch.sources.decode import (BAD_VALUE, DECODED, FEEDS_BY_TABLE, FLIGHT_QUOTES, FLIGHT_USD,
                                      HOTEL_QUOTES, HOTEL_USD, NOT_OBJECT, FeedSpec, parse_messages)
from farewatch.sources.tables import RECORD_ID, RECORD_ORDER
from farewatch.streaming.publish import (SnapshotPublisher, UpsertPublisher, batch_path,
                                         changelog_rows)
from farewatch.streaming.sources import decoded_stream
from farewatch.streaming.state import NewRecords, add_sums

Trigger = dict


def start_query(df: DataFrame, name: str, checkpoint: str, trigger: Trigger, mode: str = "append",
           handler=None, path: str | None = None, partition_by: list[str] | None = None) -> StreamingQuery:
    w = (df.writeStream.queryName(name).outputMode(mode)
         .option("checkpointLocation", f"{checkpoint}/{name}").trigger(**trigger))
    if handler is not None:
        return w.foreachBatch(handler).start()
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.format("parquet").start(path)


def start_quarantine(records: DataFrame, spec: FeedSpec, out: str, checkpoint: str,
                     trigger: Trigger, dedup: bool = True) -> StreamingQuery:
    """Append every undecodable message of a stream, with its reason, to ``out``."""
    bad = parse_messages(records, spec, keep=[*RECORD_ID, "payload"]).filter(F.col("outcome") != DECODED)
    if dedup:  # the state holds bad messages only
        bad = bad.dropDuplicates(RECORD_ID)
    bad = bad.select(
        F.lit(spec.table).alias("topic"), *RECORD_ID, F.col("outcome").alias("reason"), "payload")
    return start_query(bad, f"quarantine_{spec.name}", checkpoint, trigger, path=out)


def feed_rows(records: DataFrame, spec: FeedSpec, fields: list[str] | None = None) -> DataFrame:
    """Decoded ``fields`` (default: all) of every message with its ``topic`` and ``outcome``, and the text of bad ones."""
    parsed = parse_messages(records, spec, keep=[*RECORD_ID, "payload"])
    text = F.when(F.col("outcome") != DECODED, F.col("payload")).alias("payload")
    return parsed.select(F.lit(spec.table).alias("topic"), *RECORD_ID, *(fields or spec.field_names), "outcome", text)


def start_quote_listing(records: DataFrame, out: str, checkpoint: str, trigger: Trigger,
                        dedup: bool = True) -> list[StreamingQuery]:
    """Append each decoded flight quote as it arrives; quarantine the rest."""
    def append(new: DataFrame, batch_id: int) -> None:
        quotes.listing(new).write.mode("overwrite").parquet(batch_path(f"{out}/listing", batch_id))

    handler = NewRecords(records.sparkSession, f"{out}/state", append, dedup, f"{out}/quarantine")
    return [start_query(feed_rows(records, FLIGHT_QUOTES), "quote_listing", checkpoint, trigger, handler=handler)]


def _fare_sums(records: DataFrame, out: str) -> KeyedTable:
    return KeyedTable(records.sparkSession, f"{out}/state/fares",
                      "DEPARTURE string, ARRIVAL string, CURRENCY string, price_sum bigint, price_count bigint", pricing.ROUTE_USD)


def start_avg_fare(records: DataFrame, out: str, checkpoint: str, trigger: Trigger,
                   dedup: bool = True, **publish) -> list[StreamingQuery]:
    """Running average fare per route and currency, published as keyed upserts."""
    sums = _fare_sums(records, out)
    publisher = UpsertPublisher(out, pricing.ROUTE_USD, ["DEPARTURE", "ARRIVAL", "AVERAGE_PRICE", "CURRENCY"], **publish)

    def update(new: DataFrame, batch_id: int) -> None:
        publisher.publish(pricing.avg_fare_from_summary(add_sums(sums, pricing.avg_fare_summary(new), batch_id)), batch_id)

    handler = NewRecords(records.sparkSession, f"{out}/state", update, dedup, f"{out}/quarantine")
    return [start_query(feed_rows(records, FLIGHT_USD), "avg_fare", checkpoint, trigger, handler=handler)]


def start_avg_fare_changelog(records: DataFrame, out: str, checkpoint: str, trigger: Trigger,
                             dedup: bool = True, show: bool = False) -> StreamingQuery:
    """The running average fare as a printed changelog: +I for a new group, -U (old row) and +U for each revision."""
    spark, sums = records.sparkSession, _fare_sums(records, out)

    def log(new: DataFrame, batch_id: int) -> None:
        changed = add_sums(sums, pricing.avg_fare_summary(new), batch_id)
        old = sums.matching(changed, before=batch_id)
        path = batch_path(f"{out}/changelog", batch_id)
        rows = changelog_rows(pricing.avg_fare_from_summary(changed), pricing.avg_fare_from_summary(old), pricing.ROUTE_USD)
        rows.write.mode("overwrite").parquet(path)
        if show:
            spark.read.parquet(path).show(truncate=False)

    handler = NewRecords(spark, f"{out}/state", log, dedup, f"{out}/quarantine")
    return start_query(feed_rows(records, FLIGHT_USD), "avg_fare_changelog", checkpoint, trigger, handler=handler)


def tagged_union(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    return flights.unionByName(hotels, allowMissingColumns=True)


def start_cheapest_trip(flight_records: DataFrame, hotel_records: DataFrame, out: str, checkpoint: str,
                        trigger: Trigger, dedup: bool = True, **publish) -> list[StreamingQuery]:
    """Cheapest trip per route and currency, maintained from both streams as upserts.

    One streaming aggregate keeps the minimum per flight route and per hotel
    city; each trigger joins the two summaries and publishes changed routes.
    Repeated records don't change a minimum and need no state of their own.
    """
    f = decoded_stream(flight_records, FLIGHT_USD, dedup=False).select(
        F.lit("f").alias("side"), "DEPARTURE", "ARRIVAL", "CURRENCY", F.col("PRICE_USD").alias("price"))
    h = decoded_stream(hotel_records, HOTEL_USD, dedup=False).filter(F.col("CITY").isNotNull()).select(
        F.lit("h").alias("side"), F.col("CITY").alias("ARRIVAL"), F.col("PRICE_USD").alias("price"))
    summary = (tagged_union(f, h).groupBy("side", "DEPARTURE", "ARRIVAL", "CURRENCY")
               .agg(F.min("price").alias("low")))

    def combine(s: DataFrame) -> DataFrame:
        fm = s.filter(F.col("side") == "f").select("DEPARTURE", "ARRIVAL", "CURRENCY",
                                                   F.col("low").alias("flight_min"))
        hm = s.filter(F.col("side") == "h").select(F.col("ARRIVAL").alias("CITY"),
                                                   F.col("low").alias("hotel_min"))
        return pricing.cheapest_trip_from_summaries(fm, hm)

    handler = SnapshotPublisher(out, pricing.ROUTE_USD, ["DEPARTURE", "ARRIVAL", "TOTAL_PRICE", "CURRENCY"],
                                combine, **publish)
    return [start_query(summary, "cheapest_trip", checkpoint, trigger, "complete", handler),
            start_quarantine(flight_records, FLIGHT_USD, f"{out}/quarantine/flight_usd", checkpoint, trigger, dedup),
            start_quarantine(hotel_records, HOTEL_USD, f"{out}/quarantine/hotel_usd", checkpoint, trigger, dedup)]


def start_daily_trip_avg(flight_records: DataFrame, hotel_records: DataFrame, out: str, checkpoint: str,
                         trigger: Trigger, dedup: bool = True, **publish) -> list[StreamingQuery]:
    """Daily mean trip price per route, maintained from both streams as upserts.

    Stored are a sum and count per route and day and per hotel city. An old flight quote reopens its day; a new hotel
    quote revises every day of every route to its city. A trigger computes and publishes those, and only those.
    """
    spark = flight_records.sparkSession
    route_day = ["departure", "arrival", "ARRIVAL_DATE"]
    flights = KeyedTable(spark, f"{out}/state/flights", "departure string, arrival string, ARRIVAL_DATE date, f_sum bigint, "
                         "f_n bigint", route_day, by=["arrival"])
    hotels = KeyedTable(spark, f"{out}/state/hotels", "city string, " + "".join(f"{name} {kind}, " for name, kind in SUM_PARTS.items())
                        + "h_n bigint", ["city"], buckets=4)
    publisher = UpsertPublisher(out, ["DEPARTURE", "ARRIVAL", "ARRIVAL_DATE"],
                                ["TOTAL_PRICE", "DEPARTURE", "ARRIVAL", "ARRIVAL_DATE"], **publish)

    def update(new: DataFrame, batch_id: int) -> None:
        f = new.filter(F.col("topic") == FLIGHT_QUOTES.table)
        h = pricing.hotel_cities(new.filter(F.col("topic") == HOTEL_QUOTES.table).withColumn("price", F.col("hotel_price")))
        f_changed = add_sums(flights, pricing.flight_day_summary(f.filter("arrival is not null")), batch_id)
        h_changed = add_sums(hotels, h.groupBy("city").agg(*sum_parts(F.col("price")), F.count("price").alias("h_n")), batch_id)
        # Routes and days with new flights, and all those to cities with new hotel prices.
        to_cities = flights.read(near=h_changed.select(F.col("city").alias("arrival"))).join(
            h_changed.select(F.col("city").alias("arrival")), "arrival", "left_semi")
        concerned = f_changed.unionByName(to_cities).distinct()
        prices = hotels.read(near=concerned.select(F.col("arrival").alias("city")))
        publisher.publish(pricing.daily_trip_avg_from_summaries(concerned, prices.withColumn("h_sum", exact_sum())), batch_id)

    f = feed_rows(flight_records, FLIGHT_QUOTES, ["departure", "arrival", "price", "update_timestamp"])
    h = feed_rows(hotel_records, HOTEL_QUOTES, [KEY, "price"]).withColumnRenamed("price", "hotel_price")
    handler = NewRecords(spark, f"{out}/state", update, dedup, f"{out}/quarantine")
    return [start_query(tagged_union(f, h), "daily_trip_avg", checkpoint, trigger, handler=handler)]


def start_trip_pairs(flight_records: DataFrame, hotel_records: DataFrame, out: str, checkpoint: str,
                     trigger: Trigger, dedup: bool = True, buckets: int = 32) -> StreamingQuery:
    """Append each flight-hotel pair once both messages have arrived (both sides kept, no expiry).

    Both sides are stored in ``buckets`` by city. A trigger joins new flights with all hotels of their cities, and earlier
    flights with new hotels; the work of a common city is split by its number of pairs.
    """
    spark = flight_records.sparkSession
    sides = [(FLIGHT_USD, "ARRIVAL", f"{out}/state/flights"), (HOTEL_USD, "CITY", f"{out}/state/hotels")]

    def earlier(path: str, schema, near: DataFrame, batch_id: int) -> DataFrame:
        touched = [b for b, in near.select("bucket").distinct().collect()]
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        stored = spark.read.schema(T.StructType([*schema, T.StructField("batch_id", T.LongType())])).parquet(path)
        return stored.filter((F.col("batch_id") < batch_id) & F.col("bucket").isin(touched)).drop("batch_id")

    def pair(new: DataFrame, batch_id: int) -> None:
        f, h = (new.filter((F.col("topic") == spec.table) & F.col(city).isNotNull())
                .withColumn("bucket", F.pmod(F.xxhash64(city), F.lit(buckets)).cast("int")) for spec, city, _ in sides)
        for rows, (_, _, path) in zip((f, h), sides):
            rows.write.mode("overwrite").partitionBy("bucket").parquet(batch_path(path, batch_id))
        old_f, old_h = earlier(sides[0][2], f.schema, h, batch_id), earlier(sides[1][2], h.schema, f, batch_id)
        pairs = pricing.trip_pairs(f, h.unionByName(old_h)).unionByName(pricing.trip_pairs(old_f, h))
        pairs.write.mode("overwrite").parquet(batch_path(f"{out}/pairs", batch_id))

    f, h = feed_rows(flight_records, FLIGHT_USD), feed_rows(hotel_records, HOTEL_USD)
    handler = NewRecords(spark, f"{out}/state", pair, dedup, f"{out}/quarantine")
    return start_query(tagged_union(f, h), "trip_pairs", checkpoint, trigger, handler=handler)


def start_upsert_latest(log_records: DataFrame, out: str, checkpoint: str, trigger: Trigger) -> StreamingQuery:
    """Keep the current record per key of an upsert topic; deletes are kept as NULL values."""
    state = (log_records.filter(F.col("msg_key").isNotNull()).groupBy("msg_key")
             .agg(F.max(F.struct(*RECORD_ORDER, "payload")).alias("_cur")))

    def handler(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("msg_key", F.col("_cur.payload").alias("payload"),
                            F.lit(batch_id).cast("long").alias("batch_id"))
        rows.write.mode("overwrite").parquet(batch_path(f"{out}/changes", batch_id))

    return start_query(state, "upsert_latest", checkpoint, trigger, "update", handler)


def start_dedup_quotes(records: DataFrame, out: str, checkpoint: str, trigger: Trigger) -> StreamingQuery:
    """Append each distinct quote the first time its content arrives; later copies are dropped."""
    d = decoded_stream(records, FLIGHT_QUOTES, dedup=False).select(*quotes.QUOTE_FIELDS)
    return start_query(d.dropDuplicates(quotes.QUOTE_FIELDS), "dedup_quotes", checkpoint, trigger,
                  path=f"{out}/quotes")


def start_latest_quote(records: DataFrame, out: str, checkpoint: str, trigger: Trigger,
                       **publish) -> StreamingQuery:
    """Current quote per flight, published as keyed upserts; late older quotes change nothing."""
    d = decoded_stream(records, FLIGHT_QUOTES, extra=("record_ts",), dedup=False)
    state = quotes.latest_quote_per_flight(d)
    handler = UpsertPublisher(out, quotes.FLIGHT, [*quotes.FLIGHT, "price", "currency", "update_timestamp"],
                              **publish)
    return start_query(state, "latest_quote", checkpoint, trigger, "update", handler)


def start_hourly_avg(records: DataFrame, out: str, checkpoint: str, trigger: Trigger,
                     dedup: bool = True) -> StreamingQuery:
    """Hourly fare windows revised in place; a late quote revises its old window."""
    key = ["window_start", *quotes.ROUTE]
    sums = KeyedTable(records.sparkSession, f"{out}/state/windows", "window_start timestamp, departure string, arrival string, "
                      "currency string, quotes bigint, price_sum bigint, prices bigint", key)
    publisher = UpsertPublisher(out, key, ["window_start", "window_end", *quotes.ROUTE, "quotes", "avg_price"])

    def update(new: DataFrame, batch_id: int) -> None:
        window = F.window(epoch_ms_ts("update_timestamp"), "1 hour")
        added = (new.filter("update_timestamp is not null").groupBy(window.alias("w"), *quotes.ROUTE)
                 .agg(F.count(F.lit(1)).alias("quotes"), F.sum("price").alias("price_sum"), F.count("price").alias("prices"))
                 .withColumn("window_start", F.col("w.start")))
        mean = F.when(F.col("prices") > 0, F.col("price_sum") / F.col("prices"))
        publisher.publish(add_sums(sums, added, batch_id).withColumns({
            "window_end": F.col("window_start") + F.expr("INTERVAL 1 HOUR"), "avg_price": mean}), batch_id)

    handler = NewRecords(records.sparkSession, f"{out}/state", update, dedup, f"{out}/quarantine")
    return start_query(feed_rows(records, FLIGHT_QUOTES), "hourly_avg", checkpoint, trigger, handler=handler)


def start_late_quote_windows(records: DataFrame, out: str, checkpoint: str, trigger: Trigger, delay: str = "2 hours",
                             disorder: str = "1 day") -> StreamingQuery:
    """Hourly fare windows without late quotes, with bounded state.

    A quote is late if its record arrived more than ``delay`` after the quote's own time, whatever else has arrived.
    Windows are published as upserts while they change. Their state is freed when the newest quote is ``delay`` plus
    ``disorder`` past their end; ``disorder`` is how far records may be read out of the order of their arrival.
    """
    d = decoded_stream(records, FLIGHT_QUOTES, extra=("record_ts",), dedup=False).withColumn(
        "_t", epoch_ms_ts("update_timestamp"))
    d = d.filter(F.col("_t") >= F.col("record_ts") - F.expr(f"INTERVAL {delay}"))
    d = d.withWatermark("_t", f"{delay} {disorder}").dropDuplicatesWithinWatermark(RECORD_ID)
    agg = (d.groupBy(F.window("_t", "1 hour").alias("w"), *quotes.ROUTE)
           .agg(F.count(F.lit(1)).alias("quotes"), F.avg("price").alias("avg_price"))
           .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   *quotes.ROUTE, "quotes", "avg_price"))
    handler = UpsertPublisher(out, ["window_start", *quotes.ROUTE],
                              ["window_start", "window_end", *quotes.ROUTE, "quotes", "avg_price"])
    return start_query(agg, "late_quote_windows", checkpoint, trigger, "update", handler)


def _outcomes(records: DataFrame, spec: FeedSpec) -> DataFrame:
    parsed = parse_messages(records, spec, keep=[*RECORD_ID, "payload"])
    return parsed.select(F.lit(spec.table).alias("topic"), *RECORD_ID, "outcome",
                         F.unhex(F.md5("payload")).alias("digest"))


def start_feed_quality(records_by_table: dict[str, DataFrame], out: str, checkpoint: str,
                       trigger: Trigger) -> list[StreamingQuery]:
    """Running stored rows, messages by outcome and resent messages per topic.

    Three results with one row per topic: stored rows; distinct messages by outcome; and distinct payload digests (resent =
    messages with a payload - distinct payloads). The last needs to keep every digest, as any earlier message counts.
    """
    outcomes = reduce(DataFrame.unionByName, (_outcomes(r, FEEDS_BY_TABLE[t]) for t, r in records_by_table.items()))
    raw = reduce(DataFrame.unionByName, (r.select(F.lit(t).alias("topic")) for t, r in records_by_table.items()))
    rows = raw.groupBy("topic").agg(F.count(F.lit(1)).alias("table_rows"))
    texts = (outcomes.filter(F.col("digest").isNotNull()).dropDuplicates(["topic", "digest"])
             .groupBy("topic").agg(F.count(F.lit(1)).alias("distinct_payloads")))
    counts = {"messages": F.lit(1), **{name: F.when(F.col("outcome") == name, 1) for name in (DECODED, NOT_OBJECT, BAD_VALUE)},
              "with_payload": F.col("digest")}
    spark = raw.sparkSession
    messages = KeyedTable(spark, f"{out}/state/messages", "topic string, " + ", ".join(f"{c} bigint" for c in counts), ["topic"], 1)

    def snapshot(name: str):
        def handler(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(batch_path(f"{out}/{name}", batch_id))
        return handler

    def count(new: DataFrame, batch_id: int) -> None:
        add_sums(messages, new.groupBy("topic").agg(*[F.count(c).alias(name) for name, c in counts.items()]), batch_id)
        snapshot("messages")(messages.read(), batch_id)

    return [*(start_query(df, f"quality_{name}", checkpoint, trigger, "complete", snapshot(name))
              for name, df in (("rows", rows), ("texts", texts))),
            start_query(outcomes, "quality_messages", checkpoint, trigger,
                   handler=NewRecords(spark, f"{out}/state", count))]


def start_landing(records_by_table: dict[str, DataFrame], out: str, checkpoint: str,
                  trigger: Trigger, dedup: bool = True) -> list[StreamingQuery]:
    """Land each topic as a typed table partitioned by record date, plus a quarantine table.

    Every message goes to exactly one place. Each trigger writes its rows
    under (record_date, batch_id) partitions with dynamic overwrite, so a
    retried trigger replaces its own files and nothing is written twice.
    """
    queries = []
    for table, records in records_by_table.items():
        spec = FEEDS_BY_TABLE[table]
        text = F.when(F.col("outcome") != DECODED, F.col("payload"))  # only the quarantine keeps it
        parsed = (parse_messages(records, spec, keep=[*RECORD_ID, "record_ts", "payload"])
                  .withColumns({"topic": F.lit(spec.table), "payload": text}))

        def land(new: DataFrame, batch_id: int, spec=spec) -> None:
            new = new.withColumns({"record_date": utc_date_of_ts("record_ts"), "batch_id": F.lit(batch_id).cast("long")})
            good = new.filter(F.col("outcome") == DECODED).select(
                *RECORD_ID, "record_ts", *spec.field_names, "record_date", "batch_id")
            bad = new.filter(F.col("outcome") != DECODED).select(
                "topic", *RECORD_ID, "record_ts", F.col("outcome").alias("reason"), "payload", "record_date", "batch_id")
            for df, path in ((good, f"{out}/typed/{spec.name}"), (bad, f"{out}/quarantine/{spec.name}")):
                # Each day's messages together, so that a day gets few files; adaptive execution splits what is too much for a task.
                (df.hint("rebalance", "record_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("record_date", "batch_id").parquet(path))

        handler = NewRecords(records.sparkSession, f"{out}/state/{spec.name}", land, dedup)
        queries.append(start_query(parsed, f"land_{spec.name}", checkpoint, trigger, handler=handler))
    return queries


def await_all(queries: list[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait until all queries have ended. If one fails, or after ``timeout_s`` seconds (default: no limit), the others
    are stopped and the error is raised."""
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    try:
        while running := [q for q in queries if q.isActive]:
            if deadline is not None and time.monotonic() > deadline:
                raise TimeoutError(f"{running[0].name} did not finish in {timeout_s} s")
            if any(q.exception() is not None for q in queries if q not in running):
                break
            running[0].awaitTermination(0.2)
        for q in queries:
            if not q.isActive and (error := q.exception()) is not None:
                raise error
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
