"""Streaming jobs run over the stored feeds until every stored record is consumed.

Each job reads the feed tables in ``data_dir`` as streams from their first
record, runs the continuous job with an available-now trigger (process what
is there, then stop), and returns the table its output defines. ``out`` and
``checkpoint`` default to fresh folders under ``spark.checkpoint.dir``;
passing the same folders again resumes from the saved progress.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farewatch.operators.upserts import latest_per_key, parse_trip_value
from farewatch.session import path_exists, run_folder
from farewatch.sources.decode import FEEDS, FeedSpec
from farewatch.sources.tables import QUOTE_TABLES, UPSERT_TABLE
from farewatch.streaming import jobs
from farewatch.streaming.publish import upsert_view
from farewatch.streaming.replay import decimal_commas, ever_quarantined, landed, replay, replay_outcomes, still_waiting
from farewatch.streaming.sources import table_stream
from farewatch.streaming.sql import KeyedResult, register_stream, start_keyed_statement, start_statement

AVAILABLE_NOW = {"availableNow": True}


def _folders(spark: SparkSession, name: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = run_folder(spark, name) if out is None or checkpoint is None else None
    return out or f"{base}/out", checkpoint or f"{base}/checkpoint"


def _latest_batch(spark: SparkSession, root: str, schema: str | T.StructType) -> DataFrame:
    """The rows written by the newest batch under ``root`` (empty when none)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(root)
    last = df.agg(F.max("batch_id").alias("_last"))
    return df.join(last, df["batch_id"] == last["_last"]).drop("batch_id", "_last")


def _has_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one data file (empty batches write none)."""
    if not path_exists(spark, path):
        return False
    p, fs = _fs(spark, path)
    it = fs.listFiles(p, True)
    while it.hasNext():
        if it.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not _has_files(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*T.StructType.fromDDL(schema).names)


QUOTE_SCHEMA = ("airline string, flightno int, departure string, arrival string, price int, currency string, "
                "update_timestamp bigint")
LISTING_SCHEMA = "airline string, departure string, arrival string, flightno int, price int, currency string"


def stream_quote_listing(spark, data_dir, out=None, checkpoint=None, max_files_per_trigger=None,
                         timeout_s=None):
    out, checkpoint = _folders(spark, "stream_quote_listing", out, checkpoint)
    rec = table_stream(spark, data_dir, "flight_quote_feed", max_files_per_trigger)
    jobs.await_all(jobs.start_quote_listing(rec, out, checkpoint, AVAILABLE_NOW), timeout_s)
    return _read_or_empty(spark, f"{out}/listing", LISTING_SCHEMA)


AVG_FARE_SCHEMA = T.StructType([T.StructField("DEPARTURE", T.StringType()), T.StructField("ARRIVAL", T.StringType()),
                                T.StructField("AVERAGE_PRICE", T.IntegerType()),
                                T.StructField("CURRENCY", T.StringType())])
CHEAPEST_SCHEMA = T.StructType([T.StructField("DEPARTURE", T.StringType()), T.StructField("ARRIVAL", T.StringType()),
                                T.StructField("TOTAL_PRICE", T.IntegerType()),
                                T.StructField("CURRENCY", T.StringType())])
DAILY_SCHEMA = T.StructType([T.StructField("TOTAL_PRICE", T.DoubleType()), T.StructField("DEPARTURE", T.StringType()),
                             T.StructField("ARRIVAL", T.StringType()), T.StructField("ARRIVAL_DATE", T.DateType())])
LATEST_QUOTE_SCHEMA = T.StructType([T.StructField("airline", T.StringType()), T.StructField("flightno", T.IntegerType()),
                                    T.StructField("departure", T.StringType()),
                                    T.StructField("arrival", T.StringType()), T.StructField("price", T.IntegerType()),
                                    T.StructField("currency", T.StringType()),
                                    T.StructField("update_timestamp", T.LongType())])
HOURLY_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                              T.StructField("window_end", T.TimestampType()),
                              T.StructField("departure", T.StringType()), T.StructField("arrival", T.StringType()),
                              T.StructField("currency", T.StringType()), T.StructField("quotes", T.LongType()),
                              T.StructField("avg_price", T.DoubleType())])


def stream_avg_fare(spark, data_dir, out=None, checkpoint=None, max_files_per_trigger=None, timeout_s=None):
    out, checkpoint = _folders(spark, "stream_avg_fare", out, checkpoint)
    rec = table_stream(spark, data_dir, "flight_usd_feed", max_files_per_trigger)
    jobs.await_all(jobs.start_avg_fare(rec, out, checkpoint, AVAILABLE_NOW), timeout_s)
    return upsert_view(spark, f"{out}/messages", AVG_FARE_SCHEMA)


def avg_fare_changelog(spark, data_dir, out=None, checkpoint=None, max_files_per_trigger=None, timeout_s=None,
                       show=False):
    out, checkpoint = _folders(spark, "avg_fare_changelog", out, checkpoint)
    rec = table_stream(spark, data_dir, "flight_usd_feed", max_files_per_trigger)
    jobs.await_all([jobs.start_avg_fare_changelog(rec, out, checkpoint, AVAILABLE_NOW, show=show)], timeout_s)
    return _read_or_empty(spark, f"{out}/changelog", "op string, DEPARTURE string, ARRIVAL string, "
                                                     "AVERAGE_PRICE int, CURRENCY string, batch_id bigint")


def stream_cheapest_trip(spark, data_dir, out=None, checkpoint=None, max_files_per_trigger=None, timeout_s=None):
    out, checkpoint = _folders(spark, "stream_cheapest_trip", out, checkpoint)
    f = table_stream(spark, data_dir, "flight_usd_feed", max_files_per_trigger)
    h = table_stream(spark, data_dir, "hotel_usd_feed", max_files_per_trigger)
    jobs.await_all(jobs.start_cheapest_trip(f, h, out, checkpoint, AVAILABLE_NOW), timeout_s)
    return upsert_view(spark, f"{out}/messages", CHEAPEST_SCHEMA)


def stream_daily_trip_avg(spark, data_dir, out=None, checkpoint=None, max_files_per_trigger=None,
                          timeout_s=None):
    out, checkpoint = _folders(spark, "stream_daily_trip_avg", out, checkpoint)
    f = table_stream(spark, data_dir, "flight_quote_feed", max_files_per_trigger)
    h = table_stream(spark, data_dir, "hotel_quote_feed", max_files_per_trigger)
    jobs.await_all(jobs.start_daily_trip_avg(f, h, out, checkpoint, AVAILABLE_NOW), timeout_s)
    return upsert_view(spark, f"{out}/messages", DAILY_SCHEMA)


PAIRS_SCHEMA = ("flight_partition int, flight_offset bigint, hotel_partition int, hotel_offset bigint, "
                "DEPARTURE string, ARRIVAL string, CURRENCY string, flight_price int, hotel_price int, "
                "TRIP_PRICE int")


def stream_trip_pairs(spark, data_dir, out=None, checkpoint=None, max_files_per_trigger=None, timeout_s=None):
    out, checkpoint = _folders(spark, "stream_trip_pairs", out, checkpoint)
    f = table_stream(spark, data_dir, "flight_usd_feed", max_files_per_trigger)
    h = table_stream(spark, data_dir, "hotel_usd_feed", max_files_per_trigger)
    jobs.await_all([jobs.start_trip_pairs(f, h, out, checkpoint, AVAILABLE_NOW)], timeout_s)
    return _read_or_empty(spark, f"{out}/pairs", PAIRS_SCHEMA)


def stream_upsert_latest(spark, data_dir, out=None, checkpoint=None, max_files_per_trigger=None,
                         timeout_s=None):
    out, checkpoint = _folders(spark, "stream_upsert_latest", out, checkpoint)
    log = table_stream(spark, data_dir, UPSERT_TABLE, max_files_per_trigger)
    jobs.await_all([jobs.start_upsert_latest(log, out, checkpoint, AVAILABLE_NOW)], timeout_s)
    changes = _read_or_empty(spark, f"{out}/changes", "msg_key string, payload string, batch_id bigint")
    cur = latest_per_key(changes, order=["batch_id"]).filter(F.col("payload").isNotNull())
    return parse_trip_value(cur).select("msg_key", "DEPARTURE", "ARRIVAL", "ARRIVAL_DATE", "TOTAL_PRICE")


def stream_dedup_flight_quotes(spark, data_dir, out=None, checkpoint=None, max_files_per_trigger=None,
                               timeout_s=None):
    out, checkpoint = _folders(spark, "stream_dedup_flight_quotes", out, checkpoint)
    rec = table_stream(spark, data_dir, "flight_quote_feed", max_files_per_trigger)
    jobs.await_all([jobs.start_dedup_quotes(rec, out, checkpoint, AVAILABLE_NOW)], timeout_s)
    return _read_or_empty(spark, f"{out}/quotes", QUOTE_SCHEMA)


def stream_latest_quote_per_flight(spark, data_dir, out=None, checkpoint=None, max_files_per_trigger=None,
                                   timeout_s=None):
    out, checkpoint = _folders(spark, "stream_latest_quote_per_flight", out, checkpoint)
    rec = table_stream(spark, data_dir, "flight_quote_feed", max_files_per_trigger)
    jobs.await_all([jobs.start_latest_quote(rec, out, checkpoint, AVAILABLE_NOW)], timeout_s)
    return upsert_view(spark, f"{out}/messages", LATEST_QUOTE_SCHEMA)


def hourly_avg_fare_window(spark, data_dir, out=None, checkpoint=None, max_files_per_trigger=None,
                           timeout_s=None):
    out, checkpoint = _folders(spark, "hourly_avg_fare_window", out, checkpoint)
    rec = table_stream(spark, data_dir, "flight_quote_feed", max_files_per_trigger)
    jobs.await_all([jobs.start_hourly_avg(rec, out, checkpoint, AVAILABLE_NOW)], timeout_s)
    return upsert_view(spark, f"{out}/messages", HOURLY_SCHEMA)


def late_quote_drop(spark, data_dir, out=None, checkpoint=None, max_files_per_trigger=None, timeout_s=None,
                    delay="2 hours"):
    out, checkpoint = _folders(spark, "late_quote_drop", out, checkpoint)
    rec = table_stream(spark, data_dir, "flight_quote_feed", max_files_per_trigger)
    # Stored files aren't in the order of arrival, so no window may close before all are read.
    jobs.await_all([jobs.start_late_quote_windows(rec, out, checkpoint, AVAILABLE_NOW, delay, "3650 days")], timeout_s)
    return upsert_view(spark, f"{out}/messages", HOURLY_SCHEMA)


QUALITY_COLUMNS = ["topic", "table_rows", "messages", "decoded", "not_object", "bad_value", "resent"]


def stream_feed_quality(spark, data_dir, out=None, checkpoint=None, max_files_per_trigger=None, timeout_s=None):
    out, checkpoint = _folders(spark, "stream_feed_quality", out, checkpoint)
    streams = {t: table_stream(spark, data_dir, t, max_files_per_trigger) for t in QUOTE_TABLES}
    jobs.await_all(jobs.start_feed_quality(streams, out, checkpoint, AVAILABLE_NOW), timeout_s)
    rows = _latest_batch(spark, f"{out}/rows", "topic string, table_rows bigint, batch_id bigint")
    msgs = _latest_batch(spark, f"{out}/messages", "topic string, messages bigint, decoded bigint, "
                         "not_object bigint, bad_value bigint, with_payload bigint, batch_id bigint")
    texts = _latest_batch(spark, f"{out}/texts", "topic string, distinct_payloads bigint, batch_id bigint")
    j = rows.join(msgs, "topic", "left").join(texts, "topic", "left")
    return j.select("topic", "table_rows", "messages", "decoded", "not_object", "bad_value",
                    (F.col("with_payload") - F.coalesce("distinct_payloads", F.lit(0))).alias("resent"))


def _land(spark, data_dir, out, checkpoint, max_files_per_trigger, timeout_s) -> None:
    streams = {t: table_stream(spark, data_dir, t, max_files_per_trigger) for t in QUOTE_TABLES}
    jobs.await_all(jobs.start_landing(streams, out, checkpoint, AVAILABLE_NOW), timeout_s)


def land_quote_feeds(spark, data_dir, out=None, checkpoint=None, max_files_per_trigger=None, timeout_s=None):
    out, checkpoint = _folders(spark, "land_quote_feeds", out, checkpoint)
    _land(spark, data_dir, out, checkpoint, max_files_per_trigger, timeout_s)
    return landed_counts(spark, out)


def landed_counts(spark, out):
    """Messages in the typed tables and in the quarantine of the folder ``out``, per topic and day."""
    places = []
    for spec in FEEDS.values():
        typed = landed(spark, out, spec)
        places.append(typed.select(F.lit(spec.table).alias("topic"), "record_date", F.lit(1).alias("landed"),
                                   F.lit(0).alias("quarantined")))
        waiting = still_waiting(ever_quarantined(spark, out, spec), typed.filter("batch_id < 0"))
        places.append(waiting.select("topic", "record_date", F.lit(0).alias("landed"), F.lit(1).alias("quarantined")))
    return reduce(DataFrame.unionByName, places).groupBy("topic", "record_date").agg(
        F.sum("landed").alias("landed"), F.sum("quarantined").alias("quarantined"))


def replay_quarantine(spark, data_dir, correct=decimal_commas, out=None, checkpoint=None, max_files_per_trigger=None,
                      timeout_s=None):
    """Land the quote topics, then read the quarantined messages again with ``correct`` applied to texts in numeric fields.
    Returns what became of each of them."""
    out, checkpoint = _folders(spark, "replay_quarantine", out, checkpoint)
    _land(spark, data_dir, out, checkpoint, max_files_per_trigger, timeout_s)
    for spec in FEEDS.values():
        replay(spark, out, spec, correct)
    return reduce(DataFrame.unionByName, [replay_outcomes(spark, out, spec) for spec in FEEDS.values()])


CABIN_QUOTES = FeedSpec("cabin_quotes", "flight_quote_feed",
                        (("airline", "string"), ("cabin", "string"), ("update_timestamp", "bigint")))
CABIN_SQL = ("SELECT airline, cabin, COUNT(*) AS quotes, MAX(update_timestamp) AS last_update "
             "FROM cabin_quotes GROUP BY airline, cabin")


def declared_feed_sql(spark, data_dir, feed: FeedSpec = CABIN_QUOTES, statement: str = CABIN_SQL, out=None,
                      checkpoint=None, max_files_per_trigger=None, timeout_s=None):
    """The result of an aggregating statement over a feed declared by the caller, read as a stream."""
    out, checkpoint = _folders(spark, "declared_feed_sql", out, checkpoint)
    register_stream(table_stream(spark, data_dir, feed.table, max_files_per_trigger), feed)
    result = spark.sql(statement)
    jobs.await_all([start_statement(result, feed.name, f"{out}/result", checkpoint, AVAILABLE_NOW)], timeout_s)
    return _latest_batch(spark, f"{out}/result", T.StructType([*result.schema, T.StructField("batch_id", T.LongType())]))


TRIP_RANGE = KeyedResult("trip_range", "DEPARTURE STRING, ARRIVAL STRING, LOW_PRICE INT, HIGH_PRICE INT, CURRENCY STRING",
                         ("DEPARTURE", "ARRIVAL", "CURRENCY"))
TRIP_RANGE_SQL = """
    INSERT INTO trip_range
    SELECT F.DEPARTURE, F.ARRIVAL, MIN(F.PRICE_USD + H.PRICE_USD), MAX(F.PRICE_USD + H.PRICE_USD), F.CURRENCY
    FROM flight_usd F JOIN hotel_usd H ON F.ARRIVAL = H.CITY
    GROUP BY F.DEPARTURE, F.ARRIVAL, F.CURRENCY
    HAVING MAX(F.PRICE_USD + H.PRICE_USD) < 2000"""
# What the statement uses of each feed; repeated rows change no lowest or highest price.
TRIP_RANGE_COLUMNS = {"flight_usd": ["DEPARTURE", "ARRIVAL", "PRICE_USD", "CURRENCY"], "hotel_usd": ["CITY", "PRICE_USD"]}


def live_join_sql(spark, data_dir, feeds: tuple[FeedSpec, ...] = (FEEDS["flight_usd"], FEEDS["hotel_usd"]),
                  result: KeyedResult = TRIP_RANGE, statement: str = TRIP_RANGE_SQL, out=None, checkpoint=None,
                  max_files_per_trigger=None, timeout_s=None, distinct: dict[str, list[str]] | None = None):
    """The keyed table that a caller's statement over several live feeds maintains, as its published messages define it. By
    default, the lowest and highest trip price of routes that always cost less than 2,000. ``distinct`` is as in
    ``start_keyed_statement``."""
    if statement == TRIP_RANGE_SQL:
        distinct = TRIP_RANGE_COLUMNS
    out, checkpoint = _folders(spark, result.name, out, checkpoint)
    streams = {spec: table_stream(spark, data_dir, spec.table, max_files_per_trigger) for spec in feeds}
    jobs.await_all([start_keyed_statement(streams, result, statement, out, checkpoint, AVAILABLE_NOW, distinct=distinct)], timeout_s)
    return upsert_view(spark, f"{out}/messages", T.StructType.fromDDL(result.columns))
