"""Streaming jobs: several triggers, restarts and retries end at the batch answer."""

import os

from compare import diff
from helpers import write_table

from pyspark.sql import functions as F

from farewatch.operators.quotes import hourly_avg_fare
from farewatch.plans import batch, streams
from farewatch.sources.tables import read_table


def _split_feeds(spark, src, dst, tables, files=3):
    for t in tables:
        df = read_table(spark, src, t)
        write_table(df, dst, t, files=files)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_stream_equals_batch_over_many_triggers(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    _split_feeds(spark, src, scratch, ["flight_usd_feed", "hotel_usd_feed", "flight_quote_feed",
                                       "hotel_quote_feed", "trip_upsert_log"])
    pairs = [
        (streams.stream_avg_fare, batch.avg_fare),
        (streams.stream_cheapest_trip, batch.cheapest_trip),
        (streams.stream_daily_trip_avg, batch.daily_trip_avg),
        (streams.stream_upsert_latest, batch.upsert_latest),
        (streams.stream_latest_quote_per_flight, batch.latest_quote_per_flight),
        (streams.stream_quote_listing, batch.quote_listing),
        (streams.stream_trip_pairs, batch.trip_pairs),
        (streams.stream_feed_quality, batch.feed_quality_report),
    ]
    for stream_job, batch_job in pairs:
        got = _rows(stream_job(spark, scratch, max_files_per_trigger=1))
        a, b = diff(got, _rows(batch_job(spark, scratch)))
        assert not a and not b, (stream_job.__name__, list(a)[:3], list(b)[:3])


def test_hourly_windows_equal_batch(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    _split_feeds(spark, src, scratch, ["flight_quote_feed"])
    got = _rows(streams.hourly_avg_fare_window(spark, scratch, max_files_per_trigger=1))
    want = _rows(hourly_avg_fare(batch.decoded(spark, scratch, "flight_quotes")))
    a, b = diff(got, want)
    assert not a and not b


def test_restart_resumes_without_loss_or_double_count(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    first = os.path.join(scratch, "first")
    _split_feeds(spark, src, first, ["flight_usd_feed"], files=2)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    streams.stream_avg_fare(spark, first, out=out, checkpoint=ckpt)
    # more records land in the source folder; the job restarts from its checkpoint
    more = read_table(spark, src, "flight_usd_feed").limit(50)
    more.write.mode("append").parquet(os.path.join(first, "flight_usd_feed.parquet"))
    got = _rows(streams.stream_avg_fare(spark, first, out=out, checkpoint=ckpt))
    a, b = diff(got, _rows(batch.avg_fare(spark, first)))
    assert not a and not b


def test_dedup_stream_keeps_each_quote_once(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    _split_feeds(spark, src, scratch, ["flight_quote_feed"])
    got = _rows(streams.stream_dedup_flight_quotes(spark, scratch, max_files_per_trigger=1))
    want = [tuple(r)[3:] for r in batch.dedup_flight_quotes(spark, scratch).collect()]
    a, b = diff(got, want)
    assert not a and not b


def test_landing_puts_every_message_in_one_place(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    tables = ["flight_usd_feed", "hotel_usd_feed", "flight_quote_feed", "hotel_quote_feed"]
    _split_feeds(spark, src, scratch, tables)
    landed = streams.land_quote_feeds(spark, scratch, max_files_per_trigger=1)
    totals = {r["topic"]: r["n"] for r in landed.groupBy("topic").agg(
        (F.sum("landed") + F.sum("quarantined")).alias("n")).collect()}
    report = {r["topic"]: r["messages"] for r in batch.feed_quality_report(spark, scratch).collect()}
    assert totals == report


def test_landing_writes_few_files_a_day(spark, scratch):
    days = F.timestamp_seconds(F.lit(1_767_225_600) + F.col("record_offset") % 6 * 86_400)
    for table in ("flight_usd_feed", "hotel_usd_feed", "flight_quote_feed", "hotel_quote_feed"):
        rows = spark.range(0, 400_000, 2000).select(
            F.lit(0).alias("topic_partition"), F.col("id").alias("record_offset"), F.lit("{}").alias("payload"))
        write_table(rows.withColumn("record_ts", days), scratch, table)
    streams.land_quote_feeds(spark, scratch, f"{scratch}/out", f"{scratch}/progress")
    landed = spark.read.parquet(f"{scratch}/out/typed/flight_usd")
    assert landed.count() == 200 and len(landed.inputFiles()) <= 6


def test_landing_writes_each_day_in_one_task(spark, scratch):
    days = F.timestamp_seconds(F.lit(1_767_225_600) + F.col("record_offset") % 6 * 86_400)
    rows = spark.range(600).select(F.lit(0).alias("topic_partition"), F.col("id").alias("record_offset"), F.lit("{}").alias("payload"))
    for table in ("flight_usd_feed", "hotel_usd_feed", "flight_quote_feed", "hotel_quote_feed"):
        write_table(rows.withColumn("record_ts", days), scratch, table)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        streams.land_quote_feeds(spark, scratch, f"{scratch}/out", f"{scratch}/progress")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    landed = spark.read.parquet(f"{scratch}/out/typed/flight_usd")
    assert landed.count() == 600 and len(landed.inputFiles()) == 6
