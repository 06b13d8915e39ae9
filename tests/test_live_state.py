"""What continuous jobs remember and rewrite, changelogs, callers' SQL over live feeds, and histories of common keys."""

import json
import os

from compare import diff
from helpers import records, write_table

from farewatch.functions.columns import exact_sum, sum_parts
from farewatch.operators.quality import schema_drift
from farewatch.operators.quotes import price_change_events
from farewatch.plans import batch, streams
from farewatch.sources.decode import HOTEL_QUOTES, HOTEL_USD
from farewatch.sources.tables import read_table
from farewatch.streaming.sql import KeyedResult
from pyspark.sql import functions as F


def fare(price, arrival="Y", **more):
    return {"DEPARTURE": "X", "ARRIVAL": arrival, "PRICE_USD": price, "CURRENCY": "USD", **more}


def flight(price, arrival="Y", day=0, airline="A", ms=1000):
    return {"airline": airline, "flightno": 1, "departure": "X", "arrival": arrival, "price": price, "currency": "USD",
            "update_timestamp": day * 86_400_000 + ms}


def hotel(price, city="Y"):
    return {"name_rating_city_country": f"H_4_{city}_Z", "price": price}


def land(spark, folder, table, payloads, offset):
    """Add one more file of records to a feed."""
    records(spark, payloads, start_offset=offset).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def parquet_files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_a_new_flight_changes_its_route_and_day_only(spark, scratch):
    land(spark, scratch, "flight_quote_feed", [flight(100, c, d) for c in "YVWU" for d in range(3)] + ["junk"], 0)
    land(spark, scratch, "hotel_quote_feed", [hotel(10.5, c) for c in "YVWU"], 0)
    out, progress = f"{scratch}/out", f"{scratch}/progress"
    assert streams.stream_daily_trip_avg(spark, scratch, out, progress).count() == 12
    first = parquet_files(f"{out}/state/flights")
    land(spark, scratch, "flight_quote_feed", [flight(200, "Y", 1)], 100)
    found = streams.stream_daily_trip_avg(spark, scratch, out, progress)
    assert sorted(r.TOTAL_PRICE for r in found.collect()) == [110.5] * 11 + [160.5]
    published = spark.read.parquet(f"{out}/messages").filter("batch_id > 0").collect()
    assert [json.loads(r.msg_key)["ARRIVAL_DATE"] for r in published] == ["1970-01-02"]
    assert first <= parquet_files(f"{out}/state/flights")
    land(spark, scratch, "hotel_quote_feed", [hotel(20.5, "V")], 100)
    found = {(r.ARRIVAL, r.TOTAL_PRICE) for r in streams.stream_daily_trip_avg(spark, scratch, out, progress).collect()}
    assert found == {("Y", 110.5), ("Y", 160.5), ("V", 115.5), ("W", 110.5), ("U", 110.5)}
    assert spark.read.parquet(f"{out}/quarantine").select("topic", "reason", "payload").collect() == [
        ("flight_quote_feed", "not_object", "junk")]


def test_changelog_of_the_average_fare(spark, scratch):
    for i, payloads in enumerate([[fare(10), fare(7, "V")], [fare(20), fare(7, "V")], [fare(None, "W")]]):
        land(spark, scratch, "flight_usd_feed", payloads, 10 * i)
        found = streams.avg_fare_changelog(spark, scratch, f"{scratch}/out", f"{scratch}/progress", show=i == 1)
    assert sorted((r.batch_id, r.op, r.ARRIVAL, r.AVERAGE_PRICE) for r in found.collect() if r.AVERAGE_PRICE) == [
        (0, "+I", "V", 7), (0, "+I", "Y", 10), (1, "+U", "Y", 15), (1, "-U", "Y", 10)]
    assert found.filter("batch_id = 2").select("op", "ARRIVAL").collect() == [("+I", "W")]


def test_pairs_of_two_live_feeds_with_one_common_city(spark, scratch):
    for i in range(3):
        land(spark, scratch, "flight_usd_feed", [fare(j, "Y" if j % 2 else "V") for j in range(40)], 40 * i)
        land(spark, scratch, "hotel_usd_feed", [{"CITY": "Y" if j else "V", "PRICE_USD": j} for j in range(9)], 9 * i)
        found = streams.stream_trip_pairs(spark, scratch, f"{scratch}/out", f"{scratch}/progress")
        only, lost = diff(found.collect(), batch.trip_pairs(spark, scratch).collect())
        assert not only and not lost


def test_live_sql_deletes_rows_that_stop_qualifying(spark, scratch):
    args = dict(out=f"{scratch}/out", checkpoint=f"{scratch}/progress")
    land(spark, scratch, "flight_usd_feed", [fare(100), fare(50), fare(30, "V"), fare(10, "Y", CURRENCY=None)], 0)
    land(spark, scratch, "hotel_usd_feed", [{"CITY": "Y", "PRICE_USD": 5}, {"CITY": "V", "PRICE_USD": 5}], 0)
    assert set(map(tuple, streams.live_join_sql(spark, scratch, **args).collect())) == {
        ("X", "Y", 55, 105, "USD"), ("X", "V", 35, 35, "USD"), ("X", "Y", 15, 15, None)}
    land(spark, scratch, "hotel_usd_feed", [{"CITY": "Y", "PRICE_USD": 1950}], 10)
    assert set(map(tuple, streams.live_join_sql(spark, scratch, **args).collect())) == {
        ("X", "V", 35, 35, "USD"), ("X", "Y", 15, 1960, None)}
    last = spark.read.parquet(f"{scratch}/out/messages").filter("batch_id > 0").collect()
    assert sorted(r.payload is None for r in last) == [False, True]


def test_live_sql_that_repeats_do_not_matter_to_reads_each_row_once(spark, scratch):
    land(spark, scratch, "flight_usd_feed", [fare(10 + i % 2) for i in range(30)], 0)
    land(spark, scratch, "hotel_usd_feed", [{"CITY": "Y", "PRICE_USD": i % 3} for i in range(30)], 0)
    pairs = KeyedResult("pairs", "ARRIVAL STRING, LOW_PRICE INT, PAIRS BIGINT", ("ARRIVAL",))
    found = streams.live_join_sql(spark, scratch, result=pairs, distinct=streams.TRIP_RANGE_COLUMNS, statement="""
        INSERT INTO pairs SELECT F.ARRIVAL, MIN(F.PRICE_USD + H.PRICE_USD), COUNT(*)
        FROM flight_usd F JOIN hotel_usd H ON F.ARRIVAL = H.CITY GROUP BY F.ARRIVAL""")
    assert found.collect() == [("Y", 10, 6)]


def test_trip_jobs_as_live_sql_equal_the_batch_jobs(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    for table in ("flight_usd_feed", "hotel_usd_feed", "flight_quote_feed", "hotel_quote_feed"):
        write_table(read_table(spark, source, table), scratch, table, files=2)
    cheapest = KeyedResult("cheapest", "DEPARTURE STRING, ARRIVAL STRING, TOTAL_PRICE INT, CURRENCY STRING",
                           ("DEPARTURE", "ARRIVAL", "CURRENCY"))
    found = streams.live_join_sql(spark, scratch, result=cheapest, max_files_per_trigger=1, statement="""
        INSERT INTO cheapest SELECT F.DEPARTURE, F.ARRIVAL, MIN(F.PRICE_USD + H.PRICE_USD), F.CURRENCY
        FROM flight_usd F JOIN hotel_usd H ON F.ARRIVAL = H.CITY GROUP BY ALL""")
    assert diff(found.collect(), batch.cheapest_trip(spark, scratch).collect()) == ({}, {})
    daily = KeyedResult("daily", "TOTAL_PRICE DOUBLE, DEPARTURE STRING, ARRIVAL STRING, ARRIVAL_DATE DATE",
                        ("DEPARTURE", "ARRIVAL", "ARRIVAL_DATE"))
    found = streams.live_join_sql(spark, scratch, (streams.FEEDS["flight_quotes"], HOTEL_QUOTES), daily, """
        INSERT INTO daily SELECT AVG(F.price + H.price), F.departure, F.arrival,
            TO_DATE(FROM_UNIXTIME(F.update_timestamp DIV 1000)) AS day
        FROM hotel_quotes H JOIN flight_quotes F ON F.arrival = GET(SPLIT(H.name_rating_city_country, '_'), 2)
        GROUP BY F.departure, F.arrival, day""")
    assert diff(found.collect(), batch.daily_trip_avg(spark, scratch).collect()) == ({}, {})


def test_price_changes_of_a_common_flight_over_several_tasks(spark):
    prices = [i // 3 % 4 for i in range(400)]
    rows = [("A" if i % 10 else None, 1, "X", None, p, i, i, 0) for i, p in enumerate(prices)]
    frame = spark.createDataFrame(rows, "airline string, flightno int, departure string, arrival string, price int, "
                                        "update_timestamp bigint, record_offset bigint, topic_partition int")
    found = price_change_events(frame.withColumn("record_ts", F.timestamp_seconds("record_offset")).repartition(6))
    want = []
    for airline in ("A", None):
        own = [(i, p) for a, *_, p, i, _, _ in rows if a == airline]
        want += [(airline, i, old, new) for (_, old), (i, new) in zip(own, own[1:]) if old != new]
    assert sorted(((r.airline, r.update_timestamp, r.old_price, r.new_price) for r in found.collect()), key=str) == sorted(want, key=str)


def test_sums_do_not_depend_on_the_order_of_rows(spark):
    rows = spark.range(20_000).select((F.col("id") % 100_003 * 7919 % 100_000 / 100).alias("price"))
    sums = {rows.repartition(n).agg(*sum_parts(F.col("price"))).select(exact_sum()).first()[0] for n in (1, 3, 50)}
    assert len(sums) == 1 and abs(sums.pop() - sum(i * 7919 % 100_000 for i in range(20_000)) / 100) < 1e-5


def test_schema_drift_counts_fields_and_types(spark):
    found = schema_drift(records(spark, [{"CITY": "Y", "PRICE_USD": "5", "CURRENCY": None}, {"CITY": ["Y"], "PRICE_USD": 5, "extra": 1.5},
                                         {"city": "Y", "PRICE_USD": {"n": 1}, "CURRENCY": "USD"}, "{} {}", None, "[]"]), HOTEL_USD)
    assert sorted(tuple(r)[2:] for r in found.union(found.limit(0)).collect()) == [
        ("CITY", "array", True, 1), ("CITY", "missing", True, 1), ("CURRENCY", "missing", True, 1), ("PRICE_USD", "object", True, 1),
        ("PRICE_USD", "string", True, 1), ("city", "string", False, 1), ("extra", "number", False, 1)]
