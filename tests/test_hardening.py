"""Odd messages, odd times, late quotes, failing streams, declared feeds and the stored trip table.

All rows are made up for the tests.
"""

from collections import Counter

import pytest
from helpers import records, write_table
from pyspark.sql import functions as F

from farewatch.functions.columns import epoch_ms_ts, utc_date_of_ms
from farewatch.operators import trip_table
from farewatch.operators.pricing import cheapest_trip_details, fare_by_days_ahead, trip_pairs_packed_key
from farewatch.operators.quotes import price_change_events
from farewatch.plans import batch, streams
from farewatch.sources.bus import BusSecurity
from farewatch.sources.decode import FLIGHT_QUOTES, FLIGHT_USD, HOTEL_QUOTES, HOTEL_USD, bad_messages, decode_records
from farewatch.streaming import jobs
from farewatch.streaming.sources import table_stream


def test_only_one_object_and_no_quoted_exponents(spark):
    payloads = ['{"PRICE_USD":1} {"PRICE_USD":2}', '{"PRICE_USD":1}}', '{"PRICE_USD":1} junk}', '{"PRICE_USD":1},{"a":2}',
                '{"PRICE_USD":"1.5E3"}', '{"PRICE_USD":"120\\n"}', '{"PRICE_USD":1.5E3}', '{"PRICE_USD":7,"_end":"2"}']
    found = records(spark, payloads)
    good = {r.record_offset: r.PRICE_USD for r in decode_records(found, HOTEL_USD).collect()}
    assert good == {6: 1500, 7: 7}
    assert {r.record_offset: r.reason for r in bad_messages(found, HOTEL_USD).collect()} == {
        0: "not_object", 1: "not_object", 2: "not_object", 3: "not_object", 4: "bad_value", 5: "bad_value"}


def test_times_out_of_range_are_null(spark):
    times = spark.createDataFrame([(2**63 - 1,), (-2**63,), (1_767_225_600_000_000_000,), (1_767_225_600_000,)], "ms long")
    rows = times.select(utc_date_of_ms("ms").cast("string"), epoch_ms_ts("ms").isNull()).collect()
    assert [tuple(r) for r in rows] == [(None, True)] * 3 + [("2026-01-01", False)]


def quote(ts: int | None, price: int = 100, **more) -> dict:
    return {"airline": "A", "flightno": 1, "departure": "X", "arrival": "Y", "price": price, "currency": "EUR",
            "update_timestamp": ts, **more}


def test_a_nanosecond_time_fails_no_job(spark, scratch):
    write_table(records(spark, [quote(1_767_225_600_000_000_000), quote(1_767_225_600_000)]), scratch, "flight_quote_feed")
    hotel = {"name_rating_city_country": "H_4_Y_Z", "price": 10.0, "update_timestamp": 1}
    write_table(records(spark, [hotel]), scratch, "hotel_quote_feed")
    for job in (batch.quote_dates, batch.daily_route_fares, batch.flight_quote_sessions, batch.daily_trip_avg,
                batch.daily_cheapest_trip, batch.reopened_days, batch.fare_forecast, batch.sliding_avg_fare_window,
                streams.hourly_avg_fare_window):
        job(spark, scratch).collect()


@pytest.mark.parametrize("per_trigger", [None, 1])
def test_late_quotes_drop_however_triggers_fall(spark, scratch, per_trigger):
    hour, start = 3_600_000, 1_767_225_600_000  # records are stored one second apart from 2026-01-01
    payloads = [quote(start), quote(start - hour), quote(start - 3 * hour), quote(start + 1000, 300), quote(None)]
    for i, payload in enumerate(payloads):
        records(spark, [payload], start_offset=i).write.mode("append").parquet(f"{scratch}/flight_quote_feed.parquet")
    found = streams.late_quote_drop(spark, scratch, max_files_per_trigger=per_trigger)
    assert sorted((r.quotes, r.avg_price) for r in found.collect()) == [(1, 100.0), (2, 200.0)]


def test_quarantine_state_holds_bad_messages_only(spark, scratch):
    write_table(records(spark, [{"CITY": "X"}] * 20 + ["[]", "42"]), scratch, "hotel_usd_feed")
    query = jobs.start_quarantine(table_stream(spark, scratch, "hotel_usd_feed"), HOTEL_USD, f"{scratch}/out",
                                  f"{scratch}/checkpoint", {"availableNow": True})
    jobs.await_all([query])
    assert max(s["numRowsTotal"] for p in query.recentProgress for s in p["stateOperators"]) == 2
    assert spark.read.parquet(f"{scratch}/out").count() == 2


def test_a_failing_stream_stops_the_others(spark, scratch):
    write_table(records(spark, [{"CITY": "X"}]), scratch, "hotel_usd_feed")

    def fail(rows, batch_id):
        raise ValueError("made up")

    rows = table_stream(spark, scratch, "hotel_usd_feed")
    endless = rows.writeStream.format("noop").option("checkpointLocation", f"{scratch}/a").start()
    failing = rows.writeStream.foreachBatch(fail).option("checkpointLocation", f"{scratch}/b").start()
    with pytest.raises(Exception, match="made up"):
        jobs.await_all([endless, failing])
    assert not endless.isActive


def test_declared_feed_equals_the_table_at_rest(spark, scratch):
    payloads = [quote(5, cabin="eco"), quote(9, cabin="eco"), quote(None, price="n/a"), quote("x", cabin="eco"), "[]"]
    write_table(records(spark, payloads), scratch, "flight_quote_feed", files=3)
    found = streams.declared_feed_sql(spark, scratch, max_files_per_trigger=1).collect()
    assert set(map(tuple, found)) == {("A", None, 1, None), ("A", "eco", 2, 9)} and len(found) == 2


def test_trip_table_ignores_repeated_and_older_loads(spark, scratch):
    key, other = '{"DEPARTURE":"A","ARRIVAL":"B","ARRIVAL_DATE":"2026-01-05"}', '{"ARRIVAL":"B", "DEPARTURE":null}'
    spaced = key.replace(":", ": ")
    log = records(spark, ['{"TOTAL_PRICE":5}', '{"TOTAL_PRICE":7.5}', '{"TOTAL_PRICE":1}', None, "{}", "{}", "{}"],
                  keyed=[key, spaced, other, other, None, '{"DEPARTURE":5}', '{"ARRIVAL_DATE":"2026-02-30"}'])
    table = f"{scratch}/trips"
    for load in (log.filter("record_offset > 0"), log, log.filter("record_offset in (0, 2)")):
        trip_table.merge_load(spark, table, load)
        rows = trip_table.read_table(spark, table).collect()
        assert [(r.DEPARTURE, r.ARRIVAL, str(r.ARRIVAL_DATE), r.TOTAL_PRICE) for r in rows] == [("A", "B", "2026-01-05", 7.5)]
    computed = spark.createDataFrame([("A", "C", None, 3.0)], "DEPARTURE string, ARRIVAL string, ARRIVAL_DATE date, TOTAL_PRICE double")
    found = trip_table.audit(trip_table.read_table(spark, table), computed).collect()
    assert sorted((r.ARRIVAL, r.published_price, r.computed_price, r.status) for r in found) == [
        ("B", 7.5, None, "left_over"), ("C", None, 3.0, "missing")]


def test_pairs_details_and_price_changes(spark):
    flights = [quote(1), quote(2, 80), quote(3, 80, flightno=2), quote(4, 90), quote(5, 90), quote(6, None)]
    f = decode_records(records(spark, flights), FLIGHT_QUOTES, extra=("record_ts",))
    h = decode_records(records(spark, [{"name_rating_city_country": k, "price": p} for k, p in
                                       (("H_4_Y_Z", 10.0), ("I_3_Y_Z", 12.5), ("J_3_Q_Z", 1.0))]), HOTEL_QUOTES)
    pairs = trip_pairs_packed_key(f, h).collect()
    assert Counter(r.trip_price for r in pairs) == Counter(
        None if q["price"] is None else q["price"] + p for q in flights for p in (10.0, 12.5))
    assert sorted((r.flightno, r.trip_price) for r in cheapest_trip_details(f, h).collect()) == [(1, 90.0), (2, 90.0)]
    changes = price_change_events(f).collect()
    assert [(r.old_price, r.new_price) for r in sorted(changes, key=lambda r: r.update_timestamp)] == [(100, 80), (80, 90)]


def test_days_ahead_count_calendar_days(spark):
    times = ["2026-01-03 00:10:00", "2026-01-03 23:59:59.123456", "2026-02-30 10:00:00", "2026-01-03 25:00:00", None]
    rows = records(spark, [{"FLIGHTTIME": t, "DEPARTURE": "A", "PRICE_USD": p} for t, p in zip(times, (5, 8, 1, 2, None))])
    found = fare_by_days_ahead(decode_records(rows, FLIGHT_USD, extra=("record_ts",))).collect()
    assert {r.days_ahead: (r.quotes, r.low_price, r.AVERAGE_PRICE) for r in found} == {2: (2, 5, 6), None: (3, 1, 1)}


def test_passwords_are_quoted_and_hidden():
    security = BusSecurity("me", 'a"b\\c')
    assert 'password="a\\"b\\\\c";' in security.options()["kafka.sasl.jaas.config"]
    assert "a\"b" not in repr(security)
