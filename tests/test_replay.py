"""Replays of quarantined messages, on messages made up for the tests."""

from datetime import timezone

from helpers import records, write_table
from pyspark.sql import functions as F

from farewatch.plans import streams
from farewatch.sources.decode import FLIGHT_QUOTES, FLIGHT_USD
from farewatch.streaming.replay import decimal_commas, quarantined, replay, replay_outcomes


def _feeds(spark, folder):
    write_table(records(spark, [{"PRICE_USD": 5}, {"PRICE_USD": "12,5"}, {"PRICE_USD": "1,2,3"}, "nothing", {"PRICE_USD": "n/a"}]),
                folder, "flight_usd_feed")
    write_table(records(spark, [{"price": "7", "flightno": ""}, {"price": "12,5", "flightno": "about 3"}]), folder, "flight_quote_feed")
    write_table(records(spark, [{"PRICE_USD": 1}]), folder, "hotel_usd_feed")
    write_table(records(spark, [{"price": "12,5", "update_timestamp": None}]), folder, "hotel_quote_feed")


def _found(rows):
    return {(r.topic, r.record_offset, r.outcome, r.price) for r in rows.collect()}


def test_replay_lands_what_the_caller_corrects(spark, scratch):
    _feeds(spark, scratch)
    out = f"{scratch}/out"
    run = {"out": out, "checkpoint": f"{scratch}/checkpoint"}
    expected = {("flight_usd_feed", 1, "landed", 12.0), ("flight_usd_feed", 2, "bad_value", None),
                ("flight_usd_feed", 3, "not_object", None), ("flight_usd_feed", 4, "landed", None),
                ("flight_quote_feed", 0, "landed", 7.0), ("flight_quote_feed", 1, "bad_value", None),
                ("hotel_quote_feed", 0, "landed", 12.5)}
    before = {r.topic: (r.landed, r.quarantined) for r in streams.land_quote_feeds(spark, scratch, **run).collect()}
    assert before["flight_usd_feed"] == (1, 4)
    for _ in range(2):  # a repeated replay changes nothing
        assert _found(streams.replay_quarantine(spark, scratch, **run)) == expected
        after = {r.topic: (r.landed, r.quarantined) for r in streams.landed_counts(spark, out).collect()}
        assert after == {"flight_usd_feed": (3, 2), "hotel_usd_feed": (1, 0), "flight_quote_feed": (1, 1), "hotel_quote_feed": (1, 0)}

    # Other corrections later take what is left, and keep what has landed.
    replay(spark, out, FLIGHT_QUOTES, lambda text: F.regexp_extract(decimal_commas(text), "[0-9.]+", 0))
    assert _found(replay_outcomes(spark, out, FLIGHT_QUOTES)) == {("flight_quote_feed", 0, "landed", 7.0), ("flight_quote_feed", 1, "landed", 12.0)}
    assert quarantined(spark, out, FLIGHT_QUOTES).count() == 0


def test_interrupted_replay_is_completed(spark, scratch):
    _feeds(spark, scratch)
    out = f"{scratch}/out"
    streams.land_quote_feeds(spark, scratch, out=out, checkpoint=f"{scratch}/checkpoint")
    # Only one of the two messages that decode has been written.
    replay(spark, out, FLIGHT_USD, lambda text: F.when(text != "n/a", text))
    replay(spark, out, FLIGHT_USD, decimal_commas)
    typed = spark.read.parquet(f"{out}/typed/flight_usd")
    assert sorted((r.record_offset, r.PRICE_USD) for r in typed.collect()) == [(0, 5), (1, 12), (4, None)]
    assert all(r.record_ts.astimezone(timezone.utc).date() == r.record_date for r in typed.collect())
