"""Quotes against those before them, prices known at a moment and bursts of quotes, on rows made up for the tests."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from farewatch.operators.price_history import known_price_pairs
from farewatch.operators.quotes import quote_sessions
from farewatch.operators.standing import fare_standing

QUOTE = ("topic_partition int, record_offset long, departure string, arrival string, currency string, price int, "
         "update_timestamp long")


@pytest.mark.parametrize("block", [3, 256])
def test_standing_equals_comparing_all_quotes(spark, block):
    draw = random.Random(5)
    routes = [("A", "B", "EUR"), ("A", "B", "EUR"), ("A", None, "EUR"), (None, None, None), ("A", "B", "USD")]
    rows = [(0, i, *draw.choice(routes), draw.choice([None, *range(90, 100)]), draw.choice([None, *range(60)])) for i in range(400)]
    rows += [(1, 0, "A", "B", "EUR", 95, -2**63), (1, 1, "A", "B", "EUR", 95, 2**63 - 1)]
    found = fare_standing(spark.createDataFrame(rows, QUOTE).repartition(4), span_ms=20, block=block).collect()
    dated = [r for r in rows if None not in r[5:]]
    expected = set()
    for r in dated:
        past = [p[5] for p in dated if p[2:5] == r[2:5] and 1 <= r[6] - p[6] <= 20]
        expected.add((*r, len(past), sum(p < r[5] for p in past), past.count(r[5])))
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_standing_counts_quotes_before_in_one_step_only(spark):
    rows = spark.createDataFrame([(0, i, "A", "B", "EUR", i % 7, i) for i in range(50)], QUOTE)
    plan = fare_standing(rows)._jdf.queryExecution().optimizedPlan().toString()
    # Sums over a route in order of time are stored; what reads them doesn't sum again.
    assert "is_quote" in plan and "_inside" not in plan


def test_standing_sorts_two_rows_a_quote(spark):
    rows = spark.createDataFrame([(0, i, "A", "B", "EUR", i % 7, i) for i in range(50)], QUOTE)
    # What is stored are the quotes in order of time, and the beginnings of their spans.
    assert spark.read.parquet(*fare_standing(rows).inputFiles()).count() == 100


def test_standing_of_quotes_with_the_same_record(spark):
    """Different quotes under one record's name, two of them of the same millisecond, and one without a route."""
    rows = [(0, 1, "A", "B", "EUR", 10, 5), (0, 2, "A", "B", "EUR", 20, 7), (0, 2, "A", "B", "EUR", 30, 7),
            (0, 2, "A", "B", "EUR", 20, 9), (0, 2, None, None, None, 20, 9)]
    found = fare_standing(spark.createDataFrame(rows, QUOTE), span_ms=3).collect()
    assert sorted(tuple(r)[5:] for r in found) == [(10, 5, 0, 0, 0), (20, 7, 1, 1, 0), (20, 9, 0, 0, 0), (20, 9, 2, 0, 1), (30, 7, 1, 1, 0)]


def test_standing_of_no_quotes(spark):
    assert fare_standing(spark.createDataFrame([], QUOTE)).collect() == []


def test_hotel_prices_known_at_a_moment(spark):
    """One city and one of its hotels hold most messages; some are of the same second as flights."""
    draw, start = random.Random(7), datetime(2026, 1, 1, tzinfo=timezone.utc)
    hotels = [(0, i, start + timedelta(seconds=draw.randrange(200)), draw.choice(["a_5_X_P", "a_5_X_P", "b_4_X_P", "c_3_Y_P", "d"]),
               draw.choice([None, 10.0, 20.0, 30.0, 40.0])) for i in range(300)]
    flights = [(0, i, start + timedelta(seconds=draw.randrange(-3, 210)), "D", draw.choice(["X", "X", "Y", "Z", None]), "EUR",
                draw.choice([None, 100])) for i in range(100)]
    found = known_price_pairs(
        spark.createDataFrame(flights, "topic_partition int, record_offset long, record_ts timestamp, departure string, "
                                       "arrival string, currency string, price int"),
        spark.createDataFrame(hotels, "topic_partition int, record_offset long, record_ts timestamp, "
                                      "name_rating_city_country string, price double")).collect()
    expected = {}
    for _, offset, at, _, city, _, _ in flights:
        for _, _, since, key, price in sorted(hotels, key=lambda h: (h[2], h[1])):
            if price is not None and since <= at and key != "d" and key.split("_")[2] == city:
                expected[offset, key.split("_")[0]] = price
    assert len(found) == len(expected)
    assert {(r.flight_offset, r.hotel_name): r.hotel_price for r in found} == expected


def test_sessions_of_distant_times_and_one_common_flight(spark):
    times = [-2**63, 253_402_300_800_000, 253_402_300_800_001, 2**63 - 1, *(i * 1_000_000 for i in range(500)), 10**12]
    rows = [(None, 1, "X", None, 5, t) for t in times]
    found = quote_sessions(spark.createDataFrame(rows, "airline string, flightno int, departure string, arrival string, "
                                                       "price int, update_timestamp long").repartition(4)).collect()
    assert {(r.first_update, r.last_update, r.quotes) for r in found} == {
        (-2**63, -2**63, 1), (0, 499_000_000, 500), (10**12, 10**12, 1),
        (253_402_300_800_000, 253_402_300_800_001, 2), (2**63 - 1, 2**63 - 1, 1)}
