"""Fare and trip prices: worked examples and pre-aggregation against brute force."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from farewatch.operators import pricing, quotes
from farewatch.operators.hotels import with_attributes


def test_truncated_average(spark):
    rows = [("NEWYORK", "BARCELONA", 844, "USD"), ("NEWYORK", "BARCELONA", 366, "USD"),
            ("NEWYORK", "BARCELONA", 671, "USD"), ("LONDON", "PARIS", 559, "USD"),
            ("LONDON", "PARIS", 732, "USD"), ("LONDON", "CAIRO", None, "USD"), (None, "CAIRO", -7, None)]
    df = spark.createDataFrame(rows, "DEPARTURE string, ARRIVAL string, PRICE_USD int, CURRENCY string")
    got = {(r[0], r[1], r[3]): r[2] for r in pricing.avg_fare(df).collect()}
    assert got == {("NEWYORK", "BARCELONA", "USD"): 627, ("LONDON", "PARIS", "USD"): 645,
                   ("LONDON", "CAIRO", "USD"): None, (None, "CAIRO", None): -7}


def test_daily_trip_edge_cases(spark):
    hotels = spark.createDataFrame(
        [("Alpha Inn_4.5_Hong Kong_China", 100.5), ("Beta House_5_Hong Kong_China", 200.5),
         ("Short_4", 300.0), ("Under_Score Lodge_4_London_UK", 150.0)],
        "name_rating_city_country string, price double")
    flights = spark.createDataFrame(
        [("London", "Hong Kong", 700, 1609459200000), ("London", "Hong Kong", 500, 1609545599999),
         ("London", "Hong Kong", 900, 1609545600000), ("New York", "London", 400, 1609459200000),
         ("New York", "HONGKONG", 400, 1609459200000), ("New York", "", 400, 1609459200000)],
        "departure string, arrival string, price int, update_timestamp bigint")
    got = sorted((r[0], r[1], r[2], str(r[3])) for r in pricing.daily_trip_avg(flights, hotels).collect())
    assert got == [(750.5, "London", "Hong Kong", "2021-01-01"), (1050.5, "London", "Hong Kong", "2021-01-02")]


prices = st.one_of(st.none(), st.integers(min_value=0, max_value=2000))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.sampled_from(["X", "Y", "Z", None]),
                          prices, st.sampled_from(["USD", "usd", None])), max_size=25),
       st.lists(st.tuples(st.sampled_from(["X", "Y", None]), prices), max_size=15))
def test_summaries_equal_literal_join(spark, flights, hotels):
    f = spark.createDataFrame(flights, "DEPARTURE string, ARRIVAL string, PRICE_USD int, CURRENCY string")
    h = spark.createDataFrame(hotels, "CITY string, PRICE_USD int")
    got = {(r[0], r[1], r[3]): r[2] for r in pricing.cheapest_trip(f, h).collect()}
    expect = {}
    for dep, arr, fp, cur in flights:
        for city, hp in hotels:
            if arr is not None and arr == city:
                key = (dep, arr, cur)
                best = expect.get(key)
                total = None if fp is None or hp is None else fp + hp
                expect[key] = total if best is None else (best if total is None else min(best, total))
    assert got == expect
    counts = {(r[0], r[1], r[2]): (r[3], r[4]) for r in pricing.trip_pair_counts(
        f.withColumn("topic_partition", f.PRICE_USD), h).collect()}
    for key in expect:
        pairs = [(fp, hp) for dep, arr, fp, cur in flights for city, hp in hotels
                 if (dep, arr, cur) == key and arr == city]
        assert counts[key] == (len(pairs), sum(1 for a, b in pairs if a is not None and b is not None))


def test_daily_mean_equals_literal_pairs(spark):
    rnd = random.Random(7)
    flights = [(rnd.choice(["P", "Q"]), rnd.choice(["Hong Kong", "London", None]), rnd.choice([None, 100, 250, 333]),
                1609459200000 + rnd.randint(0, 3) * 86400000) for _ in range(40)]
    hotels = [(rnd.choice(["H_4_Hong Kong_C", "G_5_London_U", "Bad", None, "I_4.5_London_U"]),
               rnd.choice([None, 10.25, 99.5])) for _ in range(20)]
    f = spark.createDataFrame(flights, "departure string, arrival string, price int, update_timestamp bigint")
    h = spark.createDataFrame(hotels, "name_rating_city_country string, price double")
    got = {(r[1], r[2], str(r[3])): r[0] for r in pricing.daily_trip_avg(f, h).collect()}
    cities = [(r["city"], r["price"]) for r in with_attributes(h).collect()]
    groups = {}
    import datetime as dt
    for dep, arr, fp, ts in flights:
        day = str(dt.datetime.fromtimestamp(ts // 1000, dt.timezone.utc).date())
        for city, hp in cities:
            if arr is not None and city == arr:
                groups.setdefault((dep, arr, day), []).append(None if fp is None or hp is None else fp + hp)
    expect = {k: (sum(x for x in v if x is not None) / len([x for x in v if x is not None])
                  if any(x is not None for x in v) else None) for k, v in groups.items()}
    assert got.keys() == expect.keys()
    for k in got:
        assert (got[k] is None and expect[k] is None) or abs(got[k] - expect[k]) < 1e-9


def test_sessions_split_after_gap(spark):
    gap = 1_800_000
    ts = [0, gap, 2 * gap + 1, 2 * gap + 2, 10 * gap]
    df = spark.createDataFrame([("A", 1, "X", "Y", 100 + i, t) for i, t in enumerate(ts)],
                               "airline string, flightno int, departure string, arrival string, price int, "
                               "update_timestamp bigint")
    got = sorted((r["first_update"], r["last_update"], r["quotes"]) for r in quotes.quote_sessions(df).collect())
    assert got == [(0, gap, 2), (2 * gap + 1, 2 * gap + 2, 2), (10 * gap, 10 * gap, 1)]
