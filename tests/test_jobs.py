"""Jobs without reference SQL, checked against brute force, laws or exact counts."""

import itertools
import json
import os
import random

from pyspark.sql import functions as F

from farewatch.operators import quotes, routes, transforms
from farewatch.plans import batch
from farewatch.sources.decode import FLIGHT_QUOTES


def _brute_connections(legs):
    best = {}
    places = {p for (o, d, c) in legs for p in (o, d)}
    cur = {c for (_, _, c) in legs}
    for c in cur:
        for k in (1, 2, 3):
            for path in itertools.permutations(places, k + 1):
                hops = [(path[i], path[i + 1], c) for i in range(k)]
                if all(h in legs for h in hops):
                    total = sum(legs[h] for h in hops)
                    key = (path[0], path[-1], c)
                    if key not in best or (total, k) < best[key]:
                        best[key] = (total, k)
    return best


def test_cheapest_connections_equal_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("ABCDEF"), rnd.choice("ABCDEF"), rnd.choice(["USD", "EUR"]), rnd.randint(-20, 100))
            for _ in range(60)]
    rows += [(None, "A", "USD", 1), ("A", "B", None, 1), ("A", "B", "USD", None)]
    df = spark.createDataFrame(rows, "departure string, arrival string, currency string, price int")
    legs = {}
    for o, d, c, p in rows:
        if None not in (o, d, c, p) and o != d:
            legs[(o, d, c)] = min(p, legs.get((o, d, c), p))
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in routes.cheapest_connections(df).collect()}
    assert got == _brute_connections(legs)


def test_approximate_jobs_within_bounds(spark, sf001):
    flights = batch.decoded(spark, sf001, "flight_quotes")
    est = {r["departure"]: r for r in quotes.approx_distinct_flights(flights).collect()}
    exact = flights.groupBy("departure").agg(
        F.countDistinct("airline", "flightno", "arrival").alias("f"), F.countDistinct("airline").alias("a"))
    for r in exact.collect():
        e = est[r["departure"]]
        for got, want in ((e["flights"], r["f"]), (e["airlines"], r["a"])):
            assert (got == want) if want <= 10 else abs(got - want) <= 0.05 * want
    prices = {}
    for r in flights.filter(F.col("price").isNotNull()).select(*quotes.ROUTE, "price").collect():
        prices.setdefault((r[0], r[1], r[2]), []).append(r[3])
    for r in quotes.approx_fare_quantiles(flights).collect():
        vals = prices[(r[0], r[1], r[2])]
        n = len(vals)
        assert r["quotes"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert sum(x < v for x in vals) <= q * n + 0.01 * n
            assert sum(x <= v for x in vals) >= q * n - 0.01 * n


def test_user_functions_equal_native(spark):
    # made-up words for the test, with full-case-mapping letters and NULLs
    rows = [(2, "straße"), (4, "ﬁsh"), (-6, None), (None, "x"), (3, "odd"), (0, ""), (2, "straße"),
            (9223372036854775806, "ǆ")]
    df = spark.createDataFrame(rows, "id bigint, word string")
    native = sorted(map(tuple, transforms.even_upper(df).collect()), key=str)
    user = sorted(map(tuple, transforms.apply_row_functions(df, transforms.even_id, transforms.upper_word,
                                                            "id bigint, word string").collect()), key=str)
    assert native == user
    assert (2, "STRASSE") in native and (4, "FISH") in native and (9223372036854775806, "Ǆ") in native


def test_messages_round_trip(spark, sf001, scratch):
    msgs = batch.append_messages(spark, sf001, destination=os.path.join(scratch, "append"))
    decoded = {(r[0], r[1]): tuple(r[2:]) for r in batch.decoded(spark, sf001, "flight_quotes").collect()}
    for r in msgs.limit(500).collect():
        body = json.loads(r["payload"])
        assert list(body) == FLIGHT_QUOTES.field_names
        assert tuple(body[f] for f in FLIGHT_QUOTES.field_names) == decoded[(r[0], r[1])]
    up = batch.cheapest_trip_messages(spark, sf001, destination=os.path.join(scratch, "up"))
    keys = [json.dumps(json.loads(r["msg_key"]), sort_keys=True) for r in up.collect()]
    assert len(keys) == len(set(keys))
    table = {tuple(json.loads(r["payload"]).values()) for r in up.collect()}
    assert table == {tuple(r) for r in batch.cheapest_trip(spark, sf001).collect()}


def test_cheapest_flight_ties_and_latest(spark):
    rows = [("A", 1, "X", "Y", 100, "USD", 5, 0), ("B", 2, "X", "Y", 100, "USD", 6, 1),
            ("A", 1, "X", "Y", 150, "USD", 7, 2), ("C", 3, "X", "Y", None, "USD", 8, 3),
            ("A", 1, "X", "Y", 90, None, 4, 4)]
    df = spark.createDataFrame(rows, "airline string, flightno int, departure string, arrival string, price int, "
                                     "currency string, update_timestamp bigint, record_offset bigint")
    df = df.withColumn("record_ts", F.current_timestamp()).withColumn("topic_partition", F.lit(0))
    got = {tuple(r) for r in quotes.cheapest_flight_per_route(df).collect()}
    assert got == {("X", "Y", None, "A", 1, 90), ("X", "Y", "USD", "A", 1, 100), ("X", "Y", "USD", "B", 2, 100)}
    latest = {(r[0], r[1]): (r[4], r[5], r[6]) for r in quotes.latest_quote_per_flight(df).collect()}
    assert latest[("A", 1)] == (150, "USD", 7)
