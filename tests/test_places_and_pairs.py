"""Pairs of common cities, spellings of places and forecast errors, on rows made up for the tests."""

import re
from datetime import datetime, timezone

from helpers import records, write_table
from pyspark.sql import functions as F

from farewatch.operators.forecast import forecast_accuracy
from farewatch.plans import batch


def _half_and_half(spark, name):
    return spark.range(200).select(F.col("id").alias(name), F.concat(F.lit("k"), F.col("id") % 2).alias("k"))


def test_place_directory(spark, scratch):
    usd = [{"DEPARTURE": "PORTALDEN", "ARRIVAL": "Port Alden"}, {"DEPARTURE": "PORTALDEN", "ARRIVAL": " "}]
    quotes = [{"departure": "Port Alden", "arrival": "Évora"}, {"departure": " port  alden", "arrival": "Evora"}]
    hotels = [{"name_rating_city_country": "H_4_Évora_P"}, {"name_rating_city_country": "H_4"}]
    for name, rows in (("flight_usd_feed", usd), ("flight_quote_feed", quotes), ("hotel_quote_feed", hotels),
                       ("hotel_usd_feed", [{"CITY": "PORTALDEN"}, {"CITY": None}])):
        write_table(records(spark, rows), scratch, name)
    assert {tuple(r) for r in batch.place_directory(spark, scratch).collect()} == {
        ("PORTALDEN", "PORTALDEN", 2, 1), ("Port Alden", "PORTALDEN", 2, 0), (" port  alden", "PORTALDEN", 1, 0),
        ("Évora", "Évora", 1, 0), ("Évora", "Évora", 0, 1), ("Evora", "Evora", 1, 0)}


def test_forecast_errors_by_number_of_quotes(spark):
    def ms(day: int, month: int = 3) -> int:
        return int(datetime(2026, month, day, tzinfo=timezone.utc).timestamp() * 1000)

    def route(name: str, quotes: int) -> list[tuple]:
        return [(name, "Y", "EUR", 100, ms(1 + i % 17)) for i in range(quotes)]

    rows = [*route("small", 29), *route("a", 30), *route("b", 59), *route("c", 60), *route("big", 240)]
    rows += [(name, "Y", "EUR", price, ms(20)) for name, price in
             (("small", 1), ("a", 110), ("a", 130), ("b", 100), ("c", None), ("big", 90))]
    found = forecast_accuracy(spark.createDataFrame(
        rows, "departure string, arrival string, currency string, price int, update_timestamp long")).collect()
    assert {(r.size_from, r.routes, r.scored_days, r.quotes) for r in found} == {(30, 2, 2, 3), (240, 1, 1, 1)}
    assert {r.size_from: round(r.baseline_error, 6) for r in found} == {30: 10, 240: 10}
    assert {r.size_from: round(r.forecast_error, 6) for r in found} == {30: 10, 240: 10}
