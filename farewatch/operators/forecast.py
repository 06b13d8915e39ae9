"""Daily fare forecast per busy route.

Model: log price = route level + common trend x day + noise. The trend is
the within-route least-squares slope pooled over all busy routes (prices
move by a similar share per day on every route, and pooling keeps the slope
stable for thin routes). Everything is a pair of grouped aggregates: per-route
sums give each level and that route's contribution to the pooled slope.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.functions.columns import utc_date_of_ms

ROUTE = ["departure", "arrival", "currency"]


def dated_prices(flights: DataFrame) -> DataFrame:
    """Priced quotes of complete routes with their ``quote_date``."""
    return (flights.dropna(subset=["price", "update_timestamp", *ROUTE])
            .select(*ROUTE, "price", utc_date_of_ms("update_timestamp").alias("quote_date")))


def fare_forecast(flights: DataFrame, start: str = "2026-03-18", end: str = "2026-03-31",
                  min_quotes: int = 30) -> DataFrame:
    """Predicted daily average price for each busy route and each day from ``start`` to ``end``.

    Training uses the quotes dated before ``start``; a route is busy with at
    least ``min_quotes`` training quotes. Prices below 1 count as 1.
    """
    start_d, end_d = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    q = (dated_prices(flights).filter(F.col("quote_date") < F.lit(start_d))
         .select(*ROUTE, F.unix_date("quote_date").cast("double").alias("x"),
                 F.log(F.greatest("price", F.lit(1)).cast("double")).alias("y")))
    per = q.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        (F.sum(F.col("x") * F.col("y")) - F.sum("x") * F.sum("y") / F.count(F.lit(1))).alias("sxy"),
        (F.sum(F.col("x") * F.col("x")) - F.sum("x") * F.sum("x") / F.count(F.lit(1))).alias("sxx"),
    ).filter(F.col("n") >= min_quotes)
    slope = per.agg(F.coalesce(F.sum("sxy") / F.sum("sxx"), F.lit(0.0)).alias("b"),
                    F.lit(1).alias("_one"))
    days = F.sequence(F.lit(start_d), F.lit(end_d), F.expr("INTERVAL 1 DAY"))
    # the pooled slope is a single row: broadcast it to every route
    out = per.withColumn("_one", F.lit(1)).join(F.broadcast(slope), "_one")
    return (out.select(*ROUTE, "mx", "my", "b", F.explode(days).alias("quote_date"))
            .select(*ROUTE, "quote_date",
                    F.exp(F.col("my") + F.col("b") * (F.unix_date("quote_date") - F.col("mx")))
                    .alias("predicted_avg_price")))


def forecast_accuracy(flights: DataFrame, start: str = "2026-03-18", end: str = "2026-03-31",
                      min_quotes: int = 30) -> DataFrame:
    """Mean absolute error of ``fare_forecast``, and of predicting each route's mean training price, by how many quotes
    a route had to learn from: classes from ``min_quotes`` on, each twice as wide as the one before."""
    prices = dated_prices(flights)
    size_from = F.expr(f"shiftleft({min_quotes}L, length(bin(n div {min_quotes})) - 1)")
    trained = (prices.filter(F.col("quote_date") < start).groupBy(*ROUTE)
               .agg(F.count("*").alias("n"), F.avg("price").alias("mean")).filter(F.col("n") >= min_quotes)
               .select(*ROUTE, "mean", size_from.alias("size_from")))
    actual = prices.filter(F.col("quote_date").between(start, end)).groupBy(*ROUTE, "quote_date").agg(
        F.avg("price").alias("actual"), F.count("*").alias("quotes"))
    routes = (fare_forecast(flights, start, end, min_quotes).join(actual, [*ROUTE, "quote_date"]).join(trained, ROUTE)
              .groupBy("size_from", *ROUTE).agg(
                  F.count("*").alias("days"), F.sum("quotes").alias("quotes"),
                  F.sum(F.abs(F.col("mean") - F.col("actual"))).alias("baseline"),
                  F.sum(F.abs(F.col("predicted_avg_price") - F.col("actual"))).alias("forecast")))
    return routes.groupBy("size_from").agg(
        F.count("*").alias("routes"), F.sum("days").alias("scored_days"), F.sum("quotes").alias("quotes"),
        (F.sum("baseline") / F.sum("days")).alias("baseline_error"),
        (F.sum("forecast") / F.sum("days")).alias("forecast_error"))
