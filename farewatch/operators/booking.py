"""Whether to book a quoted fare now or wait: the chance that its route is cheaper on average in the days after.

Logarithms of prices are taken to be a level of the route, a trend that all routes share, and noise of one size on all
routes. The mean of the coming quotes is then expected at the route's level, give or take the noise that is left in a mean
of as many quotes as the route usually gets, and the uncertainty of the level itself. A quote's distance from that, in
standard deviations, gives the chance. Everything is learned from grouped sums over the quotes before the first day.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.operators.quotes import ROUTE

DAY_MS = 86_400_000
# Quotes older than this many days count as that old, so that a wrong date can't bend the trend.
OLDEST = 90.0
# Makes the logistic function follow the normal distribution, to within 0.01.
LOGISTIC_SCALE = 1.702


def book_or_wait(quotes: DataFrame, start: str = "2026-03-18", days: int = 7, horizon: int = 7, min_quotes: int = 30) -> DataFrame:
    """Quotes of the ``days`` from ``start`` (UTC) on with ``fall_chance``, the chance from 0 to 1 that the mean price of the
    route's quotes in the ``horizon`` days after is below their own. Covers routes with ``min_quotes`` quotes before
    ``start``, and learns from those alone. Prices below 1 count as 1."""
    first = datetime.fromisoformat(start).replace(tzinfo=timezone.utc)
    start_ms, end_ms = (int(t.timestamp() * 1000) for t in (first, first + timedelta(days=days)))
    day = F.greatest((F.col("update_timestamp").cast("double") - start_ms) / DAY_MS, F.lit(-OLDEST))
    dated = quotes.dropna(subset=["price", "update_timestamp", *ROUTE]).withColumns(
        {"day": day, "log_price": F.log(F.greatest("price", F.lit(1)).cast("double"))})

    n = F.count("*")
    routes = dated.filter(F.col("update_timestamp") < start_ms).groupBy(*ROUTE).agg(
        n.alias("n"), F.avg("day").alias("mean_day"), F.avg("log_price").alias("level"), F.min("day").alias("since"),
        (F.covar_pop("day", "log_price") * n).alias("slope_sum"), (F.var_pop("day") * n).alias("day_sum"),
        (F.var_pop("log_price") * n).alias("price_sum")).filter(F.col("n") >= min_quotes)
    trend = F.coalesce(F.try_divide(F.sum("slope_sum"), F.sum("day_sum")), F.lit(0.0))
    noise = (F.sum("price_sum") - trend * F.sum("slope_sum")) / (F.sum("n") - F.count("*"))
    common = routes.agg(trend.alias("trend"), F.greatest(noise, F.lit(1e-6)).alias("noise"))  # a single row

    coming = F.greatest(F.col("n") * horizon / F.greatest(-F.col("since"), F.lit(1.0)), F.lit(1.0))
    # The mean of prices lies above the exponential of the mean logarithm by half the variance.
    expected = F.col("level") + F.col("noise") / 2 + F.col("trend") * (F.col("day") + horizon / 2 - F.col("mean_day"))
    distance = (F.col("log_price") - expected) / F.sqrt(F.col("noise") * (1 / coming + 1 / F.col("n")))
    return (dated.filter(F.col("update_timestamp").between(start_ms, end_ms - 1)).join(routes, ROUTE)
            .join(F.broadcast(common))
            .select("topic_partition", "record_offset", *ROUTE, "price",
                    (1 / (1 + F.exp(-LOGISTIC_SCALE * distance))).alias("fall_chance")))
