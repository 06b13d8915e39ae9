"""Hotel quote helpers and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewatch.functions.columns import split_part0

KEY = "name_rating_city_country"


def with_attributes(hotels: DataFrame) -> DataFrame:
    """Unpack the packed hotel key into hotel_name, rating, city and country.

    Parts are cut at every literal ``_`` and taken as written; a name that
    itself contains ``_`` shifts the later parts.
    """
    return hotels.select("*", *[split_part0(KEY, i).alias(n) for i, n in
                                enumerate(("hotel_name", "rating", "city", "country"))])


def attributes(hotels: DataFrame) -> DataFrame:
    return with_attributes(hotels).select("topic_partition", "record_offset", "hotel_name",
                                          "rating", "city", "country")


def price_by_city_rating(hotels: DataFrame) -> DataFrame:
    """Quotes, distinct hotels and price range per (city, rating) as written."""
    return (with_attributes(hotels).groupBy("city", "rating").agg(
        F.count(F.lit(1)).alias("quotes"), F.countDistinct("hotel_name").alias("hotels"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price")))


def breakfast_premium(hotels: DataFrame) -> DataFrame:
    """Average price with and without breakfast per city, and the difference."""
    h = with_attributes(hotels).filter(F.col("breakfast_included").isNotNull() & F.col("price").isNotNull())
    out = h.groupBy("city").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.avg(F.when(F.col("breakfast_included"), F.col("price"))).alias("with_breakfast"),
        F.avg(F.when(~F.col("breakfast_included"), F.col("price"))).alias("without_breakfast"))
    return out.withColumn("premium", F.col("with_breakfast") - F.col("without_breakfast"))


def cheapest_hotel_per_city(hotels: DataFrame) -> DataFrame:
    """Lowest price ever quoted per city, with every hotel key quoting it.

    The quotes are first reduced to one row per (city, hotel key) by partial
    aggregation, so the per-city ranking only sees one row per hotel.
    """
    per_hotel = (with_attributes(hotels).filter(F.col("price").isNotNull())
                 .groupBy("city", KEY).agg(F.min("price").alias("price")))
    w = Window.partitionBy("city")
    return (per_hotel.withColumn("_best", F.min("price").over(w))
            .filter(F.col("price") == F.col("_best"))
            .select("city", KEY, split_part0(KEY, 0).alias("hotel_name"), "price"))
