"""A stored table of daily trip prices, into which loads of the upsert topic are merged.

Deleted keys stay in the stored table, without a price, so that an older record that arrives late can't revive them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewatch.operators.keyed_table import KeyedTable
from farewatch.operators.upserts import AT_TYPE, parse_trip_value
from farewatch.sources.tables import RECORD_ORDER

KEY = ["DEPARTURE", "ARRIVAL", "ARRIVAL_DATE"]


def with_key(log: DataFrame) -> DataFrame:
    """``log`` with the fields of its JSON key and ``usable``: whether the key is one JSON object whose places are
    texts or null and whose date is a real date or null."""
    # As in decoding, the key must be the first of exactly two array elements.
    pair = F.try_parse_json(F.concat(F.lit("["), F.col("msg_key"), F.lit(',{"_end":"1"}]')))
    log = log.withColumn("_k", pair)

    def kind(path: str) -> Column:
        return F.coalesce(F.schema_of_variant(F.try_variant_get("_k", path, "variant")), F.lit("VOID"))

    def text(name: str) -> Column:
        return F.when(kind(f"$[0].{name}") == "STRING", F.try_variant_get("_k", f"$[0].{name}", "string"))

    one_object = (kind("$[0]").startswith("OBJECT") & (kind("$[2]") == "VOID")
                  & F.coalesce(F.try_variant_get("_k", "$[1]._end", "string") == "1", F.lit(False)))
    texts = kind("$[0].DEPARTURE").isin("STRING", "VOID") & kind("$[0].ARRIVAL").isin("STRING", "VOID")
    date = F.when(text("ARRIVAL_DATE").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                  F.try_to_timestamp(text("ARRIVAL_DATE"), F.lit("yyyy-MM-dd")).cast("date"))
    dated = (kind("$[0].ARRIVAL_DATE") == "VOID") | date.isNotNull()
    return log.select("*", text("DEPARTURE").alias("DEPARTURE"), text("ARRIVAL").alias("ARRIVAL"),
                      date.alias("ARRIVAL_DATE"), (one_object & texts & dated).alias("usable")).drop("_k")


def _stored(spark: SparkSession, table: str) -> KeyedTable:
    return KeyedTable(spark, table, f"DEPARTURE string, ARRIVAL string, ARRIVAL_DATE date, at {AT_TYPE}, payload string", KEY)


def merge_load(spark: SparkSession, table: str, log: DataFrame) -> None:
    """Merge upsert records into the table in the folder ``table``, which is made if missing.

    The record with the greatest (record_ts, topic_partition, record_offset) decides about its key; records with an
    unusable key are left out (``with_key`` tells them). Merging a load again changes nothing.
    """
    rows = with_key(log).filter("usable").select(*KEY, F.struct(*RECORD_ORDER).alias("at"), "payload")
    _stored(spark, table).merge(rows, "at")


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Current rows: the key, ``TOTAL_PRICE`` and ``updated_at``."""
    rows = _stored(spark, table).read().filter("payload is not null")
    price = parse_trip_value(rows.select(*[F.col(k).alias(f"_{k}") for k in KEY], "at", "payload"))
    return price.select(*[F.col(f"_{k}").alias(k) for k in KEY], "TOTAL_PRICE", F.col("at.record_ts").alias("updated_at"))


def audit(published: DataFrame, computed: DataFrame) -> DataFrame:
    """Published and computed price of every key, and on which side it stands."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*KEY, F.lit(name).alias("_side"), F.col("TOTAL_PRICE").alias("_price"))

    def price(name: str) -> Column:
        return F.max(F.when(F.col("_side") == name, F.col("_price")))

    status = (F.when(F.count_distinct("_side") == 2, "both").when(F.max("_side") == "published", "left_over")
              .otherwise("missing"))
    return side(published, "published").union(side(computed, "computed")).groupBy(*KEY).agg(
        price("published").alias("published_price"), price("computed").alias("computed_price"), status.alias("status"))
