"""Stored feed tables.

Each feed is a dump of a bus topic: one row per stored record with
``topic_partition``, ``record_offset``, ``record_ts`` and the message text in
``payload`` (the upsert topic also carries ``msg_key``). A record exported
twice appears as two identical rows; ``(topic_partition, record_offset)``
names the record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

KEYED_RECORD_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

WORDS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("word", T.StringType()),
])

RECORD_ID = ["topic_partition", "record_offset"]
# Total order of records within a topic: arrival time, then partition and offset.
RECORD_ORDER = ["record_ts", "topic_partition", "record_offset"]

QUOTE_TABLES = ("flight_usd_feed", "hotel_usd_feed", "flight_quote_feed", "hotel_quote_feed")
UPSERT_TABLE = "trip_upsert_log"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table (Parquet) from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_records(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored topic with the record columns cast to their declared types."""
    df = read_table(spark, data_dir, name)
    schema = KEYED_RECORD_SCHEMA if "msg_key" in df.columns else RECORD_SCHEMA
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per stored record: whole-row export copies collapse to one."""
    return records.dropDuplicates(RECORD_ID)
