"""Reading quarantined messages again, once it is known how their bad values are meant.

``start_landing`` leaves a typed table and a quarantine for each feed. A replay adds the messages that now decode to the
typed table, as partitions of its own with a negative ``batch_id``. A message leaves the quarantine by landing: whoever reads
the quarantine with ``quarantined`` no longer sees it. So there is no moment at which a message is in both places or in
none, and a replay that was interrupted or is repeated adds only what hasn't landed yet. No file is changed or deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farewatch.session import child_names
from farewatch.sources.decode import DECODED, FeedSpec, parse_messages
from farewatch.sources.tables import RECORD_ID

PLACE = "record_date date, batch_id bigint"
QUARANTINE = f"topic string, topic_partition int, record_offset bigint, record_ts timestamp, reason string, payload string, {PLACE}"


def decimal_commas(text: Column) -> Column:
    """'12,5' read as 12.5; 'n/a' and the empty text as no value."""
    return F.when(~text.isin("", "n/a"), F.regexp_replace(text, r"^([0-9]+),([0-9]+)\z", "$1.$2"))


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of a landed table; none if nothing has been written there."""
    if not any(name.startswith("record_date=") for name in child_names(spark, path)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def landed(spark: SparkSession, out: str, spec: FeedSpec) -> DataFrame:
    """All messages of the typed table."""
    fields = ", ".join(f"`{name}` {kind}" for name, kind in spec.fields)
    schema = f"topic_partition int, record_offset bigint, record_ts timestamp, {fields}, {PLACE}"
    return _stored(spark, f"{out}/typed/{spec.name}", schema)


def replayed(spark: SparkSession, out: str, spec: FeedSpec) -> DataFrame:
    """Messages of the typed table that came from the quarantine."""
    return landed(spark, out, spec).filter("batch_id < 0")


def ever_quarantined(spark: SparkSession, out: str, spec: FeedSpec) -> DataFrame:
    """All messages that didn't decode when they arrived."""
    return _stored(spark, f"{out}/quarantine/{spec.name}", QUARANTINE)


def quarantined(spark: SparkSession, out: str, spec: FeedSpec) -> DataFrame:
    """Messages that are in the quarantine now."""
    return still_waiting(ever_quarantined(spark, out, spec), replayed(spark, out, spec))


def still_waiting(messages: DataFrame, replays: DataFrame) -> DataFrame:
    """Quarantined ``messages`` that aren't among ``replays``."""
    return messages.join(replays.select(*RECORD_ID), RECORD_ID, "left_anti")


def replay(spark: SparkSession, out: str, spec: FeedSpec, correct: Callable[[Column], Column]) -> None:
    """Decode the feed's quarantined messages with ``correct`` applied to texts in numeric fields, and land those that decode.
    Only one replay of a feed may run at a time."""
    replays = replayed(spark, out, spec)
    waiting = still_waiting(ever_quarantined(spark, out, spec), replays)
    number = F.least(F.lit(0), replays.agg(F.min("batch_id")).scalar()) - 1
    landing = (parse_messages(waiting, spec, [*RECORD_ID, "record_ts", "record_date"], correct)
               .filter(F.col("outcome") == DECODED).withColumn("batch_id", number.cast("long")))
    columns = [*RECORD_ID, "record_ts", *spec.field_names, "record_date", "batch_id"]
    # Each day's messages together, so that a day gets few files. Ranges of days would decode everything twice, to find their limits.
    (landing.select(*columns).hint("rebalance", "record_date").write.mode("append")
     .partitionBy("record_date", "batch_id").parquet(f"{out}/typed/{spec.name}"))


def replay_outcomes(spark: SparkSession, out: str, spec: FeedSpec) -> DataFrame:
    """Each message that was ever quarantined: ``landed`` with its price, if it has one, or the reason why it still isn't."""
    price = next((F.col(name).cast(T.DoubleType()) for name in ("PRICE_USD", "price") if name in spec.field_names), F.lit(None))
    landed = replayed(spark, out, spec).select(*RECORD_ID, F.lit("landed").alias("_landed"), price.alias("price"))
    return ever_quarantined(spark, out, spec).join(landed, RECORD_ID, "left").select(
        "topic", *RECORD_ID, F.coalesce("_landed", "reason").alias("outcome"), "price")
