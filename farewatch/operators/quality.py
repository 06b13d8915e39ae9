"""Feed health: decode outcomes, resent messages, volumes and delivery lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.functions.columns import hour_floor, utc_date_of_ts
from farewatch.sources.decode import BAD_VALUE, DECODED, NOT_OBJECT, FeedSpec, json_object_values, parse_messages
from farewatch.sources.tables import RECORD_ID


def message_outcomes(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per message: its outcome, stored copies and a 128-bit payload digest.

    The digest (MD5 of the exact text) stands in for the payload in the
    resent-message count, so that shuffle moves 16 bytes per message instead
    of the message text.
    """
    parsed = parse_messages(records, spec, keep=[*RECORD_ID, "record_ts", "payload"])
    digest = F.unhex(F.md5(F.col("payload")))
    # copies are whole-row equal, so grouping by every column is one hash aggregate
    return (parsed.select(*RECORD_ID, "record_ts", "outcome", digest.alias("digest"))
            .groupBy(*RECORD_ID, "record_ts", "outcome", "digest")
            .agg(F.count(F.lit(1)).alias("copies")))


def quality_report(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Stored rows, messages and messages by outcome; resent counts repeated payload texts.

    A message is resent when the same text occurred at an earlier message of
    the topic, so per distinct text all messages but the first are resent:
    ``resent = messages with a payload - distinct payloads``.
    """
    m = message_outcomes(records, spec)
    return m.agg(
        F.sum("copies").alias("table_rows"), F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("outcome") == DECODED, 1)).alias("decoded"),
        F.count(F.when(F.col("outcome") == NOT_OBJECT, 1)).alias("not_object"),
        F.count(F.when(F.col("outcome") == BAD_VALUE, 1)).alias("bad_value"),
        (F.count("digest") - F.countDistinct("digest")).alias("resent"),
    ).select(F.lit(spec.table).alias("topic"), "*")


def hourly_volume(records: DataFrame, topic: str) -> DataFrame:
    """Distinct records and stored rows per UTC hour of arrival."""
    per = records.groupBy(*RECORD_ID, "record_ts").agg(F.count(F.lit(1)).alias("copies"))
    return (per.groupBy(hour_floor("record_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"), F.sum("copies").alias("table_rows"))
            .select(F.lit(topic).alias("topic"), "hour", "records", "table_rows"))


def lag_stats(decoded: DataFrame, topic: str) -> DataFrame:
    """Delivery lag (arrival minus quote time) per UTC day of arrival.

    Exact nearest-rank quantiles in two steps, so that no task puts all lags of a day in order. Running counts over
    bins of 65,536 ms show which bin holds each quantile, and running counts within those bins find the lag itself.
    A time so odd that the lag overflows counts as the longest lag.
    """
    lag = F.coalesce(F.try_subtract(F.unix_millis("record_ts"), F.col("update_timestamp")), F.lit(2**63 - 1))
    lags = (decoded.filter(F.col("update_timestamp").isNotNull())
            .groupBy(utc_date_of_ts("record_ts").alias("record_date"), lag.alias("lag_ms"))
            .agg(F.count("*").alias("c")).withColumn("bin", F.shiftright("lag_ms", 16)))
    day = Window.partitionBy("record_date")
    bins = (lags.groupBy("record_date", "bin").agg(
        F.sum("c").alias("in_bin"), F.max("lag_ms").alias("longest"),
        F.sum(F.when(F.col("lag_ms") > 3_600_000, F.col("c")).otherwise(0)).alias("late"))
        .withColumn("n", F.sum("in_bin").over(day))
        .withColumn("before", F.sum("in_bin").over(day.orderBy("bin")) - F.col("in_bin")))

    def reaches(count: Column, percent: int) -> Column:
        return count * 100 >= F.col("n") * percent

    def holds(percent: int) -> Column:
        return reaches(F.col("before") + F.col("in_bin"), percent) & ~reaches(F.col("before"), percent)

    held = bins.filter(holds(50) | holds(99)).select("record_date", "bin", "n", "before")
    upto = F.col("before") + F.sum("c").over(Window.partitionBy("record_date", "bin").orderBy("lag_ms"))
    quantiles = (lags.join(held, ["record_date", "bin"]).withColumn("upto", upto).groupBy("record_date").agg(
        *[F.min(F.when(reaches(F.col("upto"), p), F.col("lag_ms"))).alias(f"p{p}_lag_ms") for p in (50, 99)]))
    days = bins.groupBy("record_date").agg(
        F.sum("in_bin").alias("messages"), F.max("longest").alias("max_lag_ms"),
        (F.sum("late") / F.sum("in_bin")).alias("late_share"))
    return days.join(quantiles, "record_date").select(
        F.lit(topic).alias("topic"), "record_date", "messages", "p50_lag_ms", "p99_lag_ms", "max_lag_ms", "late_share")


# JSON types by the beginning of the name that Spark gives a value's type.
_JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}
_EXPECTED = {"string": "string", "boolean": "boolean"}


def schema_drift(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Fields of a feed's messages that its declaration doesn't cover, by day: undeclared ones, values of another JSON type
    than declared, and declared fields that are ``missing``, each with the number of messages.

    Only messages that are exactly one JSON object count; the object's own fields are looked at, not those inside them.
    """
    def entry(e: Column) -> Column:
        kind = F.lit("number")
        for begin, name in _JSON_TYPES.items():
            kind = F.when(F.startswith(F.schema_of_variant(e["value"]), F.lit(begin)), name).otherwise(kind)
        return F.struct(e["key"].alias("field"), kind.alias("json_type"))

    entries = F.array_distinct(F.transform(F.map_entries(json_object_values(F.col("payload"))), entry))
    # An entry without a name counts the messages themselves.
    every = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("").alias("json_type")))
    counts = (records.select(*RECORD_ID, utc_date_of_ts("record_ts").alias("record_date"), F.concat(entries, every).alias("_entries"))
              .filter("_entries is not null").dropDuplicates(RECORD_ID).select("record_date", F.inline("_entries"))
              .groupBy("record_date", "field", "json_type").agg(F.count("*").alias("messages")))
    declared = dict(spec.fields)
    expected = F.create_map(*[F.lit(x) for name, kind in declared.items() for x in (name, _EXPECTED.get(kind, "number"))])
    drifted = counts.filter("field is not null").withColumn("declared", F.col("field").isin(*declared)).filter(
        ~F.col("declared") | ~F.col("json_type").isin("null") & (F.col("json_type") != F.try_element_at(expected, "field")))
    days = counts.filter("field is null").select("record_date", F.col("messages").alias("_all"), F.explode(F.array(*map(F.lit, declared))).alias("field"))
    present = counts.groupBy("record_date", "field").agg(F.sum("messages").alias("_present"))
    missing = (days.join(present, ["record_date", "field"], "left")
               .withColumn("messages", F.col("_all") - F.coalesce("_present", F.lit(0))).filter("messages > 0")
               .withColumns({"json_type": F.lit("missing"), "declared": F.lit(True)}))
    columns = [F.lit(spec.table).alias("topic"), "record_date", "field", "json_type", "declared", "messages"]
    return drifted.select(*columns).union(missing.select(*columns))
