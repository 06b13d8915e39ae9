"""A caller's SQL over feeds that the caller declares, as continuous queries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farewatch.operators.keyed_table import KeyedTable
from farewatch.session import delete_folder
from farewatch.sources.decode import FeedSpec
from farewatch.sources.tables import RECORD_ID
from farewatch.streaming.jobs import feed_rows, start_query, tagged_union
from farewatch.streaming.publish import UpsertPublisher, batch_path
from farewatch.streaming.sources import decoded_stream
from farewatch.streaming.state import NewRecords


def register_stream(records: DataFrame, spec: FeedSpec, dedup: bool = True) -> None:
    """Make the decoded messages of a record stream a view named after the declared feed."""
    decoded_stream(records, spec, dedup=dedup).select(*spec.field_names).createOrReplaceTempView(spec.name)


def start_statement(result: DataFrame, name: str, out: str, checkpoint: str, trigger: dict,
                    mode: str = "complete") -> StreamingQuery:
    """Keep the result of a statement over streams current, as one folder per trigger under ``out``.

    In ``complete`` mode (aggregates) the newest folder holds the whole result; in ``append`` mode (no aggregate) all
    folders together do.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(out, batch_id))

    return (result.writeStream.queryName(name).outputMode(mode).trigger(**trigger)
            .option("checkpointLocation", f"{checkpoint}/{name}").foreachBatch(write).start())


@dataclass(frozen=True)
class KeyedResult:
    """A result table that a caller declares: its name, its columns as in CREATE TABLE, and its primary key."""

    name: str
    columns: str
    key: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return T.StructType.fromDDL(self.columns).names


def start_keyed_statement(feeds: dict[FeedSpec, DataFrame], result: KeyedResult, statement: str, out: str, checkpoint: str,
                          trigger: dict, dedup: bool = True, distinct: dict[str, list[str]] | None = None,
                          **publish) -> StreamingQuery:
    """Keep a declared table current with a caller's ``INSERT INTO ... SELECT`` over live feeds, which may join, aggregate and
    filter them as it likes.

    Each trigger adds its messages to one stored table per feed and runs the statement over those, as Spark can't maintain
    such a statement by itself. Rows that differ from those published before are published as keyed upserts, and rows that
    are gone as deletes. The work of a trigger grows with all messages so far, so triggers should be long.

    Some results, such as lowest and highest values, don't change when rows repeat. For such a statement, ``distinct`` names
    the columns that it uses of each feed. It then reads each combination of their values once, and a join of two feeds
    grows with the different prices of a city, not with all pairs of messages.
    """
    spark = next(iter(feeds.values())).sparkSession
    table = KeyedTable(spark, f"{out}/state/{result.name}", f"{result.columns}, _live boolean", list(result.key))
    publisher = UpsertPublisher(out, list(result.key), result.names, **publish)

    def update(new: DataFrame, batch_id: int) -> None:
        for spec in feeds:
            folder = f"{out}/feeds/{spec.name}"
            (new.filter(F.col("topic") == spec.name).select(f"{spec.name}.*")
             .write.mode("overwrite").parquet(batch_path(folder, batch_id)))
            # A trigger that is tried again must not see what later ones would have added.
            rows = spark.read.parquet(folder).filter(F.col("batch_id") <= batch_id)
            used = (distinct or {}).get(spec.name)
            (rows.select(*used).distinct() if used else rows.select(*spec.field_names)).createOrReplaceTempView(spec.name)
        answer = batch_path(f"{out}/state/answer", batch_id)
        spark.createDataFrame([], result.columns).write.mode("overwrite").parquet(answer)
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {result.name} ({result.columns}) USING parquet OPTIONS (path '{answer}')")
        spark.sql(statement)
        rows = spark.read.schema(result.columns).parquet(answer).withColumn("_live", F.lit(True))
        before = table.read(before=batch_id).filter("_live")
        changed = rows.exceptAll(before)
        gone = before.select(*result.key).exceptAll(rows.select(*result.key))
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema if f.name not in (*result.key, "_live")]
        deletes = gone.select(*result.key, *missing, F.lit(False).alias("_live"))
        publisher.publish(table.upsert(changed.unionByName(deletes), batch_id), batch_id, ~F.col("_live"))
        delete_folder(spark, answer)

    parts = [feed_rows(records, spec).select(F.lit(spec.name).alias("topic"), *RECORD_ID, "outcome", "payload",
                                             F.struct(*spec.field_names).alias(spec.name)) for spec, records in feeds.items()]
    handler = NewRecords(spark, f"{out}/state", update, dedup, f"{out}/quarantine")
    return start_query(reduce(tagged_union, parts), result.name, checkpoint, trigger, handler=handler)
