"""Per-batch publishing for streaming jobs, safe to retry.

Every micro-batch writes under its own ``batch_id`` folder with overwrite, so
a retried batch replaces what its first attempt wrote and never adds copies.
The table a stream of upserts defines is the latest message per key, by
batch id.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farewatch.operators.upserts import latest_per_key
from farewatch.session import delete_folder, path_exists
from farewatch.sinks.messages import encode_upserts, write_messages


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def upsert_view(spark: SparkSession, messages_dir: str, value_schema: T.StructType) -> DataFrame:
    """The table published upserts define: latest payload per key, deletes removed, parsed."""
    if not path_exists(spark, messages_dir):
        return spark.createDataFrame([], value_schema)
    msgs = spark.read.parquet(messages_dir)
    cur = latest_per_key(msgs, order=["batch_id", "seq"]).filter(F.col("payload").isNotNull())
    return cur.select(F.from_json("payload", value_schema).alias("_v")).select("_v.*")


def _with_seq(df: DataFrame) -> DataFrame:
    # Order of messages inside one batch; keys are unique per batch here.
    return df.withColumn("seq", F.lit(0).cast("long"))


class UpsertPublisher:
    """foreachBatch handler: encode a batch of changed rows as keyed upserts."""

    def __init__(self, out: str, key: list[str], value: list[str],
                 prepare: Callable[[DataFrame], DataFrame] | None = None,
                 kafka_topic: str | None = None, kafka_options: dict[str, str] | None = None):
        self.out, self.key, self.value, self.prepare = out, key, value, prepare
        self.kafka_topic, self.kafka_options = kafka_topic, kafka_options

    def publish(self, changed: DataFrame, batch_id: int, deleted: Column | None = None) -> None:
        """Publish changed rows; those for which ``deleted`` holds as deletes, without a value."""
        msgs = _with_seq(encode_upserts(changed, self.key, self.value, deleted))
        path = batch_path(f"{self.out}/messages", batch_id)
        write_messages(msgs, path)
        if self.kafka_topic:
            write_messages(msgs.sparkSession.read.parquet(path), self.kafka_topic, "kafka", self.kafka_options)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.publish(self.prepare(batch) if self.prepare else batch, batch_id)


class SnapshotPublisher(UpsertPublisher):
    """foreachBatch handler for complete-mode summaries.

    The batch (the full summary state, one row per group) is first written
    as a table, which both cuts the stateful plan out of the lineage and lets
    the next steps read it without re-running it. ``combine`` turns the
    summary into the full result; rows that differ from the previous batch's
    result (compared null-safely) are published as upserts.
    """

    def __init__(self, out: str, key: list[str], value: list[str],
                 combine: Callable[[DataFrame], DataFrame], **kw):
        super().__init__(out, key, value, **kw)
        self.combine = combine
        self._written: dict[int, list[str]] = {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state_path = batch_path(f"{self.out}/summary", batch_id)
        batch.write.mode("overwrite").parquet(state_path)
        result_path = batch_path(f"{self.out}/result", batch_id)
        self.combine(spark.read.parquet(state_path)).write.mode("overwrite").parquet(result_path)
        current = spark.read.parquet(result_path)
        prev_path = batch_path(f"{self.out}/result", batch_id - 1)
        changed = current.subtract(spark.read.parquet(prev_path)) if path_exists(spark, prev_path) else current
        self.publish(changed, batch_id)
        self._written[batch_id] = [state_path, result_path]
        # A retried batch needs the result before it; older ones that this run wrote can go.
        for old in [b for b in self._written if b < batch_id - 1]:
            for path in self._written.pop(old):
                delete_folder(spark, path)


def changelog_rows(current: DataFrame, previous: DataFrame | None, key: list[str]) -> DataFrame:
    """+I for new keys, and -U (old row) then +U (new row) for changed keys.

    Groups of an append-only input never disappear, so every row that left
    the previous table belongs to a revised key.
    """
    if previous is None:
        return current.select(F.lit("+I").alias("op"), "*")
    changed_new = current.subtract(previous)
    changed_old = previous.subtract(current)
    prev_keys = previous.select(*[F.col(k).alias("_p_" + k) for k in key]).withColumn("_had", F.lit(True))
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col("_p_" + k)) for k in key])
    news = changed_new.join(prev_keys, cond, "left").select(
        F.when(F.col("_had").isNull(), "+I").otherwise("+U").alias("op"),
        *[changed_new[c] for c in changed_new.columns])
    olds = changed_old.select(F.lit("-U").alias("op"), "*")
    return olds.unionByName(news)
