"""Each row with the row before it of the same key, though one key may hold a large part of all rows.

Rows are range-sorted by key and time, so that a common key spreads over several partitions that follow each other. Rows
are compared within a partition; the first one takes the last row of the partition before it, if that has the same key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.session import run_folder

PART = "_part"


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written under the checkpoint folder, so that steps that read them several times don't make them again."""
    path = run_folder(rows.sparkSession, "history")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def in_order(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """``rows`` range-sorted by ``key`` and ``order``, with ``_part``, the partition that the row was sorted into."""
    # Stored, as sorting again could draw other borders.
    return stored(rows.repartitionByRange(*key, *order).withColumn(PART, F.spark_partition_id()))


def with_previous(rows: DataFrame, key: list[str], order: list[str], values: list[str]) -> DataFrame:
    """``rows`` with ``previous``, a struct of the ``values`` of the row before by ``order`` and with the same ``key`` (NULL is
    a key like others; NULL if there is none), and with ``_part``, the partition that the row was sorted into."""
    placed = in_order(rows, key, order)
    before = F.lag(F.struct(*values)).over(Window.partitionBy(PART, *key).orderBy(*order))
    place, what = F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate([*key, *order])]), F.struct(*values)
    ends = placed.groupBy(PART).agg(F.max_by(F.struct(F.struct(*key).alias("key"), what.alias("row")), place).alias("_end"))
    border = F.lag("_end").over(Window.partitionBy(F.lit(0)).orderBy(PART))  # one row per partition
    borders = ends.select(PART, border.alias("_border"))
    carried = F.when(F.struct(*key) == F.col("_border.key"), F.col("_border.row"))
    return (placed.withColumn("_inside", before).join(F.broadcast(borders), PART)
            .withColumn("previous", F.coalesce("_inside", carried)).drop("_inside", "_border"))


def running_total(rows: DataFrame, key: list[str], order: list[str], amount: Column, name: str) -> DataFrame:
    """Rows of ``in_order`` or ``with_previous`` with ``name``, the sum of ``amount`` over the rows of their ``key`` up to them
    by ``order``. Rows that are equal in both have the same total; NULL is a key like others."""
    sums = rows.groupBy(*key, PART).agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(*key).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    # Only the first key of a partition can have begun before it, so this has at most one row per partition.
    starts = (sums.withColumn("_start", F.sum("_sum").over(earlier)).filter("_start is not null")
              .select(F.col(PART).alias("_at"), F.struct(*key).alias("_key"), "_start"))
    inside = F.sum(amount).over(Window.partitionBy(PART, *key).orderBy(*order))
    return (rows.withColumn("_inside", inside)
            .join(F.broadcast(starts), (F.col(PART) == F.col("_at")) & (F.struct(*key) == F.col("_key")), "left")
            .withColumn(name, F.col("_inside") + F.coalesce("_start", F.lit(0))).drop("_inside", "_at", "_key", "_start"))


def numbered(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Rows of ``with_previous``, or some of them, with ``seq``, their number from 1 within their ``key`` by ``order``. Keys
    mustn't be NULL."""
    counts = rows.groupBy(*key, PART).agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*key).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_start", F.sum("_rows").over(earlier)).filter("_start is not null").drop("_rows")
    own = F.row_number().over(Window.partitionBy(PART, *key).orderBy(*order))
    return (rows.withColumn("_own", own).join(starts, [*key, PART], "left")
            .withColumn("seq", F.col("_own") + F.coalesce("_start", F.lit(0))).drop("_own", "_start"))
