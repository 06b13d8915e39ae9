"""Numbering all rows of a table in a given order, spread over tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.llm.storage import store

# Spark's increasing ids hold a row's number within its partition in the lower 33 bits, and its partition above them.
_ROW_BITS = 33


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with ``name``, their number from 1 in ``order``.

    Rows are range-sorted, so that partitions follow each other; a row's number is its place in its partition plus the
    rows of all partitions before. ``rows`` should be a stored table, as Spark reads it twice to find the ranges.
    """
    placed = store(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("_at", F.monotonically_increasing_id()), "in-order")
    part = F.shiftright("_at", _ROW_BITS)
    before = Window.partitionBy(F.lit(0)).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))  # one row per partition
              .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    number = F.col("_before") + F.col("_at").bitwiseAND((1 << _ROW_BITS) - 1) + 1
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(name, number).drop("_part", "_at", "_before"))
