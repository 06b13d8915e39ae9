"""Intermediate tables in the shared checkpoint folder, and settings for Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farewatch.session import run_folder, ship_package

# Rows and bytes that Python workers get at a time: Spark's defaults, and those for documents.
_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": ("10000", "2000"),
            "spark.sql.execution.arrow.maxBytesPerBatch": (None, str(4 << 20))}


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on executors. Documents are long, and some very long, so unless the session sets
    other sizes, Python gets at most 2,000 rows and about 4 MB at a time."""
    ship_package(spark)
    for name, (default, size) in _BATCHES.items():
        if spark.conf.get(name, None) in (default, None):
            spark.conf.set(name, size)


def store(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as a Parquet table under the checkpoint folder and read it back.

    Later steps then start from files that every executor can read, whichever executors are lost meanwhile.
    """
    path = run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
