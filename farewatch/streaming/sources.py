"""Streaming inputs: stored feed tables read as unbounded streams.

A folder of Parquet files (or a single file) is read with the file stream
source; new files are picked up as they land. For a live bus use
``farewatch.sources.bus.read_topic_stream`` instead - it yields the same
record columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewatch.session import is_directory
from farewatch.sources.decode import DECODED, FeedSpec, parse_messages
from farewatch.sources.tables import KEYED_RECORD_SCHEMA, RECORD_ID, RECORD_SCHEMA, table_path


def file_stream(spark: SparkSession, path: str, keyed: bool = False,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored records under ``path`` as a stream, from the earliest file."""
    schema = KEYED_RECORD_SCHEMA if keyed else RECORD_SCHEMA
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, table_path(data_dir, table), keyed=table == "trip_upsert_log",
                       max_files_per_trigger=max_files_per_trigger)


def decoded_stream(records: DataFrame, spec: FeedSpec, extra: tuple[str, ...] = (),
                   dedup: bool = True) -> DataFrame:
    """Good messages of a record stream, typed.

    With ``dedup`` a record seen again (same partition and offset, in any
    later trigger) is dropped. That keeps one state entry per record with no
    expiry; a bus source never repeats an offset, so pass ``dedup=False``
    there to keep no such state.
    """
    keep = [*RECORD_ID, *extra]
    parsed = parse_messages(records, spec, keep=keep)
    if dedup:
        parsed = parsed.dropDuplicates(RECORD_ID)
    return parsed.filter(F.col("outcome") == DECODED).select(*keep, *spec.field_names)
