"""Small builders for test inputs."""

import json
import os
from datetime import datetime, timedelta, timezone

BASE_TS = datetime(2026, 1, 1, tzinfo=timezone.utc)


def records(spark, payloads, start_offset=0, partition=0, keyed=None):
    """Stored records for payload texts (None stays None), offsets counting up."""
    rows = []
    for i, p in enumerate(payloads):
        text = p if p is None or isinstance(p, str) else json.dumps(p)
        row = (partition, start_offset + i, BASE_TS + timedelta(seconds=start_offset + i), text)
        rows.append(row if keyed is None else (*row[:3], keyed[i], row[3]))
    if keyed is None:
        schema = "topic_partition int, record_offset bigint, record_ts timestamp, payload string"
    else:
        schema = "topic_partition int, record_offset bigint, record_ts timestamp, msg_key string, payload string"
    return spark.createDataFrame(rows, schema)


def write_table(df, folder, name, files=1):
    """Write a stored table as ``name.parquet`` (a folder of ``files`` files)."""
    path = os.path.join(folder, f"{name}.parquet")
    df.repartition(files).write.mode("overwrite").parquet(path)
    return path
