"""Row filters and mappers: the native even/upper job and caller-supplied Python functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Row = dict[str, Any]


def even_upper(words: DataFrame) -> DataFrame:
    """Rows with an even id (negative and zero included), word upper-cased.

    Spark's ``upper`` applies the full, locale-independent Unicode case
    mapping ('ß' becomes 'SS'), so lengths can change.
    """
    return words.filter(F.col("id") % 2 == 0).select("id", F.upper("word").alias("word"))


def apply_row_functions(df: DataFrame, predicate: Callable[[Row], bool],
                        mapper: Callable[[Row], Row], schema: T.StructType | str) -> DataFrame:
    """Run a caller's row predicate and row mapper over ``df``.

    Rows reach the functions as plain dicts with NULL as ``None`` (exact
    64-bit integers, no float coercion), in Arrow record batches via
    ``mapInArrow``; the mapper's rows must fit ``schema``. An error raised by
    a user function fails the job.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    from farewatch.session import ship_package

    ship_package(df.sparkSession)
    out_schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema

    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [mapper(r) for r in batch.to_pylist() if predicate(r)]
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return df.mapInArrow(run, out_schema)


def even_id(row: Row) -> bool:
    """Predicate: the id is present and even."""
    return row["id"] is not None and row["id"] % 2 == 0


def upper_word(row: Row) -> Row:
    """Mapper: keep the id, upper-case the word (full Unicode mapping), NULL stays NULL."""
    word = row["word"]
    return {"id": row["id"], "word": None if word is None else word.upper()}
