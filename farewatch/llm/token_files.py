"""Token files: a corpus as token ids in document order, in byte-aligned variable-length coding.

A token table is a folder of Parquet files with one row per block of about four million tokens:

* ``part``, ``block``: the block's place in the order; ``start``: tokens of the part before it.
* ``doc_ids``, ``lengths``: the documents of the block and their numbers of tokens.
* ``ranked``: the block's distinct ids by falling frequency. A token is stored as its position (rank) in that list, so
  that the 256 most frequent ids take one byte each.
* ``controls``: two bits per token, lowest first: its number of bytes less one. ``data``: those bytes, lowest first.

Control bytes stand apart from the data, so a whole block is decoded by table lookup: one entry per control byte
gives the lengths of four tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farewatch.llm.storage import prepare_workers
from farewatch.llm.tokens import encoder
from farewatch.llm.words import slices

BLOCK = 1 << 22
_BYTES = np.arange(4, dtype=np.uint8)
# For each control byte, the number of bytes less one of its four tokens.
_LENGTHS = ((np.arange(256)[:, None] >> (2 * _BYTES)) & 3).astype(np.uint8)


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, bytes, bytes]:
    """``(ranked, controls, data)`` of a block of ids."""
    counts = np.bincount(ids)
    ranked = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), dtype="<u4")
    rank[ranked] = np.arange(len(ranked))
    ranks = rank[ids]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view(np.uint8).reshape(-1, 4)[_BYTES <= extra[:, None]]
    fours = np.zeros(-(-len(ids) // 4) * 4, dtype=np.uint8)
    fours[:len(ids)] = extra
    controls = np.bitwise_or.reduce(fours.reshape(-1, 4) << (2 * _BYTES), axis=1)
    return ranked, controls.astype(np.uint8).tobytes(), data.tobytes()


def decode_ids(ranked: np.ndarray, controls: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ids of a block, as little-endian unsigned 32-bit integers."""
    extra = _LENGTHS[np.frombuffer(controls, np.uint8)].reshape(-1)[:count]
    wide = np.zeros((count, 4), dtype=np.uint8)
    wide[_BYTES <= extra[:, None]] = np.frombuffer(data, np.uint8)
    return ranked.astype("<u4")[wide.view("<u4").reshape(-1)]


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Encode whole texts, each followed by ``end_id``, and write them to the new folder ``path`` by ascending id.

    Null and empty texts give the end token alone. Documents without an id come first; documents that share an id
    are ordered by a hash of their text. Other columns are ignored; an empty table gives an empty token table.
    ``path`` must be visible to all executors, and every executor must be able to read the file ``vocabulary``.
    """
    prepare_workers(docs.sparkSession)
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("block", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("doc_ids", T.ArrayType(docs.schema[id_column].dataType)),
        T.StructField("lengths", T.ArrayType(T.LongType())), T.StructField("ranked", T.ArrayType(T.IntegerType())),
        T.StructField("controls", T.BinaryType()), T.StructField("data", T.BinaryType())])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        end = np.array([end_id], "<u4").tobytes()
        part, block, start = TaskContext.get().partitionId(), 0, 0
        names, lengths, tokens, held = [], [], [], 0

        def row() -> pa.RecordBatch:
            ranked, controls, data = encode_ids(np.frombuffer(b"".join(tokens), "<u4"))
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([start], pa.int64()),
                pa.array([names], pa.list_(name_type)), pa.array([lengths], pa.list_(pa.int64())),
                pa.array([ranked], pa.list_(pa.int32())), pa.array([controls], pa.binary()),
                pa.array([data], pa.binary())], names=schema.names)

        for batch in batches:
            name_type = batch.schema.field(0).type
            for some in slices(batch, text_column, 1 << 20):
                for name, ids in zip(some.column(0).to_pylist(), encode.encode(some.column(1).to_pylist())):
                    names.append(name)
                    lengths.append(len(ids) // 4 + 1)
                    tokens += (ids, end)
                    held += lengths[-1]
                    if held >= BLOCK:
                        yield row()
                        start, block = start + held, block + 1
                        names, lengths, tokens, held = [], [], [], 0
        if held:
            yield row()

    order = [F.col(id_column), F.xxhash64(text_column)]
    (docs.select(id_column, text_column).repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(blocks, schema).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token table: ``doc_id``, ``start`` (tokens of all documents before it) and ``ids`` (its tokens
    as little-endian unsigned 32-bit integers, the end token included)."""
    prepare_workers(spark)
    stored = spark.read.parquet(path)
    id_type = stored.schema["doc_ids"].dataType.elementType
    # One row per task that wrote the table.
    sizes = stored.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("_size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.select("part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    placed = stored.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("_before"))
    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("start", T.LongType()),
                           T.StructField("ids", T.BinaryType())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, names, lengths, ranked, controls, data = (column[i] for column in batch.columns)
                ends = np.cumsum(lengths.values.to_numpy())
                ids = decode_ids(ranked.values.to_numpy(), controls.as_py(), data.as_py(), int(ends[-1])).tobytes()
                cuts = [0, *(4 * ends).tolist()]
                yield pa.RecordBatch.from_arrays([
                    names.values, pa.array(start.as_py() + ends - lengths.values.to_numpy(), pa.int64()),
                    pa.array([ids[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())], names=schema.names)

    return placed.select("start", "doc_ids", "lengths", "ranked", "controls", "data").mapInArrow(documents, schema)
