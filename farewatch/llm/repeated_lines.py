"""Removing passages of several lines that a corpus repeats: navigation, licences, quoted mail, copied paragraphs.

Every line that isn't blank forms a pair with the next such line, together with blank lines between them. A passage is
a chain of pairs, each sharing a line with the next, so that it has occurred before just if all its pairs have, and the
pairs that have occurred before cover repeated passages from their first line to their last, whatever stands around
them. Pairs with equal hashes are found by one aggregation over hashes; their bytes are then compared with those of the
first occurrence, and the lines of equal ones are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farewatch.llm.storage import prepare_workers, store
from farewatch.llm.words import Spans, hash_lines, slices, span_hashes

# Words that a repeated passage has at least. Shorter ones, such as closing brackets, belong to the text around them.
MIN_WORDS = 10


def line_pairs(lines: Spans, filled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last line of each pair of neighbouring ``filled`` lines, over several texts, and its text's number."""
    at = np.flatnonzero(filled)
    text = np.searchsorted(lines.offsets, at, side="right") - 1
    together = text[1:] == text[:-1]
    return at[:-1][together], at[1:][together], text[:-1][together]


def _pair_table(docs: DataFrame) -> DataFrame:
    """Pairs of lines: place in the text (in bytes) and hash."""
    schema = T.StructType([docs.schema["_doc"], *(T.StructField(name, T.LongType()) for name in
                                                  ("_start", "_length", "_digest"))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                lines, filled = hash_lines(part.column("_text"))
                first, last, doc = line_pairs(lines, filled)
                start = lines.starts[first]
                yield pa.RecordBatch.from_arrays([
                    part.column("_doc").take(pa.array(doc)), pa.array(start - lines.bounds[doc]),
                    pa.array(lines.ends[last] - start),
                    pa.array(span_hashes(lines.hashes, first, last + 1).view(np.int64))], names=schema.names)

    return docs.select("_doc", "_text").mapInArrow(cut, schema)


def _passages(data: bytes, spans: list, min_words: int) -> list[tuple[int, int]]:
    """Where the passages made up of ``spans`` of lines, which may overlap, begin and end, but for those of few words."""
    joined: list[tuple[int, int]] = []
    for start, length in sorted((span["_start"], span["_length"]) for span in spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(joined[-1][1], start + length)
        else:
            joined.append((start, start + length))
    return [(a, b) for a, b in joined if len(data[a:b].split()) >= min_words]


def _cut_out(text: str, spans: list, min_words: int) -> dict:
    """``text`` without the passages that the given spans of bytes make up, and the number of their lines."""
    data, at, kept, lines = text.encode(), 0, [], 0
    for start, end in _passages(data, spans, min_words):
        kept.append(data[at:start])
        lines += data.count(b"\n", start, end) + 1
        at = end + 1
    left = b"".join([*kept, data[at:]])
    return {"text": (left[:-1] if at > len(data) and left else left).decode(), "lines": lines}


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """``docs`` without repeated passages, and with ``removed_lines``, the number of lines removed from each text.

    A passage is a run of lines with ``min_words`` or more, at least two of them not blank, that begins and ends with such lines.
    Its first
    occurrence stays: that in the smallest id (nulls first), and there the earliest; a repeat doesn't overlap it.
    Passages are judged on the input. Single repeated lines stay. Null texts stay null; rows that repeat as a
    whole are treated alike and don't count as repeats of each other; ids may repeat with other texts. All other
    columns are kept as they are; a column named ``removed_lines`` is replaced. An empty table gives an empty result.
    """
    prepare_workers(docs.sparkSession)
    keyed = docs.drop("removed_lines").withColumns({
        "_doc": F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")),
        "_text": F.col(text_column)})
    pairs = store(_pair_table(keyed), "line-pairs")
    place = F.struct("_doc", "_start")
    repeated = (pairs.groupBy("_digest").agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
                .filter("_first != _last").drop("_last"))
    overlaps = (F.col("_doc") == F.col("_first._doc")) & (F.col("_start") <= F.col("_first._start") + F.col("_length"))
    suspects = (pairs.join(repeated, "_digest").withColumn("_is_first", place == F.col("_first"))
                .filter(F.col("_is_first") | ~overlaps).drop("_first"))

    # The bytes of each suspect against those of the first occurrence.
    passage = F.substring(F.col("_text").cast("binary"), F.col("_start").cast("int") + 1, F.col("_length").cast("int"))
    seen = suspects.dropDuplicates(["_doc", "_start"]).join(keyed.select("_doc", "_text").dropDuplicates(["_doc"]), "_doc")
    seen = store(seen.withColumn("_bytes", passage).drop("_text"), "line-passages")
    first = seen.filter("_is_first").select("_digest", F.col("_bytes").alias("_first_bytes"))
    removed = (seen.filter("not _is_first").join(first, "_digest").filter("_bytes = _first_bytes")
               .groupBy("_doc").agg(F.collect_list(F.struct("_start", "_length")).alias("_spans")))

    @F.arrow_udf("text string, lines long")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([None if t is None else _cut_out(t, s, min_words) for t, s in zip(texts.to_pylist(), spans.to_pylist())],
                        pa.struct([("text", pa.string()), ("lines", pa.int64())]))

    changed = F.col("_spans").isNotNull()
    return (keyed.join(removed, "_doc", "left")
            .withColumn("_left", without(F.when(changed, F.col("_text")), "_spans"))
            .withColumn(text_column, F.when(changed, F.col("_left.text")).otherwise(F.col("_text")))
            .withColumn("removed_lines", F.coalesce("_left.lines", F.lit(0)))
            .select(*keyed.drop("_doc", "_text").columns, "removed_lines"))
