"""Drawing documents that resemble a target text collection, by importance resampling over hashed word runs.

1. A table of 256 bytes lower-cases A-Z and blanks every ASCII character that is neither a letter nor a digit, directly in
   UTF-8; ``bytes.split`` then yields the words. The checksum of a run of words goes on from that of the run without its
   last word, so each run costs one short ``crc32``. Checksums fall into a fixed number of buckets.
2. Each task counts its buckets, and the counts of all tasks are added up, for the documents and for the target. A bucket's
   gain is the logarithm of how much more frequent it is in the target.
3. A document's weight is the sum of its runs' gains. Random numbers from the document's id, spread like a Gumbel
   variable, are added: the highest sums are then a random draw without replacement in proportion to exp(weight).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farewatch.llm.ranking import numbered
from farewatch.llm.storage import prepare_workers, store

BUCKETS = 10_000
LONGEST = 3
_WORD_BYTES = bytes(b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else b if b >= 128 or chr(b).isalnum() else 32
                    for b in range(256))
# Bytes of a text that are cut into words at a time.
_STEP = 1 << 20


def _word_lists(text: bytes) -> Iterator[tuple[list[bytes], int]]:
    """Words of a text in lists of bounded length. Each begins with the last words of the one before, whose number is
    given, so that no run of words is lost."""
    text = text.translate(_WORD_BYTES)
    at, known = 0, []
    while at < len(text):
        end = text.find(b" ", at + _STEP)
        end = len(text) if end < 0 else end
        words = known + text[at:end].split()
        yield words, len(known)
        at, known = end, words[1 - LONGEST:]


def run_buckets(text: str | None, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each run of one to three words."""
    count, found = 0, []
    for words, known in _word_lists((text or "").encode()):
        count += len(words) - known
        spaced = [b" " + word for word in words]
        sums = list(map(crc32, words))
        found += sums[known:]
        for size in range(2, LONGEST + 1):
            sums = list(map(crc32, spaced[size - 1:], sums))
            found += sums[max(0, known - size + 1):]
    return count, np.array(found, dtype=np.int64) % buckets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of the first column of ``texts`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(run_buckets(text, buckets)[1].tolist())
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())],
                                         ["bucket", "runs"])

    total = np.zeros(buckets, dtype=np.int64)
    for bucket, runs in texts.mapInArrow(count, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs")).collect():
        total[bucket] = runs
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, one added to each count."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def random_part(doc_id: str, seed: int) -> int:
    """Thousandths of a Gumbel-distributed number that depends on the id and the seed alone."""
    drawn = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def importance_draw(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
                    id_column: str = "doc_id", text_column: str = "text", target_column: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_words``, ``n_features`` (runs of one to three words), ``weight``, ``score`` and
    ``rank``.

    Ranks go from 1 over the ``percent`` of all documents of at least ``min_words`` words (rounded down) that have the
    highest scores, ties to the smaller id; all others have none. Null and empty texts have no runs and weigh 0. Rows
    without an id are counted and weighed but never drawn; repeated rows are drawn each by itself. With an empty target
    all weights only tell how rare a document's words are; an empty table of documents gives an empty result.
    """
    prepare_workers(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs.select(text_column)), bucket_counts(target.select(target_column)))
    figures = ["n_words", "n_features", "weight", "score"]
    schema = T.StructType([docs.schema[id_column], *(T.StructField(name, T.LongType()) for name in figures)])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words, runs = run_buckets(text, len(gains))
                weight = int(gains[runs].sum())
                rows.append((words, len(runs), weight, weight + random_part(name or "", seed)))
            columns = np.array(rows, dtype=np.int64).reshape(-1, len(figures)).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=schema.names)

    scored = store(docs.select(id_column, F.col(id_column).cast("string").alias("_name"), text_column)
                   .mapInArrow(weigh, schema), "importance")
    eligible = (F.col("n_words") >= min_words) & F.col(id_column).isNotNull()
    drawn = scored.filter(eligible).count() * percent // 100
    order = [F.desc(eligible), F.desc("score"), F.asc(id_column), F.asc("weight")]
    return numbered(scored, order, "rank").withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))


def drawn_documents(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` whose id is drawn by ``importance_draw``, with all their columns."""
    drawn = importance_draw(docs, target, id_column=id_column, **options).filter("rank is not null")
    return docs.join(drawn.select(id_column), id_column, "left_semi").select(*docs.columns)
