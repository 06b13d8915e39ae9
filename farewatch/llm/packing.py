"""Packing documents into training sequences of a fixed length, in order.

Tokens of one partition form a stream. Cuts are chosen by dynamic programming over the places where a cut is
allowed: after a document (free), after a sentence (small penalty), and at every 32nd token (larger penalty, so that
no sentence is too long and little is padded). The cost of a cut at ``j`` whose sequence began at ``i`` is the
padding ``size - (j - i)`` plus the penalty. Since ``j`` enters it only as a constant, the best ``i`` in reach is the
minimum of a sliding window, kept in a monotone queue. A sequence whose length is a power of two isn't padded; the
end of each stream is split that way where it saves padding.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from farewatch.llm.storage import prepare_workers
from farewatch.llm.tokens import encoder
from farewatch.llm.words import slices

AFTER_SENTENCE, INSIDE_SENTENCE = 4.0, 16.0
STRIDE = 32
# Tokens for which cuts are chosen at once; the rest of the stream waits in the buffer.
BLOCK = 1 << 18


def choose_cuts(places: np.ndarray, penalties: np.ndarray, size: int, last: bool) -> list[int]:
    """Cuts of the stream at some of ``places`` (ascending, the first is 0) with the least padding plus penalties.

    No two neighbouring places are more than ``size`` apart. With ``last`` the stream is cut at its end, and
    sequences whose length is a power of two cost no padding; else it is cut at the best of the places within
    ``size`` tokens of the end.
    """
    n = len(places)
    exact: dict[int, list[int]] = {}
    length = size // 2 if last else 0
    while length:
        before = np.searchsorted(places, places - length)
        for j in np.flatnonzero((places >= length) & (places[before] == places - length)).tolist():
            exact.setdefault(j, []).append(int(before[j]))
        length //= 2
    at, penalty = places.tolist(), penalties.tolist()
    cost, came = [0.0] * n, [0] * n
    queue = deque([(0.0, 0)])  # (cost + place, index), rising in both
    for j in range(1, n):
        here = at[j]
        reach = here - size
        while at[queue[0][1]] < reach:
            queue.popleft()
        best, i = queue[0]
        best += size - here
        if j in exact:
            for k in exact[j]:
                if cost[k] < best:
                    best, i = cost[k], k
        cost[j] = best = best + penalty[j]
        came[j] = i
        best += here
        while queue and queue[-1][0] >= best:
            queue.pop()
        queue.append((best, j))
    j = n - 1
    if not last:
        near = int(np.searchsorted(places, places[-1] - size, side="right"))
        j = min(range(max(near, 1), n), key=lambda k: cost[k] - at[k] / size)
    cuts = []
    while j:
        cuts.append(at[j])
        j = came[j]
    return [0, *cuts[::-1]]


def cut_places(ids: np.ndarray, ends: np.ndarray, sentence_end: np.ndarray, last: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places where the stream ``ids`` may be cut, and their penalties; ``ends`` are the ends of documents."""
    penalty = np.full(len(ids) + 1, np.inf)
    penalty[::STRIDE] = INSIDE_SENTENCE
    if last:  # lets the rest be split into powers of two
        penalty[[len(ids) >> k << k for k in range(STRIDE.bit_length())]] = INSIDE_SENTENCE
    penalty[np.flatnonzero(sentence_end[ids]) + 1] = AFTER_SENTENCE
    penalty[ends] = 0
    penalty[0] = 0
    places = np.flatnonzero(np.isfinite(penalty))
    return places, penalty[places]


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 1024, end_id: int = 0, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Pack whole texts, each followed by ``end_id``, into sequences of at most ``size`` tokens (a power of two).

    Returns one row per piece of a document: its id, ``start`` (the document's tokens before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens`` (of the whole document), ``sequence_id`` and
    ``offset`` within the sequence. Documents keep the order of their rows; each partition of the input makes its
    own sequences, so nothing is shuffled. Null and empty texts give the end token alone; repeated rows are packed
    each; other columns are ignored. ``vocabulary`` is a file that every executor can read.
    """
    prepare_workers(docs.sparkSession)
    id_type = docs.schema[id_column].dataType
    schema = T.StructType([
        T.StructField(id_column, id_type), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        sentence_end = encode.sentence_ends()
        end = np.array([end_id], "<u4").tobytes()
        next_sequence = TaskContext.get().partitionId() << 40
        # Documents in the buffer: id, number of tokens, and tokens already packed (of the first one).
        names, sizes, packed, tokens = [], [], 0, [b""]
        waiting = 0

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal names, sizes, packed, tokens, waiting, next_sequence
            pa.default_memory_pool().release_unused()  # else Arrow keeps what earlier batches took
            data = b"".join(tokens)
            ids = np.frombuffer(data, "<u4")
            ends = np.cumsum(sizes) - packed
            cuts = np.array(choose_cuts(*cut_places(ids, ends, sentence_end, last), size, last))
            stop = int(cuts[-1])
            edges = np.union1d(cuts, ends[ends < stop])
            first, after = edges[:-1], edges[1:]
            doc = np.searchsorted(ends, first, side="right")
            row = np.searchsorted(cuts, first, side="right") - 1
            starts = first - (ends - sizes)[doc]
            out = pa.RecordBatch.from_arrays([
                pa.array([names[d] for d in doc.tolist()], type=name_type), pa.array(starts, pa.int64()),
                pa.array(after - first, pa.int64()),
                pa.array([data[4 * a:4 * b] for a, b in zip(first.tolist(), after.tolist())], pa.binary()),
                pa.array(np.array(sizes)[doc], pa.int64()), pa.array(next_sequence + row, pa.int64()),
                pa.array(first - cuts[row], pa.int64())], names=schema.names)
            next_sequence += len(cuts) - 1
            done = int(np.searchsorted(ends, stop, side="right"))
            packed = stop - int(ends[done - 1]) if done else stop + packed
            names, sizes, tokens, waiting = names[done:], sizes[done:], [data[4 * stop:]], len(ids) - stop
            return out

        for batch in batches:
            name_type = batch.schema.field(0).type
            for part in slices(batch, text_column, 1 << 20):
                for name, ids in zip(part.column(0).to_pylist(), encode.encode(part.column(1).to_pylist())):
                    names.append(name)
                    sizes.append(len(ids) // 4 + 1)
                    tokens += (ids, end)
                    waiting += sizes[-1]
                    if waiting >= BLOCK:
                        yield flush(last=False)
        if waiting:
            yield flush(last=True)

    return docs.select(id_column, text_column).mapInArrow(pack, schema)
