"""Near-duplicate documents by HyperMinHash sketches, confirmed on full sets of shingles.

1. A document's shingles are hashed, and the hash space is split into registers. Each register keeps the smallest
   hash that falls into it, compressed to its number of leading zeros and ten bits after them (HyperMinHash). An empty
   register copies a filled one picked by a fixed random order, so that short documents compare like long ones.
2. Documents with equal sets become one. Those that agree in a band of four registers are compared by all registers:
   the share of equal ones, corrected for chance, estimates the Jaccard similarity. Estimates well below the threshold
   are dropped; the rest link documents into families.
3. Within each family, similarities are computed exactly on the full sets. Links at or above the threshold form the
   components.

Large groups are compared in blocks of bounded size, spread over tasks; pairs are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.llm.bits import has_bits, member_bits
from farewatch.llm.components import components
from farewatch.llm.groups import roots, runs
from farewatch.llm.storage import prepare_workers, store
from farewatch.llm.words import hash_words, mix, slices

BAND, BANDS = 4, 24
REGISTERS = BAND * BANDS
# Documents compared with each other in one step.
BLOCK = 512
# Two different sets agree in a register by chance: equal leading zeros (1/3) and ten equal bits.
CHANCE = 2.0**-10 / 3
# Standard errors below the threshold at which an estimate still counts as a candidate.
MARGIN = 4.5

_rng = np.random.default_rng(77)
_DONORS = np.array([_rng.permutation(REGISTERS) for _ in range(256)])
_SEEDS = _rng.integers(1, 2**63, BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of the word runs of each text, and where each text's begin. Fewer than ``size`` words
    count as one run; a text without words has none."""
    words = hash_words(texts, fold_case=True)
    hashes, first = words.windows(size)
    doc = np.searchsorted(words.offsets, first, side="right") - 1
    count = np.diff(words.offsets)
    short = np.flatnonzero((count > 0) & (count < size))
    whole = np.array([np.bitwise_xor.reduce(mix(words.hashes[words.offsets[i]:words.offsets[i + 1]]
                                                + np.arange(1, count[i] + 1, dtype=np.uint64)))
                      for i in short.tolist()], dtype=np.uint64)
    hashes, doc = np.concatenate([hashes, mix(whole)]), np.concatenate([doc, short])
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    hashes, doc = hashes[new], doc[new]
    return hashes, np.searchsorted(doc, np.arange(len(texts) + 1))


def sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of each set, one row per set; empty sets have zeros."""
    sets = len(offsets) - 1
    doc = np.repeat(np.arange(sets), np.diff(offsets))
    # Hashes are in order, so the first of each register is its smallest.
    wide = hashes.astype(np.float64) * (REGISTERS / 2.0**64)
    register = np.minimum(wide.astype(np.int64), REGISTERS - 1)
    slot = doc * REGISTERS + register
    first = np.ones(len(slot), dtype=bool)
    first[1:] = slot[1:] != slot[:-1]
    value = mix(hashes[first])
    _, exponent = np.frexp((np.maximum(wide[first] - register[first], 2.0**-40)))
    zeros = np.minimum(-exponent, 62).astype(np.uint16)
    found = np.zeros(sets * REGISTERS, dtype=np.uint16)
    found[slot[first]] = (zeros << np.uint16(10) | (value >> np.uint64(54)).astype(np.uint16)) + np.uint16(1)
    found = found.reshape(sets, REGISTERS)
    filled = found > 0
    todo = np.flatnonzero(~filled.all(axis=1) & filled.any(axis=1))
    for donors in _DONORS:
        if not len(todo):
            break
        rows = found[todo]
        take = (rows == 0) & filled[todo][:, donors]
        rows[take] = found[todo][:, donors][take]
        found[todo] = rows
        todo = todo[(rows == 0).any(axis=1)]
    for i in todo.tolist():  # sets of a few shingles: the rest copy the first filled register
        found[i][found[i] == 0] = found[i][filled[i]][0]
    return found


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                hashes, offsets = shingle_sets(part.column("_text"), size)
                count = np.diff(offsets)
                found = sketches(hashes, offsets)
                bands = mix((found.reshape(-1, BANDS, BAND).astype(np.uint64) * _SEEDS).sum(axis=2, dtype=np.uint64)
                            + np.arange(BANDS, dtype=np.uint64))
                digests = []
                for spread in (hashes, mix(hashes)):
                    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread, dtype=np.uint64)])
                    digests.append((total[offsets[1:]] - total[offsets[:-1]]).view(np.int64))
                yield pa.RecordBatch.from_arrays([
                    part.column("_id"), pa.array(count), pa.array(digests[0]), pa.array(digests[1]),
                    pa.FixedSizeListArray.from_arrays(pa.array(bands.reshape(-1).view(np.int64)), BANDS).cast(
                        pa.list_(pa.int64())),
                    pa.array([row.tobytes() for row in found], pa.binary())],
                    names=["_id", "n_shingles", "_digest", "_digest2", "_bands", "_registers"])

    return docs.select("_id", "_text").mapInArrow(
        sign, "_id long, n_shingles long, _digest long, _digest2 long, _bands array<long>, _registers binary")


def _blocked(rows: DataFrame, group: str, member: str) -> DataFrame:
    """Rows of every group of two or more, with ``_unit``: the groups themselves up to BLOCK rows, else each pair of
    their blocks."""
    sizes = rows.groupBy(group).agg(F.count("*").alias("_n")).filter("_n > 1")
    blocks = F.ceil(F.col("_n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64(F.lit(1), member), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    return (rows.join(sizes, group).withColumn("_own", own).withColumn("_other", other)
            .withColumn("_unit", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
            .drop("_n", "_own", "_other", group))


def _link(units: DataFrame, compare) -> DataFrame:
    """Links ``(a, b)`` that ``compare(rows) -> matrix`` finds within each unit, as stars."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for rows in runs(batches):
            if rows.num_rows > 1:
                ids, root = rows.column("_id").to_numpy(), roots(compare(rows))
                moved = np.flatnonzero(root != np.arange(len(root)))
                a.append(ids[moved])
                b.append(ids[root[moved]])
            if len(a) > 1000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])
                a, b = [], []
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    columns = ["_unit", *(c for c in units.columns if c != "_unit")]
    return units.select(*columns).repartition("_unit").sortWithinPartitions("_unit").mapInArrow(link, "a long, b long")


def estimated_links(registers: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of registers may belong to sets at least ``threshold`` alike."""
    equal = np.zeros((len(registers), len(registers)), dtype=np.uint8)
    for column in registers.T:
        equal += column[:, None] == column
    alike = (equal / REGISTERS - CHANCE) / (1 - CHANCE)
    return alike >= threshold - MARGIN * np.sqrt(threshold * (1 - threshold) / REGISTERS)


def exact_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets have ``100 * intersection >= percent * union``."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = np.array([[0, len(np.intersect1d(*sets, assume_unique=True))]] * 2)
        common = np.maximum(common, common.T)
    else:
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        values, row = values[order], np.repeat(np.arange(len(sets)), sizes)[order]
        column = np.concatenate([[0], np.cumsum(values[1:] != values[:-1])])
        shared = np.bincount(column)[column] > 1
        row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
        common = np.zeros((len(sets), len(sets)), dtype=np.float32)
        width = 1024
        for start in range(0, int(column.max(initial=-1)) + 1, width):
            a, b = np.searchsorted(column, [start, start + width])
            has = np.zeros((len(sets), width), dtype=np.float32)
            has[row[a:b], column[a:b] - start] = 1
            common += has @ has.T
    union = sizes[:, None] + sizes - common
    return 100 * common >= percent * union


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``shingle_words``-word runs (A-Z lower-cased) have a Jaccard similarity of
    at least ``percent`` / 100; ``component_id`` is the smallest id that a document reaches, itself included, and
    ``kept`` marks the rows that have it. Texts without words and null texts are linked with nothing. Rows that share
    an id count as one document and are kept or not together; rows without an id are kept and linked with nothing.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("_id"), F.col(text_column).alias("_text"))
    signed = store(_signatures(texts, shingle_words), "signatures")
    usable = signed.filter("_id is not null and n_shingles > 0")
    set_key = ["n_shingles", "_digest", "_digest2"]
    distinct = store(usable.groupBy(*set_key).agg(F.min("_id").alias("_first")), "distinct-sets")
    firsts = usable.join(distinct.withColumnRenamed("_first", "_id"), [*set_key, "_id"], "left_semi")

    banded = firsts.select("_id", F.explode("_bands").alias("_band"))
    crowded = _blocked(banded, "_band", "_id").join(firsts.select("_id", "_registers"), "_id")
    families = components(_link(crowded, lambda rows: estimated_links(
        np.frombuffer(b"".join(rows.column("_registers").to_pylist()), np.uint16).reshape(-1, REGISTERS),
        percent / 100)))

    members = families.withColumnRenamed("node", "_id")
    wanted = member_bits(members.select("_id"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("_id").fill_null(0).to_numpy()
            for part in slices(batch.filter(pa.array(has_bits(wanted.value, ids))), "_text"):
                hashes, offsets = shingle_sets(part.column("_text"), shingle_words)
                cuts = offsets.tolist()
                yield pa.RecordBatch.from_arrays([
                    part.column("_id"), pa.array([hashes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                    names=["_id", "_set"])

    # Most documents are alone: their texts are left out where they are read, and no text is shuffled.
    full = store(texts.mapInArrow(sets, "_id long, _set binary").join(members, "_id").select("_id", "component", "_set"),
                 "family-sets")
    confirmed = _link(_blocked(full, "component", "_id"), lambda rows: exact_links(
        [np.frombuffer(s, np.uint64) for s in rows.column("_set").to_pylist()], percent))
    copies = usable.join(distinct, set_key).select(F.col("_id").alias("a"), F.col("_first").alias("b"))
    found = components(confirmed.union(copies))
    component = F.coalesce("component", "_id")
    return (signed.select("_id", "n_shingles").join(found.withColumnRenamed("node", "_id"), "_id", "left")
            .select(F.col("_id").cast(docs.schema[id_column].dataType).alias(id_column), "n_shingles",
                    component.alias("component_id"), F.coalesce(component == F.col("_id"), F.lit(True)).alias("kept")))
