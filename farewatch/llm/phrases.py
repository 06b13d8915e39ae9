"""Phrases whose words stand together more often than their parts do, mined over a dictionary of text chunks.

1. Texts are parsed into chunks wherever a word's own hash says so, so that equal passages give equal chunks whatever
   stands before them. A chunk also holds the first words of the next one, as many as the longest phrase can reach over.
   Equal chunks become one dictionary entry with its frequency.
2. Runs of words are counted inside the dictionary's entries, weighted by frequency. A run belongs to the chunk in which
   it begins; as the words that a chunk has in common with the next one begin no runs in it, each occurrence counts once.
3. Runs are counted by length. One of ``k`` words can only be frequent if both runs of ``k - 1`` words in it are, which a
   bit set of fixed size tells: it may let a rare run pass, and the count itself then drops it, but never loses one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farewatch.llm.bits import bit_of, bit_set, has_bits
from farewatch.llm.storage import prepare_workers, store
from farewatch.llm.words import Spans, hash_words, mix, slices

LONGEST = 4
# On average, a word in so many begins a new chunk.
CHUNK_WORDS = 16
# Parts in which each language's best phrases are searched first.
PARTS = 64
_ENDS = ".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes(b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else 10 if chr(b) in _ENDS else 32 if b == 9 else b
               for b in range(256))


def _plain(texts: pa.Array) -> pa.Array:
    """Texts with A-Z lower-cased, a line feed for each mark that ends a piece, and spaces for tabs."""
    found = [(t or "").encode().translate(_PLAIN) for t in texts.to_pylist()]
    return pa.array(found, pa.large_binary()).cast(pa.large_string())


def parse_chunks(texts: pa.Array) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Chunks of ``texts``: the number of their text, their words joined by one space, and how many words are their own,
    the others being those of the next chunk."""
    words = hash_words(_plain(texts))
    count, text = len(words.hashes), words.text_of()
    piece = np.cumsum(words.data == 10)[words.starts]
    new = np.ones(count, dtype=bool)
    new[1:] = (piece[1:] != piece[:-1]) | (text[1:] != text[:-1])
    wide = np.zeros(count, dtype=np.int64)
    wide[1:] = ~new[1:] & (words.starts[1:] - words.ends[:-1] > 1)
    wide = np.cumsum(wide)
    pieces = np.flatnonzero(new)
    first = np.flatnonzero(new | (words.hashes % np.uint64(CHUNK_WORDS) == 0))
    end = np.append(first[1:], count)[:len(first)]
    piece_end = np.append(pieces[1:], count)[np.searchsorted(pieces, first, side="right") - 1]
    last = np.minimum(end + LONGEST - 1, piece_end) - 1
    data = words.data.tobytes()
    chunks = [data[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[last].tolist())]
    for i in np.flatnonzero(wide[last] > wide[first]).tolist():
        chunks[i] = b" ".join(chunks[i].split())
    return text[first], chunks, end - first


def _joined(batches: Iterator[pa.RecordBatch], size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about ``size`` bytes."""
    held, total = [], 0
    for batch in batches:
        held.append(batch)
        total += batch.nbytes
        if total >= size:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, total = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _dictionary(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text", 1 << 20):
                text, chunks, own = parse_chunks(part.column("_text"))
                yield pa.RecordBatch.from_arrays([part.column("lang").take(pa.array(text)), pa.array(chunks, pa.binary()),
                                                  pa.array(own.astype(np.int32))], names=["lang", "chunk", "own"])

    return (docs.mapInArrow(cut, "lang string, chunk binary, own int")
            .groupBy("lang", "chunk", "own").agg(F.count("*").alias("times"))
            .withColumn("chunk", F.col("chunk").cast("string")))


def _run_keys(words: Spans, languages: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of ``size`` words: a hash of it and its language, its first word, and the number of its text."""
    names = languages.dictionary_encode()
    salt = np.frombuffer(b"".join(blake2b(name.encode(), digest_size=8).digest() for name in names.dictionary.to_pylist()),
                         dtype=np.uint64)[names.indices.to_numpy()]
    hashes, first = words.windows(size)
    text = np.searchsorted(words.offsets, first, side="right") - 1
    return mix(hashes ^ salt[text]), first, text


def _count_runs(chunks: DataFrame, size: int, frequent) -> DataFrame:
    """How often each run of ``size`` words occurs, by language, but for runs with a part that isn't ``frequent``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _joined(batches):
            words = hash_words(part.column("chunk"))
            keys, first, text = _run_keys(words, part.column("lang"), size)
            keep = first - words.offsets[text] < part.column("own").to_numpy()[text]
            if frequent:
                shorter, at, _ = _run_keys(words, part.column("lang"), size - 1)
                passes = np.zeros(len(words.hashes), dtype=bool)
                passes[at] = has_bits(frequent.value, shorter)
                keep &= passes[first] & passes[first + 1]
            keys, first, text = keys[keep], first[keep], text[keep]
            order = np.argsort(keys)
            keys = keys[order]
            new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
            times = part.column("times").to_numpy()[text[order]]
            one, data = first[order[new]], words.data.tobytes()
            phrases = [data[a:b] for a, b in zip(words.starts[one].tolist(), words.ends[one + size - 1].tolist())]
            yield pa.RecordBatch.from_arrays([
                part.column("lang").take(pa.array(text[order[new]])), pa.array(phrases, pa.binary()),
                pa.array(np.add.reduceat(times, new) if len(new) else times)], names=["lang", "phrase", "runs"])

    return (chunks.mapInArrow(count, "lang string, phrase binary, runs long").groupBy("lang", "phrase")
            .agg(F.sum("runs").alias("runs")).withColumn("phrase", F.col("phrase").cast("string")))


def _bit_set(runs: DataFrame, size: int):
    """The hashes of ``runs`` as a broadcast set of bits."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, _, _ = _run_keys(hash_words(batch.column("phrase")), batch.column("lang"), size)
            yield pa.RecordBatch.from_arrays([pa.array(bit_of(keys).astype(np.int64))], ["place"])

    return bit_set(runs.select("lang", "phrase").mapInArrow(places, "place long"))


def _scored(phrases: DataFrame, frequent: DataFrame) -> DataFrame:
    """``phrases`` with the counts of their parts at the cut with the lowest score, and that score."""
    def counts(name: str) -> DataFrame:
        return frequent.select("lang", F.col("phrase").alias(f"_{name}"), F.col("runs").alias(name))

    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumn("_l", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("_r", F.expr("substring_index(phrase, ' ', k - size)"))
            .join(counts("l"), ["lang", "_l"]).join(counts("r"), ["lang", "_r"]))
    score = F.expr("cast(2000000 * cast(runs as decimal(20, 0)) div cast(l + r as decimal(20, 0)) as long)")
    return (cuts.groupBy("lang", "phrase", "size", "runs").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("_cut"))
            .select("lang", "phrase", "size", "runs", "_cut.l", "_cut.r", "_cut.score"))


def _covered(phrases: DataFrame) -> DataFrame:
    """Parts of two or more words of all ``phrases``, with the highest count of a phrase that holds them."""
    spans = F.array(*[F.struct(F.lit(end).alias("_end"), F.lit(words).alias("_words"))
                      for words in range(2, LONGEST) for end in range(words, LONGEST + 1)])
    return (phrases.select("lang", "phrase", "size", "runs", F.inline(spans)).filter("_end <= size and _words < size")
            .withColumn("phrase", F.expr("substring_index(substring_index(phrase, ' ', _end), ' ', -_words)"))
            .groupBy("lang", "phrase").agg(F.max("runs").alias("_longer")))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, text_column: str = "text",
                 lang_column: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Words are separated by spaces and tabs, A-Z count as a-z, and no phrase reaches over punctuation (``.,;:!?``) or a line
    end. Phrases have two to four words and occur ``a >= least`` times. A phrase is cut into the two parts, with counts
    ``l`` and ``r``, that give the lowest ``score = 2000000 * a / (l + r)``, rounded down. Phrases within a longer one
    that occurs at least 80% as often are left out. ``n`` counts all words of the language.

    Null texts have no words; null languages count as ``und``; repeated rows count each. An empty table, or one without
    frequent phrases, gives an empty result.
    """
    prepare_workers(docs.sparkSession)
    chunks = store(_dictionary(docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"),
                                           F.col(text_column).alias("_text"))), "phrase-chunks")
    counted, known = [], None
    for size in range(1, LONGEST + 1):
        runs = store(_count_runs(chunks, size, known).filter(F.col("runs") >= least), "phrase-runs")
        counted.append(runs.withColumn("size", F.lit(size)))
        known = _bit_set(runs, size) if size < LONGEST else None
    frequent = reduce(DataFrame.union, counted)
    phrases = frequent.filter("size > 1")
    kept = (_scored(phrases, frequent).join(_covered(phrases), ["lang", "phrase"], "left")
            .filter("_longer is null or 100 * _longer < 80 * runs"))

    best = [F.desc("score"), F.desc("runs"), F.asc("phrase")]
    in_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*best)
    ranked = (kept.withColumn("rank", F.row_number().over(in_part)).filter(F.col("rank") <= top)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).filter(F.col("rank") <= top))
    words = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase",
                                             F.col("runs").alias("a"), "l", "r", "n", "score")
