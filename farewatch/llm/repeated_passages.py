"""Removing passages that a corpus already has, by comparing windows of words that are grouped by anchors.

Every run of ``window`` words that has occurred before is a duplicate. Windows are compared by hash, most of them in
blocks.

* **Index.** Every window of words is represented by the run of five words in it with the smallest hash, its anchor.
  Neighbouring windows mostly share their anchor, so that one row per anchor stands for a block of windows: the anchor's
  hash, the hash of the whole block, and its place.
* **Inside a repeated passage** blocks are equal as a whole: every block but the first of its kind is a duplicate.
* **At its edges** blocks share their anchor but differ in part. There, and only there, windows are compared one
  by one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.llm.storage import prepare_workers, store
from farewatch.llm.words import WORD_PATTERN, hash_words, mix, slices, span_hashes

ANCHOR_WORDS = 5
_WORD = re.compile(WORD_PATTERN.encode())
# A place within an id is one number: 20 bits of the text's hash (ids may repeat with other texts), 32 bits for the
# first window, 10 bits for the number of windows less one, and whether they are still to be compared one by one.
_TAG, _START, _COUNT = 43, 11, 1


def _places(tag: np.ndarray, start: np.ndarray, count: np.ndarray | int = 1) -> np.ndarray:
    return tag << _TAG | start << _START | (count - 1) << _COUNT


def _windows(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of each place."""
    return places >> _START & 0xFFFFFFFF, (places >> _COUNT & 0x3FF) + 1


def blocks(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of neighbouring windows with the same anchor: first and last window (as indexes of their first words),
    hash of the anchor, and hash of all words of the block. ``first`` are the first words of all windows."""
    if not len(first):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    runs = span_hashes(hashes, at := np.arange(len(hashes) - ANCHOR_WORDS + 1), at + ANCHOR_WORDS)
    anchor, least = first.copy(), runs[first]
    for step in range(1, window - ANCHOR_WORDS + 1):
        here = runs[first + step]
        less = here < least
        least = np.where(less, here, least)
        anchor[less] = first[less] + step
    new = np.ones(len(first), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (first[1:] != first[:-1] + 1)
    begin = np.flatnonzero(new)
    last = first[np.concatenate([begin[1:], [len(first)]]) - 1]
    start = first[begin]
    whole = span_hashes(hashes, start, last + window)
    return start, last, runs[anchor[begin]], mix(whole + (anchor[begin] - start).astype(np.uint64))


def _after_first(key: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Of rows sorted by key, document and place: which aren't at the first place of their key."""
    new = np.ones(len(key), dtype=bool)
    new[1:] = key[1:] != key[:-1]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return (doc != doc[first]) | (place != place[first])


_ROW = "_key long, _block long, _id long, _place long"


def _row(key: np.ndarray, block: np.ndarray, doc: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64, copy=False)) for c in (key, block, doc, place)],
                                      names=["_key", "_block", "_id", "_place"])


def _later(rows: DataFrame) -> DataFrame:
    """Places ``(_id, _place)`` of blocks that have occurred before, and, marked in the lowest bit, first occurrences
    of blocks that share their anchor with other blocks.

    Rows that are known to be later ones have ``_block`` 0; they pass through. The rows of an anchor are read as a
    sorted stream, of which one row is remembered.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last block's key, hash and first place, and whether that first place has been marked.
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            key, block, doc, place = (c.to_numpy() for c in batch.columns)
            if last is not None:  # repeat the last block's first place, to continue it
                key, block, doc, place = (np.concatenate([[x], c]) for x, c in zip(last, (key, block, doc, place)))
            new_key = np.ones(len(key), dtype=bool)
            new_key[1:] = key[1:] != key[:-1]
            new = new_key.copy()
            new[1:] |= block[1:] != block[:-1]
            first = np.flatnonzero(new)[np.cumsum(new) - 1]
            known = block == 0
            later = known | (doc != doc[first]) | (place != place[first])
            # A first occurrence is at a passage's edge if another block of the same anchor stands before or after it.
            group = np.cumsum(new_key) - 1
            several = (np.bincount(group, weights=new & ~known) > 1)[group]
            boundary = several & ~later
            if last is not None:
                later[0] = False
                boundary[0] &= not marked
            take = later | boundary
            yield pa.RecordBatch.from_arrays([pa.array(doc[take]), pa.array((place | boundary)[take])],
                                             names=["_id", "_place"])
            end = first[-1]
            marked = bool(several[-1]) or (last is not None and marked and end == 0)
            last = (key[end], block[end], doc[end], place[end])

    return (rows.repartition("_key").sortWithinPartitions("_key", "_block", "_id", "_place")
            .mapInArrow(scan, "_id long, _place long"))


def _text_tags(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """20 bits that tell apart texts with the same id."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
    return (mix(total[offsets[1:]] - total[offsets[:-1]]) >> np.uint64(44)).astype(np.int64)


def remove_repeated_passages(docs: DataFrame, window: int = 20, id_column: str = "doc_id", text_column: str = "text",
                             ) -> DataFrame:
    """Per row of ``docs``: its id, ``n_words``, ``n_removed``, ``kept`` (what is left: words joined by one space) and
    ``kept_sha256``.

    A word is removed if it lies in a run of ``window`` words that also starts earlier, in a smaller id or earlier in
    the same text; runs are judged on the input. ``window`` is from 10 to 1000. Null texts have no words. Documents
    without an id come before all others; rows that repeat as a whole are treated alike and don't count as repeats of
    each other; other texts of the same id count as separate documents in a fixed order.
    """
    prepare_workers(docs.sparkSession)
    no_id = -2**63
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(no_id)).alias("_id"),
                        F.col(text_column).alias("_text"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text", 1 << 23):
                words = hash_words(part.column("_text"))
                _, first = words.windows(window)
                start, last, anchor, block = blocks(words.hashes, first, window)
                text = np.searchsorted(words.offsets, start, side="right") - 1
                doc = part.column("_id").to_numpy()[text]
                place = _places(_text_tags(words.hashes, words.offsets)[text], start - words.offsets[text],
                                last - start + 1)
                order = np.lexsort((place, doc, block))
                key, block, doc, place = (c[order] for c in (anchor.view(np.int64), block.view(np.int64), doc, place))
                later = _after_first(block, doc, place)
                # Blocks repeated within these texts are settled here; only the first goes to its anchor's task.
                yield _row(np.where(later, mix(place.view(np.uint64)).view(np.int64), key),
                           np.where(later, 0, block), doc, place)

    found = store(_later(texts.mapInArrow(index, _ROW)), "passages")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                words = hash_words(part.column("_text"))
                lists = part.column("_places")
                text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                places = lists.flatten().to_numpy()
                tags = _text_tags(words.hashes, words.offsets)
                own = places >> _TAG == tags[text]
                text, (start, count) = text[own], _windows(places[own])
                each = np.repeat(np.arange(len(start)), count)
                start = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
                text = text[each]
                at = words.offsets[text] + start
                hashes = span_hashes(words.hashes, at, at + window)
                yield _row(hashes.view(np.int64), np.ones(len(at)), part.column("_id").to_numpy()[text],
                           _places(tags[text], start))

    open_places = (found.filter("_place & 1 = 1").groupBy("_id").agg(F.collect_list("_place").alias("_places")))
    single = _later(texts.join(open_places, "_id").mapInArrow(compare, _ROW))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                words = hash_words(part.column("_text"))
                lists = part.column("_places")
                text = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                places = lists.flatten().to_numpy()
                own = places >> _TAG == _text_tags(words.hashes, words.offsets)[text]
                start, count = _windows(places[own])
                at = words.offsets[text[own]] + start
                size = len(words.hashes) + 1
                covered = np.cumsum(np.bincount(at, minlength=size)
                                    - np.bincount(at + count + window - 1, minlength=size))
                keep = covered[:-1] == 0
                kept = []
                data, bounds = words.data.tobytes(), words.bounds.tolist()
                cuts = words.offsets.tolist()
                for i in range(part.num_rows):
                    found_words = _WORD.findall(data[bounds[i]:bounds[i + 1]])
                    mask = keep[cuts[i]:cuts[i + 1]]
                    if not mask.all():
                        found_words = [found_words[k] for k in np.flatnonzero(mask).tolist()]
                    kept.append(b" ".join(found_words))
                so_far = np.concatenate([[0], np.cumsum(~keep)])
                yield pa.RecordBatch.from_arrays([
                    part.column("_id"), pa.array(np.diff(words.offsets)),
                    pa.array(so_far[words.offsets[1:]] - so_far[words.offsets[:-1]]),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                    pa.array([hashlib.sha256(k).hexdigest() for k in kept])],
                    names=["_id", "n_words", "n_removed", "kept", "kept_sha256"])

    removed = (found.filter("_place & 1 = 0").union(single).groupBy("_id")
               .agg(F.collect_list("_place").alias("_places")))
    result = texts.join(removed, "_id", "left").select("_id", "_text", "_places").mapInArrow(
        cut, "_id long, n_words long, n_removed long, kept string, kept_sha256 string")
    own_id = F.when(F.col("_id") != no_id, F.col("_id")).cast(docs.schema[id_column].dataType).alias(id_column)
    return result.select(own_id, "n_words", "n_removed", "kept", "kept_sha256")
