"""Token counts that follow edits without encoding a text again.

A text is cut into segments at places where tokens can never span: before a single space between two other characters.
A segment tree holds the characters and tokens of each segment and of all ranges of them. An edit finds its segments by
their characters, encodes only those again (and a neighbour, if the cut beside it no longer holds), and updates the sums
above them. Many texts are edited side by side, so that the tokenizer gets the changed segments of all of them at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farewatch.llm.storage import prepare_workers
from farewatch.llm.tokens import Encoder, encoder
from farewatch.llm.words import slices

SEGMENT = 1000
_CUT = re.compile(r"(?<=\S)(?= \S)")


def segments(text: str) -> list[str]:
    """``text`` in parts of at least SEGMENT characters whose tokens don't depend on each other."""
    cuts = [0]
    while cut := _CUT.search(text, cuts[-1] + SEGMENT):
        cuts.append(cut.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


class CountedText:
    """A text with its number of tokens (``tokens``), kept up to date by ``edit`` and then ``recount``."""

    def __init__(self, parts: list[str], counts: list[int]) -> None:
        self._leaves = 1 << (len(parts) - 1).bit_length()
        self._parts = parts + [""] * (self._leaves - len(parts))
        # Node i has the children 2i and 2i + 1; leaves begin at ``_leaves``.
        self._chars = [0] * self._leaves + [len(p) for p in self._parts]
        self._tokens = [0] * self._leaves + counts + [0] * (self._leaves - len(parts))
        self._changed = self.encoded = 0
        for i in range(self._leaves - 1, 0, -1):
            self._add_up(i)

    def _add_up(self, i: int) -> None:
        self._chars[i] = self._chars[2 * i] + self._chars[2 * i + 1]
        self._tokens[i] = self._tokens[2 * i] + self._tokens[2 * i + 1]

    @property
    def tokens(self) -> int:
        return self._tokens[1]

    @property
    def length(self) -> int:
        return self._chars[1]

    def text(self) -> str:
        return "".join(self._parts)

    def _find(self, place: int) -> tuple[int, int]:
        """Segment with the character at ``place`` (the last one with text, at the end) and the place within it."""
        i = 1
        while i < self._leaves:
            i *= 2
            if place > self._chars[i] or (place == self._chars[i] and self._chars[i + 1]):
                place -= self._chars[i]
                i += 1
        return i - self._leaves, place

    def _put(self, leaf: int, text: str, tokens: int = 0) -> None:
        i = leaf + self._leaves
        self._parts[leaf], self._chars[i], self._tokens[i] = text, len(text), tokens
        while i := i // 2:
            self._add_up(i)

    def recount(self, tokens: int) -> None:
        """Set the number of tokens of the segment that the last edit returned."""
        text = self._parts[self._changed]
        self._put(self._changed, text, tokens)
        self.encoded += len(text)

    def edit(self, start: int, length: int, replacement: str) -> str:
        """Replace ``length`` characters from ``start``; what lies beyond the text is left out.

        Returns the changed segment, whose tokens ``recount`` takes before the next edit.
        """
        start = min(max(start, 0), self.length)
        first, before = self._find(start)
        last, after = self._find(min(start + max(length, 0), self.length))
        text = self._parts[first][:before] + replacement + self._parts[last][after:]
        # Take in neighbours while the cut towards them may lie within a token.
        while (i := next((i for i in range(first - 1, -1, -1) if self._parts[i]), -1)) >= 0 and not (
                text and _CUT.match(self._parts[i][-1] + text[:2], 1)):
            first, text = i, self._parts[i] + text
        while (i := next((i for i in range(last + 1, self._leaves) if self._parts[i]), -1)) >= 0 and not (
                text and _CUT.match(text[-1] + self._parts[i][:2], 1)):
            last, text = i, text + self._parts[i]
        for leaf in range(first + 1, last + 1):
            if self._parts[leaf]:
                self._put(leaf, "")
        self._put(first, text)
        self._changed = first
        return text


def edited_counts(texts: list[str], edits: list[list[dict]], encode: Encoder) -> list[tuple[int, int, int]]:
    """Per text: its tokens, its tokens after its edits, and how many characters the edits made the tokenizer read."""
    def sizes(parts: list[str]) -> Iterator[int]:
        return (len(ids) // 4 for ids in encode.encode(parts))

    cut = [segments(text) for text in texts]
    found = sizes([part for parts in cut for part in parts])
    counted = [CountedText(parts, [next(found) for _ in parts]) for parts in cut]
    before = [text.tokens for text in counted]
    # The first edit of every text, then the second of every text that has one, and so on.
    for steps in zip_longest(*edits):
        edited = [(text, step) for text, step in zip(counted, steps) if step]
        changed = [text.edit(step["start"], step["length"], step["replacement"]) for text, step in edited]
        for (text, _), tokens in zip(edited, sizes(changed)):
            text.recount(tokens)
    return [(n, text.tokens, text.encoded) for n, text in zip(before, counted)]


def count_tokens(docs: DataFrame, edits: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text",
                 ) -> DataFrame:
    """Per row of ``docs``: its id, ``n_tokens``, ``n_edits``, ``edited_tokens`` (after its edits) and
    ``encoded_chars`` (how many characters the edits made the tokenizer read).

    ``edits`` has the documents' id column, ``position`` (their order), ``start``, ``length`` and ``replacement``; places
    count characters of the text as the edits before left it. Null texts count as empty; edits without an id or start
    take no part, a null length is 0 and a null replacement is empty. Rows that share an id get the same edits. Other
    columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    step = F.struct(F.col("position").cast("long").alias("position"), F.col("start").cast("long").alias("start"),
                    F.coalesce("length", F.lit(0)).cast("long").alias("length"),
                    F.coalesce("replacement", F.lit("")).alias("replacement"))
    steps = (edits.filter(F.col(id_column).isNotNull() & F.col("start").isNotNull())
             .groupBy(F.col(id_column).alias("_id")).agg(F.array_sort(F.collect_list(step)).alias("_edits")))
    schema = T.StructType([docs.schema[id_column], *(T.StructField(name, T.LongType()) for name in (
        "n_tokens", "n_edits", "edited_tokens", "encoded_chars"))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        for batch in batches:
            for part in slices(batch, text_column):
                todo = [edits or [] for edits in part.column(2).to_pylist()]
                before, after, encoded = zip(*edited_counts([t or "" for t in part.column(1).to_pylist()], todo, encode))
                counts = (before, [len(edits) for edits in todo], after, encoded)
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, pa.int64()) for c in counts)],
                                                 names=schema.names)

    joined = docs.select(id_column, text_column).join(steps, F.col(id_column) == F.col("_id"), "left")
    return joined.select(id_column, text_column, "_edits").mapInArrow(count, schema)
