"""Words of a whole batch of texts as 64-bit hashes, computed with numpy over the Arrow text buffer.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. Those six are single bytes in UTF-8, so words are found on bytes and no text is decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_U64 = np.uint64
_rng = np.random.default_rng(20240229)
# A random 64-bit value for every byte, and the odd base of the polynomial hash (with its inverse modulo 2^64).
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * _U64(2) + _U64(1)
_FOLDED = _BYTE.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BASE = int(_rng.integers(2**61, 2**62)) * 2 + 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# ASCII characters that aren't letters.
_NO_LETTER = np.array([c < 128 and not chr(c).isalpha() for c in range(256)])


class _Powers:
    """Powers of the base and of its inverse, grown to the longest batch seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 18)
            up, down = np.full(size, _U64(_BASE)), np.full(size, _U64(pow(_BASE, -1, 2**64)))
            up[0] = down[0] = 1
            self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        return self.up, self.down


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a bijection)."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for each span, equal for equal spans wherever they stand."""
    up, down = _POWERS.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


@dataclass
class Spans:
    """Words or lines of several texts: their hashes, byte positions in ``data``, where each text's spans begin
    (``offsets``) and where its bytes begin (``bounds``)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each span, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``size`` spans within one text, and the index of its first span."""
        n = len(self.hashes)
        if n < size:
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        text = self.text_of()
        first = np.flatnonzero(text[:n - size + 1] == text[size - 1:])
        return span_hashes(self.hashes, first, first + size), first


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts (null: none), and where each begins and the last ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8)[bounds[0]:bounds[-1]] if buffer else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def hash_words(texts: pa.Array, fold_case: bool = False, letters_only: bool = False) -> Spans:
    """Words of ``texts`` (nulls have none); ``fold_case`` treats A-Z as a-z, and ``letters_only`` takes every ASCII
    character that isn't a letter for white space."""
    data, bounds = _text_bytes(texts)
    inside = ~(_NO_LETTER if letters_only else _SPACE)[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    begins[edge] |= inside[edge]
    ends[edge - 1] |= inside[edge - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = span_hashes((_FOLDED if fold_case else _BYTE)[data], starts, stops)
    return Spans(hashes, starts, stops, np.searchsorted(starts, bounds), data, bounds)


def hash_beginnings(words: Spans, size: int) -> np.ndarray:
    """Hash of the first ``size`` bytes of each word, A-Z as a-z."""
    return span_hashes(_FOLDED[words.data], words.starts, np.minimum(words.starts + size, words.ends))


def hash_lines(texts: pa.Array) -> tuple[Spans, np.ndarray]:
    """Lines of ``texts``, without their line feeds (an empty or null text has one empty line), and whether each has
    more than white space."""
    data, bounds = _text_bytes(texts)
    feeds = np.flatnonzero(data == 0x0A)
    starts, stops = np.sort(np.concatenate([bounds[:-1], feeds + 1])), np.sort(np.concatenate([feeds, bounds[1:]]))
    offsets = np.searchsorted(feeds, bounds) + np.arange(len(bounds))
    filled = np.concatenate([[0], np.cumsum(~_SPACE[data])])
    return (Spans(span_hashes(_BYTE[data], starts, stops), starts, stops, offsets, data, bounds),
            filled[stops] > filled[starts])


def slices(batch: pa.RecordBatch, column: str, size: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of about ``size`` characters of ``column``, at least one row each."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
