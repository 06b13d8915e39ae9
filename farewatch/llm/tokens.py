"""Token ids of texts by a vocabulary file of the ``tokenizers`` library (byte-level BPE).

Byte-level BPE first cuts a text into pieces (a word with its leading space, a number, punctuation, white space)
and encodes each piece by itself. Pieces repeat, so each distinct piece is encoded once by the library and its
ids are looked up after that. The cut is done here only for texts of Latin characters, whose classes are the same
in every Unicode version; any other text goes through the library whole, as does one that holds an added token (such as
``<|endoftext|>``), which the library finds before it cuts.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain, islice

import numpy as np
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel as Decoder
from tokenizers.pre_tokenizers import ByteLevel

_LATIN = 0x250
_SPACE = chr(256 + 32)  # byte-level vocabularies write a space as a later character
# Pieces kept in memory at most; beyond that the later half goes, since frequent pieces are met early.
CACHE_SIZE = 400_000


def _members(kind: str) -> str:
    return "".join(re.escape(chr(c)) for c in range(_LATIN) if unicodedata.category(chr(c))[0] == kind)


_SPACES = r"\t\n\x0b\x0c\r \x85\xa0"
_LETTERS, _NUMBERS = _members("L"), _members("N")
_PIECE = re.compile(
    f" ?[{_LETTERS}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{_NUMBERS}]+| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
    f"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
_OTHER = re.compile(f"[^\\x00-{chr(_LATIN - 1)}]")


class _Numbers(dict):
    """Numbers pieces in the order in which they are first looked up; ``new`` holds those whose ids aren't known yet."""

    def __init__(self, known: Iterable[tuple[str, int]] = ()) -> None:
        super().__init__(known)
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


class Encoder:
    """Encodes texts with the vocabulary at ``path``; ids come as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self._added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._cut = self.tokenizer.pre_tokenizer
        # Takes pieces as they are, without cutting them again.
        self._no_cut = ByteLevel(add_prefix_space=False, use_regex=False)
        self._begins = self._tokens_with(0, _SPACE)
        # Whether no token reaches from one word into the next.
        self._separate = not any(" " in a for a in self._added) and all(
            Decoder().decode([token]).isspace() for token in self.tokenizer.get_vocab() if _SPACE in token[1:])
        self._numbers = _Numbers()
        # The ids of all known pieces, and where those of each piece start and how many they are.
        self._ids, self._starts, self._sizes = np.zeros(0, "<u4"), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _tokens_with(self, place: int, characters: str) -> np.ndarray:
        """For each id, whether its token has one of ``characters`` at ``place``."""
        has = np.zeros(self.tokenizer.get_vocab_size() + 1, dtype=bool)
        has[[i for token, i in self.tokenizer.get_vocab().items() if token[place] in characters]] = True
        return has

    def sentence_ends(self) -> np.ndarray:
        """For each id, whether its token ends in a full stop, exclamation or question mark or a line feed."""
        return self._tokens_with(-1, ".!?" + chr(256 + 10))

    def _learn(self, pieces: list[str]) -> None:
        """Find the ids of new ``pieces``, which are numbered on from the known ones."""
        self.tokenizer.pre_tokenizer = self._no_cut
        # A word with a space before it has no other space: its first token is the only one that begins with one.
        # So such words are encoded as one text, which takes a third of the time.
        spaced = np.array([self._separate and p[0] == " " and not p.isspace() for p in pieces], dtype=bool)
        ids, sizes = [self._ids], np.zeros(len(pieces), np.int64)
        for rows in _some(np.flatnonzero(spaced), 512):
            text = "".join([pieces[i] for i in rows.tolist()])
            found = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            sizes[rows] = np.diff(np.flatnonzero(self._begins[found]), append=len(found))
            ids.append(found)
        for rows in _some(np.flatnonzero(~spaced), 4096):
            found = self.tokenizer.encode([pieces[i] for i in rows.tolist()], is_pretokenized=True, add_special_tokens=False)
            sizes[rows] = np.bincount(np.array(found.word_ids, np.int64), minlength=len(rows))
            ids.append(np.array(found.ids, "<u4"))
        self.tokenizer.pre_tokenizer = self._cut
        order = np.argsort(~spaced, kind="stable")  # as in ``ids``
        starts = np.zeros(len(pieces), np.int64)
        starts[order] = len(self._ids) + np.cumsum(sizes[order]) - sizes[order]
        self._ids, self._starts, self._sizes = (
            np.concatenate(ids), np.append(self._starts, starts), np.append(self._sizes, sizes))

    def _forget(self, kept: int) -> None:
        """Keep only the first pieces."""
        self._numbers = _Numbers(islice(self._numbers.items(), kept))
        self._starts, self._sizes = self._starts[:kept].copy(), self._sizes[:kept].copy()
        self._ids = self._ids[:(self._starts + self._sizes).max()].copy()

    def _encode_pieces(self, texts: list[list[str]]) -> list[bytes]:
        """Ids of texts that are cut into pieces."""
        if len(self._numbers) > CACHE_SIZE:
            self._forget(CACHE_SIZE // 2)
        counts = np.array([len(pieces) for pieces in texts], np.int64)
        numbers = np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(texts)), np.int64, counts.sum())
        if self._numbers.new:
            self._learn(self._numbers.new)
            self._numbers.new = []
        sizes = self._sizes[numbers]
        ends = np.append(0, np.cumsum(sizes))
        ids = self._ids[np.repeat(self._starts[numbers] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        cuts = [0, *(4 * ends[np.cumsum(counts)]).tolist()]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null counts as an empty text."""
        whole = [bool(t) and (_OTHER.search(t) is not None or any(a in t for a in self._added)) for t in texts]
        found = iter(self.tokenizer.encode_batch([t for t, w in zip(texts, whole) if w], add_special_tokens=False))
        pieces = iter(self._encode_pieces([_PIECE.findall(t or "") for t, w in zip(texts, whole) if not w]))
        return [np.array(next(found).ids, dtype="<u4").tobytes() if w else next(pieces) for w in whole]


def _some(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return [rows[i:i + size] for i in range(0, len(rows), size)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, loaded once in each Python process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
