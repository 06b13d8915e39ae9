"""Chat conversations as training texts: one text and one list of token ids each, with a mask of the tokens to learn from.

A conversation is written as ``<|im_start|>role<|im_sep|>text<|im_end|>`` for each turn, one after the other. The three
marks are added to the vocabulary as tokens of their own, after its last id, so a model needs three more embeddings. Inside
roles and texts, a backslash is put into everything that could be read as the beginning of a mark, and taken out again on
reading (``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|``, and so on), which also covers marks that the vocabulary has itself.

The whole text is encoded once, with each token's place in it. Both the texts of the turns to learn from and the tokens are
in order, so the tokens of each text are found by binary search. No token reaches over a mark, hence over the end of a text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from farewatch.llm.storage import prepare_workers

START, MIDDLE, END = MARKS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
# Turns 0 to 999 of a conversation make one text, the next thousand another, and so on.
PART_TURNS = 1000
_MARK_LIKE, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<(\\*)\\\|")


def escape(text: str) -> str:
    return _MARK_LIKE.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: Iterable[tuple[str, str]], learn_role: str) -> tuple[str, np.ndarray]:
    """A conversation's text, and where the texts of ``learn_role`` begin and end in it, one row each."""
    pieces, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{MIDDLE}", escape(text)
        if role == learn_role:
            spans.append((at + len(head), at + len(head) + len(body)))
        pieces += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(pieces), np.array(spans, dtype=np.int64).reshape(-1, 2)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation."""
    turns = (turn.removesuffix(END).split(MIDDLE) for turn in text.split(START)[1:])
    return [(unescape(role), unescape(said)) for role, said in turns]


def loss_mask(tokens: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens lie in one of the spans; both are rows of begin and end, in order."""
    edges = np.zeros(len(tokens) + 1, dtype=np.int64)
    np.add.at(edges, np.searchsorted(tokens[:, 0], spans[:, 0]), 1)
    np.add.at(edges, np.searchsorted(tokens[:, 0], spans[:, 1]), -1)
    return np.cumsum(edges[:-1]) > 0


class ChatEncoder:
    """Encodes rendered conversations, and turns the tokens under a loss mask into texts again."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.add_special_tokens([AddedToken(mark, special=True, normalized=False) for mark in MARKS])
        self._bytes: list[bytes] = []

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Token ids of each text and the tokens' places in it."""
        return [(np.array(found.ids, dtype="<u4"), np.array(found.offsets, dtype=np.int64).reshape(-1, 2))
                for found in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _token_bytes(self) -> list[bytes]:
        """The bytes that each token of the vocabulary stands for; byte-level vocabularies write each byte as a character:
        itself if that can be printed, else the next one from 256."""
        if not self._bytes:
            printed = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
            value = {chr(b): b for b in printed}
            value |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printed)}
            self._bytes = [b""] * self.tokenizer.get_vocab_size()
            for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
                self._bytes[number] = bytes(value[c] for c in token if c in value)
        return self._bytes

    def learned_texts(self, ids: np.ndarray, mask: np.ndarray) -> list[str]:
        """The texts under a loss mask, one for each run of tokens."""
        edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]])))
        table = self._token_bytes()
        return [unescape(b"".join(map(table.__getitem__, ids[a:b].tolist())).decode())
                for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]


@lru_cache(maxsize=2)
def chat_encoder(path: str) -> ChatEncoder:
    """The encoder of a vocabulary file, loaded once in each Python process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ChatEncoder(path)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, int, list[tuple[str, str]]]]:
    """Rows ``(id, part, role, text)``, in order, by conversation and part; each row without an id stands alone."""
    key, turns = None, []
    for batch in batches:
        for conversation, part, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if turns and (conversation is None or (conversation, part) != key):
                yield *key, turns
                turns = []
            key = conversation, part
            turns.append((role or "", text or ""))
    if turns:
        yield *key, turns


def format_conversations(turns: DataFrame, vocabulary: str, learn_role: str = "assistant", id_column: str = "conv_id",
                         turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: its id, ``part``, ``text``, ``ids`` (four bytes a token, little-endian) and ``loss_mask``
    (one byte a token, 1 for those of texts by ``learn_role``).

    Turns are in order of their number, nulls first, then of role and text; repeated rows count each. Null roles and texts
    count as empty. Each row without an id is a conversation by itself. A conversation goes on in a further row, with the
    next ``part``, after every 1,000 turn numbers, so that a very long one is spread over tasks. An empty table gives an
    empty result.
    """
    prepare_workers(turns.sparkSession)
    part = F.coalesce(F.floor(F.col(turn_column) / PART_TURNS), F.lit(0)).cast("int")
    alone = F.when(F.col(id_column).isNull(), F.xxhash64(turn_column, role_column, text_column))
    rows = (turns.select(F.col(id_column).alias("_id"), part.alias("_part"), F.col(role_column).alias("_role"),
                         F.col(text_column).alias("_text"), F.col(turn_column).alias("_turn"), alone.alias("_alone"))
            .repartition("_id", "_part", "_alone").sortWithinPartitions("_id", "_part", "_turn", "_role", "_text"))
    schema = T.StructType([turns.schema[id_column], T.StructField("part", T.IntegerType()),
                           T.StructField("text", T.StringType()), T.StructField("ids", T.BinaryType()),
                           T.StructField("loss_mask", T.BinaryType())])

    def format_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def encoded(held: list[tuple]) -> pa.RecordBatch:
            found = chat_encoder(vocabulary).encode([text for _, _, text, _ in held])
            return pa.RecordBatch.from_arrays([
                pa.array([row[0] for row in held], pa_id), pa.array([row[1] for row in held], pa.int32()),
                pa.array([row[2] for row in held]), pa.array([ids.tobytes() for ids, _ in found], pa.binary()),
                pa.array([loss_mask(places, row[3]).tobytes() for row, (_, places) in zip(held, found)], pa.binary())],
                names=schema.names)

        first = next(batches, None)
        if first is None:
            return
        pa_id, held, size = first.schema.field(0).type, [], 0
        for conversation, number, said in _conversations(chain([first], batches)):
            held.append((conversation, number, *render(said, learn_role)))
            size += len(held[-1][2])
            if size > 1 << 20:
                yield encoded(held)
                held, size = [], 0
        if held:
            yield encoded(held)

    return rows.select("_id", "_part", "_role", "_text").mapInArrow(format_all, schema)
