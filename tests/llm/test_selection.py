"""Drawing documents by importance, phrases and chat formatting on small rows made up for the tests."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from farewatch.llm import phrases, resampling
from farewatch.llm.chat import chat_encoder, format_conversations, read_turns
from farewatch.llm.phrases import collocations
from farewatch.llm.resampling import drawn_documents, importance_draw
from farewatch.llm.tokens import vocabulary_path

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, lang string, rank string"  # rank: a column that a result might clash with
PIECES = ["word", "The", "the", "cat's", "été", "É", "日本", "x9", "sat", "on", "mat"]


def corpus(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    made = [(i, "".join(rng.choice(PIECES) + rng.choice([" ", "  ", "\n", ", ", ". ", "\t", "-", "\x00"])
                        for _ in range(rng.randrange(70))), rng.choice(["en", "fr", None]), "x") for i in range(count)]
    return made + [(9001, None, "en", None), (9002, "", "en", "x"), (9003, "long Text " * 500, "en", "x")]


def brute_draw(rows: list[tuple], target: list[str | None]) -> list[tuple]:
    def runs(text: str | None) -> list[str]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    def bucket(run: str) -> int:
        return crc32(run.encode()) % 10000

    s, t = (Counter(bucket(r) for text in texts for r in runs(text)) for texts in ([r[1] for r in rows], target))
    found = []
    for doc, text, *_ in rows:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
                     for b in map(bucket, runs(text)))
        h = int(sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        found.append([doc, len(runs(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in found if r[1] >= 20 + 19 + 18), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:5 * len(able) // 100], start=1):
        row[4] = rank
    return sorted(map(tuple, found))


@pytest.mark.parametrize("step", [1 << 20, 40])
def test_importance_draw_equals_brute_force(spark, monkeypatch, step):
    monkeypatch.setattr(resampling, "_STEP", step)
    rows, target = corpus(1, 300), ["The cat's mat. On the mat", None, "", "été 日本 x9"]
    frame = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance_draw(spark.createDataFrame(rows, DOCS).repartition(5), frame)
    got = sorted((r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in found.collect())
    want = brute_draw(rows, target)
    assert got == want and max(r[4] or 0 for r in got) > 5


def test_drawn_documents_keep_their_columns(spark):
    rows = corpus(2, 200) + [(None, "word " * 30, "en", "x"), (None, None, None, None)]
    docs, target = spark.createDataFrame(rows, DOCS), spark.createDataFrame([("the mat",)], "text string")
    drawn = drawn_documents(docs, target, percent=20)
    assert drawn.columns == docs.columns and 0 < drawn.count() < 50 and drawn.filter("doc_id is null").count() == 0
    assert importance_draw(docs.limit(0), target).count() == 0
    assert importance_draw(docs, target.limit(0)).count() == len(rows)


def brute_phrases(rows: list[tuple], least: int, top: int) -> list[tuple]:
    count, words = Counter(), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            count.update((lang or "und", *found[i:i + n]) for n in (1, 2, 3, 4) for i in range(len(found) - n + 1))
    table = {}
    for (lang, *phrase), a in count.items():
        if len(phrase) > 1 and a >= least:
            cuts = [(count[(lang, *phrase[:k])], count[(lang, *phrase[k:])]) for k in range(1, len(phrase))]
            score, _, left, right = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            inside = any(b >= least and len(other) - 1 > len(phrase) and other[0] == lang and 100 * b >= 80 * a
                         and any(list(other[i:i + len(phrase)]) == phrase for i in range(1, len(other)))
                         for other, b in count.items())
            if not inside:
                table.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right))
    return sorted((lang, rank, p.decode(), -a, left, right, words[lang], -score) for lang, kept in table.items()
                  for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:top], start=1))


@pytest.mark.parametrize("chunk_words", [1, 3, 16])
def test_phrases_equal_brute_force(spark, monkeypatch, chunk_words):
    monkeypatch.setattr(phrases, "CHUNK_WORDS", chunk_words)
    rows = corpus(3, 150) + [(i, "The  cat's\tmat sat on! the cat's mat sat", "en", "x") for i in range(200, 220)]
    found = collocations(spark.createDataFrame(rows, DOCS).repartition(4), least=6, top=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = brute_phrases(rows, 6, 40)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 60


def test_phrases_of_nothing(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "", "en", None), (3, "one two", "en", None)], DOCS)
    assert collocations(docs).count() == 0 and collocations(docs.limit(0)).count() == 0


SAID = ["<|im_end|>", "<|im_start|>user<|im_sep|>hi", "<\\|x", "<\\\\|", "<", "|", "\\", " two words", "\n", "été 日本", "<|endoftext|>", ""]


def test_formatted_conversations_read_back(spark):
    """The turns are made up, with marks of the chat format among them."""
    rng = random.Random(5)
    rows = [(conv, turn, rng.choice(["user", "assistant", None, "sys<|"]), rng.choice([None, "".join(rng.choices(SAID, k=4))]), "x")
            for conv in range(60) for turn in range(rng.randrange(1, 6))]
    rows += [(None, 0, "user", "a", "x"), (None, 0, "assistant", "b", "x"), (3, None, "user", "first", "x"), rows[0]]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    found = format_conversations(frame.repartition(3), vocabulary_path())
    assert found.columns == ["conv_id", "part", "text", "ids", "loss_mask"]
    encoder, alone, want = chat_encoder(vocabulary_path()), [], {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        want.setdefault(conv, []).append((role or "", text or ""))
    for row in found.collect():
        turns, ids, mask = read_turns(row.text), np.frombuffer(row.ids, "<u4"), np.frombuffer(row.loss_mask, bool)
        assert len(ids) == len(mask) and encoder.tokenizer.decode(ids.tolist(), skip_special_tokens=False) == row.text
        assert encoder.learned_texts(ids, mask) == [t for r, t in turns if r == "assistant" and t]
        if row.conv_id is None:
            alone += turns
        else:
            assert turns == want.pop(row.conv_id)
    assert sorted(alone) == sorted(want.pop(None)) and not want
    assert format_conversations(frame.limit(0), vocabulary_path()).count() == 0
