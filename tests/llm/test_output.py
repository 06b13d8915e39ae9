"""Tokens, token files, packing, mixing, fingerprints and vector search on small rows made up for the tests."""

import random
from collections import Counter
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farewatch.llm import nearest_vectors as nv
from farewatch.llm import tokens
from farewatch.llm.fingerprints import edit_fingerprints
from farewatch.llm.mixing import mix_sources, mixed_documents
from farewatch.llm.nearest_vectors import quantized, top_inner_products
from farewatch.llm.packing import pack_documents
from farewatch.llm.token_counts import count_tokens, edited_counts
from farewatch.llm.token_files import decode_ids, encode_ids, read_token_files, write_token_files
from farewatch.llm.tokens import encoder, vocabulary_path

DOCS = "doc_id long, text string, source string, start int"  # start: a column that a result might clash with
PIECES = ["word", " ", " a", "\n", "  ", "it's", " 9", ".", " été", "日本", " the", "\x85", "<|endoftext|>", "$$"]


def texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(PIECES, k=rng.randrange(60))) for _ in range(count)]


def rows() -> list[tuple]:
    made = [(i, t, f"s{i % 4}", 0) for i, t in enumerate(texts(1, 80))]
    return made + [(500, None, None, 0), (501, "", "s1", None), (502, "long words here. " * 3000, "s2", 0), made[3]]


@lru_cache
def plain_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path())


def expected_ids(text: str | None, end: int) -> list[int]:
    return [*plain_tokenizer().encode(text or "", add_special_tokens=False).ids, end]


def test_ids_equal_those_of_the_library():
    some = texts(2, 2000)
    assert [[*np.frombuffer(ids, "<u4").tolist(), 7] for ids in encoder(vocabulary_path()).encode(some)] == [
        expected_ids(t, 7) for t in some]


def test_ids_stay_right_when_pieces_are_forgotten(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_SIZE", 50)
    rng, encode = random.Random(3), tokens.Encoder(vocabulary_path())
    for _ in range(20):  # made-up words, most of them new each time
        some = [" ".join("".join(rng.choices("abcdàß.\xa0", k=rng.randrange(4))) for _ in range(9)) for _ in range(30)]
        assert [[*np.frombuffer(ids, "<u4").tolist(), 7] for ids in encode.encode(some)] == [expected_ids(t, 7) for t in some]


@pytest.mark.parametrize("top", [1, 300, 70000, 2**25])
def test_coded_ids_round_trip(top):
    ids = np.random.default_rng(top).integers(0, top, 1003).astype("<u4")
    assert (decode_ids(*encode_ids(ids), len(ids)) == ids).all()


def test_token_files_round_trip(spark, scratch):
    docs = spark.createDataFrame(rows(), DOCS).repartition(3)
    write_token_files(docs, f"{scratch}/tokens", vocabulary_path(), end_id=2)
    found = read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()
    want = [(r[0], expected_ids(r[1], 2)) for r in sorted(rows(), key=lambda r: r[0])]
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found] == want
    assert [r.start for r in found] == np.cumsum([0, *(len(ids) for _, ids in want)])[:-1].tolist()


def test_packed_sequences_hold_every_token_once(spark):
    found = pack_documents(spark.createDataFrame(rows()[:-1], DOCS).coalesce(1), vocabulary_path(), size=64).toPandas()
    want = {r[0]: expected_ids(r[1], 0) for r in rows()}
    for doc, pieces in found.sort_values(["doc_id", "start"]).groupby("doc_id"):
        assert np.frombuffer(b"".join(pieces.ids), "<u4").tolist() == want.pop(doc)
        assert pieces.start.tolist() == (pieces.length.cumsum() - pieces.length).tolist()
    assert not want
    sizes = found.groupby("sequence_id").length.sum()
    for _, pieces in found.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == (pieces.length.cumsum() - pieces.length).tolist()
    padding = sum(0 if n & (n - 1) == 0 else 64 - n for n in sizes)
    assert sizes.max() <= 64 and padding < 0.1 * sizes.sum()


def test_counts_after_edits(spark):
    docs = spark.createDataFrame(rows()[:-1], DOCS)
    rng = random.Random(4)
    edits = [(r[0], k, rng.randrange(80), rng.choice([0, 5, None, 900]), rng.choice(["", " new", None, "x  "]))
             for r in rows()[:-1] for k in range(rng.randrange(4))]
    frame = spark.createDataFrame(edits + [(None, 1, 1, 1, "x"), (3, 9, None, 1, "x")],
                                  "doc_id long, position int, start int, length int, replacement string")
    for r in count_tokens(docs, frame, vocabulary_path()).collect():
        text = next(t for i, t, _, _ in rows() if i == r.doc_id) or ""
        assert r.n_tokens == len(expected_ids(text, 0)) - 1
        for _, _, start, length, new in (e for e in edits if e[0] == r.doc_id):
            text = text[:start] + (new or "") + text[start:][length or 0:]
        assert r.edited_tokens == len(expected_ids(text, 0)) - 1
        if r.doc_id == 502 and r.n_edits:
            assert r.encoded_chars < 10000 * r.n_edits


def test_edits_of_many_texts_are_encoded_together():
    class Counting:
        calls = 0

        def encode(self, parts):
            self.calls += 1
            return encoder(vocabulary_path()).encode(parts)

    some, counting = texts(8, 200), Counting()
    # No edit for the first text, then one, two and three in turn.
    edits = [[{"start": 5 * k, "length": 3, "replacement": f" new{i}"} for k in range(i % 4)] for i in range(200)]
    found = edited_counts(some, edits, counting)
    assert counting.calls == 4
    for text, steps, (before, after, encoded) in zip(some, edits, found):
        assert before == len(expected_ids(text, 0)) - 1 and bool(encoded) == bool(steps)
        for e in steps:
            text = text[:e["start"]] + e["replacement"] + text[e["start"] + e["length"]:]
        assert after == len(expected_ids(text, 0)) - 1


def test_mix_meets_the_targets(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 7 + 1), f"s{i % 5}" if i % 11 else None, 0) for i in range(400)]
                                 + [(900, "only two", "tiny", 0), (901, None, "s1", 0), (902, " ", "s1", 0)], DOCS)
    found = mix_sources(docs).toPandas()
    assert len(found) == 403 and found.taken.sum() == pytest.approx(found["size"].sum(), abs=7)
    for _, rows_of in found.groupby("source", dropna=False):
        assert rows_of["size"].sum() == rows_of.source_size.iloc[0]
        assert rows_of.taken.sum() == round(rows_of.target.iloc[0])
    assert (found.taken <= 3 * found["size"]).all() and found[found.source == "tiny"].taken.tolist() == [6]
    again = mix_sources(docs.repartition(7)).toPandas()
    assert dict(zip(again.doc_id, again.taken)) == dict(zip(found.doc_id, found.taken))
    # By weight, the small source is cut at three times its size and the rest is shared 5 : 2 : 1 in turn.
    level = (found["size"].sum() - 6) / (5 + 2 + 1 + 5 + 2 + 5)
    targets = found.groupby("source").target.first()
    assert targets["s0"] == pytest.approx(5 * level) and targets["s4"] == pytest.approx(2 * level)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(F.size(F.split(F.trim("text"), r"\s+")))).first()[0] == found.taken.sum()
    assert mix_sources(docs.limit(0)).count() == 0


def test_fingerprints_follow_edits(spark):
    rng = random.Random(6)
    made = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(200)), "s", 0) for i in range(40)]
    made += [(100, None, "s", 0), (101, "", "s", 0), (102, made[0][1], "s", 0), (103, "one", "s", 0)]
    found = {r.doc_id: r for r in edit_fingerprints(spark.createDataFrame(made, DOCS)).collect()}
    assert len(found) == len(made) and found[102].fingerprint == found[0].fingerprint != found[1].fingerprint
    assert found[101].near_next == 1.0 and found[100].fingerprint == "" and found[100].near_next == 0.0
    for doc, text, *_ in made:
        text, after = text or "", next((t or "" for i, t, *_ in reversed(made) if i < doc), made[-1][1])
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        assert (found[doc].n_chars, found[doc].edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
    plain = [found[i] for i in range(40)]
    assert np.mean([r.near_edited for r in plain]) == pytest.approx(0.5, abs=0.08)
    assert np.mean([r.near_next for r in plain]) < 0.05


def test_fingerprints_of_single_documents_are_near_the_exact_likeness(spark):
    rng = random.Random(9)
    made = [(i, " ".join(f"w{int(rng.paretovariate(0.5)) % (3 + i)}" for _ in range(150)), "s", 0) for i in range(200)]
    found = {r.doc_id: r for r in edit_fingerprints(spark.createDataFrame(made, DOCS)).collect()}

    def exact(one: str, other: str) -> float:
        a, b = (Counter(zip(words, words[1:])) for words in (one.split(), other.split()))
        return (a & b).total() / (a | b).total()

    errors = []
    for i, text, *_ in made:
        after = made[i - 1][1]
        third = len(text) // 3
        errors += [found[i].near_edited - exact(text, text[:len(text) - third] + after[:third]),
                   found[i].near_next - exact(text, after)]
    assert np.sqrt(np.mean(np.square(errors))) < 0.05 and np.abs(errors).max() < 0.2


@pytest.mark.parametrize("shard", [8192, 40])
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(nv, "SHARD", shard)
    monkeypatch.setattr(nv, "LEAF", 8)
    made = np.random.default_rng(8).normal(0, 0.2, (300, 6))
    made[100:130] = made[5]  # ties
    odd = [(900, None), (901, [0.1, None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(made.tolist())] + odd, "vec_id long, embedding array<double>")
    frame = frame.withColumn("embedding", quantized(F.col("embedding")))
    found = top_inner_products(frame, frame.filter("vec_id % 20 = 0"), k=5).collect()
    whole = np.floor(256 * made)
    want = []
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)).tolist() if i != q][:5]
        want += [(q, rank, i, scores[i]) for rank, i in enumerate(best, start=1)]
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == want
