"""Near-duplicates, repeated passages, repeated lines and toxicity on small rows made up for the tests."""

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from farewatch.llm import near_duplicates as nd
from farewatch.llm.bits import may_match
from farewatch.llm.components import components
from farewatch.llm.near_duplicates import near_duplicates
from farewatch.llm.repeated_lines import remove_repeated_lines
from farewatch.llm.repeated_passages import remove_repeated_passages
from farewatch.llm.toxicity import fit, score_documents, train_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, size string"  # size: a column that an operator's result might clash with


def made_up_corpus(seed: int, count: int = 150) -> list[tuple]:
    """Random texts, some of them edited copies of earlier ones, with nulls, blanks and a repeated row."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(count):
        if texts and rng.random() < 0.5:
            copy = rng.choice(texts).split(" ")
            for _ in range(rng.randrange(0, 8)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        else:
            texts.append(" ".join(rng.choices(words, k=rng.choice([1, 3, 5, 30, 80, 200]))))
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    return rows + [(9001, None, None), (9002, "", "x"), (9003, " \n\t", "x"), rows[5], (9004, "Café " * 900, "x")]


def brute_components(rows: list[tuple], size: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc, text, _ in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets[doc] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {doc: doc for doc in sets}

    def find(x: int) -> int:
        return x if root[x] == x else find(root[x])

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {doc: (len(s), find(doc)) for doc, s in sets.items()}


@pytest.mark.parametrize("block", [512, 16])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    rows = made_up_corpus(1)
    found = near_duplicates(spark.createDataFrame(rows, DOCS), shingle_words=4).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(rows, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_of_rows_without_id_and_of_nothing(spark):
    docs = spark.createDataFrame([(None, "a b c d e f", "x"), (1, "a b c d e f", "x")], DOCS)
    assert [r.kept for r in near_duplicates(docs).collect()] == [True, True]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_repeated_passages_equal_brute_force(spark):
    rows = made_up_corpus(2)
    rng = random.Random(3)
    passage = " ".join(f"p{i}" for i in range(40))
    rows += [(10000 + i, f"{rng.random()} {' '.join(passage.split()[rng.randrange(15):])}\n{rng.random()} {passage}", "x")
             for i in range(30)]
    seen, want = set(), {}
    for doc, text, _ in sorted(set(rows), key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            key = tuple(words[i:i + 20])
            if key in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(key)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        want[doc] = (len(words), sum(gone), kept, hashlib.sha256(kept.encode()).hexdigest())
    found = remove_repeated_passages(spark.createDataFrame(rows, DOCS).repartition(5)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept, r.kept_sha256) for r in found} == want


def test_repeated_lines_go_but_for_the_first(spark):
    passage = "\n".join(f"line {i} of a passage" for i in range(30))
    rows = [(1, f"intro\n{passage}\noutro", "a"), (2, f"other\nwords\n{passage}\nend", "b"), (3, "line 1 of a passage", "c"),
            (4, "one\n\n\n\ntwo", "d"), (5, "three\n\n\n\nfour", "e"), (6, None, "f"), (7, "", "g")]
    found = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    for doc in (1, 3, 4, 5, 6, 7):
        assert (found[doc].text, found[doc].removed_lines) == (rows[doc - 1][1], 0)
    assert (found[2].text, found[2].removed_lines, found[2].size) == ("other\nwords\nend", 30, "b")


@pytest.mark.parametrize("size", [2, 3, 5])
def test_short_repeated_passages_go_whole(spark, size):
    passages = ["\n".join(f"line {i} of passage {p}" for i in range(size)) for p in range(20)]
    rows = [(p, f"before {p}\n{passage}\nafter {p}", "a") for p, passage in enumerate(passages)]
    rows += [(100 + p, f"other {p}\n\n{passage}\nend {p}", "b") for p, passage in enumerate(passages)]
    rows += [(200 + p, passage, "c") for p, passage in enumerate(passages)]
    found = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    for p in range(20):
        assert found[p] == (rows[p][1], 0)
        assert found[100 + p] == (f"other {p}\n\nend {p}", size)
        assert found[200 + p] == ("", size)


@pytest.mark.parametrize("min_words", [1, 3])
def test_repeated_lines_equal_brute_force(spark, min_words):
    rng = random.Random(8)
    texts = [["".join(rng.choices(["a", "b", "c", "d", "e", "", " "], k=1)) for _ in range(rng.randrange(1, 9))]
             for _ in range(60)]
    want, seen = {}, []
    for doc, lines in enumerate(texts):
        passages = []
        for i in range(len(lines)):
            for j in range(i + 2, len(lines) + 1):
                run = lines[i:j]
                if run[0].strip() and run[-1].strip():
                    before = [*seen, lines[:i]]
                    if any(run == other[k:k + j - i] for other in before for k in range(len(other))):
                        joined = passages.pop() if passages and i < passages[-1][1] else (i, j)
                        passages.append((joined[0], max(joined[1], j)))
        gone = {k for i, j in passages if sum(map(bool, map(str.strip, lines[i:j]))) >= min_words for k in range(i, j)}
        want[doc] = ("\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone))
        seen.append(lines)
    rows = [(doc, "\n".join(lines), "a") for doc, lines in enumerate(texts)]
    found = remove_repeated_lines(spark.createDataFrame(rows, DOCS).repartition(4), min_words).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in found} == want


def test_toxicity_on_unseen_texts(spark):
    # Made-up insults among made-up words.
    rng = random.Random(5)
    words, insults = [f"wo{chr(97 + i % 26)}{chr(97 + i // 26)}rd" for i in range(300)], ["grubsnout", "mudbrain", "wartling"]

    def text(toxic: int) -> str:
        chosen = rng.choices(words, k=60) + (rng.choices(insults, k=2) if toxic else [])
        rng.shuffle(chosen)
        return " ".join(chosen)

    rows = [(i, text(i % 2), "xx" if i % 3 else None, i % 2) for i in range(600)]
    labelled, unseen = rows[:400], rows[400:] + [(9000, None, "xx", 0), (9001, "", None, 0), (9002, "Mudbrain! " * 5000, "xx", 1)]
    schema = "doc_id long, text string, lang string, toxic int"
    frame = spark.createDataFrame(labelled, schema)
    model = train_model(frame.drop("toxic"), frame.select("doc_id", "toxic"))
    found = score_documents(spark.createDataFrame(unseen, schema), model).collect()
    assert all(0 <= r.score <= 1 for r in found)
    assert np.mean([r.is_toxic == bool(r.toxic) for r in found]) > 0.97


def test_toxicity_learns_from_every_labelled_text(spark):
    # Each made-up insult stands in a few of the texts only, so a model that leaves out texts doesn't know all of them.
    def text(i: int) -> str:
        return " ".join([f"wo{chr(97 + i * k % 26)}rd" for k in range(1, 8)] + [_insult(i)] * (i % 2))

    rows = spark.createDataFrame([(i, text(i), "xx", i % 2) for i in range(9000)], "doc_id long, text string, lang string, toxic int")
    model = train_model(rows.drop("toxic").repartition(3), rows.select("doc_id", "toxic"))
    assert (model.score(pa.array([text(i) for i in range(1, 3000, 2)])) > 0.5).mean() > 0.99


def _insult(i: int) -> str:
    i = i // 2 % 1500
    return "".join(chr(97 + i // 26 ** k % 26) for k in range(3)) + "snout"


def test_rows_without_a_match_are_dropped_before_a_join(spark):
    rows, others = spark.range(30000), spark.range(0, 90000, 3)
    left = {r.id for r in may_match(rows, others, "id").collect()}
    assert left.issuperset(range(0, 30000, 3)) and len(left) < 10100
    assert may_match(rows, others.selectExpr("cast(id as int) as id"), "id").count() == 30000


def test_toxicity_without_labels():
    assert (fit(pa.array([], pa.string()), np.zeros(0)).score(pa.array(["some text", None])) < 0.5).all()


def test_short_repeats_such_as_closing_brackets_stay(spark):
    code = ["def a():\n    return {\n        1: 2,\n    }\n}", "def b():\n    return {\n        3: 4,\n    }\n}"]
    licence = "use of this text is free for all who\nname its authors and keep this notice\nwhole"
    rows = [(1, f"{code[0]}\n{licence}\nend", "a"), (2, f"{code[1]}\nthen\n{licence}", "b")]
    found = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[1].text == rows[0][1] and (found[2].text, found[2].removed_lines) == (f"{code[1]}\nthen", 3)


def test_pipeline_keeps_different_texts_of_one_id(spark):
    import corpus_pipeline

    texts = ["one two three four five six", "other words that nobody else has used", "one two three four five six"]
    rows = [(5, texts[0], "en", "a", 1), (5, texts[1], "en", "a", 1), (7, texts[2], "en", "a", 1), (None, None, None, None, None),
            (None, texts[1] + " here", "en", "a", 1), (5, texts[1], "en", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == ["", texts[0], texts[1], texts[1] + " here"]
