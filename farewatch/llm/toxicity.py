"""Toxicity of texts by a small convolutional network over hashed word embeddings, trained on all labelled texts.

A word's embedding is the sum of two vectors, found by the hash of the word and of its first four bytes (so that
inflected forms share one). Filters over one, two and three neighbouring words are applied at every place of a text,
each filter's highest value is kept, and a logistic layer turns these into a score. No language is an input; texts are
called toxic at a threshold set for their language on examples that training didn't see.

Training goes in rounds. In each, every task descends from the same model on its own texts, and the changes that the tasks
made to a parameter are averaged. A task holds a bounded part of its texts at a time, and the model's size is fixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewatch.llm.bits import may_match
from farewatch.llm.storage import prepare_workers, store
from farewatch.llm.words import hash_beginnings, hash_words, slices

BUCKETS, DIMENSIONS, FILTERS, WIDTHS = 1 << 16, 8, 8, (1, 2, 3)
# Bytes of text that a task trains on at a time.
PART = 16 << 20
# Changes are added up as whole multiples of 1 / UNIT, so that sums don't depend on their order.
UNIT = 1 << 32


@dataclass
class Features:
    """Buckets of the words of several texts, by whole word and by beginning."""

    buckets: tuple[np.ndarray, np.ndarray]
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Features:
        shift = np.uint64(64 - BUCKETS.bit_length() + 1)
        whole, beginnings, counts = [], [], [[0]]
        for part in slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"):
            words = hash_words(part.column(0), fold_case=True, letters_only=True)
            whole.append((words.hashes >> shift).astype(np.int32))
            beginnings.append((hash_beginnings(words, 4) >> shift).astype(np.int32))
            counts.append(np.diff(words.offsets))
        none = [np.zeros(0, np.int32)]
        return cls((np.concatenate(whole or none), np.concatenate(beginnings or none)), np.cumsum(np.concatenate(counts)))

    def pick(self, texts: np.ndarray) -> Features:
        rows = np.concatenate([np.arange(self.offsets[t], self.offsets[t + 1]) for t in texts.tolist()])
        sizes = self.offsets[texts + 1] - self.offsets[texts]
        return Features(tuple(b[rows] for b in self.buckets), np.concatenate([[0], np.cumsum(sizes)]))


def _follows(offsets: np.ndarray, step: int) -> np.ndarray:
    """For each word, whether its text has a word ``step`` places later."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return np.concatenate([text[step:] == text[:max(len(text) - step, 0)], np.zeros(min(step, len(text)), bool)])


@dataclass
class ToxicityModel:
    words: np.ndarray       # buckets x dimensions, by whole word
    beginnings: np.ndarray  # the same, by beginning
    filters: list[np.ndarray]  # for each width: width x dimensions x filters
    biases: np.ndarray      # widths x filters
    weights: np.ndarray     # of the widths' and filters' highest values
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)  # by language; 0.5 for any other
    _tables: list | None = None

    def parameters(self) -> np.ndarray:
        """All parameters as rows of eight: first the words' vectors, then the beginnings', then the few others."""
        rest = np.concatenate([*(w.reshape(-1) for w in self.filters), self.biases.reshape(-1), self.weights, [self.bias]])
        rest = np.append(rest, np.zeros(-len(rest) % DIMENSIONS))
        return np.concatenate([self.words, self.beginnings, rest.reshape(-1, DIMENSIONS)]).astype(np.float64)

    @classmethod
    def of(cls, parameters: np.ndarray) -> ToxicityModel:
        """The model with these ``parameters``, which are copied."""
        words, beginnings = parameters[:2 * BUCKETS].astype(np.float32).reshape(2, BUCKETS, DIMENSIONS)
        sizes = [w * DIMENSIONS * FILTERS for w in WIDTHS] + [len(WIDTHS) * FILTERS] * 2 + [1]
        *filters, biases, weights, bias, _ = np.split(parameters[2 * BUCKETS:].reshape(-1), np.cumsum(sizes))
        return cls(words, beginnings, [f.astype(np.float32).reshape(w, DIMENSIONS, FILTERS) for f, w in zip(filters, WIDTHS)],
                   biases.astype(np.float32).reshape(len(WIDTHS), FILTERS), weights.copy(), float(bias[0]))

    def _strongest(self, features: Features) -> np.ndarray:
        """Highest value of every filter in every text, at least 0."""
        if self._tables is None:  # filters applied to all embeddings once
            self._tables = [[(self.words @ w[j], self.beginnings @ w[j]) for j in range(len(w))] for w in self.filters]
        offsets = features.offsets
        filled = np.flatnonzero(np.diff(offsets))
        out = np.zeros((len(offsets) - 1, self.biases.size), dtype=np.float32)
        if not len(filled):
            return out
        later = [None, *(_follows(offsets, j)[:, None] for j in range(1, max(WIDTHS)))]
        whole, begin = features.buckets
        for k, tables in enumerate(self._tables):
            value = tables[0][0][whole] + tables[0][1][begin]
            for j, (a, b) in enumerate(tables[1:], start=1):
                value[:-j] += (a[whole[j:]] + b[begin[j:]]) * later[j][:-j]
            best = np.maximum.reduceat(value, offsets[filled], axis=0) + self.biases[k]
            out[filled, k * FILTERS:(k + 1) * FILTERS] = np.maximum(best, 0)
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        """Score of each text from 0 to 1; empty and null texts get that of a text without any signal."""
        return 1 / (1 + np.exp(-(self._strongest(Features.of(texts)).astype(np.float64) @ self.weights + self.bias)))


def _occurrences(features: Features, toxic: np.ndarray) -> np.ndarray:
    """In how many clean and how many toxic texts each bucket occurs, by whole word and then by beginning."""
    text = np.repeat(np.arange(len(toxic)), np.diff(features.offsets))
    counts = []
    for buckets in features.buckets:
        once = np.unique(text * BUCKETS + buckets)  # a bucket counts once in a text
        counts.append([np.bincount(once[toxic[once // BUCKETS] == c] % BUCKETS, minlength=BUCKETS) for c in (0, 1)])
    return np.concatenate(counts, axis=1).T


def _start(occurrences: np.ndarray, rng: np.random.Generator) -> ToxicityModel:
    """Small random weights, but for the first dimension of the embeddings: how much more often a bucket occurs in
    toxic texts (log odds, smoothed)."""
    embeddings = []
    for in_clean, in_toxic in (occurrences[:BUCKETS].T, occurrences[BUCKETS:].T):
        vectors = rng.normal(0, 0.05, (BUCKETS, DIMENSIONS))
        vectors[:, 0] = np.log((in_toxic + 2) / (in_clean + 2)) / 4
        embeddings.append(vectors.astype(np.float32))
    filters = [rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0] = np.abs(f[:, 0]) + 0.5 / len(f)
    return ToxicityModel(*embeddings, filters, np.zeros((len(WIDTHS), FILTERS), np.float32),
                         rng.normal(0.5, 0.1, len(WIDTHS) * FILTERS), -2.0)


def fit(texts: pa.Array, toxic: np.ndarray, epochs: range = range(12), rate: float = 0.05, seed: int = 0,
        model: ToxicityModel | None = None) -> ToxicityModel:
    """Train ``model``, or a new one, on labelled texts by stochastic gradient descent in batches of 64. Steps get smaller
    with the number of the epoch."""
    rng = np.random.default_rng(seed)
    features, toxic = Features.of(texts), np.asarray(toxic, dtype=np.float64)
    model = model or _start(_occurrences(features, toxic), rng)
    for epoch in epochs:
        step = rate / (1 + epoch / 3)
        order = rng.permutation(len(toxic))
        for batch in np.array_split(order, len(order) // 64 + 1) if len(order) else []:
            some = features.pick(batch)
            whole, begin = some.buckets
            vectors = model.words[whole] + model.beginnings[begin]
            hidden = np.zeros((len(batch), len(WIDTHS), FILTERS), dtype=np.float32)
            places = np.zeros(hidden.shape, dtype=np.int64)
            for k, w in enumerate(model.filters):
                value = vectors @ w[0]
                for j in range(1, len(w)):
                    value[:-j] += (vectors[j:] @ w[j]) * _follows(some.offsets, j)[:-j, None]
                for i, (a, b) in enumerate(zip(some.offsets.tolist(), some.offsets[1:].tolist())):
                    if b > a:
                        places[i, k] = a + value[a:b].argmax(axis=0)
                        hidden[i, k] = value[places[i, k], np.arange(FILTERS)] + model.biases[k]
            active = hidden > 0
            hidden = np.where(active, hidden, 0).reshape(len(batch), -1)
            score = 1 / (1 + np.exp(-(hidden @ model.weights + model.bias)))
            error = (score - toxic[batch]) / len(batch)
            back = (error[:, None] * model.weights).reshape(active.shape) * active
            model.weights -= step * 10 * (hidden.T @ error)
            model.bias -= step * 10 * error.sum()
            model.biases -= (step * 10 * back.sum(axis=0)).astype(np.float32)
            text_end = some.offsets[1:][:, None]
            for k, w in enumerate(model.filters):
                change = np.zeros_like(w)
                for j in range(len(w)):
                    at = places[:, k] + j
                    inside = (at < text_end) & active[:, k]
                    at = np.where(inside, at, 0)
                    slope = np.where(inside, back[:, k], 0)
                    change[j] = np.einsum("bf,bfd->df", slope, vectors[at])
                    move = (-step * 100 * slope[:, :, None] * w[j].T).reshape(-1, DIMENSIONS).astype(np.float32)
                    hit = np.flatnonzero(inside.reshape(-1))
                    np.add.at(model.words, whole[at.reshape(-1)[hit]], move[hit])
                    np.add.at(model.beginnings, begin[at.reshape(-1)[hit]], move[hit])
                w -= step * 10 * change
    return model


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task, some megabytes at a time."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= PART:
            part, held = pa.Table.from_batches(held).combine_chunks(), []
            pa.default_memory_pool().release_unused()  # else Arrow keeps what earlier batches took
            yield part
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _summed(rows: DataFrame, values: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of parameters, how many tasks have rows for each, and the sums of their ``values``. There is one row for each
    parameter at most, however many texts there are."""
    sums = rows.groupBy("row").agg(F.count("*").alias("tasks"), *(F.sum(v).alias(v) for v in values)).toArrow()
    return sums["row"].to_numpy(), sums["tasks"].to_numpy(), np.stack([sums[v].to_numpy() for v in values], axis=1)


def _changed(values: np.ndarray, names: list[str]) -> pa.RecordBatch:
    rows = np.flatnonzero(values.any(axis=1))
    return pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), *(pa.array(v, pa.int64()) for v in values[rows].T)],
                                      names=["row", *names])


def _count_words(labelled: DataFrame) -> np.ndarray:
    names = ["clean", "toxic"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2 * BUCKETS, 2), np.int64)
        for part in _parts(batches):
            total += _occurrences(Features.of(part["_text"].combine_chunks()), part["_toxic"].to_numpy())
        yield _changed(total, names)

    rows, _, sums = _summed(labelled.mapInArrow(count, "row long, clean long, toxic long"), names)
    total = np.zeros((2 * BUCKETS, 2), np.int64)
    total[rows] = sums
    return total


def _round(labelled: DataFrame, parameters: np.ndarray, epochs: range) -> np.ndarray:
    """``parameters`` after each task has trained for some epochs on its own texts."""
    names = [f"v{i}" for i in range(DIMENSIONS)]
    shared = labelled.sparkSession.sparkContext.broadcast(parameters.astype(np.float32))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = shared.value.astype(np.float64)
        model = ToxicityModel.of(before)
        for part in _parts(batches):
            fit(part["_text"].combine_chunks(), part["_toxic"].to_numpy(), epochs, seed=epochs.start, model=model)
        yield _changed(np.rint((model.parameters() - before) * UNIT).astype(np.int64), names)

    rows, tasks, sums = _summed(labelled.mapInArrow(train, "row long, " + ", ".join(f"{n} long" for n in names)), names)
    after = parameters.astype(np.float32).astype(np.float64)
    # A rare word is in the texts of few tasks, and only those have a say.
    after[rows] += sums / tasks[:, None] / UNIT
    return after


def calibrate(model: ToxicityModel, labelled: DataFrame, least: int = 20) -> None:
    """Set the threshold of each language with ``least`` texts of either class: the middle of the range of scores, in steps
    of 1/10000, that separates the classes with the fewest errors."""
    step, whole = F.round(F.col("score") * 10000).cast("int").alias("step"), Window.partitionBy("_language")
    counts = (score_documents(labelled.filter("_language is not null"), model, "_text", "_language").groupBy("_language", step)
              .agg(F.sum("_toxic").alias("toxic"), F.sum(1 - F.col("_toxic")).alias("clean"))
              .filter("toxic + clean > 0").withColumns({f"all_{c}": F.sum(c).over(whole) for c in ("toxic", "clean")})
              .filter(F.least("all_toxic", "all_clean") >= least).orderBy("_language", "step").toArrow())
    for language in counts["_language"].unique().to_pylist():
        own = counts.filter(pc.equal(counts["_language"], language))
        toxic, clean = own["toxic"].to_numpy(), own["clean"].to_numpy()
        errors = np.append(0, np.cumsum(toxic)) + np.append(np.cumsum(clean[::-1])[::-1], 0)
        edges = np.concatenate([[0.0], own["step"].to_numpy() / 10000, [1.0]])
        best = np.flatnonzero(errors == errors.min())
        model.thresholds[language] = float((edges[best[0]] + edges[best[-1] + 1]) / 2)


def train_model(docs: DataFrame, labels: DataFrame, rounds: int = 3, epochs: int = 4, id_column: str = "doc_id",
                text_column: str = "text", language_column: str = "lang", label_column: str = "toxic") -> ToxicityModel:
    """Train on all labelled documents but a fifth, on which thresholds are set. Which are kept apart depends on ids alone.
    Rows without id, label or text take no part; of several labels of an id, the highest counts."""
    prepare_workers(docs.sparkSession)
    known = (labels.filter(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
             .groupBy(id_column).agg(F.max(F.col(label_column).cast("int")).alias("_toxic")))
    texts = docs.select(id_column, text_column, language_column).filter(F.col(text_column).isNotNull())
    # Stored, as each round reads them; in order of a hash, so that classes and sources mix. Only labelled texts are
    # shuffled, and labels aren't broadcast, as there may be one for every text.
    labelled = store(may_match(texts, known, id_column).join(known.hint("merge"), id_column)
                     .select(F.xxhash64(id_column).alias("_key"), F.col(text_column).alias("_text"),
                             F.col(language_column).alias("_language"), "_toxic")
                     .sortWithinPartitions("_key", "_text"), "labelled")
    apart = F.pmod("_key", F.lit(5)) == 0
    texts = labelled.filter(~apart).select("_text", "_toxic")
    parameters = _start(_count_words(texts), np.random.default_rng(0)).parameters()
    for i in range(rounds):
        parameters = _round(texts, parameters, range(i * epochs, (i + 1) * epochs))
    model = ToxicityModel.of(parameters)
    calibrate(model, labelled.filter(apart))
    return model


def score_documents(docs: DataFrame, model: ToxicityModel, text_column: str = "text", language_column: str = "lang",
                    ) -> DataFrame:
    """``docs`` with ``score`` (from 0 to 1) and ``is_toxic`` (whether it reaches its language's threshold); columns of
    those names are replaced."""
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text")
        return pa.array(np.concatenate([[], *(shared.value.score(part.column(0)) for part in parts)]))

    threshold = F.lit(0.5)
    for language, value in model.thresholds.items():
        threshold = F.when(F.col(language_column) == language, value).otherwise(threshold)
    return docs.withColumn("score", score(text_column)).withColumn("is_toxic", F.col("score") >= threshold)
