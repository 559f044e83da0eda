"""A text quality classifier on random-indexing word vectors.

Three passes over the texts, none of which shuffles them:

1. Word vectors. Every term has a fixed random index vector with a few +1 and
   -1 entries. A term's word vector is the sum of the index vectors of the
   words around it, over all documents. Each word has two terms: the whole
   word, which carries its meaning, and its last three bytes, which carry
   grammar, case and junk also in words never seen before. Terms are hashed to
   numbers, so the table has a fixed size however large the vocabulary grows.
2. Training. A two-layer network learns from labelled documents; a part of
   them, kept out of the training, sets the temperature that turns its
   outputs into calibrated probabilities.
3. Scoring of every document.

A document is pooled into the mean and the spread of its word vectors and the
likeness of neighbouring words, for both kinds of terms, and its length. A null text counts as empty
and has a score like any other. Repeated rows are scored each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.columns import free_name

WORD_TERMS = 1 << 17
ENDING_TERMS = 1 << 12
TERMS = WORD_TERMS + ENDING_TERMS  # the endings come last
DIMENSIONS = 32
FEATURES = 2 * (2 * DIMENSIONS + 2) + 1
SIGNS = 4  # +1 or -1 entries of an index vector
REACH = 2  # neighbours on each side that count as context

_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\x0b\x0c\r")] = True


# A random number for each byte of a word, and none for the space between words.
_BYTES = np.random.default_rng(20240602).integers(1, 1 << 63, 256, np.uint64)
_BYTES[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """The places and signs of each term's random entries, the same in every task and run."""
    random = np.random.default_rng(20240601)
    places = np.argsort(random.random((TERMS, DIMENSIONS), np.float32), axis=1)[:, :SIGNS]
    return places.astype(np.int64), random.choice(np.array([-1, 1], np.int64), (TERMS, SIGNS))


def _slot(codes: np.ndarray, size: int) -> np.ndarray:
    """Well mixed numbers below ``size``, a power of two; products wrap."""
    codes = (codes ^ (codes >> np.uint64(32))) * _MIX
    return (codes >> np.uint64(65 - size.bit_length())).astype(np.int64)


def terms(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The term numbers of a text's words and of their endings, in order."""
    data = np.frombuffer(b"   " + (text or "").encode() + b" ", np.uint8)
    space = _SPACE[data]
    ends = np.flatnonzero(~space[:-1] & space[1:])
    if not len(ends):
        return ends, ends
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    # A word's hash is a polynomial of its bytes. The powers run through the
    # whole text, and the inverse power of its start makes up for its place.
    powers = np.multiply.accumulate(np.full(len(data), _BASE, np.uint64))
    inverses = np.multiply.accumulate(np.full(len(data), pow(_BASE, -1, 1 << 64), np.uint64))
    whole = np.add.reduceat(_BYTES[data] * powers, starts) * inverses[starts]
    letters = np.where(space, 0, data)
    second = letters[ends - 1].astype(np.uint64)
    third = np.where(second == 0, 0, letters[ends - 2]).astype(np.uint64)
    ending = letters[ends].astype(np.uint64) + (second << np.uint64(8)) + (third << np.uint64(16))
    return _slot(whole, WORD_TERMS), WORD_TERMS + _slot(ending * np.uint64(_BASE), ENDING_TERMS)


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """One vector per term, from the neighbours of its words in all documents.

    Tasks add up whole-number vectors and Spark sums them, so the result does
    not depend on how the rows are dealt out. It has ``TERMS`` rows.
    """

    def contexts(batches):
        places, signs = index_vectors()
        sums = np.zeros(TERMS * DIMENSIONS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                for words in terms(value.as_py()):
                    at, sign, first = places[words], signs[words], words[:, None] * DIMENSIONS
                    for gap in range(1, REACH + 1):
                        np.add.at(sums, (first[:-gap] + at[gap:]).ravel(), sign[gap:].ravel())
                        np.add.at(sums, (first[gap:] + at[:-gap]).ravel(), sign[:-gap].ravel())
        table = sums.reshape(TERMS, DIMENSIONS)
        seen = np.flatnonzero(table.any(axis=1))
        for some in np.array_split(seen, len(seen) // 10_000 + 1):
            columns = [pa.array(some), *(pa.array(column) for column in table[some].T)]
            yield pa.RecordBatch.from_arrays(columns, ["term", *names])

    names = [f"d{i}" for i in range(DIMENSIONS)]
    schema = ", ".join(f"{name} bigint" for name in ["term", *names])
    sums = docs.select(text).mapInArrow(contexts, schema).groupBy("term").agg(
        *(F.sum(name).alias(name) for name in names)
    )
    vectors = np.zeros((TERMS, DIMENSIONS), np.float32)
    found = sums.toArrow()  # at most TERMS rows
    for place, name in enumerate(names):
        vectors[found["term"].to_numpy(), place] = found[name].to_numpy()
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.maximum(lengths, 1)


def pool(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """The features of one document."""
    features = []
    for numbers in terms(text):
        if not len(numbers):
            return np.zeros(FEATURES, np.float32)
        words = vectors[numbers]
        alike = np.einsum("ij,ij->i", words[:-1], words[1:])
        features += [
            words.mean(axis=0),
            words.std(axis=0),
            [alike.mean() if len(alike) else 0, (alike > 0.999).mean() if len(alike) else 0],
        ]
    return np.concatenate([*features, [np.log1p(len(words))]]).astype(np.float32)


class Network:
    """Two layers with a calibrated sigmoid at the end."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, hidden=32, epochs=60, seed=7):
        random = np.random.default_rng(seed)
        order = random.permutation(len(labels))
        held, learnt = np.split(order, [len(order) // 5])
        self.centre = features.mean(axis=0) if len(labels) else np.zeros(features.shape[1])
        self.scale = features.std(axis=0) + 1e-3 if len(labels) else np.ones(features.shape[1])
        self.weights = [
            random.normal(0, features.shape[1] ** -0.5, (features.shape[1], hidden)),
            np.zeros(hidden),
            random.normal(0, hidden**-0.5, hidden),
            np.zeros(1),
        ]
        self.temperature = 1.0
        self._train((features[learnt] - self.centre) / self.scale, labels[learnt], epochs, random)
        if len(held):
            self._calibrate(self.logits(features[held]), labels[held])

    def _train(self, x, y, epochs, random, rate=0.003, batch=64, decay=1e-4):
        """Adam on the cross-entropy, in small batches."""
        first = [np.zeros_like(w) for w in self.weights]
        second = [np.zeros_like(w) for w in self.weights]
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(random.permutation(len(y)), max(1, len(y) // batch)):
                w1, b1, w2, b2 = self.weights
                inner = np.maximum(x[rows] @ w1 + b1, 0)
                error = (_sigmoid(inner @ w2 + b2) - y[rows]) / max(1, len(rows))
                back = np.outer(error, w2) * (inner > 0)
                slopes = [x[rows].T @ back, back.sum(0), inner.T @ error, error.sum(keepdims=True)]
                step += 1
                for k, slope in enumerate(slopes):
                    slope = slope + decay * self.weights[k]
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.999 * second[k] + 0.001 * slope**2
                    gain = first[k] / (1 - 0.9**step)
                    spread = np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8
                    self.weights[k] = self.weights[k] - rate * gain / spread

    def _calibrate(self, logits, labels):
        """The temperature under which the held-out labels are likeliest."""
        choices = np.geomspace(0.25, 16, 49)
        losses = [
            np.mean(np.logaddexp(0, logits / t) - labels * logits / t) for t in choices
        ]
        self.temperature = float(choices[int(np.argmin(losses))])

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((features - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def _sigmoid(x):
    return 0.5 * (1 + np.tanh(x / 2))


class QualityModel:
    """Word vectors and the network trained on them."""

    def __init__(self, vectors: np.ndarray, network: Network):
        self.vectors = vectors
        self.network = network

    def score(self, texts: Column) -> Column:
        """The probability that each text is of good quality, from 0 to 1."""
        vectors, network = self.vectors, self.network

        def scored(column: pa.Array) -> pa.Array:
            pooled = [pool(text, vectors) for text in column.to_pylist()]
            features = np.array(pooled).reshape(-1, FEATURES)
            return pa.array(network.probabilities(features), pa.float64())

        # Not deterministic in name only: Spark then never computes it twice.
        return F.arrow_udf(scored, "double").asNondeterministic()(texts)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
    label: str = "quality", max_training_rows: int = 20_000,
) -> QualityModel:
    """Learn from the labelled documents.

    ``labels`` has a row per labelled document with a 0 or 1 in ``label``;
    rows without key or label are skipped. Of more than ``max_training_rows``
    labels, those with the smallest hashes of their keys are used, so the
    training set stays small enough for one machine. Of repeated documents
    under one labelled key, one is learnt from. Without labels, every
    score is a half.
    """
    vectors = word_vectors(docs, text)
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("key"), "key", "label")
        .limit(max_training_rows)
    )

    def pooled(batches):
        for batch in batches:
            features = [pool(text, vectors) for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(features, pa.list_(pa.float32()))],
                ["key", "label", "features"],
            )

    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(
        F.broadcast(chosen), "key"  # at most max_training_rows rows
    )
    kind = f"key {chosen.schema['key'].dataType.simpleString()}, label int, features array<float>"
    # One row per label, however often its document is repeated.
    rows = (
        found.select("key", "label", "text").mapInArrow(pooled, kind)
        .groupBy("key", "label").agg(F.min("features").alias("features")).toArrow()
    )
    features = np.array(rows["features"].to_pylist(), np.float32).reshape(-1, FEATURES)
    answers = np.array(rows["label"].to_pylist(), np.float64)
    # In a fixed order, whatever the order in which tasks end.
    order = np.lexsort([*features.T, answers])
    return QualityModel(vectors, Network(features[order], answers[order]))


def add_quality_score(
    docs: DataFrame, model: QualityModel, text: str = "text", score: str = "quality_score"
) -> DataFrame:
    """``docs`` with the model's score as last column, renamed if the name is taken."""
    return docs.withColumn(free_name(docs, score), model.score(docs[text]))
