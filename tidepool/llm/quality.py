"""Quality scores from a factorisation machine over hashed words, structure statistics and metadata."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm import arrays, sampling
from tidepool.session import ensure_importable

WORD_BITS = 12
#: Labelled documents of each class that a model is fitted on.
PER_CLASS = 3000
FACTORS = 8

#: Structure classes of bytes: each ASCII character that is neither letter nor digit has its own.
_KIND = np.zeros(256, np.int64)
_marks = [b for b in range(128) if not chr(b).isalnum()]
_KIND[_marks] = np.arange(4, 4 + len(_marks))
_KIND[48:58], _KIND[65:91], _KIND[128:] = 1, 2, 3
KINDS = 4 + len(_marks)


class Features(NamedTuple):
    """Sparse rows: column, value and first entry of each row."""

    columns: np.ndarray
    values: np.ndarray
    first: np.ndarray


class Machine(NamedTuple):
    """Bias, weights and factors of the features, and mean and deviation of the dense ones."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray


def word_features(texts: pa.Array) -> Features:
    """Square roots of the shares of hashed words; each non-empty text has length one."""
    words = arrays.words(texts)
    doc = np.repeat(np.arange(len(texts)), np.diff(words.first))
    keys, counts = np.unique((doc << WORD_BITS) | (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), return_counts=True)
    doc = keys >> WORD_BITS
    values = np.sqrt(counts / np.diff(words.first)[doc])
    return Features(keys & ((1 << WORD_BITS) - 1), values, np.searchsorted(doc, np.arange(len(texts) + 1)))


def structure(texts: pa.Array, metadata: list[pa.Array]) -> np.ndarray:
    """Dense statistics of each text, then the logarithms of its metadata numbers (0 for null)."""
    data, at = arrays.byte_view(texts)
    sizes = np.diff(at)
    doc = np.repeat(np.arange(len(texts)), sizes)
    kinds = np.bincount(doc * KINDS + _KIND[data], minlength=len(texts) * KINDS).reshape(-1, KINDS)
    words = arrays.words(texts)
    own = np.repeat(np.arange(len(texts)), np.diff(words.first))
    n_words = np.maximum(np.diff(words.first), 1)
    long = np.bincount(own, words.ends - words.starts > 12, len(texts)) / n_words
    distinct = np.bincount(np.unique(own.astype(np.uint64) << np.uint64(40) | words.hashes >> np.uint64(24)).astype(np.int64) >> 40, minlength=len(texts)) / n_words
    columns = [np.sqrt(kinds / np.maximum(sizes, 1)[:, None]), np.log1p(sizes)[:, None], (sizes / n_words)[:, None].clip(0, 50), long[:, None], distinct[:, None]]
    for column in metadata:
        numbers = pc.fill_null(column.cast(pa.float64()), 0.0).to_numpy(zero_copy_only=False)
        columns.append(np.log1p(np.abs(np.nan_to_num(numbers, posinf=0, neginf=0)))[:, None])
    return np.hstack(columns)


def score(machine: Machine, words: Features, dense: np.ndarray) -> np.ndarray:
    """Probability of label 1. Pairwise interactions take linear time: half the square of the sum less the sum of squares."""
    dense = ((dense - machine.mean) / machine.deviation).clip(-5, 5)
    hashed = 1 << WORD_BITS
    w, v = machine.weights, machine.factors
    linear = machine.bias + dense @ w[hashed:]
    total, squares = dense @ v[hashed:], dense**2 @ v[hashed:] ** 2
    filled = np.flatnonzero(np.diff(words.first))
    if len(filled):
        x, first = words.values, words.first[filled]
        vx = v[words.columns] * x[:, None]
        linear[filled] += np.add.reduceat(w[words.columns] * x, first)
        total[filled] += np.add.reduceat(vx, first)
        squares[filled] += np.add.reduceat(vx**2, first)
    return 1 / (1 + np.exp(-(linear + 0.5 * (total**2 - squares).sum(axis=1)).clip(-40, 40)))


def fit(words: np.ndarray, dense: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.02, decay: float = 1e-4) -> Machine:
    """Fit by Adam on the logistic loss, both classes weighing the same; ``words`` are dense rows of hashed words."""
    rng = np.random.default_rng(7)
    if not len(labels):
        size = (1 << WORD_BITS) + dense.shape[1]
        return Machine(0.0, np.zeros(size), np.zeros((size, FACTORS)), np.zeros(dense.shape[1]), np.ones(dense.shape[1]))
    mean, deviation = dense.mean(axis=0), dense.std(axis=0) + 1e-3
    x = np.hstack([words, ((dense - mean) / deviation).clip(-5, 5)]).astype(np.float32)
    weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-3), 0.5 / max(1 - labels.mean(), 1e-3))
    parts = [np.zeros(1, np.float32), np.zeros(x.shape[1], np.float32), rng.normal(0, 0.01, (x.shape[1], FACTORS)).astype(np.float32)]
    slow, fast, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 128):
            rows = order[at : at + 128]
            b, bias, w, v = x[rows], *parts
            total = b @ v
            logit = bias + b @ w + 0.5 * (total**2 - b**2 @ v**2).sum(axis=1)
            error = ((1 / (1 + np.exp(-logit.clip(-40, 40))) - labels[rows]) * weight[rows] / len(rows)).astype(np.float32)
            step += 1
            grads = [error.sum(keepdims=True), b.T @ error + decay * w, b.T @ (error[:, None] * total) - v * (b**2).T.dot(error)[:, None] + decay * v]
            for p, g, m, s in zip(parts, grads, slow, fast):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return Machine(float(parts[0][0]), parts[1].astype(float), parts[2].astype(float), mean, deviation)


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
          metadata: tuple[str, ...] = ("n_chars",), per_class: int = PER_CLASS) -> Machine:
    """A machine fitted on at most ``per_class`` labelled documents of each class (0 and 1).

    ``labels`` has ids and labels; rows with a null count as unlabelled. Without labelled documents every
    text scores 0.5. Features are taken in tasks; the driver gets one small row for each sampled document.
    """
    ensure_importable(docs.sparkSession)
    chosen = sampling.sample_by_class(labels.where(F.col(label_column).isin(0, 1)), label_column, id_column, per_class)

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text"):
            words = word_features(batch.column("text"))
            dense = structure(batch.column("text"), batch.columns[2:])
            cut = list(zip(words.first.tolist(), words.first[1:].tolist()))
            columns = [[x[a:b].tobytes() for a, b in cut] for x in (words.columns.astype(np.int16), words.values.astype(np.float32))]
            yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.int32()), *map(pa.array, columns), pa.array([d.tobytes() for d in dense])], ["label", "at", "value", "dense"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *(F.col(c).alias(f"m{k}") for k, c in enumerate(metadata)))
    rows = rows.join(F.broadcast(chosen), "id").select("label", "text", *(f"m{k}" for k in range(len(metadata))))
    found = rows.mapInArrow(take, "label int, at binary, value binary, dense binary").collect()
    found.sort(key=lambda r: (r.label, bytes(r.dense)))
    words = np.zeros((len(found), 1 << WORD_BITS), np.float32)
    for i, r in enumerate(found):
        words[i, np.frombuffer(r.at, np.int16)] = np.frombuffer(r.value, np.float32)
    dense = np.array([np.frombuffer(r.dense) for r in found]).reshape(len(found), -1) if found else np.zeros((0, KINDS + 4 + len(metadata)))
    return fit(words, dense, np.array([r.label for r in found], float))


def with_scores(docs: DataFrame, machine: Machine, text_column: str = "text", metadata: tuple[str, ...] = ("n_chars",), score_column: str = "score") -> DataFrame:
    """All rows and columns with the machine's score (0 to 1) added; null text counts as empty."""
    if score_column in docs.columns:
        raise ValueError(f"the rows have a column {score_column!r}; name another score_column")
    ensure_importable(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, text_column):
            texts = batch.column(text_column)
            scores = score(shared.value, word_features(texts), structure(texts, [batch.column(c) for c in metadata]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, score_column])

    return docs.mapInArrow(add, docs.withColumn(score_column, F.lit(0.0)).schema)
