"""Language identification with a string kernel: shared n-gram presence, Nyström landmarks, ridge regression."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm import arrays, sampling
from tidepool.session import ensure_importable

#: Byte n-grams of all these lengths count alike (blended spectrum).
LENGTHS = (1, 2, 3)
HASH_BITS = 18
#: Texts of each language that all others are compared with.
LANDMARKS = 16
#: Sums are rounded to this part of one.
SCALE = 1 << 40
#: Kernels that are fitted to find the limit for unknown languages; each leaves out its part of the languages.
LEFT_OUT = 4
LOST_WEIGHT = 10
BINS = 10_000
UNKNOWN = "und"
_letter = regex.compile(r"\p{L}").search


class Kernel(NamedTuple):
    """Languages, column of each hashed n-gram (-1: in no landmark), landmark rows and regression weights."""

    languages: list[str]
    columns: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and hash of every n-gram, one length at a time."""
    data, at = arrays.byte_view(texts)
    data = arrays.lowered(data).astype(np.uint32)
    doc = np.repeat(np.arange(len(texts)), np.diff(at))
    for n in LENGTHS:
        size = max(len(data) - n + 1, 0)
        code = np.full(size, n, np.uint32)
        for k in range(n):
            code = code * np.uint32(257) + data[k : k + size]
        inside = doc[:size] == doc[n - 1 :]
        yield doc[:size][inside], (code[inside] * np.uint32(2654435769)) >> np.uint32(32 - HASH_BITS)


def presence(texts: pa.Array, columns: np.ndarray, width: int) -> np.ndarray:
    """Rows of length one that mark which known n-grams each text has."""
    return _marked(texts, columns, width)[0]


def _marked(texts: pa.Array, columns: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``presence`` and the share of each text's n-grams that are known."""
    found = np.zeros((len(texts), width + 1), np.float32)
    known, every = np.zeros(len(texts)), np.zeros(len(texts))
    for doc, code in _grams(texts):
        column = columns[code]
        found[doc, column] = 1
        known += np.bincount(doc[column >= 0], minlength=len(texts))
        every += np.bincount(doc, minlength=len(texts))
    found = found[:, :width]
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1)), known / np.maximum(every, 1)


def predict(kernel: Kernel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the best language of each text, its score from 0 to 1, and the share of known n-grams."""
    rows, known = _marked(texts, kernel.columns, kernel.landmarks.shape[1])
    values = rows @ kernel.landmarks.T @ kernel.weights
    return values.argmax(axis=1), ((values.max(axis=1) + 1) / 2).clip(0, 1), known


def _basis(texts: list[str], languages: list[str]) -> Kernel:
    """A kernel without weights, whose landmarks are the first texts of each language."""
    names = sorted(set(languages))
    if not names:
        return Kernel([], np.full(1 << HASH_BITS, -1), np.zeros((0, 0), np.float32), np.zeros((0, 0), np.float32))
    chosen = pa.array([t for name in names for t in [t for t, x in zip(texts, languages) if x == name][:LANDMARKS]])
    known = np.unique(np.concatenate([code for _, code in _grams(chosen)]))
    columns = np.full(1 << HASH_BITS, -1)
    columns[known] = np.arange(len(known))
    return Kernel(names, columns, presence(chosen, columns, len(known)), np.zeros((len(chosen), len(names)), np.float32))


def _sums(kernel: Kernel, texts: pa.Array, own: np.ndarray, share: np.ndarray) -> np.ndarray:
    """What the regression needs to know of texts in the languages ``own``; the results for several parts add up.

    A row for each landmark with the weighted products of its column, then the weighted sum of each language.
    """
    rows = (presence(texts, kernel.columns, kernel.landmarks.shape[1]) @ kernel.landmarks.T).astype(float)
    weighted = rows * share[own][:, None]
    return np.vstack([weighted.T @ rows, (own == np.arange(len(kernel.languages))[:, None]) @ weighted])


def _solved(kernel: Kernel, sums: np.ndarray, ridge: float = 0.1) -> Kernel:
    """Kernel ridge regression of one language against the rest on the span of the landmarks."""
    n, k = len(kernel.landmarks), len(kernel.languages)
    left = sums[:n] + ridge * k / n * (kernel.landmarks @ kernel.landmarks.T + 1e-6 * np.eye(n))
    return kernel._replace(weights=np.linalg.solve(left, sums[n:].T @ np.where(np.eye(k), 1.0, -1.0)).astype(np.float32))


def fit(texts: list[str], languages: list[str], ridge: float = 0.1) -> Kernel:
    """A kernel fitted on a few texts at hand."""
    kernel = _basis(texts, languages)
    if not kernel.languages:
        return kernel
    own = np.array([kernel.languages.index(x) for x in languages])
    share = 1 / np.bincount(own)
    return _solved(kernel, sum(_sums(kernel, pa.array(texts[i : i + 100]), own[i : i + 100], share) for i in range(0, len(texts), 100)), ridge)


def _examples(docs: DataFrame, text_column: str, language_column: str) -> DataFrame:
    """``text`` and ``label`` of all documents that have a language and a letter."""
    ensure_importable(docs.sparkSession)
    return docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("label")).where(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))


def _fit_all(rows: DataFrame, left_out: list[set[str]]) -> list[Kernel]:
    """A kernel for each set of languages to leave out, fitted on every other row.

    Only the landmarks are chosen, by hash. The sums over all rows are taken in tasks; the driver gets one
    number for each pair of landmarks.
    """
    sizes = dict(rows.groupBy("label").count().collect())
    hashed = rows.withColumn("id", F.xxhash64("text"))
    chosen = sampling.sample_by_class(hashed, "label", "id", LANDMARKS)
    found = sorted(hashed.select("id", "text").join(F.broadcast(chosen), "id").groupBy("id").agg(F.min("label").alias("label"), F.min("text").alias("text")).collect())
    kernels = [_basis(*([r[c] for r in found if r.label not in out] for c in ("text", "label"))) for out in left_out]
    shares = [1 / np.array([sizes[x] for x in kernel.languages], float) for kernel in kernels]
    shared = rows.sparkSession.sparkContext.broadcast((kernels, shares))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernels, shares = shared.value
        totals = [np.zeros((len(k.landmarks) + len(k.languages), len(k.landmarks))) for k in kernels]
        for batch in arrays.slices(batches, "text"):
            labels = batch.column("label").to_pylist()
            for total, kernel, share in zip(totals, kernels, shares):
                number = {x: k for k, x in enumerate(kernel.languages)}
                own = np.array([number.get(x, -1) for x in labels])
                if (own >= 0).any():
                    total += _sums(kernel, batch.column("text").filter(pa.array(own >= 0)), own[own >= 0], share)
        # Whole numbers add up to the same sum in any order.
        values = np.rint(np.concatenate([t.ravel() for t in totals]) * SCALE).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["at", "value"])

    values = np.array([v for _, v in sorted(rows.mapInArrow(add, "at long, value long").groupBy("at").agg(F.sum("value")).collect())]) / SCALE
    fitted, at = [], 0
    for kernel in kernels:
        n, k = len(kernel.landmarks), len(kernel.languages)
        fitted.append(_solved(kernel, values[at : at + (n + k) * n].reshape(n + k, n)) if k else kernel)
        at += (n + k) * n
    return fitted


def train(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> Kernel:
    """A kernel fitted on all documents that have a language and a letter."""
    return _fit_all(_examples(docs, text_column, language_column), [set()])[0]


def limit(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> float:
    """Score times share of known n-grams that best parts texts in known languages from all others.

    Kernels are fitted without some of the languages, which then stand for unknown ones, and on one half of
    the texts of the rest, whose other half stands for known ones. The limit makes the share of known
    texts below it and of unknown texts above it smallest together, where a lost text counts as
    ``LOST_WEIGHT`` strange ones; a single language has its lowest text. All documents count, in ``BINS`` steps.
    """
    rows = _examples(docs, text_column, language_column).withColumn("half", F.crc32("text") % 2)
    names = sorted(r.label for r in rows.select("label").distinct().collect())
    left_out = [set(names[k::LEFT_OUT]) if len(names) > 1 else set() for k in range(min(len(names), LEFT_OUT))]
    shared = rows.sparkSession.sparkContext.broadcast(_fit_all(rows.where("half = 0").drop("half"), left_out))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text"):
            labels, second = batch.column("label").to_pylist(), batch.column("half").to_numpy() == 1
            for kernel, out in zip(shared.value, left_out):
                strange = np.array([x in out for x in labels], bool)
                used = strange | second
                if kernel.languages and used.any():
                    _, score, share = predict(kernel, batch.column("text").filter(pa.array(used)))
                    yield pa.RecordBatch.from_arrays([pa.array(~strange[used]), pa.array((score * share).astype(float))], ["known", "value"])

    value = F.when(F.col("known"), F.col("value"))
    steps = rows.mapInArrow(judge, "known boolean, value double").groupBy(F.floor(F.col("value") * BINS).alias("step")).agg(
        F.count(value).alias("known"), F.count_if(~F.col("known")).alias("strange"), F.min(value).alias("lowest"))
    found = sorted(steps.collect())
    known, strange = (np.array([r[c] for r in found], float) for c in ("known", "strange"))
    if not known.sum():
        return 0.0
    wrong = LOST_WEIGHT * (known.cumsum() - known) / known.sum() + strange[::-1].cumsum()[::-1] / max(strange.sum(), 1)
    return float(found[np.where(known > 0, wrong, np.inf).argmin()].lowest)


def with_languages(docs: DataFrame, kernel: Kernel, text_column: str = "text", name_column: str = "lang_pred", score_column: str = "score", known_column: str | None = None) -> DataFrame:
    """All rows and columns with the predicted language and its score (0 to 1) added.

    The score is the regression value moved from -1..1 to 0..1. Null texts and texts without a letter are
    ``und`` with score 0, as is every text if the kernel knows no language. The score compares the known
    languages only; ``known_column`` adds the share of a text's n-grams that the kernel knows, which is low
    for texts in none of them.
    """
    added = [name_column, score_column, *([known_column] if known_column else [])]
    if set(added) & set(docs.columns):
        raise ValueError(f"the rows have one of the columns {added}; name others")
    ensure_importable(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(kernel)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in arrays.slices(batches, text_column):
            texts = batch.column(text_column)
            lettered = np.array([t is not None and _letter(t) is not None for t in texts.to_pylist()], bool)
            names, scores, known = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts))
            if own.languages:
                best, score, share = predict(own, texts)
                names[lettered] = np.array(own.languages, object)[best[lettered]]
                scores[lettered], known[lettered] = score[lettered], share[lettered]
            columns = [pa.array(names, pa.string()), pa.array(scores), pa.array(known)][: len(added)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    return docs.mapInArrow(add, docs.withColumns(dict(zip(added, (F.lit(""), F.lit(0.0), F.lit(0.0))))).schema)
