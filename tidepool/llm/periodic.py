"""Stretches of text that repeat themselves, found on the diagonals that close occurrences of word runs point to.

A stretch of length L and period q equals itself q words later over L - q words. If it holds four periods,
those are at least 3q words, so it holds a window of any size from q to 3q twice, q words apart and not
closer. Window sizes 5, 18, 57, ... therefore give every such stretch a seed: the next occurrence of one of
its windows. A seed is extended along its diagonal as long as words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm import arrays
from tidepool.session import ensure_importable

#: Periods and words that a stretch must have at least.
MIN_PERIODS, MIN_WORDS = 4, 6
_LEFT, _RIGHT = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)


def word_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text as numbers, equal for equal words, with the word bytes, their sizes and each text's first word."""
    data, _ = arrays.byte_view(column)
    words = arrays.words(column)
    sizes = words.ends - words.starts
    letters = data[arrays.NOT_SPACE[data]]
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    values = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return values.dictionary_encode().indices.to_numpy(), letters, sizes, words.first


def seeds(codes: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and lags of windows that occur again within their own size, for each window size.

    Text t has the words from ``first[t]`` on. Of neighbouring windows with one lag, the first stands for all.
    """
    counts = np.diff(first)
    left, words = np.repeat(first[1:], counts) - np.arange(len(codes)), np.repeat(counts, counts)
    grams, power = arrays.mix((codes.astype(np.uint64) + np.uint64(1)) * _LEFT), 1
    shortest, size = 1, MIN_WORDS - 1
    while len(at := np.flatnonzero((left >= size) & (words >= size + shortest))):
        while 2 * power <= size:
            grams, power = arrays.mix(grams[:-power] * _LEFT + grams[power:] * _RIGHT), 2 * power
        hashes = arrays.mix(grams[at] * _RIGHT + grams[at + size - power])
        # Most windows occur once; a table of leading bits leaves few to sort.
        bits = (hashes >> np.uint64(44)).view(np.int64)
        again = np.bincount(bits, minlength=1 << 20)[bits] > 1
        at, hashes = at[again], hashes[again]
        order = np.argsort(hashes, kind="stable")
        at, hashes = at[order], hashes[order]
        lag = np.diff(at)
        near = (hashes[1:] == hashes[:-1]) & (lag >= shortest) & (lag <= size)
        at, lag = at[:-1][near], lag[near]
        order = np.argsort(at)
        at, lag = at[order], lag[order]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(lag) != 0)
        yield at[new], lag[new]
        shortest, size = size + 1, (MIN_PERIODS - 1) * (size + 1)


def agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """Number of leading values that are equal."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        stop = min(n, at + step)
        differs = a[at:stop] != b[at:stop]
        if differs.any():
            return at + int(differs.argmax())
        at, step = stop, 4 * step
    return n


def find_runs(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Start, length and period of every run, a row each, in the order of starts and periods."""
    runs = []
    covered: dict[int, int] = {}
    for at, lags in seeds(codes, first):
        texts = np.searchsorted(first, at, "right") - 1
        for i, lag, low, high in zip(at.tolist(), lags.tolist(), first[texts].tolist(), first[texts + 1].tolist()):
            if i < covered.get(lag, 0):
                continue
            stop = i + agreeing(codes[i : high - lag], codes[i + lag : high])
            start = i - agreeing(codes[low:i][::-1], codes[low + lag : i + lag][::-1])
            covered[lag] = stop
            if (length := stop + lag - start) >= max(MIN_WORDS, MIN_PERIODS * lag):
                runs.append((start, length, lag))
    return np.array(sorted(runs, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Stretches of each text that repeat with one period, and the text with one period left of each.

    Words are what white space separates, compared exactly. A run is a stretch of at least ``MIN_WORDS``
    words and ``MIN_PERIODS`` periods that no neighbouring word extends; its period is the smallest. Returns ``doc_id``,
    ``runs`` (array of ``start``, ``length`` and ``period`` in words, by start and period) and ``collapsed``:
    the words outside runs and the first period of each, joined by single spaces. Null, empty and blank texts
    have no runs and collapse to empty text. Repeated rows come back repeatedly; an empty table gives none.
    A text is searched whole in one task, in time and memory that grow with its words.
    """
    ensure_importable(docs.sparkSession)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text"):
            codes, letters, sizes, first = word_codes(batch.column("text"))
            runs = find_runs(codes, first)
            start, length, period = runs.T
            texts = np.searchsorted(first, start, "right") - 1
            ends = np.searchsorted(texts, np.arange(len(batch) + 1)).astype(np.int32)
            dropped = np.zeros(len(codes) + 1, np.int64)
            np.add.at(dropped, start + period, 1)
            np.add.at(dropped, start + length, -1)
            kept = np.cumsum(dropped[:-1]) == 0
            spaced = np.full(int((sizes[kept] + 1).sum()), 0x20, np.uint8)
            spaced[np.arange(len(spaced) - kept.sum()) + np.repeat(np.arange(kept.sum()), sizes[kept])] = letters[np.repeat(kept, sizes)]
            at = np.concatenate(([0], np.cumsum((sizes + 1) * kept)))[first].tolist()
            content = spaced.tobytes()
            found = pa.StructArray.from_arrays([pa.array(x) for x in (start - first[texts], length, period)], fields=list(run))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(ends, found), pa.array([content[a : b - 1] if b > a else b"" for a, b in zip(at, at[1:])], pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"],
            )

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
