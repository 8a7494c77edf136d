"""Find and remove benchmark passages in training text with a broadcast set of word windows."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm import arrays
from tidepool.session import ensure_importable

#: Benchmark text that may be broadcast. A benchmark is a fixed test set; larger ones are scanned in parts.
MAX_BENCHMARK_BYTES = 64 << 20

#: ASCII letters and digits and every byte of other characters; the rest separates words.
IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_STEP = np.uint64(0xD6E8FEB86659FD93)


class Windows(NamedTuple):
    """Benchmark windows: by length their sorted hashes and first words, and a bit table of the leading bits of all hashes.

    ``data`` holds the item texts, ``starts`` and ``ends`` their words, ``owners`` the item of each word.
    """

    hashes: dict[int, np.ndarray]
    places: dict[int, np.ndarray]
    seen: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    ids: list

    def items(self, length: int, at: int) -> dict[bytes, set]:
        """Items of each text among the windows that share the hash at place ``at`` of the sorted ones."""
        hashes, found = self.hashes[length], {}
        for place in self.places[length][at : np.searchsorted(hashes, hashes[at], "right")].tolist():
            found.setdefault(_text(self, place, length), set()).add(self.ids[self.owners[place]])
        return found


def _text(words: Windows | arrays.Words, first: int, length: int) -> bytes:
    return b" ".join(words.data[words.starts[k] : words.ends[k]].tobytes() for k in range(first, first + length))


def _window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, length):
        out *= _STEP
        out += hashes[k : k + n]
    return arrays.mix(out)


def index_items(items: list[tuple], length: int = 10) -> Windows:
    """Windows of ``(item_id, text)`` rows; an item of fewer words is one window, rows with a null have none."""
    items = [(i, t) for i, t in items if i is not None and t is not None]
    batch = pa.RecordBatch.from_arrays([pa.array([t for _, t in items], pa.large_string())], ["text"])
    parts = [arrays.words(part.column("text"), IS_WORD) for part in arrays.slices(iter([batch]), "text")]
    before = np.cumsum([0, *(len(p.data) for p in parts)]).astype(np.int64)
    data, starts, ends = (np.concatenate([np.zeros(0, t), *x]) for t, x in (
        (np.uint8, [p.data for p in parts]), (np.int64, [p.starts + b for p, b in zip(parts, before)]), (np.int64, [p.ends + b for p, b in zip(parts, before)])))
    hashes = np.concatenate([np.zeros(0, np.uint64), *(p.hashes for p in parts)])
    counts = np.concatenate([np.zeros(0, np.int64), *(np.diff(p.first) for p in parts)])
    owners = np.repeat(np.arange(len(items), dtype=np.int32), counts)
    left, whole = np.repeat(np.cumsum(counts), counts) - np.arange(len(hashes)), np.repeat(counts, counts)
    found, places, seen = {}, {}, np.zeros(1 << 22, bool)
    for size in {min(c, length) for c in np.unique(counts).tolist() if c}:
        at = np.flatnonzero((left >= size) & ((whole >= length) if size == length else (whole == size)))
        windows = _window_hashes(hashes, size)[at]
        # A window that an item repeats is kept once.
        order = np.lexsort((owners[at], windows))
        at, windows = at[order], windows[order]
        new = np.ones(len(at), bool)
        new[1:] = (windows[1:] != windows[:-1]) | (owners[at[1:]] != owners[at[:-1]])
        found[size], places[size] = windows[new], at[new].astype(np.int32)
        seen[windows >> np.uint64(42)] = True
    return Windows(found, places, seen, data, starts.astype(np.int32), ends.astype(np.int32), owners, [i for i, _ in items])


def scan_slice(texts: pa.Array, index: Windows) -> tuple[arrays.Words, np.ndarray, list[set]]:
    """Words of the texts, which of them a window covers, and the items found in each text."""
    words = arrays.words(texts, IS_WORD)
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    items: list[set] = [set() for _ in range(len(texts))]
    for length, known in index.hashes.items():
        hashes = _window_hashes(words.hashes, length)
        at = np.flatnonzero(index.seen[hashes >> np.uint64(42)])
        near = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
        same = known[near] == hashes[at]
        at, near = at[same], near[same]
        doc = np.searchsorted(words.first, at, "right") - 1
        inside = at + length <= words.first[doc + 1]
        met: dict[int, dict[bytes, set]] = {}
        for i, d, k in zip(at[inside].tolist(), doc[inside].tolist(), near[inside].tolist()):
            if k not in met:
                met[k] = index.items(length, k)
            if found := met[k].get(_text(words, i, length)):
                items[d] |= found
                cover[i] += 1
                cover[i + length] -= 1
    return words, np.cumsum(cover[:-1]) > 0, items


def _shared_index(benchmark: DataFrame, id_column: str, text_column: str, length: int):
    size = benchmark.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark holds {size} bytes; scan it in parts of at most {MAX_BENCHMARK_BYTES}")
    rows = [tuple(r) for r in benchmark.select(id_column, text_column).toLocalIterator()]
    return benchmark.sparkSession.sparkContext.broadcast(index_items(rows, length))


def find_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text: str = "text", length: int = 10) -> DataFrame:
    """Words of each document that lie in a benchmark window, and the items they come from.

    Text is lower-cased (A-Z) and cut into runs of letters, digits and non-ASCII characters. A window is
    ``length`` consecutive words of an item; hashes find candidates, the words themselves confirm them.
    Returns ``doc_id``, ``n_words``, ``n_hit`` and ``items`` (sorted ids as text) for every row. Null and
    empty texts have no words; repeated rows come back repeatedly; an empty benchmark hits nothing.
    """
    ensure_importable(docs.sparkSession)
    index = _shared_index(benchmark, item_column, item_text, length)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text"):
            words, hit, items = scan_slice(batch.column("text"), index.value)
            total = np.concatenate(([0], np.cumsum(hit)))[words.first]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.first)), pa.array(np.diff(total)), pa.array([sorted(map(str, x)) for x in items], pa.list_(pa.string()))],
                ["doc_id", "n_words", "n_hit", "items"],
            )

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, n_words long, n_hit long, items array<string>")


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", text_column: str = "text",
                  item_column: str = "item_id", item_text: str = "text", length: int = 10) -> DataFrame:
    """Training rows without benchmark text; columns stay as they are.

    ``remove="documents"`` drops every row with a hit; ``remove="passages"`` cuts the words that a window
    covers, from the first letter of the first to the last of the last, and keeps the rest of the text.
    Rows without a hit, those with null or empty text included, stay untouched.
    """
    if remove not in ("documents", "passages"):
        raise ValueError(f"remove must be 'documents' or 'passages', not {remove!r}")
    ensure_importable(docs.sparkSession)
    index = _shared_index(benchmark, item_column, item_text, length)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, text_column):
            column = batch.column(text_column)
            words, hit, items = scan_slice(column, index.value)
            dirty = np.array([bool(x) for x in items], bool)
            if remove == "documents":
                yield batch.filter(pa.array(~dirty))
            elif not dirty.any():
                yield batch
            else:
                data, at = arrays.byte_view(column)
                texts = column.to_pylist()
                for d in np.flatnonzero(dirty).tolist():
                    a, b = words.first[d], words.first[d + 1]
                    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit[a:b], [0])).astype(np.int8)))
                    kept, last = [], at[d]
                    for i, j in zip(edges[::2], edges[1::2]):
                        kept.append(data[last : words.starts[a + i]].tobytes())
                        last = words.ends[a + j - 1]
                    texts[d] = b"".join([*kept, data[last : at[d + 1]].tobytes()]).decode()
                yield batch.set_column(batch.schema.get_field_index(text_column), batch.schema.field(text_column), pa.array(texts, column.type))

    return docs.mapInArrow(clean, docs.schema)
