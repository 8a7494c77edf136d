"""Byte-level BPE: ranked merges folded over the bytes of distinct words, and decoding by joining pieces."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm import arrays, chunks
from tidepool.session import ensure_importable

def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def rank_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: the leftmost pair of lowest rank merges until no pair has a rank.

    Pairs wait in a heap by rank and place. A pair that changed since it was put there is passed over, so a
    word takes time in proportion to its length, but for the logarithm of the heap.
    """
    if word in ranks:
        return [ranks[word]]
    n, rank = len(word), ranks.get
    # The part from i on ends at ends[i], 0 once it has joined the part before it; that begins at begins[i].
    ends, begins = list(range(1, n + 1)), list(range(-1, n))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(word[i : i + 2])) is not None]
    heapify(heap)
    while heap:
        _, i, stop = heappop(heap)
        middle = ends[i]
        if not middle or middle == n or ends[middle] != stop:
            continue
        ends[i], ends[middle] = stop, 0
        if stop < n:
            begins[stop] = i
            if (r := rank(word[i : ends[stop]])) is not None:
                heappush(heap, (r, i, ends[stop]))
        if i and (r := rank(word[begins[i] : stop])) is not None:
            heappush(heap, (r, begins[i], stop))
    return [ranks[word[i:stop]] for i, stop in enumerate(ends) if stop]


@lru_cache(maxsize=1)
def encoder(path: str) -> chunks.WordMemory:
    """The encoder of this Python process; later tasks of the process know the words of earlier ones."""
    ranks, split = read_ranks(path), regex.compile(chunks.SPLIT).findall

    def encode(texts: list[str]) -> chunks.Ids:
        found = [[i for word in split(t) for i in merge_word(word.encode(), ranks)] for t in texts]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64)

    return chunks.WordMemory(encode, lambda words: encode([" " + w for w in words]))


def encode(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", ranks: str | None = None) -> DataFrame:
    """``doc_id`` and ``tokens``: the token ids of each text as packed little-endian 32-bit integers.

    Texts are cut by the published split pattern without special tokens. Nothing is shuffled. Null counts as
    empty and gives no tokens; repeated rows come back repeatedly and an empty table gives none. Very long texts
    and words are encoded whole.
    """
    ensure_importable(docs.sparkSession)
    path = rank_file(ranks)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text", chunks.SLICE_BYTES):
            tokens = encoder(path).encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(tokens, pa.binary())], ["doc_id", "tokens"])

    return rows.mapInArrow(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, tokens binary")


def decode(tokens: DataFrame, ranks: str | None = None) -> DataFrame:
    """Adds ``decoded``: the bytes of the tokens of each row, joined."""
    ensure_importable(tokens.sparkSession)
    pieces = sorted((rank, token) for token, rank in read_ranks(rank_file(ranks)).items())
    sizes = np.zeros(pieces[-1][0] + 2, np.int64)
    for rank, token in pieces:
        sizes[rank + 1] = len(token)
    shared = tokens.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(t for _, t in pieces), np.uint8), np.cumsum(sizes)))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [None if t is None else chunks.pick(*shared.value, np.frombuffer(t, "<u4")).tobytes() for t in part.column("tokens").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])

    return tokens.mapInArrow(join, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema) + ", decoded binary")
