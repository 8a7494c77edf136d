"""Near-duplicate groups from SimHash fingerprints, linked by a self-join of their binary trie."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm import arrays
from tidepool.llm.components import connected_components
from tidepool.session import checkpoint_root, ensure_importable

#: Node pairs that hold at most this many fingerprint pairs are compared directly.
LEAF_PAIRS = 32
#: Node pairs that are split at once; bounds the memory of a traversal.
FRONTIER = 200_000
SUBTREE_ROWS = 100_000


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Majority bits of the XXH64 (seed 42) hashes of a text's word shingles; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: max(1, len(words) - shingle + 1)].tolist()
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends)], ">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3) -> DataFrame:
    """``id``, ``fp`` (the 64 bits as a signed long) for each row; null text counts as empty."""
    ensure_importable(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text"):
            data, at = arrays.byte_view(batch.column("text"))
            data = data.tobytes()
            fps = np.array([fingerprint(data[a:b], shingle) for a, b in zip(at[:-1].tolist(), at[1:].tolist())], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(fps.view(np.int64))], ["id", "fp"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(scan, "id long, fp long")


def trie_pairs(values: np.ndarray, split: int, bit: int, differing: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs of sorted distinct fingerprints that differ in at most ``budget`` bits.

    A trie node is the range of the sorted fingerprints that share its leading bits. The walk starts
    at one pair of nodes: the whole range with itself if ``split`` is 0, else the ranges before and
    after ``split``, whose leading bits already differ in ``differing`` places. ``bit`` is the next
    bit to look at. Pairs of children add a differing bit where they part and go when over budget.
    """
    n = len(values)
    root = (0, n, 0, n) if not split else (0, split, split, n)
    stack = [(*(np.array([x]) for x in root), np.array([differing]), bit)]
    while stack:
        a0, a1, b0, b1, gone, bit = stack.pop()
        if len(a0) > FRONTIER:
            half = len(a0) // 2
            stack += [(a0[:half], a1[:half], b0[:half], b1[:half], gone[:half], bit), (a0[half:], a1[half:], b0[half:], b1[half:], gone[half:], bit)]
            continue
        width = b1 - b0
        pairs = (a1 - a0) * width
        leaf = (pairs <= LEAF_PAIRS) | (bit < 0)
        if leaf.any():
            count = pairs[leaf]
            node = np.repeat(np.flatnonzero(leaf), count)
            k = np.arange(len(node)) - np.repeat(np.cumsum(count) - count, count)
            i, j = a0[node] + k // width[node], b0[node] + k % width[node]
            near = (i < j) & (np.bitwise_count(values[i] ^ values[j]) <= budget)
            if near.any():
                yield i[near], j[near]
            a0, a1, b0, b1, gone = (x[~leaf] for x in (a0, a1, b0, b1, gone))
        if not len(a0):
            continue
        one, high = np.uint64(1 << bit), np.uint64((~((2 << bit) - 1)) & (2**64 - 1))
        am = np.minimum(np.searchsorted(values, (values[a0] & high) | one), a1)
        bm = np.minimum(np.searchsorted(values, (values[b0] & high) | one), b1)
        same = a0 == b0
        children = [(a0, am, b0, bm, gone), (am, a1, bm, b1, gone), (a0, am, bm, b1, gone + 1)]
        children.append(tuple(x[~same] for x in (am, a1, b0, bm, gone + 1)))
        a0, a1, b0, b1, gone = (np.concatenate(x) for x in zip(*children))
        keep = (a1 > a0) & (b1 > b0) & (gone <= budget)
        stack.append((a0[keep], a1[keep], b0[keep], b1[keep], gone[keep], bit - 1))


def merge_labels(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of each pair in place; ``root`` maps every position to the smallest of its group."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, above := root[root]):
            root[:] = above


def near_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``src``, ``dst`` that connect all fingerprints within ``max_bits`` bits of each other.

    ``fingerprints`` has distinct ``fp`` with a ``node`` id each. The trie is cut at a depth that keeps
    its subtrees small; a fingerprint goes to each pair of subtrees whose own leading bits are within
    the budget, and each such pair is walked in one group. A group returns a star per set of linked
    fingerprints instead of every link, so a large set of near copies gives one row per member.
    """
    n = fingerprints.count()
    depth = max(5, math.ceil(math.log2(max(n, 1) / SUBTREE_ROWS)))
    masks = [sum(1 << b for b in c) for k in range(max_bits + 1) for c in combinations(range(depth), k)]
    own = F.shiftrightunsigned("fp", 64 - depth)
    spread = fingerprints.select("node", "fp", own.alias("a"), F.explode(F.array(*map(F.lit, masks))).alias("mask"))
    other = F.col("a").bitwiseXOR(F.col("mask"))
    spread = spread.select((F.least("a", other) * (1 << depth) + F.greatest("a", other)).alias("pair"), "node", "fp")

    def walk(key: tuple, group: pa.Table) -> pa.Table:
        values = group.column("fp").to_numpy().view(np.uint64)
        order = np.argsort(values)
        values, nodes = values[order], group.column("node").to_numpy()[order]
        a, b = divmod(key[0].as_py(), 1 << depth)
        split = 0 if a == b else int(np.searchsorted(values, np.uint64(b << (64 - depth))))
        root = np.arange(len(values))
        if a == b or 0 < split < len(values):
            for i, j in trie_pairs(values, split, 63 - depth, (a ^ b).bit_count(), max_bits):
                merge_labels(root, i, j)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"src": nodes[linked], "dst": nodes[root[linked]]})

    return spread.groupBy("pair").applyInArrow(walk, "src long, dst long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of each document.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``: the smallest id that is
    reachable over fingerprints at most ``max_bits`` apart. Texts without words, null included, all have
    fingerprint 0 and link like any other. Repeated rows come back as often as they came in. A row with a
    null id gets a group like the others, but only ids make links: a fingerprint that no id carries has a
    null group. An empty table gives an empty table.
    """
    checkpoint_root(docs.sparkSession)
    rows = with_fingerprints(docs, id_column, text_column, shingle).checkpoint()
    distinct = rows.groupBy("fp").agg(F.min("id").alias("node")).where("node IS NOT NULL").checkpoint()
    roots = connected_components(near_links(distinct, max_bits))
    groups = distinct.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id")).checkpoint()
    return rows.join(groups, "fp", "left").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near copies: of each group, the row with the smallest id stays.

    Columns are unchanged. Of repeated rows of that id, one stays; rows with a null id all stay.
    """
    groups = near_duplicates(docs, id_column, text_column, shingle, max_bits)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__kept")).distinct()
    known = docs.where(F.col(id_column).isNotNull()).join(first, F.col(id_column).cast("long") == F.col("__kept"), "left_semi")
    return known.dropDuplicates([id_column]).unionByName(docs.where(F.col(id_column).isNull()))
