"""Log-probabilities of texts from a bigram model with deleted interpolation.

A token's probability after another is a mixture of three estimates: its share of what followed that token in
training, its share of all training tokens, and an even share of the vocabulary. How much each counts
depends on how often the context was seen; expectation-maximisation finds these weights on counts that
were held out of the estimates.

Counting every word pair of a corpus is the costly part. Blocks of texts keep their tokens as hashes; only
their distinct n-grams travel, as sorted arrays in hash ranges, to be added up and sent back as totals. Texts
move nowhere, and a frequent n-gram is one entry for each block.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm import arrays
from tidepool.session import ensure_importable, scratch_path

BLOCK_BYTES = 8 << 20
#: Context buckets: never seen, then by powers of two of the context's count.
BUCKETS = 24
#: Held-out tokens are added up by the logarithm of their estimates: this many bins for each factor of ten.
BINS, DECADES = 20, 15

_END = np.uint64(0x5851F42D4C957F2D)
_NO_ID = np.iinfo(np.int64).min


def _small(values: np.ndarray) -> bytes:
    """Counts in a byte each; those over 254 follow the bytes in full."""
    large = values > 254
    return len(values).to_bytes(8, "little") + np.where(large, 255, values).astype(np.uint8).tobytes() + values[large].astype("<i8").tobytes()


def _counts(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    values = np.frombuffer(data, np.uint8, n, 8).astype(np.int64)
    values[values == 255] = np.frombuffer(data[8 + n :], "<i8")
    return values


def _planes(keys: np.ndarray) -> bytes:
    """Sorted keys as their highest bytes, then the next and so on; the first planes compress to little."""
    return np.ascontiguousarray(keys.astype(">u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _keys(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(">u8").ravel().astype(np.uint64)


class Block:
    """Tokens of a block of texts and its distinct n-grams; single tokens have odd keys and pairs even ones."""

    def __init__(self, row: dict) -> None:
        self.ids = np.frombuffer(row["ids"], "<i8")
        self.part = np.frombuffer(row["part"], np.int8)
        self.sizes = _counts(row["sizes"])
        words = _keys(row["words"])
        self.at = np.frombuffer(row["tokens"], "<i4")
        tokens = words[self.at]
        # The token before a text's first one is the end token of the text before it.
        self.context = np.concatenate(([np.searchsorted(words, _END | np.uint64(1))], self.at[:-1])).astype(np.int32)
        pairs = arrays.mix(words[self.context] * np.uint64(3) + tokens) & ~np.uint64(1)
        self.pairs, at = np.unique(pairs, return_inverse=True)
        self.pair_at = at.astype(np.int32)
        self.keys = np.concatenate([words, self.pairs])
        self.order = np.argsort(self.keys, kind="stable")
        self.words = len(words)
        self.by_token = np.repeat(self.part, self.sizes)

    def shares(self) -> np.ndarray:
        """Occurrences of each n-gram in part 1 and part 2, in key order."""
        own = [np.concatenate([np.bincount(x[self.by_token == p], minlength=n) for x, n in ((self.at, self.words), (self.pair_at, len(self.pairs)))]) for p in (1, 2)]
        return np.stack(own)[:, self.order]

    def totals(self, ranges: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Corpus counts (part 1, part 2) of each token, of its context and of their pair."""
        ranges = sorted(ranges, key=lambda r: r["range"])
        counts = np.zeros((2, len(self.keys)), np.int64)
        for k, name in enumerate(("first", "second")):
            counts[k, self.order] = np.concatenate([_counts(r[name]) for r in ranges])
        return counts[:, self.at], counts[:, self.context], counts[:, self.words + self.pair_at]


BLOCK = "block string, ids binary, part binary, sizes binary, tokens binary, words binary"


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    size = 0

    def close() -> pa.RecordBatch:
        ids, part, sizes, tokens = (np.concatenate(x) for x in zip(*held))
        words, at = np.unique(tokens, return_inverse=True)
        row = {"block": uuid.uuid4().hex, "ids": ids.tobytes(), "part": part.astype(np.int8).tobytes(), "sizes": _small(sizes), "tokens": at.astype("<i4").tobytes(), "words": _planes(words)}
        return pa.RecordBatch.from_pylist([row], pa.schema([(k, pa.string() if k == "block" else pa.binary()) for k in row]))

    for batch in arrays.slices(batches, "text"):
        words = arrays.words(batch.column("text"))
        tokens = np.insert(words.hashes, words.first[1:], _END) | np.uint64(1)
        ids = pc.fill_null(batch.column("id"), int(_NO_ID)).to_numpy(zero_copy_only=False)
        held.append((ids, batch.column("part").to_numpy(zero_copy_only=False), np.diff(words.first) + 1, tokens))
        size += len(words.data)
        if size >= BLOCK_BYTES:
            yield close()
            held, size = [], 0
    if held:
        yield close()


def _add_up(group: pa.Table) -> pa.Table:
    """Totals of one hash range over all blocks, sent back to each of them."""
    blocks = group.to_pylist()
    keys = [_keys(b["keys"]) for b in blocks]
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    ends = np.cumsum([len(k) for k in keys])[:-1]
    totals = []
    for name in ("first", "second"):
        own = np.concatenate([_counts(b[name]) for b in blocks])
        totals.append(np.bincount(at, own, len(known)).astype(np.int64))
    vocabulary = [int(((totals[0] + totals[1] > 0) & (known & np.uint64(1) == 1)).sum())] + [0] * (len(blocks) - 1)
    back = [[_small(t[i]) for i in np.split(at, ends)] for t in totals]
    return pa.table({"block": [b["block"] for b in blocks], "range": group.column("range"), "first": pa.array(back[0], pa.binary()), "second": pa.array(back[1], pa.binary()), "vocabulary": vocabulary})


def _estimates(word: np.ndarray, context: np.ndarray, pair: np.ndarray, tokens: int, vocabulary: int) -> tuple:
    """Context bucket, pair share, token share and even share of each token."""
    bucket = np.where(context > 0, np.minimum(1 + np.log2(np.maximum(context, 1)).astype(np.int64), BUCKETS - 1), 0)
    return bucket, pair / np.maximum(context, 1), word / max(tokens, 1), 1 / (vocabulary + 1)


def _bin(share: np.ndarray) -> np.ndarray:
    """0 for a share of zero, else 1 and up from 1e-15 to 1."""
    return np.where(share > 0, 1 + np.clip(np.round((np.log10(np.maximum(share, 1e-300)) + DECADES) * BINS), 0, DECADES * BINS), 0).astype(np.int64)


def mixture_weights(bins: np.ndarray, even: float, rounds: int = 100) -> np.ndarray:
    """Weights of the three estimates for each bucket by expectation-maximisation.

    ``bins`` has rows of bucket, pair bin, token bin and number of held-out tokens. Buckets without any take the
    weights of all tokens together; without held-out tokens at all, fixed weights apply.
    """
    weights = np.tile([0.3, 0.6, 0.1], (BUCKETS + 1, 1))
    if not len(bins):
        return weights[:BUCKETS]
    share = lambda b: np.where(b > 0, 10.0 ** ((b - 1) / BINS - DECADES), 0.0)
    estimates = np.stack([share(bins[:, 1]), share(bins[:, 2]), np.full(len(bins), even)], axis=1)
    for bucket in range(BUCKETS + 1):
        own = bins[:, 0] == bucket if bucket < BUCKETS else np.ones(len(bins), bool)
        for _ in range(rounds if own.any() else 0):
            parts = weights[bucket] * estimates[own]
            parts *= (bins[own, 3] / parts.sum(axis=1))[:, None]
            weights[bucket] = np.maximum(parts.sum(axis=0) / bins[own, 3].sum(), 1e-9)
    missing = ~np.isin(np.arange(BUCKETS), bins[:, 0])
    weights[:BUCKETS][missing] = weights[BUCKETS]
    return weights[:BUCKETS] / weights[:BUCKETS].sum(axis=1, keepdims=True)


def score_texts(docs: DataFrame, part: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the texts that ``part`` marks.

    ``part`` is 1 for texts that the estimates come from, 2 for those that the mixture weights come from (their
    counts join the estimates afterwards), and 0 or null for texts that teach nothing. Tokens are words between
    ASCII white space, A-Z in lower case, then one end token; null text has only that. Returns ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (token counts plus 0.1, no
    context) and ``score``. Repeated rows are scored, and counted, as often as they come. Without training texts
    every token is as likely as the one unknown token and scores are near 0.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.coalesce(part, F.lit(0)).cast("int").alias("part"))
    # Bucketed by block, so that totals can join the blocks without moving them.
    name = f"tidepool_blocks_{uuid.uuid4().hex}"
    rows.mapInArrow(_build, BLOCK).write.bucketBy(n, "block").option("compression", "zstd").option("path", scratch_path(spark, "lm-blocks")).saveAsTable(name)
    blocks = spark.table(name)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(k << 64) // n for k in range(1, n)], np.uint64)
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block(row)
                keys, shares = block.keys[block.order], block.shares()
                cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    found = {"range": [k], "block": [row["block"]], "keys": [_planes(keys[a:b])], "first": [_small(shares[0, a:b])], "second": [_small(shares[1, a:b])]}
                    yield pa.RecordBatch.from_pydict(found, pa.schema([("range", pa.int32()), ("block", pa.string()), ("keys", pa.binary()), ("first", pa.binary()), ("second", pa.binary())]))

    path = scratch_path(spark, "lm-totals")
    sent = blocks.mapInArrow(send, "range int, block string, keys binary, first binary, second binary")
    sent.groupBy("range").applyInArrow(_add_up, "block string, range int, first binary, second binary, vocabulary long").write.option("compression", "zstd").parquet(path)
    totals = spark.read.schema("block string, range int, first binary, second binary, vocabulary long").parquet(path)
    vocabulary = totals.agg(F.sum("vocabulary")).first()[0] or 0
    joined = blocks.join(totals.groupBy("block").agg(F.collect_list(F.struct("range", "first", "second")).alias("totals")), "block")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, list]]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                yield Block(row), row["totals"]

    def size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                part, sizes = np.frombuffer(row["part"], np.int8), _counts(row["sizes"])
                yield pa.RecordBatch.from_pydict({"first": [int(sizes[part == 1].sum())], "second": [int(sizes[part == 2].sum())]})

    first, second = (x or 0 for x in blocks.select("part", "sizes").mapInArrow(size, "first long, second long").agg(F.sum("first"), F.sum("second")).first())

    def held_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found in each(batches):
            counts = [c[0][block.by_token == 2] for c in block.totals(found)]
            bucket, pair, word, _ = _estimates(*counts, first, vocabulary)
            width = DECADES * BINS + 2
            keys, tokens = np.unique((bucket * width + _bin(pair)) * width + _bin(word), return_counts=True)
            yield pa.RecordBatch.from_pydict({"bin": keys, "tokens": tokens})

    # At most BUCKETS x 302 x 302 rows, however large the corpus.
    found = joined.mapInArrow(held_out, "bin long, tokens long").groupBy("bin").agg(F.sum("tokens")).collect()
    bins, width = np.array(sorted(map(tuple, found)), np.int64).reshape(-1, 2), DECADES * BINS + 2
    bins = np.stack([bins[:, 0] // width**2, bins[:, 0] // width % width, bins[:, 0] % width, bins[:, 1]], axis=1)
    weights = mixture_weights(bins, 1 / (vocabulary + 1))
    tokens = first + second

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found in each(batches):
            word, context, pair = (c.sum(axis=0) for c in block.totals(found))
            bucket, by_pair, by_word, even = _estimates(word, context, pair, tokens, vocabulary)
            own = weights[bucket]
            logs = np.log10(own[:, 0] * by_pair + own[:, 1] * by_word + own[:, 2] * even)
            base = np.log10((word + 0.1) / (tokens + 0.1 * (vocabulary + 1)))
            starts = np.cumsum(block.sizes) - block.sizes
            known, base, logs = (np.add.reduceat(x, starts) for x in ((word > 0).astype(np.int64), base, logs))
            ids = pa.array(block.ids, mask=block.ids == _NO_ID)
            columns = [ids, pa.array(block.sizes), pa.array(known), pa.array(np.full(len(ids), tokens)), pa.array(base), pa.array(logs)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    scores = joined.mapInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double").checkpoint()
    spark.sql(f"DROP TABLE {name}")
    return scores
