"""Token ids on disk as directly addressable codes: any token is read without decoding what precedes it.

A file holds the ids of consecutive documents. Each id is cut into bytes, lowest first. Level 0 has the
lowest byte of every id and a bitmap that marks the ids with more bytes; level 1 has the next byte of the
marked ids, and so on. A directory with the number of marks before every 512th bit turns a position of one
level into the position on the next. Layout, all little-endian:

    magic "TPDAC1\\0\\0", documents, ids, levels, then per level its number of bytes       (64-bit each)
    document ids and document starts (one more than documents)                            (64-bit each)
    per level: bytes, padded to 8; bitmap in 64-bit words, padded to 512 bits; directory   (64-bit each)
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm import arrays, chunks, files
from tidepool.session import ensure_importable, scratch_path

MAGIC = b"TPDAC1\0\0"

@lru_cache(maxsize=1)
def word_encoder(path: str) -> chunks.WordMemory:
    """The tokenizers library behind a memory of words; later tasks of a process know the words of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab()
    opens = np.zeros(max(vocabulary.values()) + 1, bool)
    opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def encode(texts: list[str]) -> chunks.Ids:
        found = [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate(found), np.fromiter(map(len, found), np.int64)

    def encode_words(words: list[str]) -> chunks.Ids:
        # One text holds them all: only a word's first token opens with a space.
        ids, _ = encode([" " + " ".join(words)])
        return ids, np.diff(np.append(np.flatnonzero(opens[ids]), len(ids)))

    return chunks.WordMemory(encode, encode_words)


def pack(doc_ids: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> bytes:
    """File content for documents whose ids end at ``ends``."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 255
        low = (rest & 255).astype(np.uint8)
        bits = np.packbits(np.pad(more, (0, -len(more) % 512)), bitorder="little")
        marks = np.bitwise_count(bits.view("<u8")).reshape(-1, 8).sum(axis=1, dtype=np.int64)
        levels.append((len(low), np.pad(low, (0, -len(low) % 8)).tobytes() + bits.tobytes() + np.concatenate(([0], np.cumsum(marks))).astype("<i8").tobytes()))
        rest = rest[more] >> 8
        if not len(rest):
            break
    head = np.array([len(doc_ids), len(ids), len(levels), *(n for n, _ in levels)], "<i8")
    return b"".join([MAGIC, head.tobytes(), doc_ids.astype("<i8").tobytes(), np.concatenate(([0], ends)).astype("<i8").tobytes(), *(b for _, b in levels)])


class TokenFile:
    """Reader of one file: documents, token ranges and single tokens."""

    def __init__(self, content: bytes) -> None:
        if content[:8] != MAGIC:
            raise ValueError("not a token file")
        docs, self.size, levels = np.frombuffer(content, "<i8", 3, 8).tolist()
        sizes = np.frombuffer(content, "<i8", levels, 32).tolist()
        at = 32 + 8 * levels
        self.doc_ids = np.frombuffer(content, "<i8", docs, at)
        self.starts = np.frombuffer(content, "<i8", docs + 1, at + 8 * docs)
        at += 8 * (2 * docs + 1)
        self.levels = []
        for n in sizes:
            blocks = -(-n // 512)
            low = np.frombuffer(content, np.uint8, n, at)
            at += n + -n % 8
            bits = np.frombuffer(content, "<u8", 8 * blocks, at)
            self.levels.append((low, bits, np.frombuffer(content, "<i8", blocks + 1, at + 64 * blocks)))
            at += 64 * blocks + 8 * (blocks + 1)

    def token(self, i: int) -> int:
        """Id at position ``i``: one byte and at most one rank lookup for each level."""
        value = 0
        for k, (low, bits, directory) in enumerate(self.levels):
            value |= int(low[i]) << (8 * k)
            word, bit = divmod(i, 64)
            if not int(bits[word]) >> bit & 1:
                break
            before = int(np.bitwise_count(bits[word // 8 * 8 : word]).sum()) + (int(bits[word]) & ((1 << bit) - 1)).bit_count()
            i = int(directory[i // 512]) + before
        return value

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` to before ``stop``."""
        out, at = np.zeros(stop - start, np.uint32), np.arange(stop - start)
        for k, (low, bits, directory) in enumerate(self.levels):
            out[at] |= low[start:stop].astype(np.uint32) << np.uint32(8 * k)
            first = start // 512
            marks = np.unpackbits(bits[first * 8 : -(-stop // 512) * 8].view(np.uint8), bitorder="little")
            more = marks[start - first * 512 : stop - first * 512].astype(bool)
            start, at = int(directory[first]) + int(marks[: start - first * 512].sum()), at[more]
            stop = start + len(at)
            if not len(at):
                break
        return out


def write_tokens(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, folder: str | None = None,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the ids of all texts in ascending id order; returns a manifest with a row for each file.

    Every text is followed by ``end_id``, so a null or empty text takes one id. Rows with a null id come
    first and repeated ids stay next to each other. The manifest has ``path``, ``first_doc``, ``docs``,
    ``ids`` and ``start``, the ids in all files before it. An empty table writes no file. Without
    ``folder``, files go to the shared checkpoint folder. Each attempt of a task writes a file of its own;
    only those in the manifest count.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    target = folder or scratch_path(spark, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, keys, parts = word_encoder(path), [], []
        end = np.array([end_id], "<u4").tobytes()
        for batch in arrays.slices(batches, "text", chunks.SLICE_BYTES):
            keys += batch.column("id").to_pylist()
            parts += [ids + end for ids in encoder.encode(batch.column("text"))]
        if not keys:
            return
        ends = np.cumsum([len(p) // 4 for p in parts])
        ids = np.frombuffer(b"".join(parts), "<u4")
        del parts
        known = np.array([np.iinfo(np.int64).min if k is None else k for k in keys], np.int64)
        uri = files.new_name(target, ".dac")
        store, name = files.open_store(uri)
        store.create_dir(name.rpartition("/")[0], recursive=True)
        with store.open_output_stream(name) as out:
            out.write(pack(known, ends, ids))
        yield pa.RecordBatch.from_pylist([{"path": uri, "first_doc": int(known[0]), "docs": len(keys), "ids": len(ids)}])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    manifest = ordered.mapInArrow(write, "path string, first_doc long, docs long, ids long").checkpoint()
    # One row for each file, so a single ordered window is small.
    before = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_tokens(manifest: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids before the document) and ``tokens`` (packed 32-bit ids) from written files."""
    ensure_importable(manifest.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, name = files.open_store(row["path"])
                with store.open_input_file(name) as source:
                    known = TokenFile(source.read())
                for at in range(0, len(known.doc_ids), 500):
                    starts = known.starts[at : at + 501]
                    ids = known.tokens(int(starts[0]), int(starts[-1]))
                    cut = (starts - starts[0]).tolist()
                    keys = [None if k == np.iinfo(np.int64).min else k for k in known.doc_ids[at : at + 500].tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys, pa.int64()), pa.array(starts[:-1] + row["start"]), pa.array([ids[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary())],
                        ["doc_id", "start", "tokens"],
                    )

    # A task for each file: the manifest is small, so without a number Spark would read all in one task.
    spread = manifest.select("path", "start").repartition(max(1, manifest.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, tokens binary")
