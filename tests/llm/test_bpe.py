"""Byte-level BPE against a published encoder on the same rank file."""

import os

import numpy as np
import pyarrow as pa
import tiktoken

from tidepool.llm import bpe, chunks

TEXTS = [
    "Hello world, it's 2024!  Two spaces\n\nand lines \n next\t tab", None, "", " ", "   ", "a", " a", "a ", "\n a", "é è ü 漢字 😀😀 𝔘𝔫𝔦", "don't we'll I'D they've",
    "the " * 20000, "x" * 700, "aaaa aaaaaaa aaa", "<|endoftext|> <|end", "no break em line", "tab\t\tx  \r\n y", "\x1c \x1d fs", "1234567890 ½ ² Ⅷ", "=====----- !!??", "thntreor ingtheation ththth eaonor",
]


def plain():
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return tiktoken.Encoding("plain", pat_str=chunks.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_odd_texts(spark):
    known = plain()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], None)], "doc_id long, text string, tokens string")
    rows = bpe.decode(bpe.encode(docs)).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.tokens, "<u4").tolist() == known.encode_ordinary(text), text[:40]
        assert bytes(row.decoded) == text.encode()


def test_documents(spark, sf001):
    known = plain()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in bpe.encode(docs).collect():
        assert np.frombuffer(row.tokens, "<u4").tolist() == known.encode_ordinary(texts[row.doc_id])


def test_a_million_letters_without_a_space():
    word = "".join(np.random.default_rng(8).choice(list("thera"), 1_000_000))
    ranks = bpe.read_ranks(bpe.rank_file(None))
    assert bpe.merge_word(word[:3000].encode(), ranks) == plain().encode_ordinary(word[:3000])
    ids = bpe.merge_word(word.encode(), ranks)
    pieces = {rank: token for token, rank in ranks.items()}
    assert b"".join(pieces[i] for i in ids) == word.encode() and ids == plain().encode_ordinary(word)


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(chunks, "REMEMBERED", 5)
    encoder, known = bpe.encoder(bpe.rank_file(None)), plain()
    for texts in (TEXTS, TEXTS[::-1], TEXTS[3:9]):
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(pa.array(texts, pa.string()))] == [known.encode_ordinary(t or "") for t in texts]


def test_empty_table(spark):
    assert bpe.decode(bpe.encode(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
