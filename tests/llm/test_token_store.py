"""Token files against the ids of whole texts."""

import os

import numpy as np
from tokenizers import Tokenizer

from tests.llm.test_bpe import TEXTS
from tidepool.llm import token_store


def test_random_access_equals_the_ids():
    rng = np.random.default_rng(5)
    for n in (1, 63, 512, 513, 5000):
        ids = (2 ** rng.uniform(0, 26, n)).astype(np.uint32)
        ends = np.array([n // 3, n])
        file = token_store.TokenFile(token_store.pack(np.array([4, 9]), ends, ids))
        assert [file.token(i) for i in range(n)] == ids.tolist()
        for a, b in [(0, n), (n // 3, n), (n // 2, n // 2), (n - 1, n)]:
            assert file.tokens(a, b).tolist() == ids[a:b].tolist()
        assert file.doc_ids.tolist() == [4, 9] and file.starts.tolist() == [0, *ends]


def test_files_hold_every_text_in_order(spark, scratch):
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    known.encode_special_tokens = True
    rows = [(1000 - i, t, 7) for i, t in enumerate(TEXTS)] + [(1000, TEXTS[0], 8), (None, "no id", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(3)
    got = sorted(token_store.read_tokens(token_store.write_tokens(docs, folder=scratch)).collect(), key=lambda r: r.start)
    want = sorted(((d, t) for d, t, _ in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in got] == [d for d, _ in want]
    at = 0
    for row, (_, text) in zip(got, want):
        ids = known.encode(text or "", add_special_tokens=False).ids + [2]
        assert row.start == at and np.frombuffer(row.tokens, "<u4").tolist() == ids
        at += len(ids)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_store.read_tokens(token_store.write_tokens(docs)).collect() == []
