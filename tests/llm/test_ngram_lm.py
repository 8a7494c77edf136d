"""The n-gram model against plain counts, and mixture weights against their likelihood."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import ngram_lm


def rows_made():
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(f"w{int(k)}" for k in rng.zipf(1.4, 60) % 300), int(rng.integers(0, 3))) for i in range(200)]
    return rows + [(300, None, 0), (301, "", 1), (302, "W1  w2\tw1\x0bÉ", 0), (303, "w1 w2 " * 3000, 2), (303, "w1 w2 " * 3000, 2), (None, "w1", 0)]


def test_counts_and_probabilities(spark, monkeypatch):
    monkeypatch.setattr(ngram_lm, "BLOCK_BYTES", 5000)
    rows = rows_made()
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(3)
    got = ngram_lm.score_texts(docs, F.col("part")).collect()
    tokens = {(i, t): ["".join(c.lower() if c < "a" else c for c in w) for w in (t or "").split()] + [None] for i, t, _ in rows}
    count = Counter(w for i, t, p in rows if p for w in tokens[i, t])
    total, kinds = sum(count.values()), len(count)
    want = sorted((i or -1, len(ws), sum(count[w] > 0 for w in ws), round(sum(math.log10((count[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in ws), 6)) for i, t, _ in rows for ws in [tokens[i, t]])
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    assert {r.train_tokens for r in got} == {total}
    by = {r.doc_id: r for r in got}
    assert all(r.score < 0 for r in got)
    assert by[303].score > by[303].base_score  # its word pairs are frequent


def test_weights_reach_the_best_likelihood():
    bins = np.array([[3, 281, 221, 60], [3, 0, 241, 30], [3, 0, 0, 10]])
    weights = ngram_lm.mixture_weights(bins, 1e-4, rounds=2000)
    assert weights.sum(axis=1) == pytest.approx(1)
    assert (weights[5] == pytest.approx(weights[3]))
    share = lambda b: 10.0 ** ((b - 1) / ngram_lm.BINS - ngram_lm.DECADES) if b else 0.0
    likelihood = lambda w: sum(n * math.log(w[0] * share(a) + w[1] * share(b) + w[2] * 1e-4) for _, a, b, n in bins.tolist())
    best = max(likelihood((a, b, 1 - a - b)) for a in np.arange(0.01, 1, 0.01) for b in np.arange(0.01, 0.995 - a, 0.01))
    assert likelihood(weights[3]) >= best - 1e-6


def test_empty_table_and_no_training(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_lm.score_texts(docs, F.lit(1)).collect() == []
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert ngram_lm.score_texts(docs, F.lit(0)).first().train_tokens == 0
