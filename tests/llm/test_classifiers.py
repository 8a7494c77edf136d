"""Held-out accuracy of the quality and language models, and odd rows."""

import numpy as np
import pyarrow as pa
import pytest

from tidepool.llm import language, quality, queries


def test_held_out_languages(spark, sf001):
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = [r for r in queries.document_languages(spark, sf001).collect()]
    assert len(rows) == len(known) and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and known[r.doc_id]]
    assert sum(r.lang_pred == known[r.doc_id] for r in held) >= 0.97 * len(held)


def test_held_out_quality(spark, sf001):
    known = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = queries.document_quality(spark, sf001).collect()
    held = [r for r in rows if r.held_out and r.doc_id in known]
    assert sum(r.predicted == known[r.doc_id] for r in held) >= 0.95 * len(held)


ODD = [(1, None), (2, ""), (3, " \n"), (4, "12 34 !!"), (5, "der " * 30000), (5, "der " * 30000), (None, "und das"), (6, "É"), (7, "漢字 text")]


def test_odd_texts(spark):
    texts = ["the cat and the dog are here", "of the and to in that", "der hund und die katze", "ein mann und das haus"] * 5
    kernel = language.fit(texts, ["en", "en", "de", "de"] * 5)
    docs = spark.createDataFrame([(*r, "x", None) for r in ODD], "doc_id long, text string, label string, n_chars long")
    rows = language.with_languages(docs, kernel).collect()
    assert [r.lang_pred for r in rows][:6] == ["und"] * 4 + ["de"] * 2 and rows[6].lang_pred == "de"
    assert rows[0].score == 0 and len(rows) == len(ODD)
    labels = spark.createDataFrame([(5, 1), (4, 0), (None, 1), (2, None), (99, 0)], "doc_id long, quality int")
    scored = quality.with_scores(docs, quality.train(docs, labels)).collect()
    assert len(scored) == len(ODD) and all(0 <= r.score <= 1 for r in scored)
    with pytest.raises(ValueError):
        language.with_languages(docs, kernel, name_column="label")


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "a text", None, 6)], "doc_id long, text string, lang string, n_chars long")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert language.with_languages(docs, language.train(docs)).first().lang_pred == "und"
    assert quality.with_scores(docs, quality.train(docs, none)).first().score == 0.5
    assert quality.with_scores(docs.limit(0), quality.train(docs, none)).collect() == []


def test_all_texts_count(spark):
    # Texts made up for this test: most of each language are alike, and the languages share most words.
    texts = [(f"the {'cat' if k % 7 else 'rat'} sat on mat {k}", "en") for k in range(700)] + [(f"the {'kat' if k % 5 else 'rat'} zat op mat {k}", "nl") for k in range(400)]
    docs = spark.createDataFrame(texts, "text string, lang string").repartition(3)
    kernel = language.train(docs)
    own = np.array([kernel.languages.index(x) for _, x in texts])
    sums = language._sums(kernel, pa.array([t for t, _ in texts]), own, 1 / np.bincount(own))
    assert np.allclose(kernel.weights, language._solved(kernel, sums).weights, atol=1e-3)
    few = language._sums(kernel, pa.array([t for t, _ in texts[:300] + texts[700:1000]]), own[[*range(300), *range(700, 1000)]], np.full(2, 1 / 300))
    assert not np.allclose(kernel.weights, language._solved(kernel, few).weights, atol=1e-3)
    assert 0 < language.limit(docs) < 1


def test_linear_time_score_equals_all_pairs():
    rng = np.random.default_rng(1)
    texts = pa.array(["one two two", "three", ""])
    words, dense = quality.word_features(texts), quality.structure(texts, [])
    size = (1 << quality.WORD_BITS) + dense.shape[1]
    w, v = rng.normal(size=size) * 0.1, rng.normal(size=(size, quality.FACTORS)) * 0.1
    machine = quality.Machine(0.2, w, v, dense.mean(axis=0), dense.std(axis=0) + 1)
    for i, got in enumerate(quality.score(machine, words, dense)):
        x = np.zeros(size)
        x[words.columns[words.first[i] : words.first[i + 1]]] = words.values[words.first[i] : words.first[i + 1]]
        x[1 << quality.WORD_BITS :] = (dense[i] - machine.mean) / machine.deviation
        pairs = np.triu((v @ v.T) * np.outer(x, x), 1).sum()
        assert got == pytest.approx(1 / (1 + np.exp(-(0.2 + w @ x + pairs))))
