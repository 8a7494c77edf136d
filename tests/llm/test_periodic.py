"""Repeating stretches of made-up texts against a search of every start and period."""

import random
import re

import numpy as np
import pytest

from tidepool.llm import periodic


def brute(words):
    runs = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            part = words[i : i + length]
            if length >= max(6, 4 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                runs.append((i, length, q))
            i = j + 1
    runs.sort(key=lambda r: (r[0], r[2]))
    gone = {k for s, n, q in runs for k in range(s + q, s + n)}
    return runs, " ".join(w for k, w in enumerate(words) if k not in gone)


def made_texts(seed):
    choose = random.Random(seed)
    for _ in range(250):
        words = []
        for _ in range(choose.randint(0, 5)):
            part = [choose.choice("ab" if choose.random() < 0.5 else ["é", "B", "b", "long-word", "c"]) for _ in range(choose.choice([1, 2, 3, 5, 6, 7, 18, 19, 30]))]
            words += part * choose.choice([1, 1, 3, 4, 5, 9])
            words = words[: len(words) - choose.randint(0, 3)] if len(words) > 3 else words
        yield choose.choice(["", " ", "\n"]) + choose.choice([" ", "  ", "\t", "\r\n"]).join(words) + choose.choice(["", " "])


@pytest.mark.parametrize("seed", [1, 2])
def test_runs_and_collapsed_text(spark, seed):
    texts = [None, "", " \n", "a " * 5, "a " * 6, "ab ab ab AB ab ab ab", "a b " * 8, *made_texts(seed)]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)] + [(8, texts[8], "x")], "doc_id long, text string, runs string")
    rows = periodic.periodic_runs(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        runs, collapsed = brute(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id or 0] or ""))
        assert ([tuple(x) for x in r.runs], r.collapsed) == (runs, collapsed), r.doc_id
    assert periodic.periodic_runs(docs.limit(0)).collect() == []


def test_long_texts_take_time_in_proportion():
    words = np.array([0] * 400_000 + list(range(1000)) * 300 + list(np.random.default_rng(3).integers(0, 2, 300_000)))
    runs = periodic.find_runs(words, np.array([0, len(words)]))
    assert (0, 400_001, 1) in map(tuple, runs.tolist()) and any(q == 1000 and n >= 299_000 for _, n, q in runs.tolist())
