"""Benchmark windows against a search by slices of word lists."""

import re

import numpy as np

from tidepool.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def slow_hits(text, items, length=10):
    words, hit, found = words_of(text), set(), set()
    for item, t in items:
        own = words_of(t)
        windows = [own[i : i + length] for i in range(max(1, len(own) - length + 1))] if own else []
        for w in windows:
            for i in range(len(words) - len(w) + 1):
                if words[i : i + len(w)] == w:
                    hit.update(range(i, i + len(w)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def made_rows():
    rng = np.random.default_rng(3)
    word = lambda n: [f"v{k}" for k in rng.integers(0, 60, n)]
    items = [(i, " ".join(word(25))) for i in range(8)] + [(20, "Short, one"), (21, ""), (22, None), (23, "é è"), (3, "again " * 12)]
    docs = []
    for d in range(60):
        own = word(80)
        if d % 3 == 0:
            passage = (items[d % 8][1] or "").split()[5 : 5 + int(rng.integers(8, 20))]
            own[40:40] = passage
        docs.append((d, ("," if d % 2 else " ").join(own).upper()))
    docs += [(100, None), (101, ""), (102, "short...ONE"), (103, "x é-è y"), (104, "again " * 30), (104, "again " * 30), (105, "!!")]
    return docs, items


def test_hits_match_brute_force(spark):
    docs, items = made_rows()
    frame = spark.createDataFrame([(*r, "extra") for r in docs], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in decontaminate.find_passages(frame, bench).collect())
    assert got == sorted((d, *slow_hits(t, items)) for d, t in docs)
    clean = decontaminate.decontaminate(frame, bench)
    assert clean.schema == frame.schema
    assert sorted(r.doc_id for r in clean.collect()) == sorted(d for d, t in docs if not slow_hits(t, items)[1])


def test_passages_are_cut_and_the_rest_stays(spark):
    bench = spark.createDataFrame([(1, "one two three"), (2, "zwölf äpfel")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Ä start. One, TWO three! end; zwölf Äpfel"), (2, "a zwölf äpfel"), (3, None), (4, "two three")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in decontaminate.decontaminate(docs, bench, remove="passages").collect()}
    assert got == {1: "Ä start. ! end; zwölf Äpfel", 2: "a ", 3: None, 4: "two three"}


def test_empty_tables(spark):
    docs, items = made_rows()
    none = spark.createDataFrame([], "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert decontaminate.decontaminate(frame, none).count() == len(docs)
    assert decontaminate.find_passages(frame.limit(0), none).collect() == []
