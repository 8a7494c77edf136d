"""SimHash fingerprints, trie links and groups against brute force."""

import numpy as np
import pytest
import xxhash

from tidepool.llm import simhash
from tidepool.llm.components import connected_components


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(fingerprints, max_bits):
    """Smallest id reachable from each id."""
    group = {i: i for i, _ in fingerprints}
    changed = True
    while changed:
        changed = False
        for i, a in fingerprints:
            for j, b in fingerprints:
                if (a ^ b).bit_count() <= max_bits and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_fingerprints_match_a_plain_count():
    for text in ["", " \n", "One", "one two", "a b c", "A b  C\td e", "é É Ünï x y", "la " * 5000, "w\x0bx\x0cy z"]:
        assert simhash.fingerprint(text.encode()) == slow_fingerprint(text), text[:20]


@pytest.mark.parametrize("budget", [0, 1, 3, 5])
def test_trie_walk_finds_every_near_pair(budget):
    rng = np.random.default_rng(budget)
    base = rng.integers(0, 2**63, 300, dtype=np.uint64)
    near = base[rng.integers(0, 300, 900)]
    for _ in range(4):
        near ^= np.uint64(1) << rng.integers(0, 64, 900, dtype=np.uint64)
    values = np.unique(np.concatenate([base, near, np.arange(50, dtype=np.uint64)]))
    found = {(int(a), int(b)) for i, j in simhash.trie_pairs(values, 0, 63, 0, budget) for a, b in zip(i, j)}
    i, j = np.triu_indices(len(values), 1)
    near = np.bitwise_count(values[i] ^ values[j]) <= budget
    assert found == set(zip(i[near].tolist(), j[near].tolist()))


def test_groups_match_brute_force(spark):
    rng = np.random.default_rng(1)
    words = [f"w{k}" for k in range(400)]
    texts = []
    for _ in range(40):
        own = [words[k] for k in rng.integers(0, 400, 120)]
        texts.append(" ".join(own))
        for _ in range(int(rng.integers(0, 5))):
            own = list(own)
            own[int(rng.integers(0, 120))] = "changed"
            texts.append(" ".join(own))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    rows += [(1000, None, "x"), (1001, "", None), (1002, " \n ", "x"), (1003, texts[3], "x"), (1003, texts[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = sorted(tuple(r) for r in simhash.near_duplicates(docs).collect())
    fps = [(i, slow_fingerprint(t)) for i, t, _ in rows]
    group = slow_groups(fps, 3)
    assert got == sorted((i, f"{f:016x}", group[i]) for i, f in fps)
    assert len({g for _, _, g in got}) < len(texts)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, _, g in got})


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []
    assert simhash.keep_one_per_group(docs).collect() == []
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (None, "other words here now")], "doc_id long, text string")
    assert {r.fingerprint: r.component_id for r in simhash.near_duplicates(docs).collect()} == {
        f"{slow_fingerprint('a b c d'):016x}": 7, f"{slow_fingerprint('other words here now'):016x}": None}
    assert simhash.keep_one_per_group(docs).count() == 3


def test_components_of_long_chains(spark):
    chain = [(k, k + 1) for k in range(100, 160)] + [(5, 9), (9, 5), (7, 9), (4, 4)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "src long, dst long")).collect()}
    assert got == {**{k: 100 for k in range(101, 161)}, 9: 5, 7: 5}
