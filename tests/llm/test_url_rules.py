"""URL rules against a plain search through the list, by trie and by join."""

import random

import pytest

from tidepool.llm import url_rules

RULES = [
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.Example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/es"),
    ("allow", "net", "/es"), ("block", "a.b.org", "/x/y/z"), ("allow", "org", "/x/y/zz"), ("block", "io", ""), (None, "null.com", "/"), ("other", "com", "/en/"), ("block", None, "/"),
]
URLS = [
    None, "", "no url", "http://", "HTTP://WWW.EXAMPLE.COM/en/1?x=/de/", "http://m.example.com/en/", "http://example.com/en", "http://com", "http://com/",
    "http://notexample.com/en/", "https://a.net/es/1", "https://a.net/esp", "https://a.net/fr#/es/", "x://a.b.org/x/y/zz/1", "x://c.a.b.org/x/y/z", "x://b.org/x/y/zzz",
    "http://a.io", "http://a.io?q", "http://io:80/", "http://.com/", "a://b://com/", "http://é.COM/É", "http://" + "a." * 3000 + "com/" + "b/" * 3000, "http://com./",
]


def expected(url, default="allow"):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        rest = rest[: min([rest.find(c) for c in "?#" if c in rest] or [len(rest)])]
        host, slash, path = rest.partition("/")
        host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fits = [(len(h) + len(p), len(h), v == "block", h.lower() + p, v) for v, h, p in RULES
            if v in ("allow", "block") and h is not None and ("." + host).endswith("." + h.lower()) and path.startswith(p)]
    best = max(fits, default=(0, 0, 0, None, default))
    return host, path, best[3], best[4]


@pytest.mark.parametrize("limit", [url_rules.MAX_TRIE_BYTES, 0])
def test_longest_rule_wins(spark, monkeypatch, limit):
    monkeypatch.setattr(url_rules, "MAX_TRIE_BYTES", limit)
    choose = random.Random(5)
    made = ["http://" + ".".join(choose.choices(["a", "b", "www", "example", "com", "net", "org"], k=choose.randint(1, 4))) + "/" + "/".join(choose.choices(["en", "es", "x", "y", "z", "zz"], k=choose.randint(0, 4))) for _ in range(300)]
    urls = [*URLS, *URLS[:3], *made]
    pages = spark.createDataFrame([(i if i else None, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, rule string, host string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    got = {r.page_id or 0: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules, default="block").collect()}
    assert got == {i: expected(u, "block") for i, u in enumerate(urls)}
    kept = url_rules.allowed_pages(pages, rules)
    assert kept.columns == pages.columns
    assert sorted(r.page_id or 0 for r in kept.collect()) == [i for i, u in enumerate(urls) if expected(u)[3] == "allow"]


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    assert url_rules.judge_urls(pages.limit(0), rules).collect() == []
    assert [tuple(r) for r in url_rules.judge_urls(pages, rules.limit(0)).collect()] == [(1, "a.com", "/", None, "allow")]
