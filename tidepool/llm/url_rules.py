"""Allow and block lists for URLs, matched in one trie over reversed host labels and path segments."""

from __future__ import annotations

import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import ensure_importable

#: Rule text that may be broadcast as a trie; a longer list is joined instead.
MAX_TRIE_BYTES = 8 << 20
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null and for text without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, _PARTS, k), F.lit("")) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


class UrlTrie:
    """Rules as a trie: host labels from the last to the first, then path segments.

    Edges lie in one flat dictionary, so neither long hosts nor deep paths nest anything. A rule ends at the
    node of its last whole segment with the rest of its path, which may stop inside a segment.
    """

    def __init__(self, rules: list[tuple[str, str]]) -> None:
        self.edges: dict[tuple[int, str], int] = {}
        self.ends: dict[tuple[int, str], int] = {}
        self.sizes: dict[int, set[int]] = {}
        self.weights = [(len(host) + len(path), len(host)) for host, path in rules]
        for number, (host, path) in enumerate(rules):
            node = 0
            *segments, rest = path.split("/")
            for piece in (*reversed(host.split(".")), "/", *segments):
                node = self.edges.setdefault((node, piece), len(self.edges) + 1)
            self.ends[node, rest] = number
            self.sizes.setdefault(node, set()).add(len(rest))

    def path_nodes(self, host: str) -> list[int]:
        """Where the paths of a host and of the domains above it begin."""
        node, found = 0, []
        for label in reversed(host.split(".")):
            node = self.edges.get((node, label))
            if node is None:
                break
            if (start := self.edges.get((node, "/"))) is not None:
                found.append(start)
        return found

    def longest(self, nodes: list[int], path: str) -> int | None:
        """Number of the longest rule that fits a path below ``path_nodes``."""
        found = []
        for node in nodes:
            at = 0
            while node is not None:
                found += [n for size in self.sizes.get(node, ()) if (n := self.ends.get((node, path[at : at + size]))) is not None]
                stop = path.find("/", at)
                node = None if stop < 0 else self.edges.get((node, path[at:stop]))
                at = stop + 1
        return max(found, key=self.weights.__getitem__, default=None)


def _clean(rules: DataFrame) -> DataFrame:
    """One row for each host and path; ``block`` wins over ``allow``."""
    host = F.translate("host", string.ascii_uppercase, string.ascii_lowercase).alias("host")
    known = rules.where(F.col("verdict").isin("allow", "block") & F.col("host").isNotNull() & F.col("path").isNotNull())
    return known.select(host, "path", "verdict").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))


def _by_trie(urls: DataFrame, rules: DataFrame) -> DataFrame:
    rows = [tuple(r) for r in rules.collect()]
    shared = urls.sparkSession.sparkContext.broadcast((UrlTrie([r[:2] for r in rows]), pa.array([h + p for h, p, _ in rows], pa.string()), pa.array([v for *_, v in rows], pa.string())))

    @F.arrow_udf("rule string, verdict string")
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        trie, names, verdicts = shared.value
        coded = hosts.dictionary_encode()
        starts = [trie.path_nodes(h) for h in coded.dictionary.to_pylist()]
        found = pa.array([trie.longest(starts[h], p) if starts[h] else None for h, p in zip(coded.indices.to_pylist(), paths.to_pylist())], pa.int64())
        return pa.StructArray.from_arrays([names.take(found), verdicts.take(found)], ["rule", "verdict"])

    return urls.withColumn("__found", judge("__host", "__path"))


def _by_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The same result for lists of any length: distinct URLs meet the rules on a domain and a folder of theirs."""
    folder = F.regexp_extract("path", "(?s)^.*/", 0)
    rules = rules.select(F.col("host").alias("domain"), folder.alias("folder"), F.col("path").alias("start"), "verdict")
    labels, depth = rules.agg(F.max(F.size(F.split("domain", r"\."))), F.max(F.length("folder") - F.length(F.translate("folder", "/", "")))).first()
    pairs = urls.select("__host", "__path").distinct()
    slashes = F.length("__path") - F.length(F.translate("__path", "/", ""))
    dots = F.length("__host") - F.length(F.translate("__host", ".", ""))
    keys = pairs.withColumn("k", F.explode(F.sequence(F.lit(1), F.least(F.lit(labels), dots + 1)))).withColumn("domain", F.expr("substring_index(__host, '.', -k)"))
    keys = keys.withColumn("k", F.explode(F.sequence(F.lit(0), F.least(F.lit(depth), slashes))))
    keys = keys.withColumn("folder", F.when(F.col("k") == 0, "").otherwise(F.concat(F.expr("substring_index(__path, '/', k)"), F.lit("/"))))
    fits = keys.join(rules, ["domain", "folder"]).where(F.col("__path").startswith(F.col("start")))
    weight = F.struct(F.length("domain") + F.length("start"), F.length("domain"))
    best = fits.groupBy("__host", "__path").agg(F.max_by(F.struct(F.concat("domain", "start").alias("rule"), "verdict"), weight).alias("__found"))
    return urls.join(best, ["__host", "__path"], "left")


def _matched(pages: DataFrame, rules: DataFrame, url_column: str) -> DataFrame:
    """Adds ``__host``, ``__path`` and ``__found``: rule and verdict of the longest rule that fits."""
    ensure_importable(pages.sparkSession)
    host, path = host_and_path(F.col(url_column))
    urls, rules = pages.withColumns({"__host": host, "__path": path}), _clean(rules)
    size = rules.agg(F.sum(F.octet_length("host") + F.octet_length("path"))).first()[0] or 0
    return (_by_trie if size <= MAX_TRIE_BYTES else _by_join)(urls, rules)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for the URL of every page.

    ``rules`` has ``verdict`` (``allow`` or ``block``), ``host`` and ``path``; rows with a null or another
    verdict are left out. A rule fits its host and all subdomains if the path starts with its own. The longest
    rule wins, of equally long ones that with the longer host, and ``block`` if both lists hold it. Where none
    fits, ``rule`` is null and the verdict is ``default``; so it is for null and empty URLs and with an empty
    list. Repeated pages come back repeatedly, an empty table gives none. Lists up to ``MAX_TRIE_BYTES``
    are broadcast as a trie, longer ones are joined.
    """
    found = _matched(pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url")), rules, "url")
    verdict = F.coalesce("__found.verdict", F.lit(default))
    return found.select("page_id", F.col("__host").alias("host"), F.col("__path").alias("path"), F.col("__found.rule").alias("rule"), verdict.alias("verdict"))


def allowed_pages(pages: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url") -> DataFrame:
    """The pages that :func:`judge_urls` allows, with their columns as they are."""
    found = _matched(pages, rules, url_column).where(F.coalesce("__found.verdict", F.lit(default)) == "allow")
    return found.select(*(F.col(f"`{c}`") for c in pages.columns))
