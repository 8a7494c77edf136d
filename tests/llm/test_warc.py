"""Archives read back, revisits and selected reads."""

import gzip

from tidepool.llm import files, warc


def test_round_trip(spark, scratch):
    rows = [(5, "http://a/é x", "<p>é</p>"), (3, None, "<p>é</p>"), (9, "http://b", None), (2, "http://c\r\nX: y", ""), (7, "u", "x" * 300_000), (7, "u", "x" * 300_000), (None, "n", "<p>é</p>"), (8, "v", "\r\n\r\n")]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, offset int")
    index = warc.write_archives(pages, folder=scratch)
    got = sorted(warc.read_archives(index).collect(), key=lambda r: (r.page_id or -1, r.record_type))
    first = {"<p>é</p>": 3, "": 2, "x" * 300_000: 7, "\r\n\r\n": 8}
    want = sorted(((i, len((h or "").encode()), warc.payload_digest((h or "").encode()), None if first[h or ""] == i else first[h or ""]) for i, _, h in rows), key=lambda r: r[0] or -1)
    assert [(r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in got] == want
    assert all((r.record_type == "revisit") == (r.refers_to is not None) == (r.payload is None) for r in got)
    one = index.where("page_id = 5").first()
    member = gzip.decompress(files.read_range(one.path, one.offset, one.length))
    assert member.startswith(b"WARC/1.1\r\nWARC-Type: revisit\r\n") and b"WARC-Target-URI: http://a/%C3%A9%20x\r\n" in member
    chosen = warc.read_archives(index.where("url = 'v' OR page_id = 2")).collect()
    assert {(r.page_id, bytes(r.payload)) for r in chosen} == {(8, b"\r\n\r\n"), (2, b"")}
    small = warc.write_archives(pages, folder=scratch, min_revisit_bytes=5)
    assert small.where("page_id = 9").first().record_type == "response"


def test_ranges_join_close_records():
    row = lambda path, at, size: {"path": path, "offset": at, "length": size}
    rows = [row("a", 0, 10), row("a", 10, 5), row("a", 1000, 5), row("a", 10**6, 7), row("b", 0, 3)]
    assert [(p, a, b, len(r)) for p, a, b, r in warc.joined_ranges(rows)] == [("a", 0, 1005, 3), ("a", 10**6, 10**6 + 7, 1), ("b", 0, 3, 1)]


def test_empty_table(spark):
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).collect() == []
