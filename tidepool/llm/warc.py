"""WARC archives with an index: records are found first, then read in joined byte ranges.

Every record is a gzip member of its own, so its byte range alone can be read. The index has a row for each
record and is all that is needed to pick records by URL, digest or page.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm import arrays, files
from tidepool.session import checkpoint_root, ensure_importable, scratch_path

INDEX = "page_id long, url string, digest string, record_type string, refers_to long, path string, offset long, length long"
#: Archives are closed once they are this large.
ARCHIVE_BYTES = 256 << 20
#: Records of one read lie in the same stretch of a file; smaller gaps between them are read along.
STRETCH_BYTES, GAP_BYTES = 8 << 20, 64 << 10


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record: a response with its payload, or a revisit with headers only."""
    digest = payload_digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = _record_id(refers_to, digest)
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 5, mtime=0)


def parse_record(member: bytes) -> tuple[dict[str, str], int, bytes]:
    """Fields of a record, the payload length that its HTTP headers state, and the payload it holds."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    stated = next(int(x[16:]) for x in http.decode().split("\r\n") if x.startswith("Content-Length: "))
    return fields, stated, payload


def write_archives(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 0, date: str | None = None,
                   id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Write a record for each page and return the index (see ``INDEX``), written before anything is read.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest id is the
    response and the others revisit it. Null html is an empty payload; repeated rows of the smallest id
    are responses each; a page with a null id revisits its copy if that has an id. Without ``folder`` the
    archives go to the shared checkpoint folder.
    """
    spark = pages.sparkSession
    ensure_importable(spark)
    checkpoint_root(spark)
    target = folder or scratch_path(spark, "warc")
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"), F.coalesce(html_column, F.lit("")).alias("html"))
    rows = rows.withColumn("key", F.sha1("html"))
    # Written out, so that the join deals both sides anew and can split a payload with very many copies.
    first = rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("key").agg(F.min("page_id").alias("first")).checkpoint()
    revisit = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = rows.join(first, "key", "left").select("page_id", "url", "html", revisit.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, uri, at = None, "", 0
        for batch in arrays.slices(batches, "html", 8 << 20):
            found = []
            for page in batch.to_pylist():
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    uri, at = files.new_name(target, ".warc.gz"), 0
                    store, name = files.open_store(uri)
                    store.create_dir(name.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(name, compression=None)
                payload = page.pop("html").encode()
                record = make_record(page["page_id"], page["url"], payload, page["refers_to"], date)
                out.write(record)
                kind = "response" if page["refers_to"] is None else "revisit"
                found.append(page | {"digest": payload_digest(payload), "record_type": kind, "path": uri, "offset": at, "length": len(record)})
                at += len(record)
            yield pa.RecordBatch.from_pylist(found, SCHEMA)
        if out is not None:
            out.close()

    return rows.mapInArrow(write, INDEX).checkpoint()


SCHEMA = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in (x.split() for x in INDEX.split(", "))])


def joined_ranges(rows: list[dict]) -> Iterator[tuple[str, int, int, list[dict]]]:
    """Byte ranges (path, start, stop) that cover sorted index rows, with the rows in each."""
    group: list[dict] = []
    stop = 0
    for row in rows:
        if group and (row["path"] != group[0]["path"] or row["offset"] > stop + GAP_BYTES or row["offset"] + row["length"] > group[0]["offset"] + 2 * STRETCH_BYTES):
            yield group[0]["path"], group[0]["offset"], stop, group
            group = []
        group.append(row)
        stop = max(stop, row["offset"] + row["length"]) if len(group) > 1 else row["offset"] + row["length"]
    if group:
        yield group[0]["path"], group[0]["offset"], stop, group


def read_archives(index: DataFrame) -> DataFrame:
    """Records of the index rows, all or selected ones, read back from the archives.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes`` and ``payload_digest`` (of the
    full payload) and ``payload``, null for revisits. A payload that doesn't match its digest is an error.
    """
    ensure_importable(index.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, stop, rows in joined_ranges(batch.to_pylist()):
                content = files.read_range(path, start, stop - start)
                found = []
                for row in rows:
                    at = row["offset"] - start
                    fields, size, payload = parse_record(content[at : at + row["length"]])
                    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
                    if kind == "response" and payload_digest(payload) != digest:
                        raise OSError(f"damaged record at {row['offset']} of {path}")
                    found.append((row["page_id"], row["url"], kind, row["refers_to"], size, digest, payload if kind == "response" else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), KINDS)], NAMES)

    # As many tasks as the bytes to read ask for; the index itself is small and would end in one.
    size = index.agg(F.sum("length")).first()[0] or 0
    place = index.withColumn("stretch", F.expr(f"offset div {STRETCH_BYTES}"))
    return place.repartition(1 + size // STRETCH_BYTES, "path", "stretch").sortWithinPartitions("path", "offset").mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


KINDS = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
NAMES = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
