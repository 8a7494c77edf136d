"""Jobs over raw web server access lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parsing import split_access_log
from tidepool.operators.topn import sliding_top_n
from tidepool.sources.tables import read_table


def access_records(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(good, bad) access lines; a repeated line is there as often as it came."""
    return split_access_log(read_table(spark, tables_dir, "access_log"))


def ingest_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed access records ``(seq, ip, event_time, method, url)`` of the well-formed lines.

    Bad lines (too few fields, unreadable time) are available from :func:`quarantined_access_lines`.
    """
    good, _ = access_records(spark, tables_dir)
    return good.select("seq", "ip", "event_time", "method", "url").distinct()


def quarantined_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines :func:`ingest_access_log` rejects, with ``seq`` and the raw text."""
    _, bad = access_records(spark, tables_dir)
    return bad.distinct()


INGEST_ACCESS_LOG_SQL = """
WITH d AS (SELECT DISTINCT seq, line FROM access_log),
p AS (SELECT seq, string_split(rtrim(line, ' '), ' ') AS f FROM d)
SELECT seq, f[1] AS ip, CAST(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS TIMESTAMP) AS event_time, f[6] AS method, f[7] AS url
FROM p WHERE len(f) >= 7 AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
"""


def hot_pages(spark: SparkSession, tables_dir: str, size: int = 3600, slide: int = 1200, delay: int = 60, n: int = 3) -> DataFrame:
    """Top ``n`` URLs by requests per 60-minute window sliding every 20 minutes.

    Every method counts and URLs are compared as written. Good lines drive the watermark; a line
    arriving after it passed a window's end plus ``delay`` is left out of that window.
    """
    good, _ = access_records(spark, tables_dir)
    timed = good.select("seq", F.unix_seconds("event_time").alias("ts"), "url").distinct()
    top = sliding_top_n(timed.select("seq", "ts"), timed, "url", size, slide, delay, n)
    return top.select("window_start", "window_end", "rank", "url", F.col("count").alias("page_count"))


HOT_PAGES_SQL = """
WITH d AS (SELECT DISTINCT seq, line FROM access_log),
p AS (SELECT seq, string_split(rtrim(line, ' '), ' ') AS f FROM d),
g AS (SELECT seq, f[7] AS url, epoch(CAST(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS TIMESTAMP)) AS ts
      FROM p WHERE len(f) >= 7 AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL),
pm AS (SELECT seq, url, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM g),
w AS (SELECT url, prior_max, unnest(generate_series(CAST(floor((ts - 3600) / 1200.0) AS BIGINT) + 1, CAST(floor(ts / 1200.0) AS BIGINT))) AS u FROM pm),
c AS (SELECT u, url, count(*) AS page_count FROM w WHERE prior_max IS NULL OR prior_max < u * 1200 + 3600 + 60 GROUP BY u, url),
r AS (SELECT *, row_number() OVER (PARTITION BY u ORDER BY page_count DESC, url) AS rank FROM c)
SELECT make_timestamp(u * 1200 * 1000000) AS window_start, make_timestamp((u * 1200 + 3600) * 1000000) AS window_end,
       CAST(rank AS INTEGER) AS rank, url, page_count
FROM r WHERE rank <= 3
"""
