"""Ad click jobs: click-fraud blacklist and click-to-view joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.joins import interval_join, window_join
from tidepool.operators.keyed import DEFAULT_ROWS_PER_BUCKET, Running, finish, running
from tidepool.sources.tables import read_table

RPB = DEFAULT_ROWS_PER_BUCKET


def local_day(ts, offset_hours: int = 8):
    """Calendar date of an epoch-second time at a fixed UTC offset (independent of the session zone)."""
    return F.date_from_unix_date(F.floor((ts + F.lit(offset_hours * 3600)) / F.lit(86400)).cast("int"))


def click_counts(
    spark: SparkSession, tables_dir: str, limit: int = 100, offset_hours: int = 8, rows_per_bucket: int = RPB
) -> tuple[DataFrame, DataFrame]:
    """(counts, alerts): clicks per user, ad and local day numbered in arrival order.

    Clicks 1 to ``limit`` pass with their number; click ``limit + 1`` raises one alert; later clicks
    of that day are dropped.
    """
    clicks = read_table(spark, tables_dir, "ad_clicks").select("seq", "user_id", "ad_id", local_day(F.col("ts"), offset_hours).alias("day"))
    keys = ["user_id", "ad_id", "day"]
    r = finish(running(clicks, keys, ["seq"], [Running("click_count", "count", F.lit(1))], rows_per_bucket))
    r = r.select("seq", "user_id", "ad_id", "day", F.col("click_count").cast("long"))
    counts = r.where(F.col("click_count") <= limit).withColumn("route", F.lit("count"))
    alerts = r.where(F.col("click_count") == limit + 1).withColumn("route", F.lit("alert"))
    return counts, alerts


def ad_click_blacklist(spark: SparkSession, tables_dir: str, limit: int = 100, rows_per_bucket: int = RPB) -> DataFrame:
    """Both outputs of :func:`click_counts` with their route."""
    counts, alerts = click_counts(spark, tables_dir, limit, rows_per_bucket=rows_per_bucket)
    return counts.unionByName(alerts)


AD_CLICK_BLACKLIST_SQL = """
WITH d AS (SELECT DISTINCT seq, user_id, ad_id, ts FROM ad_clicks),
n AS (SELECT seq, user_id, ad_id, CAST(to_timestamp(ts + 28800) AS DATE) AS day FROM d),
c AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY seq) AS click_count FROM n)
SELECT seq, user_id, ad_id, day, CAST(click_count AS BIGINT) AS click_count, CASE WHEN click_count = 101 THEN 'alert' ELSE 'count' END AS route
FROM c WHERE click_count <= 101
"""


def _clicks_and_views(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    clicks = read_table(spark, tables_dir, "ad_clicks").distinct().select(
        "user_id", F.col("seq").alias("click_seq"), "ad_id", F.col("ts").alias("click_ts")
    )
    views = (
        read_table(spark, tables_dir, "behaviors")
        .where(F.col("behavior") == "pv")
        .select("seq", "user_id", "item_id", "ts")
        .distinct()
        .select("user_id", F.col("seq").alias("view_seq"), "item_id", F.col("ts").alias("view_ts"))
    )
    return clicks, views


def join_window(spark: SparkSession, tables_dir: str, size: int = 5) -> DataFrame:
    """Each click with each page view of the same user in the same ``size``-second tumbling window."""
    clicks, views = _clicks_and_views(spark, tables_dir)
    out = window_join(clicks, views, ["user_id"], "click_ts", "view_ts", size)
    return out.select(
        "user_id", F.timestamp_seconds(F.col("_w") * size).alias("window_start"),
        "click_seq", "ad_id", "click_ts", "view_seq", "item_id", "view_ts",
    )


JOIN_WINDOW_SQL = """
WITH c AS (SELECT DISTINCT seq, user_id, ad_id, ts FROM ad_clicks),
v AS (SELECT DISTINCT seq, user_id, item_id, ts FROM behaviors WHERE behavior = 'pv')
SELECT c.user_id, make_timestamp(CAST(floor(c.ts / 5.0) AS BIGINT) * 5 * 1000000) AS window_start,
       c.seq AS click_seq, c.ad_id, c.ts AS click_ts, v.seq AS view_seq, v.item_id, v.ts AS view_ts
FROM c JOIN v ON c.user_id = v.user_id AND floor(c.ts / 5.0) = floor(v.ts / 5.0)
"""


def join_interval(spark: SparkSession, tables_dir: str, before: int = 5, after: int = 5) -> DataFrame:
    """Each click with each page view of the same user from ``before`` s before to ``after`` s after it."""
    clicks, views = _clicks_and_views(spark, tables_dir)
    out = interval_join(clicks, views, ["user_id"], "click_ts", "view_ts", before, after)
    return out.select("user_id", "click_seq", "ad_id", "click_ts", "view_seq", "item_id", "view_ts")


JOIN_INTERVAL_SQL = """
WITH c AS (SELECT DISTINCT seq, user_id, ad_id, ts FROM ad_clicks),
v AS (SELECT DISTINCT seq, user_id, item_id, ts FROM behaviors WHERE behavior = 'pv')
SELECT c.user_id, c.seq AS click_seq, c.ad_id, c.ts AS click_ts, v.seq AS view_seq, v.item_id, v.ts AS view_ts
FROM c JOIN v ON c.user_id = v.user_id AND v.ts BETWEEN c.ts - 5 AND c.ts + 5
"""
