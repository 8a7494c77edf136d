"""Jobs over the shop's user-behaviour feed: page views, visitors and hot items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.topn import sliding_top_n
from tidepool.sources.tables import read_table

PAGE_VIEW = "pv"


def page_view_rows(behaviors: DataFrame) -> DataFrame:
    """Page views (behavior exactly 'pv'), one row per ``seq``."""
    return behaviors.where(F.col("behavior") == PAGE_VIEW).select("seq", "item_id", "ts").distinct()


def hot_items(spark: SparkSession, tables_dir: str, size: int = 3600, slide: int = 1800, delay: int = 5, n: int = 3) -> DataFrame:
    """Top ``n`` items by page views per one-hour window sliding every 30 minutes.

    Rows arriving after the watermark (largest earlier event time minus ``delay``) has passed a
    window's end are left out of that window, as a stream with that watermark would drop them.
    Each window's ranking is produced once.
    """
    b = read_table(spark, tables_dir, "behaviors")
    top = sliding_top_n(b.select("seq", "ts"), page_view_rows(b), "item_id", size, slide, delay, n)
    return top.select("window_start", "window_end", "rank", "item_id", F.col("count").alias("item_count"))


# The result of hot_items as SQL (DuckDB), with lateness from the running maximum of earlier event times.
HOT_ITEMS_SQL = """
WITH d AS (SELECT DISTINCT seq, item_id, behavior, ts FROM behaviors),
pm AS (SELECT seq, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM d),
w AS (SELECT d.seq, d.item_id, pm.prior_max,
             unnest(generate_series(CAST(floor((d.ts - 3600) / 1800.0) AS BIGINT) + 1, CAST(floor(d.ts / 1800.0) AS BIGINT))) AS u
      FROM d JOIN pm USING (seq) WHERE d.behavior = 'pv'),
c AS (SELECT u, item_id, count(*) AS item_count FROM w
      WHERE prior_max IS NULL OR prior_max < u * 1800 + 3600 + 5 GROUP BY u, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY u ORDER BY item_count DESC, item_id) AS rank FROM c)
SELECT make_timestamp(u * 1800 * 1000000) AS window_start, make_timestamp((u * 1800 + 3600) * 1000000) AS window_end,
       CAST(rank AS INTEGER) AS rank, item_id, item_count
FROM r WHERE rank <= 3
"""


def sql_top_n(spark: SparkSession, tables_dir: str, size: int = 3600, slide: int = 300, delay: int = 2, n: int = 3) -> DataFrame:
    """Top ``n`` items per one-hour window hopping every 5 minutes, as SQL over named views.

    ``behavior_events`` is the feed with an event-time column ``et``; ``window_cutoffs`` holds, per
    window end, the first arrival that moved the watermark (``delay`` behind) past it. Page views on
    time for every window holding them (all but a few) are counted per 5-minute pane first and only
    then spread over the panes' windows; the rest are checked window by window, in the same pass.
    Chained views then rank and filter.
    """
    from tidepool.operators.lateness import window_cutoffs

    span = size // slide
    b = read_table(spark, tables_dir, "behaviors")
    pv = page_view_rows(b).withColumn("et", F.timestamp_seconds("ts"))
    pv.createOrReplaceTempView("behavior_events")
    cut = window_cutoffs(b.select("seq", "ts"), None, size, slide, delay)
    # Window ends as epoch seconds: integer keys join and step faster than timestamps.
    cut.select((F.col("_u") * slide + size).alias("end_s"), F.col("_first_seq").alias("first_seq")).createOrReplaceTempView(
        "window_cutoffs"
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY VIEW pane_events AS
        SELECT e.item_id, e.seq, e.pane_s, c.first_seq AS earliest_cutoff
        FROM (SELECT item_id, seq, unix_seconds(window(et, '{slide} seconds').start) AS pane_s FROM behavior_events) e
        LEFT JOIN window_cutoffs c ON c.end_s = e.pane_s + {slide}"""
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY VIEW window_candidates AS
        SELECT item_id, seq, whole, r.a AS first_end_s, r.b AS last_end_s FROM (
          SELECT item_id, seq, (earliest_cutoff IS NULL OR earliest_cutoff > seq) AS whole,
                 explode(CASE WHEN earliest_cutoff IS NULL OR earliest_cutoff > seq
                              THEN array(named_struct('a', pane_s + {slide}, 'b', pane_s + {span * slide}))
                              ELSE transform(sequence(1, {span}), k -> named_struct('a', pane_s + k * {slide}, 'b', pane_s + k * {slide})) END) AS r
          FROM pane_events)"""
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY VIEW item_window_counts AS
        SELECT item_id, timestamp_seconds(end_s) AS w_end, sum(n) AS item_count FROM (
          SELECT item_id, explode(sequence(first_end_s, last_end_s, {slide})) AS end_s, n FROM (
            SELECT c.item_id, c.first_end_s, c.last_end_s, count(*) AS n
            FROM window_candidates c LEFT JOIN window_cutoffs x ON x.end_s = c.first_end_s
            WHERE c.whole OR x.first_seq IS NULL OR x.first_seq > c.seq
            GROUP BY c.item_id, c.first_end_s, c.last_end_s))
        GROUP BY item_id, end_s"""
    )
    spark.sql(
        """CREATE OR REPLACE TEMPORARY VIEW ranked_item_counts AS
        SELECT item_id, w_end, item_count,
               row_number() OVER (PARTITION BY w_end ORDER BY item_count DESC, item_id ASC) AS rk
        FROM item_window_counts"""
    )
    return spark.sql(f"SELECT item_id, w_end, item_count, CAST(rk AS BIGINT) AS rk FROM ranked_item_counts WHERE rk <= {n}")


# The result of sql_top_n as SQL (DuckDB).
SQL_TOP_N_SQL = """
WITH d AS (SELECT DISTINCT seq, item_id, behavior, ts FROM behaviors),
pm AS (SELECT seq, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM d),
w AS (SELECT d.seq, d.item_id, pm.prior_max,
             unnest(generate_series(CAST(floor((d.ts - 3600) / 300.0) AS BIGINT) + 1, CAST(floor(d.ts / 300.0) AS BIGINT))) AS u
      FROM d JOIN pm USING (seq) WHERE d.behavior = 'pv'),
c AS (SELECT u, item_id, count(*) AS item_count FROM w
      WHERE prior_max IS NULL OR prior_max < u * 300 + 3600 + 2 GROUP BY u, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY u ORDER BY item_count DESC, item_id) AS rk FROM c)
SELECT item_id, make_timestamp((u * 300 + 3600) * 1000000) AS w_end, item_count, CAST(rk AS BIGINT) AS rk
FROM r WHERE rk <= 3
"""


def page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of page views (distinct deliveries with behavior exactly 'pv')."""
    b = read_table(spark, tables_dir, "behaviors")
    return b.where(F.col("behavior") == PAGE_VIEW).agg(F.count_distinct("seq").alias("pv_count"))


PAGE_VIEWS_SQL = "SELECT count(DISTINCT seq) AS pv_count FROM behaviors WHERE behavior = 'pv'"


def unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct page-view users in arrival order: each user's first page view and the running count.

    The count grows by one at each user's first page view, so ``uv`` is the rank of the user's
    ``first_seq`` among all users' first page views.
    """
    from tidepool.operators.ordering import global_rank

    b = read_table(spark, tables_dir, "behaviors")
    firsts = b.where(F.col("behavior") == PAGE_VIEW).groupBy("user_id").agg(F.min("seq").alias("first_seq"))
    return global_rank(firsts, "first_seq", "uv").select("user_id", "first_seq", "uv")


UNIQUE_VISITORS_SQL = """
SELECT user_id, first_seq, row_number() OVER (ORDER BY first_seq) AS uv
FROM (SELECT user_id, min(seq) AS first_seq FROM behaviors WHERE behavior = 'pv' GROUP BY user_id)
"""


def _hourly_kept(spark: SparkSession, tables_dir: str, size: int, delay: int) -> DataFrame:
    from tidepool.operators.lateness import UNIT, keep_on_time, window_cutoffs, window_units

    b = read_table(spark, tables_dir, "behaviors")
    pv = b.where(F.col("behavior") == PAGE_VIEW).select(
        "seq", "user_id", F.explode(window_units(F.col("ts"), size, size)).alias(UNIT)
    )
    cut = window_cutoffs(b.select("seq", "ts"), None, size, size, delay)
    return keep_on_time(pv, cut)


def hourly_visitors(spark: SparkSession, tables_dir: str, size: int = 3600, delay: int = 5) -> DataFrame:
    """Exact distinct page-view users per one-hour window, leaving out rows late for the window.

    Repeated deliveries share ``seq`` and user, so distinct users need no separate de-duplication.
    """
    kept = _hourly_kept(spark, tables_dir, size, delay)
    return kept.groupBy("_u").agg(F.count_distinct("user_id").alias("uv")).select(
        F.timestamp_seconds(F.col("_u") * size).alias("window_start"),
        F.timestamp_seconds(F.col("_u") * size + size).alias("window_end"),
        "uv",
    )


HOURLY_VISITORS_SQL = """
WITH d AS (SELECT DISTINCT seq, user_id, behavior, ts FROM behaviors),
pm AS (SELECT seq, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM d),
k AS (SELECT d.user_id, CAST(floor(d.ts / 3600.0) AS BIGINT) AS u, pm.prior_max FROM d JOIN pm USING (seq) WHERE d.behavior = 'pv')
SELECT make_timestamp(u * 3600 * 1000000) AS window_start, make_timestamp((u + 1) * 3600 * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM k WHERE prior_max IS NULL OR prior_max < (u + 1) * 3600 + 5 GROUP BY u
"""


def hourly_visitors_approx(spark: SparkSession, tables_dir: str, size: int = 3600, delay: int = 5, bits: int = 1 << 27) -> DataFrame:
    """Distinct page-view users per hour from a bitmap of ``bits`` bits per window.

    Every user sets the bit that their hash picks, so the estimate never exceeds the exact count and misses
    only users who share a bit (under 1% up to 2.7 million users with the default). Tasks send parts of the
    bitmap, 4 KB each, never users: a window takes at most 16 MB however many visit.
    """
    place = F.pmod(F.xxhash64("user_id"), F.lit(bits))
    kept = _hourly_kept(spark, tables_dir, size, delay).where("user_id IS NOT NULL").withColumn("_bit", place)
    parts = kept.groupBy("_u", F.bitmap_bucket_number("_bit").alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_map"))
    return parts.groupBy("_u").agg(F.sum(F.bitmap_count("_map")).alias("uv_estimate")).select(
        F.timestamp_seconds(F.col("_u") * size).alias("window_start"),
        F.timestamp_seconds(F.col("_u") * size + size).alias("window_end"),
        "uv_estimate",
    )


def catalog_table_scan(spark: SparkSession, tables_dir: str, database: str = "shop", table: str = "behaviors") -> DataFrame:
    """Store the behaviour feed as a table of a named database in the catalog and read it back by name."""
    from tidepool.sources.catalog import register_feed_table

    b = read_table(spark, tables_dir, "behaviors")
    name = register_feed_table(spark, b, database, table)
    return spark.table(name).select("seq", "user_id", "item_id", "category_id", "behavior", "ts")


CATALOG_TABLE_SCAN_SQL = "SELECT seq, user_id, item_id, category_id, behavior, ts FROM behaviors"
