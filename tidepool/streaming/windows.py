"""Watermarked event-time jobs on streams, built from Spark's own stateful operators.

A stream's watermark moves between micro-batches (largest event time of earlier batches minus the
tolerated delay), so a stream keeps every row the batch definition keeps, and possibly more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_event_time(df: DataFrame, ts_col: str = "ts", unit: str = "s", name: str = "et") -> DataFrame:
    conv = F.timestamp_millis if unit == "ms" else F.timestamp_seconds
    return df.withColumn(name, conv(F.col(ts_col)))


def window_sums_stream(readings: DataFrame, size: str = "5 seconds", delay: str = "3 seconds") -> DataFrame:
    """Readings and level sum per gauge and tumbling window; late rows dropped by the watermark."""
    ev = with_event_time(readings, unit="ms").withWatermark("et", delay).dropDuplicatesWithinWatermark(["seq"])
    agg = ev.groupBy("id", F.window("et", size).alias("w")).agg(F.count(F.lit(1)).alias("n"), F.sum("vc").cast("long").alias("vc_sum"))
    return agg.select("id", F.col("w.start").alias("window_start"), "n", "vc_sum")


def sessions_stream(readings: DataFrame, gap: str = "2 seconds", delay: str = "3 seconds") -> DataFrame:
    """Sessions per gauge from a stream (append mode: each session once it is closed)."""
    ev = with_event_time(readings, unit="ms").withWatermark("et", delay)
    agg = ev.groupBy("id", F.session_window("et", gap).alias("s")).agg(F.count(F.lit(1)).alias("n"), F.sum("vc").cast("long").alias("vc_sum"))
    return agg.select("id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "n", "vc_sum")


def page_views_stream(behaviors: DataFrame) -> DataFrame:
    """Rising count of page views (complete mode); repeated deliveries are dropped by ``seq``."""
    return behaviors.where(F.col("behavior") == "pv").dropDuplicates(["seq"]).agg(F.count(F.lit(1)).alias("pv_count"))


def channel_stats_stream(events: DataFrame) -> DataFrame:
    """Counts per behaviour and channel rising with each event (update mode)."""
    return events.dropDuplicates(["seq"]).groupBy("behavior", "channel").agg(F.count(F.lit(1)).alias("n"))


def hourly_visitors_stream(behaviors: DataFrame, sink_path: str, checkpoint: str, delay: str = "5 seconds", available_now: bool = True):
    """Exact distinct page-view users per hour on a stream.

    Distinct (window, user) pairs leave the aggregation in append mode exactly once, all of a
    window's pairs in the micro-batch where the watermark passes its end; counting per window in
    that batch gives the window's users. Each batch is written once to its own folder; a replay
    leaves an existing folder as it is.
    """
    from tidepool.streaming.runner import foreach_batch

    ev = with_event_time(behaviors).where(F.col("behavior") == "pv").withWatermark("et", delay)
    pairs = ev.groupBy(F.window("et", "1 hour").alias("w"), "user_id").agg(F.count(F.lit(1)).alias("_n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        per = batch.groupBy("w").agg(F.count(F.lit(1)).alias("uv"))
        per.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "uv").write.mode("overwrite").parquet(
            f"{sink_path}/batch={batch_id}"
        )

    return foreach_batch(pairs, write, checkpoint, available_now)


def window_counts_stream(behaviors: DataFrame, size: str, slide: str, delay: str) -> DataFrame:
    """Page views per item and sliding window; each window is emitted once it closes (append)."""
    ev = with_event_time(behaviors).where(F.col("behavior") == "pv").withWatermark("et", delay).dropDuplicatesWithinWatermark(["seq"])
    return ev.groupBy(F.window("et", size, slide).alias("w"), "item_id").agg(F.count(F.lit(1)).alias("item_count"))


def rank_closed_windows(counts: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` items of each closed window in one micro-batch of window counts."""
    w = Window.partitionBy("w").orderBy(F.col("item_count").desc(), F.col("item_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), F.col("rank").cast("int"), "item_id", "item_count"
    )


def hot_items_stream(behaviors: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True):
    """Hot items on a stream: window counts in append mode, each closed window ranked once.

    Each micro-batch's ranking is written to its own folder (``batch=<id>``); a replayed batch finds
    its folder already written and leaves it as it is.
    """
    from tidepool.streaming.runner import foreach_batch

    counts = window_counts_stream(behaviors, "1 hour", "30 minutes", "5 seconds")

    def write(batch: DataFrame, batch_id: int) -> None:
        rank_closed_windows(batch).write.mode("overwrite").parquet(f"{sink_path}/batch={batch_id}")

    return foreach_batch(counts, write, checkpoint, available_now)


def join_interval_stream(clicks: DataFrame, views: DataFrame, before: int = 5, after: int = 5, delay: str = "10 seconds") -> DataFrame:
    """Stream-stream interval join of clicks and page views of the same user (both ends included)."""
    c = with_event_time(clicks, name="c_et").withWatermark("c_et", delay).select(
        F.col("user_id").alias("c_user"), F.col("seq").alias("click_seq"), "ad_id", F.col("ts").alias("click_ts"), "c_et"
    )
    v = with_event_time(views.where(F.col("behavior") == "pv"), name="v_et").withWatermark("v_et", delay).select(
        F.col("user_id").alias("v_user"), F.col("seq").alias("view_seq"), "item_id", F.col("ts").alias("view_ts"), "v_et"
    )
    cond = (
        (F.col("c_user") == F.col("v_user"))
        & (F.col("v_et") >= F.col("c_et") - F.expr(f"INTERVAL {before} SECONDS"))
        & (F.col("v_et") <= F.col("c_et") + F.expr(f"INTERVAL {after} SECONDS"))
    )
    return c.join(v, cond).select(F.col("c_user").alias("user_id"), "click_seq", "ad_id", "click_ts", "view_seq", "item_id", "view_ts")


def sql_top_n_stream(behaviors: DataFrame, sink_path: str, checkpoint: str, n: int = 3, available_now: bool = True):
    """The hopping-window top-N as SQL over a registered streaming view with a 2 s watermark.

    ``behavior_stream`` carries the event-time column ``et``; the counting view is plain SQL with
    ``window(et, '1 hour', '5 minutes')``; each closed window's counts are ranked once per
    micro-batch with ``row_number``.
    """
    from tidepool.streaming.runner import foreach_batch

    spark = behaviors.sparkSession
    with_event_time(behaviors).withWatermark("et", "2 seconds").createOrReplaceTempView("behavior_stream")
    counts = spark.sql(
        """SELECT window(et, '1 hour', '5 minutes') AS w, item_id, count(*) AS item_count
        FROM (SELECT * FROM behavior_stream WHERE behavior = 'pv') GROUP BY window(et, '1 hour', '5 minutes'), item_id"""
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.createOrReplaceTempView("closed_window_counts")
        ranked = batch.sparkSession.sql(
            f"""SELECT item_id, w.end AS w_end, item_count, rk FROM (
                  SELECT *, row_number() OVER (PARTITION BY w ORDER BY item_count DESC, item_id) AS rk FROM closed_window_counts)
                WHERE rk <= {n}"""
        )
        ranked.write.mode("overwrite").parquet(f"{sink_path}/batch={batch_id}")

    return foreach_batch(counts, write, checkpoint, available_now)


def unique_visitors_stream(behaviors: DataFrame) -> DataFrame:
    """Distinct page-view users so far; in update mode a row is emitted only when the count grows.

    ``dropDuplicates`` keeps one state entry per user; the count changes only on a user's first
    page view.
    """
    return behaviors.where(F.col("behavior") == "pv").select("user_id").dropDuplicates(["user_id"]).agg(F.count(F.lit(1)).alias("uv"))


def window_global_stream(readings: DataFrame) -> DataFrame:
    """Per-gauge snapshot of everything seen (complete mode refreshes it as rows arrive)."""
    return readings.dropDuplicates(["seq"]).groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("vc").cast("long").alias("vc_sum"), F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts")
    )


def search_documents_stream(readings: DataFrame) -> DataFrame:
    """Per-gauge search documents (update mode): time of the first reading and the level sum so far.

    Each micro-batch emits the documents whose sum changed; upserting them by id overwrites the
    stored document, so replaying a batch never counts twice.
    """
    return readings.dropDuplicates(["seq"]).groupBy("id").agg(
        F.min_by("ts", "seq").alias("ts"), F.sum("vc").cast("long").alias("vc_sum")
    ).select(F.col("id").alias("doc_id"), "ts", "vc_sum")
