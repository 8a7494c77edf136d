"""Jobs over water-level gauge readings (``id``, ``ts`` in ms, level ``vc``).

Per-gauge running jobs follow arrival order (``seq``); OVER-style and session jobs follow event
time (``ts, seq``). All of them run on the skew-aware keyed scan, so a gauge holding a large share
of the readings is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import alerts, overs, windows
from tidepool.operators.keyed import DEFAULT_ROWS_PER_BUCKET, Running, finish, neighbors, running
from tidepool.operators.lateness import UNIT, keep_on_time, late_flag, window_cutoffs
from tidepool.operators.small import broadcast_if_small
from tidepool.operators.topn import running_top_k as _running_top_k
from tidepool.sources.tables import read_table

RPB = DEFAULT_ROWS_PER_BUCKET
WINDOW_MS = 5000


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings")


def distinct_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ``seq`` (a redelivery repeats every column)."""
    return readings(spark, tables_dir).distinct()


_DEDUP = "d AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings)"
_BY_SEQ = "PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_BY_TIME = "PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


# ---------------------------------------------------------------- running aggregates in arrival order


def rolling_sum(spark: SparkSession, tables_dir: str, rows_per_bucket: int = RPB, final_only: bool = False) -> DataFrame:
    """Running level sum per gauge after each reading; ``first_ts`` is the gauge's first reading's time.

    With ``final_only``, each gauge's last row alone, from one aggregation.
    """
    if final_only:
        rows = readings(spark, tables_dir).select("seq", "id", "ts", "vc").distinct()
        last = rows.groupBy("id").agg(F.max("seq").alias("seq"), F.min_by("ts", "seq").alias("first_ts"), F.sum("vc").cast("long").alias("vc_sum"))
        return last.select("seq", "id", "first_ts", "vc_sum")
    r = running(
        readings(spark, tables_dir), ["id"], ["seq"],
        [Running("first_ts", "first", F.col("ts")), Running("vc_sum", "sum", F.col("vc"))], rows_per_bucket,
    )
    return finish(r).select("seq", "id", "first_ts", F.col("vc_sum").cast("long"))


ROLLING_SUM_SQL = f"""
WITH {_DEDUP}
SELECT seq, id, first_value(ts) OVER w AS first_ts, CAST(sum(vc) OVER w AS BIGINT) AS vc_sum FROM d WINDOW w AS ({_BY_SEQ})
"""


def rolling_min_max(spark: SparkSession, tables_dir: str, mode: str = "min", rows_per_bucket: int = RPB) -> DataFrame:
    """Running minimum (or maximum, ``mode="max"``) level per gauge; ``first_ts`` as in rolling_sum."""
    r = running(
        readings(spark, tables_dir), ["id"], ["seq"],
        [Running("first_ts", "first", F.col("ts")), Running("vc_" + mode, mode, F.col("vc"))], rows_per_bucket,
    )
    return finish(r).select("seq", "id", "first_ts", "vc_" + mode)


ROLLING_MIN_MAX_SQL = f"""
WITH {_DEDUP}
SELECT seq, id, first_value(ts) OVER w AS first_ts, min(vc) OVER w AS vc_min FROM d WINDOW w AS ({_BY_SEQ})
"""


def rolling_max_by(spark: SparkSession, tables_dir: str, rows_per_bucket: int = RPB, mode: str = "max", ties: str = "earliest") -> DataFrame:
    """After each reading, the gauge's reading with the highest level so far, or the lowest with ``mode="min"``.

    Of equal levels the earliest reading counts, or the ``latest``. Columns begin with the mode.
    """
    up, late = (1 if mode == "max" else -1), (1 if ties == "latest" else -1)
    best = F.when(
        F.col("vc").isNotNull(),
        F.struct((up * F.col("vc").cast("long")).alias("v"), (late * F.col("seq")).alias("ns"), F.col("ts").alias("t")),
    )
    r = finish(running(readings(spark, tables_dir), ["id"], ["seq"], [Running("_best", "max_struct", best)], rows_per_bucket))
    return r.where(F.col("_best").isNotNull()).select(
        "seq", "id", (late * F.col("_best.ns")).alias(f"{mode}_seq"), F.col("_best.t").alias(f"{mode}_ts"), (up * F.col("_best.v")).cast("int").alias(f"{mode}_vc")
    )


ROLLING_MAX_BY_SQL = f"""
WITH {_DEDUP},
m AS (SELECT seq, id, max(CASE WHEN vc IS NOT NULL THEN {{'v': vc, 'ns': -seq, 't': ts}} END) OVER w AS b FROM d WINDOW w AS ({_BY_SEQ}))
SELECT seq, id, -b.ns AS max_seq, b.t AS max_ts, b.v AS max_vc FROM m WHERE b IS NOT NULL
"""


def rolling_reduce(spark: SparkSession, tables_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Per-gauge fold over readings with a level: keep the first reading, raise its level to the highest seen."""
    rows = readings(spark, tables_dir).where(F.col("vc").isNotNull())
    r = running(
        rows, ["id"], ["seq"],
        [Running("first_seq", "first", F.col("seq")), Running("first_ts", "first", F.col("ts")), Running("_vmax", "max", F.col("vc"))],
        rows_per_bucket,
    )
    return finish(r).select("seq", "id", "first_seq", "first_ts", F.col("_vmax").alias("vc"))


ROLLING_REDUCE_SQL = f"""
WITH {_DEDUP}
SELECT seq, id, first_value(seq) OVER w AS first_seq, first_value(ts) OVER w AS first_ts, max(vc) OVER w AS vc
FROM d WHERE vc IS NOT NULL WINDOW w AS ({_BY_SEQ})
"""


def running_avg(spark: SparkSession, tables_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Running mean level per gauge over readings with a level, as a double."""
    rows = readings(spark, tables_dir).where(F.col("vc").isNotNull()).select("seq", "id", "vc")
    r = running(rows, ["id"], ["seq"], [Running("_s", "sum", F.col("vc")), Running("_n", "count", F.col("vc"))], rows_per_bucket)
    return finish(r).select("seq", "id", (F.col("_s") / F.col("_n")).cast("double").alias("vc_avg"))


RUNNING_AVG_SQL = f"""
WITH {_DEDUP}
SELECT seq, id, CAST(avg(vc) OVER w AS DOUBLE) AS vc_avg FROM d WHERE vc IS NOT NULL WINDOW w AS ({_BY_SEQ})
"""


def running_distinct(spark: SparkSession, tables_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """After each reading, the sorted distinct levels the gauge has reported so far."""
    rows = readings(spark, tables_dir).select("seq", "id", "vc")
    r = running(rows, ["id"], ["seq"], [Running("levels", "set", F.col("vc"))], rows_per_bucket)
    return finish(r).select("seq", "id", F.sort_array("levels").alias("levels"))


RUNNING_DISTINCT_SQL = f"""
WITH {_DEDUP}
SELECT seq, id, list_sort(list_distinct(list(vc) OVER w)) AS levels FROM d WINDOW w AS ({_BY_SEQ})
"""


def running_collect(spark: SparkSession, tables_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Every level a gauge has reported, in arrival order, repeats kept: one row per gauge.

    Each hot gauge range is sorted in its own task; the per-gauge list only concatenates the
    sorted ranges. The streaming form keeps the lists in checkpointed state
    (:func:`tidepool.streaming.state.collect_levels_stream`).
    """
    from tidepool.operators.collect import ordered_lists

    return ordered_lists(readings(spark, tables_dir), ["id"], "seq", F.col("vc"), "levels", rows_per_bucket)


RUNNING_COLLECT_SQL = f"""
WITH {_DEDUP}
SELECT id, coalesce(list(vc ORDER BY seq) FILTER (WHERE vc IS NOT NULL), []) AS levels FROM d GROUP BY id
"""


def retract_changelog(spark: SparkSession, tables_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Changelog of the running level sum: a retraction of the old sum, then the new sum."""
    rows = readings(spark, tables_dir).where(F.col("vc").isNotNull()).select("seq", "id", "vc")
    r = finish(running(rows, ["id"], ["seq"], [Running("vc_sum", "sum", F.col("vc")), Running("_n", "count", F.lit(1))], rows_per_bucket))
    add = F.struct(F.lit(True).alias("is_add"), F.col("vc_sum").alias("s"))
    retract = F.struct(F.lit(False).alias("is_add"), (F.col("vc_sum") - F.col("vc")).alias("s"))
    changes = F.when(F.col("_n") == 1, F.array(add)).otherwise(F.array(retract, add))
    return r.select("seq", "id", F.explode(changes).alias("_c")).select(
        "seq", F.col("_c.is_add").alias("is_add"), "id", F.col("_c.s").cast("long").alias("vc_sum")
    )


RETRACT_CHANGELOG_SQL = f"""
WITH {_DEDUP},
r AS (SELECT seq, id, vc, CAST(sum(vc) OVER w AS BIGINT) AS s, row_number() OVER w AS rn FROM d WHERE vc IS NOT NULL WINDOW w AS ({_BY_SEQ}))
SELECT seq, true AS is_add, id, s AS vc_sum FROM r
UNION ALL SELECT seq, false AS is_add, id, s - vc AS vc_sum FROM r WHERE rn > 1
"""


def running_top_k(spark: SparkSession, tables_dir: str, k: int = 3, rows_per_bucket: int = RPB) -> DataFrame:
    """After each reading with a level, the gauge's ``k`` highest levels so far, descending, repeats kept."""
    out = _running_top_k(readings(spark, tables_dir).select("seq", "id", "vc"), ["id"], ["seq"], "vc", k, "top3", rows_per_bucket)
    return out.select("seq", "id", "top3")


RUNNING_TOP_K_SQL = f"""
WITH {_DEDUP}
SELECT seq, id, list_slice(list_reverse_sort(list(vc) OVER w), 1, 3) AS top3 FROM d WHERE vc IS NOT NULL WINDOW w AS ({_BY_SEQ})
"""


def top_two(spark: SparkSession, tables_dir: str, floor: int | None = 0) -> DataFrame:
    """One row per gauge: highest and second-highest level (repeats kept), floored at ``floor``.

    ``row_number() <= 2`` is planned as a partial top-2 before the shuffle, so a hot gauge sends at
    most two rows per task.
    """
    from pyspark.sql import Window

    rows = distinct_readings(spark, tables_dir).where(F.col("vc").isNotNull())
    ranked = rows.withColumn("_r", F.row_number().over(Window.partitionBy("id").orderBy(F.col("vc").desc(), "seq"))).where(
        F.col("_r") <= 2
    )
    best = ranked.groupBy("id").agg(
        F.max(F.when(F.col("_r") == 1, F.col("vc"))).alias("_a"), F.max(F.when(F.col("_r") == 2, F.col("vc"))).alias("_b")
    )
    if floor is None:
        return best.select("id", F.col("_a").alias("first"), F.col("_b").alias("second"))
    fl = F.lit(floor)
    return best.select("id", F.greatest("_a", fl).alias("first"), F.greatest(F.coalesce("_b", fl), fl).alias("second"))


TOP_TWO_SQL = f"""
WITH {_DEDUP},
l AS (SELECT id, list_reverse_sort(list(vc)) AS v FROM d WHERE vc IS NOT NULL GROUP BY id)
SELECT id, greatest(v[1], 0) AS first, greatest(coalesce(v[2], 0), 0) AS second FROM l
"""


# ---------------------------------------------------------------- event-time windows


def window_tumbling(spark: SparkSession, tables_dir: str, size: int = WINDOW_MS) -> DataFrame:
    """Readings and level sum per gauge and 5-second tumbling window."""
    return windows.window_aggregate(
        distinct_readings(spark, tables_dir), ["id"], "ts", size,
        [F.count(F.lit(1)).alias("n"), F.sum("vc").cast("long").alias("vc_sum")],
    )


WINDOW_TUMBLING_SQL = f"""
WITH {_DEDUP}, u AS (SELECT *, CAST(floor(ts / 5000.0) AS BIGINT) AS u FROM d)
SELECT id, make_timestamp(u * 5000 * 1000) AS window_start, make_timestamp((u * 5000 + 5000) * 1000) AS window_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum FROM u GROUP BY id, u
"""


def window_sliding(spark: SparkSession, tables_dir: str, size: int = WINDOW_MS, slide: int = 2000) -> DataFrame:
    """Level sum per gauge in 5-second windows starting every 2 seconds."""
    return windows.window_aggregate(
        distinct_readings(spark, tables_dir), ["id"], "ts", size,
        [F.count(F.lit(1)).alias("n"), F.sum("vc").cast("long").alias("vc_sum")], slide=slide,
    )


WINDOW_SLIDING_SQL = f"""
WITH {_DEDUP},
u AS (SELECT *, unnest(generate_series(CAST(floor((ts - 5000) / 2000.0) AS BIGINT) + 1, CAST(floor(ts / 2000.0) AS BIGINT))) AS u FROM d)
SELECT id, make_timestamp(u * 2000 * 1000) AS window_start, make_timestamp((u * 2000 + 5000) * 1000) AS window_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum FROM u GROUP BY id, u
"""


def window_session(spark: SparkSession, tables_dir: str, gap: int = 2000, rows_per_bucket: int = RPB) -> DataFrame:
    """Sessions per gauge separated by more than ``gap`` ms of silence."""
    return windows.sessions(
        readings(spark, tables_dir), ["id"], "ts", F.lit(gap).cast("long"),
        [F.count(F.lit(1)).alias("n"), F.sum("vc").cast("long").alias("vc_sum")], rows_per_bucket=rows_per_bucket,
    )


WINDOW_SESSION_SQL = f"""
WITH {_DEDUP},
s AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) > 2000 THEN 1 ELSE 0 END AS nw FROM d),
g AS (SELECT *, sum(nw) OVER ({_BY_TIME}) AS sid FROM s)
SELECT id, make_timestamp(min(ts) * 1000) AS session_start, make_timestamp((max(ts) + 2000) * 1000) AS session_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum FROM g GROUP BY id, sid
"""


def reading_gap(vc) -> F.Column:
    """Stand-in inactivity gap carried by a reading: ``(vc mod 5 + 1)`` seconds, 1 s without a level."""
    return F.when(vc.isNull(), F.lit(1000)).otherwise((F.pmod(vc, F.lit(5)) + 1) * 1000).cast("long")


def window_session_dynamic(spark: SparkSession, tables_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Sessions per gauge where each reading carries its own gap; touching covers merge."""
    return windows.sessions(
        readings(spark, tables_dir), ["id"], "ts", reading_gap(F.col("vc")),
        [F.count(F.lit(1)).alias("n"), F.sum("vc").cast("long").alias("vc_sum")], rows_per_bucket=rows_per_bucket,
    )


WINDOW_SESSION_DYNAMIC_SQL = f"""
WITH {_DEDUP},
e AS (SELECT *, ts + CASE WHEN vc IS NULL THEN 1000 ELSE (((vc % 5) + 5) % 5 + 1) * 1000 END AS reach FROM d),
s AS (SELECT *, max(reach) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM e),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts > prev THEN 1 ELSE 0 END) OVER ({_BY_TIME}) AS sid FROM s)
SELECT id, make_timestamp(min(ts) * 1000) AS session_start, make_timestamp(max(reach) * 1000) AS session_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum FROM g GROUP BY id, sid
"""


def window_count_tumbling(spark: SparkSession, tables_dir: str, size: int = 3, rows_per_bucket: int = RPB) -> DataFrame:
    """One window per ``size`` consecutive readings of a gauge in arrival order; full windows only."""
    out = windows.count_windows_tumbling(
        readings(spark, tables_dir).select("seq", "id", "vc"), ["id"], size,
        [F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.sum("vc").cast("long").alias("vc_sum")],
        rows_per_bucket=rows_per_bucket,
    )
    return out.select("id", "window_no", "first_seq", "last_seq", "vc_sum")


WINDOW_COUNT_TUMBLING_SQL = f"""
WITH {_DEDUP},
n AS (SELECT *, CAST((row_number() OVER (PARTITION BY id ORDER BY seq) - 1) // 3 + 1 AS BIGINT) AS window_no FROM d)
SELECT id, window_no, min(seq) AS first_seq, max(seq) AS last_seq, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM n GROUP BY id, window_no HAVING count(*) = 3
"""


def window_count_sliding(spark: SparkSession, tables_dir: str, size: int = 5, slide: int = 2, rows_per_bucket: int = RPB) -> DataFrame:
    """Every ``slide``-th reading of a gauge emits the sum over its last ``size`` readings."""
    rows = readings(spark, tables_dir).select("seq", "id", "vc")
    r = running(rows, ["id"], ["seq"], [Running("row_no", "count", F.lit(1))], rows_per_bucket)
    r = neighbors(r, ["id"], ["seq"], ["vc"], before=size - 1, after=0, prepared=True)
    r = finish(r).where(F.col("row_no") % slide == 0)
    prev = F.transform("_prev", lambda x: x["vc"])
    return r.select(
        "id",
        F.col("row_no").cast("long").alias("row_no"),
        "seq",
        (F.size("_prev") + 1).cast("long").alias("n"),
        overs.preceding_rows_frame(prev, F.col("vc"), "sum").alias("vc_sum"),
    )


WINDOW_COUNT_SLIDING_SQL = f"""
WITH {_DEDUP},
n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS row_no,
             count(*) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS n,
             CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum FROM d)
SELECT id, CAST(row_no AS BIGINT) AS row_no, seq, CAST(n AS BIGINT) AS n, vc_sum FROM n WHERE row_no % 2 = 0
"""


def window_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-gauge snapshot of everything seen: readings, level sum and time range."""
    return distinct_readings(spark, tables_dir).groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("vc").cast("long").alias("vc_sum"), F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts")
    )


WINDOW_GLOBAL_SQL = f"""
WITH {_DEDUP}
SELECT id, count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum, min(ts) AS min_ts, max(ts) AS max_ts FROM d GROUP BY id
"""


def window_all(spark: SparkSession, tables_dir: str, size: int = WINDOW_MS) -> DataFrame:
    """Unkeyed 5-second window sum over all gauges; ``id`` and ``ts`` of the window's first arrival."""
    first = F.min_by(F.struct("id", "ts"), "seq")
    out = windows.window_aggregate(
        distinct_readings(spark, tables_dir), [], "ts", size, [first.alias("_f"), F.sum("vc").cast("long").alias("vc_sum")]
    )
    return out.select("window_start", "window_end", F.col("_f.id").alias("id"), F.col("_f.ts").alias("ts"), "vc_sum")


WINDOW_ALL_SQL = f"""
WITH {_DEDUP}, u AS (SELECT *, CAST(floor(ts / 5000.0) AS BIGINT) AS u FROM d)
SELECT make_timestamp(u * 5000 * 1000) AS window_start, make_timestamp((u * 5000 + 5000) * 1000) AS window_end,
       arg_min(id, seq) AS id, arg_min(ts, seq) AS ts, CAST(sum(vc) AS BIGINT) AS vc_sum FROM u GROUP BY u
"""


def window_reduce(spark: SparkSession, tables_dir: str, size: int = WINDOW_MS) -> DataFrame:
    """Same-shape reduction per gauge and 5-second window: the window's first reading (by arrival)
    with its level replaced by the window's level sum, plus the key and the window bounds.

    The reduction is associative, so it runs as a partial aggregate before the shuffle.
    """
    rows = distinct_readings(spark, tables_dir)
    out = windows.window_aggregate(
        rows, ["id"], "ts", size, [F.min_by("ts", "seq").alias("ts"), F.sum("vc").cast("long").alias("vc")]
    )
    return out.select("id", "window_start", "window_end", "ts", "vc")


WINDOW_REDUCE_SQL = f"""
WITH {_DEDUP}, u AS (SELECT *, CAST(floor(ts / 5000.0) AS BIGINT) AS u FROM d)
SELECT id, make_timestamp(u * 5000 * 1000) AS window_start, make_timestamp((u * 5000 + 5000) * 1000) AS window_end,
       arg_min(ts, seq) AS ts, CAST(sum(vc) AS BIGINT) AS vc FROM u GROUP BY id, u
"""


def window_aggregate(spark: SparkSession, tables_dir: str, size: int = WINDOW_MS) -> DataFrame:
    """Count and mean level per gauge and 5-second window, over readings with a level."""
    rows = distinct_readings(spark, tables_dir).where(F.col("vc").isNotNull())
    return windows.window_aggregate(
        rows, ["id"], "ts", size, [F.count(F.lit(1)).alias("n"), F.avg("vc").cast("double").alias("vc_avg")]
    )


WINDOW_AGGREGATE_SQL = f"""
WITH {_DEDUP}, u AS (SELECT *, CAST(floor(ts / 5000.0) AS BIGINT) AS u FROM d WHERE vc IS NOT NULL)
SELECT id, make_timestamp(u * 5000 * 1000) AS window_start, make_timestamp((u * 5000 + 5000) * 1000) AS window_end,
       count(*) AS n, CAST(avg(vc) AS DOUBLE) AS vc_avg FROM u GROUP BY id, u
"""


def window_process(spark: SparkSession, tables_dir: str, size: int = WINDOW_MS, process=None) -> DataFrame:
    """Hand each gauge's 5-second window, with key and bounds, to ``process``.

    ``process`` maps the window's readings (``array<struct<seq, ts, vc>>`` in ``(ts, seq)`` order) to a
    result column; the default returns them unchanged.
    """
    rows = distinct_readings(spark, tables_dir)
    out = windows.window_aggregate(rows, ["id"], "ts", size, [F.sort_array(F.collect_list(F.struct("ts", "seq", "vc"))).alias("_r")])
    listed = F.transform("_r", lambda x: F.struct(x["seq"].alias("seq"), x["ts"].alias("ts"), x["vc"].alias("vc")))
    result = process(listed) if process else listed
    return out.select("id", "window_start", "window_end", result.alias("readings"))


WINDOW_PROCESS_SQL = f"""
WITH {_DEDUP}, u AS (SELECT *, CAST(floor(ts / 5000.0) AS BIGINT) AS u FROM d)
SELECT id, make_timestamp(u * 5000 * 1000) AS window_start, make_timestamp((u * 5000 + 5000) * 1000) AS window_end,
       list({{'seq': seq, 'ts': ts, 'vc': vc}} ORDER BY ts, seq) AS readings FROM u GROUP BY id, u
"""


# ---------------------------------------------------------------- OVER frames in event-time order


def over_rows_unbounded(spark: SparkSession, tables_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Cumulative level sum per gauge in ``(ts, seq)`` order."""
    r = running(readings(spark, tables_dir), ["id"], ["ts", "seq"], [Running("vc_sum", "sum", F.col("vc"))], rows_per_bucket)
    return finish(r).select("seq", "id", "ts", F.col("vc_sum").cast("long"))


OVER_ROWS_UNBOUNDED_SQL = f"""
WITH {_DEDUP}
SELECT seq, id, ts, CAST(sum(vc) OVER ({_BY_TIME}) AS BIGINT) AS vc_sum FROM d
"""


def over_rows_preceding(spark: SparkSession, tables_dir: str, preceding: int = 1, rows_per_bucket: int = RPB) -> DataFrame:
    """Sum and maximum level over each reading and the ``preceding`` readings before it in time order."""
    r = finish(neighbors(readings(spark, tables_dir), ["id"], ["ts", "seq"], ["vc"], before=preceding, after=0, rows_per_bucket=rows_per_bucket))
    prev = F.transform("_prev", lambda x: x["vc"])
    return r.select(
        "seq", "id", "ts",
        overs.preceding_rows_frame(prev, F.col("vc"), "sum").alias("vc_sum"),
        overs.preceding_rows_frame(prev, F.col("vc"), "max").alias("vc_max"),
    )


OVER_ROWS_PRECEDING_SQL = f"""
WITH {_DEDUP}
SELECT seq, id, ts, CAST(sum(vc) OVER w AS BIGINT) AS vc_sum, max(vc) OVER w AS vc_max FROM d
WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
"""


def over_range_interval(spark: SparkSession, tables_dir: str, interval: int = 2000, rows_per_bucket: int = RPB) -> DataFrame:
    """Level sum per gauge over the preceding ``interval`` ms of event time, bounds and ties included."""
    out = overs.range_frame(
        readings(spark, tables_dir), ["id"], "ts", interval, {"vc_sum": lambda w: F.sum("vc").over(w)}, rows_per_bucket
    )
    return out.select("seq", "id", "ts", F.col("vc_sum").cast("long"))


OVER_RANGE_INTERVAL_SQL = f"""
WITH {_DEDUP}
SELECT seq, id, ts, CAST(sum(vc) OVER (PARTITION BY id ORDER BY ts RANGE BETWEEN 2000 PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum FROM d
"""


def over_range_unbounded(spark: SparkSession, tables_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Cumulative level sum per gauge by event time; readings with equal times share one result."""
    r = running(readings(spark, tables_dir), ["id"], ["ts", "seq"], [Running("vc_sum", "sum", F.col("vc"))], rows_per_bucket, frame="range")
    return finish(r).select("seq", "id", "ts", F.col("vc_sum").cast("long"))


OVER_RANGE_UNBOUNDED_SQL = f"""
WITH {_DEDUP}
SELECT seq, id, ts, CAST(sum(vc) OVER (PARTITION BY id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum FROM d
"""


def over_sum_max(spark: SparkSession, tables_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Cumulative sum and maximum level per gauge sharing one named window, written in SQL.

    The named window runs per gauge range (``_bucket``); hot gauges then add the totals of their
    earlier ranges.
    """
    from tidepool.operators.keyed import BUCKET, bucketed

    b = bucketed(readings(spark, tables_dir), ["id"], "ts", rows_per_bucket)
    inner = spark.sql(
        f"""SELECT *, sum(vc) OVER w AS _s, max(vc) OVER w AS _m FROM {{b}}
        WINDOW w AS (PARTITION BY id, {BUCKET} ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""",
        b=b,
    )
    totals = b.where(F.col("_hot")).groupBy("id", BUCKET).agg(F.sum("vc").alias("_ts"), F.max("vc").alias("_tm"))
    carry = spark.sql(
        f"""SELECT id, {BUCKET}, sum(_ts) OVER c AS _cs, max(_tm) OVER c AS _cm FROM {{t}}
        WINDOW c AS (PARTITION BY id ORDER BY {BUCKET} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""",
        t=totals,
    )
    out = inner.join(F.broadcast(carry), ["id", BUCKET], "left")
    vc_sum = F.when(F.col("_cs").isNull(), F.col("_s")).when(F.col("_s").isNull(), F.col("_cs")).otherwise(F.col("_cs") + F.col("_s"))
    return out.select("seq", "id", "ts", vc_sum.cast("long").alias("vc_sum"), F.greatest("_cm", "_m").alias("vc_max"))


OVER_SUM_MAX_SQL = f"""
WITH {_DEDUP}
SELECT seq, id, ts, CAST(sum(vc) OVER w AS BIGINT) AS vc_sum, max(vc) OVER w AS vc_max FROM d WINDOW w AS ({_BY_TIME})
"""


# ---------------------------------------------------------------- watermarks and late data


def watermark_audit(spark: SparkSession, tables_dir: str, delay: int = 3000, rows_per_bucket: int = RPB) -> DataFrame:
    """Watermark after every reading (largest time so far minus ``delay`` minus 1 ms) and lateness.

    A global prefix maximum in arrival order, computed in parallel ``seq`` ranges.
    """
    rows = readings(spark, tables_dir).select("seq", "ts")
    r = running(rows, [], ["seq"], [Running("_m", "max", F.col("ts")), Running("_pm", "max", F.col("ts"), exclusive=True)], rows_per_bucket)
    wm = F.col("_m") - F.lit(delay + 1)
    late = F.coalesce(F.col("ts") <= F.col("_pm") - F.lit(delay + 1), F.lit(False))
    return finish(r).select("seq", "ts", wm.alias("watermark"), late.alias("is_late"))


WATERMARK_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT seq, ts FROM sensor_readings)
SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) - 3001 AS watermark,
       coalesce(ts <= max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3001, false) AS is_late FROM d
"""


def _tagged_windows(spark: SparkSession, tables_dir: str, size: int, delay: int) -> DataFrame:
    """Distinct readings with their tumbling window ``_u`` and an ``is_late`` flag."""
    rows = distinct_readings(spark, tables_dir)
    per = rows.withColumn(UNIT, F.floor(F.col("ts") / F.lit(size)).cast("long"))
    cut = window_cutoffs(readings(spark, tables_dir).select("seq", "ts"), None, size, size, delay)
    return late_flag(per, cut)


def late_side_output_routes(spark: SparkSession, tables_dir: str, size: int = WINDOW_MS, delay: int = 3000) -> tuple[DataFrame, DataFrame]:
    """(main, late) readings: late when an earlier arrival put the watermark past its window's end."""
    tagged = _tagged_windows(spark, tables_dir, size, delay)
    cols = ["seq", "id", F.timestamp_millis(F.col(UNIT) * size).alias("window_start")]
    return tagged.where(~F.col("is_late")).select(*cols), tagged.where(F.col("is_late")).select(*cols)


def late_side_output(spark: SparkSession, tables_dir: str, size: int = WINDOW_MS, delay: int = 3000) -> DataFrame:
    """Every reading with its route, ``main`` or ``late``; each reading lands in exactly one."""
    tagged = _tagged_windows(spark, tables_dir, size, delay)
    return tagged.select(
        "seq", "id", F.timestamp_millis(F.col(UNIT) * size).alias("window_start"),
        F.when(F.col("is_late"), F.lit("late")).otherwise(F.lit("main")).alias("route"),
    )


LATE_SIDE_OUTPUT_SQL = """
WITH d AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings),
p AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m, CAST(floor(ts / 5000.0) AS BIGINT) AS u FROM d)
SELECT seq, id, make_timestamp(u * 5000 * 1000) AS window_start,
       CASE WHEN m >= u * 5000 + 5000 + 3000 THEN 'late' ELSE 'main' END AS route FROM p
"""


def _dropping_window(spark: SparkSession, tables_dir: str, size: int, delay: int) -> DataFrame:
    rows = distinct_readings(spark, tables_dir)
    per = rows.withColumn(UNIT, F.floor(F.col("ts") / F.lit(size)).cast("long"))
    cut = window_cutoffs(readings(spark, tables_dir).select("seq", "ts"), None, size, size, delay)
    kept = keep_on_time(per, cut)
    out = kept.groupBy("id", UNIT).agg(F.count(F.lit(1)).alias("n"), F.sum("vc").cast("long").alias("vc_sum"))
    return out.select("id", F.timestamp_millis(F.col(UNIT) * size).alias("window_start"), "n", "vc_sum")


def monotonic_window(spark: SparkSession, tables_dir: str, size: int = WINDOW_MS) -> DataFrame:
    """5-second window sums per gauge under a watermark with no tolerated disorder."""
    return _dropping_window(spark, tables_dir, size, 0)


def late_dropping_window(spark: SparkSession, tables_dir: str, size: int = WINDOW_MS, delay: int = 3000) -> DataFrame:
    """5-second window sums per gauge under a watermark tolerating ``delay`` ms of disorder."""
    return _dropping_window(spark, tables_dir, size, delay)


def _dropping_sql(delay: int) -> str:
    return f"""
WITH d AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings),
p AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m, CAST(floor(ts / 5000.0) AS BIGINT) AS u FROM d)
SELECT id, make_timestamp(u * 5000 * 1000) AS window_start, count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM p WHERE m IS NULL OR m < u * 5000 + 5000 + {delay} GROUP BY id, u
"""


MONOTONIC_WINDOW_SQL = _dropping_sql(0)
LATE_DROPPING_WINDOW_SQL = _dropping_sql(3000)


def allowed_lateness(spark: SparkSession, tables_dir: str, size: int = WINDOW_MS, delay: int = 3000, lateness: int = 2000) -> DataFrame:
    """5-second window sums that fire on time and once more for each late reading.

    Against the largest earlier event time ``M`` and window end ``E``: on time when ``M < E + delay``,
    late when ``E + delay <= M < E + delay + lateness``, dropped beyond. The on-time firing covers all
    on-time readings; each late reading fires again over everything accepted so far.
    """
    from pyspark.sql import Window

    rows = distinct_readings(spark, tables_dir)
    per = rows.withColumn(UNIT, F.floor(F.col("ts") / F.lit(size)).cast("long"))
    drivers = readings(spark, tables_dir).select("seq", "ts")
    late = window_cutoffs(drivers, None, size, size, delay)
    gone = window_cutoffs(drivers, None, size, size, delay + lateness)
    tagged = late_flag(late_flag(per, late, name="_late"), gone, name="_gone").where(~F.col("_gone"))
    on_time = tagged.where(~F.col("_late")).groupBy("id", UNIT).agg(F.count(F.lit(1)).alias("_on_n"), F.sum("vc").alias("_on_s"))
    w = Window.partitionBy("id", UNIT).orderBy("seq")
    late_rows = tagged.where(F.col("_late")).select(
        "id", UNIT, F.row_number().over(w).alias("_k"), F.sum("vc").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_ls")
    )
    first = on_time.select(
        "id", UNIT, F.lit(1).alias("firing"), F.col("_on_n").alias("n"), F.col("_on_s").cast("long").alias("vc_sum")
    )
    again = late_rows.join(on_time, ["id", UNIT], "left").select(
        "id",
        UNIT,
        (F.col("_k") + F.when(F.col("_on_n").isNull(), 0).otherwise(1)).cast("int").alias("firing"),
        (F.coalesce(F.col("_on_n"), F.lit(0)) + F.col("_k")).cast("long").alias("n"),
        F.when(F.col("_on_s").isNull() & F.col("_ls").isNull(), F.lit(None))
        .otherwise(F.coalesce(F.col("_on_s"), F.lit(0)) + F.coalesce(F.col("_ls"), F.lit(0)))
        .cast("long")
        .alias("vc_sum"),
    )
    both = first.unionByName(again)
    return both.select("id", F.timestamp_millis(F.col(UNIT) * size).alias("window_start"), F.col("firing").cast("int"), "n", "vc_sum")


ALLOWED_LATENESS_SQL = """
WITH d AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings),
p AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m, CAST(floor(ts / 5000.0) AS BIGINT) AS u FROM d),
c AS (SELECT *, CASE WHEN m >= u * 5000 + 10000 THEN 'drop' WHEN m >= u * 5000 + 8000 THEN 'late' ELSE 'on' END AS cls FROM p),
o AS (SELECT id, u, count(*) AS n, sum(vc) AS s FROM c WHERE cls = 'on' GROUP BY id, u),
l AS (SELECT id, u, row_number() OVER (PARTITION BY id, u ORDER BY seq) AS k,
             sum(vc) OVER (PARTITION BY id, u ORDER BY seq ROWS UNBOUNDED PRECEDING) AS ls FROM c WHERE cls = 'late')
SELECT id, make_timestamp(u * 5000 * 1000) AS window_start, 1 AS firing, CAST(n AS BIGINT) AS n, CAST(s AS BIGINT) AS vc_sum FROM o
UNION ALL
SELECT l.id, make_timestamp(l.u * 5000 * 1000), CAST(k + CASE WHEN o.n IS NULL THEN 0 ELSE 1 END AS INTEGER),
       CAST(coalesce(o.n, 0) + k AS BIGINT),
       CAST(CASE WHEN o.s IS NULL AND ls IS NULL THEN NULL ELSE coalesce(o.s, 0) + coalesce(ls, 0) END AS BIGINT)
FROM l LEFT JOIN o ON l.id = o.id AND l.u = o.u
"""


# ---------------------------------------------------------------- alerts and timers


def jump_alert(spark: SparkSession, tables_dir: str, limit: int = 10, rows_per_bucket: int = RPB) -> DataFrame:
    """Readings whose level exceeds the gauge's previous level by more than ``limit``."""
    rows = readings(spark, tables_dir).where(F.col("vc").isNotNull())
    out = alerts.jumps(rows, ["id"], "vc", limit, rows_per_bucket=rows_per_bucket)
    return out.select("seq", "id", "ts", "vc", "prev_vc")


JUMP_ALERT_SQL = f"""
WITH {_DEDUP}, p AS (SELECT *, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc FROM d WHERE vc IS NOT NULL)
SELECT seq, id, ts, vc, prev_vc FROM p WHERE vc - prev_vc > 10
"""


def rising_alert(spark: SparkSession, tables_dir: str, hold: int = 5000, rows_per_bucket: int = RPB) -> DataFrame:
    """Alerts when a gauge keeps rising, or stays silent, for ``hold`` ms of event time."""
    return alerts.rising_alerts(readings(spark, tables_dir), ["id"], "ts", "vc", hold, rows_per_bucket)


def timer_event_time(spark: SparkSession, tables_dir: str, gauge: str = "tank_hot", delay: int = 5000) -> DataFrame:
    """Event-time timers ``delay`` after each reading of ``gauge``; each distinct time fires once."""
    rows = readings(spark, tables_dir).where(F.col("id") == gauge)
    return rows.select("id", (F.col("ts") + F.lit(delay)).alias("fire_ts")).distinct()


TIMER_EVENT_TIME_SQL = "SELECT DISTINCT id, ts + 5000 AS fire_ts FROM sensor_readings WHERE id = 'tank_hot'"


# ---------------------------------------------------------------- routing, user aggregates, control feed


def parity_labels(vc) -> F.Column:
    """``['even', '0']`` or ``['odd', '1']`` by the parity of the level; NULL without a level."""
    return F.when(vc.isNull(), F.lit(None)).when(F.pmod(vc, F.lit(2)) == 0, F.array(F.lit("even"), F.lit("0"))).otherwise(
        F.array(F.lit("odd"), F.lit("1"))
    )


def label_routes(spark: SparkSession, tables_dir: str, label: str = "odd") -> DataFrame:
    """Readings labelled by parity, keeping those whose labels contain ``label``."""
    rows = distinct_readings(spark, tables_dir).withColumn("labels", parity_labels(F.col("vc")))
    return rows.where(F.array_contains("labels", label)).select("seq", "id", "vc", "labels")


LABEL_ROUTES_SQL = f"""
WITH {_DEDUP}
SELECT seq, id, vc, ['odd', '1'] AS labels FROM d WHERE vc IS NOT NULL AND vc % 2 <> 0
"""


def variadic_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gauge, the sum over all readings of ``ts + vc`` as a double (a missing level adds nothing)."""
    from tidepool.functions.udf import sum_of_args

    rows = distinct_readings(spark, tables_dir)
    return rows.groupBy("id").agg(sum_of_args(F.col("ts"), F.col("vc")).alias("total"))


VARIADIC_SUM_SQL = f"""
WITH {_DEDUP}
SELECT id, CAST(sum(ts + coalesce(vc, 0)) AS DOUBLE) AS total FROM d GROUP BY id
"""


def rule_ranges(rules: DataFrame) -> DataFrame:
    """Control rows as validity ranges ``[start, end)``; at equal times the larger ``seq`` wins."""
    from pyspark.sql import Window

    latest = rules.groupBy("ts").agg(F.max_by("value", "seq").alias("value"))
    return latest.select(
        F.col("ts").alias("_start"), F.lead("ts").over(Window.orderBy("ts")).alias("_end"), "value"
    )


def logic_for(value) -> F.Column:
    """Processing logic selected by a control value: exact '0' and '1' pick their logic."""
    return F.when(value == "0", F.lit("logic_0")).when(value == "1", F.lit("logic_1")).otherwise(F.lit("default"))


def join_broadcast_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with the logic of the control value in force at its event time.

    The control feed becomes a table of validity ranges, checked for size and broadcast to every
    task; readings before any control row take the default logic.
    """
    rules = broadcast_if_small(rule_ranges(read_table(spark, tables_dir, "rule_updates")), 100_000)
    rows = distinct_readings(spark, tables_dir)
    cond = (rows["ts"] >= rules["_start"]) & (rules["_end"].isNull() | (rows["ts"] < rules["_end"]))
    joined = rows.join(rules, cond, "left")
    return joined.select("seq", "id", "ts", "vc", logic_for(F.col("value")).alias("logic"))


JOIN_BROADCAST_RULE_SQL = f"""
WITH {_DEDUP},
r AS (SELECT ts AS rts, arg_max(value, seq) AS value FROM rule_updates GROUP BY ts)
SELECT d.seq, d.id, d.ts, d.vc,
       CASE WHEN r.value = '0' THEN 'logic_0' WHEN r.value = '1' THEN 'logic_1' ELSE 'default' END AS logic
FROM d ASOF LEFT JOIN r ON d.ts >= r.rts
"""
