"""Login abuse detection: repeated failures per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.keyed import DEFAULT_ROWS_PER_BUCKET, Running, finish, neighbors, running
from tidepool.operators.lateness import drop_disordered
from tidepool.sources.tables import read_table

RPB = DEFAULT_ROWS_PER_BUCKET
FAIL = "fail"


def login_failures(spark: SparkSession, tables_dir: str, within: int = 2, rows_per_bucket: int = RPB) -> DataFrame:
    """Alert when a user's login fails twice in a row by arrival, at most ``within`` seconds apart.

    A user holds at most one failure: after each failure, the later-stamped of the held one and the
    new one. Any other event clears it. So the held failure before a row is the latest-stamped
    failure since the user's last other event. Runs are numbered by a running count of other
    events; the running maximum of ``(run, ts)`` over earlier failures then carries the current
    run's latest failure exactly when one exists. Both scans share one shuffle. Pairs overlap.
    """
    from tidepool.operators.keyed import bucketed

    rows = bucketed(read_table(spark, tables_dir, "logins").select("seq", "user_id", "event_type", "ts"), ["user_id"], "seq", rows_per_bucket)
    is_fail = F.col("event_type") == FAIL
    r = running(rows, ["user_id"], ["seq"], [Running("_run", "sum", (~is_fail).cast("long"))], prepared=True)
    held = F.when(is_fail, F.struct(F.col("_run").alias("run"), F.col("ts").alias("ts")))
    r = finish(running(r, ["user_id"], ["seq"], [Running("_held", "max_struct", held, exclusive=True)], prepared=True))
    r = r.withColumn("held_ts", F.when(F.col("_held.run") == F.col("_run"), F.col("_held.ts")))
    alerts = r.where(is_fail & F.col("held_ts").isNotNull() & (F.abs(F.col("ts") - F.col("held_ts")) <= within))
    return alerts.select("user_id", "seq", "ts", "held_ts")


LOGIN_FAILURES_SQL = """
WITH d AS (SELECT DISTINCT seq, user_id, event_type, ts FROM logins),
r AS (SELECT *, sum(CASE WHEN event_type = 'fail' THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run FROM d),
h AS (SELECT *, max(CASE WHEN event_type = 'fail' THEN ts END) OVER (PARTITION BY user_id, run ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held_ts FROM r)
SELECT user_id, seq, ts, held_ts FROM h WHERE event_type = 'fail' AND held_ts IS NOT NULL AND abs(ts - held_ts) <= 2
"""


def login_failures_pattern(
    spark: SparkSession, tables_dir: str, within: int = 2, disorder: int = 20, rows_per_bucket: int = RPB
) -> DataFrame:
    """Two adjacent failed logins of a user in event-time order, less than ``within`` seconds apart.

    Rows more than ``disorder`` seconds behind an earlier arrival are dropped as late, as a stream
    with that watermark would; any other event between two failures breaks the pair.
    """
    rows = read_table(spark, tables_dir, "logins").select("seq", "user_id", "event_type", "ts")
    kept = drop_disordered(rows, rows, disorder)
    r = finish(neighbors(kept, ["user_id"], ["ts", "seq"], ["seq", "ts", "event_type"], before=1, after=0, rows_per_bucket=rows_per_bucket))
    prev = F.try_element_at("_prev", F.lit(1))
    pairs = r.where((F.col("event_type") == FAIL) & (prev["event_type"] == FAIL) & (F.col("ts") - prev["ts"] < within))
    return pairs.select(
        "user_id", prev["seq"].alias("first_seq"), F.col("seq").alias("second_seq"), prev["ts"].alias("first_ts"), F.col("ts").alias("second_ts")
    )


LOGIN_FAILURES_PATTERN_SQL = """
WITH d AS (SELECT DISTINCT seq, user_id, event_type, ts FROM logins),
p AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM d),
k AS (SELECT * FROM p WHERE m IS NULL OR m <= ts + 20),
n AS (SELECT *, lag(seq) OVER w AS pseq, lag(ts) OVER w AS pts, lag(event_type) OVER w AS pet FROM k WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, pseq AS first_seq, seq AS second_seq, pts AS first_ts, ts AS second_ts FROM n
WHERE event_type = 'fail' AND pet = 'fail' AND ts - pts < 2
"""
