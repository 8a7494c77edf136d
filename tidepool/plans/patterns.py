"""Event-sequence patterns over the user-behaviour feed.

Per user, rows are ordered by ``(ts, seq)``. Stages test ``behavior`` exactly: A is a page view
(``pv``), B an add-to-cart (``cart``), C a purchase (``buy``); ``fav`` stops loops. Any other value,
dirty or NULL, is simply another event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.joins import near_buckets, time_bucket_self_pairs
from tidepool.operators.keyed import BUCKET, DEFAULT_ROWS_PER_BUCKET, Running, finish, running
from tidepool.operators.patterns import first_later, nth, with_next
from tidepool.sources.tables import read_table

RPB = DEFAULT_ROWS_PER_BUCKET
KEY = ["user_id"]
ORDER = ["ts", "seq"]
A, B, C, STOP = "pv", "cart", "buy", "fav"


def events(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """The behaviour feed narrowed to what the patterns read (plus ``extra`` columns)."""
    return read_table(spark, tables_dir, "behaviors").select("seq", "user_id", *extra, "behavior", "ts")


def is_(stage: str):
    return F.col("behavior") == stage


_DEDUP = "d AS (SELECT DISTINCT seq, user_id, item_id, behavior, ts FROM behaviors)"
_W = "PARTITION BY user_id ORDER BY ts, seq"


def pattern_next(spark: SparkSession, tables_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """A page view whose very next event is an add-to-cart."""
    r = with_next(events(spark, tables_dir), KEY, ORDER, ["seq", "ts", "behavior"], 1, rows_per_bucket=rows_per_bucket)
    n = nth("_next", 1)
    return r.where(is_(A) & (n["behavior"] == B)).select("user_id", F.col("seq").alias("a_seq"), F.col("ts").alias("a_ts"), n["seq"].alias("b_seq"), n["ts"].alias("b_ts"))


PATTERN_NEXT_SQL = f"""
WITH {_DEDUP}, n AS (SELECT *, lead(behavior) OVER w AS nb, lead(seq) OVER w AS nseq, lead(ts) OVER w AS nts FROM d WINDOW w AS ({_W}))
SELECT user_id, seq AS a_seq, ts AS a_ts, nseq AS b_seq, nts AS b_ts FROM n WHERE behavior = 'pv' AND nb = 'cart'
"""


def _first_b(spark: SparkSession, tables_dir: str, rows_per_bucket: int) -> DataFrame:
    r = first_later(events(spark, tables_dir), KEY, is_(B), [], "_b", rows_per_bucket=rows_per_bucket)
    return r.where(is_(A))


def pattern_followed_by(spark: SparkSession, tables_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """A page view followed, other events allowed between, by the first later add-to-cart."""
    r = _first_b(spark, tables_dir, rows_per_bucket)
    return r.where(F.col("_b").isNotNull()).select("user_id", F.col("seq").alias("a_seq"), F.col("_b.seq").alias("b_seq"))


_FIRST_B = f"""n AS (SELECT *, min(CASE WHEN behavior = 'cart' THEN {{'ts': ts, 'seq': seq}} END)
                     OVER (PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS fb FROM d)"""

PATTERN_FOLLOWED_BY_SQL = f"""
WITH {_DEDUP}, {_FIRST_B}
SELECT user_id, seq AS a_seq, fb.seq AS b_seq FROM n WHERE behavior = 'pv' AND fb IS NOT NULL
"""


def pattern_within(spark: SparkSession, tables_dir: str, limit: int = 3600, rows_per_bucket: int = RPB) -> DataFrame:
    """A page view and the first later add-to-cart, less than ``limit`` seconds after it."""
    r = _first_b(spark, tables_dir, rows_per_bucket)
    return r.where(F.col("_b.ts") - F.col("ts") < limit).select("user_id", F.col("seq").alias("a_seq"), F.col("_b.seq").alias("b_seq"))


PATTERN_WITHIN_SQL = f"""
WITH {_DEDUP}, {_FIRST_B}
SELECT user_id, seq AS a_seq, fb.seq AS b_seq FROM n WHERE behavior = 'pv' AND fb.ts - ts < 3600
"""


def pattern_timeout_routes(spark: SparkSession, tables_dir: str, limit: int = 3600, rows_per_bucket: int = RPB) -> tuple[DataFrame, DataFrame]:
    """(matched, timed_out): page views with an add-to-cart within ``limit`` s, and those without."""
    r = _first_b(spark, tables_dir, rows_per_bucket)
    ok = F.coalesce(F.col("_b.ts") - F.col("ts") < limit, F.lit(False))
    matched = r.where(ok).select("user_id", F.col("seq").alias("a_seq"), F.lit("matched").alias("status"), F.col("_b.seq").alias("b_seq"), F.lit(None).cast("long").alias("timeout_ts"))
    timed_out = r.where(~ok).select("user_id", F.col("seq").alias("a_seq"), F.lit("timeout").alias("status"), F.lit(None).cast("long").alias("b_seq"), (F.col("ts") + limit).alias("timeout_ts"))
    return matched, timed_out


def pattern_timeouts(spark: SparkSession, tables_dir: str, limit: int = 3600, rows_per_bucket: int = RPB) -> DataFrame:
    """Both outputs of :func:`pattern_timeout_routes`, one row per page view."""
    matched, timed_out = pattern_timeout_routes(spark, tables_dir, limit, rows_per_bucket)
    return matched.unionByName(timed_out)


PATTERN_TIMEOUTS_SQL = f"""
WITH {_DEDUP}, {_FIRST_B}
SELECT user_id, seq AS a_seq, CASE WHEN coalesce(fb.ts - ts < 3600, false) THEN 'matched' ELSE 'timeout' END AS status,
       CASE WHEN coalesce(fb.ts - ts < 3600, false) THEN fb.seq END AS b_seq,
       CASE WHEN coalesce(fb.ts - ts < 3600, false) THEN NULL ELSE ts + 3600 END AS timeout_ts
FROM n WHERE behavior = 'pv'
"""


def pattern_followed_by_any(spark: SparkSession, tables_dir: str, within: int = 60) -> DataFrame:
    """Each page view with every later add-to-cart of the user less than ``within`` seconds after it."""
    ev = events(spark, tables_dir).distinct()
    a = ev.where(is_(A)).select("user_id", F.col("seq").alias("a_seq"), F.col("ts").alias("a_ts"), F.floor(F.col("ts") / within).cast("long").alias("_b"))
    b0 = ev.where(is_(B)).select("user_id", F.col("seq").alias("b_seq"), F.col("ts").alias("b_ts"), F.floor(F.col("ts") / within).cast("long").alias("_bb"))
    b = b0.withColumn("_b", F.explode(F.array(F.col("_bb"), F.col("_bb") - 1)))
    j = a.join(b, ["user_id", "_b"])
    after = F.struct("b_ts", "b_seq") > F.struct("a_ts", "a_seq")
    return j.where(after & (F.col("b_ts") - F.col("a_ts") < within)).select("user_id", "a_seq", "b_seq")


PATTERN_FOLLOWED_BY_ANY_SQL = f"""
WITH {_DEDUP}
SELECT a.user_id, a.seq AS a_seq, b.seq AS b_seq FROM d a JOIN d b ON a.user_id = b.user_id
WHERE a.behavior = 'pv' AND b.behavior = 'cart' AND (b.ts > a.ts OR (b.ts = a.ts AND b.seq > a.seq)) AND b.ts - a.ts < 60
"""


def pattern_not_next(spark: SparkSession, tables_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """A page view whose next event exists and is not an add-to-cart."""
    r = with_next(events(spark, tables_dir), KEY, ORDER, ["seq", "behavior"], 1, rows_per_bucket=rows_per_bucket)
    n = nth("_next", 1)
    return r.where(is_(A) & n.isNotNull() & ~F.coalesce(n["behavior"] == B, F.lit(False))).select(
        "user_id", F.col("seq").alias("a_seq"), F.col("ts").alias("a_ts")
    )


PATTERN_NOT_NEXT_SQL = f"""
WITH {_DEDUP}, n AS (SELECT *, lead(behavior) OVER w AS nb, lead(seq) OVER w AS nseq FROM d WINDOW w AS ({_W}))
SELECT user_id, seq AS a_seq, ts AS a_ts FROM n WHERE behavior = 'pv' AND nseq IS NOT NULL AND (nb IS NULL OR nb <> 'cart')
"""


def pattern_not_followed_by(spark: SparkSession, tables_dir: str, relaxed: bool = False, rows_per_bucket: int = RPB) -> DataFrame:
    """A page view, no add-to-cart, then a purchase.

    Directly attached (default): the view's next event is the purchase. ``relaxed=True`` lets other
    events stand between, as long as the first later purchase comes before any later add-to-cart.
    """
    ev = events(spark, tables_dir)
    if not relaxed:
        r = with_next(ev, KEY, ORDER, ["seq", "behavior"], 1, rows_per_bucket=rows_per_bucket)
        n = nth("_next", 1)
        return r.where(is_(A) & (n["behavior"] == C)).select("user_id", F.col("seq").alias("a_seq"), n["seq"].alias("c_seq"))
    r = first_later(ev, KEY, is_(C), [], "_c", rows_per_bucket=rows_per_bucket)
    r = first_later(r, KEY, is_(B), [], "_b", rows_per_bucket=rows_per_bucket).where(is_(A) & F.col("_c").isNotNull())
    clean = F.col("_b").isNull() | (F.struct(F.col("_b.ts"), F.col("_b.seq")) > F.struct(F.col("_c.ts"), F.col("_c.seq")))
    return r.where(clean).select("user_id", F.col("seq").alias("a_seq"), F.col("_c.seq").alias("c_seq"))


PATTERN_NOT_FOLLOWED_BY_SQL = f"""
WITH {_DEDUP}, n AS (SELECT *, lead(behavior) OVER w AS nb, lead(seq) OVER w AS nseq FROM d WINDOW w AS ({_W}))
SELECT user_id, seq AS a_seq, nseq AS c_seq FROM n WHERE behavior = 'pv' AND nb = 'buy'
"""


def pattern_times(spark: SparkSession, tables_dir: str, count: int = 2, rows_per_bucket: int = RPB) -> DataFrame:
    """``count`` page views of a user in a row among page views (other events skipped); overlapping."""
    views = events(spark, tables_dir).where(is_(A))
    r = with_next(views, KEY, ORDER, ["seq"], count - 1, rows_per_bucket=rows_per_bucket)
    last = nth("_next", count - 1)
    return r.where(last.isNotNull()).select("user_id", F.col("seq").alias("first_seq"), last["seq"].alias("second_seq"))


PATTERN_TIMES_SQL = f"""
WITH {_DEDUP}, n AS (SELECT *, lead(seq) OVER ({_W}) AS nseq FROM d WHERE behavior = 'pv')
SELECT user_id, seq AS first_seq, nseq AS second_seq FROM n WHERE nseq IS NOT NULL
"""


def _numbered_views(spark: SparkSession, tables_dir: str, within: int, rows_per_bucket: int) -> DataFrame:
    """Page views with their number among the user's page views and their stop segment, and where others are near."""
    ev = events(spark, tables_dir)
    r = running(
        ev, KEY, ORDER,
        [Running("_a_no", "sum", is_(A).cast("long")), Running("_seg", "sum", F.coalesce(is_(STOP), F.lit(False)).cast("long"))],
        rows_per_bucket,
    )
    return finish(near_buckets(r.where(is_(A)), [*KEY, BUCKET], "ts", ORDER, within, cut=F.col("_hot")))


def _loop_pairs(views: DataFrame, within: int, seg: bool, total: int) -> DataFrame:
    keys = ["user_id", "_seg"] if seg else ["user_id"]
    pairs = time_bucket_self_pairs(views, keys, "ts", within, ["seq", "ts", "_a_no"], ["ts", "seq"], total)
    return pairs.select(
        "user_id", F.col("first_seq").alias("start_seq"), F.col("second_seq").alias("end_seq"),
        (F.col("second__a_no") - F.col("first__a_no") + 1).cast("long").alias("n"),
    )


def pattern_times_range(spark: SparkSession, tables_dir: str, within: int = 60, rows_per_bucket: int = RPB) -> DataFrame:
    """Runs of two or more page views (other events skipped) spanning less than ``within`` seconds."""
    return _loop_pairs(_numbered_views(spark, tables_dir, within, rows_per_bucket), within, seg=False, total=events(spark, tables_dir).count())


PATTERN_TIMES_RANGE_SQL = f"""
WITH {_DEDUP}, a AS (SELECT *, row_number() OVER ({_W}) AS i FROM d WHERE behavior = 'pv')
SELECT x.user_id, x.seq AS start_seq, y.seq AS end_seq, CAST(y.i - x.i + 1 AS BIGINT) AS n
FROM a x JOIN a y ON x.user_id = y.user_id AND y.i > x.i AND y.ts - x.ts < 60
"""


def pattern_until(spark: SparkSession, tables_dir: str, within: int = 60, rows_per_bucket: int = RPB) -> DataFrame:
    """As :func:`pattern_times_range`, but a favourite event cuts the runs and belongs to none."""
    return _loop_pairs(_numbered_views(spark, tables_dir, within, rows_per_bucket), within, seg=True, total=events(spark, tables_dir).count())


PATTERN_UNTIL_SQL = f"""
WITH {_DEDUP},
s AS (SELECT *, sum(CASE WHEN behavior = 'fav' THEN 1 ELSE 0 END) OVER ({_W} ROWS UNBOUNDED PRECEDING) AS seg FROM d),
a AS (SELECT *, row_number() OVER (PARTITION BY user_id, seg ORDER BY ts, seq) AS i FROM s WHERE behavior = 'pv')
SELECT x.user_id, x.seq AS start_seq, y.seq AS end_seq, CAST(y.i - x.i + 1 AS BIGINT) AS n
FROM a x JOIN a y ON x.user_id = y.user_id AND x.seg = y.seg AND y.i > x.i AND y.ts - x.ts < 60
"""


def pattern_combinations(spark: SparkSession, tables_dir: str, within: int = 60, rows_per_bucket: int = RPB) -> DataFrame:
    """Every ordered pair of a user's page views less than ``within`` seconds apart."""
    views = events(spark, tables_dir).where(is_(A)).distinct()
    pairs = time_bucket_self_pairs(views, ["user_id"], "ts", within, ["seq", "ts"], ["ts", "seq"], events(spark, tables_dir).count())
    return pairs.select("user_id", "first_seq", "second_seq")


PATTERN_COMBINATIONS_SQL = f"""
WITH {_DEDUP}, a AS (SELECT * FROM d WHERE behavior = 'pv')
SELECT x.user_id, x.seq AS first_seq, y.seq AS second_seq FROM a x JOIN a y
ON x.user_id = y.user_id AND (y.ts > x.ts OR (y.ts = x.ts AND y.seq > x.seq)) AND y.ts - x.ts < 60
"""


def pattern_consecutive(spark: SparkSession, tables_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Two page views of a user with no other event between them; overlapping."""
    r = with_next(events(spark, tables_dir), KEY, ORDER, ["seq", "behavior"], 1, rows_per_bucket=rows_per_bucket)
    n = nth("_next", 1)
    return r.where(is_(A) & (n["behavior"] == A)).select("user_id", F.col("seq").alias("first_seq"), n["seq"].alias("second_seq"))


PATTERN_CONSECUTIVE_SQL = f"""
WITH {_DEDUP}, n AS (SELECT *, lead(behavior) OVER w AS nb, lead(seq) OVER w AS nseq FROM d WINDOW w AS ({_W}))
SELECT user_id, seq AS first_seq, nseq AS second_seq FROM n WHERE behavior = 'pv' AND nb = 'pv'
"""


def pattern_greedy(spark: SparkSession, tables_dir: str, low: int = 2, high: int = 3, rows_per_bucket: int = RPB) -> DataFrame:
    """A loop of ``low`` to ``high`` adjacent page views, then directly an event of the next stage.

    The next stage accepts a page view or an add-to-cart, so a page view fits both stages. The loop
    takes page views greedily while it has room; the event right after the loop must then fit the
    next stage. One match per starting page view; matches may overlap.
    """
    r = with_next(events(spark, tables_dir), KEY, ORDER, ["seq", "behavior"], high, rows_per_bucket=rows_per_bucket)
    beh = [F.col("behavior")] + [nth("_next", i)["behavior"] for i in range(1, high + 1)]
    seqs = [F.col("seq")] + [nth("_next", i)["seq"] for i in range(1, high + 1)]
    run, length = F.lit(True), F.lit(0)
    for b in beh[:high]:
        run = run & F.coalesce(b == A, F.lit(False))
        length = length + run.cast("int")
    pick = lambda cols, offset: F.coalesce(*[F.when(length == n, cols[n + offset]) for n in range(low, high + 1)])
    next_beh, next_seq, last_seq = pick(beh, 0), pick(seqs, 0), pick(seqs, -1)
    matched = (length >= low) & F.coalesce(next_beh.isin(A, B), F.lit(False))
    return r.where(matched).select(
        "user_id", F.col("seq").alias("start_seq"), length.cast("int").alias("loop_len"), last_seq.alias("end_seq"), next_seq.alias("b_seq")
    )


PATTERN_GREEDY_SQL = f"""
WITH {_DEDUP},
n AS (SELECT *, lead(behavior, 1) OVER w AS b1, lead(behavior, 2) OVER w AS b2, lead(behavior, 3) OVER w AS b3,
             lead(seq, 1) OVER w AS s1, lead(seq, 2) OVER w AS s2, lead(seq, 3) OVER w AS s3 FROM d WINDOW w AS ({_W})),
l AS (SELECT *, CASE WHEN behavior = 'pv' AND b1 = 'pv' AND b2 = 'pv' THEN 3 WHEN behavior = 'pv' AND b1 = 'pv' THEN 2 ELSE 0 END AS len FROM n)
SELECT user_id, seq AS start_seq, CAST(len AS INTEGER) AS loop_len, CASE len WHEN 3 THEN s2 ELSE s1 END AS end_seq,
       CASE len WHEN 3 THEN s3 ELSE s2 END AS b_seq
FROM l WHERE len >= 2 AND (CASE len WHEN 3 THEN b3 ELSE b2 END) IN ('pv', 'cart')
"""


def pattern_optional(spark: SparkSession, tables_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Every add-to-cart alone (form ``b``), and also with its two directly preceding page views (``aab``)."""
    r = with_next(events(spark, tables_dir), KEY, ORDER, ["seq", "behavior"], 0, before=2, rows_per_bucket=rows_per_bucket)
    p1, p2 = nth("_prev", -1), nth("_prev", -2)
    alone = F.struct(F.lit("b").alias("form"), F.lit(None).cast("long").alias("a1_seq"), F.lit(None).cast("long").alias("a2_seq"))
    both = F.struct(F.lit("aab").alias("form"), p2["seq"].alias("a1_seq"), p1["seq"].alias("a2_seq"))
    forms = F.when((p1["behavior"] == A) & (p2["behavior"] == A), F.array(alone, both)).otherwise(F.array(alone))
    out = r.where(is_(B)).select("user_id", F.col("seq").alias("b_seq"), F.explode(forms).alias("_f"))
    return out.select("user_id", "b_seq", "_f.form", "_f.a1_seq", "_f.a2_seq")


PATTERN_OPTIONAL_SQL = f"""
WITH {_DEDUP}, n AS (SELECT *, lag(behavior, 1) OVER w AS p1, lag(behavior, 2) OVER w AS p2, lag(seq, 1) OVER w AS s1, lag(seq, 2) OVER w AS s2
                     FROM d WINDOW w AS ({_W}))
SELECT user_id, seq AS b_seq, 'b' AS form, CAST(NULL AS BIGINT) AS a1_seq, CAST(NULL AS BIGINT) AS a2_seq FROM n WHERE behavior = 'cart'
UNION ALL
SELECT user_id, seq, 'aab', s2, s1 FROM n WHERE behavior = 'cart' AND p1 = 'pv' AND p2 = 'pv'
"""


def pattern_group(spark: SparkSession, tables_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """A view-then-cart pair repeated twice in a row: four adjacent events; overlapping."""
    shape = [A, B, A, B]
    r = with_next(events(spark, tables_dir), KEY, ORDER, ["seq", "behavior"], len(shape) - 1, rows_per_bucket=rows_per_bucket)
    cond = is_(shape[0])
    for i, stage in enumerate(shape[1:], start=1):
        cond = cond & (nth("_next", i)["behavior"] == stage)
    return r.where(cond).select("user_id", F.col("seq").alias("start_seq"), nth("_next", len(shape) - 1)["seq"].alias("end_seq"))


PATTERN_GROUP_SQL = f"""
WITH {_DEDUP}, n AS (SELECT *, lead(behavior, 1) OVER w AS b1, lead(behavior, 2) OVER w AS b2, lead(behavior, 3) OVER w AS b3,
                     lead(seq, 3) OVER w AS s3 FROM d WINDOW w AS ({_W}))
SELECT user_id, seq AS start_seq, s3 AS end_seq FROM n WHERE behavior = 'pv' AND b1 = 'cart' AND b2 = 'pv' AND b3 = 'cart'
"""


def pattern_skip_past_last(spark: SparkSession, tables_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Non-overlapping view-then-cart matches: after a match the scan resumes past its add-to-cart.

    Scanning this way, an add-to-cart ends a match exactly when a page view came after the previous
    add-to-cart, and the match starts at the earliest such page view. Numbering rows by the count of
    earlier add-to-carts groups each add-to-cart with the page views since the previous one.
    """
    ev = events(spark, tables_dir)
    r = finish(running(ev, KEY, ORDER, [Running("_seg", "sum", is_(B).cast("long"), exclusive=True)], rows_per_bucket))
    r = r.withColumn("_seg", F.coalesce("_seg", F.lit(0)))
    seg = r.groupBy("user_id", "_seg").agg(
        F.min(F.when(is_(A), F.struct("ts", "seq"))).alias("_a"), F.min(F.when(is_(B), F.col("seq"))).alias("b_seq")
    )
    return seg.where(F.col("_a").isNotNull() & F.col("b_seq").isNotNull()).select("user_id", F.col("_a.seq").alias("a_seq"), "b_seq")


PATTERN_SKIP_PAST_LAST_SQL = f"""
WITH {_DEDUP},
s AS (SELECT *, coalesce(sum(CASE WHEN behavior = 'cart' THEN 1 ELSE 0 END) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg FROM d),
g AS (SELECT user_id, seg, min(CASE WHEN behavior = 'pv' THEN {{'ts': ts, 'seq': seq}} END) AS a, min(CASE WHEN behavior = 'cart' THEN seq END) AS b_seq
      FROM s GROUP BY user_id, seg)
SELECT user_id, a.seq AS a_seq, b_seq FROM g WHERE a IS NOT NULL AND b_seq IS NOT NULL
"""


def pattern_iterative(spark: SparkSession, tables_dir: str, limit: int = 3600, rows_per_bucket: int = RPB) -> DataFrame:
    """A second stage whose condition reads the event matched by the first stage.

    Stage one is a page view; stage two is the first later add-to-cart whose item equals the item of
    the page view matched in stage one, less than ``limit`` seconds later. Reading the earlier match
    turns into a key: the scan runs per (user, item).
    """
    ev = events(spark, tables_dir, "item_id").where(F.col("item_id").isNotNull())
    r = first_later(ev, ["user_id", "item_id"], is_(B), [], "_b", rows_per_bucket=rows_per_bucket)
    r = r.where(is_(A) & (F.col("_b.ts") - F.col("ts") < limit))
    return r.select("user_id", "item_id", F.col("seq").alias("a_seq"), F.col("_b.seq").alias("b_seq"))


PATTERN_ITERATIVE_SQL = f"""
WITH {_DEDUP},
n AS (SELECT *, min(CASE WHEN behavior = 'cart' THEN {{'ts': ts, 'seq': seq}} END)
               OVER (PARTITION BY user_id, item_id ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS fb
      FROM d WHERE item_id IS NOT NULL)
SELECT user_id, item_id, seq AS a_seq, fb.seq AS b_seq FROM n WHERE behavior = 'pv' AND fb.ts - ts < 3600
"""


def pattern_conditions(spark: SparkSession, tables_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Combined stage conditions: a page view or favourite (OR) whose very next event is an
    add-to-cart that also (AND) comes within 10 minutes."""
    r = with_next(events(spark, tables_dir), KEY, ORDER, ["seq", "ts", "behavior"], 1, rows_per_bucket=rows_per_bucket)
    n = nth("_next", 1)
    first = is_(A) | is_(STOP)
    second = (n["behavior"] == B) & (n["ts"] - F.col("ts") < 600)
    return r.where(first & second).select("user_id", F.col("seq").alias("a_seq"), n["seq"].alias("b_seq"))


PATTERN_CONDITIONS_SQL = f"""
WITH {_DEDUP}, n AS (SELECT *, lead(behavior) OVER w AS nb, lead(seq) OVER w AS nseq, lead(ts) OVER w AS nts FROM d WINDOW w AS ({_W}))
SELECT user_id, seq AS a_seq, nseq AS b_seq FROM n WHERE (behavior = 'pv' OR behavior = 'fav') AND nb = 'cart' AND nts - ts < 600
"""
