"""Jobs that watch feeds as they grow: each stops when it has read what there is and resumes from its checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import scratch_path
from tidepool.sources.tables import read_table, stream_table
from tidepool.streaming import runner
from tidepool.streaming.ordered import Fold, fold_in_order
from tidepool.streaming.replay import arrival_files
from tidepool.streaming.standing import Judge, standing_reports, still_standing

DAY = 86400
#: Seconds since 1970 that no feed reaches: a row with this time ends all waits.
END_OF_TIME = 253_402_300_799


def order_judge(limit: int, patience: int) -> Judge:
    """Verdict of an order once it has a create and a pay, and a warning when one of them keeps the other waiting."""

    def judge(facts: list[tuple], now: int) -> tuple[list[tuple], set[tuple], int | None]:
        seen: dict[str, int] = {}
        for kind, ts in facts:
            if kind not in seen or ts < seen[kind]:
                seen[kind] = ts
        first, last = min(seen.values()), max(seen.values())
        reports, due = set(), None
        if len(seen) == 2:
            late = seen["pay"] - seen["create"] > limit
            reports.add(("paid_late" if late else "on_time", last))
            if last <= first + patience:
                return list(seen.items()), reports, None
        if len(seen) == 2 or now > 1000 * (first + patience):
            reports.add(("unpaid" if seen.get("create") == first else "no_create", first + patience))
        else:
            due = 1000 * (first + patience) + 1
        return list(seen.items()), reports, due

    return judge


def cart_judge(patience: int) -> Judge:
    """Carts that nothing followed in time.

    Rows at most ``patience`` apart form a stretch. Whatever else arrives inside one has a successor in
    time, so of a stretch only its start and its last row are kept.
    """

    def judge(facts: list[tuple], now: int) -> tuple[list[tuple], set[tuple], int | None]:
        kept: list[tuple] = []
        for start, *last in sorted(facts):
            if kept and start - max(k[1] for k in kept[-1:]) <= patience:
                kept[-1] = (kept[-1][0], *max(kept[-1][1:], tuple(last)))
            else:
                kept.append((start, *last))
        over = [k for k in kept[:-1]] + [k for k in kept[-1:] if now > 1000 * (k[1] + patience)]
        due = 1000 * (kept[-1][1] + patience) + 1 if len(over) < len(kept) and kept[-1][3] == "cart" else None
        return kept, {(seq, ts, ts + patience) for _, ts, seq, kind in over if kind == "cart"}, due

    return judge


def _watch(spark: SparkSession, tables_dir: str, feed: str, folder: str, reports: Callable[[DataFrame], DataFrame], close: bool) -> DataFrame:
    """Run a stream over a feed up to its present end and return the reports that stand.

    ``folder`` keeps progress, state and changes: a later run with the same folder goes on from there. With
    ``close``, a last row on a second source then ends all waits, as the end of the feed would.
    """
    runner.use_rocksdb_state(spark)
    closing = f"{folder}/closing"
    end = spark.range(1).select(F.lit(END_OF_TIME).alias("ts"))
    end.limit(0).write.mode("ignore").parquet(closing)

    def run() -> None:
        rows = stream_table(spark, tables_dir, feed).unionByName(spark.readStream.schema("ts long").parquet(closing), allowMissingColumns=True)
        runner.run(runner.to_parquet(reports(rows), f"{folder}/changes", f"{folder}/progress"))

    run()
    if close:
        end.write.mode("append").parquet(closing)
        run()
    return still_standing(spark.read.parquet(f"{folder}/changes"))


def order_timeout_stream(spark: SparkSession, tables_dir: str, folder: str | None = None, limit: int = 2700, patience: int = 3600, close: bool = True) -> DataFrame:
    """Warnings and verdicts of orders: ``order_id``, ``status`` and ``alert_ts``.

    ``unpaid`` or ``no_create`` when the other event doesn't come within ``patience`` seconds of the first;
    ``on_time`` or ``paid_late`` as soon as both are there. An early warning is taken back if the missing event
    arrives late but was in time.
    """

    def reports(rows: DataFrame) -> DataFrame:
        known = rows.where(F.col("event_type").isin("create", "pay") | F.col("order_id").isNull())
        return standing_reports(known, ["order_id"], ["event_type", "ts"], order_judge(limit, patience), "status string, alert_ts long")

    return _watch(spark, tables_dir, "order_events", folder or scratch_path(spark, "order-watch"), reports, close)


ORDER_TIMEOUT_STREAM_SQL = """
WITH p AS (SELECT order_id, min(ts) FILTER (event_type = 'create') AS c, min(ts) FILTER (event_type = 'pay') AS y
           FROM order_events WHERE event_type IN ('create', 'pay') GROUP BY order_id)
SELECT order_id, CASE WHEN y - c <= 2700 THEN 'on_time' ELSE 'paid_late' END AS status, greatest(c, y) AS alert_ts FROM p WHERE c IS NOT NULL AND y IS NOT NULL
UNION ALL SELECT order_id, 'unpaid', c + 3600 FROM p WHERE c IS NOT NULL AND (y IS NULL OR y > c + 3600)
UNION ALL SELECT order_id, 'no_create', y + 3600 FROM p WHERE y IS NOT NULL AND (c IS NULL OR c > y + 3600)
"""


def abandoned_carts(spark: SparkSession, tables_dir: str, folder: str | None = None, patience: int = DAY) -> DataFrame:
    """Items put into the cart that the user neither bought nor added again within ``patience`` seconds.

    A cart is reported once the feed's clock has passed its time: ``seq``, ``user_id``, ``item_id``, ``ts`` and ``due_ts``.
    """

    def reports(rows: DataFrame) -> DataFrame:
        # Other behaviour only moves the clock.
        matters = F.col("behavior").isin("cart", "buy")
        rows = rows.withColumns({"start": F.col("ts"), "user_id": F.when(matters, F.col("user_id"))})
        return standing_reports(rows, ["user_id", "item_id"], ["start", "ts", "seq", "behavior"], cart_judge(patience), "seq long, ts long, due_ts long")

    found = _watch(spark, tables_dir, "behaviors", folder or scratch_path(spark, "cart-watch"), reports, close=False)
    return found.select("seq", "user_id", "item_id", "ts", "due_ts")


ABANDONED_CARTS_SQL = """
WITH d AS (SELECT DISTINCT seq, user_id, item_id, behavior, ts FROM behaviors),
n AS (SELECT *, lead(ts) OVER (PARTITION BY user_id, item_id ORDER BY ts, seq) AS next_ts FROM d WHERE behavior IN ('cart', 'buy'))
SELECT seq, user_id, item_id, ts, ts + 86400 AS due_ts FROM n
WHERE behavior = 'cart' AND (next_ts IS NULL OR next_ts > ts + 86400) AND ts + 86400 < (SELECT max(ts) FROM behaviors)
"""


def _replay(spark: SparkSession, tables_dir: str, feed: str, results: Callable[[DataFrame], DataFrame], folder: str | None, files: int, close: bool = True) -> DataFrame:
    """Run a stream over a stored feed one file at a time, in the order of arrival, and return what it wrote."""
    folder = folder or scratch_path(spark, f"replay-{feed}")
    rows = read_table(spark, tables_dir, feed)
    arrival_files(rows, f"{folder}/feed", files)
    if close:
        # A last row without a key lets the watermark pass all others.
        end = spark.range(1).select(*(F.lit(END_OF_TIME * (1000 if feed == "sensor_readings" else 1) if f.name == "ts" else None).cast(f.dataType).alias(f.name) for f in rows.schema))
        end.write.mode("append").parquet(f"{folder}/feed")
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/feed")
    with runner.short_batches(spark):
        query = runner.to_parquet(results(stream), f"{folder}/results", f"{folder}/progress")
    runner.run(query)
    return spark.read.parquet(f"{folder}/results")


def rising_fold(hold: int) -> Fold:
    """Alerts when a level has not fallen, or nothing came, for ``hold`` ms; remembers the last level and the deadline."""

    def fold(rows: list[tuple], memory: list | None, watermark: int) -> tuple[list[tuple], list | None, int | None]:
        level, deadline = memory or (None, None)
        alerts = []
        for ts, _, vc in rows:
            if deadline is not None and ts > deadline:
                alerts.append((deadline,))
                deadline = None
            if deadline is None or vc <= level:
                deadline = ts + hold
            level = vc
        if deadline is not None and deadline <= watermark:
            alerts.append((deadline,))
            deadline = None
        return alerts, [level, deadline], deadline

    return fold


def rising_alert_stream(spark: SparkSession, tables_dir: str, folder: str | None = None, hold: int = 5000, files: int = 48) -> DataFrame:
    """Gauges whose level kept rising, or that stayed silent, for ``hold`` ms: ``id`` and ``alert_ts``, from a stream with 3 s of disorder."""
    return _replay(spark, tables_dir, "sensor_readings", lambda rows: fold_in_order(
        rows, "id", ["ts", "seq", "vc"], rising_fold(hold), "alert_ts long", "3 seconds", "vc IS NOT NULL"), folder, files)


def surge_fold(above: int, span: int) -> Fold:
    """First readings that are more than ``above`` over the mean of the last ``span`` ms; remembers those readings."""

    def fold(rows: list[tuple], memory: list | None, watermark: int) -> tuple[list[tuple], list | None, int | None]:
        recent, high = memory or ([], False)
        recent, start, total = [tuple(r) for r in recent], 0, sum(vc for _, vc in recent)
        warnings = []
        for ts, seq, vc in rows:
            while start < len(recent) and recent[start][0] < ts - span:
                total -= recent[start][1]
                start += 1
            n = len(recent) - start
            before, high = high, n > 0 and vc * n > total + above * n
            if high and not before:
                warnings.append((seq, ts, vc, total / n))
            recent.append((ts, vc))
            total += vc
        return warnings, [recent[start:], high], None

    return fold


def surge_warnings(spark: SparkSession, tables_dir: str, folder: str | None = None, above: int = 10, span: int = 600_000, files: int = 48) -> DataFrame:
    """One warning when a gauge's level rises more than ``above`` over its mean of the last ten minutes."""
    found = _replay(spark, tables_dir, "sensor_readings", lambda rows: fold_in_order(
        rows, "id", ["ts", "seq", "vc"], surge_fold(above, span), "seq long, ts long, vc int, avg_vc double", "3 seconds", "vc IS NOT NULL"), folder, files)
    return found.select("seq", "id", "ts", "vc", "avg_vc")


def takeover_fold(failures: int, span: int) -> Fold:
    """Successes right after ``failures`` or more failures at most ``span`` ms older; remembers the unbroken failures."""

    def fold(rows: list[tuple], memory: list | None, watermark: int) -> tuple[list[tuple], list | None, int | None]:
        failed, found = memory or [], []
        for ts, seq, kind, ip in rows:
            if kind == "fail":
                failed = [t for t in failed if t >= ts - span] + [ts]
                continue
            recent = sum(t >= ts - span for t in failed)
            if kind == "success" and recent >= failures:
                found.append((seq, ip, ts // 1000, recent))
            failed = []
        return found, failed, None

    return fold


def account_takeovers(spark: SparkSession, tables_dir: str, folder: str | None = None, failures: int = 3, span: int = 60, files: int = 48) -> DataFrame:
    """Logins that succeed right after ``failures`` or more failures of the user within ``span`` seconds."""
    found = _replay(spark, tables_dir, "logins", lambda rows: fold_in_order(
        rows.withColumn("ms", F.col("ts") * 1000), "user_id", ["ms", "seq", "event_type", "ip"], takeover_fold(failures, 1000 * span), "seq long, ip string, ts long, fails long", "20 seconds"), folder, files)
    return found.select("seq", "user_id", "ip", "ts", "fails")
