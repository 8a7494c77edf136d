"""Order jobs: payment timeouts and reconciliation with provider receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.keyed import DEFAULT_ROWS_PER_BUCKET, finish, neighbors
from tidepool.operators.lateness import drop_disordered
from tidepool.sources.tables import read_table

RPB = DEFAULT_ROWS_PER_BUCKET


def order_timeout(spark: SparkSession, tables_dir: str, limit: int = 2700) -> DataFrame:
    """Final status per order: ``on_time``, ``paid_late``, ``unpaid`` or ``no_create``.

    First create and first pay per order come from one partial aggregate; a pay stamped before its
    create is on time. Repeated rows do not change a minimum, so no de-duplication is needed.
    """
    ev = read_table(spark, tables_dir, "order_events")
    per = ev.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("ts"))).alias("create_ts"),
        F.min(F.when(F.col("event_type") == "pay", F.col("ts"))).alias("pay_ts"),
    )
    per = per.where(F.col("create_ts").isNotNull() | F.col("pay_ts").isNotNull())
    status = (
        F.when(F.col("create_ts").isNull(), F.lit("no_create"))
        .when(F.col("pay_ts").isNull(), F.lit("unpaid"))
        .when(F.col("pay_ts") - F.col("create_ts") <= limit, F.lit("on_time"))
        .otherwise(F.lit("paid_late"))
    )
    return per.select("order_id", status.alias("status"), "create_ts", "pay_ts")


ORDER_TIMEOUT_SQL = """
WITH p AS (SELECT order_id, min(CASE WHEN event_type = 'create' THEN ts END) AS create_ts,
                  min(CASE WHEN event_type = 'pay' THEN ts END) AS pay_ts
           FROM order_events WHERE event_type IN ('create', 'pay') GROUP BY order_id)
SELECT order_id, CASE WHEN create_ts IS NULL THEN 'no_create' WHEN pay_ts IS NULL THEN 'unpaid'
                      WHEN pay_ts - create_ts <= 2700 THEN 'on_time' ELSE 'paid_late' END AS status, create_ts, pay_ts
FROM p
"""


def order_timeout_pattern(
    spark: SparkSession, tables_dir: str, limit: int = 2700, disorder: int = 20, rows_per_bucket: int = RPB
) -> DataFrame:
    """Optional create followed directly by its pay within ``limit`` seconds (strictly less).

    Per order in event-time order, after dropping rows more than ``disorder`` seconds behind an
    earlier arrival: a create whose next event is a pay in time is ``matched``; other creates are
    ``timeout``; pays not matched that way are ``no_create`` (so a late pay is reported as both).
    """
    ev = read_table(spark, tables_dir, "order_events")
    rows = ev.where(F.col("event_type").isin("create", "pay")).select("seq", "order_id", "event_type", "ts")
    kept = drop_disordered(rows, rows, disorder)
    r = finish(neighbors(kept, ["order_id"], ["ts", "seq"], ["event_type", "ts"], before=1, after=1, rows_per_bucket=rows_per_bucket))
    nxt = F.try_element_at("_next", F.lit(1))
    prv = F.try_element_at("_prev", F.lit(-1))
    is_create, is_pay = F.col("event_type") == "create", F.col("event_type") == "pay"
    create_matched = is_create & (nxt["event_type"] == "pay") & (nxt["ts"] - F.col("ts") < limit)
    pay_matched = is_pay & (prv["event_type"] == "create") & (F.col("ts") - prv["ts"] < limit)
    kind = (
        F.when(create_matched, F.lit("matched")).when(is_create, F.lit("timeout")).when(pay_matched, F.lit(None)).otherwise(F.lit("no_create"))
    )
    out = r.select(
        "order_id",
        kind.alias("kind"),
        F.when(is_create, F.col("ts")).alias("create_ts"),
        F.when(create_matched, nxt["ts"]).when(is_pay, F.col("ts")).alias("pay_ts"),
    )
    return out.where(F.col("kind").isNotNull()).distinct()


ORDER_TIMEOUT_PATTERN_SQL = """
WITH d AS (SELECT DISTINCT seq, order_id, event_type, ts FROM order_events WHERE event_type IN ('create', 'pay')),
p AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM d),
k AS (SELECT * FROM p WHERE m IS NULL OR m <= ts + 20),
n AS (SELECT *, lead(event_type) OVER w AS net, lead(ts) OVER w AS nts, lag(event_type) OVER w AS pet, lag(ts) OVER w AS pts
      FROM k WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq))
SELECT DISTINCT order_id, 'matched' AS kind, ts AS create_ts, nts AS pay_ts FROM n WHERE event_type = 'create' AND net = 'pay' AND nts - ts < 2700
UNION
SELECT DISTINCT order_id, 'timeout', ts, NULL FROM n WHERE event_type = 'create' AND NOT coalesce(net = 'pay' AND nts - ts < 2700, false)
UNION
SELECT DISTINCT order_id, 'no_create', NULL, ts FROM n WHERE event_type = 'pay' AND NOT coalesce(pet = 'create' AND ts - pts < 2700, false)
"""


def reconcile_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pay with each provider receipt of the same payment id, arriving in either order.

    An inner equi-join on ``tx_id``: unmatched pays and receipts give no row, and no time limit
    applies. Adaptive execution splits a payment id that many rows share.
    """
    pays = (
        read_table(spark, tables_dir, "order_events")
        .where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull())
        .distinct()
        .select("tx_id", "order_id", F.col("seq").alias("pay_seq"), F.col("ts").alias("pay_ts"))
    )
    receipts = (
        read_table(spark, tables_dir, "receipts")
        .distinct()
        .select("tx_id", F.col("seq").alias("receipt_seq"), "pay_channel", F.col("ts").alias("receipt_ts"))
    )
    return pays.join(receipts, "tx_id").select("tx_id", "order_id", "pay_seq", "pay_ts", "receipt_seq", "pay_channel", "receipt_ts")


RECONCILE_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT seq, order_id, tx_id, ts FROM order_events WHERE event_type = 'pay' AND tx_id IS NOT NULL),
r AS (SELECT DISTINCT seq, tx_id, pay_channel, ts FROM receipts)
SELECT p.tx_id, p.order_id, p.seq AS pay_seq, p.ts AS pay_ts, r.seq AS receipt_seq, r.pay_channel, r.ts AS receipt_ts
FROM p JOIN r ON p.tx_id = r.tx_id
"""


def connect_orders_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order events and receipts as one tagged feed; each side fills its own columns."""
    orders = read_table(spark, tables_dir, "order_events").select(
        F.lit("order").alias("side"), "seq", "order_id", "event_type", "tx_id", F.lit(None).cast("string").alias("pay_channel"), "ts"
    )
    receipts = read_table(spark, tables_dir, "receipts").select(
        F.lit("receipt").alias("side"), "seq", F.lit(None).cast("long").alias("order_id"), F.lit(None).cast("string").alias("event_type"),
        "tx_id", "pay_channel", "ts",
    )
    return orders.unionByName(receipts)


CONNECT_ORDERS_RECEIPTS_SQL = """
SELECT 'order' AS side, seq, order_id, event_type, tx_id, CAST(NULL AS VARCHAR) AS pay_channel, ts FROM order_events
UNION ALL
SELECT 'receipt', seq, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), tx_id, pay_channel, ts FROM receipts
"""
