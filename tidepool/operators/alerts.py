"""Keyed alerting operators: jumps between readings and timers that fire on rising or silent runs."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.keyed import DEFAULT_ROWS_PER_BUCKET, Running, bucketed, finish, neighbors, running


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    name: str = "prev",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add the key's previous row's ``value_col`` in ``order`` (NULL for its first row)."""
    r = running(df, keys, list(order), [Running(name, "last", F.col(value_col), exclusive=True)], rows_per_bucket)
    return finish(r)


def jumps(
    df: DataFrame, keys: Sequence[str], value_col: str, limit: int, order: Sequence[str] = ("seq",),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Rows whose value exceeds the key's previous value by more than ``limit``."""
    withp = with_previous(df, keys, order, value_col, "prev_" + value_col, rows_per_bucket)
    return withp.where(F.col(value_col) - F.col("prev_" + value_col) > limit)


def rising_alerts(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    value_col: str,
    hold: int,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Deadline alerts: ``keys, alert_ts``.

    Per key in ``(ts, seq)`` order, a row with no pending deadline sets one ``hold`` ahead. A row
    whose value is not above the previous row's value moves the deadline to its own time plus
    ``hold``. A row stamped past the deadline first fires it; the key's last pending deadline fires at
    the end.

    Rows not above their predecessor split a key into rising runs. Inside a run no row moves the
    deadline, so alerts depend only on the run's own times and the time of the row after the run:
    the run's first row anchors a deadline; the first later row past it fires it and anchors the
    next. Runs are found with two running aggregates; each run's chain is a fold over its times.
    """
    order = [ts_col, "seq"]
    b = bucketed(df.where(F.col(value_col).isNotNull()), keys, ts_col, rows_per_bucket)
    r = running(b, keys, order, [Running("_pv", "last", F.col(value_col), exclusive=True)], prepared=True)
    r = r.withColumn("_reset", (F.col("_pv").isNull() | (F.col(value_col) <= F.col("_pv"))).cast("long"))
    r = running(r, keys, order, [Running("_run", "sum", F.col("_reset"))], prepared=True)
    r = neighbors(r, keys, order, [ts_col], before=0, after=1, prepared=True)
    r = finish(r).withColumn("_next_ts", F.try_element_at("_next", F.lit(1))[ts_col])
    runs = r.groupBy(*keys, "_run").agg(
        F.sort_array(F.collect_list(F.struct(F.col(ts_col).alias("t"), F.col("seq").alias("s"), F.col("_next_ts").alias("n")))).alias("_rows")
    )
    # The row after the run follows the run's last row.
    runs = runs.withColumn("_after", F.element_at("_rows", -1)["n"])
    first = F.col("_rows")[0]["t"]
    chain = F.aggregate(
        F.slice("_rows", 2, F.greatest(F.size("_rows") - 1, F.lit(1))),
        F.struct((first + F.lit(hold)).alias("d"), F.array().cast("array<long>").alias("a")),
        lambda acc, x: F.when(
            x["t"] > acc["d"], F.struct((x["t"] + F.lit(hold)).alias("d"), F.array_append(acc["a"], acc["d"]).alias("a"))
        ).otherwise(acc),
    )
    chain = F.when(F.size("_rows") > 1, chain).otherwise(
        F.struct((first + F.lit(hold)).alias("d"), F.array().cast("array<long>").alias("a"))
    )
    done = runs.withColumn("_c", chain)
    last_fires = F.col("_after").isNull() | (F.col("_after") > F.col("_c.d"))
    alerts = F.when(last_fires, F.array_append(F.col("_c.a"), F.col("_c.d"))).otherwise(F.col("_c.a"))
    return done.select(*keys, F.explode(alerts).alias("alert_ts"))
