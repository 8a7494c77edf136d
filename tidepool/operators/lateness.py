"""Event-time lateness in arrival order.

A stream's watermark trails the largest event time seen so far. The jobs here use its exact,
per-row form: a row is *late for a window* when some row that arrived earlier (smaller ``seq``)
already carries an event time at or past ``window_end + delay``.

Computing the largest earlier event time for every row is a global prefix scan. Instead, the
check is turned around: for each window, find the smallest ``seq`` of any row stamped at or past
its end plus the delay. A row is late for the window exactly when that ``seq`` is smaller than its
own. That table has one entry per window position in the data's time span, is built from a
partial aggregate (no shuffle of the rows themselves) and is joined back by broadcast after a size
check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.keyed import DEFAULT_ROWS_PER_BUCKET, Running, finish, running
from tidepool.operators.small import DEFAULT_MAX_BROADCAST_ROWS
from tidepool.session import checkpoint_root

UNIT = "_u"
FIRST_SEQ = "_first_seq"


def window_units(ts: Column, size: int, slide: int) -> Column:
    """Array of window numbers ``u`` (window ``[u*slide, u*slide + size)``) that hold ``ts``."""
    lo = F.floor((ts - F.lit(size)) / F.lit(slide)) + 1
    hi = F.floor(ts / F.lit(slide))
    return F.sequence(lo.cast("long"), hi.cast("long"))


def window_cutoffs(
    all_rows: DataFrame,
    units: DataFrame | None,
    size: int,
    slide: int,
    delay: int,
    ts_col: str = "ts",
    seq_col: str = "seq",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Table ``(_u, _first_seq)``: for each window number ``u``, the smallest ``seq`` among
    ``all_rows`` with ``ts >= u*slide + size + delay`` (NULL when none).

    A row with ``ts >= u*slide + size + delay`` has ``floor((ts - size - delay) / slide) >= u``,
    so a per-position minimum and a suffix minimum over positions give every window's cutoff. The
    table lists the windows of ``all_rows`` themselves (or those of ``units._u`` when given); both
    come from one partial aggregate over the rows' times, without moving the rows.
    """
    ts = F.col(ts_col)
    pos = F.floor((ts - F.lit(size + delay)) / F.lit(slide)).cast("long")
    if units is None:
        # One partial aggregate by (cutoff position, slide pane): at most two positions per pane.
        panes = all_rows.groupBy(pos.alias(UNIT), F.floor(ts / F.lit(slide)).cast("long").alias("_pane")).agg(
            F.min(seq_col).alias("_m")
        )
        span = -(-size // slide) if size else 0
        marks = panes.select(F.explode(F.sequence(F.col("_pane") - F.lit(span), F.col("_pane"))).alias(UNIT)).withColumn(
            "_m", F.lit(None).cast("long")
        )
        both = panes.select(UNIT, "_m").unionByName(marks)
    else:
        per_pos = all_rows.select(pos.alias(UNIT), F.col(seq_col).alias("_m"))
        both = per_pos.unionByName(units.select(UNIT).withColumn("_m", F.lit(None).cast("long")))
    both = both.groupBy(UNIT).agg(F.min("_m").alias("_m"))
    # One row per position of the time span, written once to the shared checkpoint folder.
    checkpoint_root(both.sparkSession)
    both = both.checkpoint(eager=True)
    positions = both.count()
    if positions <= rows_per_bucket:
        # A suffix minimum over positions, in one ordered task.
        suffix = Window.orderBy(F.col(UNIT).desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        table = both.select(UNIT, F.min("_m").over(suffix).alias(FIRST_SEQ))
    else:
        # Scanned backwards in parallel ranges once the table outgrows one range.
        scanned = running(both.withColumn("_nu", -F.col(UNIT)), [], ["_nu"], [Running(FIRST_SEQ, "min", F.col("_m"))], rows_per_bucket, dedup_col=None)
        table = finish(scanned).select(UNIT, FIRST_SEQ)
    # The table has exactly one row per position, so its size is known here.
    return F.broadcast(table) if positions <= max_broadcast_rows else table


def keep_on_time(rows: DataFrame, cutoffs: DataFrame, seq_col: str = "seq") -> DataFrame:
    """Rows (with ``_u``) that are not late for their window."""
    joined = rows.join(cutoffs, UNIT, "left")
    return joined.where(F.col(FIRST_SEQ).isNull() | (F.col(FIRST_SEQ) > F.col(seq_col))).drop(FIRST_SEQ)


def late_flag(rows: DataFrame, cutoffs: DataFrame, seq_col: str = "seq", name: str = "is_late") -> DataFrame:
    """Rows (with ``_u``) with a boolean column telling whether they are late for their window."""
    joined = rows.join(cutoffs, UNIT, "left")
    flag = F.coalesce(F.col(FIRST_SEQ) < F.col(seq_col), F.lit(False))
    return joined.withColumn(name, flag).drop(FIRST_SEQ)


def drop_disordered(rows: DataFrame, all_rows: DataFrame, disorder: int, ts_col: str = "ts", seq_col: str = "seq") -> DataFrame:
    """Rows not behind an earlier arrival by more than ``disorder`` (integer time units).

    A row is dropped when some row with smaller ``seq`` has ``ts > row.ts + disorder``. The cutoff
    table has one entry per distinct event time, so it is bounded by the time span in the unit used.
    """
    per = rows.withColumn(UNIT, F.col(ts_col).cast("long"))
    cut = window_cutoffs(all_rows.select(seq_col, ts_col), None, 0, 1, disorder + 1, ts_col, seq_col)
    return keep_on_time(per, cut, seq_col).drop(UNIT)
