"""Event-time windows: tumbling, sliding, sessions and count windows.

Time windows are computed with integer arithmetic on the event-time column (any unit), aligned to
multiples of the slide since the epoch and half-open ``[start, end)``. Aggregation after the window
assignment is a plain ``groupBy`` with partial aggregation, so a hot key costs one row per task
before the shuffle. Sessions and count windows need a per-key order; they use the skew-aware keyed
scan of :mod:`tidepool.operators.keyed`.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.keyed import ALL, BUCKET, DEFAULT_ROWS_PER_BUCKET, Running, bucketed, finish, running
from tidepool.operators.lateness import UNIT, window_units

MILLIS = 1000
SECONDS = 1


def to_timestamp(epoch: Column, unit: int) -> Column:
    """Epoch value in seconds (``unit=1``) or milliseconds (``unit=1000``) as a timestamp."""
    return F.timestamp_millis(epoch) if unit == MILLIS else F.timestamp_seconds(epoch)


def assign_windows(df: DataFrame, ts_col: str, size: int, slide: int | None = None) -> DataFrame:
    """One row per (row, window holding it), window number in ``_u`` (start ``_u * slide``)."""
    slide = slide or size
    if slide == size:
        return df.withColumn(UNIT, F.floor(F.col(ts_col) / F.lit(size)).cast("long"))
    return df.withColumn(UNIT, F.explode(window_units(F.col(ts_col), size, slide)))


def window_bounds(size: int, slide: int, unit: int, start: str = "window_start", end: str | None = "window_end") -> list[Column]:
    s = F.col(UNIT) * F.lit(slide)
    cols = [to_timestamp(s, unit).alias(start)]
    if end:
        cols.append(to_timestamp(s + F.lit(size), unit).alias(end))
    return cols


def window_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    size: int,
    aggs: Sequence[Column],
    slide: int | None = None,
    unit: int = MILLIS,
    with_end: bool = True,
) -> DataFrame:
    """Aggregate per key and event-time window: ``keys, window_start[, window_end], aggs``."""
    slide = slide or size
    grouped = assign_windows(df, ts_col, size, slide).groupBy(*keys, UNIT).agg(*aggs)
    return grouped.select(*keys, *window_bounds(size, slide, unit, end="window_end" if with_end else None), *[
        c for c in grouped.columns if c not in (*keys, UNIT)
    ])


def session_numbers(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    gap: Column,
    order: Sequence[str] = ("ts", "seq"),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    dedup_col: str | None = "seq",
    ranges: bool = False,
) -> DataFrame:
    """Number each key's sessions (``_session``) and add each row's reach ``_end = ts + gap``.

    A row covers ``[ts, ts + gap)``; rows whose covers overlap or touch, directly or through
    others, share a session. In time order, a row starts a new session exactly when its time is
    past the largest reach of all earlier rows. Both steps are running aggregates over one shuffle.

    With ``ranges``, rows keep ``_new`` (1 where a session starts) and their place in that shuffle: ``_hot`` keys are
    split by ``_bucket``, all others lie whole in one task, where they can be aggregated without another shuffle.
    """
    b = bucketed(df, keys, ts_col, rows_per_bucket, dedup_col=None)
    # The flag is the same for all rows of a key. As part of the key it lets the second scan's side branch, which
    # needs hot keys only, leave out the others before the first scan instead of after it.
    keys = [*(keys or [ALL]), "_hot"]
    if dedup_col:
        # Repeats are equal in every column, so in the scan's order they follow each other: no hash table of all rows.
        row = F.struct(*df.columns)
        before = F.lag(row).over(Window.partitionBy(*keys, BUCKET).orderBy(*order))
        b = b.withColumn("_again", before.eqNullSafe(row)).where(~F.col("_again")).drop("_again")
    b = b.withColumn("_end", F.col(ts_col) + gap)
    r = running(b, keys, list(order), [Running("_reach", "max", F.col("_end"), exclusive=True)], prepared=True)
    r = r.withColumn("_new", (F.col("_reach").isNull() | (F.col(ts_col) > F.col("_reach"))).cast("long"))
    r = running(r, keys, list(order), [Running("_session", "sum", F.col("_new"))], prepared=True).drop("_reach")
    return r if ranges else finish(r).drop("_new")


def sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    gap: Column,
    aggs: Sequence[Column],
    unit: int = MILLIS,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Session windows per key: ``keys, session_start, session_end, aggs``.

    ``session_start`` is the first event time, ``session_end`` the largest reach (last time plus its
    gap). Exactly touching covers merge.
    """
    numbered = session_numbers(df, keys, ts_col, gap, rows_per_bucket=rows_per_bucket)
    grouped = numbered.groupBy(*keys, "_session").agg(
        F.min(ts_col).alias("_s"), F.max("_end").alias("_e"), *aggs
    )
    return grouped.select(
        *keys,
        to_timestamp(F.col("_s"), unit).alias("session_start"),
        to_timestamp(F.col("_e"), unit).alias("session_end"),
        *[c for c in grouped.columns if c not in (*keys, "_session", "_s", "_e")],
    )


def row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("seq",),
    name: str = "row_no",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    dedup_col: str | None = "seq",
) -> DataFrame:
    """Per-key position 1, 2, ... in ``order`` (repeats dropped), for any key size."""
    r = running(df, keys, list(order), [Running(name, "count", F.lit(1))], rows_per_bucket, dedup_col)
    return finish(r).withColumn(name, F.col(name).cast("long"))


def count_windows_tumbling(
    df: DataFrame,
    keys: Sequence[str],
    size: int,
    aggs: Sequence[Column],
    order: Sequence[str] = ("seq",),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """One window per ``size`` consecutive rows of a key; an unfinished tail is not emitted."""
    numbered = row_numbers(df, keys, order, "_rn", rows_per_bucket)
    win = numbered.withColumn("window_no", (F.floor((F.col("_rn") - 1) / F.lit(size)) + 1).cast("long"))
    grouped = win.groupBy(*keys, "window_no").agg(F.count(F.lit(1)).alias("_n"), *aggs)
    return grouped.where(F.col("_n") == size).drop("_n")
