"""Stream-style joins expressed as equi-joins Spark can partition and hash."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators import keyed


def window_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, right_ts: str, size: int) -> DataFrame:
    """Pairs with equal keys whose times fall in the same ``size``-wide tumbling window (``_w``).

    The window number joins as part of the key, so a busy key is spread over its windows.
    """
    lw = left.withColumn("_w", F.floor(F.col(left_ts) / F.lit(size)).cast("long"))
    rw = right.withColumn("_w", F.floor(F.col(right_ts) / F.lit(size)).cast("long"))
    return lw.join(rw, [*keys, "_w"])


def interval_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, right_ts: str, before: int, after: int
) -> DataFrame:
    """Pairs with equal keys and ``left - before <= right <= left + after`` (both ends included).

    Right rows sit in time buckets as wide as the interval; each left row looks up the one or two
    buckets its interval touches. The bucket is part of the equi-join key, so no key is joined as a
    whole and every pair is found exactly once.
    """
    width = max(1, before + after)
    rb = right.withColumn("_b", F.floor(F.col(right_ts) / F.lit(width)).cast("long"))
    lo = F.floor((F.col(left_ts) - F.lit(before)) / F.lit(width)).cast("long")
    hi = F.floor((F.col(left_ts) + F.lit(after)) / F.lit(width)).cast("long")
    lb = left.withColumn("_b", F.explode(F.sequence(lo, hi)))
    joined = lb.join(rb, [*keys, "_b"])
    cond = (F.col(right_ts) >= F.col(left_ts) - F.lit(before)) & (F.col(right_ts) <= F.col(left_ts) + F.lit(after))
    return joined.where(cond).drop("_b")


def spread_join(a: DataFrame, b: DataFrame, on: Sequence[str], rows: int) -> DataFrame:
    """Inner join in which the tasks grow in number with ``rows``, the larger side's rows, not in size."""
    if rows > keyed.ROWS_PER_TASK:
        a, b = keyed.spread(a, on, rows), keyed.spread(b, on, rows)
    return a.join(b, on)


def near_buckets(rows: DataFrame, part: Sequence[str], ts_col: str, order: Sequence[str], within: int, cut: Column) -> DataFrame:
    """Add ``_near_in``: the time buckets in which :func:`time_bucket_self_pairs` can find a pair with the row, often none.

    ``part`` and ``order`` are those of an earlier scan, so this needs no shuffle. Where ``cut`` holds, a key goes on
    in other parts, and what lies beyond an end counts as near.
    """
    ts, w = F.col(ts_col), Window.partitionBy(*part).orderBy(*order)
    bucket = lambda at: F.floor(at / F.lit(max(1, within))).cast("long")
    beyond = F.when(cut, ts)
    out = rows.withColumns({"_before": F.lag(ts).over(w), "_after": F.coalesce(F.lead(ts).over(w), beyond)})
    # The latest row of the earlier buckets stands before the first row of this one.
    first = F.col("_before").isNull() | (bucket(F.col("_before")) < bucket(ts))
    before = F.coalesce("_before", beyond)
    earlier = F.last(F.when(first, before), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    own = (F.col("_after") - ts < within) | (bucket(before) == bucket(ts))
    found = F.array_compact(F.array(F.when(own, bucket(ts)), F.when(ts - earlier < within, bucket(ts) - 1)))
    return out.withColumn("_near_in", found).drop("_before", "_after")


def time_bucket_self_pairs(
    rows: DataFrame, keys: Sequence[str], ts_col: str, within: int, cols: Sequence[str], strict_order: Sequence[str], total: int = 0
) -> DataFrame:
    """Pairs (first, second) of rows with equal keys, second after first in ``strict_order`` and
    ``second.ts - first.ts < within``. Columns come out as ``first_<c>`` and ``second_<c>``.
    ``total``, the most rows there can be, sets the number of tasks of a large join.

    With :func:`near_buckets`, only rows that have others near are shuffled, and once for both sides.
    """
    bucket = lambda at: F.floor(F.col(at) / F.lit(max(1, within))).cast("long")
    own = bucket(ts_col)
    first_in, second_in = [F.explode("_near_in")] * 2 if "_near_in" in rows.columns else [own, F.explode(F.array(own, own - 1))]
    side = lambda name, buckets: rows.select(*keys, *[F.col(c).alias(f"{name}_{c}") for c in cols], buckets.alias("_b"))
    # Each row is in up to two buckets.
    joined = spread_join(side("first", first_in), side("second", second_in), [*keys, "_b"], 2 * total)
    after = F.struct(*[F.col("second_" + c) for c in strict_order]) > F.struct(*[F.col("first_" + c) for c in strict_order])
    close = F.col("second_" + ts_col) - F.col("first_" + ts_col) < within
    # Two rows may meet in two buckets; their pair belongs to that of the earlier one.
    once = F.least(bucket("first_" + ts_col), bucket("second_" + ts_col)) == F.col("_b")
    return joined.where(after & close & once).drop("_b")
