"""OVER-style frames per key in event-time order, exact for any key size."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.keyed import BUCKET, DEFAULT_ROWS_PER_BUCKET, bucketed, finish, key_cols


def range_frame(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    interval: int,
    aggs: dict[str, callable],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    dedup_col: str | None = "seq",
) -> DataFrame:
    """Aggregates over all rows of the key with ``ts - interval <= t <= ts`` (ties included).

    Hot keys are cut into time ranges at least ``interval`` wide; rows near a range's end are also
    copied into the next range as context, so every frame finds its rows in its own task.
    ``aggs`` maps output names to functions of a window spec returning a Column.
    """
    df, ks = key_cols(df, keys)
    b = bucketed(df, ks, ts_col, rows_per_bucket, dedup_col, halo=interval)
    w = Window.partitionBy(*ks, BUCKET).orderBy(ts_col).rangeBetween(-interval, 0)
    out = b
    for name, fn in aggs.items():
        out = out.withColumn(name, fn(w))
    return finish(out)


def preceding_rows_frame(prev: Column, current: Column, agg: str) -> Column:
    """Sum or maximum of the current value and the values of ``prev`` (an array of structs' field)."""
    values = F.concat(prev, F.array(current))
    nonnull = F.filter(values, lambda x: x.isNotNull())
    if agg == "sum":
        return F.when(F.size(nonnull) > 0, F.aggregate(nonnull, F.lit(0).cast("long"), lambda acc, x: acc + x))
    if agg == "max":
        return F.array_max(nonnull)
    raise ValueError(agg)
