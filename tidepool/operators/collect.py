"""Ordered per-key lists built without sorting a whole key in one task."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.keyed import BUCKET, DEFAULT_ROWS_PER_BUCKET, bucketed


def ordered_lists(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: Column,
    name: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    dedup_col: str | None = "seq",
) -> DataFrame:
    """One row per key holding ``value`` of all its rows in ``order`` (NULL values skipped).

    Each range of a hot key is sorted in its own task; the key's list only concatenates the sorted
    ranges in range order.
    """
    b = bucketed(df, keys, order, rows_per_bucket, dedup_col)
    ranges = b.groupBy(*keys, BUCKET).agg(
        F.sort_array(F.collect_list(F.when(value.isNotNull(), F.struct(F.col(order).alias("o"), value.alias("v"))))).alias("_l")
    )
    per_key = ranges.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(BUCKET, "_l"))).alias("_r"))
    return per_key.select(*keys, F.transform(F.flatten(F.transform("_r", lambda x: x["_l"])), lambda x: x["v"]).alias(name))
