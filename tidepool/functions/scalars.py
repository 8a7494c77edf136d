"""Scalar column helpers used by the jobs: strings, times, arithmetic and collections.

All are native Spark expressions; times are computed from epoch values with explicit offsets, so
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_to_timestamp(epoch: Column, unit: str = "s") -> Column:
    return F.timestamp_millis(epoch) if unit == "ms" else F.timestamp_seconds(epoch)


def local_date(epoch_seconds: Column, offset_hours: int) -> Column:
    """Calendar date of an epoch-second time at a fixed UTC offset."""
    return F.date_from_unix_date(F.floor((epoch_seconds + F.lit(offset_hours * 3600)) / F.lit(86400)).cast("int"))


def local_time_text(epoch_seconds: Column, offset_hours: int, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Wall-clock text at a fixed UTC offset (formatted from a shifted UTC instant)."""
    shifted = F.timestamp_seconds(epoch_seconds + F.lit(offset_hours * 3600))
    return F.date_format(F.convert_timezone(F.lit("UTC"), F.lit("UTC"), shifted), pattern)


def floor_at(value: Column, floor: int) -> Column:
    """The larger of the value and ``floor`` (NULL stays NULL)."""
    return F.when(value.isNotNull(), F.greatest(value, F.lit(floor)))


def top_values(values: Column, k: int) -> Column:
    """The ``k`` largest elements of an array, descending."""
    return F.slice(F.sort_array(values, asc=False), 1, k)
