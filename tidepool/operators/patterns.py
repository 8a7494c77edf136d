"""Event-sequence patterns per key, as window scans and bounded joins.

Every pattern is evaluated per key over rows in a total order (usually ``ts, seq``). Fixed shapes
("A then directly B") read neighbouring rows; "A then the first later B" is a running minimum
over the following rows; loops and combinations are time-bounded self-joins. All scans use the
skew-aware keyed machinery, so one busy key (a crawler) does not land in a single task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.keyed import DEFAULT_ROWS_PER_BUCKET, Running, finish, neighbors, running


def with_next(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str], after: int,
    before: int = 0, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Rows with ``_next`` (next ``after`` rows) and ``_prev`` (previous ``before`` rows) of the key."""
    return finish(neighbors(df, keys, order, cols, before=before, after=after, rows_per_bucket=rows_per_bucket))


def nth(arr: str, k: int) -> Column:
    """k-th element (1-based; negative counts from the end) of a neighbour array, NULL if absent."""
    return F.try_element_at(arr, F.lit(k))


def first_later(
    df: DataFrame,
    keys: Sequence[str],
    cond: Column,
    payload: Sequence[str],
    name: str = "_later",
    ts_col: str = "ts",
    seq_col: str = "seq",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``name``: the first row strictly after each row (in ``ts, seq`` order) meeting ``cond``,
    as ``struct(ts, seq, payload...)``; NULL when there is none.

    The scan runs backwards in time, where "first later" becomes a running minimum over the rows
    already passed.
    """
    back = df.withColumn("_nts", -F.col(ts_col)).withColumn("_nseq", -F.col(seq_col))
    target = F.when(cond, F.struct(F.col(ts_col).alias("ts"), F.col(seq_col).alias("seq"), *[F.col(c) for c in payload]))
    r = running(back, keys, ["_nts", "_nseq"], [Running(name, "min_struct", target, exclusive=True)], rows_per_bucket)
    return finish(r).drop("_nts", "_nseq")
