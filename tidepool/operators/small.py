"""Size-checked broadcasting of derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialise a derived table in the shared checkpoint folder and broadcast it if it is small.

    The table is written once (which also cuts its lineage), counted, and marked for broadcast
    only when it holds at most ``max_rows`` rows. A larger table is returned unmarked, so the
    join falls back to a shuffle join, where adaptive execution splits skewed partitions.
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
