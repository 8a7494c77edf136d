"""Jobs over app marketing events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import read_table


def channel_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per (behavior, channel), values compared as written; a NULL channel is its own group."""
    m = read_table(spark, tables_dir, "marketing_events")
    return m.groupBy("behavior", "channel").agg(F.count_distinct("seq").alias("n"))


CHANNEL_STATS_SQL = "SELECT behavior, channel, count(DISTINCT seq) AS n FROM marketing_events GROUP BY behavior, channel"
