"""Wall-clock (processing-time) jobs.

Processing time is stamped into a column once, so every window operator has one implementation
for event time and processing time. A caller (or a test) may pass its own clock column instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import read_table


def with_processing_time(df: DataFrame, name: str = "pt", clock: Column | None = None) -> DataFrame:
    """Add the wall-clock time (one value per query or micro-batch) or the given clock column."""
    return df.withColumn(name, clock if clock is not None else F.current_timestamp())


def processing_time_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with the processing time ``pt`` at which the job saw them."""
    return with_processing_time(read_table(spark, tables_dir, "sensor_readings"))


def timer_processing_time(spark: SparkSession, tables_dir: str, gauge: str = "tank_hot", delay_seconds: int = 5, clock: Column | None = None) -> DataFrame:
    """Each reading of ``gauge`` schedules an output ``delay_seconds`` later by the wall clock.

    Batch form: the registration time and due time of every timer. The streaming form fires the
    timers through keyed state (:func:`tidepool.streaming.timers.processing_time_timers`).
    """
    rows = read_table(spark, tables_dir, "sensor_readings").where(F.col("id") == gauge)
    rows = with_processing_time(rows, "registered_at", clock)
    return rows.select("seq", "id", "ts", "registered_at", (F.col("registered_at") + F.make_dt_interval(secs=F.lit(delay_seconds))).alias("fire_at"))


def window_processing_time(
    spark: SparkSession, tables_dir: str, size: str = "7 seconds", slide: str | None = None, clock: Column | None = None
) -> DataFrame:
    """Readings per gauge in wall-clock windows: 7 s tumbling, or e.g. 5 s sliding by 2 s."""
    rows = with_processing_time(read_table(spark, tables_dir, "sensor_readings"), "pt", clock)
    w = F.window("pt", size, slide) if slide else F.window("pt", size)
    out = rows.groupBy("id", w.alias("w")).agg(F.count(F.lit(1)).alias("n"))
    return out.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n")
