"""File round trips: feeds written as text, CSV or JSON lines and read back with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.session import scratch_path
from tidepool.sources import files
from tidepool.sources.tables import read_table

READING = T.StructType([T.StructField("id", T.StringType()), T.StructField("ts", T.LongType()), T.StructField("vc", T.IntegerType())])


def source_text(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Text lines written as plain text files and read back one row per line."""
    folder = folder or scratch_path(spark, "text")
    read_table(spark, tables_dir, "text_lines").select("value").write.text(folder)
    return files.read_text_lines(spark, folder)


SOURCE_TEXT_SQL = "SELECT value FROM text_lines"


def source_csv(spark: SparkSession, tables_dir: str, folder: str | None = None, sep: str = ",") -> DataFrame:
    """Readings written as headerless CSV and read back with a declared schema."""
    folder = folder or scratch_path(spark, "csv")
    read_table(spark, tables_dir, "sensor_readings").select("id", "ts", "vc").write.options(sep=sep, **files.EXACT_CSV).csv(folder)
    return files.read_csv(spark, folder, READING, sep)


SOURCE_CSV_SQL = "SELECT id, ts, vc FROM sensor_readings"


def source_json_lines(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Readings written as JSON lines and parsed back into typed rows."""
    folder = folder or scratch_path(spark, "json")
    read_table(spark, tables_dir, "sensor_readings").select("id", "ts", "vc").write.json(folder)
    return files.read_json_lines(spark, folder, READING)


SOURCE_JSON_LINES_SQL = "SELECT id, ts, vc FROM sensor_readings"


def event_time_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with an event-time column built from their millisecond epoch (ready for a watermark)."""
    rows = read_table(spark, tables_dir, "sensor_readings")
    return rows.select("seq", "id", F.timestamp_millis("ts").alias("event_time"), "vc")


EVENT_TIME_COLUMN_SQL = "SELECT seq, id, make_timestamp(ts * 1000) AS event_time, vc FROM sensor_readings"
