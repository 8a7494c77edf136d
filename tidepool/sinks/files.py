"""File sinks: headerless CSV folders that other jobs read back with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidepool.sources.files import EXACT_CSV


def write_csv_folder(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write rows as headerless CSV files into ``path``; fields with commas, quotes or line breaks are quoted."""
    df.write.mode(mode).options(**EXACT_CSV).csv(path)


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headerless CSV folder with an explicit schema; text comes back unchanged."""
    return spark.read.schema(schema).options(**EXACT_CSV).option("multiLine", "true").option("mode", "FAILFAST").csv(path)


def write_csv_stream(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream as CSV files; the checkpoint makes each micro-batch land exactly once."""
    w = stream.writeStream.format("csv").options(**EXACT_CSV).option("path", path).option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.outputMode("append").start()
