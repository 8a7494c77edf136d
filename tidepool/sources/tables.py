"""Typed readers for the event feeds.

Every feed is read with an explicit schema (never inferred). Feeds carry ``seq``, the arrival
order the collector assigns; a redelivered row repeats its ``seq`` and is equal in every column,
so jobs drop repeats with a distinct over their selected columns (always including ``seq``): a hash
aggregate with partial de-duplication before the shuffle, and no sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidepool.session import ensure_importable

L, I, S = T.LongType(), T.IntegerType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "behaviors": _schema(("seq", L), ("user_id", L), ("item_id", L), ("category_id", I), ("behavior", S), ("ts", L)),
    "ad_clicks": _schema(("seq", L), ("user_id", L), ("ad_id", L), ("province", S), ("city", S), ("ts", L)),
    "access_log": _schema(("seq", L), ("line", S)),
    "logins": _schema(("seq", L), ("user_id", L), ("ip", S), ("event_type", S), ("ts", L)),
    "order_events": _schema(("seq", L), ("order_id", L), ("event_type", S), ("tx_id", S), ("ts", L)),
    "receipts": _schema(("seq", L), ("tx_id", S), ("pay_channel", S), ("ts", L)),
    "marketing_events": _schema(("seq", L), ("user_id", L), ("behavior", S), ("channel", S), ("ts", L)),
    "sensor_readings": _schema(("seq", L), ("id", S), ("ts", L), ("vc", I)),
    "messages": _schema(
        ("topic", S), ("partition", I), ("offset", L), ("key", T.BinaryType()), ("value", S),
        ("kafka_ts", T.TimestampType()),
    ),
    "text_lines": _schema(("seq", L), ("value", S)),
    "rule_updates": _schema(("seq", L), ("ts", L), ("value", S)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one feed with its declared schema."""
    ensure_importable(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read one feed as a stream of files with its declared schema, from a folder or from a single file."""
    ensure_importable(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # Spark takes a single file only where the path is a pattern.
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}[.]parquet")

