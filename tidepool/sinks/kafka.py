"""Records for a message bus: JSON or CSV values, keys, record ids and explicit partitions.

The functions shape DataFrames into ``topic, key, value[, partition][, headers]`` records; the
``produce`` functions hand them to Spark's Kafka sink (the connector must be on the classpath).
Spark's Kafka sink delivers at least once, so keyed records carry a record id that consumers use
to drop redeliveries.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_value(cols: Sequence[str]) -> Column:
    """JSON object of the columns; NULL fields are left out."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def csv_value(cols: Sequence[str]) -> Column:
    """Comma-joined text of the columns, NULL written as an empty field."""
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def json_records(df: DataFrame, topic: str, cols: Sequence[str]) -> DataFrame:
    """One unkeyed record per row."""
    return df.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), json_value(cols).alias("value"))


def keyed_records(df: DataFrame, topic: str, key_col: str, id_col: str, cols: Sequence[str]) -> DataFrame:
    """Records keyed by ``key_col`` (UTF-8) carrying ``record_id`` and a matching header."""
    return df.select(
        F.col(id_col).alias("record_id"),
        F.lit(topic).alias("topic"),
        F.encode(F.col(key_col), "UTF-8").alias("key"),
        json_value(cols).alias("value"),
    )


def with_record_id_header(records: DataFrame) -> DataFrame:
    """Add the record id as a Kafka header so consumers can drop redeliveries."""
    header = F.struct(F.lit("record_id").alias("key"), F.encode(F.col("record_id").cast("string"), "UTF-8").alias("value"))
    return records.withColumn("headers", F.array(header))


def partitioned_records(df: DataFrame, fmt: str, cols: Sequence[str], partitions: int, mode: str = "round_robin") -> DataFrame:
    """Records with an explicit partition in ``[0, partitions)``.

    ``fixed``: every writer (Spark task) sends all its records to one partition. ``round_robin``:
    each writer cycles through the partitions record by record, so its counts differ by at most one.
    Neither needs a shuffle.
    """
    value = json_value(cols) if fmt == "json" else csv_value(cols)
    n = F.lit(partitions)
    if mode == "fixed":
        part = F.pmod(F.spark_partition_id(), n)
    elif mode == "round_robin":
        # The low 33 bits of monotonically_increasing_id count rows within the writer.
        part = F.pmod(F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)), n)
    else:
        raise ValueError(mode)
    return df.select(value.alias("value"), part.cast("int").alias("partition"))


def produce(records: DataFrame, bootstrap: str, topic: str | None = None) -> None:
    """Write records to Kafka in one batch."""
    w = records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap)
    if topic:
        w = w.option("topic", topic)
    w.save()


def produce_stream(records: DataFrame, bootstrap: str, checkpoint: str, topic: str | None = None):
    """Continuously write a stream of records to Kafka; progress lives in ``checkpoint``."""
    w = records.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap).option("checkpointLocation", checkpoint)
    if topic:
        w = w.option("topic", topic)
    return w.start()
