"""Message-bus records: decoding, typed sensor records with quarantine, and consumer offsets.

A record is ``(topic, partition, offset, key, value, kafka_ts)``. On a cluster the records come from
Kafka (:func:`kafka_stream`); a bounded log of records (a table) behaves the same way here.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.parsing import parse_sensor_csv, parse_sensor_json

RECORD_ID = ["topic", "partition", "offset"]


def decode_records(records: DataFrame) -> DataFrame:
    """Keys as UTF-8 text (NULL stays NULL); values and broker time unchanged."""
    return records.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"), "value", "kafka_ts")


def kafka_stream(
    spark: SparkSession, bootstrap: str, topics: Sequence[str], group: str, starting: str = "latest", **options: str
) -> DataFrame:
    """Stream records from Kafka (needs the Kafka connector on the classpath).

    Progress is kept in the query's checkpoint; ``group`` names the consumer group the brokers see.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", ",".join(topics))
        .option("kafka.group.id", group)
        .option("startingOffsets", starting)
        .option("kafka.isolation.level", "read_committed")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic", "partition", "offset", "key", F.col("value").cast("string").alias("value"), F.col("timestamp").alias("kafka_ts")
    )


def sensor_records(records: DataFrame, fmt: str) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine) sensor records of topic ``sensor-<fmt>`` (``csv`` or ``json``).

    Valid rows are ``partition, offset, id, ts, vc``; quarantined rows keep partition, offset and
    the raw value. Re-sent records at another offset are kept as separate rows.
    """
    parse = {"csv": parse_sensor_csv, "json": parse_sensor_json}[fmt]
    rows = records.where(F.col("topic") == f"sensor-{fmt}").withColumn("_p", parse(F.col("value")))
    valid = rows.where(F.col("_p.ok")).select("partition", "offset", "_p.id", "_p.ts", "_p.vc")
    bad = rows.where(~F.col("_p.ok")).select("partition", "offset", F.col("value").alias("raw"))
    return valid, bad


def committed_offsets(spark: SparkSession, offsets_dir: str) -> DataFrame | None:
    """Committed offsets ``(topic, partition, offset)`` of a consumer group, or None if it never committed.

    Only a missing folder means no commits; a folder that can't be read is an error, so a storage fault
    never looks like a new group.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(offsets_dir)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return None
    log = spark.read.schema("topic string, partition int, offset long").parquet(offsets_dir)
    return log.groupBy("topic", "partition").agg(F.max("offset").alias("offset"))


def records_after(records: DataFrame, committed: DataFrame | None) -> DataFrame:
    """Records past the committed offset of their partition; partitions without a commit are read from their start."""
    if committed is None:
        return records
    done = committed.withColumnRenamed("offset", "_done")
    return records.join(done, ["topic", "partition"], "left").where(F.col("_done").isNull() | (F.col("offset") > F.col("_done"))).drop("_done")


def group_records(records: DataFrame, offsets_dir: str, start: str = "latest") -> DataFrame:
    """Records that a consumer group has yet to read.

    The first call of a group that starts at ``latest`` commits the current end offsets, so the group reads
    whatever arrives from then on; ``earliest`` replays the log. A partition that is added later is new to the
    group and read in full. Commit with :func:`commit_offsets` once the results are written.
    """
    spark = records.sparkSession
    if start == "latest" and committed_offsets(spark, offsets_dir) is None:
        commit_offsets(records, offsets_dir)
    return records_after(records, committed_offsets(spark, offsets_dir))


def commit_offsets(consumed: DataFrame, offsets_dir: str) -> None:
    """Append the highest consumed offset per partition; call only after the results are written."""
    consumed.groupBy("topic", "partition").agg(F.max("offset").alias("offset")).write.mode("append").parquet(offsets_dir)


def topics_filter(records: DataFrame, topics: Iterable[str] | None) -> DataFrame:
    return records if topics is None else records.where(F.col("topic").isin(list(topics)))
