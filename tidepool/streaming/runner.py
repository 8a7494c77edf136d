"""Running streaming queries: state store, checkpoint folders, bounded replays."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidepool.session import scratch_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed state in RocksDB (required by ``transformWithStateInPandas``; spills to local disk)."""
    from tidepool.session import ensure_importable

    ensure_importable(spark)
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


@contextmanager
def short_batches(spark: SparkSession) -> Iterator[None]:
    """Settings for streams started inside that run many small batches with little state.

    A batch pays for every state partition, so there are no more than run at once, and their state stays in memory.
    """
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(spark.sparkContext.defaultParallelism, 2))
    chosen = {"spark.sql.streaming.stateStore.providerClass": IN_MEMORY, "spark.sql.shuffle.partitions": str(partitions)}
    before = {name: spark.conf.get(name, None) for name in chosen}
    for name, value in chosen.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def checkpoint_for(spark: SparkSession, job: str) -> str:
    """A fresh checkpoint folder for one run of ``job`` under the shared checkpoint root."""
    return scratch_path(spark, f"stream-{job}")


def to_parquet(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True, mode: str = "append") -> StreamingQuery:
    """Write a stream to a parquet folder; the file sink's log makes every micro-batch land once."""
    w = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode(mode)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


def foreach_batch(stream: DataFrame, fn, checkpoint: str, available_now: bool = True, mode: str = "append") -> StreamingQuery:
    """Hand every micro-batch (and its id) to ``fn``; ``fn`` must be idempotent per batch id."""
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode(mode)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


def run(query: StreamingQuery) -> None:
    """Wait for a bounded (``availableNow``) query to finish, surfacing its error if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
