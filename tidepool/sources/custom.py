"""A user-defined source of typed sensor records: partitioned, and replayable as a stream.

The source reads parquet files of readings through pyarrow on the executors. Its unit of work
is a slice of a row group (``rowsPerSplit`` rows at most), so a large feed becomes many
partitions. As a stream, the offset is the number of slices handed out so far; the slices are
listed in a fixed order, so replaying from a checkpointed offset reads the same rows again.
"""

from __future__ import annotations

import glob
import os

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

SCHEMA = "seq bigint, id string, ts bigint, vc int"


def _files(path: str) -> list[str]:
    if os.path.isdir(path):
        return sorted(glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True))
    return sorted(glob.glob(path))


def _slices(path: str, rows_per_split: int) -> list[tuple[str, int, int, int]]:
    import pyarrow.parquet as pq

    out = []
    for f in _files(path):
        meta = pq.ParquetFile(f).metadata
        for g in range(meta.num_row_groups):
            n = meta.row_group(g).num_rows
            for start in range(0, n, rows_per_split):
                out.append((f, g, start, min(rows_per_split, n - start)))
    return out


class SliceRange(InputPartition):
    def __init__(self, slices):
        self.slices = slices


def _read(partition: SliceRange):
    import pyarrow.parquet as pq

    names = ["seq", "id", "ts", "vc"]
    for f, g, start, length in partition.slices:
        table = pq.ParquetFile(f).read_row_group(g, columns=names).slice(start, length)
        for batch in table.to_batches():
            yield batch


class SensorFeedReader(DataSourceReader):
    def __init__(self, options):
        self.path = options["path"]
        self.rows_per_split = int(options.get("rowsPerSplit", 1 << 20))

    def partitions(self):
        return [SliceRange([s]) for s in _slices(self.path, self.rows_per_split)] or [SliceRange([])]

    def read(self, partition):
        yield from _read(partition)


class SensorFeedStreamReader(DataSourceStreamReader):
    def __init__(self, options):
        self.path = options["path"]
        self.rows_per_split = int(options.get("rowsPerSplit", 1 << 20))

    def initialOffset(self):
        return {"slices": 0}

    def latestOffset(self):
        return {"slices": len(_slices(self.path, self.rows_per_split))}

    def partitions(self, start, end):
        listed = _slices(self.path, self.rows_per_split)
        return [SliceRange([s]) for s in listed[start["slices"]: end["slices"]]]

    def read(self, partition):
        yield from _read(partition)

    def commit(self, end):
        pass


class SensorFeedSource(DataSource):
    """``spark.read.format("sensor_feed").option("path", ...)`` and the same with ``readStream``."""

    @classmethod
    def name(cls):
        return "sensor_feed"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return SensorFeedReader(self.options)

    def streamReader(self, schema):
        return SensorFeedStreamReader(self.options)


def register(spark) -> None:
    from tidepool.session import ensure_importable

    ensure_importable(spark)
    spark.dataSource.register(SensorFeedSource)
