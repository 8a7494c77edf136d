"""Keyed state kept across micro-batches: per-gauge level lists."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

LEVELS_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("version", T.LongType()), T.StructField("levels", T.ArrayType(T.IntegerType()))]
)


class LevelCollector(StatefulProcessor):
    """Per gauge: every level by ``seq`` in map state (a repeated ``seq`` overwrites itself).

    After each micro-batch the gauge's full list, in ``seq`` order, is emitted with a version (the
    number of readings held), so the newest row per gauge is the current list.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.levels = handle.getMapState("levels", "seq long", "vc int")

    def handleInputRows(self, key, rows, timerValues):
        for pdf in rows:
            for seq, vc in zip(pdf["seq"], pdf["vc"]):
                if vc is not None and not pd.isna(vc):
                    self.levels.updateValue((int(seq),), (int(vc),))
        held = sorted((k[0], v[0]) for k, v in self.levels.iterator()) if self.levels.exists() else []
        yield pd.DataFrame({"id": [key[0]], "version": [len(held)], "levels": [[v for _, v in held]]})

    def close(self) -> None:
        pass


def collect_levels_stream(readings: DataFrame) -> DataFrame:
    """Stream of ``(id, version, levels)`` snapshots; the latest version per id is the answer."""
    return readings.select("id", "seq", "vc").groupBy("id").transformWithStateInPandas(
        statefulProcessor=LevelCollector(), outputStructType=LEVELS_SCHEMA, outputMode="Append", timeMode="None"
    )


def latest_levels(snapshots: DataFrame) -> DataFrame:
    """The current list per gauge from a folder of snapshots."""
    return snapshots.groupBy("id").agg(F.max_by("levels", "version").alias("levels"))
