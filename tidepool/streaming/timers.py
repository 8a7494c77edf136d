"""Keyed timers on streams: processing-time outputs after each reading of a gauge."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

FIRED_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("fire_ms", T.LongType())])


class DelayedOutput(StatefulProcessor):
    """Each row registers a processing-time timer ``delay_ms`` ahead; each timer emits one row."""

    def __init__(self, delay_ms: int):
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues):
        now = timerValues.getCurrentProcessingTimeInMs()
        for pdf in rows:
            for _ in range(len(pdf)):
                self.handle.registerTimer(now + self.delay_ms)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        yield pd.DataFrame({"id": [key[0]], "fire_ms": [expiredTimerInfo.getExpiryTimeInMs()]})

    def close(self) -> None:
        pass


def processing_time_timers(readings: DataFrame, gauge: str, delay_ms: int = 5000) -> DataFrame:
    """Stream of timer firings ``delay_ms`` after each reading of ``gauge`` by the wall clock."""
    return readings.where(F.col("id") == gauge).select("id", "seq").groupBy("id").transformWithStateInPandas(
        statefulProcessor=DelayedOutput(delay_ms), outputStructType=FIRED_SCHEMA, outputMode="Append", timeMode="ProcessingTime"
    )
