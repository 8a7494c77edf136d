"""Arrival-order keyed folds on streams, with their state in the checkpointed state store.

Each processor sees one key's new rows per micro-batch, sorts them by ``seq`` (arrival order),
continues from the key's stored state and emits one row per result, as the batch jobs define.
Repeated deliveries are dropped before the fold (state of seen ``seq`` is kept by Spark).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidepool.functions.scalars import local_date


def _batch(rows) -> pd.DataFrame | None:
    """A key's new rows in arrival order, or None when the call brings no rows."""
    frames = [f for f in rows if len(f)]
    if not frames:
        return None
    return pd.concat(frames, ignore_index=True).sort_values("seq", kind="stable")


class JumpDetector(StatefulProcessor):
    """Per gauge: alert when a level exceeds the previous one by more than ``limit``."""

    def __init__(self, limit: int):
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.prev = handle.getValueState("prev", "vc int")

    def handleInputRows(self, key, rows, timerValues):
        batch = _batch(rows)
        if batch is None:
            return
        prev = self.prev.get()[0] if self.prev.exists() else None
        out = []
        for seq, ts, vc in zip(*(batch[c] for c in ("seq", "ts", "vc"))):
            if prev is not None and vc - prev > self.limit:
                out.append((int(seq), key[0], int(ts), int(vc), int(prev)))
            prev = int(vc)
        self.prev.update((prev,))
        yield pd.DataFrame(out, columns=["seq", "id", "ts", "vc", "prev_vc"])

    def close(self) -> None:
        pass


class FailurePairs(StatefulProcessor):
    """Per user: the held failure (latest-stamped since the last other event) and its alerts."""

    def __init__(self, within: int):
        self.within = within

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.held = handle.getValueState("held", "ts long")

    def handleInputRows(self, key, rows, timerValues):
        batch = _batch(rows)
        if batch is None:
            return
        held = self.held.get()[0] if self.held.exists() else None
        out = []
        for seq, kind, ts in zip(*(batch[c] for c in ("seq", "event_type", "ts"))):
            if kind == "fail":
                if held is not None and abs(ts - held) <= self.within:
                    out.append((key[0], int(seq), int(ts), int(held)))
                held = int(ts) if held is None else max(held, int(ts))
            else:
                held = None
        if held is None:
            self.held.clear()
        else:
            self.held.update((held,))
        yield pd.DataFrame(out, columns=["user_id", "seq", "ts", "held_ts"])

    def close(self) -> None:
        pass


class ClickCounter(StatefulProcessor):
    """Per (user, ad, local day): number clicks; pass 1..limit, alert at limit + 1, drop the rest."""

    def __init__(self, limit: int):
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n long")

    def handleInputRows(self, key, rows, timerValues):
        batch = _batch(rows)
        if batch is None:
            return
        n = self.count.get()[0] if self.count.exists() else 0
        out = []
        for seq in batch["seq"]:
            n += 1
            if n <= self.limit:
                out.append((int(seq), key[0], key[1], key[2], n, "count"))
            elif n == self.limit + 1:
                out.append((int(seq), key[0], key[1], key[2], n, "alert"))
        self.count.update((n,))
        yield pd.DataFrame(out, columns=["seq", "user_id", "ad_id", "day", "click_count", "route"])

    def close(self) -> None:
        pass


class RunningLevelSum(StatefulProcessor):
    """Per gauge: after each reading, the level sum so far and the time of the first reading."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("sum", "first_ts long, vc_sum long")

    def handleInputRows(self, key, rows, timerValues):
        batch = _batch(rows)
        if batch is None:
            return
        first_ts, total = self.state.get() if self.state.exists() else (None, None)
        out = []
        for seq, ts, vc in zip(*(batch[c] for c in ("seq", "ts", "vc"))):
            first_ts = int(ts) if first_ts is None else first_ts
            if vc is not None and not pd.isna(vc):
                total = int(vc) if total is None else total + int(vc)
            out.append((int(seq), key[0], first_ts, total))
        self.state.update((first_ts, total))
        yield pd.DataFrame(out, columns=["seq", "id", "first_ts", "vc_sum"]).astype({"vc_sum": "Int64"})

    def close(self) -> None:
        pass


def _fold(df: DataFrame, keys: list[str], processor: StatefulProcessor, schema: str) -> DataFrame:
    return df.groupBy(*keys).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=schema, outputMode="Append", timeMode="None"
    )


def jump_alert_stream(readings: DataFrame, limit: int = 10) -> DataFrame:
    rows = readings.where(F.col("vc").isNotNull()).select("seq", "id", "ts", "vc").dropDuplicates(["seq"])
    return _fold(rows, ["id"], JumpDetector(limit), "seq long, id string, ts long, vc int, prev_vc int")


def login_failures_stream(logins: DataFrame, within: int = 2) -> DataFrame:
    rows = logins.select("seq", "user_id", "event_type", "ts").dropDuplicates(["seq"])
    return _fold(rows, ["user_id"], FailurePairs(within), "user_id long, seq long, ts long, held_ts long")


def ad_click_blacklist_stream(clicks: DataFrame, limit: int = 100, offset_hours: int = 8) -> DataFrame:
    rows = clicks.select("seq", "user_id", "ad_id", local_date(F.col("ts"), offset_hours).alias("day")).dropDuplicates(["seq"])
    return _fold(rows, ["user_id", "ad_id", "day"], ClickCounter(limit),
                 "seq long, user_id long, ad_id long, day date, click_count long, route string")


def rolling_sum_stream(readings: DataFrame) -> DataFrame:
    rows = readings.select("seq", "id", "ts", "vc").dropDuplicates(["seq"])
    return _fold(rows, ["id"], RunningLevelSum(), "seq long, id string, first_ts long, vc_sum long")
