"""Reports on a stream that hold for a key until later rows take them back.

A job gives a ``judge``: from all that is known of a key and the time on the data's clock, it says which reports
stand and when to look again. What changed goes out with ``change`` 1 or -1, so the sum of a report's changes
tells whether it stands. Late rows count like others: only the clock follows the watermark, the rows have no
event time themselves. Hence the standing reports depend neither on the order of arrival nor on batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.streaming.grouped import Step, step_by_key

#: Groups of keys: what is known of a key stays, so the state is large beside a batch.
GROUPS = 1 << 10
#: From facts and the clock in ms: the facts to keep, the reports that stand and when to judge anew, if ever.
Judge = Callable[[list[tuple], int], tuple[list[tuple], set[tuple], int | None]]


def _judged(judge: Judge) -> Step:
    """Keeps a key's facts and standing reports, and gives the changes."""

    def step(new: list[tuple], held: list | None, now: int) -> tuple[list[tuple], list | None, int | None]:
        facts, before = held or ([], [])
        facts, reports, due = judge([*map(tuple, facts), *new], now)
        before = set(map(tuple, before))
        changes = [(*r, -1) for r in sorted(before - reports)] + [(*r, 1) for r in sorted(reports - before)]
        return changes, [facts, sorted(reports)], due

    return step


def standing_reports(rows: DataFrame, keys: list[str], fact: list[str], judge: Judge, report: str, clock: str = "ts", groups: int = GROUPS) -> DataFrame:
    """Changes of the standing reports of each key: ``keys``, the columns of ``report`` and ``change``.

    ``fact`` names what the judge sees of a row, and ``clock`` the event time in seconds that drives the timers.
    Rows with a null key only move the clock.
    """
    # Of each row one copy moves the watermark and stays behind; the other has no event time, so it is never late.
    used = list(dict.fromkeys([*keys, *fact]))
    timed = rows.select(*used, F.explode(F.array(F.lit(None).cast("timestamp"), F.timestamp_seconds(clock))).alias("clock"))
    # One comparison of both: a condition on the key alone would drop rows before they move the watermark.
    staying = F.greatest(F.col("clock").isNotNull().cast("int"), F.col(keys[0]).isNull().cast("int"))
    kept = timed.withWatermark("clock", "0 seconds").where(staying == 0)
    return step_by_key(kept, keys, fact, "clock", _judged(judge), f"{report}, change int", groups)


def still_standing(changes: DataFrame) -> DataFrame:
    """The reports that stand after all changes so far."""
    rows = [c for c in changes.columns if c != "change"]
    return changes.groupBy(*rows).agg(F.sum("change").alias("_n")).where("_n > 0").select(*rows)
