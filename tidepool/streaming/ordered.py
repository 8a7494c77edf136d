"""Event-time order on streams: rows wait in state until the watermark has passed them, then a fold sees them in order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.streaming.grouped import Step, step_by_key

#: Groups of keys: a replay has many small batches, in which a group costs more than its rows.
GROUPS = 1 << 5
#: From rows in order, what was remembered and the watermark: results, what to remember and when to be called at the latest.
Fold = Callable[[list[tuple], list | None, int], tuple[list[tuple], list | None, int | None]]


def _in_order(fold: Fold) -> Step:
    """Keeps a key's waiting rows and the fold's memory. Times are in ms; the first two fields of a row are time and ``seq``."""

    def step(new: list[tuple], held: list | None, watermark: int) -> tuple[list[tuple], list | None, int | None]:
        waiting, memory = held or ([], None)
        # Repeated rows are equal in every column.
        rows = sorted({*map(tuple, waiting), *new}, key=lambda r: r[:2])
        ready = [r for r in rows if r[0] <= watermark]
        found, memory, deadline = fold(ready, memory, watermark)
        rest = rows[len(ready) :]
        due = min({rest[0][0] if rest else None, deadline} - {None}, default=None)
        return found, [rest, memory] if rest or memory else None, due

    return step


def fold_in_order(rows: DataFrame, key: str, fields: list[str], fold: Fold, result: str, delay: str, matters: str = "true", groups: int = GROUPS) -> DataFrame:
    """Results of ``fold`` over each key's rows in the order of their time and ``seq``.

    ``fields`` begins with the time in ms and ``seq``. A row at or behind the watermark of the batch before is late and
    dropped, so what comes later never belongs before what was folded. Rows with a null key and those that don't
    match ``matters`` only move the watermark.
    """
    timed = rows.select(key, *fields, F.timestamp_millis(fields[0]).alias("clock"), F.coalesce(F.expr(matters), F.lit(False)).alias("matters"))
    # Also reads the clock: a condition on other columns alone would drop rows before they move the watermark.
    kept = timed.withWatermark("clock", delay).where(F.least(F.col("clock").isNotNull().cast("int"), F.col(key).isNotNull().cast("int"), F.col("matters").cast("int")) == 1)
    return step_by_key(kept, [key], fields, "clock", _in_order(fold), result, groups)
