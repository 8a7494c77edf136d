"""Keyed state in groups: many keys share one state row and one call of Python, which costs far more than a key's own work."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: From a key's new rows, what was kept of it (if anything) and the watermark in ms: results, what to keep and when to be called at the latest.
Step = Callable[[list[tuple], list | None, int], tuple[list[tuple], list | None, int | None]]


def _stateful(step: Step, columns: list[str]) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """Calls ``step`` for each key of a group that has new rows or whose time has come.

    A group's state is lines of JSON. The first has the keys that wait for a time, so a call for that time
    alone reads and writes no other key.
    """

    def advance(_: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentWatermarkMs()
        new = defaultdict(list)
        for frame in [] if state.hasTimedOut else frames:
            for r in json.loads(f"[{','.join(frame['row'])}]"):
                new[tuple(r["key"].values())].append(tuple(r["fields"].values()))
        lines = state.get[0].split("\n") if state.exists else []
        read, settled = (lines, []) if new else (lines[:1], lines[1:])
        held = {tuple(key): (kept, due) for line in read for key, kept, due in json.loads(line)}
        ripe = [key for key, (_, due) in held.items() if due is not None and due <= now and key not in new]
        found = []
        for key in [*new, *ripe]:
            results, kept, due = step(new.get(key, []), held.pop(key, (None, None))[0], now)
            found += [(*key, *r) for r in results]
            if kept is not None:
                held[key] = kept, due
        waiting = [(key, kept, due) for key, (kept, due) in held.items() if due is not None]
        if len(waiting) < len(held):
            settled.append(json.dumps([(key, kept, due) for key, (kept, due) in held.items() if due is None]))
        if waiting or settled:
            state.update(("\n".join([json.dumps(waiting), *settled]),))
            if waiting:
                # Spark calls once the watermark is past this time.
                state.setTimeoutTimestamp(max(min(due for _, _, due in waiting) - 1, now, 1))
        elif state.exists:
            state.remove()
        if found:
            yield pd.DataFrame(found, columns=columns)

    return advance


def step_by_key(rows: DataFrame, keys: list[str], fields: list[str], clock: str, step: Step, result: str, groups: int) -> DataFrame:
    """``keys`` and the columns of ``result`` that ``step`` finds, on a stream whose watermark is on ``clock``.

    Keys are dealt to ``groups`` groups by their hash. A batch reads and writes the whole state of the groups it
    touches, so more groups suit a state that is large beside a batch, and fewer suit many small batches.
    """
    named = lambda columns: F.struct(*(F.col(c).alias(f"c{k}") for k, c in enumerate(columns)))
    row = F.to_json(F.struct(named(keys).alias("key"), named(fields).alias("fields")), {"ignoreNullFields": "false"})
    grouped = rows.select(F.pmod(F.xxhash64(*keys), F.lit(groups)).alias("group"), clock, row.alias("row")).groupBy("group")
    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*keys).schema]
    columns = [*keys, *(c.split()[0] for c in result.split(", "))]
    return grouped.applyInPandasWithState(_stateful(step, columns), ", ".join([*kinds, result]), "held string", "append", GroupStateTimeout.EventTimeTimeout)
