"""Jobs on growing feeds against SQL over the whole feed, also after a stop and in another order."""

import glob
import json
import os
import random

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck_frame
from tidepool.plans import live
from tidepool.streaming import grouped
from tidepool.streaming.replay import arrival_files, date_in_order


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [(live.order_timeout_stream, live.ORDER_TIMEOUT_STREAM_SQL), (live.abandoned_carts, live.ABANDONED_CARTS_SQL)])
def test_reports_that_stand(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck_frame(sql, tables))


def test_stopped_jobs_resume_and_take_warnings_back(spark, scratch):
    # Orders made up for this test: (seq, order, event, ts). The second file brings late rows.
    files = [
        [(1, 1, "create", 1000), (2, 2, "pay", 1000), (3, 3, "create", 1000), (4, 9, "create", 90000), (4, 9, "create", 90000), (5, 8, "other", 10)],
        [(6, 1, "pay", 1100), (7, 3, "pay", 4601), (8, 2, "create", 990), (9, 4, "pay", 95000)],
    ]
    feed, folder = os.path.join(scratch, "order_events.parquet"), os.path.join(scratch, "watch")
    seen = []
    for rows in files:
        spark.createDataFrame([(s, o, e, None, t) for s, o, e, t in rows], "seq long, order_id long, event_type string, tx_id string, ts long").write.mode("append").parquet(feed)
        seen.append({tuple(r) for r in live.order_timeout_stream(spark, scratch, folder, close=False).collect()})
    assert seen[0] == {(1, "unpaid", 4600), (2, "no_create", 4600), (3, "unpaid", 4600)}
    assert seen[1] == {(1, "on_time", 1100), (2, "on_time", 1000), (3, "unpaid", 4600), (3, "paid_late", 4601), (9, "unpaid", 93600)}
    changes = spark.read.parquet(f"{folder}/changes").where("change < 0").collect()
    assert {(r.order_id, r.status) for r in changes} == {(1, "unpaid"), (2, "no_create")}


def test_cart_stretches_do_not_depend_on_arrival():
    choose = random.Random(9)
    for _ in range(300):
        rows = [(ts := choose.randint(0, 60), ts, seq, choose.choice(["cart", "buy"])) for seq in range(choose.randint(1, 12))]
        ordered = sorted((ts, seq, kind) for ts, _, seq, kind in rows)
        want = {(seq, ts, ts + 5) for k, (ts, seq, kind) in enumerate(ordered)
                if kind == "cart" and (ordered[k + 1][0] > ts + 5 if k + 1 < len(ordered) else ts + 5 < 62)}
        choose.shuffle(rows)
        judge, held, cut = live.cart_judge(5), [], choose.randint(0, len(rows))
        for part in (rows[:cut], rows[cut:]):
            if held or part:
                held, found, _ = judge([*held, *part], 62000)
        assert found == want


def test_replay_files_hold_consecutive_rows(spark, scratch):
    rows = spark.createDataFrame([(3 * k, k) for k in range(29)] + [(0, 0)], "seq long, ts long").repartition(5)
    arrival_files(rows, os.path.join(scratch, "feed"), 12)
    files = sorted(glob.glob(f"{scratch}/feed/part-*"), key=os.path.getmtime)
    found = [sorted(duckdb.sql(f"SELECT ts FROM '{f}'").fetchall()) for f in files]
    assert [len(f) for f in found] == [3] * 5 + [2] * 7 and [x for f in found for x, in f] == list(range(29))


def test_replay_files_are_written_together(spark, scratch):
    rows, jobs = spark.range(40).select(F.col("id").alias("seq")), []
    for files in (2, 20):
        spark.sparkContext.setJobGroup(f"{scratch}-{files}", "files of a replay")
        arrival_files(rows, os.path.join(scratch, f"feed-{files}"), files)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{scratch}-{files}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 0


class Undated:
    """A store that ignores given dates, as object stores do, made up for this test."""

    def __init__(self, store):
        self.store = store

    def __getattr__(self, name):
        return (lambda *a: None) if name == "setTimes" else getattr(self.store, name)


def test_replay_files_keep_their_order_without_given_dates(spark, scratch):
    staged, folder = os.path.join(scratch, "staged"), os.path.join(scratch, "feed")
    spark.range(0, 12, 1, 4).write.parquet(staged)
    store = spark._jvm.org.apache.hadoop.fs.Path(staged).getFileSystem(spark._jsc.hadoopConfiguration())
    date_in_order(spark, staged, folder, Undated(store))
    files = sorted(glob.glob(f"{folder}/part-*"), key=os.path.getmtime)
    assert [x for f in files for x, in sorted(duckdb.sql(f"SELECT id FROM '{f}'").fetchall())] == list(range(12))


def arrivals(tables, feed, delay, files):
    """Rows of each key that are not late, in event-time order: a plain model of a replay in ``files`` files."""
    rows = duck_frame(f"SELECT DISTINCT * FROM {feed} ORDER BY seq", tables).astype(object).where(lambda f: f.notna(), None).to_dict("records")
    size, more = divmod(len(rows), files)
    cuts = [k * size + min(k, more) for k in range(files + 1)]
    tops = [max((r["ts"] for r in rows[:b]), default=None) for b in cuts]
    kept = {}
    for k in range(files):
        top = tops[k - 1] if k else None
        for r in rows[cuts[k] : cuts[k + 1]]:
            if top is None or r["ts"] > top - delay:
                kept.setdefault(r.get("id", r.get("user_id")), []).append(r)
    return {key: sorted(found, key=lambda r: (r["ts"], r["seq"])) for key, found in kept.items()}


def rising(rows):
    deadline = last = None
    for r in rows:
        if deadline is not None and r["ts"] > deadline:
            yield r["id"], deadline
            deadline = None
        if deadline is None or r["vc"] <= last:
            deadline = r["ts"] + 5000
        last = r["vc"]
    if deadline is not None:
        yield rows[0]["id"], deadline


def surges(rows):
    high = False
    for k, r in enumerate(rows):
        before = [x["vc"] for x in rows[:k] if x["ts"] >= r["ts"] - 600_000]
        was, high = high, bool(before) and r["vc"] * len(before) > sum(before) + 10 * len(before)
        if high and not was:
            yield r["seq"], r["id"], r["ts"], r["vc"], round(sum(before) / len(before), 6)


def takeovers(rows):
    for k, r in enumerate(rows):
        fails = 0
        while r["event_type"] == "success" and fails < k and rows[k - 1 - fails]["event_type"] == "fail" and rows[k - 1 - fails]["ts"] >= r["ts"] - 60:
            fails += 1
        if fails >= 3:
            yield r["seq"], r["user_id"], r["ip"], r["ts"], fails


@pytest.mark.parametrize("job, model, feed, delay", [
    (live.rising_alert_stream, rising, "sensor_readings", 3000), (live.surge_warnings, surges, "sensor_readings", 3000), (live.account_takeovers, takeovers, "logins", 20)])
def test_replays_fold_rows_in_event_time_order(spark, odd, job, model, feed, delay):
    got = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in job(spark, odd, files=7).collect()]
    keys = {k: [r for r in rows if feed == "logins" or r["vc"] is not None] for k, rows in arrivals(odd, feed, delay, 7).items()}
    want = [tuple(x) for rows in keys.values() if rows for x in model(rows)]
    assert want and sorted(got, key=repr) == sorted(want, key=repr)


class Held:
    """A group's state as Spark hands it over, kept in memory for this test."""

    exists, hasTimedOut, due = False, False, None

    def getCurrentWatermarkMs(self):
        return 0

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, due):
        self.due = due


def test_keys_of_a_group_share_one_call_and_one_state_row():
    step = lambda new, held, now: ([(len(new),)], [len(new) + sum(held or [])], 5000 + new[0][0])
    rows = pd.DataFrame({"row": [f'{{"key":{{"c0":{k % 100}}},"fields":{{"c0":{k % 100}}}}}' for k in range(300)]})
    state, advance = Held(), grouped._stateful(step, ["key", "n"])
    for _ in range(2):
        (found,) = advance((0,), iter([rows]), state)
        assert len(found) == 100 and set(found["n"]) == {3}
    assert state.due == 4999 and [kept for _, kept, _ in json.loads(state.get[0])] == [[6]] * 100


def rows_of(*keys):
    """A batch made up for this test: a row for each key, with the key as its only field."""
    return iter([pd.DataFrame({"row": [f'{{"key":{{"c0":{k}}},"fields":{{"c0":{k}}}}}' for k in keys]})])


def test_a_call_for_time_alone_reads_only_keys_that_wait():
    # Odd keys wait for time 5000 on their first call; each call of a key is counted.
    step = lambda new, held, now: ([(now,)] if now else [], [len(new) + sum(held or [])], 5000 if new and new[0][0] % 2 else None)
    state, advance = Held(), grouped._stateful(step, ["key", "at"])
    list(advance((0,), rows_of(1, 2, 3, 4), state))
    waiting, settled = state.get[0].split("\n")
    assert [key for (key,), _, _ in json.loads(waiting)] == [1, 3] and state.due == 4999
    state.hasTimedOut, state.getCurrentWatermarkMs = True, lambda: 6000
    (found,) = advance((0,), iter([]), state)
    assert sorted(found["key"]) == [1, 3] and state.get[0].split("\n")[:2] == ["[]", settled]
    state.hasTimedOut = False
    list(advance((0,), rows_of(1, 2), state))
    assert {key: kept for line in state.get[0].split("\n") for (key,), kept, _ in json.loads(line)} == {1: [2], 2: [2], 3: [1], 4: [1]}


def test_state_of_one_line_is_read_on():
    step = lambda new, held, now: ([], [len(new) + sum(held or [])], None)
    state, advance = Held(), grouped._stateful(step, ["key", "n"])
    # Waiting and settled keys together, as jobs that stopped earlier may have left them.
    state.update((json.dumps([((1,), [1], None), ((2,), [1], 5000), ((3,), [1], None)]),))
    state.hasTimedOut, state.getCurrentWatermarkMs = True, lambda: 6000
    list(advance((0,), iter([]), state))
    state.hasTimedOut = False
    list(advance((0,), rows_of(3), state))
    assert {key: kept for line in state.get[0].split("\n") for (key,), kept, _ in json.loads(line)} == {1: [1], 2: [1], 3: [2]}


def test_order_verdicts_do_not_depend_on_arrival():
    judge, choose = live.order_judge(5, 8), random.Random(4)
    for _ in range(500):
        rows = [(choose.choice(["create", "pay"]), choose.randint(0, 20)) for _ in range(choose.randint(1, 5))]
        create, pay = (min((ts for kind, ts in rows if kind == k), default=None) for k in ("create", "pay"))
        want = set()
        if create is not None and pay is not None:
            want.add(("on_time" if pay - create <= 5 else "paid_late", max(create, pay)))
        if create is not None and (pay is None or pay > create + 8):
            want.add(("unpaid", create + 8))
        if pay is not None and (create is None or create > pay + 8):
            want.add(("no_create", pay + 8))
        cut = choose.randint(1, len(rows))
        facts, _, _ = judge(rows[:cut], 0)
        assert judge([*facts, *rows[cut:]], 60_000)[1] == want
