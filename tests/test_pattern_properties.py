"""Pattern jobs against brute-force scans of short random histories (ties, dirty values, repeats)."""

import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidepool.plans import patterns

BEHAVIORS = ["pv", "cart", "buy", "fav", "PV", " pv", "", None]

history = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 200), st.sampled_from(BEHAVIORS)), min_size=1, max_size=40
)


def to_frame(rows):
    # Made-up histories for the test: seq in arrival order, some rows delivered twice.
    recs = [(i + 1, u, 10 + u, 1, b, ts) for i, (u, ts, b) in enumerate(rows)]
    recs += [r for r in recs if r[0] % 7 == 0]
    return pd.DataFrame(recs, columns=["seq", "user_id", "item_id", "category_id", "behavior", "ts"]).astype(
        {"category_id": "int32"}
    )


def per_user(df):
    d = df.drop_duplicates("seq").sort_values(["user_id", "ts", "seq"])
    return {u: list(g.itertuples(index=False)) for u, g in d.groupby("user_id")}


def brute_followed_by(df):
    out = set()
    for u, rows in per_user(df).items():
        for i, r in enumerate(rows):
            if r.behavior == "pv":
                nxt = next((x for x in rows[i + 1:] if x.behavior == "cart"), None)
                if nxt is not None:
                    out.add((u, r.seq, nxt.seq))
    return out


def brute_skip_past_last(df):
    out = set()
    for u, rows in per_user(df).items():
        i = 0
        while i < len(rows):
            a = next((k for k in range(i, len(rows)) if rows[k].behavior == "pv"), None)
            if a is None:
                break
            b = next((k for k in range(a + 1, len(rows)) if rows[k].behavior == "cart"), None)
            if b is None:
                break
            out.add((u, rows[a].seq, rows[b].seq))
            i = b + 1
    return out


def brute_greedy(df):
    out = set()
    for u, rows in per_user(df).items():
        for i in range(len(rows)):
            n = 0
            while n < 3 and i + n < len(rows) and rows[i + n].behavior == "pv":
                n += 1
            if n >= 2 and i + n < len(rows) and rows[i + n].behavior in ("pv", "cart"):
                out.add((u, rows[i].seq, n, rows[i + n - 1].seq, rows[i + n].seq))
    return out


def brute_times_range(df, within=60, stop=None):
    out = set()
    for u, rows in per_user(df).items():
        segs, cur = [], []
        for r in rows:
            if stop is not None and r.behavior == stop:
                segs.append(cur)
                cur = []
            elif r.behavior == "pv":
                cur.append(r)
        segs.append(cur)
        for seg in segs:
            for i in range(len(seg)):
                for j in range(i + 1, len(seg)):
                    if seg[j].ts - seg[i].ts < within:
                        out.add((u, seg[i].seq, seg[j].seq, j - i + 1))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(history)
def test_patterns_match_brute_force(spark, rows):
    df = to_frame(rows)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = pa.schema([("seq", pa.int64()), ("user_id", pa.int64()), ("item_id", pa.int64()), ("category_id", pa.int32()),
                        ("behavior", pa.string()), ("ts", pa.int64())])
    pq.write_table(pa.Table.from_pandas(df, schema=schema, preserve_index=False), os.path.join(folder, "behaviors.parquet"))
    rpb = 3
    got = {tuple(r) for r in patterns.pattern_followed_by(spark, folder, rows_per_bucket=rpb).collect()}
    assert got == brute_followed_by(df)
    got = {tuple(r) for r in patterns.pattern_skip_past_last(spark, folder, rows_per_bucket=rpb).collect()}
    assert got == brute_skip_past_last(df)
    got = {tuple(r) for r in patterns.pattern_greedy(spark, folder, rows_per_bucket=rpb).collect()}
    assert got == brute_greedy(df)
    got = {tuple(r) for r in patterns.pattern_times_range(spark, folder, rows_per_bucket=rpb).collect()}
    assert got == brute_times_range(df)
    got = {tuple(r) for r in patterns.pattern_until(spark, folder, rows_per_bucket=rpb).collect()}
    assert got == brute_times_range(df, stop="fav")
