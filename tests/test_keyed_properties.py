"""The skew-aware keyed scan against plain per-key loops on random histories."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.operators.keyed import Running, finish, neighbors, running

histories = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 30), st.one_of(st.none(), st.integers(-5, 20))),
    min_size=1, max_size=60,
)


def frame(spark, rows):
    # Made-up readings for the test; seq follows list order, every fifth row is delivered twice.
    recs = [(i + 1, k, ts, v) for i, (k, ts, v) in enumerate(rows)]
    recs += [r for r in recs if r[0] % 5 == 0]
    return spark.createDataFrame(recs, "seq long, id string, ts long, vc int"), pd.DataFrame(recs, columns=["seq", "id", "ts", "vc"])


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(histories)
def test_running_matches_loops(spark, rows):
    df, pdf = frame(spark, rows)
    aggs = [
        Running("s", "sum", F.col("vc")),
        Running("mn", "min", F.col("vc")),
        Running("f", "first", F.col("vc")),
        Running("prev", "last", F.col("vc"), exclusive=True),
        Running("n", "count", F.col("vc"), exclusive=True),
    ]
    got = {r["seq"]: (r["s"], r["mn"], r["f"], r["prev"], r["n"]) for r in finish(running(df, ["id"], ["ts", "seq"], aggs, rows_per_bucket=2)).collect()}
    want = {}
    for _, g in pdf.drop_duplicates("seq").sort_values(["ts", "seq"]).groupby("id"):
        s = mn = None
        first, prev, n = "unset", None, 0
        for seq, vc in zip(g["seq"], g["vc"]):
            vc = None if pd.isna(vc) else int(vc)
            if first == "unset":
                first = vc
            s = vc if s is None else (s if vc is None else s + vc)
            mn = vc if mn is None else (mn if vc is None else min(mn, vc))
            want[int(seq)] = (s, mn, first, prev, n)
            prev = vc
            n += vc is not None
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(histories)
def test_neighbors_match_loops(spark, rows):
    df, pdf = frame(spark, rows)
    out = finish(neighbors(df, ["id"], ["ts", "seq"], ["seq"], before=2, after=2, rows_per_bucket=2)).collect()
    got = {r["seq"]: ([x["seq"] for x in r["_prev"]], [x["seq"] for x in r["_next"]]) for r in out}
    want = {}
    for _, g in pdf.drop_duplicates("seq").sort_values(["ts", "seq"]).groupby("id"):
        seqs = [int(x) for x in g["seq"]]
        for i, q in enumerate(seqs):
            want[q] = (seqs[max(0, i - 2):i], seqs[i + 1:i + 3])
    assert got == want
