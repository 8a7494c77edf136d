"""Alert jobs against straightforward per-key loops."""

import pandas as pd
import pytest

from tidepool.plans import gauges, shop


def rising_alerts_by_loop(rows: pd.DataFrame, hold: int = 5000) -> list[tuple]:
    out = []
    rows = rows.dropna(subset=["vc"]).drop_duplicates(subset=["seq"]).sort_values(["id", "ts", "seq"])
    for gid, g in rows.groupby("id", sort=False):
        deadline, prev = None, None
        for ts, vc in zip(g["ts"], g["vc"]):
            if deadline is not None and ts > deadline:
                out.append((gid, int(deadline)))
                deadline = None
            if deadline is None:
                deadline = ts + hold
            elif vc <= prev:
                deadline = ts + hold
            prev = vc
        if deadline is not None:
            out.append((gid, int(deadline)))
    return sorted(out)


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("rpb", [1 << 20, 29])
def test_rising_alert_matches_loop(spark, request, which, rpb):
    d = request.getfixturevalue(which)
    rows = pd.read_parquet(f"{d}/sensor_readings.parquet")
    got = sorted((r["id"], r["alert_ts"]) for r in gauges.rising_alert(spark, d, rows_per_bucket=rpb).collect())
    assert got == rising_alerts_by_loop(rows)


def test_rising_alert_small_case(spark, tmp_path):
    # Hand-made readings: a rise held for over 5 s, a drop that restarts, silence at the end.
    rows = pd.DataFrame(
        {"seq": [1, 2, 3, 4, 5, 6], "id": ["g"] * 6, "ts": [0, 1000, 7000, 8000, 9000, 20000], "vc": [1, 2, 3, 1, 2, None]},
    )
    rows["vc"] = rows["vc"].astype("Int32")
    spark.createDataFrame(rows).write.parquet(str(tmp_path / "sensor_readings.parquet"))
    got = sorted(r["alert_ts"] for r in gauges.rising_alert(spark, str(tmp_path)).collect())
    assert got == [5000, 13000]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_visitors_never_overcount(spark, request, which):
    d = request.getfixturevalue(which)
    exact = {r["window_start"]: r["uv"] for r in shop.hourly_visitors(spark, d).collect()}
    approx = {r["window_start"]: r["uv_estimate"] for r in shop.hourly_visitors_approx(spark, d).collect()}
    assert set(exact) == set(approx)
    for w, uv in exact.items():
        assert 0.99 * uv <= approx[w] <= uv


def test_approx_visitors_tiny_filter_still_bounded(spark, sf001):
    exact = {r["window_start"]: r["uv"] for r in shop.hourly_visitors(spark, sf001).collect()}
    approx = {r["window_start"]: r["uv_estimate"] for r in shop.hourly_visitors_approx(spark, sf001, bits=64).collect()}
    assert all(approx[w] <= uv for w, uv in exact.items())
    assert any(approx[w] < uv for w, uv in exact.items())
