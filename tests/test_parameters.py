"""Parameter variants of jobs, checked against SQL or a direct scan."""

import pandas as pd

from tests.compare import assert_same, duck_frame
from tidepool.plans import basics, gauges, patterns


def test_rolling_max_mode(spark, odd):
    sql = """WITH d AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings)
    SELECT seq, id, first_value(ts) OVER w AS first_ts, max(vc) OVER w AS vc_max FROM d
    WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
    assert_same(gauges.rolling_min_max(spark, odd, mode="max", rows_per_bucket=41), duck_frame(sql, odd))


def test_flat_map_both_above(spark, odd):
    sql = """SELECT seq, id, CAST(vc AS BIGINT) AS value FROM sensor_readings WHERE vc > 3
    UNION ALL SELECT seq, id, CAST(vc AS BIGINT) * vc FROM sensor_readings WHERE vc > 3"""
    assert_same(basics.flat_map(spark, odd, both_above=3), duck_frame(sql, odd))


def test_top_two_without_floor(spark, odd):
    sql = """WITH l AS (SELECT id, list_reverse_sort(list(vc)) AS v FROM (SELECT DISTINCT seq, id, vc FROM sensor_readings)
    WHERE vc IS NOT NULL GROUP BY id) SELECT id, v[1] AS first, v[2] AS second FROM l"""
    assert_same(gauges.top_two(spark, odd, floor=None), duck_frame(sql, odd))


def test_not_followed_by_relaxed(spark, odd):
    df = pd.read_parquet(f"{odd}/behaviors.parquet").drop_duplicates("seq").sort_values(["user_id", "ts", "seq"])
    want = set()
    for u, g in df.groupby("user_id"):
        rows = list(g.itertuples(index=False))
        for i, r in enumerate(rows):
            if r.behavior != "pv":
                continue
            for x in rows[i + 1:]:
                if x.behavior == "cart":
                    break
                if x.behavior == "buy":
                    want.add((u, r.seq, x.seq))
                    break
    got = {tuple(r) for r in patterns.pattern_not_followed_by(spark, odd, relaxed=True, rows_per_bucket=53).collect()}
    assert got == want


def test_split_outputs_cover_every_row_once(spark, odd):
    from pyspark.sql import functions as F

    from tidepool.plans import weblog

    main, late = gauges.late_side_output_routes(spark, odd)
    distinct = duck_frame("SELECT count(DISTINCT seq) AS n FROM sensor_readings", odd)["n"][0]
    assert main.count() + late.count() == distinct and late.count() > 0
    assert main.join(late, "seq").count() == 0
    matched, timed_out = patterns.pattern_timeout_routes(spark, odd)
    views = duck_frame("SELECT count(DISTINCT seq) AS n FROM behaviors WHERE behavior = 'pv'", odd)["n"][0]
    assert matched.count() + timed_out.count() == views
    good = weblog.ingest_access_log(spark, odd)
    bad = weblog.quarantined_access_lines(spark, odd)
    lines = duck_frame("SELECT count(DISTINCT seq) AS n FROM access_log", odd)["n"][0]
    assert good.count() + bad.count() == lines and bad.where(F.col("raw").isNull()).count() == 0


def test_window_process_with_user_function(spark, odd):
    from pyspark.sql import functions as F

    out = gauges.window_process(spark, odd, process=lambda readings: F.size(readings))
    total = out.agg(F.sum("readings")).first()[0]
    assert total == duck_frame("SELECT count(DISTINCT seq) AS n FROM sensor_readings", odd)["n"][0]
