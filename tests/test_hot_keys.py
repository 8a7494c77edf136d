"""Jobs give the same rows when hot keys are cut into many small ranges."""

import inspect
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tidepool.operators import keyed
from tidepool.operators.joins import near_buckets
from tidepool.operators.keyed import split_hot_keys
from tidepool.plans import patterns, reports


@pytest.mark.parametrize("keys", [["id"], ["_all"]])
@pytest.mark.parametrize("halo", [0, 10])
def test_wrong_clocks_leave_ranges_even(spark, keys, halo):
    # Made up for this test: one reading from the year 1970 and one from 9999 among 100,000 within 100,000 s.
    rows = spark.range(100_000).selectExpr("'a' AS id", "0 AS _all", "id AS seq", "CASE id WHEN 5 THEN 0 WHEN 6 THEN 253402300799 ELSE 1700000000 + id END AS ts")
    few = spark.sql("SELECT 'b' AS id, 0 AS _all, -1L AS seq, CAST(NULL AS LONG) AS ts")
    split = split_hot_keys(rows.unionByName(few), keys, "ts", rows_per_bucket=2048, halo=halo).where("NOT _ctx")
    found = split.groupBy("_bucket").agg({"*": "count", "ts": "min"}).orderBy("_bucket").collect()
    assert 40 <= len(found) <= 60 and max(r["count(1)"] for r in found) < 2 * 2048
    assert [r["min(ts)"] for r in found] == sorted(r["min(ts)"] for r in found)


def test_large_scans_get_more_tasks_instead_of_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 10)
    rows = spark.range(1000).selectExpr("id AS seq", "id % 300 AS user")
    assert keyed.bucketed(rows, ["user"], "seq", 1 << 20).rdd.getNumPartitions() == 100


@pytest.mark.parametrize("report", [reports.shop_visits, reports.next_items])
def test_reports_group_large_feeds_in_more_tasks(spark, scratch, monkeypatch, report):
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 10)
    # Every user looks at two items in a row, then pauses.
    rows = spark.range(1000).selectExpr("id AS seq", "id % 7 AS user_id", "id % 50 AS item_id", "1 AS category_id", "'pv' AS behavior", "7000 * (id div 14) + 100 * (id % 14) AS ts")
    rows.write.parquet(f"{scratch}/behaviors.parquet")
    assert report(spark, scratch).rdd.getNumPartitions() == 100


@pytest.mark.parametrize("job", [patterns.pattern_times_range, patterns.pattern_until, patterns.pattern_combinations])
def test_pairs_of_large_feeds_are_joined_in_more_tasks(spark, scratch, monkeypatch, job):
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 10)
    spark.range(1000).selectExpr("id AS seq", "id % 7 AS user_id", "'pv' AS behavior", "id AS ts").write.parquet(f"{scratch}/behaviors.parquet")
    assert job(spark, scratch).rdd.getNumPartitions() == 200


def test_daily_facts_of_large_feeds_are_compared_in_more_tasks(spark, sf001, monkeypatch, capsys):
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 10_000)
    reports.shop_daily_report(spark, sf001).explain()
    tasks = [int(n) for n in re.findall(r"hashpartitioning\(day.*?, measure.*?, value.*?, (\d+)\)", capsys.readouterr().out)]
    assert tasks and min(tasks) > 8


@pytest.mark.parametrize("rows_per_bucket", [3, 1 << 20])
def test_visits_of_repeated_and_empty_rows(spark, scratch, rows_per_bucket):
    # Made up for this test: items and behaviour that are missing, rows that came twice, items seen in several parts of a visit.
    rows = [(k, user, (None, 7, 8, 7, 9)[k % 5], 1, (None, "pv", "cart", "", "buy")[k * user % 5], 600 * k + 5000 * (k // (11 * user))) for user in (1, 2, 3) for k in range(100 * user, 100 * user + 40)]
    frame = spark.createDataFrame(rows + rows[::3], "seq long, user_id long, item_id long, category_id int, behavior string, ts long")
    frame.repartition(3).write.parquet(f"{scratch}/behaviors.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW behaviors AS SELECT * FROM read_parquet('{scratch}/behaviors.parquet/*.parquet')")
    assert_same(reports.shop_visits(spark, scratch, rows_per_bucket=rows_per_bucket), con.execute(reports.SHOP_VISITS_SQL).df())


def test_visits_are_added_up_before_they_are_shuffled(spark, sf001):
    plan = reports.shop_visits(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    first_by_visit = [part for part in plan.split("Exchange hashpartitioning(") if "_session#" in part.split(")")[0]][-1]
    assert "Aggregate" in first_by_visit.split("Window")[0]


@pytest.mark.parametrize("rows_per_bucket", [3, 1 << 20])
@pytest.mark.parametrize("job, sql", [(patterns.pattern_until, patterns.PATTERN_UNTIL_SQL), (patterns.pattern_times_range, patterns.PATTERN_TIMES_RANGE_SQL)])
def test_pairs_across_minutes_and_ranges(spark, scratch, job, sql, rows_per_bucket):
    # Made up for this test: views in the same second, around full minutes and exactly a minute apart, rows that came twice.
    kinds, steps = ("pv", "pv", "fav", "pv", None, "pv", "cart"), (0, 1, 29, 0, 31, 59, 60, 61, 3, 500)
    rows, ts = [], 0
    for k in range(480):
        ts += steps[k * k // 3 % 10] if k % 80 else 1000
        rows.append((k, k // 80, None, kinds[k % 7], ts))
    frame = spark.createDataFrame(rows + rows[::4], "seq long, user_id long, item_id long, behavior string, ts long")
    frame.repartition(3).write.parquet(f"{scratch}/behaviors.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW behaviors AS SELECT * FROM read_parquet('{scratch}/behaviors.parquet/*.parquet')")
    want = con.execute(sql).df()
    assert len(want) > 100
    assert_same(job(spark, scratch, rows_per_bucket=rows_per_bucket), want)


def test_only_views_with_others_near_are_paired(spark):
    # Made up for this test: (user, cut, ts); minutes begin at multiples of 60.
    rows = [(1, False, t) for t in (10, 100, 170, 185, 200, 400)] + [(2, True, t) for t in (70, 300)]
    frame = spark.createDataFrame(rows, "user long, cut boolean, ts long")
    found = near_buckets(frame, ["user"], "ts", ["ts"], 60, cut=F.col("cut")).collect()
    assert {(r.user, r.ts): sorted(r._near_in) for r in found} == {
        (1, 10): [], (1, 100): [], (1, 170): [2], (1, 185): [2, 3], (1, 200): [2, 3], (1, 400): [], (2, 70): [0, 1], (2, 300): [5]}
