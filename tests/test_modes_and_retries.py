"""Further modes of the running jobs, retried upserts, archives that are written again and odd records."""

import os

import pytest

from tests.compare import assert_same, duck_frame
from tidepool.plans import bus, files, gauges, reports, weblog
from tidepool.sinks import jdbc


def test_final_sums_are_the_last_rows(spark, odd):
    sql = f"SELECT * FROM ({gauges.ROLLING_SUM_SQL}) QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1"
    assert_same(gauges.rolling_sum(spark, odd, final_only=True), duck_frame(sql, odd))


def test_lowest_reading_so_far_latest_on_ties(spark, odd):
    sql = """WITH d AS (SELECT DISTINCT * FROM sensor_readings),
    m AS (SELECT seq, id, min(CASE WHEN vc IS NOT NULL THEN {'v': vc, 'ns': -seq, 't': ts} END) OVER (PARTITION BY id ORDER BY seq) AS b FROM d)
    SELECT seq, id, -b.ns AS min_seq, b.t AS min_ts, b.v AS min_vc FROM m WHERE b IS NOT NULL"""
    assert_same(gauges.rolling_max_by(spark, odd, rows_per_bucket=200, mode="min", ties="latest"), duck_frame(sql, odd))


@pytest.mark.parametrize("url, words", [("jdbc:mysql://shop/db", "ON DUPLICATE KEY UPDATE vc = s.vc"), ("jdbc:postgresql://shop/db", "MERGE INTO levels t")])
def test_each_step_of_an_upsert_is_retried(spark, monkeypatch, url, words):
    done, failing = [], {"write", "merge", "drop"}

    def step(name, what):
        done.append(what)
        if name in failing:
            failing.remove(name)
            raise OSError("connection lost")

    monkeypatch.setattr(jdbc, "write_staging", lambda df, url, staging, *_: step("write", staging))
    monkeypatch.setattr(jdbc, "run_statement", lambda spark, url, props, sql: step("drop" if sql.startswith("DROP") else "merge", sql))
    jdbc.upsert_jdbc(spark.createDataFrame([("a", 1)], "id string, vc int"), url, "levels", ["id"], retries=1)
    assert len(done) == 6 and done[0] == done[1] and done[2] == done[3] and words in done[2] and done[4] == done[5] == f"DROP TABLE IF EXISTS {done[0]}"


def test_archive_keeps_each_row_once_as_the_feed_grows(spark, scratch):
    # Behaviour made up for this test; the second run sees the first rows again, one late row and one bad row.
    rows = [(1, 7, 5, 1, " PV", 0), (2, 7, 5, None, "buy ", 57_600), (3, 7, 5, 1, None, 1)]
    more = [(4, 8, 6, 2, "cart", 10), (5, 8, 6, 2, "\tpv", 100_000)]
    schema, folder = "seq long, user_id long, item_id long, category_id int, behavior string, ts long", os.path.join(scratch, "archive")
    for part in (rows, rows + more, rows + more):
        reports.archive_behaviors(spark.createDataFrame(part, schema), folder)
    good, bad = (spark.read.parquet(f"{folder}/{k}").collect() for k in ("good", "bad"))
    assert sorted((r.seq, r.behavior, str(r.day)) for r in good) == [(1, "pv", "1970-01-01"), (2, "buy", "1970-01-02"), (4, "cart", "1970-01-01")]
    assert sorted((r.seq, r.behavior) for r in bad) == [(3, None), (5, "\tpv")]


def test_line_that_ends_after_its_method_is_quarantined(spark, scratch):
    lines = ["1.1.1.1 - - 02/03/2026:10:00:00 +0000 GET ", "1.1.1.1 - - 02/03/2026:10:00:00 +0000 GET / "]
    spark.createDataFrame(list(enumerate(lines)), "seq long, line string").write.parquet(os.path.join(scratch, "access_log.parquet"))
    assert [tuple(r) for r in weblog.quarantined_access_lines(spark, scratch).collect()] == [(0, lines[0])]
    assert [r.url for r in weblog.ingest_access_log(spark, scratch).collect()] == ["/"]


def test_csv_source_keeps_odd_ids(spark, scratch):
    rows = [(1, "", 1, 2), (2, "two\nlines", 1, None), (3, ' "x", ', 3, -4), (4, None, 5, 6)]
    spark.createDataFrame(rows, "seq long, id string, ts long, vc int").write.parquet(os.path.join(scratch, "sensor_readings.parquet"))
    assert sorted(map(tuple, files.source_csv(spark, scratch).collect()), key=repr) == sorted((r[1:] for r in rows), key=repr)


def test_json_fields_without_a_schema(spark):
    # Records made up for this test.
    values = ['{"v\'c": 12}', ' {"v\'c": "1\\u00e92\\n", "b": {}} ', '{"V\'C": 1}', '{"v\'c": null}', '{"v\'c": -7', "[1]", "3", None, '{"v\'c": 1} x', "{}", "{}] x", '{},"b":0} x', "{}, {}", "{}}"]
    records = spark.createDataFrame([("t", 0, k, v) for k, v in enumerate(values)] + [("other", 0, 0, "{}")], "topic string, partition int, offset long, value string")
    good, bad = bus.json_field(records, "t", "v'c")
    assert {r.offset: r.field_value for r in good.collect()} == {0: "12", 1: "1é2\n", 2: None, 3: None, 9: None}
    assert sorted(r.offset for r in bad.collect()) == [4, 5, 6, 7, 8, 10, 11, 12, 13]
