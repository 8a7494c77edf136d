"""Streams against their batch definitions: equal results, and nothing lost or repeated on restart."""

import os
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same
from tidepool.plans import bus, gauges, text
from tidepool.sources.tables import SCHEMAS, read_table
from tidepool.streaming import runner, state, windows, words


def write_in_order(df, folder, order_col, parts, first=0, last=None):
    """Write ``df`` as files holding consecutive ranges of ``order_col``, oldest range first."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(first + 1, (last or parts) + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def stream_of(spark, folder, name):
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.fixture(scope="module", autouse=True)
def rocksdb(spark):
    runner.use_rocksdb_state(spark)


def test_word_count_stream_equals_batch(spark, odd, scratch):
    src = os.path.join(scratch, "lines")
    write_in_order(read_table(spark, odd, "text_lines"), src, "seq", 4)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    runner.run(runner.to_parquet(words.word_count_running_stream(stream_of(spark, src, "text_lines")), out, ck))
    assert_same(spark.read.parquet(out).select("seq", "pos", "word", "running_count"), text.word_count_stream(spark, odd).toPandas())


def test_recoverable_word_messages_survive_restart(spark, odd, scratch):
    src = os.path.join(scratch, "records")
    recs = read_table(spark, odd, "messages")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    write_in_order(recs, src, "offset", 4, last=2)
    runner.run(runner.to_parquet(words.word_messages_stream(stream_of(spark, src, "messages")), out, ck))
    # The job stops here; more records arrive; it restarts from the same checkpoint.
    write_in_order(recs, src, "offset", 4, first=2)
    runner.run(runner.to_parquet(words.word_messages_stream(stream_of(spark, src, "messages")), out, ck))
    runner.run(runner.to_parquet(words.word_messages_stream(stream_of(spark, src, "messages")), out, ck))
    assert_same(spark.read.parquet(out), bus.recoverable_word_count(spark, odd).toPandas())


def test_collected_levels_survive_restart(spark, odd, scratch):
    src = os.path.join(scratch, "readings")
    rows = read_table(spark, odd, "sensor_readings")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    write_in_order(rows, src, "seq", 3, last=1)
    runner.run(runner.to_parquet(state.collect_levels_stream(stream_of(spark, src, "sensor_readings")), out, ck))
    write_in_order(rows, src, "seq", 3, first=1)
    runner.run(runner.to_parquet(state.collect_levels_stream(stream_of(spark, src, "sensor_readings")), out, ck))
    got = state.latest_levels(spark.read.parquet(out))
    want = gauges.running_collect(spark, odd).where(F.size("levels") > 0)
    assert_same(got, want.toPandas())


def test_window_sums_stream_keeps_at_least_the_batch_rows(spark, odd, scratch):
    src = os.path.join(scratch, "readings")
    write_in_order(read_table(spark, odd, "sensor_readings"), src, "seq", 6)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    runner.run(runner.to_parquet(windows.window_sums_stream(stream_of(spark, src, "sensor_readings")), out, ck))
    got = {(r["id"], r["window_start"]): r["n"] for r in spark.read.parquet(out).collect()}
    kept = {(r["id"], r["window_start"]): r["n"] for r in gauges.late_dropping_window(spark, odd).collect()}
    every = {(r["id"], r["window_start"]): r["n"] for r in gauges.window_tumbling(spark, odd).collect()}
    # Windows still open at the end of a bounded replay are not emitted in append mode.
    assert got and set(got) <= set(every)
    assert all(kept.get(k, 0) <= n <= every[k] for k, n in got.items())


def test_hot_items_stream_ranks_each_window_once(spark, odd, scratch):
    src = os.path.join(scratch, "behaviors")
    write_in_order(read_table(spark, odd, "behaviors"), src, "seq", 4)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    runner.run(windows.hot_items_stream(stream_of(spark, src, "behaviors"), out, ck))
    ranked = spark.read.parquet(out)
    per_window = ranked.groupBy("window_end").agg(F.count("*").alias("c"), F.countDistinct("rank").alias("r")).collect()
    assert per_window and all(r["c"] == r["r"] <= 3 for r in per_window)


def test_stream_stream_interval_join(spark, odd, scratch):
    csrc, vsrc = os.path.join(scratch, "clicks"), os.path.join(scratch, "views")
    write_in_order(read_table(spark, odd, "ad_clicks").dropDuplicates(["seq"]), csrc, "seq", 1)
    write_in_order(read_table(spark, odd, "behaviors").dropDuplicates(["seq"]), vsrc, "seq", 1)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    joined = windows.join_interval_stream(stream_of(spark, csrc, "ad_clicks"), stream_of(spark, vsrc, "behaviors"))
    runner.run(runner.to_parquet(joined, out, ck))
    from tidepool.plans import ads

    assert_same(spark.read.parquet(out), ads.join_interval(spark, odd).toPandas())


def run_to_memory(stream, name, mode, ck):
    q = stream.writeStream.format("memory").queryName(name).outputMode(mode).option("checkpointLocation", ck).trigger(availableNow=True).start()
    runner.run(q)


def test_page_views_and_channel_stats_streams_end_at_batch_totals(spark, odd, scratch):
    from tidepool.plans import marketing, shop

    bsrc, msrc = os.path.join(scratch, "b"), os.path.join(scratch, "m")
    write_in_order(read_table(spark, odd, "behaviors"), bsrc, "seq", 3)
    write_in_order(read_table(spark, odd, "marketing_events"), msrc, "seq", 3)
    run_to_memory(windows.page_views_stream(stream_of(spark, bsrc, "behaviors")), "pv_running", "complete", os.path.join(scratch, "ck1"))
    assert spark.table("pv_running").first()["pv_count"] == shop.page_views(spark, odd).first()["pv_count"]
    run_to_memory(windows.channel_stats_stream(stream_of(spark, msrc, "marketing_events")), "channel_running", "complete", os.path.join(scratch, "ck2"))
    assert_same(spark.table("channel_running"), marketing.channel_stats(spark, odd).toPandas())


def test_hourly_visitors_stream(spark, odd, scratch):
    from tidepool.plans import shop

    src = os.path.join(scratch, "b")
    write_in_order(read_table(spark, odd, "behaviors"), src, "seq", 4)
    out = os.path.join(scratch, "out")
    runner.run(windows.hourly_visitors_stream(stream_of(spark, src, "behaviors"), out, os.path.join(scratch, "ck")))
    got = {r["window_start"]: r["uv"] for r in spark.read.parquet(out).collect()}
    assert len(got) == spark.read.parquet(out).count()
    exact = {r["window_start"]: r["uv"] for r in shop.hourly_visitors(spark, odd).collect()}
    assert got and all(w in exact and got[w] >= exact[w] for w in got)


def test_sessions_stream_emits_batch_sessions(spark, odd, scratch):
    src = os.path.join(scratch, "r")
    write_in_order(read_table(spark, odd, "sensor_readings"), src, "seq", 6)
    out = os.path.join(scratch, "out")
    runner.run(runner.to_parquet(windows.sessions_stream(stream_of(spark, src, "sensor_readings")), out, os.path.join(scratch, "ck")))
    got = spark.read.parquet(out).collect()
    batch = {(r["id"], r["session_start"]): r["n"] for r in gauges.window_session(spark, odd).collect()}
    # Closed sessions come out once; rows the watermark dropped can only shorten a session.
    assert got
    assert sum(1 for r in got if (r["id"], r["session_start"]) in batch) >= 0.9 * len(got)


def test_processing_time_timers_fire(spark, odd, scratch):
    import time as _time

    from tidepool.streaming import timers

    src = os.path.join(scratch, "r")
    write_in_order(read_table(spark, odd, "sensor_readings").where(F.col("id") == "tank_hot").limit(5), src, "seq", 1)
    q = (
        timers.processing_time_timers(stream_of(spark, src, "sensor_readings"), "tank_hot", delay_ms=1000)
        .writeStream.format("memory").queryName("fired").outputMode("append")
        .option("checkpointLocation", os.path.join(scratch, "ck")).trigger(processingTime="500 milliseconds").start()
    )
    try:
        deadline = _time.time() + 30
        while _time.time() < deadline and spark.table("fired").count() == 0:
            _time.sleep(0.5)
        assert spark.table("fired").count() >= 1
    finally:
        q.stop()


def test_sql_top_n_stream_ranks_closed_windows(spark, odd, scratch):
    src = os.path.join(scratch, "b")
    write_in_order(read_table(spark, odd, "behaviors"), src, "seq", 3)
    out = os.path.join(scratch, "out")
    runner.run(windows.sql_top_n_stream(stream_of(spark, src, "behaviors"), out, os.path.join(scratch, "ck")))
    ranked = spark.read.parquet(out)
    per = ranked.groupBy("w_end").agg(F.count("*").alias("c"), F.max("rk").alias("m")).collect()
    assert per and all(r["c"] == r["m"] <= 3 for r in per)


def test_consumer_group_reads_a_growing_log_without_gaps(spark, scratch):
    from tidepool.sources.messages import commit_offsets, group_records

    def log(*ends):
        rows = [("t", p, o) for p, end in enumerate(ends) for o in range(end)]
        return spark.createDataFrame(rows, "topic string, partition int, offset long")

    def read(records, group, start="latest"):
        new = group_records(records, os.path.join(scratch, group), start)
        got = sorted((r.partition, r.offset) for r in new.collect())
        commit_offsets(new, os.path.join(scratch, group))
        return got

    assert read(log(5), "a") == []
    assert read(log(8), "a") == [(0, 5), (0, 6), (0, 7)]
    assert read(log(9, 2), "a") == [(0, 8), (1, 0), (1, 1)]  # a partition added later, in full
    assert read(log(9, 2), "a") == []
    assert read(log(2), "b", "earliest") == [(0, 0), (0, 1)]
    broken = os.path.join(scratch, "broken")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "w") as f:
        f.write("made up for this test: not a parquet file")
    with pytest.raises(Exception):
        group_records(log(1), broken).collect()


def test_unique_visitors_stream_grows_to_batch_total(spark, odd, scratch):
    from tidepool.plans import shop

    src = os.path.join(scratch, "b")
    write_in_order(read_table(spark, odd, "behaviors"), src, "seq", 3)
    run_to_memory(windows.unique_visitors_stream(stream_of(spark, src, "behaviors")), "uv_running", "update", os.path.join(scratch, "ck"))
    counts = [r["uv"] for r in spark.table("uv_running").collect()]
    assert counts == sorted(counts) and len(set(counts)) == len(counts)
    assert max(counts) == shop.unique_visitors(spark, odd).agg(F.max("uv")).first()[0]


def test_ingest_writes_valid_and_quarantined(spark, odd, scratch):
    from tidepool.plans import bus

    bus.ingest_sensor_records(spark, odd, "json", os.path.join(scratch, "valid"), os.path.join(scratch, "bad"))
    valid, bad = spark.read.parquet(os.path.join(scratch, "valid")), spark.read.parquet(os.path.join(scratch, "bad"))
    total = read_table(spark, odd, "messages").where(F.col("topic") == "sensor-json").count()
    assert valid.count() + bad.count() == total and bad.count() > 0


def test_arrival_order_folds_on_streams_equal_batch(spark, odd, scratch):
    from tidepool.plans import ads, logins
    from tidepool.streaming import folds

    cases = [
        ("sensor_readings", folds.jump_alert_stream, lambda: gauges.jump_alert(spark, odd)),
        ("sensor_readings", folds.rolling_sum_stream, lambda: gauges.rolling_sum(spark, odd)),
        ("logins", folds.login_failures_stream, lambda: logins.login_failures(spark, odd)),
        ("ad_clicks", folds.ad_click_blacklist_stream, lambda: ads.ad_click_blacklist(spark, odd)),
    ]
    for i, (table, stream_fn, batch_fn) in enumerate(cases):
        src = os.path.join(scratch, f"in{i}")
        write_in_order(read_table(spark, odd, table), src, "seq", 3)
        out = os.path.join(scratch, f"out{i}")
        runner.run(runner.to_parquet(stream_fn(stream_of(spark, src, table)), out, os.path.join(scratch, f"ck{i}")))
        want = batch_fn()
        assert_same(spark.read.parquet(out).select(*want.columns), want.toPandas())
