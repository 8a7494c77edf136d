"""Wall-clock jobs (invariants only) and the user-defined source."""

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import assert_same, duck_frame
from tidepool.plans import clock, custom


def test_processing_time_column_stamps_every_row(spark, sf001):
    out = clock.processing_time_column(spark, sf001)
    n, with_pt = out.agg(F.count("*"), F.count("pt")).first()
    assert n == with_pt > 0


def test_processing_time_timer_fires_five_seconds_later(spark, sf001):
    rows = clock.timer_processing_time(spark, sf001).collect()
    assert rows and all(r["id"] == "tank_hot" for r in rows)
    assert all(r["fire_at"] - r["registered_at"] == dt.timedelta(seconds=5) for r in rows)


def test_processing_time_windows_with_supplied_clock(spark, odd):
    # A clock column supplied by the test: one second per 1000 arrivals.
    tick = F.timestamp_seconds(F.floor(F.col("seq") / 1000))
    tumbling = clock.window_processing_time(spark, odd, clock=tick)
    total = duck_frame("SELECT count(*) AS n FROM sensor_readings", odd)["n"][0]
    assert tumbling.agg(F.sum("n")).first()[0] == total
    sliding = clock.window_processing_time(spark, odd, size="5 seconds", slide="2 seconds", clock=tick)
    assert sliding.agg(F.sum("n")).first()[0] in range(2 * total, 3 * total + 1)


def test_custom_source_many_partitions(spark, odd):
    df = custom.custom_source(spark, odd, rows_per_split=500)
    assert df.rdd.getNumPartitions() > 10
    assert_same(df, duck_frame(custom.CUSTOM_SOURCE_SQL, odd))


def test_custom_source_stream_replays_same_rows(spark, odd, scratch):
    from tidepool.sources import custom as src
    from tidepool.sources.tables import table_path

    src.register(spark)
    stream = spark.readStream.format("sensor_feed").option("path", table_path(odd, "sensor_readings")).option("rowsPerSplit", "700").load()
    q = stream.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    again = stream.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start()
    again.awaitTermination()
    assert_same(spark.read.parquet(f"{scratch}/out"), duck_frame(custom.CUSTOM_SOURCE_SQL, odd))
