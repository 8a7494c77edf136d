"""File sources as streams: lines, CSV and JSON lines arriving in a folder."""

import os

from pyspark.sql import functions as F

from tests.compare import assert_same, duck_frame
from tidepool.plans.files import READING
from tidepool.sources import files
from tidepool.sources.tables import read_table
from tidepool.streaming import runner


def test_csv_and_json_streams_read_what_batch_reads(spark, odd, scratch):
    rows = read_table(spark, odd, "sensor_readings").select("id", "ts", "vc")
    rows.write.csv(os.path.join(scratch, "csv"))
    rows.write.json(os.path.join(scratch, "json"))
    want = duck_frame("SELECT id, ts, vc FROM sensor_readings", odd)
    for kind, stream in (("csv", files.stream_csv(spark, os.path.join(scratch, "csv"), READING)),
                         ("json", files.stream_json_lines(spark, os.path.join(scratch, "json"), READING))):
        out = os.path.join(scratch, f"out-{kind}")
        runner.run(runner.to_parquet(stream, out, os.path.join(scratch, f"ck-{kind}")))
        assert_same(spark.read.parquet(out), want)


def test_text_stream_lines(spark, odd, scratch):
    read_table(spark, odd, "text_lines").select("value").write.text(os.path.join(scratch, "txt"))
    out = os.path.join(scratch, "out")
    runner.run(runner.to_parquet(files.stream_text_lines(spark, os.path.join(scratch, "txt"), 1), out, os.path.join(scratch, "ck")))
    got = spark.read.parquet(out).agg(F.count("*")).first()[0]
    assert got == duck_frame("SELECT count(*) AS n FROM text_lines", odd)["n"][0]
