"""Lateness cutoffs against the running maximum of earlier event times, computed by hand."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidepool.operators.lateness import UNIT, late_flag, window_cutoffs


def late_by_hand(rows: pd.DataFrame, size: int, slide: int, delay: int) -> dict:
    rows = rows.drop_duplicates("seq").sort_values("seq")
    out, best = {}, None
    for seq, ts in zip(rows["seq"], rows["ts"]):
        u = ts // slide
        out[seq] = best is not None and best >= u * slide + size + delay
        best = ts if best is None else max(best, ts)
    return out


@pytest.mark.parametrize("rpb", [1 << 20, 7])
def test_tumbling_late_flags(spark, odd, rpb):
    rows = pd.read_parquet(f"{odd}/sensor_readings.parquet")[["seq", "ts"]]
    df = spark.read.parquet(f"{odd}/sensor_readings.parquet").select("seq", "ts").dropDuplicates(["seq"])
    per = df.withColumn(UNIT, F.floor(F.col("ts") / 5000).cast("long"))
    cut = window_cutoffs(df, None, 5000, 5000, 3000, rows_per_bucket=rpb)
    got = {r["seq"]: r["is_late"] for r in late_flag(per, cut).collect()}
    assert got == late_by_hand(rows, 5000, 5000, 3000)


def test_odd_cases_small():
    # Made-up arrivals: a row far ahead makes later rows of earlier windows late; equal times stay on time.
    rows = pd.DataFrame({"seq": [1, 2, 3, 4, 5], "ts": [0, 9000, 1000, 4999, 9000]})
    flags = late_by_hand(rows, 5000, 5000, 3000)
    assert flags == {1: False, 2: False, 3: True, 4: True, 5: False}
