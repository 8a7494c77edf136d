"""CSV folders and number fields keep or refuse text exactly."""

import os

from pyspark.sql import functions as F

from tidepool.functions.parsing import parse_sensor_csv
from tidepool.sinks import files

# Ids made up to hold what delimited text tends to change.
IDS = [" a ", "", None, 'say "x"', "two\nlines", "a,b", "back\\slash", "'", "tab\t", '"', "\u00e9"]


def test_ids_come_back_unchanged(spark, scratch):
    rows = [(text, i, None if i % 2 else i) for i, text in enumerate(IDS)]
    schema = "id string, ts long, vc int"
    files.write_csv_folder(spark.createDataFrame(rows, schema), os.path.join(scratch, "csv"))
    back = files.read_csv_folder(spark, os.path.join(scratch, "csv"), spark.createDataFrame([], schema).schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == rows


def test_numbers_with_a_line_break_are_refused(spark):
    values = spark.createDataFrame([("g,1,2",), ("g,1,2\n",), ("g,1\n,2",), ("g, 1,2",)], "value string")
    assert [r.ok for r in values.select(parse_sensor_csv(F.col("value"))["ok"].alias("ok")).collect()] == [True, False, False, False]
