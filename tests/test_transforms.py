"""Row-level transform helpers on small hand-made rows."""

from pyspark.sql import functions as F

from tidepool.operators import transforms


def test_routes_cover_every_row_once(spark):
    # Made-up readings, including a missing level.
    df = spark.createDataFrame([(1, 90), (2, 10), (3, 50), (4, None), (5, 80)], "seq long, vc int")
    tagged = transforms.route(df, [("alarm", F.col("vc") > 80), ("low", F.col("vc") < 20)], "main")
    outs = transforms.split_routes(tagged, ["alarm", "low", "main"])
    seen = {label: sorted(r["seq"] for r in part.collect()) for label, part in outs.items()}
    assert seen == {"alarm": [1], "low": [2], "main": [3, 4, 5]}


def test_union_connect_and_labels(spark):
    a = spark.createDataFrame([(1, "x")], "seq long, k string")
    b = spark.createDataFrame([(2, "y"), (2, "y")], "seq long, k string")
    assert transforms.union_all([a, b, a]).count() == 4
    c = spark.createDataFrame([(7, "card")], "seq long, channel string")
    both = transforms.connect(a, c, "left", "right").collect()
    assert {(r["side"], r["k"], r["channel"]) for r in both} == {("left", "x", None), ("right", None, "card")}
    labelled = transforms.select_by_label(a, F.array(F.lit("odd"), F.lit("1")), "odd")
    assert labelled.count() == 1
