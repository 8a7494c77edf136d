"""Basic building blocks as jobs over the gauge and shop feeds.

Projections, filters, flat maps, computed keys, redistribution, routing to several outputs,
SQL over named views, grouped sums, running totals, rankings, JSON round trips, scalar functions,
and the user-function extension points (scalar, table and aggregate functions, per-task resources,
keyed user code).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions import scalars
from tidepool.functions.udf import upper_udf, variadic_sum_udaf, word_lengths_udtf
from tidepool.operators import transforms
from tidepool.operators.keyed import DEFAULT_ROWS_PER_BUCKET, Running, finish, running
from tidepool.sources.tables import read_table

RPB = DEFAULT_ROWS_PER_BUCKET


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings")


def map_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row out per reading: its level squared."""
    return readings(spark, tables_dir).select("seq", "id", "vc", (F.col("vc").cast("long") * F.col("vc")).alias("vc_squared"))


MAP_PROJECT_SQL = "SELECT seq, id, vc, CAST(vc AS BIGINT) * vc AS vc_squared FROM sensor_readings"


def filter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with an even level."""
    return readings(spark, tables_dir).where(F.pmod("vc", F.lit(2)) == 0)


FILTER_ROWS_SQL = "SELECT seq, id, ts, vc FROM sensor_readings WHERE vc % 2 = 0"


def flat_map(spark: SparkSession, tables_dir: str, both_above: int | None = None) -> DataFrame:
    """Zero or more rows per reading: the square of an even level; with ``both_above``, the level
    and its square for levels above that threshold instead."""
    rows = readings(spark, tables_dir)
    v = F.col("vc").cast("long")
    if both_above is None:
        outs = F.when(F.pmod(v, F.lit(2)) == 0, F.array(v * v))
    else:
        outs = F.when(v > both_above, F.array(v, v * v))
    return transforms.flat_map(rows, outs, "value", ["seq", "id"])


FLAT_MAP_SQL = "SELECT seq, id, CAST(vc AS BIGINT) * vc AS value FROM sensor_readings WHERE vc % 2 = 0"


def key_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with a computed key (the gauge id in lower case), equal keys in one partition."""
    return transforms.key_by(readings(spark, tables_dir), F.lower("id")).select("key", "seq", "id", "ts", "vc")


KEY_BY_SQL = "SELECT lower(id) AS key, seq, id, ts, vc FROM sensor_readings"


def redistribute(spark: SparkSession, tables_dir: str, partitions: int = 16) -> DataFrame:
    """Readings spread evenly over ``partitions`` tasks; contents unchanged."""
    return transforms.redistribute(readings(spark, tables_dir), partitions)


REDISTRIBUTE_SQL = "SELECT seq, id, ts, vc FROM sensor_readings"

ROUTES = ["alarm", "low", "main"]


def route_rules():
    return [("alarm", F.col("vc") > 80), ("low", F.col("vc") < 20)]


def route_side_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading to exactly one output: ``alarm`` above 80, else ``low`` below 20, else ``main``.

    :func:`tidepool.operators.transforms.split_routes` gives one DataFrame per output.
    """
    return transforms.route(readings(spark, tables_dir), route_rules(), "main").select("seq", "id", "vc", "route")


ROUTE_SIDE_OUTPUTS_SQL = """
SELECT seq, id, vc, CASE WHEN vc > 80 THEN 'alarm' WHEN vc < 20 THEN 'low' ELSE 'main' END AS route FROM sensor_readings
"""


def table_select_where(spark: SparkSession, tables_dir: str, gauge: str = "tank_hot") -> DataFrame:
    """Filter by an expression, project and rename: one gauge's readings."""
    rows = readings(spark, tables_dir)
    return rows.where(F.col("id") == gauge).select(F.col("id").alias("gauge"), "ts", "vc")


TABLE_SELECT_WHERE_SQL = "SELECT id AS gauge, ts, vc FROM sensor_readings WHERE id = 'tank_hot'"


def sql_over_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL over a named view of the readings: per gauge, readings and level sum of high levels."""
    readings(spark, tables_dir).createOrReplaceTempView("gauge_readings")
    return spark.sql(
        "SELECT id, count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum FROM gauge_readings WHERE vc >= 50 GROUP BY id"
    )


SQL_OVER_VIEW_SQL = "SELECT id, count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum FROM sensor_readings WHERE vc >= 50 GROUP BY id"


def group_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter, group and sum: total level per gauge over distinct readings with a level."""
    rows = readings(spark, tables_dir).where(F.col("vc").isNotNull()).distinct()
    return rows.groupBy("id").agg(F.sum("vc").cast("long").alias("vc_sum"))


GROUP_AGGREGATE_SQL = "SELECT id, CAST(sum(vc) AS BIGINT) AS vc_sum FROM (SELECT DISTINCT seq, id, vc FROM sensor_readings WHERE vc IS NOT NULL) GROUP BY id"


def running_sum(spark: SparkSession, tables_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Running level total per gauge after each reading with a level."""
    rows = readings(spark, tables_dir).where(F.col("vc").isNotNull()).select("seq", "id", "vc")
    r = running(rows, ["id"], ["seq"], [Running("vc_sum", "sum", F.col("vc"))], rows_per_bucket)
    return finish(r).select("seq", "id", F.col("vc_sum").cast("long"))


RUNNING_SUM_SQL = """
SELECT seq, id, CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS vc_sum
FROM (SELECT DISTINCT seq, id, vc FROM sensor_readings WHERE vc IS NOT NULL)
"""


def row_number_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of each category numbered by descending page views, with rank and dense rank too."""
    b = read_table(spark, tables_dir, "behaviors").where(F.col("behavior") == "pv").distinct()
    counts = b.groupBy("category_id", "item_id").agg(F.count(F.lit(1)).alias("pv_count"))
    w = Window.partitionBy("category_id").orderBy(F.col("pv_count").desc(), F.col("item_id"))
    wr = Window.partitionBy("category_id").orderBy(F.col("pv_count").desc())
    return counts.select(
        "category_id", "item_id", "pv_count",
        F.row_number().over(w).cast("long").alias("row_no"),
        F.rank().over(wr).cast("long").alias("rank"),
        F.dense_rank().over(wr).cast("long").alias("dense_rank"),
    )


ROW_NUMBER_RANK_SQL = """
WITH c AS (SELECT category_id, item_id, count(*) AS pv_count FROM (SELECT DISTINCT seq, category_id, item_id FROM behaviors WHERE behavior = 'pv') GROUP BY ALL)
SELECT category_id, item_id, pv_count,
       CAST(row_number() OVER (PARTITION BY category_id ORDER BY pv_count DESC, item_id) AS BIGINT) AS row_no,
       CAST(rank() OVER (PARTITION BY category_id ORDER BY pv_count DESC) AS BIGINT) AS rank,
       CAST(dense_rank() OVER (PARTITION BY category_id ORDER BY pv_count DESC) AS BIGINT) AS dense_rank
FROM c
"""

JSON_SCHEMA = "id STRING, ts BIGINT, vc INT"


def json_encode_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings encoded as JSON, decoded back, and looked up by path."""
    rows = readings(spark, tables_dir).select("seq", F.to_json(F.struct("id", "ts", "vc")).alias("json"))
    back = rows.withColumn("_r", F.from_json("json", JSON_SCHEMA))
    return back.select("seq", "json", F.col("_r.id").alias("id"), F.col("_r.ts").alias("ts"), F.col("_r.vc").alias("vc"),
                       F.get_json_object("json", "$.id").alias("id_by_path"))


JSON_ENCODE_DECODE_SQL = """
SELECT seq, CASE WHEN vc IS NULL THEN json_object('id', id, 'ts', ts) ELSE json_object('id', id, 'ts', ts, 'vc', vc) END AS json,
       id, ts, vc, id AS id_by_path FROM sensor_readings
"""


def reading_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """String, time, arithmetic and collection functions over readings (times in ms, shown at UTC+8)."""
    rows = readings(spark, tables_dir)
    secs = F.floor(F.col("ts") / 1000)
    parts = F.split("id", "_")
    return rows.select(
        "seq",
        F.upper("id").alias("id_upper"),
        F.length("id").alias("id_len"),
        F.concat_ws(":", "id", F.col("vc").cast("string")).alias("label"),
        F.col("id").contains("hot").alias("is_hot"),
        scalars.epoch_to_timestamp(F.col("ts"), "ms").alias("event_time"),
        scalars.local_date(secs, 8).alias("local_day"),
        F.pmod("vc", F.lit(10)).alias("vc_mod_10"),
        (F.col("vc") / F.lit(100.0)).alias("vc_ratio"),
        scalars.floor_at(F.col("vc"), 0).alias("vc_floor_0"),
        F.size(parts).alias("id_parts"),
        F.try_element_at(parts, F.lit(1)).alias("id_head"),
    )


READING_FEATURES_SQL = """
SELECT seq, upper(id) AS id_upper, CAST(length(id) AS INTEGER) AS id_len,
       CASE WHEN vc IS NULL THEN id ELSE id || ':' || CAST(vc AS VARCHAR) END AS label, contains(id, 'hot') AS is_hot,
       make_timestamp(ts * 1000) AS event_time, CAST(to_timestamp(floor(ts / 1000) + 28800) AS DATE) AS local_day,
       CAST(((vc % 10) + 10) % 10 AS INTEGER) AS vc_mod_10, vc / 100.0 AS vc_ratio, CASE WHEN vc IS NOT NULL THEN greatest(vc, 0) END AS vc_floor_0,
       CAST(len(string_split(id, '_')) AS INTEGER) AS id_parts, string_split(id, '_')[1] AS id_head
FROM sensor_readings
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines").distinct()


def udf_scalar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each line upper-cased by a vectorised (pandas) scalar function."""
    from tidepool.plans.text import word_occurrences

    occ = word_occurrences(_lines(spark, tables_dir))
    return occ.select("seq", "pos", upper_udf()("word").alias("word_upper"))


UDF_SCALAR_SQL = """
WITH d AS (SELECT DISTINCT seq, value FROM text_lines),
p AS (SELECT seq, list_filter(string_split(value, ' '), lambda x: x <> '') AS ws FROM d),
o AS (SELECT seq, CAST(generate_subscripts(ws, 1) AS INTEGER) AS pos, unnest(ws) AS piece FROM p)
SELECT seq, pos, upper(replace(piece, 'ß', 'SS')) AS word_upper FROM o
"""


def udtf_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word lengths through a Python table function joined laterally to each line."""
    lines = _lines(spark, tables_dir)
    out = lines.lateralJoin(word_lengths_udtf()(F.col("value").outer()))
    return out.select("seq", "pos", "word_upper", "len")


UDTF_WORDS_SQL = """
WITH d AS (SELECT DISTINCT seq, value FROM text_lines WHERE length(value) >= 10),
p AS (SELECT seq, list_filter(string_split(value, ' '), lambda x: x <> '') AS ws FROM d),
o AS (SELECT seq, CAST(generate_subscripts(ws, 1) AS INTEGER) AS pos, unnest(ws) AS piece FROM p)
SELECT seq, pos, upper(replace(piece, 'ß', 'SS')) AS word_upper, CAST(length(piece) AS INTEGER) AS len FROM o
"""


def udaf_variadic_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gauge, ``ts + vc`` summed by a grouped-aggregate pandas function (partial sums first).

    Each task first sums its own rows per gauge natively, so the pandas aggregate sees one value
    per gauge and task, not every reading of a busy gauge.
    """
    rows = readings(spark, tables_dir).distinct().withColumn("_p", F.spark_partition_id())
    partial = rows.groupBy("id", "_p").agg(F.sum(F.col("ts").cast("double")).alias("a"), F.sum(F.col("vc").cast("double")).alias("b"))
    return partial.groupBy("id").agg(variadic_sum_udaf()("a", "b").alias("total"))


UDAF_VARIADIC_SUM_SQL = """
SELECT id, CAST(sum(ts + coalesce(vc, 0)) AS DOUBLE) AS total FROM (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings) GROUP BY id
"""

TOP_TWO_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("rank", T.IntegerType()), T.StructField("vc", T.IntegerType())])


def udf_table_aggregate(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """A user aggregate emitting several rows per group: each gauge's ``k`` highest levels, ranked.

    A native partial top-``k`` per task runs first, so the pandas function receives at most ``k``
    rows per gauge and task.
    """
    rows = readings(spark, tables_dir).where(F.col("vc").isNotNull()).distinct()
    w = Window.partitionBy("id").orderBy(F.col("vc").desc())
    short = rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).select("id", "vc")

    def emit(pdf: pd.DataFrame) -> pd.DataFrame:
        top = pdf.sort_values("vc", ascending=False).head(k)
        return pd.DataFrame({"id": top["id"], "rank": range(1, len(top) + 1), "vc": top["vc"]})

    return short.groupBy("id").applyInPandas(emit, TOP_TWO_SCHEMA)


UDF_TABLE_AGGREGATE_SQL = """
SELECT id, CAST(r AS INTEGER) AS rank, vc FROM (
  SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY vc DESC) AS r FROM (SELECT DISTINCT seq, id, vc FROM sensor_readings WHERE vc IS NOT NULL))
WHERE r <= 2
"""


def map_with_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A map that sets up a lookup once per task, uses it for every row, and tears it down."""
    from tidepool.plans.custom import BEHAVIOR_NAMES

    names = dict(BEHAVIOR_NAMES)

    def per_task(batches):
        lookup = dict(names)
        try:
            for pdf in batches:
                pdf = pdf.copy()
                pdf["name"] = pdf["behavior"].map(lookup)
                yield pdf[["seq", "behavior", "name"]]
        finally:
            lookup.clear()

    b = read_table(spark, tables_dir, "behaviors").select("seq", "behavior")
    return b.mapInPandas(per_task, "seq long, behavior string, name string")


MAP_WITH_RESOURCES_SQL = """
SELECT seq, behavior, CASE behavior WHEN 'pv' THEN 'page view' WHEN 'cart' THEN 'add to cart' WHEN 'fav' THEN 'favourite'
                      WHEN 'buy' THEN 'purchase' END AS name FROM behaviors
"""

JUMP_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()), T.StructField("ts", T.LongType()),
     T.StructField("vc", T.IntegerType()), T.StructField("prev_vc", T.IntegerType())]
)


def keyed_process(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """User code per key over its rows in order, with per-key state: level jumps above ``limit``.

    Rows are partitioned by key and sorted inside each task, and the function walks them as a
    stream of Arrow batches, holding one value per key; no group is collected in memory.
    """
    rows = readings(spark, tables_dir).where(F.col("vc").isNotNull()).distinct()
    ordered = rows.repartition("id").sortWithinPartitions("id", "seq")

    def walk(batches):
        last: dict = {}
        for pdf in batches:
            out = []
            for seq, gid, ts, vc in zip(pdf["seq"], pdf["id"], pdf["ts"], pdf["vc"]):
                prev = last.get(gid)
                if prev is not None and vc - prev > limit:
                    out.append((seq, gid, ts, vc, prev))
                last[gid] = vc
            yield pd.DataFrame(out, columns=["seq", "id", "ts", "vc", "prev_vc"])

    return ordered.mapInPandas(walk, JUMP_SCHEMA)


KEYED_PROCESS_SQL = """
WITH d AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE vc IS NOT NULL),
p AS (SELECT *, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc FROM d)
SELECT seq, id, ts, vc, prev_vc FROM p WHERE vc - prev_vc > 10
"""
