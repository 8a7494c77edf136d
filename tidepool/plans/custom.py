"""User-defined sources and literal tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources import custom
from tidepool.sources.tables import read_table, table_path


def custom_source(spark: SparkSession, tables_dir: str, rows_per_split: int = 1 << 20) -> DataFrame:
    """Readings through the user-defined ``sensor_feed`` source, one partition per row-group slice."""
    custom.register(spark)
    return spark.read.format("sensor_feed").option("path", table_path(tables_dir, "sensor_readings")).option(
        "rowsPerSplit", str(rows_per_split)
    ).load()


CUSTOM_SOURCE_SQL = "SELECT seq, id, ts, vc FROM sensor_readings"

# Display names of the shop's behaviour codes, as a literal lookup table.
BEHAVIOR_NAMES = [("pv", "page view"), ("cart", "add to cart"), ("fav", "favourite"), ("buy", "purchase")]


def values_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A literal lookup table (SQL ``VALUES``) of behaviour names joined to the feed's counts.

    Codes without a name (dirty values) keep a NULL name; the four-row literal is broadcast.
    """
    rows = ", ".join(f"('{code}', '{label}')" for code, label in BEHAVIOR_NAMES)
    names = spark.sql(f"SELECT * FROM VALUES {rows} AS t(behavior, name)")
    counts = read_table(spark, tables_dir, "behaviors").groupBy("behavior").agg(F.count_distinct("seq").alias("n"))
    return counts.join(F.broadcast(names), "behavior", "left").select("behavior", "name", "n")


VALUES_TABLE_SQL = """
WITH names AS (SELECT * FROM (VALUES ('pv', 'page view'), ('cart', 'add to cart'), ('fav', 'favourite'), ('buy', 'purchase')) t(behavior, name)),
c AS (SELECT behavior, count(DISTINCT seq) AS n FROM behaviors GROUP BY behavior)
SELECT c.behavior, names.name, c.n FROM c LEFT JOIN names ON c.behavior = names.behavior
"""
