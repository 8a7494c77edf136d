"""Catalog tables: store a feed under a qualified name and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import scratch_path


def register_feed_table(spark: SparkSession, df: DataFrame, database: str, table: str, catalog: str | None = None) -> str:
    """Save ``df`` as the external table ``database.table`` at a fresh location and return its name.

    With Hive support enabled the database and table live in the metastore and outlive the
    session; a plain session uses its built-in catalog. An earlier external table of the same name
    is unregistered (its files are left alone); a managed table of that name is never replaced.
    """
    prefix = f"{catalog}." if catalog else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {prefix}{database}")
    name = f"{prefix}{database}.{table}"
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise RuntimeError(f"{name} exists as a {kind} table; choose another name")
        spark.sql(f"DROP TABLE {name}")
    location = scratch_path(spark, f"table-{database}-{table}")
    df.write.format("parquet").option("path", location).saveAsTable(name)
    return name
