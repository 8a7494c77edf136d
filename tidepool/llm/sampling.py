"""Fixed splits and bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def remainder(id_column: str, parts: int) -> Column:
    """Part of a row: the CRC-32 of its id as text, modulo ``parts``; null ids are in part 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(parts)), F.lit(0))


def sample_by_class(rows: DataFrame, class_column: str, id_column: str, per_class: int) -> DataFrame:
    """At most ``per_class`` distinct ids of each class, chosen by hash: ``id`` and ``label``."""
    rows = rows.select(F.col(id_column).alias("id"), F.col(class_column).alias("label")).dropna().groupBy("id").agg(F.min("label").alias("label"))
    place = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    return rows.withColumn("place", F.row_number().over(place)).where(F.col("place") <= per_class).drop("place")
