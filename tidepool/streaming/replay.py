"""Replays of a stored feed: its rows as files in the order of their arrival."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.ordering import global_rank


def arrival_files(rows: DataFrame, folder: str, files: int = 48) -> None:
    """Write the distinct rows of a feed to ``folder`` as ``files`` files in the order of ``seq``.

    Their sizes differ by one row at most, larger files first. A stream over the folder that takes one
    file at a time reads them in this order, as each is dated after the one before.
    """
    spark, staged = rows.sparkSession, f"{folder}-staged"
    # Written once: ranks, sizes and files all read it.
    rows.distinct().write.parquet(f"{folder}-distinct")
    stored = spark.read.schema(rows.schema).parquet(f"{folder}-distinct")
    ranked = global_rank(stored, "seq", "place").withColumn("place", F.col("place") - 1)
    size, larger = divmod(stored.count(), files)
    first = larger * (size + 1)
    file = F.when(F.col("place") < first, F.floor(F.col("place") / (size + 1))).otherwise(larger + F.floor((F.col("place") - first) / max(size, 1)))
    ranked.repartitionById(files, file.cast("int")).drop("place").write.parquet(staged)
    date_in_order(spark, staged, folder)


def date_in_order(spark: SparkSession, staged: str, folder: str, store: Any = None) -> None:
    """Move the files of ``staged`` to the new folder ``folder``, each dated a second after the one before by name.

    A store that keeps no given dates gets copies, written one after the other. ``store`` is the Hadoop file system to use.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    store = store or path(staged).getFileSystem(spark._jsc.hadoopConfiguration())
    listed = lambda: sorted((s for s in store.listStatus(path(staged)) if s.getPath().getName().startswith("part-")), key=lambda s: s.getPath().getName())
    found = listed()
    last = max(s.getModificationTime() for s in found)
    dates = [last - 1000 * k for k in reversed(range(len(found)))]
    for status, date in zip(found, dates):
        store.setTimes(status.getPath(), date, -1)
    if [s.getModificationTime() for s in listed()] == dates and store.rename(path(staged), path(folder)):
        return
    for status in found:
        spark.read.parquet(status.getPath().toString()).coalesce(1).write.mode("append").parquet(folder)
