"""Relational upserts: replace rows by key, in batches, safe to retry and replay.

Two ways in:

* :func:`upsert_jdbc` uses Spark's JDBC writer (``batchsize`` rows per insert batch) to fill a
  staging table, then runs one ``MERGE`` (on MySQL ``INSERT ... ON DUPLICATE KEY UPDATE``) on the target
  through the JVM's JDBC driver, retrying each step up to ``retries`` times. Re-running with the same rows leaves the target unchanged.
* :func:`upsert_dbapi` writes from each task through a Python DB-API connection factory, in
  batches of ``batch_size`` rows with an ``INSERT ... ON CONFLICT DO UPDATE`` statement, retrying a
  failed batch up to ``retries`` times.

Both write one row per key: reduce to the latest row per key first (:func:`latest_per_key`).
A streaming job calls either from ``foreachBatch`` with a ``processingTime`` trigger (for example
200 ms), so each micro-batch is one upsert.
"""

from __future__ import annotations

import time
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """The row with the largest ``order`` per key, as ``keys + cols`` (a partial aggregate).

    ``order`` is unique per key, so one ``max_by`` per column picks every value from the same row.
    """
    return df.groupBy(*keys).agg(*[F.max_by(F.col(c), F.col(order)).alias(c) for c in cols])


def is_mysql(url: str) -> bool:
    return url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))


def merge_statement(target: str, staging: str, keys: Sequence[str], cols: Sequence[str], mysql: bool = False) -> str:
    """One statement that replaces rows of ``target`` by key; MySQL has no ``MERGE`` and matches on the table's unique key."""
    all_cols = list(keys) + [c for c in cols if c not in keys]
    ins = ", ".join(all_cols)
    vals = ", ".join(f"s.{c}" for c in all_cols)
    sets = ", ".join(f"{c} = s.{c}" for c in cols if c not in keys)
    if mysql:
        return f"INSERT INTO {target} ({ins}) SELECT {vals} FROM {staging} s ON DUPLICATE KEY UPDATE {sets or f'{keys[0]} = s.{keys[0]}'}"
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    matched = f"WHEN MATCHED THEN UPDATE SET {sets} " if sets else ""
    return f"MERGE INTO {target} t USING {staging} s ON {on} {matched}WHEN NOT MATCHED THEN INSERT ({ins}) VALUES ({vals})"


def run_statement(spark: SparkSession, url: str, properties: dict, sql: str) -> None:
    """Run one statement on a connection of its own from the driver's JVM."""
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in properties.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.createStatement().executeUpdate(sql)
    finally:
        conn.close()


def write_staging(df: DataFrame, url: str, staging: str, properties: dict, batch_size: int) -> None:
    df.write.option("batchsize", batch_size).jdbc(url, staging, mode="overwrite", properties=properties)


def retried(step: Callable[[], None], retries: int) -> None:
    """Run a step that may be repeated, up to ``retries`` times more if it fails."""
    for attempt in range(retries + 1):
        try:
            return step()
        except Exception:
            if attempt == retries:
                raise
            time.sleep(0.2 * (attempt + 1))


def upsert_jdbc(
    df: DataFrame, url: str, table: str, keys: Sequence[str], properties: dict | None = None,
    batch_size: int = 10, retries: int = 5,
) -> None:
    """Replace rows of ``table`` by ``keys`` with the rows of ``df`` (one per key).

    Each of the three steps is retried on its own: the staging write starts anew, the merge gives the same rows
    again, and a staging table that is already gone stays gone.
    """
    import uuid

    props = dict(properties or {})
    # A staging table of this run only.
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    retried(lambda: write_staging(df, url, staging, props, batch_size), retries)
    for sql in (merge_statement(table, staging, keys, df.columns, is_mysql(url)), f"DROP TABLE IF EXISTS {staging}"):
        retried(lambda: run_statement(df.sparkSession, url, props, sql), retries)


def upsert_statement(table: str, keys: Sequence[str], cols: Sequence[str], placeholder: str = "?", mysql: bool = False) -> str:
    marks = ", ".join(placeholder for _ in cols)
    insert = f"INSERT INTO {table} ({', '.join(cols)}) VALUES ({marks})"
    changed = [c for c in cols if c not in keys]
    if mysql:
        return f"{insert} ON DUPLICATE KEY UPDATE {', '.join(f'{c} = VALUES({c})' for c in changed or keys[:1])}"
    updates = ", ".join(f"{c} = excluded.{c}" for c in changed)
    return f"{insert} ON CONFLICT ({', '.join(keys)}) DO " + (f"UPDATE SET {updates}" if updates else "NOTHING")


def upsert_dbapi(
    df: DataFrame, connect: Callable, table: str, keys: Sequence[str], batch_size: int = 10, retries: int = 5,
    placeholder: str = "?", mysql: bool = False,
) -> None:
    """Upsert from every task through ``connect()`` (a DB-API connection factory); MySQL drivers take ``%s`` as placeholder."""
    cols = df.columns
    sql = upsert_statement(table, keys, cols, placeholder, mysql)

    def flush(conn, batch):
        for attempt in range(retries + 1):
            try:
                cur = conn.cursor()
                cur.executemany(sql, batch)
                conn.commit()
                return
            except Exception:
                conn.rollback()
                if attempt == retries:
                    raise
                time.sleep(0.2 * (attempt + 1))

    def run(rows):
        conn = connect()
        try:
            batch = []
            for r in rows:
                batch.append(tuple(r[c] for c in cols))
                if len(batch) >= batch_size:
                    flush(conn, batch)
                    batch = []
            if batch:
                flush(conn, batch)
        finally:
            conn.close()

    df.foreachPartition(run)


def upsert_jdbc_stream(
    stream: DataFrame, url: str, table: str, keys: Sequence[str], order: str, checkpoint: str,
    properties: dict | None = None, every: str = "200 milliseconds", batch_size: int = 10, retries: int = 5,
):
    """Upsert a stream's latest row per key every ``every``; a replayed micro-batch merges the same rows."""
    cols = [c for c in stream.columns if c not in keys and c != order]

    def write(batch: DataFrame, _batch_id: int) -> None:
        upsert_jdbc(latest_per_key(batch, keys, order, cols), url, table, keys, properties, batch_size, retries)

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(processingTime=every).start()
