"""Compare a Spark result with a DuckDB result row by row, ignoring row order."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb
import numpy as np
import pandas as pd

FEEDS = [
    "behaviors", "ad_clicks", "access_log", "logins", "order_events", "receipts", "marketing_events",
    "sensor_readings", "messages", "text_lines", "rule_updates",
]


def duck_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v, json_cols=False):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in list(v))
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, json_columns=()) -> list[tuple]:
    out = []
    cols = list(pdf.columns)
    for rec in pdf.itertuples(index=False, name=None):
        row = []
        for c, v in zip(cols, rec):
            if c in json_columns and v is not None and not (isinstance(v, float) and math.isnan(v)):
                v = json.dumps(json.loads(v), sort_keys=True)
            row.append(_norm(v))
        out.append(tuple(row))
    return sorted(out, key=repr)


def assert_same(spark_df, expected: pd.DataFrame, json_columns=(), max_show: int = 10):
    got_pdf = spark_df.toPandas()
    assert list(got_pdf.columns) == list(expected.columns), (list(got_pdf.columns), list(expected.columns))
    got, exp = rows_of(got_pdf, json_columns), rows_of(expected, json_columns)
    if got != exp:
        gs, es = set(got), set(exp)
        only_got = [r for r in got if r not in es][:max_show]
        only_exp = [r for r in exp if r not in gs][:max_show]
        raise AssertionError(
            f"rows differ: got {len(got)}, expected {len(exp)}\nonly in result: {only_got}\nonly in expected: {only_exp}"
        )
