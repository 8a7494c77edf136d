"""Column-level parsers for raw records: web server lines, delimited text and JSON values.

Each parser returns typed columns plus a validity flag, so a job can route invalid records to a
quarantine output instead of failing or silently dropping them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Time layout of the web server's access lines (day/month/year:hour:minute:second, UTC).
ACCESS_TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"
# \z, not $: a dollar also matches before a final line break.
LONG_PATTERN = r"^-?[0-9]+\z"


def parse_access_line(line: Column) -> Column:
    """Struct ``(ok, ip, event_time, method, url, status, bytes)`` of a line split on single spaces.

    Fields 0, 3 and 5 to 8 are the address, the time, the method, the URL, the status and the size; values are kept as
    written. Empty fields at the end of a line don't count. ``ok`` is false for lines with fewer than 7
    fields or an unreadable time.
    """
    parts = F.split(F.rtrim(line), " ")
    when_text = F.try_element_at(parts, F.lit(4))
    # The time carries no zone; the explicit offset reads it as UTC whatever the session zone is.
    event_time = F.try_to_timestamp(F.concat(when_text, F.lit(" +0000")), F.lit(ACCESS_TIME_PATTERN + " Z"))
    ok = (F.size(parts) >= 7) & event_time.isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(
        ok.alias("ok"),
        F.try_element_at(parts, F.lit(1)).alias("ip"),
        event_time.alias("event_time"),
        F.try_element_at(parts, F.lit(6)).alias("method"),
        F.try_element_at(parts, F.lit(7)).alias("url"),
        F.try_element_at(parts, F.lit(8)).alias("status"),
        F.try_element_at(parts, F.lit(9)).alias("bytes"),
    )


def split_access_log(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(good, bad) access lines: good rows are typed, bad rows keep ``seq`` and the raw text."""
    parsed = lines.withColumn("_p", parse_access_line(F.col(line_col)))
    good = parsed.where(F.col("_p.ok")).select("seq", "_p.ip", "_p.event_time", "_p.method", "_p.url", "_p.status", "_p.bytes")
    bad = parsed.where(~F.col("_p.ok")).select("seq", F.col(line_col).alias("raw"))
    return good, bad


def strict_long(text: Column) -> Column:
    """A base-10 integer string that fits 64 bits, else NULL (no spaces, no decimals)."""
    return F.when(text.rlike(LONG_PATTERN), text.try_cast("long"))


def strict_int(text: Column) -> Column:
    """A base-10 integer string that fits 32 bits, else NULL."""
    return F.when(text.rlike(LONG_PATTERN), text.try_cast("int"))


def parse_sensor_csv(value: Column) -> Column:
    """Struct ``(ok, id, ts, vc)`` of ``id,ts,vc``: exactly three fields, non-empty id, integers."""
    parts = F.split(value, ",")
    pid = F.try_element_at(parts, F.lit(1))
    ts = strict_long(F.try_element_at(parts, F.lit(2)))
    vc = strict_int(F.try_element_at(parts, F.lit(3)))
    ok = F.coalesce((F.size(parts) == 3) & (F.length(pid) > 0) & ts.isNotNull() & vc.isNotNull(), F.lit(False))
    return F.struct(ok.alias("ok"), pid.alias("id"), ts.alias("ts"), vc.alias("vc"))


INTEGER_JSON_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _json_field(v: Column, name: str) -> tuple[Column, Column]:
    """(kind, value) of a top-level field of a parsed JSON value; kind is its JSON type name."""
    field_value = F.try_variant_get(v, f"$.{name}", "variant")
    return F.schema_of_variant(field_value), field_value


def parse_sensor_json(value: Column) -> Column:
    """Struct ``(ok, id, ts, vc)`` of a JSON object with string ``id`` and integer ``ts`` and ``vc``.

    The value is parsed once into a VARIANT, so each field's JSON type is checked exactly: a number
    written as a string, a fraction, an overflow, a missing key or broken text make it invalid. Extra
    keys are ignored and key order does not matter.
    """
    v = F.try_parse_json(value)
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    id_kind, _ = _json_field(v, "id")
    ts_kind, _ = _json_field(v, "ts")
    vc_kind, _ = _json_field(v, "vc")
    pid = F.try_variant_get(v, "$.id", "string")
    ts = F.try_variant_get(v, "$.ts", "bigint")
    vc = F.try_variant_get(v, "$.vc", "int")
    ok = (
        is_object
        & (id_kind == "STRING")
        & ts_kind.isin(*INTEGER_JSON_TYPES)
        & vc_kind.isin(*INTEGER_JSON_TYPES)
        & pid.isNotNull()
        & ts.isNotNull()
        & vc.isNotNull()
    )
    return F.struct(F.coalesce(ok, F.lit(False)).alias("ok"), pid.alias("id"), ts.alias("ts"), vc.alias("vc"))
