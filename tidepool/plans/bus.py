"""Jobs over message-bus records: consumption, typed ingestion, ETL and recoverable counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import words
from tidepool.operators.keyed import DEFAULT_ROWS_PER_BUCKET, Running, finish, running
from tidepool.sources.messages import decode_records, group_records, sensor_records, topics_filter
from tidepool.sources.tables import read_table

RPB = DEFAULT_ROWS_PER_BUCKET


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "messages")


def consume_topic(spark: SparkSession, tables_dir: str, topics: list[str] | None = None, group_dir: str | None = None, start: str = "latest") -> DataFrame:
    """Records of the chosen topics (default all) with their keys decoded as text.

    Without a group this is a full replay. ``group_dir`` holds the offsets of a consumer group: it gets what it
    has yet to read, and commits with :func:`~tidepool.sources.messages.commit_offsets` after writing its results.
    """
    records = topics_filter(messages(spark, tables_dir), topics)
    return decode_records(records if group_dir is None else group_records(records, group_dir, start))


CONSUME_TOPIC_SQL = "SELECT topic, partition, \"offset\", CAST(key AS VARCHAR) AS key, value, kafka_ts FROM messages"


def ingest_sensor_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid CSV sensor records (``id,ts,vc``) with their partition and offset."""
    valid, _ = sensor_records(messages(spark, tables_dir), "csv")
    return valid


def ingest_sensor_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid JSON sensor records (string id, integer ts and vc) with their partition and offset."""
    valid, _ = sensor_records(messages(spark, tables_dir), "json")
    return valid


def ingest_sensor_records(spark: SparkSession, tables_dir: str, fmt: str, valid_path: str, quarantine_path: str) -> None:
    """Write valid ``fmt`` sensor records to one table and quarantined ones (with their raw value)
    to another, both as parquet under caller-chosen new paths."""
    valid, bad = sensor_records(messages(spark, tables_dir), fmt)
    valid.write.mode("errorifexists").parquet(valid_path)
    bad.write.mode("errorifexists").parquet(quarantine_path)


VALID_CSV_SQL = """c AS (SELECT partition, "offset", string_split(value, ',') AS f FROM messages WHERE topic = 'sensor-csv' AND value IS NOT NULL),
cv AS (SELECT partition, "offset", f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS ts, TRY_CAST(f[3] AS INTEGER) AS vc FROM c
       WHERE len(f) = 3 AND length(f[1]) > 0 AND regexp_matches(f[2], '^-?[0-9]+$') AND regexp_matches(f[3], '^-?[0-9]+$')
       AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)"""

VALID_JSON_SQL = """j AS (SELECT partition, "offset", TRY_CAST(value AS JSON) AS v FROM messages WHERE topic = 'sensor-json' AND value IS NOT NULL),
jv AS (SELECT partition, "offset", v ->> 'id' AS id, CAST(v ->> 'ts' AS BIGINT) AS ts, CAST(v ->> 'vc' AS INTEGER) AS vc FROM j
       WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.id') = 'VARCHAR'
       AND json_type(v, '$.ts') IN ('BIGINT', 'UBIGINT') AND json_type(v, '$.vc') IN ('BIGINT', 'UBIGINT')
       AND TRY_CAST(v ->> 'ts' AS BIGINT) IS NOT NULL AND TRY_CAST(v ->> 'vc' AS INTEGER) IS NOT NULL)"""

INGEST_SENSOR_CSV_SQL = f"WITH {VALID_CSV_SQL} SELECT partition, \"offset\", id, ts, vc FROM cv"
INGEST_SENSOR_JSON_SQL = f"WITH {VALID_JSON_SQL} SELECT partition, \"offset\", id, ts, vc FROM jv"


def sensor_csv_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid CSV sensor records re-encoded as JSON objects holding ``id`` and ``vc`` only."""
    valid, _ = sensor_records(messages(spark, tables_dir), "csv")
    return valid.select("partition", "offset", F.to_json(F.struct("id", "vc")).alias("value"))


SENSOR_CSV_TO_JSON_SQL = f"WITH {VALID_CSV_SQL} SELECT partition, \"offset\", json_object('id', id, 'vc', vc) AS value FROM cv"


def merge_sensor_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the sensor table plus the valid CSV and JSON sensor records, tagged by source."""
    table = read_table(spark, tables_dir, "sensor_readings").select(F.lit("table").alias("source"), "id", "ts", "vc")
    recs = messages(spark, tables_dir)
    csv, _ = sensor_records(recs, "csv")
    js, _ = sensor_records(recs, "json")
    return table.unionByName(csv.select(F.lit("csv").alias("source"), "id", "ts", "vc")).unionByName(
        js.select(F.lit("json").alias("source"), "id", "ts", "vc")
    )


MERGE_SENSOR_FEEDS_SQL = f"""
WITH {VALID_CSV_SQL}, {VALID_JSON_SQL}
SELECT 'table' AS source, id, ts, vc FROM sensor_readings
UNION ALL SELECT 'csv', id, ts, vc FROM cv
UNION ALL SELECT 'json', id, ts, vc FROM jv
"""


def word_messages(records: DataFrame, rows_per_bucket: int = RPB) -> DataFrame:
    """``word_k`` messages: the k-th occurrence of each word over the records, k = 1 .. N.

    Occurrences are numbered by a running count per word (frequent words are split into offset
    ranges), so the numbering never gathers a word's occurrences into one task.
    """
    occ = records.select("partition", "offset", F.posexplode(words(F.col("value"))).alias("pos", "word"))
    r = finish(running(occ, ["word"], ["offset", "partition", "pos"], [Running("k", "count", F.lit(1))], rows_per_bucket, dedup_col=None))
    return r.select("word", F.col("k").cast("long").alias("k"), F.concat(F.col("word"), F.lit("_"), F.col("k").cast("string")).alias("message"))


def recoverable_word_count(spark: SparkSession, tables_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Messages ``word_k`` for the text records of topic ``lines`` (every record counts, re-sends too).

    The streaming job (:func:`tidepool.streaming.words.word_messages_stream`) produces the same
    messages with checkpointed per-word counts, surviving stops and restarts.
    """
    lines = messages(spark, tables_dir).where((F.col("topic") == "lines") & F.col("value").isNotNull())
    return word_messages(lines, rows_per_bucket)


RECOVERABLE_WORD_COUNT_SQL = """
WITH w AS (SELECT unnest(list_filter(string_split(value, ' '), lambda x: x <> '')) AS word FROM messages WHERE topic = 'lines' AND value IS NOT NULL),
c AS (SELECT word, count(*) AS n FROM w GROUP BY word),
k AS (SELECT word, unnest(range(1, n + 1)) AS k FROM c)
SELECT word, CAST(k AS BIGINT) AS k, word || '_' || CAST(k AS VARCHAR) AS message FROM k
"""


def json_field(records: DataFrame, topic: str, name: str) -> tuple[DataFrame, DataFrame]:
    """(good, bad) records of a topic of JSON objects: the text of a top-level field, or the raw value of what is no object.

    No schema is declared: every value is parsed as it comes. A missing key and a JSON null give NULL.
    """
    # The parser stops after the first value. What follows it can't end both an array and an object around it.
    alone = F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]"))).try_cast("array<variant>")
    closed = F.try_parse_json(F.concat(F.lit('{"a":'), "value", F.lit(',"b":0}'))).isNotNull()
    rows = records.where(F.col("topic") == topic).withColumn("_v", F.when(closed & (F.size(alone) == 1), F.get(alone, F.lit(0))))
    is_object = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    # A path can't name every key, a map can.
    value = F.try_element_at(F.col("_v").try_cast("map<string, variant>"), F.lit(name))
    good = rows.where(is_object).select("partition", "offset", F.try_variant_get(value, "$", "string").alias("field_value"))
    return good, rows.where(~is_object).select("partition", "offset", F.col("value").alias("raw"))


def topic_json_field(spark: SparkSession, tables_dir: str, topic: str = "sensor-json", field: str = "vc") -> DataFrame:
    """One field of every JSON record of a topic, picked by name; bad records are what :func:`json_field` returns second."""
    return json_field(messages(spark, tables_dir), topic, field)[0]


TOPIC_JSON_FIELD_SQL = """
SELECT partition, "offset", value::JSON ->> 'vc' AS field_value FROM messages
WHERE topic = 'sensor-json' AND json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
"""
