"""Jobs over lines of text: word counts and word lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import words
from tidepool.operators.keyed import DEFAULT_ROWS_PER_BUCKET, Running, running
from tidepool.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines").distinct()


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word over all lines (one delivery per ``seq``)."""
    lines = _lines(spark, tables_dir)
    return lines.select(F.explode(words(F.col("value"))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


WORD_COUNT_SQL = """
WITH d AS (SELECT DISTINCT seq, value FROM text_lines),
w AS (SELECT unnest(string_split(value, ' ')) AS word FROM d)
SELECT word, count(*) AS n FROM w WHERE word <> '' GROUP BY word
"""


def word_occurrences(lines: DataFrame) -> DataFrame:
    """``(seq, pos, word)`` for every word of every line, ``pos`` counting kept pieces from 1."""
    return lines.select("seq", F.posexplode(words(F.col("value"))).alias("pos", "word")).select(
        "seq", (F.col("pos") + 1).cast("int").alias("pos"), "word"
    )


def word_count_stream(spark: SparkSession, tables_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running count of each word after every occurrence, in (seq, pos) order.

    The same rows come out of the streaming form (:mod:`tidepool.streaming.words`). Frequent words
    are split into ranges of ``seq`` so no single task holds all of a word's occurrences.
    """
    raw = read_table(spark, tables_dir, "text_lines")
    occ = word_occurrences(raw)
    out = running(
        occ, ["word"], ["seq", "pos"], [Running("running_count", "count", F.lit(1))], rows_per_bucket, dedup_col=["seq", "pos"]
    )
    return out.select("seq", "pos", "word", F.col("running_count").cast("long"))


WORD_COUNT_STREAM_SQL = """
WITH d AS (SELECT DISTINCT seq, value FROM text_lines),
p AS (SELECT seq, list_filter(string_split(value, ' '), lambda x: x <> '') AS ws FROM d),
o AS (SELECT seq, CAST(generate_subscripts(ws, 1) AS INTEGER) AS pos, unnest(ws) AS word FROM p)
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM o
"""


def _word_lengths(spark: SparkSession, tables_dir: str, outer: bool, min_chars: int) -> DataFrame:
    lines = _lines(spark, tables_dir)
    pieces = F.when(F.length("value") >= min_chars, words(F.col("value")))
    gen = F.posexplode_outer if outer else F.posexplode
    exploded = lines.select("seq", gen(pieces).alias("pos", "piece"))
    return exploded.select(
        "seq",
        (F.col("pos") + 1).cast("int").alias("pos"),
        F.upper("piece").alias("word_upper"),
        F.length("piece").cast("int").alias("len"),
    )


def word_lengths(spark: SparkSession, tables_dir: str, min_chars: int = 10) -> DataFrame:
    """Every word of each line of at least ``min_chars`` characters, upper-cased, with its length.

    Upper case follows the full Unicode mapping (``ß`` becomes ``SS``); lengths count code points.
    """
    return _word_lengths(spark, tables_dir, False, min_chars)


def word_lengths_outer(spark: SparkSession, tables_dir: str, min_chars: int = 10) -> DataFrame:
    """As :func:`word_lengths`, keeping lines that yield no words as one row of NULLs."""
    return _word_lengths(spark, tables_dir, True, min_chars)


WORD_LENGTHS_SQL = """
WITH d AS (SELECT DISTINCT seq, value FROM text_lines WHERE length(value) >= 10),
p AS (SELECT seq, list_filter(string_split(value, ' '), lambda x: x <> '') AS ws FROM d),
o AS (SELECT seq, CAST(generate_subscripts(ws, 1) AS INTEGER) AS pos, unnest(ws) AS piece FROM p)
SELECT seq, pos, upper(replace(piece, 'ß', 'SS')) AS word_upper, CAST(length(piece) AS INTEGER) AS len FROM o
"""

WORD_LENGTHS_OUTER_SQL = """
WITH d AS (SELECT DISTINCT seq, value FROM text_lines),
p AS (SELECT seq, CASE WHEN length(value) >= 10 THEN list_filter(string_split(value, ' '), lambda x: x <> '') ELSE [] END AS ws FROM d),
o AS (SELECT seq, CAST(generate_subscripts(ws, 1) AS INTEGER) AS pos, unnest(ws) AS piece FROM p)
SELECT seq, pos, upper(replace(piece, 'ß', 'SS')) AS word_upper, CAST(length(piece) AS INTEGER) AS len FROM o
UNION ALL
SELECT seq, NULL, NULL, NULL FROM p WHERE len(ws) = 0
"""
