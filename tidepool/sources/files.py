"""File sources: text lines, headerless typed CSV and JSON lines, in batch and as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


#: CSV that gives text back as it was: outer spaces stay, NULL is ``\\N`` and empty text ``""``, quotes double.
EXACT_CSV = {"header": "false", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "\\N", "escape": '"'}


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``) of the text files at ``path``."""
    return spark.read.text(path)


def stream_text_lines(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded lines from files arriving in ``folder`` (``value``)."""
    r = spark.readStream
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.text(folder)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", line_sep: str | None = None) -> DataFrame:
    """Headerless CSV with an explicit schema; text in quotes may hold line breaks, and malformed lines fail the read."""
    r = spark.read.schema(schema).options(**EXACT_CSV).option("multiLine", "true").option("sep", sep).option("mode", "FAILFAST")
    if line_sep:
        r = r.option("lineSep", line_sep)
    return r.csv(path)


def stream_csv(spark: SparkSession, folder: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    return spark.readStream.schema(schema).options(**EXACT_CSV).option("multiLine", "true").option("sep", sep).csv(folder)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One JSON object per line as a typed row (fields not in the schema are ignored)."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def stream_json_lines(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    return spark.readStream.schema(schema).json(folder)
