"""From raw documents to token ids: classify, de-duplicate, remove benchmark text, encode.

Each stage takes the documents that the one before it kept, written as Parquet and read again. Run it with
``run(spark, tables_dir)``; ``tables_dir`` holds ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import bpe, decontaminate, language, quality, sampling, simhash
from tidepool.session import scratch_path


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality score puts nearer to good than to bad.

    One of four parts of the labels stays unused, so that it can measure the result.
    """
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(sampling.remainder("doc_id", 4) != 2)
    scored = quality.with_scores(docs, quality.train(docs, labels), score_column="__quality")
    return scored.where("__quality >= 0.5").drop("__quality")


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the documents name; text without letters or in none of them goes."""
    examples = docs.where(sampling.remainder("doc_id", 4) != 2)
    named = language.with_languages(docs, language.train(examples), name_column="__language", score_column="__score", known_column="__known")
    near = F.col("__score") * F.col("__known") >= language.limit(examples)
    return named.where((F.col("__language") != language.UNKNOWN) & near).drop("__language", "__score", "__known")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: fingerprints of 3-word shingles within 3 bits."""
    return simhash.keep_one_per_group(docs, shingle=3, max_bits=3)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no 10 consecutive words of a benchmark item."""
    return decontaminate.decontaminate(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), remove="documents", length=10)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document that is left, and how many."""
    tokens = bpe.encode(docs)
    return tokens.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), "tokens")


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the token ids of what is left."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace('_', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
