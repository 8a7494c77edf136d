"""Ready-made jobs of this subpackage, each ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import bpe, decontaminate, language, neighbours, ngram_lm, quality, sampling, simhash, token_store, url_rules, warc


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, 3 bits."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle=3, max_bits=3)


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark windows of 10 words in every document."""
    found = decontaminate.find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), length=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    tokens = bpe.decode(bpe.encode(table(spark, tables_dir, "documents")))
    return tokens.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of every document to token files and check them from what the files hold."""
    stored = token_store.read_tokens(token_store.write_tokens(table(spark, tables_dir, "documents"), end_id=2))
    return stored.select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three of four parts of the documents."""
    docs = table(spark, tables_dir, "documents").withColumn("held_out", sampling.remainder("doc_id", 4) == 2)
    kernel = language.train(docs.where(~F.col("held_out")))
    return language.with_languages(docs.select("doc_id", "text", "held_out"), kernel).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of three of four parts."""
    docs = table(spark, tables_dir, "documents").withColumn("held_out", sampling.remainder("doc_id", 4) == 2)
    labels = table(spark, tables_dir, "labels").where(sampling.remainder("doc_id", 4) != 2)
    machine = quality.train(docs, labels)
    scored = quality.with_scores(docs.select("doc_id", "text", "n_chars", "held_out"), machine)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page with revisit records for repeated payloads, then read all records back."""
    index = warc.write_archives(table(spark, tables_dir, "pages"), min_revisit_bytes=0)
    return warc.read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every 20th vector."""
    return neighbours.nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them; one tenth of all sets its weights."""
    left = sampling.remainder("doc_id", 10)
    scores = ngram_lm.score_texts(table(spark, tables_dir, "documents"), F.when(left > 1, 1).when(left == 1, 2).otherwise(0))
    return scores.select("doc_id", (left == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


#: Verdict, host and path of the rules that decide which pages to keep.
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/")]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed, and by which rule; pages that no rule fits are."""
    return url_rules.judge_urls(table(spark, tables_dir, "pages"), spark.createDataFrame(URL_RULES, "verdict string, host string, path string"))
