"""The whole pipeline over the small tables."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_keeps_the_columns_and_only_drops_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns, name
        kept = kept.checkpoint()
        after = kept.count()
        assert 0.5 * before < after < before, name
        docs, before = kept, after
    assert corpus_pipeline.STAGES[-1][1](spark, docs, odd).count() == before


def test_only_known_languages_stay(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    # Sentences and gibberish made up for this test.
    strange = [
        "Szybki brązowy lis przeskakuje nad leniwym psem i ucieka do lasu. ", "Nopea ruskea kettu hyppää laiskan koiran yli. ",
        "Быстрая лиса прыгает через ленивую собаку. ", "今日は天気がいいですね。明日は雨が降るかもしれません。", "xq zvkj wqpf jjgx kzzw vbxq ",
    ]
    rows = spark.createDataFrame([(-1 - i, text * 5) for i, text in enumerate(strange)], "doc_id long, text string")
    kept = corpus_pipeline.known_language(spark, docs.unionByName(rows, allowMissingColumns=True), sf001)
    clean, unknown = kept.agg(F.count_if(F.col("doc_id") >= 0), F.count_if(F.col("doc_id") < 0)).first()
    assert unknown == 0 and clean >= 0.98 * docs.count()
