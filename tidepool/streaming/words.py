"""Streaming word jobs: per-occurrence running counts and recoverable ``word_k`` messages."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidepool.functions.text import words

COUNT_STATE = T.StructType([T.StructField("n", T.LongType())])

OCCURRENCE_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("pos", T.IntegerType()), T.StructField("word", T.StringType()),
     T.StructField("running_count", T.LongType())]
)

MESSAGE_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("k", T.LongType()), T.StructField("message", T.StringType())]
)


class OccurrenceCounter(StatefulProcessor):
    """Per word: number each new occurrence after the ones counted in earlier micro-batches."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", COUNT_STATE)

    def handleInputRows(self, key, rows, timerValues):
        frames = [f for f in rows if len(f)]
        if not frames:
            return
        seen = self.count.get()[0] if self.count.exists() else 0
        batch = pd.concat(frames, ignore_index=True).sort_values(["seq", "pos"], kind="stable")
        n = len(batch)
        batch["running_count"] = range(seen + 1, seen + n + 1)
        self.count.update((seen + n,))
        yield batch[["seq", "pos", "word", "running_count"]]

    def close(self) -> None:
        pass


class MessageNumberer(StatefulProcessor):
    """Per word: emit ``word_k`` for each new occurrence, k continuing from the stored count."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", COUNT_STATE)

    def handleInputRows(self, key, rows, timerValues):
        n = sum(len(p) for p in rows)
        if not n:
            return
        seen = self.count.get()[0] if self.count.exists() else 0
        word = key[0]
        ks = range(seen + 1, seen + n + 1)
        self.count.update((seen + n,))
        yield pd.DataFrame({"word": [word] * n, "k": list(ks), "message": [f"{word}_{k}" for k in ks]})

    def close(self) -> None:
        pass


def occurrences(lines: DataFrame) -> DataFrame:
    return lines.select("seq", F.posexplode(words(F.col("value"))).alias("pos", "word")).select(
        "seq", (F.col("pos") + 1).cast("int").alias("pos"), "word"
    )


def word_count_running_stream(lines: DataFrame) -> DataFrame:
    """Stream of ``(seq, pos, word, running_count)`` for a stream of ``(seq, value)`` lines.

    Lines arrive in ``seq`` order across micro-batches; inside a batch each word's occurrences are
    numbered in ``(seq, pos)`` order. A repeated ``seq`` counts once.
    """
    deduped = lines.dropDuplicates(["seq"])
    return occurrences(deduped).groupBy("word").transformWithStateInPandas(
        statefulProcessor=OccurrenceCounter(), outputStructType=OCCURRENCE_SCHEMA, outputMode="Append", timeMode="None"
    )


def word_totals_stream(lines: DataFrame) -> DataFrame:
    """Running totals per word (update mode): the final totals equal the batch word count."""
    return occurrences(lines.dropDuplicates(["seq"])).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_messages_stream(records: DataFrame) -> DataFrame:
    """``word_k`` messages for a stream of bus records of topic ``lines``; every record counts.

    Counts live in checkpointed state, and the sink writes each micro-batch once, so stopping and
    restarting the query neither loses nor repeats a message.
    """
    texts = records.where((F.col("topic") == "lines") & F.col("value").isNotNull())
    occ = texts.select(F.explode(words(F.col("value"))).alias("word"))
    return occ.groupBy("word").transformWithStateInPandas(
        statefulProcessor=MessageNumberer(), outputStructType=MESSAGE_SCHEMA, outputMode="Append", timeMode="None"
    )
