"""Conversations from messages that quote each other, rebuilt from the quotes with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators import keyed
from tidepool.session import checkpoint_root

_MARK, _AFTER = "\x01", "\x02"
_QUOTE = r"^(?:[ \t]*>)+ ?"
#: Rows of one phrase that are scanned in one task.
ROWS_PER_RANGE = 1 << 16


def passages(text: Column) -> Column:
    """Runs of lines with the same number of leading ``>``, as an array of ``level`` and ``body``.

    Every line learns its level; a mark goes before each line whose level differs from the one above, and
    the text is cut at the marks. Null text has no passages.
    """
    lines = F.split(F.translate(text, _MARK + _AFTER, ""), "\r?\n")
    levels = F.transform(lines, lambda x: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(x, _QUOTE, 0), "[^>]", "")).alias("level"), F.regexp_replace(x, _QUOTE, "").alias("body")))

    def mark(all_lines: Column) -> Column:
        def one(line: Column, i: Column) -> Column:
            new = (i == 0) | (line["level"] != F.get(all_lines, i - 1)["level"])
            return F.concat(F.when(new, F.concat(F.lit(_MARK), line["level"].cast("string"), F.lit(_AFTER))).otherwise("\n"), line["body"])

        return F.split(F.array_join(F.transform(all_lines, one), ""), _MARK)

    runs = F.filter(F.element_at(F.transform(F.array(levels), mark), 1), lambda x: x != "")
    return F.transform(runs, lambda x: F.struct(F.substring_index(x, _AFTER, 1).cast("int").alias("level"), F.substring_index(x, _AFTER, -1).alias("body")))


def normalised(text: Column) -> Column:
    """Lower case with single spaces, so that re-wrapped quotes equal their source."""
    return F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))


def pieces(body: Column) -> Column:
    """What a reply may quote of a text: three arrays of normalised pieces.

    The first holds the whole text, its paragraphs and every two neighbouring sentences; the second the
    sentences of each line, for lists and verse; the third the sentences of each paragraph, which stay
    the same when lines are wrapped anew.
    """
    paragraphs = F.split(body, r"\n\s*\n")

    def sentences(blocks: Column) -> Column:
        return F.filter(F.flatten(F.transform(blocks, lambda x: F.split(normalised(x), r"(?<=[.!?]) "))), lambda x: x != "")

    def with_longer(split: Column) -> Column:
        pairs = F.transform(split, lambda units: F.zip_with(units, F.slice(units, 2, F.greatest(F.size(units), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b)))
        longer = F.concat(F.array(normalised(body)), F.transform(paragraphs, normalised), F.flatten(pairs))
        return F.concat(F.array(F.array_distinct(F.filter(longer, lambda x: x != ""))), split)

    return F.element_at(F.transform(F.array(F.array(sentences(F.split(body, "\n")), sentences(paragraphs))), with_longer), 1)


def digest(text: Column) -> Column:
    """128 bits that stand for a text."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def letters(text: Column) -> Column:
    """Length without spaces, which line breaks don't change."""
    return F.length(F.translate(text, " ", ""))


def first_messages(replies: DataFrame) -> DataFrame:
    """First message of the chain of replies that each message ends: ``message_id`` and ``root``.

    Every pass replaces a message's known ancestor by that one's own, so the distance doubles. A message
    whose ancestor replies to nothing is done and takes part in no later pass.
    """
    found, moving = replies.select("message_id", F.col("reply_to").alias("root"), F.lit(True).alias("moving")), 1
    while moving:
        above = found.select(F.col("message_id").alias("root"), F.col("root").alias("next"))
        moved = found.where("moving").join(above, "root", "left").select("message_id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moving"))
        found = found.where("NOT moving").unionByName(moved).checkpoint()
        moving = found.where("moving").count()
    return found.select("message_id", "root")


def latest_writers(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add to each quoted piece ``source``, the latest earlier message that wrote it, and ``writers``, how many did.

    ``rows`` holds quotes, whose ``writer`` is null, and writers. Both run through one ordered scan per key,
    which splits a phrase that thousands write by ranges of ids, so no pairs of quotes and writers arise.
    """
    # Null writers sort first: a message is never the source of its own quotes.
    aggs = [keyed.Running("source", "max", F.col("writer")), keyed.Running("writers", "count", F.col("writer"))]
    return keyed.finish(keyed.running(rows, keys, ["message_id", "writer"], aggs, rows_per_bucket=ROWS_PER_RANGE, dedup_col=None).where("writer IS NULL"))


def links_of(found: DataFrame) -> DataFrame:
    """The source of each quoted passage, of one piece if nobody wrote all of it: that with fewest writers decides.

    A passage of which less than half is known has none.
    """
    known, whole = F.col("writers") > 0, F.col("piece") == F.col("passage")
    link = F.struct(-F.col("writers"), "chars", "source", "piece", "writers")

    def share(split: int) -> Column:
        here = F.col("split") == split
        return F.coalesce(F.sum(F.when(here & known, F.col("chars"))) / F.sum(F.when(here, F.col("chars"))), F.lit(0.0))

    links = found.groupBy("message_id", "level", "passage").agg(
        F.max(F.when(known & whole, link)).alias("whole"), F.max(F.when(known, link)).alias("best"), F.greatest(share(1), share(2)).alias("share"))
    return links.select("message_id", "level", "passage", F.coalesce("whole", F.when(F.col("share") >= 0.5, F.col("best"))).alias("link")) \
        .where("link IS NOT NULL").select("message_id", "level", "passage", "link.chars", "link.piece", "link.source", "link.writers")


def within_conversations(links: DataFrame, own: DataFrame, roots: DataFrame) -> DataFrame:
    """Links whose piece has several writers moved to the latest one in the message's own conversation, if there is one."""
    several = links.where("writers > 1").select("message_id", "level", "passage", "piece", F.col("source").alias("latest"), F.col("writers").alias("all_writers"))
    writers = own.join(several.select("piece").distinct(), "piece", "left_semi").withColumn("writer", F.col("message_id"))
    rows = several.unionByName(writers, allowMissingColumns=True).join(roots, "message_id", "left").withColumn("conversation", F.coalesce("root", "message_id"))
    moved = latest_writers(rows.drop("root"), ["piece", "conversation"])
    moved = moved.select("message_id", "level", "passage", F.coalesce("source", "latest").alias("source"), F.col("all_writers").alias("writers"))
    return links.where("writers = 1").select(moved.columns).unionByName(moved)


def conversations(messages: DataFrame, id_column: str = "message_id", text_column: str = "text") -> DataFrame:
    """Messages without their quotes, in the order of the conversations that the quotes reveal.

    Ids are longs that rise with time. A passage is a run of lines at one quote level; a quoted passage
    belongs to the latest earlier message that wrote it, whole or as part of a longer text. If nobody wrote
    all of it in one piece, the sentence or pair of sentences that fewest messages wrote decides, provided
    that at least half of the passage is known. The quote with fewest writers, the longest of several, tells the
    conversation of a message; writers in it come before others. A message replies to the latest source of its outermost
    quotes from its conversation, and to one that alone wrote its quote before others. Returns ``conversation`` (the id of its first
    message), ``message_id``, ``reply_to`` (null for the first and for unknown sources), ``text`` (null stays
    null, quotes only gives an empty text), ``quotes`` and ``linked`` (quoted passages, and those whose source
    is known), sorted by conversation and id. Repeated rows stay; rows with a null id link to nothing; an empty
    table gives none. Long texts are cut into passages and pieces whole.
    """
    checkpoint_root(messages.sparkSession)
    rows = messages.select(F.col(id_column).cast("long").alias("message_id"), passages(F.col(text_column)).alias("parts")).checkpoint()
    parts = rows.where("message_id IS NOT NULL").select("message_id", F.explode("parts").alias("part")).select("message_id", "part.*")
    texts = F.when(F.col("level") == 0, F.transform(F.array(pieces(F.col("body"))), lambda x: F.array_distinct(F.flatten(x)))).otherwise(pieces(F.col("body")))
    parts = parts.select("message_id", "level", digest(normalised(F.col("body"))).alias("passage"), F.posexplode(texts).alias("split", "texts"))
    parts = parts.select("message_id", "level", "passage", "split", F.explode("texts").alias("text"))
    parts = parts.select("message_id", "level", "passage", "split", letters(F.col("text")).alias("chars"), digest(F.col("text")).alias("piece")).checkpoint()
    links = links_of(latest_writers(parts.withColumn("writer", F.when(F.col("level") == 0, F.col("message_id"))), ["piece"])).checkpoint()
    surest = F.max(F.struct(-F.col("writers"), "chars", "source")).getField("source")
    roots = first_messages(links.groupBy("message_id").agg(surest.alias("reply_to")))
    links = within_conversations(links, parts.where("level = 0").select("message_id", "piece"), roots)
    above = roots.select(F.col("message_id").alias("source"), F.col("root").alias("above"))
    inside = F.coalesce("above", "source") == F.col("root")
    replies = links.join(roots, "message_id").join(above, "source", "left").groupBy("message_id").agg(
        F.max(F.struct(inside, -F.col("level"), F.col("writers") == 1, "source")).getField("source").alias("reply_to"),
        F.countDistinct("level", "passage").alias("linked"), F.first("root").alias("root"))
    text = F.array_join(F.transform(F.filter("parts", lambda p: p["level"] == 0), lambda p: p["body"]), "\n")
    quotes = F.array_distinct(F.transform(F.filter("parts", lambda p: (p["level"] > 0) & (F.trim(p["body"]) != "")), lambda p: F.struct(p["level"], normalised(p["body"]))))
    return (
        rows.join(replies, "message_id", "left")
        .select(F.coalesce("root", "message_id").alias("conversation"), "message_id", "reply_to", F.regexp_replace(text, r"^\s+|\s+$", "").alias("text"),
                F.coalesce(F.size(quotes), F.lit(0)).alias("quotes"), F.coalesce("linked", F.lit(0)).cast("int").alias("linked"))
        .orderBy("conversation", "message_id")
    )
