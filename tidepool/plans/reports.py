"""Reports over whole feeds: visits, funnels, days, ads, payments, gauges and the web server.

Nothing is left out for lateness. A repeated row has the ``seq`` of the first, so jobs drop repeats with a distinct
over the columns they use, or count what repeats can't change.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.parsing import split_access_log
from tidepool.functions.scalars import local_date
from tidepool.operators.keyed import DEFAULT_ROWS_PER_BUCKET, Running, finish, neighbors, running, spread
from tidepool.operators.windows import session_numbers
from tidepool.plans.bus import VALID_CSV_SQL, VALID_JSON_SQL
from tidepool.session import scratch_path
from tidepool.sources.messages import sensor_records
from tidepool.sources.tables import read_table

RPB = DEFAULT_ROWS_PER_BUCKET


def feed(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Columns of a feed without repeated rows."""
    return read_table(spark, tables_dir, name).select("seq", *columns).distinct()


def archive_behaviors(rows: DataFrame, folder: str, offset_hours: int = 8) -> None:
    """Write cleaned behaviour to ``folder/good``, divided by local day, and rejected rows to ``folder/bad``.

    Days that rows of this run belong to are merged with what is stored and written anew, so a repeated run and a
    feed that has grown leave each ``seq`` stored once; other days are not touched.
    """
    spark = rows.sparkSession
    cleaned = rows.withColumn("_b", F.lower(F.trim("behavior")))
    fine = F.coalesce(F.col("_b").isin("pv", "cart", "fav", "buy"), F.lit(False))
    good = cleaned.where(fine).withColumns({"behavior": F.col("_b"), "day": local_date(F.col("ts"), offset_hours)}).drop("_b")
    for part, new in (("good", good), ("bad", cleaned.where(~fine).drop("_b").withColumn("day", local_date(F.col("ts"), offset_hours)))):
        # An empty write makes the folder on the first run.
        new.limit(0).write.mode("append").partitionBy("day").parquet(f"{folder}/{part}")
        stored = spark.read.schema(new.schema).parquet(f"{folder}/{part}")
        merged = stored.join(new.select("day").distinct(), "day", "left_semi").select(new.columns).unionByName(new).distinct()
        # Written aside first, as the days to replace are read here.
        merged.repartition("day", F.pmod("seq", F.lit(16))).checkpoint().write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{folder}/{part}")


def behavior_archive(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The behaviour feed cleaned, stored by local day and read back; later jobs read only the days they need."""
    folder = folder or scratch_path(spark, "behavior-archive")
    rows = read_table(spark, tables_dir, "behaviors")
    archive_behaviors(rows, folder)
    return spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in rows.schema)}, day date").parquet(f"{folder}/good")


BEHAVIOR_ARCHIVE_SQL = """
SELECT DISTINCT seq, user_id, item_id, category_id, lower(trim(behavior, ' ')) AS behavior, ts, CAST(to_timestamp(ts + 28800) AS DATE) AS day
FROM behaviors WHERE lower(trim(behavior, ' ')) IN ('pv', 'cart', 'fav', 'buy')
"""


def shop_daily_report(spark: SparkSession, tables_dir: str, offset_hours: int = 8) -> DataFrame:
    """A line for each local day: page views, visitors, buyers, ad clicks, orders created and paid, and installs.

    Every feed becomes (day, measure, counted value) rows. One shuffle drops repeats; the values of a measure are distinct by then.
    """

    names = ["page_views", "visitors", "buyers", "ad_clicks", "orders_created", "orders_paid", "installs"]

    def facts(name: str, key: str, seconds: Column, measures: list[tuple[str, str | None, str]]) -> DataFrame:
        rows = read_table(spark, tables_dir, name)
        made = [F.when(F.col(key) == kind if kind else F.lit(True), F.struct(F.lit(names.index(m)).alias("measure"), F.col(value).alias("value"))) for m, kind, value in measures]
        # A row that counts for nothing still shows that its day exists.
        some = F.when(F.coalesce(*made).isNull(), F.struct(F.lit(-1).alias("measure"), F.lit(0).cast("long").alias("value")))
        return rows.select(local_date(seconds, offset_hours).alias("day"), F.explode(F.array(some, *made)).alias("fact")).where("fact IS NOT NULL").select("day", "fact.*")

    ts = F.col("ts")
    found = reduce(DataFrame.unionByName, [
        facts("behaviors", "behavior", ts, [("page_views", "pv", "seq"), ("visitors", "pv", "user_id"), ("buyers", "buy", "user_id")]),
        facts("ad_clicks", "seq", ts, [("ad_clicks", None, "seq")]),
        facts("order_events", "event_type", ts, [("orders_created", "create", "order_id"), ("orders_paid", "pay", "order_id")]),
        facts("marketing_events", "behavior", F.floor(ts / 1000), [("installs", "install", "seq")]),
    ])
    rows = spread(found, found.columns, found.count()).distinct()
    return rows.groupBy("day").agg(*(F.count_if(F.col("measure") == k).alias(n) for k, n in enumerate(names)))


SHOP_DAILY_REPORT_SQL = """
WITH b AS (SELECT DISTINCT seq, user_id, behavior, CAST(to_timestamp(ts + 28800) AS DATE) AS day FROM behaviors),
a AS (SELECT DISTINCT seq, CAST(to_timestamp(ts + 28800) AS DATE) AS day FROM ad_clicks),
o AS (SELECT DISTINCT seq, order_id, event_type, CAST(to_timestamp(ts + 28800) AS DATE) AS day FROM order_events),
m AS (SELECT DISTINCT seq, behavior, CAST(to_timestamp(ts // 1000 + 28800) AS DATE) AS day FROM marketing_events),
d AS (SELECT day FROM b UNION SELECT day FROM a UNION SELECT day FROM o UNION SELECT day FROM m)
SELECT day, (SELECT count(*) FROM b WHERE b.day = d.day AND behavior = 'pv') AS page_views,
       (SELECT count(DISTINCT user_id) FROM b WHERE b.day = d.day AND behavior = 'pv') AS visitors,
       (SELECT count(DISTINCT user_id) FROM b WHERE b.day = d.day AND behavior = 'buy') AS buyers,
       (SELECT count(*) FROM a WHERE a.day = d.day) AS ad_clicks,
       (SELECT count(DISTINCT order_id) FROM o WHERE o.day = d.day AND event_type = 'create') AS orders_created,
       (SELECT count(DISTINCT order_id) FROM o WHERE o.day = d.day AND event_type = 'pay') AS orders_paid,
       (SELECT count(*) FROM m WHERE m.day = d.day AND behavior = 'install') AS installs
FROM d
"""


def shop_visits(spark: SparkSession, tables_dir: str, gap: int = 1800, rows_per_bucket: int = RPB) -> DataFrame:
    """Visits of each user, ended by more than ``gap`` seconds of silence, and how far they led towards a purchase."""
    rows = read_table(spark, tables_dir, "behaviors").select("seq", "user_id", "item_id", "behavior", "ts")
    numbered = session_numbers(rows, ["user_id"], "ts", F.lit(gap).cast("long"), rows_per_bucket=rows_per_bucket, ranges=True)
    visit, n = ["user_id", "_session"], rows.count()

    def merged(parts: DataFrame, by: list[str], items: Column) -> DataFrame:
        return parts.groupBy(*by).agg(
            F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("events").alias("events"), items.alias("items"),
            F.max("entry_item_id").alias("entry_item_id"), F.max("bought").alias("bought"), F.max("carted").alias("carted"))

    # Before the next shuffle a visit is one row. Only visits of users split over tasks keep a row for each item, as an item
    # may come in several parts; those meet by item first, so that a crawler's endless visit is not read by one task.
    place, item = [*visit, "_hot", "_bucket"], F.col("item_id")
    other = F.coalesce(item != F.lag(item).over(Window.partitionBy(*place).orderBy(item)), item.isNotNull())
    parts = numbered.withColumns({"other": other, "part": F.when(F.col("_hot"), item)}).groupBy(*place, "part").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("events"), F.count_if("other").alias("items"),
        F.max(F.when(F.col("_new") == 1, item)).alias("entry_item_id"), F.max(F.col("behavior") == "buy").alias("bought"), F.max(F.col("behavior") == "cart").alias("carted"))
    parts = merged(spread(parts, [*visit, "part"], n), [*visit, "part"], F.max("items"))
    outcome = F.when(F.col("bought"), "bought").when(F.col("carted"), "carted").otherwise("browsed")
    return merged(spread(parts, visit, n), visit, F.sum("items")).select("user_id", "start_ts", "end_ts", "events", "items", "entry_item_id", outcome.alias("outcome"))


SHOP_VISITS_SQL = """
WITH d AS (SELECT DISTINCT seq, user_id, item_id, behavior, ts FROM behaviors),
s AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= 1800 THEN 0 ELSE 1 END AS fresh FROM d WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
v AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit FROM s)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events, count(DISTINCT item_id) AS items,
       first(item_id ORDER BY ts, seq) AS entry_item_id,
       CASE WHEN coalesce(bool_or(behavior = 'buy'), false) THEN 'bought' WHEN coalesce(bool_or(behavior = 'cart'), false) THEN 'carted' ELSE 'browsed' END AS outcome
FROM v GROUP BY user_id, visit
"""


def ad_performance(spark: SparkSession, tables_dir: str, within: int = 86400, rows_per_bucket: int = RPB) -> DataFrame:
    """Clicks and users of each ad, and the purchases credited to it: those up to ``within`` seconds after a user's latest click."""
    clicks = feed(spark, tables_dir, "ad_clicks", "user_id", "ad_id", "ts")
    purchases = read_table(spark, tables_dir, "behaviors").where("behavior = 'buy'").select("seq", "user_id", "ts").distinct()
    # At equal times clicks come first.
    rows = clicks.withColumn("bought", F.lit(False)).unionByName(purchases.withColumn("bought", F.lit(True)), allowMissingColumns=True)
    click = F.when(~F.col("bought"), F.struct("ts", "seq", "ad_id"))
    seen = finish(running(rows, ["user_id"], ["ts", "bought", "seq"], [Running("click", "max_struct", click)], rows_per_bucket, dedup_col=None))
    credited = seen.where(F.col("bought") & (F.col("ts") - F.col("click.ts") <= within)).select(F.col("click.ad_id").alias("ad_id"), F.lit(None).cast("long").alias("user_id"), F.lit(1).alias("purchase"))
    per_user = clicks.groupBy("ad_id", "user_id").agg(F.count("*").alias("clicks"))
    both = per_user.unionByName(credited.groupBy("ad_id", "user_id").agg(F.count("*").alias("purchases")), allowMissingColumns=True)
    return both.groupBy("ad_id").agg(F.sum("clicks").alias("clicks"), F.count("user_id").alias("users"), F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchases"))


AD_PERFORMANCE_SQL = """
WITH c AS (SELECT DISTINCT seq, user_id, ad_id, ts FROM ad_clicks),
b AS (SELECT DISTINCT seq, user_id, ts FROM behaviors WHERE behavior = 'buy'),
p AS (SELECT b.seq, arg_max(c.ad_id, (c.ts, c.seq)) AS ad_id FROM b JOIN c ON b.user_id = c.user_id AND b.ts - c.ts BETWEEN 0 AND 86400 GROUP BY b.seq)
SELECT ad_id, count(*) AS clicks, count(DISTINCT user_id) AS users, (SELECT count(*) FROM p WHERE p.ad_id = c.ad_id) AS purchases FROM c GROUP BY ad_id
"""


def payment_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments without a receipt and receipts without a payment, matched on ``tx_id``."""
    pays = read_table(spark, tables_dir, "order_events").where("event_type = 'pay'").select("seq", "tx_id", "order_id", "ts").distinct()
    receipts = feed(spark, tables_dir, "receipts", "tx_id", "pay_channel", "ts")

    def unmatched(rows: DataFrame, others: DataFrame, kind: str) -> DataFrame:
        known = others.where("tx_id <> ''").select("tx_id").distinct()
        return rows.join(known, "tx_id", "left_anti").withColumn("kind", F.lit(kind))

    gaps = unmatched(pays, receipts, "no_receipt").unionByName(unmatched(receipts, pays, "no_pay"), allowMissingColumns=True)
    return gaps.select("kind", "seq", "tx_id", "order_id", "pay_channel", "ts")


PAYMENT_GAPS_SQL = """
WITH p AS (SELECT DISTINCT seq, tx_id, order_id, ts FROM order_events WHERE event_type = 'pay'), r AS (SELECT DISTINCT seq, tx_id, pay_channel, ts FROM receipts)
SELECT 'no_receipt' AS kind, seq, tx_id, order_id, CAST(NULL AS VARCHAR) AS pay_channel, ts FROM p WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.tx_id = p.tx_id AND r.tx_id <> '')
UNION ALL
SELECT 'no_pay', seq, tx_id, NULL, pay_channel, ts FROM r WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.tx_id = r.tx_id AND p.tx_id <> '')
"""


def gauge_hourly_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly history of each gauge's level from the stored readings and the valid records of both sensor topics.

    Invalid records are what :func:`~tidepool.sources.messages.sensor_records` returns second.
    """
    records = read_table(spark, tables_dir, "messages")
    parts = [read_table(spark, tables_dir, "sensor_readings"), *(sensor_records(records, kind)[0] for kind in ("csv", "json"))]
    rows = reduce(DataFrame.unionByName, [p.where("vc IS NOT NULL").select("id", "ts", "vc") for p in parts]).distinct()
    hourly = rows.groupBy("id", F.floor(F.col("ts") / 3_600_000).alias("hour")).agg(
        F.count("*").alias("n"), F.min("vc").alias("min_vc"), F.max("vc").alias("max_vc"), F.avg("vc").alias("avg_vc"), F.max_by("vc", F.struct("ts", "vc")).alias("last_vc"))
    return hourly.select("id", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "n", "min_vc", "max_vc", "avg_vc", "last_vc")


GAUGE_HOURLY_LEVELS_SQL = f"""
WITH {VALID_CSV_SQL}, {VALID_JSON_SQL}, a AS (SELECT id, ts, vc FROM sensor_readings WHERE vc IS NOT NULL UNION SELECT id, ts, vc FROM cv UNION SELECT id, ts, vc FROM jv)
SELECT id, make_timestamp(ts // 3600000 * 3600000000) AS hour_start, count(*) AS n, min(vc) AS min_vc, max(vc) AS max_vc, avg(vc) AS avg_vc,
       CAST(arg_max(vc, (ts, vc)) AS INTEGER) AS last_vc
FROM a GROUP BY 1, 2
"""


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers of each category who viewed an item, then put it in the cart, then bought it.

    Each step keeps one row for a shopper and an item, so the next one joins on a table without repeated keys.
    """
    rows = read_table(spark, tables_dir, "behaviors").where("behavior IN ('pv', 'cart', 'buy')").select("user_id", "item_id", "category_id", "behavior", F.struct("ts", "seq").alias("at"))
    keys = ["user_id", "item_id"]
    found = rows.where("behavior = 'pv'").groupBy(*keys).agg(F.min("at").alias("viewed"), F.min_by("category_id", "at").alias("category_id"))
    for kind, before, name in (("cart", "viewed", "carted"), ("buy", "carted", "bought")):
        first = rows.where(F.col("behavior") == kind).select(*keys, "at").join(found.select(*keys, before), keys).where(F.col("at") > F.col(before)).groupBy(*keys).agg(F.min("at").alias(name))
        found = found.join(first, keys, "left")
    return found.groupBy("category_id").agg(*(F.count(c).alias(c) for c in ("viewed", "carted", "bought")))


PURCHASE_FUNNEL_SQL = """
WITH d AS (SELECT DISTINCT seq, user_id, item_id, category_id, behavior, ts FROM behaviors),
v AS (SELECT user_id, item_id, min((ts, seq)) AS at, arg_min(coalesce(category_id, -1), (ts, seq)) AS category_id FROM d WHERE behavior = 'pv' GROUP BY ALL),
c AS (SELECT user_id, item_id, min((d.ts, d.seq)) AS at FROM d JOIN v USING (user_id, item_id) WHERE behavior = 'cart' AND (d.ts, d.seq) > v.at GROUP BY ALL),
b AS (SELECT user_id, item_id, min((d.ts, d.seq)) AS at FROM d JOIN c USING (user_id, item_id) WHERE behavior = 'buy' AND (d.ts, d.seq) > c.at GROUP BY ALL)
SELECT nullif(v.category_id, -1) AS category_id, count(*) AS viewed, count(c.at) AS carted, count(b.at) AS bought
FROM v LEFT JOIN c USING (user_id, item_id) LEFT JOIN b USING (user_id, item_id) GROUP BY 1
"""


def next_items(spark: SparkSession, tables_dir: str, within: int = 1800, n: int = 5, rows_per_bucket: int = RPB) -> DataFrame:
    """The ``n`` items that shoppers most often look at next, for every item."""
    views = read_table(spark, tables_dir, "behaviors").where("behavior = 'pv'").select("seq", "user_id", "item_id", "ts")
    seen = finish(neighbors(views, ["user_id"], ["ts", "seq"], ["item_id", "ts"], before=0, after=1, rows_per_bucket=rows_per_bucket))
    after = F.try_element_at("_next", F.lit(1))
    pair, total = ["item_id", "next_item_id"], views.count()
    found = seen.where((after["ts"] - F.col("ts") <= within) & (after["item_id"] != F.col("item_id"))).select("item_id", after["item_id"].alias("next_item_id"))
    # Pairs are counted before an item's pairs meet in one task to be ranked.
    steps = spread(spread(found, pair, total).groupBy(*pair).agg(F.count("*").alias("steps")), ["item_id"], total)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("steps"), "next_item_id"))
    return steps.withColumn("rank", rank).where(F.col("rank") <= n).select("item_id", "rank", "next_item_id", "steps")


NEXT_ITEMS_SQL = """
WITH d AS (SELECT DISTINCT seq, user_id, item_id, ts FROM behaviors WHERE behavior = 'pv'),
s AS (SELECT item_id, ts, lead(item_id) OVER w AS next_item_id, lead(ts) OVER w AS next_ts FROM d WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
c AS (SELECT item_id, next_item_id, count(*) AS steps FROM s WHERE next_ts - ts <= 1800 AND next_item_id <> item_id GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY steps DESC, next_item_id) AS INTEGER) AS rank, next_item_id, steps FROM c QUALIFY rank <= 5
"""


def visitor_retention(spark: SparkSession, tables_dir: str, offset_hours: int = 8) -> DataFrame:
    """How many of the visitors who first came on a day came on each later day."""
    days = read_table(spark, tables_dir, "behaviors").where("behavior = 'pv'").select("user_id", local_date(F.col("ts"), offset_hours).alias("day")).distinct()
    # A user has one row a day here, so a user's days are few.
    first = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    return first.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count("*").alias("visitors"))


VISITOR_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(to_timestamp(ts + 28800) AS DATE) AS day FROM behaviors WHERE behavior = 'pv'),
f AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM d)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS visitors FROM f GROUP BY ALL
"""


def server_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, clients, failures and bytes of the web server per hour; bad lines are what :func:`split_access_log` returns second."""
    good, _ = split_access_log(read_table(spark, tables_dir, "access_log"))
    rows = good.select("seq", "ip", F.floor(F.unix_seconds("event_time") / 3600).alias("hour"), "status", "bytes").distinct()
    sent = F.when(F.col("bytes").rlike(r"^[0-9]{1,15}\z"), F.col("bytes").try_cast("long"))
    # Clients are counted from one row for each hour and address.
    per = rows.groupBy("hour", "ip").agg(
        F.count("*").alias("requests"), F.count_if(F.col("status") == "404").alias("not_found"), F.count_if(F.col("status").rlike(r"^5[0-9]{2}\z")).alias("server_errors"), F.sum(sent).alias("bytes_sent"))
    return per.groupBy("hour").agg(
        F.sum("requests").alias("requests"), F.count("ip").alias("clients"), F.sum("not_found").alias("not_found"), F.sum("server_errors").alias("server_errors"), F.coalesce(F.sum("bytes_sent"), F.lit(0)).alias("bytes_sent"),
    ).select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "requests", "clients", "not_found", "server_errors", "bytes_sent")


SERVER_HEALTH_SQL = """
WITH d AS (SELECT DISTINCT seq, string_split(rtrim(line, ' '), ' ') AS f FROM access_log),
g AS (SELECT f, date_trunc('hour', CAST(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS TIMESTAMP)) AS hour_start FROM d WHERE len(f) >= 7 AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL)
SELECT hour_start, count(*) AS requests, count(DISTINCT f[1]) AS clients, count(*) FILTER (f[8] = '404') AS not_found,
       count(*) FILTER (regexp_full_match(f[8], '5[0-9][0-9]')) AS server_errors,
       CAST(coalesce(sum(CAST(f[9] AS BIGINT)) FILTER (regexp_full_match(f[9], '[0-9]{1,15}')), 0) AS BIGINT) AS bytes_sent
FROM g GROUP BY hour_start
"""


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line for each user over shop, ads, logins and app."""
    behaviors = read_table(spark, tables_dir, "behaviors").select("seq", "user_id", "category_id", "behavior", "ts").distinct()
    # One row for each user and category; the category with most page views wins, the smallest of several.
    shop = behaviors.groupBy("user_id", "category_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count_if(F.col("behavior") == "pv").alias("page_views"), F.count_if(F.col("behavior") == "buy").alias("purchases"))
    liked = F.when((F.col("page_views") > 0) & F.col("category_id").isNotNull(), F.struct("page_views", -F.col("category_id")))
    parts = [shop.select("*", liked.alias("liked"))]
    for name, columns, measure in (("ad_clicks", ["ad_id"], {"ad_clicks": F.count("*")}), ("logins", ["event_type"], {"failed_logins": F.count_if(F.col("event_type") == "fail")})):
        parts.append(feed(spark, tables_dir, name, "user_id", "ts", *columns).groupBy("user_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), *(v.alias(k) for k, v in measure.items())))
    installed = F.min(F.when(F.col("behavior") == "install", F.struct("ts", "seq", "channel")))
    app = read_table(spark, tables_dir, "marketing_events").groupBy("user_id").agg(F.floor(F.min("ts") / 1000).alias("first_ts"), F.floor(F.max("ts") / 1000).alias("last_ts"), installed.getField("channel").alias("install_channel"))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*parts, app])
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return rows.groupBy("user_id").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), total("page_views"), total("purchases"),
        (-F.max("liked").getField("col2")).alias("top_category"), total("ad_clicks"), total("failed_logins"), F.max("install_channel").alias("install_channel"))


USER_PROFILES_SQL = """
WITH b AS (SELECT DISTINCT seq, user_id, category_id, behavior, ts FROM behaviors), a AS (SELECT DISTINCT seq, user_id, ts FROM ad_clicks),
l AS (SELECT DISTINCT seq, user_id, event_type, ts FROM logins), m AS (SELECT DISTINCT seq, user_id, behavior, channel, ts FROM marketing_events),
u AS (SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts FROM (SELECT user_id, ts FROM b UNION ALL SELECT user_id, ts FROM a UNION ALL SELECT user_id, ts FROM l UNION ALL SELECT user_id, ts // 1000 FROM m) GROUP BY user_id),
c AS (SELECT user_id, category_id, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) AS place FROM b WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY user_id, category_id),
s AS (SELECT user_id, count(*) FILTER (behavior = 'pv') AS page_views, count(*) FILTER (behavior = 'buy') AS purchases FROM b GROUP BY user_id),
i AS (SELECT user_id, channel, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS place FROM m WHERE behavior = 'install')
SELECT u.user_id, first_ts, last_ts, coalesce(page_views, 0) AS page_views, coalesce(purchases, 0) AS purchases, c.category_id AS top_category,
       (SELECT count(*) FROM a WHERE a.user_id = u.user_id) AS ad_clicks, (SELECT count(*) FROM l WHERE l.user_id = u.user_id AND event_type = 'fail') AS failed_logins, i.channel AS install_channel
FROM u LEFT JOIN s ON s.user_id = u.user_id LEFT JOIN c ON c.user_id = u.user_id AND c.place = 1 LEFT JOIN i ON i.user_id = u.user_id AND i.place = 1
"""
