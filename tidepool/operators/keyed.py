"""Skew-aware keyed scans: running aggregates and neighbour rows per key.

A running aggregate over ``Window.partitionBy(key).orderBy(seq)`` puts every row of a key into one
task, so one hot key (a crawler, a busy gauge) can hold a third of the data in a single task.
These helpers split such keys first:

1. ``split_hot_keys`` reads a thin sample of rows, chosen by their hash, so it is the same whenever it is
   read again. Keys with more than about ``rows_per_bucket`` rows are cut into consecutive ranges of
   their order column that hold about that many rows each, however uneven the values are. Other keys
   stay whole in bucket 0. The ranges number at most about ``total_rows / rows_per_bucket``, which bounds
   the broadcast table of hot keys.
2. Window functions run per ``(key, bucket)``, which spreads a hot key over many tasks.
3. For hot keys only, a per-bucket summary is combined over earlier buckets (a small table with one
   row per hot bucket) and merged into each row.

Rows that repeat a ``seq`` are equal in every column, so they fall into the same bucket and are
dropped inside the same shuffle, with no shuffle of their own.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
ALL = "_all"
DEFAULT_ROWS_PER_BUCKET = 1 << 20
#: Sampled rows that stand for a full range: enough to keep ranges below twice their target.
SAMPLED_PER_BUCKET = 256
#: Rows of a scan that one task sorts on average; its memory follows from them.
ROWS_PER_TASK = 1 << 19


def _cols(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def same_input(b: DataFrame) -> Column:
    """An aggregate touching every input column, for side branches of a scan.

    Side tables (carries, edges) read the same shuffled rows as the main branch. When both
    branches read the same columns, Spark recognises the shuffle as one and runs it once. The side
    table keeps only groups where this value is present (all of them), so it is never pruned.
    """
    return F.max(F.xxhash64(*[F.col(c) for c in b.columns])).alias("_same_input")


def join_carry(rows: DataFrame, carry: DataFrame, part: Sequence[str]) -> DataFrame:
    """Left-join a per-bucket carry table (broadcast) onto the rows by ``part``.

    The condition is null-safe, so the optimizer infers no extra filter for the carry's own
    branch; both branches then read the very same shuffle, which Spark plans once and reuses.
    """
    part = [k for k in part if k != ALL]
    c = carry.select(*[F.col(k).alias(f"_k_{k}") for k in part], *[x for x in carry.columns if x not in part and x != ALL])
    cond = None
    for k in part:
        term = rows[k].eqNullSafe(c[f"_k_{k}"])
        cond = term if cond is None else cond & term
    return rows.join(F.broadcast(c), cond, "left").drop(*[f"_k_{k}" for k in part])


def split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    halo: int = 0,
) -> DataFrame:
    """Add ``_bucket``: 0 for ordinary keys, a range number of ``order_col`` for hot keys.

    Equal values of ``order_col`` always share a bucket, so ties stay together. With ``halo > 0``,
    a hot row whose order value lies within ``halo`` of the next bucket's start is also copied into
    that bucket with ``_ctx`` true, so range frames reaching ``halo`` back see it there; buckets
    then start at multiples of ``halo``.
    """
    keys = _cols(keys)
    sample, step = _sample(df, keys, order_col, rows_per_bucket)
    place = F.row_number().over(Window.partitionBy(*([] if keys == [ALL] else keys)).orderBy("_at")) - 1
    start = F.col("_at") + F.pmod(-F.col("_at"), F.lit(halo)) if halo else F.col("_at")
    starts = sample.withColumn("_place", place).where((F.col("_place") > 0) & (F.col("_place") % step == 0))
    found = F.sort_array(F.collect_set(start.cast("long")))
    if keys == [ALL]:
        # One scalar subquery, no join.
        return _assign_buckets(df.withColumn("_starts", starts.select(found).scalar()), order_col, halo)
    hot = starts.groupBy(*keys).agg(found.alias("_starts"))
    # One start per range, about total_rows / rows_per_bucket in all.
    return _assign_buckets(df.join(F.broadcast(hot), keys, "left"), order_col, halo)


def _sample(df: DataFrame, keys: list[str], order_col: str, rows_per_bucket: int) -> tuple[DataFrame, int]:
    """Keys and order values (``_at``) of a share of the rows, and how many of them stand for a full range."""
    every = max(1, rows_per_bucket // SAMPLED_PER_BUCKET)
    rows = df.where(F.col(order_col).isNotNull())
    if every > 1:
        rows = rows.where(F.pmod(F.xxhash64(*df.columns), F.lit(every)) == 0)
    return rows.select(*keys, F.col(order_col).cast("long").alias("_at")), max(1, rows_per_bucket // every)


def _assign_buckets(out: DataFrame, order_col: str, halo: int) -> DataFrame:
    """Number of range starts (``_starts``, ascending) up to the order value, with halo copies; 0 for keys not split."""
    hot = F.coalesce(F.size("_starts") > 0, F.lit(False)) & F.col("_starts").isNotNull()
    # Binary search: halving steps from the largest power of two within the number of starts.
    steps = F.transform(F.sequence(F.floor(F.log2(F.size("_starts"))).cast("int"), F.lit(0)), lambda k: F.pow(F.lit(2), k).cast("int"))
    bucket = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.try_element_at("_starts", at + step) <= F.col(order_col), at + step).otherwise(at))
    out = out.withColumn(BUCKET, F.when(hot, bucket).otherwise(F.lit(0)).cast("long")).withColumn("_hot", hot)
    if halo:
        next_start = F.try_element_at("_starts", (F.col(BUCKET) + 1).cast("int"))
        copy = F.col("_hot") & (F.col(order_col) >= next_start - F.lit(halo))
        here = F.struct(F.col(BUCKET).alias("b"), F.lit(False).alias("c"))
        there = F.struct((F.col(BUCKET) + 1).alias("b"), F.lit(True).alias("c"))
        out = out.withColumn("_bc", F.explode(F.when(copy, F.array(here, there)).otherwise(F.array(here))))
        out = out.withColumn(BUCKET, F.col("_bc.b")).withColumn("_ctx", F.col("_bc.c")).drop("_bc")
    else:
        out = out.withColumn("_ctx", F.lit(False))
    return out.drop("_starts")


def key_cols(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Keys to scan by; no keys means one global scan, keyed by a constant."""
    keys = _cols(keys)
    if keys:
        return df, keys
    return df.withColumn(ALL, F.lit(0)), [ALL]


def spread(df: DataFrame, by: Sequence[str], rows: int) -> DataFrame:
    """Shuffle ``rows`` rows by the columns ``by`` so that the tasks grow in number with the rows, not in size.

    Adaptive execution would merge the partitions of a large scan again, so their number is given; it sizes small scans.
    """
    if rows <= ROWS_PER_TASK:
        return df.repartition(*by)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, -(-rows // ROWS_PER_TASK)), *by)


def bucketed(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    rows_per_bucket: int,
    dedup_col: str | Sequence[str] | None = "seq",
    halo: int = 0,
) -> DataFrame:
    """Split hot keys, shuffle once on ``(keys, _bucket)`` and drop repeated ``dedup_col`` there.

    With no keys the whole input is one key, which is split by ranges of ``order_col`` as soon as
    it exceeds ``rows_per_bucket`` rows: a global scan in parallel ranges.
    """
    df, keys = key_cols(df, keys)
    out = spread(split_hot_keys(df, keys, order_col, rows_per_bucket, halo), [*keys, BUCKET], df.count())
    if dedup_col:
        # Repeats are equal in every column, so a distinct over all of them drops them; it is a
        # hash aggregate on the partitioning already in place (no extra shuffle, no sort).
        out = out.distinct()
    return out


@dataclass
class Running:
    """One running aggregate.

    kind: ``sum``, ``count``, ``min``, ``max`` (of a value); ``first``/``last`` (value of the first row
    or of the latest row in the frame, NULLs included); ``max_struct``/``min_struct`` (extreme of a
    struct, NULL structs skipped, which gives ``max_by`` with any tie rule encoded in the struct);
    ``set`` (sorted distinct non-NULL values).
    exclusive: the frame ends at the previous row instead of the current one.
    """

    name: str
    kind: str
    expr: Column
    exclusive: bool = False


_ROW_AGG = {
    "sum": F.sum,
    "count": F.count,
    "min": F.min,
    "max": F.max,
    "max_struct": F.max,
    "min_struct": F.min,
}


def _merge(kind: str, carry: Column, row: Column) -> Column:
    if kind in ("sum", "count"):
        return F.when(carry.isNull(), row).when(row.isNull(), carry).otherwise(carry + row)
    if kind in ("min", "min_struct"):
        return F.least(carry, row)
    if kind in ("max", "max_struct"):
        return F.greatest(carry, row)
    if kind == "first":
        return F.when(carry.isNotNull(), carry["v"]).otherwise(row)
    if kind == "last":
        return row
    raise ValueError(kind)


def _set_carry(b: DataFrame, keys: list[str], hot_buckets: DataFrame, a: Running) -> DataFrame:
    """Distinct values seen in earlier buckets, per hot bucket.

    Each value is placed at the first bucket holding it; a range frame over bucket numbers then
    gathers, for every bucket, the values first seen before it. Work grows with buckets plus
    distinct values, not with their product.
    """
    part = [*keys, BUCKET]
    firsts = (
        b.where(F.col("_hot") & a.expr.isNotNull())
        .withColumn("_v", a.expr)
        .groupBy(*keys, "_v")
        .agg(F.min(BUCKET).alias(BUCKET), same_input(b))
        .where(F.col("_same_input").isNotNull())
        .drop("_same_input")
    )
    marks = hot_buckets.withColumn("_v", F.lit(None).cast(firsts.schema["_v"].dataType))
    both = firsts.select(*part, "_v").unionByName(marks)
    w = Window.partitionBy(*keys).orderBy(BUCKET).rangeBetween(Window.unboundedPreceding, -1)
    return both.select(*part, F.collect_set("_v").over(w).alias(f"_c_{a.name}")).groupBy(*part).agg(
        F.first(f"_c_{a.name}").alias(f"_c_{a.name}")
    )


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Sequence[Running],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    dedup_col: str | Sequence[str] | None = "seq",
    prepared: bool = False,
    frame: str = "rows",
) -> DataFrame:
    """Running aggregates per key in ``order``, exact for any key size.

    ``order`` must order a key's rows totally (for example ``seq``, or ``ts, seq``); its first
    column decides the buckets. With ``frame="range"`` the frame runs up to all rows with the same
    first order value (ties share one result). ``prepared`` means ``df`` already went through
    :func:`bucketed` with the same keys and first order column. No keys means one global scan.
    """
    order = _cols(order)
    if not prepared:
        df = bucketed(df, keys, order[0], rows_per_bucket, dedup_col)
    keys = _cols(keys) or [ALL]
    b = df.where(~F.col("_ctx"))
    part = [*keys, BUCKET]
    if frame == "range":
        w_inc = Window.partitionBy(*part).orderBy(order[0]).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        w_inc = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_exc = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    rows = b.withColumn("_first_in_bucket", F.row_number().over(Window.partitionBy(*part).orderBy(*order)) == 1)
    for a in aggs:
        w = w_exc if a.exclusive else w_inc
        if a.kind == "first":
            val = F.first(a.expr).over(w)
        elif a.kind == "last":
            val = F.last(a.expr).over(w)
        elif a.kind == "set":
            val = F.collect_set(a.expr).over(w)
        else:
            val = _ROW_AGG[a.kind](a.expr).over(w)
        rows = rows.withColumn(f"_r_{a.name}", val)

    # Per hot bucket: the summary of the whole bucket, then combined over earlier buckets.
    ord_struct = F.struct(*[F.col(c) for c in order])
    summ_exprs = [F.count(F.lit(1)).alias("_s_rows"), same_input(b)]
    for a in aggs:
        if a.kind == "set":
            continue
        if a.kind in ("first", "last"):
            pick = F.min_by if a.kind == "first" else F.max_by
            summ_exprs.append(pick(F.struct(a.expr.alias("v")), ord_struct).alias(f"_s_{a.name}"))
        else:
            summ_exprs.append(_ROW_AGG[a.kind](a.expr).alias(f"_s_{a.name}"))
    summary = b.where(F.col("_hot")).groupBy(*part).agg(*summ_exprs).where(F.col("_same_input").isNotNull())
    wb = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for a in aggs:
        if a.kind == "set":
            continue
        s = F.col(f"_s_{a.name}")
        if a.kind == "first":
            c = F.first(s).over(wb)
        elif a.kind == "last":
            c = F.last(s).over(wb)
        elif a.kind in ("sum", "count"):
            c = F.sum(s).over(wb)
        else:
            c = _ROW_AGG[a.kind](s).over(wb)
        carry_cols.append(c.alias(f"_c_{a.name}"))
    carry = summary.select(*part, *carry_cols)
    for a in aggs:
        if a.kind == "set":
            carry = carry.join(_set_carry(b, keys, summary.select(*part), a), part, "left")
    # One row per hot bucket: at most total_rows / rows_per_bucket rows.
    rows = join_carry(rows, carry, part)

    for a in aggs:
        r, c = F.col(f"_r_{a.name}"), F.col(f"_c_{a.name}")
        if a.kind == "last":
            # The previous row inside the bucket, else the last row of the earlier buckets.
            if a.exclusive:
                val = F.when(F.col("_first_in_bucket"), c["v"]).otherwise(r)
            else:
                val = r
        elif a.kind == "first":
            val = _merge("first", c, r)
        elif a.kind == "set":
            val = F.sort_array(F.when(c.isNull(), r).otherwise(F.array_union(c, r)))
        else:
            val = _merge(a.kind, c, r)
        # Only hot buckets have a carry; reading the flag here also keeps both branches of the
        # plan on the same shuffle, which Spark then runs once.
        rows = rows.withColumn(a.name, F.when(F.col("_hot"), val).otherwise(r))
    drop = [f"_r_{a.name}" for a in aggs] + [f"_c_{a.name}" for a in aggs] + ["_first_in_bucket"]
    return rows.drop(*drop)


def finish(df: DataFrame) -> DataFrame:
    """Drop the scan's helper columns and context copies."""
    out = df.where(~F.col("_ctx")) if "_ctx" in df.columns else df
    return out.drop(*[c for c in (BUCKET, "_hot", "_ctx", ALL) if c in out.columns])


def neighbors(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    before: int = 1,
    after: int = 1,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    dedup_col: str | Sequence[str] | None = "seq",
    prepared: bool = False,
) -> DataFrame:
    """Add ``_prev`` (the ``before`` previous rows, nearest last) and ``_next`` (the ``after`` next
    rows, nearest first) of the same key in ``order``, as arrays of ``struct(cols)``.

    Use ``try_element_at(_prev, -k)`` for the k-th previous row and ``try_element_at(_next, k)``
    for the k-th next one. Rows near a hot bucket's edge take their neighbours from the adjacent
    buckets' edge rows, a table of at most ``before + after`` rows per hot bucket.
    """
    order, cols = _cols(order), _cols(cols)
    b = (df if prepared else bucketed(df, keys, order[0], rows_per_bucket, dedup_col)).where(~F.col("_ctx"))
    keys = _cols(keys) or [ALL]
    part = [*keys, BUCKET]
    item = F.struct(*[F.col(c) for c in cols])
    wo = Window.partitionBy(*part).orderBy(*order)
    out = b
    # Offset functions (no frame buffers); missing neighbours are NULL and dropped from the arrays.
    if before:
        prev = F.array(*[F.lag(item, k).over(wo) for k in range(before, 0, -1)])
        out = out.withColumn("_p_in", F.filter(prev, lambda x: x.isNotNull()))
    if after:
        nxt = F.array(*[F.lead(item, k).over(wo) for k in range(1, after + 1)])
        out = out.withColumn("_n_in", F.filter(nxt, lambda x: x.isNotNull()))

    # Edge rows of each hot bucket (first `after`, last `before`), carried to the neighbouring buckets.
    out = out.withColumn("_rn", F.row_number().over(wo)).withColumn(
        "_rd", F.count(F.lit(1)).over(Window.partitionBy(*part)) - F.col("_rn") + 1
    )
    edge_rows = out.where(F.col("_hot") & ((F.col("_rn") <= after) | (F.col("_rd") <= before)))
    edges = edge_rows.groupBy(*part).agg(
        same_input(b),
        F.sort_array(F.collect_list(F.struct(F.col("_rn").alias("rn"), (F.col("_rd") <= before).alias("t"),
                                             (F.col("_rn") <= after).alias("h"), item.alias("v")))).alias("_e")
    )
    edges = edges.where(F.col("_same_input").isNotNull()).select(
        *part,
        F.transform(F.filter("_e", lambda x: x["t"]), lambda x: x["v"]).alias("_tail"),
        F.transform(F.filter("_e", lambda x: x["h"]), lambda x: x["v"]).alias("_head"),
    )
    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    carry = edges.select(
        *part,
        F.flatten(F.collect_list("_tail").over(wb.rowsBetween(-max(before, 1), -1))).alias("_ptail"),
        F.flatten(F.collect_list("_head").over(wb.rowsBetween(1, max(after, 1)))).alias("_nhead"),
    )
    # At most before + after rows per hot bucket.
    out = join_carry(out, carry, part)
    # Only hot buckets have edges to borrow; reading the flag also keeps both branches of the plan
    # on the same shuffle, which Spark then runs once.
    hot = F.col("_hot")
    if before:
        prev_all = F.when(hot & F.col("_ptail").isNotNull(), F.concat(F.col("_ptail"), F.col("_p_in"))).otherwise(F.col("_p_in"))
        out = out.withColumn("_prev", F.slice(prev_all, F.greatest(F.size(prev_all) - before + 1, F.lit(1)), before))
    if after:
        next_all = F.when(hot & F.col("_nhead").isNotNull(), F.concat(F.col("_n_in"), F.col("_nhead"))).otherwise(F.col("_n_in"))
        out = out.withColumn("_next", F.slice(next_all, 1, after))
    return out.drop("_p_in", "_n_in", "_ptail", "_nhead", "_rn", "_rd")
