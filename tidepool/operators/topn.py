"""Top-N rankings per event-time window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.lateness import UNIT, keep_on_time, window_cutoffs


def epoch_seconds_to_ts(c: Column) -> Column:
    return F.timestamp_seconds(c)


def windowed_counts(
    all_rows: DataFrame,
    selected: DataFrame,
    key_col: str,
    size: int,
    slide: int,
    delay: int,
    ts_col: str = "ts",
    seq_col: str = "seq",
) -> DataFrame:
    """Count ``selected`` rows per ``(window, key)``, leaving out rows late for the window.

    ``all_rows`` drives lateness (every arrival moves the watermark); ``selected`` are the rows
    counted, already free of repeated ``seq``. Windows are ``size`` long and start every ``slide``
    at multiples of ``slide`` since the epoch. Returns ``(_u, key, n)``; window ``_u`` starts at
    ``_u * slide``.

    A window's cutoff never decreases with its number, so a row that is on time for its earliest
    window is on time for all of them. Such rows are counted per (key, first window, last window)
    before fanning out to their windows; only the rare rows late for some of their windows are
    checked window by window. The fan-out then multiplies groups, not rows.
    """
    from tidepool.operators.lateness import FIRST_SEQ

    ts = F.col(ts_col)
    lo = (F.floor((ts - F.lit(size)) / F.lit(slide)) + 1).cast("long")
    hi = F.floor(ts / F.lit(slide)).cast("long")
    cut = window_cutoffs(all_rows, None, size, slide, delay, ts_col, seq_col)
    rows = selected.select(seq_col, key_col, lo.alias(UNIT), hi.alias("_hi"))
    # One pass, one branch: a row on time for its earliest window becomes a single window range;
    # any other row becomes its windows one by one, each checked against its own cutoff.
    first = rows.join(cut, UNIT, "left")
    whole = F.col(FIRST_SEQ).isNull() | (F.col(FIRST_SEQ) > F.col(seq_col))
    span = F.array(F.struct(F.col(UNIT).alias("a"), F.col("_hi").alias("b")))
    singles = F.transform(F.sequence(F.col(UNIT), F.col("_hi")), lambda u: F.struct(u.alias("a"), u.alias("b")))
    parts = first.select(seq_col, key_col, whole.alias("_whole"), F.explode(F.when(whole, span).otherwise(singles)).alias("_r"))
    check = cut.select(F.col(UNIT).alias("_ca"), F.col(FIRST_SEQ).alias("_cf"))
    checked = parts.join(check, parts["_r.a"] == check["_ca"], "left")
    keep = F.col("_whole") | F.col("_cf").isNull() | (F.col("_cf") > F.col(seq_col))
    ranges = checked.where(keep).groupBy(key_col, F.col("_r.a").alias("_a"), F.col("_r.b").alias("_b")).agg(
        F.count(F.lit(1)).alias("n")
    )
    spread = ranges.select(key_col, F.explode(F.sequence(F.col("_a"), F.col("_b"))).alias(UNIT), "n")
    return spread.groupBy(UNIT, key_col).agg(F.sum("n").alias("n"))


def top_n_per_group(df: DataFrame, group_cols: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows per group by ``order``; ``rank_col`` numbers them from 1.

    ``row_number() <= n`` is planned with a partial top-N before the shuffle, so each task
    sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def sliding_top_n(
    all_rows: DataFrame,
    selected: DataFrame,
    key_col: str,
    size: int,
    slide: int,
    delay: int,
    n: int,
    ts_col: str = "ts",
    seq_col: str = "seq",
) -> DataFrame:
    """Top ``n`` keys by count per sliding event-time window (ties by key ascending).

    Returns ``window_start, window_end, rank, key, count`` with epoch-second windows.
    """
    counts = windowed_counts(all_rows, selected, key_col, size, slide, delay, ts_col, seq_col)
    ranked = top_n_per_group(counts, [UNIT], [F.col("n").desc(), F.col(key_col).asc()], n)
    start = F.col(UNIT) * F.lit(slide)
    return ranked.select(
        epoch_seconds_to_ts(start).alias("window_start"),
        epoch_seconds_to_ts(start + F.lit(size)).alias("window_end"),
        F.col("rank").cast("int").alias("rank"),
        F.col(key_col),
        F.col("n").alias("count"),
    )


def running_top_k(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value_col: str,
    k: int,
    name: str = "top",
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """After each row, the key's ``k`` largest values so far, descending, repeats kept.

    The fold keeps only ``k`` values per key, so it runs as an ordered pass over each partition
    (``sortWithinPartitions`` then ``mapInPandas``) without collecting any group. Hot keys are cut
    into ranges of ``order[0]``; each range starts from the top ``k`` of all earlier ranges, folded
    over a table of ``k`` values per range.
    """
    import pandas as pd
    from pyspark.sql import types as T

    from tidepool.operators.keyed import BUCKET, DEFAULT_ROWS_PER_BUCKET, bucketed, finish

    rpb = rows_per_bucket or DEFAULT_ROWS_PER_BUCKET
    b = bucketed(df.where(F.col(value_col).isNotNull()), keys, order[0], rpb).where(~F.col("_ctx"))
    part = [*keys, BUCKET]
    value_type = df.schema[value_col].dataType

    per_range = (
        b.where(F.col("_hot"))
        .withColumn("_r", F.row_number().over(Window.partitionBy(*part).orderBy(F.col(value_col).desc())))
        .where(F.col("_r") <= k)
        .groupBy(*part)
        .agg(F.sort_array(F.collect_list(value_col), asc=False).alias("_top"))
    )

    def fold_ranges(batches):
        state: dict = {}
        for pdf in batches:
            carries = []
            for key, tops in zip(zip(*[pdf[c] for c in keys]), pdf["_top"]):
                prev = state.get(key, [])
                carries.append(list(prev))
                state[key] = sorted(prev + list(tops), reverse=True)[:k]
            yield pd.DataFrame({**{c: pdf[c] for c in part}, "_carry": carries})

    carry_schema = T.StructType(
        [b.schema[c] for c in part] + [T.StructField("_carry", T.ArrayType(value_type), True)]
    )
    carry = (
        per_range.repartition(*keys)
        .sortWithinPartitions(*part)
        .mapInPandas(fold_ranges, carry_schema)
    )
    rows = b.join(F.broadcast(carry), part, "left").sortWithinPartitions(*part, *order)

    def fold_rows(batches):
        cur_group, top = None, []
        for pdf in batches:
            out = []
            groups = list(zip(*[pdf[c] for c in part]))
            values = pdf[value_col].tolist()
            carries = pdf["_carry"].tolist()
            for g, v, c in zip(groups, values, carries):
                if g != cur_group:
                    cur_group = g
                    top = [] if c is None else list(c)
                top.append(v)
                top.sort(reverse=True)
                del top[k:]
                out.append(list(top))
            res = pdf.drop(columns=["_carry"])
            res[name] = out
            yield res

    out_schema = T.StructType(
        [f for f in rows.schema.fields if f.name != "_carry"] + [T.StructField(name, T.ArrayType(value_type), True)]
    )
    return finish(rows.mapInPandas(fold_rows, out_schema))
