"""Global order positions computed without moving all rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.small import broadcast_if_small


def global_rank(df: DataFrame, order_col: str, name: str = "rank", buckets: int = 4096) -> DataFrame:
    """Number rows 1, 2, ... by ``order_col`` (unique, non-NULL) over the whole DataFrame.

    Rows are cut into ``buckets`` equal ranges of the order value; each range is numbered inside its
    own task, and a prefix sum over the per-range counts (one row per range) supplies the offset.
    """
    stats = df.select(F.struct(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"))).scalar()
    lo, hi = stats["lo"], stats["hi"]
    width = F.greatest(F.lit(1), F.ceil((hi - lo + 1) / F.lit(buckets))).cast("long")
    b = df.withColumn("_rb", F.floor((F.col(order_col) - lo) / width).cast("long"))
    counts = b.groupBy("_rb").agg(F.count(F.lit(1)).alias("_cnt"))
    prefix = counts.select(
        "_rb",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    ranked = b.withColumn("_in", F.row_number().over(Window.partitionBy("_rb").orderBy(order_col)))
    out = ranked.join(broadcast_if_small(prefix, buckets + 1), "_rb")
    return out.withColumn(name, (F.col("_off") + F.col("_in")).cast("long")).drop("_rb", "_off", "_in")
