"""Row-level transforms: projections, filters, flat maps, keys, routing, labels and unions."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flat_map(df: DataFrame, outputs: Column, name: str, keep: Sequence[str]) -> DataFrame:
    """Zero or more rows per input: ``outputs`` is an array expression (empty or NULL gives none)."""
    return df.select(*keep, F.explode(outputs).alias(name))


def key_by(df: DataFrame, key: Column, name: str = "key", partitions: int | None = None) -> DataFrame:
    """Expose a computed key and bring equal keys into the same partition."""
    keyed = df.withColumn(name, key)
    return keyed.repartition(partitions, name) if partitions else keyed.repartition(name)


def redistribute(df: DataFrame, partitions: int, shuffle: bool = True) -> DataFrame:
    """Spread rows evenly over ``partitions`` (round-robin shuffle), or narrow without a shuffle."""
    return df.repartition(partitions) if shuffle else df.coalesce(partitions)


def route(df: DataFrame, rules: Sequence[tuple[str, Column]], default: str, name: str = "route") -> DataFrame:
    """Tag each row with the first route whose condition holds (NULL conditions do not hold)."""
    expr = None
    for label, cond in rules:
        expr = (F.when(F.coalesce(cond, F.lit(False)), F.lit(label)) if expr is None else expr.when(F.coalesce(cond, F.lit(False)), F.lit(label)))
    return df.withColumn(name, expr.otherwise(F.lit(default)) if expr is not None else F.lit(default))


def split_routes(tagged: DataFrame, labels: Sequence[str], name: str = "route") -> dict[str, DataFrame]:
    """One DataFrame per route of a tagged DataFrame; every row lands in exactly one."""
    return {label: tagged.where(F.col(name) == label) for label in labels}


def select_by_label(df: DataFrame, labels: Column, label: str, name: str = "labels") -> DataFrame:
    """Give rows several labels and keep those carrying ``label``."""
    return df.withColumn(name, labels).where(F.array_contains(F.col(name), label))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Merge any number of same-shaped DataFrames by column name, duplicates kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def connect(left: DataFrame, right: DataFrame, left_side: str, right_side: str, side_col: str = "side") -> DataFrame:
    """Two feeds of different shapes as one tagged feed: each side fills its own columns."""
    return left.withColumn(side_col, F.lit(left_side)).unionByName(right.withColumn(side_col, F.lit(right_side)), allowMissingColumns=True)
