"""User-function extension points, and the native expressions the jobs use instead.

Jobs prefer native expressions (they stay inside generated code). The Arrow-based user functions
here are for callers who need their own logic: a scalar function, a table function that emits rows,
and a grouped aggregate.
"""

from __future__ import annotations

import functools

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf


def sum_of_args(*cols: Column) -> Column:
    """Aggregate adding every argument of every row, as a double; NULL arguments add nothing."""
    total = None
    for c in cols:
        term = F.coalesce(c.cast("double"), F.lit(0.0))
        total = term if total is None else total + term
    return F.sum(total).cast("double")


def _variadic_sum(*values: pd.Series) -> float:
    return float(sum(v.fillna(0).astype("float64").sum() for v in values))


def _upper(s: pd.Series) -> pd.Series:
    return s.str.upper()


@functools.cache
def variadic_sum_udaf():
    """Grouped-aggregate form of :func:`sum_of_args` for use in ``groupBy().agg`` or SQL."""
    return pandas_udf(_variadic_sum, "double", functionType=None)


@functools.cache
def upper_udf():
    """Scalar function: upper case by the full Unicode mapping (``ß`` becomes ``SS``)."""
    return pandas_udf(_upper, "string")


class WordLengths:
    """Table function: each space-separated word of a line of at least 10 characters, upper-cased,
    with its length; shorter lines give no rows."""

    def eval(self, line: str | None, min_chars: int = 10):
        if line is None or len(line) < min_chars:
            return
        pos = 0
        for piece in line.split(" "):
            if piece:
                pos += 1
                yield pos, piece.upper(), len(piece)


@functools.cache
def word_lengths_udtf():
    """:class:`WordLengths` as a table function usable in lateral joins."""
    return udtf(WordLengths, returnType="pos: int, word_upper: string, len: int")


def register_functions(spark: SparkSession) -> None:
    """Make the functions callable by name from SQL."""
    spark.udf.register("upper_udf", upper_udf())
    spark.udf.register("variadic_sum", variadic_sum_udaf())
    spark.udtf.register("word_lengths", word_lengths_udtf())
