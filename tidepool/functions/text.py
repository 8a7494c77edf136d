"""Word splitting shared by the text jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(line: Column) -> Column:
    """Pieces of ``line`` split on the space character U+0020, empty pieces dropped.

    Words keep their case, punctuation, tabs and any other characters exactly as written.
    """
    return F.filter(F.split(line, " "), lambda w: w != F.lit(""))
