"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node of each node's component.

    ``links`` has long columns ``src`` and ``dst``; direction, repeats and self links don't matter.
    Returns ``node``, ``root`` for every node that isn't itself the smallest of its component.
    Each pass links the neighbours of every node to the smallest of them, first the larger ones,
    then the smaller ones, until only stars remain; passes grow with the logarithm of the longest
    chain. Every pass is written to the shared checkpoint folder, which cuts the lineage.
    """
    checkpoint_root(links.sparkSession)
    high, low = F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    edges = links.where("src <> dst").select(high, low).distinct().checkpoint()
    before, now = None, _digest(edges)
    while now[0] and now != before:
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.min("dst").alias("m")).select("src", F.least("src", "m").alias("m"))
        large = both.where("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        large = large.unionByName(edges.join(least, "src").select("src", F.col("m").alias("dst"))).where("src <> dst").distinct()
        least = large.groupBy("src").agg(F.min("dst").alias("m"))
        small = large.join(least, "src")
        edges = (
            small.select(F.col("dst").alias("src"), F.col("m").alias("dst"))
            .unionByName(least.select("src", F.col("m").alias("dst")))
            .where("src <> dst")
            .distinct()
            .checkpoint()
        )
        before, now = now, _digest(edges)
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("root"))
