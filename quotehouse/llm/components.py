"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotehouse.llm.tables import stored


def _state(links: DataFrame) -> tuple[int, int]:
    """Number of links and an order-free digest of them."""
    row = links.agg(F.count("*").alias("n"),
                    F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("digest")).first()
    return row["n"], int(row["digest"] or 0)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for nodes in ``links``.

    ``links`` has two long columns ``a`` and ``b``. In each turn every node passes its
    smallest neighbour to its larger ones, then to its smaller ones; after a few turns
    only links from a node to its root remain. Minima are taken before the shuffle and
    no list of neighbours is ever built, so a node with very many links is harmless.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        # Larger neighbours now hang on the smallest node next to them.
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        large = stored(large.where("a <> b").distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"),
                                                    F.col("low").alias("b")))).alias("link"))
                 .select("link.*"))
        links = stored(small.where("a <> b").distinct(), "links")
        previous, state = state, _state(links)
        if state == previous:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
