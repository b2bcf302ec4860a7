"""Connected components of a table of links, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from terrace.llm.text import stored


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(id, component) for every id in the links (a, b); a component is named by its smallest id.

    Each round hangs every id's larger neighbours, then its smaller ones, on the smallest id around it. Trees grow flat in a
    number of rounds that rises with the logarithm of a component's size. Each round is stored in ``folder``.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    edges, before, turn = stored(edges, f"{folder}/0"), None, 0
    mark = lambda t: t.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).head()
    while (now := mark(edges)) != before:
        before, turn = now, turn + 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.union(least).filter("a <> b").distinct(), f"{folder}/{turn}")
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
