"""Keep one row per key under a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first under ``order``; null key values form one key.

    Expressed as ``row_number() = 1`` so Spark plans a partial per-key limit
    before the shuffle: repeated copies of a key are dropped map-side and only
    survivors cross the network. The shuffle is on the whole key, so one hot
    value of a single key column (a benchmark ticker in every landing file)
    still spreads over many tasks.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def desc_nulls_last(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in cols]
