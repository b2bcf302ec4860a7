"""Competition rank over a whole table without funnelling it through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Distinct values per rank bucket aimed for; buckets come from approximate quantiles.
VALUES_PER_BUCKET = 1_000_000
MAX_BUCKETS = 4096


def rank_descending(df: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """``df`` with ``rank_col`` = 1 + rows with a strictly higher non-null ``value``; null for null.

    Ties share a rank and the next rank is skipped. Rows are first reduced to
    distinct values with their counts (a value held by a third of the rows
    becomes one row), the distinct values are cut into quantile buckets, each
    bucket is ranked on its own and shifted by the rows in higher buckets.
    Only the per-bucket totals (at most ``MAX_BUCKETS`` rows) meet in one task.
    """
    v = F.col(value)
    counts = df.where(v.isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    distinct = counts.count()
    buckets = max(1, min(MAX_BUCKETS, distinct // VALUES_PER_BUCKET + 1))
    if buckets > 1:
        from pyspark.ml.feature import Bucketizer

        probs = [i / buckets for i in range(1, buckets)]
        bounds = sorted(set(counts.approxQuantile(value, probs, 0.001)))
        splits = [float("-inf"), *bounds, float("inf")]
        keyed = Bucketizer(splits=splits, inputCol=value, outputCol="__b").transform(
            counts.withColumn(value, v.cast("double"))
        )
    else:
        keyed = counts.withColumn("__b", F.lit(0.0))
    totals = keyed.groupBy("__b").agg(F.sum("__n").alias("__t"))
    above = F.coalesce(
        F.sum("__t").over(Window.orderBy(F.col("__b").desc()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    offsets = totals.select("__b", above.alias("__above"))
    within = F.coalesce(
        F.sum("__n").over(Window.partitionBy("__b").orderBy(v.desc()).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    ranked = keyed.join(offsets, "__b").select(value, (F.col("__above") + within + 1).cast("int").alias(rank_col))
    return df.join(ranked, df[value].eqNullSafe(ranked[value]), "left").drop(ranked[value])
