"""Stock splits that a vendor left unadjusted: find them, and restate earlier rows in today's units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: New shares for an old one in usual splits; the inverses (shares merged into one) are looked for as well.
SPLIT_RATIOS = (1.5, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 10.0, 15.0, 20.0, 25.0, 30.0, 50.0, 100.0)
#: Rows before and after a night whose volumes are compared.
VOLUME_ROWS = 20
#: Deviation of the change in mean log volume when nothing happens, and the most that volume may count for or against a split.
VOLUME_NOISE, VOLUME_WEIGHT = 0.4, 16.0
#: Squared deviations that a price jump of any size costs, and those that a split costs on top of its misfit. Both are rare.
JUMP_COST, SPLIT_COST = 30.0, 14.0
#: Deviations that a ratio must exceed: after a long gap in the quotes, a usual ratio may be the market's doing.
CLEAR = 4.0
#: Least deviations assumed of a ticker's nights and days, for short or flat series.
LEAST_NIGHT, LEAST_DAY = 0.01, 0.02


def _typical(change: Column, least: float) -> Column:
    """Standard deviation of a ticker's changes by their median size, which rare jumps do not move."""
    return F.greatest(F.coalesce(1.4826 * F.percentile_approx(F.abs(change), 0.5).over(Window.partitionBy("ticker")), F.lit(least)), F.lit(least))


def split_adjusted_quotes(stocks: DataFrame) -> DataFrame:
    """Dated quotes in the units of each ticker's latest row, with ``split_ratio`` on the first row after a split.

    A split shows between one close and the next open: the price falls by a usual ratio, and from then on volume is
    higher by the same. For each night the usual ratios compete with "no split", which allows for the ticker's own
    restlessness, for days without quotes, and for jumps of any size. Jumps within a day are never splits. Rows without a
    positive close neither show nor hide one. Missing prices stay missing.
    """
    rows = stocks.where(F.col("date").isNotNull()).select("date", "ticker", *[F.col(c).cast("double") for c in ("open", "high", "low", "close", "volume")])
    w = Window.partitionBy("ticker").orderBy("date")
    close, volume = F.when(F.col("close") > 0, F.col("close")), F.when(F.col("volume") > 0, F.ln("volume"))
    last = F.last(F.when(F.col("close") > 0, F.struct("date", "close")), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    nights = rows.withColumns({
        "opened": F.when(F.col("open") > 0, F.col("open")),
        "last": last,
        "louder": F.avg(volume).over(w.rowsBetween(0, VOLUME_ROWS - 1)) - F.avg(volume).over(w.rowsBetween(-VOLUME_ROWS, -1)),
    })
    nights = nights.withColumns({
        "fall": F.ln(F.col("last.close") / F.coalesce("opened", close)),
        "night": _typical(F.ln(F.col("last.close") / F.col("opened")), LEAST_NIGHT),
        "day": _typical(F.ln(F.col("last.close") / close), LEAST_DAY),
    })
    missed = F.date_diff("date", F.col("last.date")) - 1 + F.when(F.col("opened").isNull(), 1).otherwise(0)
    nights = nights.withColumn("variance", F.col("night") ** 2 + missed * F.col("day") ** 2)

    def price(ratio: Column) -> Column:
        return (F.col("fall") - F.ln(ratio)) ** 2 / F.col("variance")

    def volumes(ratio: Column) -> Column:
        return F.least(F.coalesce(((F.col("louder") - F.ln(ratio)) / VOLUME_NOISE) ** 2, F.lit(0.0)), F.lit(VOLUME_WEIGHT))

    ratios = F.array(*[F.lit(r) for r in SPLIT_RATIOS], *[F.lit(1 / r) for r in SPLIT_RATIOS])
    clear = F.filter(ratios, lambda r: F.abs(F.ln(r)) >= CLEAR * F.sqrt("variance"))
    best = F.array_min(F.transform(clear, lambda r: F.struct((price(r) + volumes(r) + SPLIT_COST).alias("cost"), r.alias("ratio"))))
    none = F.least(price(F.lit(1.0)), F.lit(JUMP_COST)) + volumes(F.lit(1.0))
    found = nights.withColumn("best", best).withColumn("split_ratio", F.when(F.col("fall").isNotNull() & (F.col("best.cost") < none), F.col("best.ratio")))
    later = Window.partitionBy("ticker").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("units", F.coalesce(F.product("split_ratio").over(later), F.lit(1.0)))
    prices = [(F.col(c) / F.col("units")).alias(c) for c in ("open", "high", "low", "close")]
    return found.select("date", "ticker", *prices, (F.col("volume") * F.col("units")).alias("volume"), "split_ratio")
