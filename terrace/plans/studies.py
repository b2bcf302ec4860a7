"""Longer looks at one series: drawdowns, market risk, signal returns, gap filling and company history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The index that a ticker's market risk is measured against.
BENCHMARK = "^ZQXI"


def _later_first(value: Column) -> Column:
    """The first non-null ``value`` on a later row of the ticker."""
    w = Window.partitionBy("ticker").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    return F.last(value, ignorenulls=True).over(w)


def _priced(stocks: DataFrame) -> DataFrame:
    return stocks.where(F.col("date").isNotNull() & (F.col("close") > 0)).select("date", "ticker", "close")


def drawdown_profile(stocks: DataFrame) -> DataFrame:
    """Per ticker: the deepest fall from a price peak, its dates, and the fall on the last day.

    The earliest trough counts on ties. The dates are null for a ticker that never fell, and
    ``recovery_date`` is null while the old peak has not been reached again. A row at the highest close so far is a peak,
    so the peak before a trough and the recovery after it are the nearest such rows.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    high = _priced(stocks).withColumn("high", F.max("close").over(w))
    peak = F.when(F.col("close") == F.col("high"), F.col("date"))
    falls = high.select(
        "ticker",
        "date",
        ((F.col("high") - F.col("close")) / F.col("high") * 100).alias("fall"),
        F.last(peak, ignorenulls=True).over(w).alias("peak"),
        _later_first(peak).alias("recovery"),
    )
    deepest = falls.groupBy("ticker").agg(
        F.min(F.struct((-F.col("fall")).alias("rise"), "date", "peak", "recovery")).alias("d"),
        F.max("fall").alias("max_drawdown_pct"),
        F.max_by("fall", "date").alias("current_drawdown_pct"),
    )
    fell = F.col("max_drawdown_pct") > 0
    return deepest.select(
        "ticker",
        "max_drawdown_pct",
        F.when(fell, F.col("d.peak")).alias("peak_date"),
        F.when(fell, F.col("d.date")).alias("trough_date"),
        F.when(fell, F.col("d.recovery")).alias("recovery_date"),
        "current_drawdown_pct",
    )


def benchmark_beta(stocks: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Per ticker: beta and correlation of its returns with the benchmark's.

    Returns span the days between dates that both have, so they always cover the same days. Both
    measures are null below two pairs of returns and where either would divide by zero.
    """
    closes = _priced(stocks)
    index = closes.where(F.col("ticker") == benchmark).select("date", F.col("close").alias("index"))
    common = F.col("index").isNotNull()
    w = Window.partitionBy("ticker", common).orderBy("date")

    def change(c: str) -> Column:
        return F.when(common, (F.col(c) / F.lag(c).over(w) - 1) * 100)

    pairs = closes.join(index, "date", "left").select("ticker", change("close").alias("r"), change("index").alias("m"))
    covariance = F.covar_samp("r", "m")
    return pairs.groupBy("ticker").agg(
        F.count("m").alias("paired_returns"),
        F.try_divide(covariance, F.var_samp("m")).alias("beta"),
        F.try_divide(covariance, F.stddev_samp("r") * F.stddev_samp("m")).alias("correlation"),
    )


def golden_cross_backtest(ma: DataFrame) -> DataFrame:
    """Per ticker: what buying at golden crosses would have earned, against holding the stock.

    A trade buys at the close of a cross and sells at the close of the next row whose 7-row mean is not above the
    30-row mean, or of the ticker's last row. Trades without two positive closes are counted but earn nothing.
    """
    backwards = Window.partitionBy("ticker").orderBy(F.desc("date"))
    end = F.when(F.col("ma_7d") <= F.col("ma_30d"), F.struct("close"))
    sell = F.coalesce(_later_first(end), F.first(F.struct("close")).over(backwards))["close"]
    rows = ma.select("ticker", "date", "close", "golden_cross", sell.alias("sell"))
    factor = F.when(F.col("golden_cross") & (F.col("close") > 0) & (F.col("sell") > 0), F.col("sell") / F.col("close"))
    out = rows.withColumn("factor", factor).groupBy("ticker").agg(
        F.count_if("golden_cross").alias("trades"),
        F.count_if(F.col("factor") > 1).alias("winning_trades"),
        F.avg((F.col("factor") - 1) * 100).alias("avg_trade_return_pct"),
        ((F.coalesce(F.product("factor"), F.lit(1.0)) - 1) * 100).alias("strategy_return_pct"),
        F.min_by("close", "date").alias("first"),
        F.max_by("close", "date").alias("last"),
    )
    held = F.when((F.col("first") > 0) & (F.col("last") > 0), (F.col("last") / F.col("first") - 1) * 100)
    return out.withColumn("hold_return_pct", held).drop("first", "last")


def energy_capacity_filled(energy: DataFrame) -> DataFrame:
    """Capacity series without gaps: missing years lie on the line between the reported years around them."""
    w = Window.partitionBy("country", "energy_type").orderBy("year")
    values = ("installed_capacity_mw", "generation_gwh")
    rows = energy.where(F.col("energy_type").isNotNull() & F.col("year").isNotNull()).select("country", "energy_type", "year", *values)
    rows = rows.select("*", *[F.lead(c).over(w).alias(f"next_{c}") for c in ("year", *values)])
    years = F.sequence("year", F.coalesce(F.col("next_year") - 1, F.col("year")))
    rows = rows.withColumn("y", F.explode(years))
    filled = F.col("y") > F.col("year")
    share = (F.col("y") - F.col("year")) / (F.col("next_year") - F.col("year"))
    return rows.select(
        "country",
        "energy_type",
        F.col("y").cast("long").alias("year"),
        *[F.when(filled, F.col(c) + (F.col(f"next_{c}") - F.col(c)) * share).otherwise(F.col(c)).alias(c) for c in values],
        filled.alias("filled"),
    )


def company_history(esg: DataFrame) -> DataFrame:
    """Each name and sector that a company has had, with the days on which it held.

    Sectors are compared without case and outer spaces. A missing one is taken from the
    nearest earlier assessment, else from the first later one.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    dated = esg.select("ticker", F.col("last_processing_date").alias("date"), "company_name", F.trim("sector").alias("sector"))
    dated = dated.where(F.col("date").isNotNull())
    first = F.first("sector", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    known = dated.withColumn("sector", F.coalesce(F.last("sector", ignorenulls=True).over(w), first))
    same = F.lag("company_name").over(w).eqNullSafe(F.col("company_name")) & F.lag(F.lower("sector")).over(w).eqNullSafe(F.lower("sector"))
    starts = known.withColumn("starts", ~same | (F.row_number().over(w) == 1)).where("starts")
    following = F.lead("date").over(w)
    return starts.select(
        "ticker",
        F.row_number().over(w).alias("version"),
        "company_name",
        "sector",
        F.col("date").alias("valid_from"),
        F.date_sub(following, 1).alias("valid_to"),
        following.isNull().alias("is_current"),
    )


def esg_screen_backtest(stocks: DataFrame, esg: DataFrame) -> DataFrame:
    """Monthly equal-weight returns of the stocks in each ESG risk category, and what 100 invested would have become.

    A ticker's category in a month is that of its latest assessment dated before the month began, so nothing is
    known in advance; tickers without one are ``Unrated``. A return needs a close in this and in the previous calendar month.
    Assessments and months of a ticker are laid on one time line, so no date is paired with all others.
    """
    line = Window.partitionBy("ticker").orderBy("day", "assessed")
    month = F.trunc("date", "month")
    closes = _priced(stocks).groupBy("ticker", month.alias("day")).agg(F.max_by("close", "date").alias("close"))
    w = Window.partitionBy("ticker").orderBy("day")
    previous = F.when(F.lag("day").over(w) == F.add_months("day", -1), F.lag("close").over(w))
    returns = closes.select("ticker", "day", ((F.col("close") / previous - 1) * 100).alias("r")).where("r IS NOT NULL")
    rated = esg.where(F.col("last_processing_date").isNotNull())
    rated = rated.select("ticker", F.col("last_processing_date").alias("day"), F.lit(True).alias("assessed"), "risk_category")
    both = returns.withColumn("assessed", F.lit(False)).unionByName(rated, allowMissingColumns=True)
    category = F.coalesce(F.last("risk_category", ignorenulls=True).over(line), F.lit("Unrated"))
    monthly = both.withColumn("risk_category", category).where("NOT assessed").groupBy(F.col("day").alias("month"), "risk_category")
    monthly = monthly.agg(F.count(F.lit(1)).alias("tickers"), F.avg("r").alias("return_pct"))
    growth = F.product(1 + F.col("return_pct") / 100).over(Window.partitionBy("risk_category").orderBy("month"))
    return monthly.withColumn("growth_of_100", 100 * growth)
