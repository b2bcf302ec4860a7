"""Gold layer: trend lines, scorecards and risk profiles built from silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions import columns as C
from terrace.operators.timeseries import change_vs_previous, crossed_above, moving_mean

MOVING_AVERAGE_SIZES = (7, 30, 90)


def quotes_moving_avg(stocks: DataFrame, sizes=MOVING_AVERAGE_SIZES, fast: int = 7, slow: int = 30) -> DataFrame:
    """Per ticker and day: moving means of close, 7-row mean volume and the golden-cross signal.

    Means are over the last N rows (current included), rounded half-up to 2
    places. The cross compares the rounded means: fast above slow today and
    not above it on the previous row. All windows share one partitioning and
    ordering, so Spark shuffles and sorts the silver rows once.
    """
    dated = stocks.where(F.col("date").isNotNull()).select("date", "ticker", "close", "volume")
    with_ma = dated.withColumns(
        {
            **{f"ma_{n}d": moving_mean("ticker", "date", "close", n, 2) for n in sizes},
            "volume_7d_avg": moving_mean("ticker", "date", "volume", 7, 0),
        }
    )
    return with_ma.select(
        "date",
        "ticker",
        "close",
        "volume",
        *[f"ma_{n}d" for n in sizes],
        "volume_7d_avg",
        crossed_above("ticker", "date", f"ma_{fast}d", f"ma_{slow}d").alias("golden_cross"),
    )


def esg_sector_summary(esg: DataFrame) -> DataFrame:
    """Quarterly sector scorecard: assessment count, exact pillar means, band counts, controversy rate.

    ``company_count`` counts assessments, not distinct companies. One partial
    and one final aggregate; the sort runs on the aggregated rows only.
    """
    agg = esg.groupBy("sector", "year", "quarter").agg(
        F.count(F.lit(1)).alias("company_count"),
        C.exact_mean("environmental_risk", 2).alias("avg_environmental_risk"),
        C.exact_mean("social_risk", 2).alias("avg_social_risk"),
        C.exact_mean("governance_risk", 2).alias("avg_governance_risk"),
        C.exact_mean("total_esg_risk_score", 2).alias("avg_total_esg_risk"),
        C.exact_mean("controversy_score", 2).alias("avg_controversy_score"),
        F.count_if(F.col("has_controversy")).alias("companies_with_controversy"),
        F.count_if(F.col("risk_category") == "High").alias("high_risk_companies"),
        F.count_if(F.col("risk_category") == "Medium").alias("medium_risk_companies"),
        F.count_if(F.col("risk_category") == "Low").alias("low_risk_companies"),
    )
    return agg.withColumn(
        "controversy_rate_pct", C.exact_ratio_pct("companies_with_controversy", "company_count", 2)
    ).orderBy(
        F.col("sector").asc_nulls_first(), F.col("year").asc_nulls_first(), F.col("quarter").asc_nulls_first()
    )


def energy_trend_summary(energy: DataFrame) -> DataFrame:
    """Per country and year: capacity and generation totals, mean factor, type count and growth.

    Growth compares the rounded total with the country's previous present
    year, even across a gap; null on the first year and against a zero total.
    """
    totals = energy.groupBy("country", "year").agg(
        C.exact_sum("installed_capacity_mw", 2).alias("total_capacity_mw"),
        C.exact_sum("generation_gwh", 2).alias("total_generation_gwh"),
        C.exact_mean("capacity_factor", 3).alias("avg_capacity_factor"),
        F.count("energy_type").alias("energy_type_count"),
    )
    return totals.select(
        "country",
        "year",
        "total_capacity_mw",
        "total_generation_gwh",
        "avg_capacity_factor",
        "energy_type_count",
        change_vs_previous("country", "year", "total_capacity_mw", 2).alias("capacity_growth_pct"),
    )


def portfolio_risk_profile(stocks: DataFrame) -> DataFrame:
    """Per ticker: return statistics, volatility, price extremes, Sharpe proxy, band, annualized figures.

    Statistics cover the non-null daily returns (the first row's 0 included);
    volatility is the sample standard deviation. Derived figures use the
    already rounded statistics. One hash aggregate with map-side partials.
    """
    dated = stocks.where(F.col("date").isNotNull())
    r = F.col("daily_return")
    stats = dated.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("trading_days"),
        F.round(F.avg(r), 4).alias("avg_daily_return"),
        F.round(F.stddev_samp(r), 4).alias("volatility"),
        F.round(F.max(r), 4).alias("max_daily_gain"),
        F.round(F.min(r), 4).alias("max_daily_loss"),
        C.round_metric(F.avg("volume"), 0).alias("avg_daily_volume"),
        F.round(F.max("close"), 2).alias("max_price"),
        F.round(F.min("close"), 2).alias("min_price"),
    )
    return stats.select(
        "*",
        C.sharpe_proxy("avg_daily_return", "volatility").alias("sharpe_ratio_proxy"),
        C.volatility_category("volatility").alias("risk_category"),
        C.annualized_return("avg_daily_return").alias("annualized_return_pct"),
        C.annualized_volatility("volatility").alias("annualized_volatility_pct"),
    )
