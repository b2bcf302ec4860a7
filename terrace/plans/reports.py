"""Dashboard and report datasets over the silver and gold tables.

Every function takes DataFrames and returns one; none collects. Aggregates
run as partial (map-side) plus final hash aggregates; windows without a
partition key are used only on already aggregated rows (one per ticker,
country or sector), never on raw rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions import columns as C
from terrace.operators.ranking import rank_descending
from terrace.operators.timeseries import change_vs_previous

# ------------------------------------------------------------------ stock page


def price_history(
    stocks: DataFrame,
    tickers: Sequence[str] | DataFrame | None = None,
    start: _dt.date | None = None,
    end: _dt.date | None = None,
) -> DataFrame:
    """Close by date and ticker for chosen tickers inside ``[start, end]``.

    ``tickers`` is a short list of symbols, a DataFrame with a ``ticker``
    column (joined as a semi-join, so the list may be large), or ``None`` for
    every ticker. The date filter applies to cleaned rows and reaches the scan.
    """
    rows = stocks.where(F.col("date").isNotNull())
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("date") <= F.lit(end))
    if isinstance(tickers, DataFrame):
        rows = rows.join(tickers.select("ticker").distinct(), "ticker", "left_semi")
    elif tickers is not None:
        rows = rows.where(F.col("ticker").isin(list(tickers)))
    return rows.select("date", "ticker", "close")


def moving_average_series(ma: DataFrame, sizes: Sequence[int] = (7, 30, 90)) -> DataFrame:
    """Moving means in long form, one row per series, each crossover day marked on all its rows."""
    names = [f"ma_{n}d" for n in sizes]
    return ma.unpivot(["date", "ticker", "close", "golden_cross"], names, "series", "value").select(
        "date", "ticker", "series", F.col("value").cast("double").alias("value"), "close", "golden_cross"
    )


def volatility_ranking(risk: DataFrame) -> DataFrame:
    """Tickers by annualized volatility, most volatile first; ties share a rank, nulls get none.

    The rank is computed without a global window (see ``rank_descending``), so
    the number of tickers is not bounded by what one task can hold.
    """
    base = risk.select("ticker", "annualized_volatility_pct", "risk_category")
    return rank_descending(base, "annualized_volatility_pct", "volatility_rank").select(
        "ticker", "annualized_volatility_pct", "risk_category", "volatility_rank"
    )


def golden_cross_counts(ma: DataFrame) -> DataFrame:
    """Crossover signals per ticker, plus one overall row with a null ticker."""
    return (
        ma.rollup("ticker")
        .agg(F.count_if(F.col("golden_cross")).alias("cross_count"))
        .select("ticker", "cross_count")
    )


def volatility_range(risk: DataFrame) -> DataFrame:
    """Lowest and highest annualized volatility, and how many tickers have one."""
    v = F.col("annualized_volatility_pct")
    return risk.agg(
        F.count(v).alias("tickers_counted"),
        F.min(v).alias("min_annualized_volatility_pct"),
        F.max(v).alias("max_annualized_volatility_pct"),
    )


def top_growth_tickers(stocks: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` tickers with the largest first-to-last close change, ties by ticker."""
    dated = stocks.where(F.col("date").isNotNull())
    ends = dated.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by("close", "date").alias("first_close"),
        F.max_by("close", "date").alias("last_close"),
    )
    growth = ends.where(F.col("first_close") != 0).withColumn(
        "growth_pct", (F.col("last_close") - F.col("first_close")) / F.col("first_close") * 100
    )
    return _top_k(growth, [F.col("growth_pct").desc_nulls_last(), F.col("ticker").asc()], k).select(
        "rank", "ticker", "first_date", "last_date", "first_close", "last_close", "growth_pct"
    )


def intraday_returns(stocks: DataFrame) -> DataFrame:
    """Open-to-close return per day and ticker, as a fraction."""
    return stocks.select(
        "date", "ticker", "open", "close", C.intraday_return("open", "close").alias("intraday_return")
    )


def freshness(stocks: DataFrame, as_of: _dt.date) -> DataFrame:
    """Latest quote date per ticker and its age in days at ``as_of``."""
    latest = stocks.where(F.col("date").isNotNull()).groupBy("ticker").agg(F.max("date").alias("latest_date"))
    return latest.select(
        "ticker", "latest_date", F.datediff(F.lit(as_of), F.col("latest_date")).cast("int").alias("age_days")
    )


# ------------------------------------------------------------------ ESG page


def esg_risk_by_sector(esg: DataFrame) -> DataFrame:
    """Mean total risk per sector over all assessments (not a mean of quarterly means)."""
    return esg.groupBy("sector").agg(
        F.count(F.lit(1)).alias("assessments"),
        C.exact_mean("total_esg_risk_score", 2).alias("avg_total_esg_risk"),
    )


def esg_risk_trend(esg: DataFrame) -> DataFrame:
    """Mean total risk per calendar quarter across all companies."""
    return esg.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("assessments"),
        C.exact_mean("total_esg_risk_score", 2).alias("avg_total_esg_risk"),
    )


def risk_distribution(esg: DataFrame) -> DataFrame:
    """Count and share of each risk band within each sector."""
    counts = esg.groupBy("sector", "risk_category").agg(F.count(F.lit(1)).alias("assessments"))
    sector_rows = F.sum("assessments").over(Window.partitionBy("sector"))
    return counts.select(
        "sector", "risk_category", "assessments", C.exact_ratio_pct(F.col("assessments"), sector_rows, 2).alias("share_pct")
    )


def latest_assessments(esg: DataFrame) -> DataFrame:
    """Each ticker's latest dated assessment (dates are unique per ticker in silver)."""
    dated = esg.where(F.col("last_processing_date").isNotNull())
    latest = dated.groupBy("ticker").agg(
        F.max_by(
            F.struct("company_name", "sector", "last_processing_date", "total_esg_risk_score"),
            "last_processing_date",
        ).alias("r")
    )
    return latest.select(
        "ticker",
        F.col("r.company_name").alias("company_name"),
        F.col("r.sector").alias("sector"),
        F.col("r.last_processing_date").alias("latest_date"),
        F.col("r.total_esg_risk_score").alias("total_esg_risk_score"),
    )


def company_comparison(esg: DataFrame) -> DataFrame:
    """Each company's latest total risk against its sector's exact mean of latest totals.

    Sector means are an aggregate joined back on sector (a null-safe join, so
    a null sector is one group); the aggregate is one row per sector and is
    broadcast by adaptive execution once its real size is known.
    """
    latest = latest_assessments(esg)
    means = latest.groupBy("sector").agg(C.exact_mean("total_esg_risk_score", 2).alias("sector_avg_latest"))
    with_mean = latest.join(means, latest["sector"].eqNullSafe(means["sector"]), "left").drop(means["sector"])
    return with_mean.select(
        "ticker",
        "company_name",
        "sector",
        "latest_date",
        "total_esg_risk_score",
        "sector_avg_latest",
        C.exact_difference("total_esg_risk_score", "sector_avg_latest", 2).alias("diff_from_sector"),
    )


def sector_headlines(esg: DataFrame) -> DataFrame:
    """Per sector: exact score means and their band, distinct companies and controversy share.

    Distinct companies are counted by grouping on (sector, ticker) first, so
    the second aggregate sees one row per company instead of a distinct set.
    """
    scores = ("total_esg_risk_score", "environmental_risk", "social_risk", "governance_risk")
    per_company = esg.groupBy("sector", "ticker").agg(
        *[F.when(F.count(C.exact(s)) == F.count(s), F.sum(C.exact(s))).alias(f"exact_{s}") for s in scores],
        *[F.sum(s).alias(f"sum_{s}") for s in scores],
        *[F.count(s).alias(f"n_{s}") for s in scores],
        F.bool_or("has_controversy").alias("any_controversy"),
    )

    def mean(s: str) -> Column:
        exact, plain = (F.round(F.try_divide(F.sum(f"{total}_{s}"), F.sum(f"n_{s}")), 2).cast("double") for total in ("exact", "sum"))
        return F.when(F.count(f"exact_{s}") == F.count(f"sum_{s}"), exact).otherwise(plain)

    per_sector = per_company.groupBy("sector").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count_if(F.col("any_controversy")).alias("with_controversy"),
        *[mean(s).alias(f"avg_{s}") for s in scores],
    )
    return per_sector.select(
        "sector",
        "companies",
        F.col("avg_total_esg_risk_score").alias("avg_total_esg_risk"),
        C.esg_risk_category("avg_total_esg_risk_score", keep_null=True).alias("risk_category"),
        C.exact_ratio_pct("with_controversy", "companies", 2).alias("controversy_share_pct"),
        F.col("avg_environmental_risk").alias("avg_environmental_risk"),
        F.col("avg_social_risk").alias("avg_social_risk"),
        F.col("avg_governance_risk").alias("avg_governance_risk"),
    )


def company_dimension(esg: DataFrame) -> DataFrame:
    """Star-schema company dimension: latest name and sector per ticker, first and last assessment."""
    order = F.coalesce(F.col("last_processing_date"), F.lit("0001-01-01").cast("date"))
    return esg.groupBy("ticker").agg(
        F.max_by(F.struct("company_name", "sector"), order).alias("r"),
        F.min("last_processing_date").alias("first_assessed"),
        F.max("last_processing_date").alias("last_assessed"),
        F.count(F.lit(1)).alias("assessments"),
    ).select(
        "ticker",
        F.col("r.company_name").alias("company_name"),
        F.col("r.sector").alias("sector"),
        "first_assessed",
        "last_assessed",
        "assessments",
    )


def esg_score_facts(esg: DataFrame) -> DataFrame:
    """Star-schema fact table: assessments keyed by ticker and date, no descriptive attributes."""
    return esg.select(
        "ticker",
        "last_processing_date",
        "year",
        "quarter",
        "total_esg_risk_score",
        "environmental_risk",
        "social_risk",
        "governance_risk",
        "controversy_score",
        "risk_category",
        "esg_rating",
        "has_controversy",
    )


def esg_adjusted_risk(risk: DataFrame, comparison: DataFrame) -> DataFrame:
    """Market risk and return next to each ticker's latest ESG risk; tickers without ESG kept."""
    esg = comparison.select(
        "ticker",
        F.col("latest_date").alias("latest_esg_date"),
        F.col("total_esg_risk_score").alias("latest_total_esg_risk"),
    )
    joined = risk.select(
        "ticker",
        "annualized_return_pct",
        "annualized_volatility_pct",
        "sharpe_ratio_proxy",
        F.col("risk_category").alias("market_risk_category"),
    ).join(esg, "ticker", "left")
    score = F.col("latest_total_esg_risk")
    return joined.select(
        "*",
        C.esg_risk_category(score, keep_null=True).alias("esg_risk_category"),
        C.esg_rating(score, keep_null=True).alias("esg_rating"),
    )


def sector_returns_vs_esg(stocks: DataFrame, esg: DataFrame, companies: DataFrame) -> DataFrame:
    """Per sector and quarter: mean daily return of the sector's stocks next to its mean ESG risk.

    Quotes are pre-aggregated per (ticker, year, quarter) before the join with
    ``companies``, so the join and the shuffle carry one row per ticker and
    quarter instead of one per day.
    """
    sectors = companies.select("ticker", "sector")
    q = (
        stocks.where(F.col("date").isNotNull())
        .groupBy("ticker", "year", "quarter")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("daily_return").alias("ret_sum"),
            F.count("daily_return").alias("ret_n"),
        )
        .join(sectors, "ticker")
        .groupBy("sector", "year", "quarter")
        .agg(
            F.sum("rows").alias("quote_rows"),
            F.round(F.try_divide(F.sum("ret_sum"), F.sum("ret_n")), 4).alias("avg_daily_return"),
        )
    )
    e = (
        esg.where(F.col("last_processing_date").isNotNull())
        .select("ticker", "year", "quarter", "total_esg_risk_score")
        .join(sectors, "ticker")
        .groupBy("sector", "year", "quarter")
        .agg(
            F.count(F.lit(1)).alias("assessments"),
            C.exact_mean("total_esg_risk_score", 2).alias("avg_total_esg_risk"),
        )
    )
    e = e.select(
        F.col("sector").alias("e_sector"),
        F.col("year").alias("e_year"),
        F.col("quarter").alias("e_quarter"),
        "assessments",
        "avg_total_esg_risk",
    )
    cond = (
        F.col("sector").eqNullSafe(F.col("e_sector"))
        & (F.col("year") == F.col("e_year"))
        & (F.col("quarter") == F.col("e_quarter"))
    )
    return q.join(e, cond, "full_outer").select(
        F.coalesce("sector", "e_sector").alias("sector"),
        F.coalesce("year", "e_year").alias("year"),
        F.coalesce("quarter", "e_quarter").alias("quarter"),
        "quote_rows",
        "avg_daily_return",
        "assessments",
        "avg_total_esg_risk",
    )


# ------------------------------------------------------------------ energy page


def total_capacity_by_year(trends: DataFrame) -> DataFrame:
    """Installed capacity per year summed over countries."""
    return trends.groupBy("year").agg(
        F.count(F.lit(1)).alias("countries"),
        C.exact_sum("total_capacity_mw", 2).alias("total_capacity_mw"),
    )


def growth_by_country(trends: DataFrame) -> DataFrame:
    """Mean yearly capacity growth per country, ignoring its first year."""
    return trends.groupBy("country").agg(
        F.count("capacity_growth_pct").alias("years_counted"),
        C.exact_mean("capacity_growth_pct", 2).alias("avg_growth_pct"),
    )


def capacity_factor_trend(energy: DataFrame) -> DataFrame:
    """Mean capacity factor per year and technology."""
    return energy.groupBy("year", "energy_type").agg(
        F.count(F.lit(1)).alias("rows"),
        C.exact_mean("capacity_factor", 3).alias("avg_capacity_factor"),
    )


def capacity_by_technology(energy: DataFrame) -> DataFrame:
    """Year-on-year capacity growth per country and technology, across gaps."""
    return energy.select(
        "country",
        "energy_type",
        "year",
        "installed_capacity_mw",
        change_vs_previous(["country", "energy_type"], "year", "installed_capacity_mw", 2).alias("growth_pct"),
    )


def technology_mix(energy: DataFrame) -> DataFrame:
    """Each technology's share of its country's capacity in each year."""
    total = C.exact_sum("installed_capacity_mw", 8, Window.partitionBy("country", "year"))
    share = C.exact_ratio_pct("installed_capacity_mw", total, 2)
    return energy.select("country", "year", "energy_type", "installed_capacity_mw", share.alias("share_pct"))


def technology_growth(energy: DataFrame) -> DataFrame:
    """Per technology: capacity growth from its first to its last year, over country sums."""
    yearly = energy.groupBy("energy_type", "year").agg(C.exact_sum("installed_capacity_mw", 8).alias("capacity"))
    ends = yearly.groupBy("energy_type").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min_by("capacity", "year").alias("first"),
        F.max_by("capacity", "year").alias("last"),
    )
    return ends.select(
        "energy_type",
        "first_year",
        "last_year",
        F.col("first").alias("first_capacity_mw"),
        F.col("last").alias("last_capacity_mw"),
        C.change_pct(F.col("last"), F.col("first"), 2).alias("growth_pct"),
    )


def capacity_factor_change(energy: DataFrame) -> DataFrame:
    """Mean capacity factor in the first and in the last year of the data."""
    yearly = energy.groupBy("year").agg(C.exact_mean("capacity_factor", 3).alias("f"))
    ends = yearly.agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min_by("f", "year").alias("first_avg_factor"),
        F.max_by("f", "year").alias("last_avg_factor"),
    )
    change = C.exact_difference("last_avg_factor", "first_avg_factor", 3)
    return ends.select("*", change.alias("change"))


def top_countries(trends: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` countries with the largest capacity in the latest year, ties by name."""
    latest = trends.agg(F.max("year").alias("year"))
    in_latest = trends.join(latest, "year", "left_semi")
    ranked = _top_k(in_latest, [F.col("total_capacity_mw").desc_nulls_last(), F.col("country").asc()], k)
    return ranked.select("rank", "country", "year", "total_capacity_mw")


def implied_capacity_factor(energy: DataFrame) -> DataFrame:
    """Capacity factor implied by generation and capacity, beside the reported one."""
    return energy.select(
        "country",
        "year",
        "energy_type",
        "capacity_factor",
        C.implied_capacity_factor("generation_gwh", "installed_capacity_mw").alias("implied_capacity_factor"),
    )


# ------------------------------------------------------------------ all pages


def headline_counters(stocks: DataFrame, esg: DataFrame, energy: DataFrame, approximate: bool = False) -> DataFrame:
    """Distinct tickers, ESG companies and countries, one row each.

    Exact counts group by the value first (a shuffle of distinct values only);
    the approximate form uses HyperLogLog++ sketches at 1% standard error,
    which merge map-side and never hold the distinct set.
    """

    def count(df: DataFrame, col: str, metric: str) -> DataFrame:
        if approximate:
            value = F.approx_count_distinct(col, 0.01).cast("double")
        else:
            value = F.count_distinct(col)
        return df.agg(value.alias("value")).select(F.lit(metric).alias("metric"), "value")

    return (
        count(stocks, "ticker", "tickers")
        .unionByName(count(esg, "ticker", "companies"))
        .unionByName(count(energy, "country", "countries"))
    )


def _top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows under ``order`` with a 1-based ``rank``; Spark keeps k rows per task."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
