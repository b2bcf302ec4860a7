"""Refresh every dataset behind the stock, ESG and energy dashboard pages from stored tables."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from terrace.plans import reports as R
from terrace.sources import storage as st

log = logging.getLogger("terrace")

TOP_GROWTH_TICKERS = 5
TOP_COUNTRIES = 3


def panel_builders(spark: SparkSession, root: str) -> list[tuple[str, str, Callable[[], DataFrame]]]:
    """(page, dataset, builder) for every panel; builders read the stored silver and gold tables."""

    def t(layer: str, name: str) -> DataFrame:
        return st.table_scan(spark, root, layer, name)

    return [
        ("stocks", "price_history", lambda: R.price_history(t("silver", "stocks_clean"))),
        ("stocks", "moving_average_series", lambda: R.moving_average_series(t("gold", "stocks_moving_avg"))),
        ("stocks", "volatility_ranking", lambda: R.volatility_ranking(t("gold", "portfolio_risk_profile"))),
        ("stocks", "golden_cross_counts", lambda: R.golden_cross_counts(t("gold", "stocks_moving_avg"))),
        ("stocks", "volatility_range", lambda: R.volatility_range(t("gold", "portfolio_risk_profile"))),
        ("stocks", "top_growth_tickers", lambda: R.top_growth_tickers(t("silver", "stocks_clean"), TOP_GROWTH_TICKERS)),
        ("esg", "esg_risk_by_sector", lambda: R.esg_risk_by_sector(t("silver", "esg_clean"))),
        ("esg", "esg_risk_trend", lambda: R.esg_risk_trend(t("silver", "esg_clean"))),
        ("esg", "risk_distribution", lambda: R.risk_distribution(t("silver", "esg_clean"))),
        ("esg", "company_comparison", lambda: R.company_comparison(t("silver", "esg_clean"))),
        ("esg", "sector_headlines", lambda: R.sector_headlines(t("silver", "esg_clean"))),
        ("energy", "total_capacity_by_year", lambda: R.total_capacity_by_year(t("gold", "energy_trend_summary"))),
        ("energy", "growth_by_country", lambda: R.growth_by_country(t("gold", "energy_trend_summary"))),
        ("energy", "capacity_factor_trend", lambda: R.capacity_factor_trend(t("silver", "energy_clean"))),
        ("energy", "capacity_by_technology", lambda: R.capacity_by_technology(t("silver", "energy_clean"))),
        ("energy", "technology_mix", lambda: R.technology_mix(t("silver", "energy_clean"))),
        ("energy", "technology_growth", lambda: R.technology_growth(t("silver", "energy_clean"))),
        ("energy", "capacity_factor_change", lambda: R.capacity_factor_change(t("silver", "energy_clean"))),
        ("energy", "top_countries", lambda: R.top_countries(t("gold", "energy_trend_summary"), TOP_COUNTRIES)),
        (
            "all",
            "headline_counters",
            lambda: R.headline_counters(t("silver", "stocks_clean"), t("silver", "esg_clean"), t("silver", "energy_clean")),
        ),
    ]


def refresh_dashboards(spark: SparkSession, root: str) -> DataFrame:
    """Write each panel dataset under ``<root>/dashboard`` and return (page, dataset, row_count)."""
    rows = []
    for page, name, build in panel_builders(spark, root):
        written = st.table_overwrite(build(), root, "dashboard", name)
        log.info("dashboard %s/%s: %d rows", page, name, written.row_count)
        rows.append((page, name, written.row_count))
    return spark.createDataFrame(rows, "page string, dataset string, row_count bigint")
