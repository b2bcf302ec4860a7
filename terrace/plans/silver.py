"""Silver layer: cleaned, typed, one row per natural key, with derived measures.

Each function takes the raw (or bronze) rows and returns the silver rows; it
reads nothing and writes nothing, so the same code serves a full refresh, an
incremental rebuild and a report built straight from the sources.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions import columns as C
from terrace.operators.dedup import dedup_by_key
from terrace.operators.timeseries import period_return

QUOTE_PRICES = ("open", "high", "low", "close")
ESG_SCORES = ("total_esg_risk_score", "environmental_risk", "social_risk", "governance_risk")
ENERGY_MEASURES = ("capacity_mw", "generation_gwh", "capacity_factor")


def run_clock(as_of: _dt.datetime | None = None) -> Column:
    """The processing timestamp: the run's clock, or a fixed value for reproducible runs."""
    return F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")


def quote_filter(strict: bool = False) -> Column:
    """Rows worth cleaning: a close and a positive volume (strict: every price too)."""
    keep = F.col("close").isNotNull() & (F.col("volume") > 0)
    if strict:
        for c in ("open", "high", "low"):
            keep = keep & F.col(c).isNotNull()
    return keep


def esg_filter() -> Column:
    """Assessments worth cleaning: a total score."""
    return F.col("total_esg_risk_score").isNotNull()


def energy_filter() -> Column:
    """Capacity rows worth cleaning: capacity and generation."""
    return F.col("capacity_mw").isNotNull() & F.col("generation_gwh").isNotNull()


def quote_winner_order() -> list[Column]:
    """Which copy of a (date, ticker) wins: the latest arrival, then the larger values."""
    return [F.col("received_at").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in ("open", "high", "low", "close", "volume")
    ]


def valid_quotes(quotes: DataFrame, strict: bool = False) -> DataFrame:
    """Filtered, dated quote lines with their repeats and corrections; keeps ``received_at``."""
    typed = quotes.select(
        "date",
        "ticker",
        *[C.nan_to_null(c).alias(c) for c in QUOTE_PRICES],
        "volume",
        "received_at",
    )
    return typed.where(quote_filter(strict)).withColumn("date", C.parse_date("date"))


def dedup_quotes(quotes: DataFrame, strict: bool = False) -> DataFrame:
    """Filtered, dated quotes with one row per (date, ticker); keeps ``received_at``."""
    return dedup_by_key(valid_quotes(quotes, strict), ["date", "ticker"], quote_winner_order())


def silver_quotes(quotes: DataFrame, as_of: _dt.datetime | None = None, strict: bool = False) -> DataFrame:
    """Clean quotes: one row per (date, ticker) with daily return, price range and calendar parts.

    NaN prices count as missing. Rows need a close and a positive volume
    (``strict`` also needs open, high and low). Unparseable dates become null
    and the row is kept. The surviving copy of a key is the latest to arrive.
    ``daily_return`` is the percent change of close against the ticker's
    previous kept dated row, 0 on its first, null against a zero close.
    """
    deduped = dedup_quotes(quotes, strict)
    return deduped.select(
        "date",
        "ticker",
        *QUOTE_PRICES,
        "volume",
        period_return("ticker", "date", "close").alias("daily_return"),
        C.price_range().alias("price_range"),
        *C.calendar_parts("date"),
        run_clock(as_of).alias("processed_timestamp"),
    )


def silver_esg(esg: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Clean ESG assessments: one row per (ticker, date) with risk band, rating and controversy flag.

    NaN scores count as missing; rows need a total score. Scores are not
    clamped. Among copies of a key the one with the highest values wins.
    """
    typed = esg.select(
        "company_name",
        "ticker",
        "sector",
        *[C.nan_to_null(c).alias(c) for c in ESG_SCORES],
        "controversy_score",
        C.parse_date("last_processing_date").alias("last_processing_date"),
    ).where(esg_filter())
    order = [
        F.col(c).desc_nulls_last()
        for c in (*ESG_SCORES, "controversy_score", "company_name", "sector")
    ]
    deduped = dedup_by_key(typed, ["ticker", "last_processing_date"], order)
    score = F.col("total_esg_risk_score")
    return deduped.select(
        "company_name",
        "ticker",
        "sector",
        "last_processing_date",
        "environmental_risk",
        "social_risk",
        "governance_risk",
        "total_esg_risk_score",
        "controversy_score",
        C.esg_risk_category(score).alias("risk_category"),
        C.esg_rating(score).alias("esg_rating"),
        C.has_controversy("controversy_score").alias("has_controversy"),
        *C.calendar_parts("last_processing_date", ("year", "quarter")),
        run_clock(as_of).alias("processed_timestamp"),
    )


def silver_energy(energy: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Clean capacity rows: one row per (country, year, energy_type) with utilization, yield and group.

    NaN counts as missing; rows need capacity and generation (zero and
    negative values stay). A null technology is one key value.
    """
    typed = energy.select(
        "country",
        "year",
        F.col("technology_type").alias("energy_type"),
        *[C.nan_to_null(c).alias(c) for c in ENERGY_MEASURES],
    ).where(energy_filter())
    order = [F.col(c).desc_nulls_last() for c in ENERGY_MEASURES]
    deduped = dedup_by_key(typed, ["country", "year", "energy_type"], order)
    return deduped.select(
        "country",
        "year",
        "energy_type",
        F.col("capacity_mw").alias("installed_capacity_mw"),
        "generation_gwh",
        "capacity_factor",
        C.capacity_utilization().alias("capacity_utilization_pct"),
        C.generation_per_mw().alias("avg_generation_mwh_per_mw"),
        C.technology_group("energy_type").alias("renewable_type_group"),
        run_clock(as_of).alias("processed_timestamp"),
    )
