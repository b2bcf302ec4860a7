"""Declared schemas of the raw sources and of the stored layer tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, D, L, I, B = StringType(), DoubleType(), LongType(), IntegerType(), BooleanType()
DT, TS = DateType(), TimestampType()

QUOTES = _schema(
    ("date", S), ("ticker", S), ("open", D), ("high", D), ("low", D), ("close", D),
    ("volume", L), ("feed", S), ("batch_id", L), ("received_at", TS),
)
QUOTES_CSV = _schema(
    ("date", S), ("ticker", S), ("open", D), ("high", D), ("low", D), ("close", D), ("volume", L),
)
ESG_SCORES = _schema(
    ("company_name", S), ("ticker", S), ("sector", S), ("total_esg_risk_score", D),
    ("environmental_risk", D), ("social_risk", D), ("governance_risk", D),
    ("controversy_score", L), ("last_processing_date", S),
)
ENERGY_CAPACITY = _schema(
    ("country", S), ("year", L), ("technology_type", S), ("capacity_mw", D),
    ("generation_gwh", D), ("capacity_factor", D),
)
COMPANIES = _schema(("ticker", S), ("company_name", S), ("sector", S), ("improvement", D))
COUNTRIES = _schema(("country", S), ("region", S), ("country_factor", D))
TECHNOLOGIES = _schema(
    ("technology_type", S), ("base_capacity", D), ("growth_rate", D), ("capacity_factor", D),
)

RAW = {
    "quotes": QUOTES,
    "esg_scores": ESG_SCORES,
    "energy_capacity": ENERGY_CAPACITY,
    "companies": COMPANIES,
    "countries": COUNTRIES,
    "technologies": TECHNOLOGIES,
}

LINEAGE = (("ingestion_timestamp", TS), ("source", S))

STOCKS_RAW = _schema(*[(f.name, f.dataType) for f in QUOTES.fields], *LINEAGE)
ESG_RAW = _schema(*[(f.name, f.dataType) for f in ESG_SCORES.fields], *LINEAGE)
ENERGY_RAW = _schema(*[(f.name, f.dataType) for f in ENERGY_CAPACITY.fields], *LINEAGE)

STOCKS_CLEAN = _schema(
    ("date", DT), ("ticker", S), ("open", D), ("high", D), ("low", D), ("close", D), ("volume", L),
    ("daily_return", D), ("price_range", D), ("year", I), ("month", I), ("quarter", I),
    ("processed_timestamp", TS),
)
ESG_CLEAN = _schema(
    ("company_name", S), ("ticker", S), ("sector", S), ("last_processing_date", DT),
    ("environmental_risk", D), ("social_risk", D), ("governance_risk", D),
    ("total_esg_risk_score", D), ("controversy_score", L), ("risk_category", S), ("esg_rating", S),
    ("has_controversy", B), ("year", I), ("quarter", I), ("processed_timestamp", TS),
)
ENERGY_CLEAN = _schema(
    ("country", S), ("year", L), ("energy_type", S), ("installed_capacity_mw", D),
    ("generation_gwh", D), ("capacity_factor", D), ("capacity_utilization_pct", D),
    ("avg_generation_mwh_per_mw", D), ("renewable_type_group", S), ("processed_timestamp", TS),
)
STOCKS_MOVING_AVG = _schema(
    ("date", DT), ("ticker", S), ("close", D), ("volume", L), ("ma_7d", D), ("ma_30d", D),
    ("ma_90d", D), ("volume_7d_avg", L), ("golden_cross", B),
)

# Natural keys of the silver and gold tables.
KEYS = {
    "stocks_clean": ("date", "ticker"),
    "esg_clean": ("ticker", "last_processing_date"),
    "energy_clean": ("country", "year", "energy_type"),
    "stocks_moving_avg": ("date", "ticker"),
    "esg_sector_summary": ("sector", "year", "quarter"),
    "energy_trend_summary": ("country", "year"),
    "portfolio_risk_profile": ("ticker",),
}
