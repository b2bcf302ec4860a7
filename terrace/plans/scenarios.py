"""Scenario builders: ESG history backfill and renewable capacity projections.

They turn reference tables (covered companies with an expected improvement,
countries with a size factor, technologies with growth parameters) into rows
in the raw source schemas, so the silver jobs can clean them like delivered
data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions import columns as C
from terrace.operators.dedup import dedup_by_key

# Defaults for a company without an assessment or with a missing field.
DEFAULT_BASELINE = {"total": 25.0, "environmental": 8.0, "social": 8.0, "governance": 8.0, "controversy": 2}
# Share of the expected improvement that reaches each score.
IMPROVEMENT_WEIGHTS = {"total": 1.0, "environmental": 0.35, "social": 0.3, "governance": 0.35}
# Documented bounds of each score.
SCORE_BOUNDS = {"total": (15.0, 45.0), "environmental": (5.0, 20.0), "social": (5.0, 15.0), "governance": (5.0, 15.0)}
CONTROVERSY_BOUNDS = (0, 5)
CAPACITY_FACTOR_BOUNDS = (0.05, 0.95)
# Largest dimension table joined whole to every row of the other side.
MAX_GRID_SIDE_ROWS = 100_000

SCORE_COLUMNS = {
    "total": "total_esg_risk_score",
    "environmental": "environmental_risk",
    "social": "social_risk",
    "governance": "governance_risk",
    "controversy": "controversy_score",
}


def quarter_ends(start: _dt.date, end: _dt.date) -> Column:
    """Array of calendar quarter-ends inside ``[start, end]`` (empty when there is none).

    Steps over quarter starts and takes the last day of each quarter's third
    month, since stepping three months from 30 June would land on 30 December.
    """
    first_q = F.make_date(F.lit(start.year), F.lit((start.month - 1) // 3 * 3 + 1), F.lit(1))
    last_q = F.make_date(F.lit(end.year), F.lit((end.month - 1) // 3 * 3 + 1), F.lit(1))
    starts = F.sequence(first_q, last_q, F.expr("INTERVAL 3 MONTHS"))
    ends = F.transform(starts, lambda q: F.last_day(F.add_months(q, 2)))
    return F.filter(ends, lambda d: (d >= F.lit(start)) & (d <= F.lit(end)))


def quarter_calendar(entities: DataFrame, start: _dt.date, end: _dt.date, key: str = "ticker") -> DataFrame:
    """One row per entity row and calendar quarter-end in ``[start, end]``.

    The quarter-ends are generated on each row and exploded, so no calendar
    table is joined and the work is spread with the entity rows.
    """
    return entities.select(key, F.explode(quarter_ends(start, end)).alias("quarter_end")).select(
        key, "quarter_end", F.year("quarter_end").alias("year"), F.quarter("quarter_end").alias("quarter")
    )


def _checked_small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast after checking it holds at most ``MAX_GRID_SIDE_ROWS`` rows."""
    n = df.count()
    if n > MAX_GRID_SIDE_ROWS:
        return df
    return F.broadcast(df)


def dimension_grid(countries: DataFrame, technologies: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Every country with every technology for every year in ``[first_year, last_year]``.

    The grid is the product of two reference tables; the technology side is
    counted first and broadcast only when it is small, and the years are
    generated per row rather than joined.
    """
    tech = _checked_small(
        technologies.select("technology_type", "base_capacity", "growth_rate", "capacity_factor")
    )
    grid = countries.select("country", "country_factor").crossJoin(tech)
    years = F.sequence(F.lit(first_year).cast("long"), F.lit(last_year).cast("long"))
    return grid.select(
        "country",
        "technology_type",
        F.explode(years).alias("year"),
        "country_factor",
        "base_capacity",
        "growth_rate",
        "capacity_factor",
    )


def latest_valid_assessments(esg: DataFrame) -> DataFrame:
    """Each ticker's assessment with the latest valid date; ties by higher scores, nulls last."""
    typed = esg.select(
        "ticker",
        C.parse_date("last_processing_date").alias("baseline_date"),
        *[C.nan_to_null(SCORE_COLUMNS[k]).alias(SCORE_COLUMNS[k]) for k in ("total", "environmental", "social", "governance")],
        "controversy_score",
    ).where(F.col("baseline_date").isNotNull())
    order = [F.col("baseline_date").desc()] + [
        F.col(SCORE_COLUMNS[k]).desc_nulls_last() for k in ("total", "environmental", "social", "governance", "controversy")
    ]
    return dedup_by_key(typed, ["ticker"], order)


def baseline_lookup(companies: DataFrame, esg: DataFrame) -> DataFrame:
    """Each covered company's latest scores as a baseline, with defaults for what is missing."""
    latest = latest_valid_assessments(esg)
    joined = companies.select("ticker", "company_name", "sector", "improvement").join(latest, "ticker", "left")
    return joined.select(
        "ticker",
        "company_name",
        "sector",
        "improvement",
        "baseline_date",
        F.coalesce(F.col("total_esg_risk_score"), F.lit(DEFAULT_BASELINE["total"])).alias("base_total"),
        F.coalesce(F.col("environmental_risk"), F.lit(DEFAULT_BASELINE["environmental"])).alias("base_environmental"),
        F.coalesce(F.col("social_risk"), F.lit(DEFAULT_BASELINE["social"])).alias("base_social"),
        F.coalesce(F.col("governance_risk"), F.lit(DEFAULT_BASELINE["governance"])).alias("base_governance"),
        F.coalesce(F.col("controversy_score"), F.lit(DEFAULT_BASELINE["controversy"]).cast("long")).alias("base_controversy"),
    )


def esg_trend_backfill(companies: DataFrame, esg: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Quarterly ESG history per covered company, in the raw ESG schema.

    Each score moves from the baseline by its weight times the elapsed share
    of the range times the expected improvement, is clamped to its bounds and
    rounded to 2 places. The elapsed share runs from 0 on the first
    quarter-end to 1 on the last (0 throughout when there is one).
    """
    base = baseline_lookup(companies, esg)
    ends = quarter_ends(start, end)
    first, last = F.element_at(ends, 1), F.element_at(ends, -1)
    rows = base.select("*", F.explode(ends).alias("quarter_end"), first.alias("first_q"), last.alias("last_q"))
    span = F.datediff("last_q", "first_q")
    elapsed = F.when(span == 0, F.lit(0.0)).otherwise(F.datediff("quarter_end", "first_q") / span)
    improvement = F.coalesce(F.col("improvement"), F.lit(0.0))

    def score(kind: str) -> Column:
        lo, hi = SCORE_BOUNDS[kind]
        moved = F.col(f"base_{kind}") - F.lit(IMPROVEMENT_WEIGHTS[kind]) * elapsed * improvement
        return F.round(C.clamp(moved, lo, hi), 2)

    return rows.select(
        "company_name",
        "ticker",
        "sector",
        score("total").alias("total_esg_risk_score"),
        score("environmental").alias("environmental_risk"),
        score("social").alias("social_risk"),
        score("governance").alias("governance_risk"),
        C.clamp("base_controversy", *CONTROVERSY_BOUNDS).cast("long").alias("controversy_score"),
        C.format_date("quarter_end").alias("last_processing_date"),
    )


def capacity_projection(countries: DataFrame, technologies: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Yearly capacity and generation per country and technology, in the raw energy schema.

    Capacity compounds each technology's growth on its base scaled by the
    country factor; generation follows from the unrounded capacity and the
    clamped factor. Outputs are rounded half-up (factor to 3 places).
    """
    grid = dimension_grid(countries, technologies, first_year, last_year)
    capacity = C.compound_growth(
        F.col("base_capacity") * F.col("country_factor"), F.col("growth_rate"), F.col("year") - F.lit(first_year)
    )
    factor = C.clamp("capacity_factor", *CAPACITY_FACTOR_BOUNDS)
    return grid.select(
        "country",
        "year",
        "technology_type",
        F.round(capacity, 2).alias("capacity_mw"),
        F.round(C.annual_generation(capacity, factor), 2).alias("generation_gwh"),
        F.round(factor, 3).alias("capacity_factor"),
    )
