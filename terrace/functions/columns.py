"""Column formulas shared by the table jobs and reports.

Each function returns a ``Column`` so Spark evaluates it inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

# Values that must stay as they are for results to match the published tables.
SOURCE_TAG_QUOTES = "yahoo_finance_csv"  # bronze source tag of quote rows
SOURCE_TAG_ESG = "yahoo_finance_esg_csv"  # bronze source tag of ESG rows
SOURCE_TAG_ENERGY = "global_trends_csv"  # bronze source tag of energy rows

# ESG risk bands: total score below 20 is Low, below 30 Medium, else High.
ESG_RISK_BANDS = ((20.0, "Low"), (30.0, "Medium"))
ESG_RISK_TOP = "High"
# ESG rating bands: below 20 AAA, 25 AA, 30 A, 35 BBB, 40 BB, 45 B, else CCC (all bounds strict).
ESG_RATING_BANDS = ((20.0, "AAA"), (25.0, "AA"), (30.0, "A"), (35.0, "BBB"), (40.0, "BB"), (45.0, "B"))
ESG_RATING_TOP = "CCC"
# Daily-return volatility bands: below 2 Low, below 4 Medium, else High.
VOLATILITY_BANDS = ((2.0, "Low"), (4.0, "Medium"))
VOLATILITY_TOP = "High"
# Technologies whose output follows the weather; every other type is dispatchable.
VARIABLE_TECHNOLOGIES = ("Solar PV", "Onshore Wind", "Offshore Wind", "Concentrated Solar")
TRADING_DAYS_PER_YEAR = 252
HOURS_PER_YEAR = 8760

# Decimal type used for exact means and ratios of fixed-place inputs (scores with
# 2 places, capacity factors with 3): eight fraction digits hold every input
# exactly and the mean keeps twelve, enough to decide every half-up tie. It ends at 10^12; larger values are
# computed as doubles, which concerns their own row or group alone.
EXACT = "decimal(20,8)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values, null included, pass unchanged."""
    return F.nanvl(col_(c), F.lit(None).cast("double"))


def parse_date(s: str | Column) -> Column:
    """Text in strict ``yyyy-MM-dd`` form to a date; anything else is null."""
    return F.try_to_date(col_(s), "yyyy-MM-dd")


def format_date(d: str | Column) -> Column:
    """Date or timestamp to ``yyyy-MM-dd`` text."""
    return F.date_format(col_(d), "yyyy-MM-dd")


def calendar_parts(d: str | Column, parts: Sequence[str] = ("year", "month", "quarter")) -> list[Column]:
    """Year, month and quarter of a date as int columns named after the part."""
    fns = {"year": F.year, "month": F.month, "quarter": F.quarter}
    return [fns[p](col_(d)).alias(p) for p in parts]


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts)) / 86400).cast("int"))


def round_metric(x: str | Column, places: int) -> Column:
    """Half-up rounding; zero places gives a long."""
    r = F.round(col_(x), places)
    return r.cast("long") if places == 0 else r


def exact(x: str | Column) -> Column:
    """``x`` as an exact decimal; null where it does not fit."""
    return col_(x).try_cast(EXACT)


def exact_mean(x: str | Column, places: int) -> Column:
    """Aggregate: mean of fixed-place values computed in decimal, rounded half-up.

    A double mean of two-place values lands next to, not on, a .xx5 tie and
    then rounds by accident of summation order; the decimal mean is exact.
    """
    fits = F.count(exact(x)) == F.count(x)
    return F.when(fits, F.round(F.avg(exact(x)), places).cast("double")).otherwise(F.round(F.avg(x), places))


def exact_sum(x: str | Column, places: int, over: WindowSpec | None = None) -> Column:
    """Aggregate or, with ``over``, window function: sum of fixed-place values computed in decimal, rounded half-up."""
    n, fitting, total, plain = (c if over is None else c.over(over) for c in (F.count(x), F.count(exact(x)), F.sum(exact(x)), F.sum(x)))
    return F.when(fitting == n, F.round(total, places).cast("double")).otherwise(F.round(plain, places))


def exact_difference(a: str | Column, b: str | Column, places: int) -> Column:
    """``round(a - b)`` of fixed-place values, computed in decimal."""
    return F.coalesce(F.round(exact(a) - exact(b), places).cast("double"), F.round(col_(a) - col_(b), places))


def exact_ratio(num: str | Column, den: str | Column, factor: int, places: int) -> Column:
    """``round(num * factor / den, places)`` in decimal; null when ``den`` is 0 or null."""
    ratio = F.round(F.try_divide(exact(num) * factor, exact(den)), places).cast("double")
    return F.coalesce(ratio, F.round(F.try_divide(col_(num).cast("double") * factor, col_(den).cast("double")), places))


def exact_ratio_pct(num: str | Column, den: str | Column, places: int) -> Column:
    """``round(num / den * 100, places)`` in decimal; null when ``den`` is 0 or null."""
    return exact_ratio(num, den, 100, places)


def count_ratio_pct(num: str | Column, den: str | Column, places: int) -> Column:
    """``exact_ratio_pct`` for whole numbers of rows, however many."""
    n = col_(num).cast("decimal(20,0)")
    d = col_(den).cast("decimal(20,0)")
    return F.round(F.try_divide(n * 100, d), places).cast("double")


def change_pct(new: str | Column, old: str | Column, places: int | None = 2) -> Column:
    """Percent change from ``old`` to ``new``; null when ``old`` is 0 or null.

    With ``places`` the division is exact (decimal) and rounded half-up; with
    ``None`` it is a plain unrounded double.
    """
    if places is None:
        return F.try_divide(col_(new) - col_(old), col_(old)) * 100
    change = F.round(F.try_divide((exact(new) - exact(old)) * 100, exact(old)), places).cast("double")
    return F.coalesce(change, F.round(F.try_divide(col_(new) - col_(old), col_(old)) * 100, places))


def band(x: str | Column, bands: Sequence[tuple[float, str]], top: str, null_label: str | None = "top") -> Column:
    """Label of the first band whose strict upper bound exceeds ``x``, else ``top``.

    ``null_label="top"`` sends null to the top band (a missing volatility is
    treated as the riskiest); ``None`` keeps null as null.
    """
    c = col_(x)
    expr = None
    if null_label is None:
        expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for upper, label in bands:
        expr = F.when(c < upper, label) if expr is None else expr.when(c < upper, label)
    return expr.otherwise(top)


def esg_risk_category(score: str | Column, keep_null: bool = False) -> Column:
    return band(score, ESG_RISK_BANDS, ESG_RISK_TOP, None if keep_null else "top")


def esg_rating(score: str | Column, keep_null: bool = False) -> Column:
    return band(score, ESG_RATING_BANDS, ESG_RATING_TOP, None if keep_null else "top")


def volatility_category(vol: str | Column) -> Column:
    return band(vol, VOLATILITY_BANDS, VOLATILITY_TOP)


def has_controversy(score: str | Column) -> Column:
    """``score > 0``; a null score counts as no controversy."""
    return F.coalesce(col_(score) > 0, F.lit(False))


def price_range(high: str | Column = "high", low: str | Column = "low") -> Column:
    return col_(high) - col_(low)


def intraday_return(open_: str | Column = "open", close: str | Column = "close") -> Column:
    """Open-to-close return as a fraction; null when open is null or 0."""
    return F.try_divide(col_(close) - col_(open_), col_(open_))


def capacity_utilization(factor: str | Column = "capacity_factor") -> Column:
    """Capacity factor as a percent, 2 places."""
    return exact_ratio(factor, F.lit(1), 100, 2)


def generation_per_mw(gwh: str | Column = "generation_gwh", mw: str | Column = "capacity_mw") -> Column:
    """MWh generated per MW installed, 2 places; null when capacity is 0."""
    return exact_ratio(gwh, mw, 1000, 2)


def implied_capacity_factor(gwh: str | Column, mw: str | Column) -> Column:
    """Share of the year at full output implied by generation and capacity, unrounded."""
    return F.try_divide(col_(gwh) * 1000, col_(mw) * HOURS_PER_YEAR)


def technology_group(tech: str | Column) -> Column:
    return F.when(col_(tech).isin(*VARIABLE_TECHNOLOGIES), "Variable").otherwise("Dispatchable")


def sharpe_proxy(mean: str | Column, vol: str | Column) -> Column:
    """Mean over volatility, 4 places, when volatility is positive; else 0."""
    return F.when(col_(vol) > 0, F.round(col_(mean) / col_(vol), 4)).otherwise(F.lit(0.0))


def annualized_return(mean: str | Column) -> Column:
    return F.round(col_(mean) * TRADING_DAYS_PER_YEAR, 2)


def annualized_volatility(vol: str | Column) -> Column:
    return F.round(col_(vol) * math.sqrt(TRADING_DAYS_PER_YEAR), 2)


def clamp(x: str | Column, lo: float, hi: float) -> Column:
    """Bound ``x`` to ``[lo, hi]``; null stays null (``least``/``greatest`` skip nulls)."""
    c = col_(x)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def compound_growth(base: str | Column, rate: str | Column, years: str | Column) -> Column:
    return col_(base) * F.pow(1 + col_(rate), col_(years))


def annual_generation(mw: str | Column, factor: str | Column) -> Column:
    """GWh produced in a year by ``mw`` running at ``factor``."""
    return col_(mw) * col_(factor) * HOURS_PER_YEAR / 1000
