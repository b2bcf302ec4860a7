"""Per-entity time-series windows: returns, moving means, crossovers and growth.

Every function partitions by the entity and orders by time, so Spark shuffles
once on the entity and evaluates all windows that share the spec in one sort.
An entity's series is bounded by its calendar (one row per day or year), so
a single entity never outgrows one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.columns import change_pct, round_metric


def series_window(entity: str | Sequence[str], time: str):
    keys = [entity] if isinstance(entity, str) else list(entity)
    return Window.partitionBy(*keys).orderBy(F.col(time).asc_nulls_first())


def period_return(entity: str, time: str, value: str) -> Column:
    """Percent change of ``value`` against the entity's previous dated row.

    0 on the entity's first dated row; null when the previous value is 0 and
    on rows without a time (they sort first and never serve as previous).
    """
    w = series_window(entity, time)
    prev = F.lag(value).over(w)
    prev_time = F.lag(time).over(w)
    return (
        F.when(F.col(time).isNull(), F.lit(None).cast("double"))
        .when(prev_time.isNull(), F.lit(0.0))
        .otherwise(F.try_divide(F.col(value) - prev, prev) * 100)
    )


def moving_mean(entity: str, time: str, value: str, rows: int, places: int | None = 2) -> Column:
    """Mean of ``value`` over the current and up to ``rows - 1`` preceding rows.

    Rows count, not calendar days; early rows use a shorter frame.
    """
    w = series_window(entity, time).rowsBetween(1 - rows, Window.currentRow)
    m = F.avg(value).over(w)
    return m if places is None else round_metric(m, places)


def crossed_above(entity: str, time: str, fast: str, slow: str) -> Column:
    """True when ``fast > slow`` now and ``fast <= slow`` on the previous row; never null."""
    w = series_window(entity, time)
    now = F.col(fast) > F.col(slow)
    before = F.lag(fast).over(w) <= F.lag(slow).over(w)
    return F.coalesce(now & before, F.lit(False))


def change_vs_previous(partition: str | Sequence[str], order: str, value: str, places: int = 2) -> Column:
    """Percent change of ``value`` against the previous row of the partition, even across gaps.

    Null on the first row and when the previous value is 0.
    """
    w = series_window(partition, order)
    return change_pct(F.col(value), F.lag(value).over(w), places)


def elapsed_fraction(entity: str, time: str) -> Column:
    """Days since the entity's first period over days from its first to last; 0 for one period."""
    w = Window.partitionBy(entity)
    first = F.min(time).over(w)
    last = F.max(time).over(w)
    span = F.datediff(last, first)
    return F.when(span == 0, F.lit(0.0)).otherwise(F.datediff(F.col(time), first) / span)

