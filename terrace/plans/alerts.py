"""Price and risk alerts: days on which a ticker crosses a threshold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.columns import VOLATILITY_BANDS
from terrace.operators.timeseries import series_window

# A daily close-to-close move of at least this many percent, either way, raises an alert.
LARGE_MOVE_PCT = 10.0
# Rows in the rolling volatility window, and the volatility at which a ticker becomes High risk.
VOLATILITY_ROWS = 30
HIGH_RISK_VOLATILITY = VOLATILITY_BANDS[-1][0]


def _crossed_up(now: Column, before: Column, level: Column) -> Column:
    """True when ``now`` is above ``level`` and ``before`` was at or below it."""
    return F.coalesce((now > level) & (before <= level), F.lit(False))


def price_alerts(
    stocks: DataFrame,
    large_move_pct: float = LARGE_MOVE_PCT,
    volatility_rows: int = VOLATILITY_ROWS,
    high_volatility: float = HIGH_RISK_VOLATILITY,
) -> DataFrame:
    """One row per ticker, day and alert raised that day.

    Alerts, all computed on silver quotes with one shuffle per ticker:

    * ``golden_cross``: the 7-row mean of close rises above the 30-row mean;
    * ``close_above_ma_90d`` / ``close_below_ma_90d``: close crosses its 90-row mean;
    * ``large_move``: ``|daily_return| >= large_move_pct``;
    * ``high_volatility``: the sample deviation of the last ``volatility_rows``
      daily returns rises to ``high_volatility`` or above (the High risk band).

    ``value`` is the measure that crossed and ``threshold`` the level it crossed.
    Means compare unrounded values. Only full frames count: a mean of 30 rows exists from a ticker's
    30th row on, and the deviation leaves out the first row, which has no return of its own.
    """
    dated = stocks.where(F.col("date").isNotNull()).select("date", "ticker", "close", "daily_return")
    w = series_window("ticker", "date")

    def frame(n: int):
        return w.rowsBetween(1 - n, Window.currentRow)

    def mean(n: int) -> Column:
        return F.when(F.row_number().over(w) >= n, F.avg("close").over(frame(n)))

    with_measures = dated.select(
        "date",
        "ticker",
        "close",
        "daily_return",
        mean(7).alias("ma_7"),
        mean(30).alias("ma_30"),
        mean(90).alias("ma_90"),
        F.when(F.row_number().over(w) > volatility_rows, F.stddev_samp("daily_return").over(frame(volatility_rows))).alias("vol"),
    )
    measures = ("close", "ma_7", "ma_30", "ma_90", "vol")
    with_prev = with_measures.select("*", *[F.lag(m).over(w).alias(f"prev_{m}") for m in measures])
    prev = {m: F.col(f"prev_{m}") for m in measures}
    c, ma7, ma30, ma90, vol = (F.col(x) for x in measures)
    candidates = [
        ("golden_cross", _crossed_up(ma7 - ma30, prev["ma_7"] - prev["ma_30"], F.lit(0.0)), ma7, ma30),
        ("close_above_ma_90d", _crossed_up(c - ma90, prev["close"] - prev["ma_90"], F.lit(0.0)), c, ma90),
        ("close_below_ma_90d", _crossed_up(ma90 - c, prev["ma_90"] - prev["close"], F.lit(0.0)), c, ma90),
        ("large_move", F.coalesce(F.abs(F.col("daily_return")) >= large_move_pct, F.lit(False)), F.col("daily_return"), F.lit(large_move_pct)),
        (
            "high_volatility",
            F.coalesce((vol >= high_volatility) & ((prev["vol"] < high_volatility) | prev["vol"].isNull()), F.lit(False)),
            vol,
            F.lit(high_volatility),
        ),
    ]
    alerts = F.filter(
        F.array(
            *[
                F.when(cond, F.struct(F.lit(name).alias("alert"), value.cast("double").alias("value"), level.cast("double").alias("threshold")))
                for name, cond, value, level in candidates
            ]
        ),
        lambda a: a.isNotNull(),
    )
    return with_prev.select("date", "ticker", F.explode(alerts).alias("a")).select(
        "date", "ticker", "a.alert", "a.value", "a.threshold"
    )
