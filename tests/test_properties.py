"""Properties over generated quote lines: keys, order independence, frame bounds, reruns."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terrace.plans import gold as G
from terrace.plans import silver as S
from terrace.sources import schemas
from tests.compare import _key

T0 = dt.datetime(2024, 1, 1, 18, 0, 0)
CLOCK = dt.datetime(2024, 6, 1, 12, 0, 0)

line = st.tuples(
    st.integers(0, 40),  # day offset
    st.sampled_from(["A", "B", "a", "A "]),
    st.one_of(st.none(), st.floats(0.5, 500, allow_nan=False), st.just(float("nan")), st.just(0.0)),
    st.one_of(st.none(), st.integers(-5, 1000)),
    st.integers(0, 5),  # arrival hour offset
    st.booleans(),  # bad date text
)


def frame(spark, lines):
    rows = []
    for day, ticker, close, volume, hours, bad in lines:
        date = "junk" if bad else (dt.date(2024, 1, 1) + dt.timedelta(days=day)).isoformat()
        rows.append((date, ticker, close, close, close, close, volume, "f", 1, T0 + dt.timedelta(hours=hours)))
    return spark.createDataFrame(rows, schemas.QUOTES)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(line, min_size=1, max_size=60))
def test_silver_keys_unique_and_order_free(spark, lines):
    df = frame(spark, lines)
    s = S.silver_quotes(df, as_of=CLOCK)
    assert s.count() == s.select("date", "ticker").distinct().count()
    shuffled = S.silver_quotes(frame(spark, list(reversed(lines))).repartition(3), as_of=CLOCK)
    assert rows(s) == rows(shuffled)
    assert rows(S.silver_quotes(df, as_of=CLOCK)) == rows(s)  # rerun with a fixed clock


@SETTINGS
@given(st.lists(line, min_size=1, max_size=60))
def test_moving_means_within_frame_and_no_back_to_back_crosses(spark, lines):
    g = G.quotes_moving_avg(S.silver_quotes(frame(spark, lines), as_of=CLOCK))
    w7 = F.expr("min(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)")
    x7 = F.expr("max(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)")
    checked = g.select("ma_7d", F.round(w7, 2).alias("lo"), F.round(x7, 2).alias("hi"),
                       F.expr("lag(golden_cross) OVER (PARTITION BY ticker ORDER BY date)").alias("prev"), "golden_cross")
    bad = checked.where((F.col("ma_7d") < F.col("lo")) | (F.col("ma_7d") > F.col("hi")) | (F.col("golden_cross") & F.col("prev")))
    assert bad.count() == 0
