"""Splits put into made-up series, and price jumps that are none."""

import datetime as dt
import random

import pytest

from terrace.plans.splits import split_adjusted_quotes

SCHEMA = "date date, ticker string, open double, high double, low double, close double, volume double"


def series(ticker, seed, events, days=120):
    """Made-up daily rows; ``events`` maps a day to (overnight factor, factor within the day, volume factor from then on)."""
    rng, close, loud, rows = random.Random(seed), 100.0, 1.0, []
    for i in range(days):
        night, within, volume = events.get(i, (1, 1, 1))
        opened = close * night * rng.uniform(0.99, 1.01)
        close, loud = opened * within * rng.uniform(0.97, 1.03), loud * volume
        rows.append((dt.date(2024, 1, 1) + dt.timedelta(days=i), ticker, opened, max(opened, close), min(opened, close), close, loud * rng.uniform(500, 2000)))
    return rows


def test_splits_are_found_and_undone(spark):
    rows = series("two", 1, {40: (1 / 2, 1, 2), 80: (1 / 3, 1, 3)}) + series("merged", 2, {60: (10, 1, 0.1)})
    rows += series("crash", 3, {50: (1, 0.5, 1)}) + series("news", 4, {50: (0.8, 1, 3)}) + series("calm", 5, {})
    got = split_adjusted_quotes(spark.createDataFrame(rows, SCHEMA)).collect()
    found = {(r.ticker, r.date.timetuple().tm_yday - 1): r.split_ratio for r in got if r.split_ratio}
    assert found == {("two", 40): 2.0, ("two", 80): 3.0, ("merged", 60): pytest.approx(0.1)}
    units = {"two": lambda i: 6 if i < 40 else 3 if i < 80 else 1, "merged": lambda i: 0.1 if i < 60 else 1}
    given = {r[:2]: r[2:] for r in rows}
    assert len(got) == len(rows)
    for r in got:
        by = units.get(r.ticker, lambda i: 1)(r.date.timetuple().tm_yday - 1)
        *prices, volume = given[r.date, r.ticker]
        assert tuple(r)[2:7] == pytest.approx((*(p / by for p in prices), volume * by))


def test_gaps_and_missing_values_are_no_splits(spark):
    day = dt.date(2024, 1, 1)
    rows = [(day, "gap", *[90.0] * 4, 1e3), (dt.date(2026, 1, 1), "gap", *[45.0] * 4, 2e3), (None, "gap", *[1.0] * 4, 1.0)]
    rows += [(day, "odd", None, None, None, 10.0, None), (day + dt.timedelta(1), "odd", None, None, None, 0.0, 5.0), (day + dt.timedelta(2), "odd", 0.0, 1.0, 1.0, None, 0.0)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = split_adjusted_quotes(frame)
    assert sorted(map(str, got.drop("split_ratio").collect())) == sorted(map(str, frame.where("date IS NOT NULL").collect()))
    assert got.where("split_ratio IS NOT NULL").isEmpty()
    assert split_adjusted_quotes(frame.limit(0)).isEmpty()
