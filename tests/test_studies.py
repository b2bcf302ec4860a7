"""Small series with results worked out by hand."""

import datetime as dt

import pytest

from terrace.plans import studies

DAY = dt.date(2024, 1, 1)


def closes(spark, **series):
    rows = [(DAY + dt.timedelta(days=i), t, float(c)) for t, cs in series.items() for i, c in enumerate(cs) if c is not None]
    return spark.createDataFrame(rows, "date date, ticker string, close double")


def day(n):
    return DAY + dt.timedelta(days=n)


def test_drawdown(spark):
    got = {r.ticker: tuple(r)[1:] for r in studies.drawdown_profile(closes(spark, A=[100, 100, 50, 80, 50, 120, 90], B=[1, 2, 3])).collect()}
    assert got["A"] == (50.0, day(1), day(2), day(5), 25.0)
    assert got["B"] == (0.0, None, None, None, 0.0)


def test_beta_uses_common_days_only(spark):
    frame = closes(spark, I=[100, 110, 99, 99], A=[10, 12, None, 12 * 0.8], C=[None, None, None, None, 5])
    got = {r.ticker: tuple(r)[1:] for r in studies.benchmark_beta(frame, "I").collect()}
    # A moves by 20 % and -20 % while the index moves by 10 % and -10 %
    assert got["A"] == (2, pytest.approx(2.0), pytest.approx(1.0))
    assert got["I"] == (3, pytest.approx(1.0), pytest.approx(1.0))
    assert got["C"] == (0, None, None)


def test_backtest(spark):
    rows = [(day(0), 10.0, 1.0, 2.0, False), (day(1), 10.0, 3.0, 2.0, True), (day(2), 15.0, 2.0, 2.0, False), (day(3), 20.0, 3.0, 2.0, True), (day(4), 30.0, 4.0, 2.0, False)]
    ma = spark.createDataFrame([("A", *r) for r in rows], "ticker string, date date, close double, ma_7d double, ma_30d double, golden_cross boolean")
    r = studies.golden_cross_backtest(ma).first()
    assert tuple(r) == ("A", 2, 2, pytest.approx(50.0), pytest.approx(125.0), pytest.approx(200.0))


def test_missing_years_are_filled(spark):
    e = spark.createDataFrame([("X", "Solar", 2016, 100.0, 0.0), ("X", "Solar", 2019, 160.0, 3.0)], "country string, energy_type string, year long, installed_capacity_mw double, generation_gwh double")
    got = [tuple(r)[2:] for r in studies.energy_capacity_filled(e).orderBy("year").collect()]
    assert got == [(2016, 100.0, 0.0, False), (2017, pytest.approx(120.0), pytest.approx(1.0), True), (2018, pytest.approx(140.0), pytest.approx(2.0), True), (2019, 160.0, 3.0, False)]


def test_company_versions(spark):
    rows = [(day(0), "Old", None), (day(1), "Old", "Tech "), (day(2), "Old", "tech"), (day(3), "New", None), (day(4), "Old", "Tech")]
    e = spark.createDataFrame([("A", *r) for r in rows], "ticker string, last_processing_date date, company_name string, sector string")
    got = [tuple(r)[1:] for r in studies.company_history(e).orderBy("version").collect()]
    assert got == [(1, "Old", "Tech", day(0), day(2), False), (2, "New", "tech", day(3), day(3), False), (3, "Old", "Tech", day(4), None, True)]
