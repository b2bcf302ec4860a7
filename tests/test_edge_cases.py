"""Hand-built rows with the awkward cases each job has to get right."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from terrace.operators import quality as Q
from terrace.plans import gold as G
from terrace.plans import refresh as RF
from terrace.plans import reports as R
from terrace.plans import scenarios as SC
from terrace.plans import silver as S
from terrace.sources import schemas
from terrace.sources import storage as st

T0 = dt.datetime(2024, 1, 1, 18, 0, 0)


def quotes(spark, rows):
    """rows: (date text, ticker, close, volume[, received offset hours, open])."""
    out = []
    for r in rows:
        date, ticker, close, volume = r[:4]
        hours = r[4] if len(r) > 4 else 0
        open_ = r[5] if len(r) > 5 else close
        out.append((date, ticker, open_, close, close, close, volume, "feed-a", 1, T0 + dt.timedelta(hours=hours)))
    return spark.createDataFrame(out, schemas.QUOTES)


def days(n, start=dt.date(2024, 1, 1)):
    return [(start + dt.timedelta(days=i)).isoformat() for i in range(n)]


def by_date(df):
    return [r.asDict() for r in df.orderBy(F.col("date").asc_nulls_first()).collect()]


def test_filters_first_row_and_risk_profile(spark):
    d = days(6)
    rows = [(d[0], "A", 100.0, 100), (d[1], "A", 110.0, 100), (d[2], "A", None, 100),
            (d[3], "A", 500.0, 0), (d[4], "A", 99.0, 100), (d[5], "A", 108.9, 100)]
    s = S.silver_quotes(quotes(spark, rows))
    got = [r["daily_return"] for r in by_date(s)]
    assert len(got) == 4
    for a, e in zip(got, [0.0, 10.0, -10.0, 10.0]):
        assert math.isclose(a, e, abs_tol=1e-9)
    p = G.portfolio_risk_profile(s).first()
    assert (p.avg_daily_return, p.volatility, p.sharpe_ratio_proxy, p.risk_category) == (2.5, 9.5743, 0.2611, "High")
    assert (p.annualized_return_pct, p.annualized_volatility_pct) == (630.0, 151.99)


def test_latest_arrival_wins_a_repeated_key(spark):
    d = days(2)
    rows = [(d[0], "A", 100.0, 100), (d[1], "A", 120.0, 100, 5), (d[1], "A", 110.0, 100, 1)]
    got = by_date(S.silver_quotes(quotes(spark, rows)))
    assert [(r["close"], r["daily_return"]) for r in got] == [(100.0, 0.0), (120.0, 20.0)]


def test_larger_values_break_an_arrival_tie(spark):
    d = days(1)
    rows = [(d[0], "A", 110.0, 100, 1), (d[0], "A", 120.0, 100, 1)]
    assert [r["close"] for r in by_date(S.silver_quotes(quotes(spark, rows)))] == [120.0]


def test_warm_up_cross_on_row_eight(spark):
    d = days(8)
    rows = [(d[i], "A", 10.0, 100) for i in range(7)] + [(d[7], "A", 18.0, 100)]
    g = by_date(G.quotes_moving_avg(S.silver_quotes(quotes(spark, rows))))
    assert (g[7]["ma_7d"], g[7]["ma_30d"]) == (11.14, 11.0)
    assert [r["golden_cross"] for r in g] == [False] * 7 + [True]


def test_single_row_and_flat_series(spark):
    d = days(3)
    one = G.portfolio_risk_profile(S.silver_quotes(quotes(spark, [(d[0], "A", 50.0, 10)]))).first()
    assert (one.volatility, one.sharpe_ratio_proxy, one.risk_category, one.annualized_volatility_pct) == (None, 0.0, "High", None)
    flat = G.portfolio_risk_profile(S.silver_quotes(quotes(spark, [(x, "B", 20.0, 10) for x in d]))).first()
    assert (flat.volatility, flat.sharpe_ratio_proxy, flat.risk_category) == (0.0, 0.0, "Low")


def test_zero_close_gives_null_return(spark):
    d = days(2)
    got = by_date(S.silver_quotes(quotes(spark, [(d[0], "A", 0.0, 10), (d[1], "A", 5.0, 10)])))
    assert [r["daily_return"] for r in got] == [0.0, None]


def test_half_up_tie_in_moving_mean(spark):
    d = days(2)
    g = by_date(G.quotes_moving_avg(S.silver_quotes(quotes(spark, [(d[0], "A", 1.00, 10), (d[1], "A", 1.01, 10)]))))
    assert g[1]["ma_7d"] == 1.01


def test_bad_dates_are_kept_with_null_parts_and_quarantined(spark):
    d = days(2)
    # made-up faulty lines for the test
    q = quotes(spark, [("junk", "A", 10.0, 10), (d[0], "A", 11.0, 10), ("2019-02-30", "A", 12.0, 10),
                       (d[1], "A", float("nan"), 10), (d[1], "B", 5.0, None)])
    s = S.silver_quotes(q)
    null_dated = s.where(F.col("date").isNull()).collect()
    assert len(null_dated) == 1  # one null-date row per ticker survives dedup
    r = null_dated[0]
    assert (r.year, r.month, r.quarter, r.daily_return) == (None, None, None, None)
    assert s.where(F.col("date").isNotNull()).count() == 1
    valid, quarantine = Q.split_quarantine(q)
    failed = sorted(tuple(r.failed_columns) for r in quarantine.collect())
    assert failed == [("close",), ("date",), ("date",), ("volume",)]
    assert valid.count() + quarantine.count() == q.count()


def test_strict_rule_drops_missing_prices(spark):
    d = days(2)
    q = quotes(spark, [(d[0], "A", 10.0, 10, 0, None), (d[1], "A", 11.0, 10)])
    assert S.silver_quotes(q).count() == 2
    strict = S.silver_quotes(q, strict=True).collect()
    assert [(r.close, r.daily_return) for r in strict] == [(11.0, 0.0)]


ESG_CASES = [
    (19.99, 0, "Low", "AAA", False), (20.0, None, "Medium", "AA", False), (24.99, 1, "Medium", "AA", True),
    (25.0, 0, "Medium", "A", False), (29.99, 0, "Medium", "A", False), (30.0, 2, "High", "BBB", True),
    (35.0, 0, "High", "BB", False), (40.0, 0, "High", "B", False), (45.0, 5, "High", "CCC", True),
]


def esg_frame(spark, extra=()):
    rows = [(f"Co{i}", f"T{i}", "Tech", t, 10.0, 8.0, 8.0, c, "2024-03-31") for i, (t, c, *_rest) in enumerate(ESG_CASES)]
    rows.append(("Co9", "T9", "Tech", None, 10.0, 8.0, 8.0, 3, "2024-03-31"))
    rows.extend(extra)
    return spark.createDataFrame(rows, schemas.ESG_SCORES)


def test_esg_bands_ratings_and_flags(spark):
    got = {r.total_esg_risk_score: (r.risk_category, r.esg_rating, r.has_controversy) for r in S.silver_esg(esg_frame(spark)).collect()}
    assert len(got) == 9
    for total, _c, cat, rating, flag in ESG_CASES:
        assert got[total] == (cat, rating, flag)


def test_sector_summary_counts_assessments(spark):
    row = G.esg_sector_summary(S.silver_esg(esg_frame(spark))).first()
    assert (row.company_count, row.avg_total_esg_risk, row.avg_controversy_score) == (9, 30.0, 1.0)
    assert (row.high_risk_companies, row.medium_risk_companies, row.low_risk_companies) == (4, 4, 1)
    assert row.controversy_rate_pct == 33.33
    second = ("Co0", "T0", "Tech", 18.0, 10.0, 8.0, 8.0, 0, "2024-02-15")
    again = G.esg_sector_summary(S.silver_esg(esg_frame(spark, [second]))).first()
    assert again.company_count == 10


ENERGY = [
    ("X", 2020, "Solar PV", 100.0, 157.68, 0.18), ("X", 2020, "Hydropower", 200.0, 700.8, 0.4),
    ("X", 2022, "Solar PV", 450.0, 788.4, 0.2), ("Y", 2020, None, 0.0, 0.0, None),
    ("Y", 2021, "Biomass", 10.0, 61.32, 0.7), ("Y", 2022, "Biomass", None, 1.0, 0.7),
]


def test_energy_silver_and_trends(spark):
    e = S.silver_energy(spark.createDataFrame(ENERGY, schemas.ENERGY_CAPACITY))
    rows = {(r.country, r.year, r.energy_type): r for r in e.collect()}
    assert len(rows) == 5
    solar = rows[("X", 2020, "Solar PV")]
    assert (solar.capacity_utilization_pct, solar.avg_generation_mwh_per_mw, solar.renewable_type_group) == (18.0, 1576.8, "Variable")
    none_type = rows[("Y", 2020, None)]
    assert (none_type.capacity_utilization_pct, none_type.avg_generation_mwh_per_mw, none_type.renewable_type_group) == (None, None, "Dispatchable")
    trends = {(r.country, r.year): r for r in G.energy_trend_summary(e).collect()}
    x20 = trends[("X", 2020)]
    assert (x20.total_capacity_mw, x20.total_generation_gwh, x20.avg_capacity_factor, x20.energy_type_count, x20.capacity_growth_pct) == (
        300.0, 858.48, 0.29, 2, None)
    assert trends[("X", 2022)].capacity_growth_pct == 50.0
    assert trends[("Y", 2020)].energy_type_count == 0
    assert trends[("Y", 2021)].capacity_growth_pct is None


def test_backfill_example_and_single_quarter(spark):
    companies = spark.createDataFrame([("T1", "Co", "Tech", 3.0)], schemas.COMPANIES)
    esg = spark.createDataFrame([], schemas.ESG_SCORES)
    rows = SC.esg_trend_backfill(companies, esg, dt.date(2020, 3, 1), dt.date(2020, 10, 15)).orderBy("last_processing_date").collect()
    assert [r.total_esg_risk_score for r in rows] == [25.0, 23.51, 22.0]
    assert [r.last_processing_date for r in rows] == ["2020-03-31", "2020-06-30", "2020-09-30"]
    assert rows[0].controversy_score == 2
    one = SC.esg_trend_backfill(companies, esg, dt.date(2020, 3, 1), dt.date(2020, 4, 15)).collect()
    assert [r.total_esg_risk_score for r in one] == [25.0]
    assert SC.quarter_calendar(companies, dt.date(2020, 4, 1), dt.date(2020, 6, 29)).count() == 0


def test_projection_example(spark):
    countries = spark.createDataFrame([("C", "R", 1.0)], schemas.COUNTRIES)
    tech = spark.createDataFrame([("Solar PV", 50000.0, 0.25, 0.18)], schemas.TECHNOLOGIES)
    rows = SC.capacity_projection(countries, tech, 2020, 2022).orderBy("year").collect()
    assert [r.capacity_mw for r in rows] == [50000.0, 62500.0, 78125.0]
    assert [r.generation_gwh for r in rows] == [78840.0, 98550.0, 123187.5]


def test_inventory_reports_missing_and_raises_on_corrupt(spark, tmp_path):
    root = str(tmp_path / "wh")
    df = spark.createDataFrame([(1,)], "x int")
    for layer, name in st.LAYER_TABLES[:-1]:
        st.table_overwrite(df, root, layer, name)
    inv = RF.layer_inventory(spark, root).collect()
    assert len(inv) == 10
    missing = [r for r in inv if r.status == "missing"]
    assert [(r.table_name, r.row_count) for r in missing] == [("portfolio_risk_profile", None)]
    status = {r.layer: r.status for r in RF.layer_status(RF.layer_inventory(spark, root)).collect()}
    assert status == {"bronze": "SUCCESS", "silver": "SUCCESS", "gold": "FAILED"}
    bad = tmp_path / "wh" / "gold" / "portfolio_risk_profile"
    bad.mkdir(parents=True)
    (bad / "part-0.parquet").write_bytes(b"not parquet")  # deliberately corrupt file for the test
    with pytest.raises(Exception):
        RF.layer_inventory(spark, root).collect()


def test_range_rules_and_null_shares(spark):
    # made-up faulty quote lines for the test
    q = spark.createDataFrame(
        [("2024-01-01", "A", 10.0, 12.0, 9.0, 13.0, 5, "f", 1, T0),
         ("2024-01-02", "A", -1.0, 12.0, 9.0, 10.0, -5, "f", 1, T0),
         ("2024-01-03", "A", float("nan"), 12.0, 9.0, 10.0, None, "f", 1, T0)],
        schemas.QUOTES,
    )
    got = {r.rule: (r.checked, r.violations) for r in Q.rule_violations(q, "quotes", Q.QUOTE_RULES).collect()}
    assert got["close_within_low_high"] == (3, 1)
    assert got["open_within_low_high"] == (2, 1)
    assert got["prices_positive"] == (2, 1)
    assert got["volume_non_negative"] == (2, 1)
    nulls = {r.column_name: (r.null_count, r.null_pct) for r in Q.null_counts(q, "quotes").collect()}
    assert nulls["open"] == (1, 33.33) and nulls["volume"] == (1, 33.33) and nulls["ticker"] == (0, 0.0)


def test_schema_check_flags_missing_unexpected_and_bad_values(spark):
    df = spark.createDataFrame([("2024-01-01", "A", 1.0, "x"), ("junk", "B", 2.0, "y")], "date string, ticker string, close double, extra string")
    got = {r.column_name: (r.status, r.bad_values) for r in Q.schema_check(df, Q.QUOTES_EXPECTED).collect()}
    assert got["date"] == ("mistyped", 1)
    assert got["open"] == ("missing", None)
    assert got["extra"] == ("unexpected", None)
    assert got["close"] == ("ok", 0)


def test_company_dimension_takes_latest_name(spark):
    rows = [("Old Name", "T1", "Tech", 20.0, 5.0, 5.0, 5.0, 0, "2023-03-31"),
            ("New Name", "T1", "Energy", 21.0, 5.0, 5.0, 5.0, 0, "2024-03-31"),
            ("Undated", "T1", "Tech", 22.0, 5.0, 5.0, 5.0, 0, "bad")]
    dim = R.company_dimension(S.silver_esg(spark.createDataFrame(rows, schemas.ESG_SCORES))).first()
    assert (dim.company_name, dim.sector, dim.assessments) == ("New Name", "Energy", 3)
    assert (dim.first_assessed, dim.last_assessed) == (dt.date(2023, 3, 31), dt.date(2024, 3, 31))


def test_normalize_union_and_conform(spark, tmp_path):
    from terrace.operators import cleaning as CL

    dl = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 10, 1.4)],
        "Date timestamp, Open double, High double, Low double, Close double, Volume bigint, `Adj Close` double",
    )
    a = CL.normalize_quotes(dl, "AAA")
    assert a.columns == ["date", "ticker", "open", "high", "low", "close", "volume"]
    assert a.first().date == "2024-01-02"
    both = CL.union_feeds([a, None, CL.normalize_quotes(dl, "BBB"), a])
    assert both.count() == 3
    p1 = str(tmp_path / "f1")
    a.write.parquet(p1)
    read = CL.read_feeds(spark, [p1, str(tmp_path / "absent")], a.schema)
    assert read.count() == 1
    c = CL.conform_columns(a, {"symbol": "ticker", "px": F.col("close") * 2})
    assert c.columns == ["symbol", "px"] and c.first().px == 3.0


def test_distributed_rank_matches_brute_force(spark, monkeypatch):
    from terrace.operators import ranking

    values = [5.0, 3.0, 5.0, None, 1.0, 9.0, 3.0, 3.0, 7.5, None, 0.0, -2.0] * 3
    df = spark.createDataFrame([(f"T{i}", v) for i, v in enumerate(values)], "ticker string, v double")
    expected = {f"T{i}": (None if v is None else 1 + sum(1 for w in values if w is not None and w > v)) for i, v in enumerate(values)}
    for per_bucket in (1_000_000, 2, 1):  # one bucket, and several buckets
        monkeypatch.setattr(ranking, "VALUES_PER_BUCKET", per_bucket)
        got = {r.ticker: r.rank for r in ranking.rank_descending(df, "v").collect()}
        assert got == expected


def test_csv_scan_tokens_and_kept_text(spark, tmp_path):
    from terrace.sources import csv as CSV

    folder = tmp_path / "landing"
    folder.mkdir()
    # made-up quote lines for the test, with the tokens vendors use for missing numbers
    (folder / "part-0.csv").write_text(
        "date,ticker,open,high,low,close,volume\n"
        "2024-01-02,NA,1.5,2,1,1.75,100.0\n"
        "junk,ABC ,NaN,N/A,NA,,7\n"
        ",XYZ,1e3,1000,999,1000.5,\n"
    )
    got = CSV.csv_scan(spark, str(folder), schemas.QUOTES_CSV).orderBy("ticker").collect()
    by = {r.ticker: r for r in got}
    assert by["NA"].volume == 100 and by["NA"].close == 1.75 and by["NA"].date == "2024-01-02"
    assert (by["ABC "].open, by["ABC "].high, by["ABC "].low, by["ABC "].close, by["ABC "].date) == (None, None, None, None, "junk")
    assert by["XYZ"].date is None and by["XYZ"].volume is None and by["XYZ"].open == 1000.0


def test_table_append_adds_rows(spark, tmp_path):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    root = str(tmp_path / "wh")
    assert st.table_append(df, root, "bronze", "t").row_count == 2
    st.table_append(df, root, "bronze", "t")
    assert st.table_scan(spark, root, "bronze", "t").count() == 4


def test_elapsed_fraction_matches_brute_force(spark):
    from terrace.operators.timeseries import elapsed_fraction

    dates = {"A": [dt.date(2020, 3, 31), dt.date(2020, 6, 30), dt.date(2020, 9, 30)], "B": [dt.date(2021, 1, 1)]}
    df = spark.createDataFrame([(k, d) for k, ds in dates.items() for d in ds], "e string, t date")
    got = {(r.e, r.t): r.f for r in df.select("e", "t", elapsed_fraction("e", "t").alias("f")).collect()}
    for k, ds in dates.items():
        span = (max(ds) - min(ds)).days
        for d in ds:
            expected = 0.0 if span == 0 else (d - min(ds)).days / span
            assert math.isclose(got[(k, d)], expected)
