"""Audited publishing, downloads that fail, values beyond the exact decimals, and empty sources."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from terrace.plans import audit, gold, reports, runs, silver
from terrace.plans.refresh import Sources
from terrace.sources import schemas
from terrace.sources import storage as st
from terrace.sources.downloads import load_downloads

DAY = dt.datetime(2024, 1, 1)


def _quotes(spark, closes):
    rows = [(f"2024-01-{i + 1:02}", "A", 9.0, 11.0, 9.0, c, 5, "f", 1, DAY) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, schemas.QUOTES)


def _esg(spark, scores):
    rows = [("Co", "A", "Tech", s, 5.0, 5.0, 5.0, 1, f"2024-01-{i + 1:02}") for i, s in enumerate(scores)]
    return spark.createDataFrame(rows, schemas.RAW["esg_scores"])


def _energy(spark, capacities):
    rows = [("X", 2000 + i, "Solar PV", c, 2.0, 0.5) for i, c in enumerate(capacities)]
    return spark.createDataFrame(rows, schemas.RAW["energy_capacity"])


def test_a_failed_dataset_keeps_its_published_table(spark, tmp_path):
    root, path = str(tmp_path), lambda name: st.table_path(str(tmp_path), "silver", name)
    audit.audited_refresh(spark, Sources(_quotes(spark, [10.0]), _esg(spark, [20.0]), _energy(spark, [1.0])), root)
    files = st.data_files_local(path("stocks_clean"))
    # a close above the day's high, a score beyond its range in few enough rows, and no energy rows at all
    later = Sources(_quotes(spark, [10.0, 12.0]), _esg(spark, [20.0] * 29 + [50.0]), _energy(spark, []))
    checks = {(r.dataset, r.check_name): r for r in audit.audited_refresh(spark, later, root, max_pct=4).collect()}
    assert len(checks) == 9
    assert checks["stocks", "out_of_range"].failing_pct == 50.0 and not checks["stocks", "missing_keys"].published
    assert checks["esg", "out_of_range"].failing_pct == 3.33 and checks["esg", "out_of_range"].published
    assert checks["energy", "rejected_rows"].failing_pct is None and not checks["energy", "rejected_rows"].passed
    assert st.data_files_local(path("stocks_clean")) == files
    assert [spark.read.parquet(path(t)).count() for t in ("stocks_clean", "esg_clean", "energy_clean")] == [1, 30, 1]


def test_downloads_without_rows_are_reported(spark, tmp_path):
    rows = [(DAY, 1.0, 2.0, float("nan"), None, 7, 0.0), (DAY, 1.0, 2.0, float("nan"), None, 7, 0.0)]
    good = spark.createDataFrame(rows, "Date timestamp_ntz, Open double, High double, Low double, Close double, Volume long, Dividends double")
    folder = lambda ticker: tmp_path / f"t{ticker.encode().hex().upper()}"
    good.coalesce(1).write.parquet(str(folder("bp é/ ")))
    good.limit(0).coalesce(1).write.parquet(str(folder("none")))
    for name, content in (("cut", b"PAR1 made up"), ("blank", b"")):
        folder(name).mkdir()
        (folder(name) / "prices.parquet").write_bytes(content)
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        for _ in range(2):
            loaded = load_downloads(spark, str(tmp_path), str(tmp_path / "out" / "tables"))
            assert [tuple(r) for r in loaded.quotes.collect()] == [("2024-01-01", "bp é/ ", 1.0, 2.0, None, None, 7)] * 2
            assert {r.ticker for r in loaded.skipped.collect()} >= {"none", "cut"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_huge_value_changes_its_own_row_and_group_only(spark):
    energy = _energy(spark, [1e12, 1e300, 4.0]).unionByName(_energy(spark, [3.0, 5.0, 6.0]).withColumn("country", F.lit("Y")))
    clean = silver.silver_energy(energy)
    got = {(r.country, r.year): r for r in clean.collect()}
    assert got["X", 2000].avg_generation_mwh_per_mw == 0.0 and got["X", 2002].avg_generation_mwh_per_mw == 500.0
    totals = {(r.country, r.year): r.total_capacity_mw for r in gold.energy_trend_summary(clean).collect()}
    assert totals["X", 2001] == 1e300 and totals["Y", 2001] == 5.0
    assert {r.share_pct for r in reports.technology_mix(clean).collect()} == {100.0}
    assert reports.technology_growth(clean).first().last_capacity_mw == 10.0

    esg = silver.silver_esg(_esg(spark, [1e12, 20.0]).unionByName(_esg(spark, [20.11, 20.12]).withColumn("sector", F.lit("Energy")).withColumn("ticker", F.lit("B"))))
    means = {r.sector: r.avg_total_esg_risk for r in gold.esg_sector_summary(esg).collect()}
    assert means == {"Tech": pytest.approx(5e11 + 10), "Energy": 20.12}
    assert {r.sector: r.avg_total_esg_risk for r in reports.sector_headlines(esg).collect()} == means


def test_loads_accept_an_empty_source(spark, tmp_path):
    _quotes(spark, []).write.parquet(str(tmp_path / "quotes.parquet"))
    for job in (runs.quotes_append_load, runs.quotes_incremental_refresh):
        assert job(spark, str(tmp_path)).count() == 0
