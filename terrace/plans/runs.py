"""Runnable jobs: each takes a session and the folder of raw source tables.

These are the entry points a scheduler or a notebook calls. Each reads the raw
tables it needs, runs the library's transformations and, where the job stores
a table, writes it under a fresh folder in the cluster's shared folder
(``spark.checkpoint.dir``) and returns the table as read back. Report jobs
return their result DataFrame without storing it.
"""

from __future__ import annotations

import datetime as _dt
import logging
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.plans import alerts as AL
from terrace.plans import audit as AU
from terrace.plans import bronze as B
from terrace.plans import dashboard as D
from terrace.plans import gold as G
from terrace.plans import reports as R
from terrace.plans import refresh as RF
from terrace.plans import scenarios as SC
from terrace.plans import silver as S
from terrace.plans import studies as ST
from terrace.operators import quality as Q
from terrace.operators.masking import masked
from terrace.session import run_dir
from terrace.streaming import incremental as INC
from terrace.functions import columns as C
from terrace.sources import csv as CSV
from terrace.sources import raw, schemas
from terrace.sources import storage as st

log = logging.getLogger("terrace")


def _store(spark: SparkSession, df: DataFrame, label: str, layer: str, name: str, root: str | None = None) -> DataFrame:
    root = root or run_dir(spark, label)
    written = st.table_overwrite(df, root, layer, name)
    log.info("wrote %d rows to %s", written.row_count, written.path)
    return st.read_table(spark, written.path)


# ---------------------------------------------------------------- silver inputs


def silver_quotes_frame(spark: SparkSession, source_dir: str, as_of: _dt.datetime | None = None) -> DataFrame:
    return S.silver_quotes(raw.quotes(spark, source_dir), as_of)


def _quote_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid quote lines, repeats included: enough for distinct values and first or last dates, without a shuffle."""
    return S.valid_quotes(raw.quotes(spark, source_dir))


def silver_esg_frame(spark: SparkSession, source_dir: str, as_of: _dt.datetime | None = None) -> DataFrame:
    return S.silver_esg(raw.esg_scores(spark, source_dir), as_of)


def silver_energy_frame(spark: SparkSession, source_dir: str, as_of: _dt.datetime | None = None) -> DataFrame:
    return S.silver_energy(raw.energy_capacity(spark, source_dir), as_of)


# ---------------------------------------------------------------- bronze


def bronze_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land raw quote lines unchanged in bronze, with ingestion time and source tag."""
    return _store(spark, B.bronze_quotes(raw.quotes(spark, source_dir)), "bronze", "bronze", "stocks_raw")


def bronze_esg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land raw ESG assessments unchanged in bronze."""
    return _store(spark, B.bronze_esg(raw.esg_scores(spark, source_dir)), "bronze", "bronze", "esg_raw")


def bronze_energy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land raw capacity rows unchanged in bronze."""
    return _store(spark, B.bronze_energy(raw.energy_capacity(spark, source_dir)), "bronze", "bronze", "energy_raw")


# ---------------------------------------------------------------- silver


def silver_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the clean quotes table and return it as stored."""
    return _store(spark, silver_quotes_frame(spark, source_dir), "silver", "silver", "stocks_clean")


def silver_esg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the clean ESG table and return it as stored."""
    return _store(spark, silver_esg_frame(spark, source_dir), "silver", "silver", "esg_clean")


def silver_energy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the clean energy table and return it as stored."""
    return _store(spark, silver_energy_frame(spark, source_dir), "silver", "silver", "energy_clean")


def strict_quote_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver quotes under the rule that every price and the volume must be present."""
    return S.silver_quotes(raw.quotes(spark, source_dir), strict=True)


# ---------------------------------------------------------------- gold


def quotes_moving_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the gold moving-average table and return it as stored."""
    gold = G.quotes_moving_avg(silver_quotes_frame(spark, source_dir))
    return _store(spark, gold, "gold", "gold", "stocks_moving_avg")


def esg_sector_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the quarterly sector scorecard and return it in key order."""
    gold = G.esg_sector_summary(silver_esg_frame(spark, source_dir))
    stored = _store(spark, gold, "gold", "gold", "esg_sector_summary")
    return stored.orderBy(
        F.col("sector").asc_nulls_first(), F.col("year").asc_nulls_first(), F.col("quarter").asc_nulls_first()
    )


def energy_trend_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the country energy trend table and return it as stored."""
    gold = G.energy_trend_summary(silver_energy_frame(spark, source_dir))
    return _store(spark, gold, "gold", "gold", "energy_trend_summary")


def portfolio_risk_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the per-ticker risk profile and return it as stored."""
    gold = G.portfolio_risk_profile(silver_quotes_frame(spark, source_dir))
    return _store(spark, gold, "gold", "gold", "portfolio_risk_profile")


# ---------------------------------------------------------------- report defaults

# Coverage the sources are documented to hold: trading days, ESG quarter-ends, energy years.
COVERAGE_START = _dt.date(2014, 1, 1)
COVERAGE_END = _dt.date(2025, 12, 31)
FRESHNESS_AS_OF = _dt.date(2026, 1, 1)


def _stocks(spark, source_dir):
    return silver_quotes_frame(spark, source_dir)


def _ma(spark, source_dir):
    return G.quotes_moving_avg(_stocks(spark, source_dir))


def _risk(spark, source_dir):
    return G.portfolio_risk_profile(_stocks(spark, source_dir))


def _trends(spark, source_dir):
    return G.energy_trend_summary(silver_energy_frame(spark, source_dir))


# ---------------------------------------------------------------- stock page


def price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Close by date for every ticker and day."""
    return R.price_history(_stocks(spark, source_dir))


def moving_average_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.moving_average_series(_ma(spark, source_dir))


def volatility_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.volatility_ranking(_risk(spark, source_dir))


def golden_cross_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.golden_cross_counts(_ma(spark, source_dir))


def volatility_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.volatility_range(_risk(spark, source_dir))


def top_growth_tickers(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_growth_tickers(_stocks(spark, source_dir), k=1)


def intraday_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.intraday_returns(_stocks(spark, source_dir))


def freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.freshness(_quote_lines(spark, source_dir), FRESHNESS_AS_OF)


# ---------------------------------------------------------------- ESG page


def esg_risk_by_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.esg_risk_by_sector(silver_esg_frame(spark, source_dir))


def esg_risk_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.esg_risk_trend(silver_esg_frame(spark, source_dir))


def risk_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.risk_distribution(silver_esg_frame(spark, source_dir))


def company_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.company_comparison(silver_esg_frame(spark, source_dir))


def sector_headlines(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.sector_headlines(silver_esg_frame(spark, source_dir))


def company_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the company dimension and return it as stored."""
    dim = R.company_dimension(silver_esg_frame(spark, source_dir))
    return _store(spark, dim, "star", "gold", "company_dimension")


def esg_score_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the ESG fact table and return it as stored."""
    facts = R.esg_score_facts(silver_esg_frame(spark, source_dir))
    return _store(spark, facts, "star", "gold", "esg_score_facts")


def esg_adjusted_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.esg_adjusted_risk(_risk(spark, source_dir), R.company_comparison(silver_esg_frame(spark, source_dir)))


def sector_returns_vs_esg(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.sector_returns_vs_esg(
        _stocks(spark, source_dir), silver_esg_frame(spark, source_dir), raw.companies(spark, source_dir)
    )


# ---------------------------------------------------------------- energy page


def total_capacity_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.total_capacity_by_year(_trends(spark, source_dir))


def growth_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.growth_by_country(_trends(spark, source_dir))


def capacity_factor_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.capacity_factor_trend(silver_energy_frame(spark, source_dir))


def capacity_by_technology(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.capacity_by_technology(silver_energy_frame(spark, source_dir))


def technology_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.technology_mix(silver_energy_frame(spark, source_dir))


def technology_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.technology_growth(silver_energy_frame(spark, source_dir))


def capacity_factor_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.capacity_factor_change(silver_energy_frame(spark, source_dir))


def top_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_countries(_trends(spark, source_dir), k=3)


def implied_capacity_factor(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.implied_capacity_factor(silver_energy_frame(spark, source_dir))


# ---------------------------------------------------------------- all pages


def headline_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.headline_counters(
        _quote_lines(spark, source_dir), silver_esg_frame(spark, source_dir), silver_energy_frame(spark, source_dir)
    )


def approx_headline_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.headline_counters(
        _quote_lines(spark, source_dir),
        silver_esg_frame(spark, source_dir),
        silver_energy_frame(spark, source_dir),
        approximate=True,
    )


# ---------------------------------------------------------------- quality and profiles

# Periods the sources are documented to cover, as date_coverage compares them.
EXPECTED_COVERAGE = {
    "stocks": ("2014-01-02", "2025-12-31"),
    "esg": ("2014-03-31", "2025-12-31"),
    "energy": ("2014", "2025"),
}


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.source_profile(raw.quotes(spark, source_dir), raw.esg_scores(spark, source_dir), raw.energy_capacity(spark, source_dir))


def distinct_tickers(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.distinct_values(raw.quotes(spark, source_dir), "ticker", "quote_rows")


def energy_grand_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.grand_totals(
        raw.energy_capacity(spark, source_dir),
        ["capacity_mw", "generation_gwh"],
        ["total_capacity_mw", "total_generation_gwh"],
    )


def _maybe(spark: SparkSession, source_dir: str, name: str) -> DataFrame | None:
    path = raw.source_path(source_dir, name)
    return raw.read_raw(spark, source_dir, name) if st.path_exists(spark, path) else None


def source_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct entities per raw dataset plus a total; absent tables are skipped."""
    return Q.source_totals(
        {
            "stocks": (_maybe(spark, source_dir, "quotes"), "ticker"),
            "esg": (_maybe(spark, source_dir, "esg_scores"), "ticker"),
            "energy": (_maybe(spark, source_dir, "energy_capacity"), "country"),
        }
    )


def orphan_tickers(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.orphan_keys(raw.quotes(spark, source_dir), raw.esg_scores(spark, source_dir), "ticker", "quote_rows")


def null_percentages(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.null_percentages({name: raw.as_delivered(spark, source_dir, name) for name in ("quotes", "esg_scores", "energy_capacity")})


def range_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.range_checks(raw.quotes(spark, source_dir), raw.esg_scores(spark, source_dir), raw.energy_capacity(spark, source_dir))


def schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.schema_check(raw.as_delivered(spark, source_dir, "quotes"), Q.QUOTES_EXPECTED)


def quotes_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write typed valid quotes and quarantined quotes; return the quarantine as stored."""
    root = run_dir(spark, "quarantine")
    valid, quarantine = Q.split_quarantine(raw.quotes(spark, source_dir))
    v = st.table_overwrite(valid, root, "silver", "quotes_valid")
    q = st.table_overwrite(quarantine, root, "quarantine", "quotes")
    log.info("%d valid and %d quarantined quote rows", v.row_count, q.row_count)
    return st.read_table(spark, q.path)


def date_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.date_coverage(
        _quote_lines(spark, source_dir), silver_esg_frame(spark, source_dir), silver_energy_frame(spark, source_dir), EXPECTED_COVERAGE
    )


def reconcile_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows in, silver rows out, per dataset."""
    q, e, n = raw.quotes(spark, source_dir), raw.esg_scores(spark, source_dir), raw.energy_capacity(spark, source_dir)
    return Q.reconcile_counts(
        {
            "stocks": (B.bronze_quotes(q), S.valid_quotes(q).select("date", "ticker").distinct()),
            "esg": (B.bronze_esg(e), S.silver_esg(e)),
            "energy": (B.bronze_energy(n), S.silver_energy(n)),
        }
    )


# ---------------------------------------------------------------- refreshes and SQL access


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all ten tables under a fresh root and return the inventory."""
    return RF.full_refresh(spark, RF.Sources.read(spark, source_dir), run_dir(spark, "refresh"))


def layer_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventory of a root after a full refresh."""
    root = run_dir(spark, "refresh")
    RF.full_refresh(spark, RF.Sources.read(spark, source_dir), root).collect()
    return RF.layer_inventory(spark, root)


def layer_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return RF.layer_status(layer_inventory(spark, source_dir))


def register_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh, then every stored table registered for SQL and counted through it."""
    root = run_dir(spark, "refresh")
    RF.full_refresh(spark, RF.Sources.read(spark, source_dir), root).collect()
    return RF.register_and_count(spark, root)


def sql_moving_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and register silver quotes, then run the moving-average statement over it."""
    root = run_dir(spark, "sql")
    st.table_overwrite(silver_quotes_frame(spark, source_dir), root, "silver", "stocks_clean")
    st.register_layers(spark, root, [("silver", "stocks_clean")])
    return RF.sql_moving_avg(spark)


def sql_sector_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and register silver ESG, then run the sector statement over it."""
    root = run_dir(spark, "sql")
    st.table_overwrite(silver_esg_frame(spark, source_dir), root, "silver", "esg_clean")
    st.register_layers(spark, root, [("silver", "esg_clean")])
    return RF.sql_sector_summary(spark)


# ---------------------------------------------------------------- scenarios

SCENARIO_FIRST_YEAR = 2014
SCENARIO_LAST_YEAR = 2025


def quarter_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return SC.quarter_calendar(raw.companies(spark, source_dir), COVERAGE_START, COVERAGE_END)


def dimension_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    return SC.dimension_grid(
        raw.countries(spark, source_dir), raw.technologies(spark, source_dir), SCENARIO_FIRST_YEAR, SCENARIO_LAST_YEAR
    )


def baseline_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return SC.baseline_lookup(raw.companies(spark, source_dir), raw.esg_scores(spark, source_dir))


def esg_trend_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    return SC.esg_trend_backfill(
        raw.companies(spark, source_dir), raw.esg_scores(spark, source_dir), COVERAGE_START, COVERAGE_END
    )


def capacity_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    return SC.capacity_projection(
        raw.countries(spark, source_dir), raw.technologies(spark, source_dir), SCENARIO_FIRST_YEAR, SCENARIO_LAST_YEAR
    )


# ---------------------------------------------------------------- storage layouts and CSV

# Size of a compacted data file.
COMPACT_FILE_BYTES = 256 << 20
CSV_EXPORTS = (("quotes", "quotes", CSV.QUOTES_CSV_COLUMNS), ("esg_scores", "esg_scores", None), ("energy_capacity", "energy_capacity", None))


def partitioned_quotes_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store silver quotes with one folder per year; return the stored table."""
    path = st.table_path(run_dir(spark, "layout"), "silver", "stocks_clean_by_year")
    st.partitioned_write(silver_quotes_frame(spark, source_dir), path, ["year"], cluster_by=["date", "ticker"])
    return st.read_partitioned(spark, path, schemas.STOCKS_CLEAN)


def compact_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store bronze quotes, rewrite them elsewhere into files of about 256 MB, return the rewrite."""
    root = run_dir(spark, "compact")
    src = st.table_path(root, "bronze", "stocks_raw")
    st.write_table(B.bronze_quotes(raw.quotes(spark, source_dir)), src)
    n_files = -(-st.stored_bytes(spark, src) // COMPACT_FILE_BYTES)
    written = st.compact_table(spark, src, st.table_path(root, "bronze_compacted", "stocks_raw"), max(1, n_files))
    return st.read_table(spark, written.path)


def clustered_quotes_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store gold moving averages clustered jointly on ticker and date; return the stored table."""
    path = st.table_path(run_dir(spark, "layout"), "gold", "stocks_moving_avg_clustered")
    st.zorder_write(G.quotes_moving_avg(silver_quotes_frame(spark, source_dir)), path, ["ticker", "date"])
    return st.read_table(spark, path)


def export_sources(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Write the three raw sources as headed CSV folders under ``out_dir``; one row per dataset."""
    rows = []
    for dataset, table, columns in CSV_EXPORTS:
        w = CSV.csv_export(raw.read_raw(spark, source_dir, table), f"{out_dir}/{dataset}", columns)
        rows.append((dataset, w.row_count))
    return spark.createDataFrame(rows, "dataset string, row_count bigint")


def source_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return export_sources(spark, source_dir, run_dir(spark, "csv"))


def csv_bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export quotes as CSV, ingest that folder into bronze with declared types; return bronze."""
    root = run_dir(spark, "csv")
    folder = f"{root}/landing/quotes"
    CSV.csv_export(raw.quotes(spark, source_dir), folder, CSV.QUOTES_CSV_COLUMNS)
    landed = B.ingest_stamp(CSV.csv_scan(spark, folder, schemas.QUOTES_CSV), C.SOURCE_TAG_QUOTES)
    return _store(spark, landed, "csv", "bronze", "stocks_raw", root)


# ---------------------------------------------------------------- incremental loads

# Share of landing batches treated as already processed before an incremental refresh.
PROCESSED_SHARE = 0.8


def quotes_append_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append-only bronze load of every landing batch in one pass, then a rerun that finds none left."""
    root = run_dir(spark, "append")
    table, ledger = st.table_path(root, "bronze", "stocks_raw_batches"), f"{root}/_ledger/quotes_batches"
    quotes = raw.quotes(spark, source_dir)
    INC.append_load(spark, quotes, table, ledger)
    INC.append_load(spark, quotes, table, ledger)
    return INC.read_bronze_batches(spark, table)


def quotes_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build silver and gold from the earlier batches, then refresh the tickers the later ones touch."""
    root = run_dir(spark, "incremental")
    silver_path = st.table_path(root, "silver", "stocks_clean_by_ticker")
    gold_path = st.table_path(root, "gold", "stocks_moving_avg_by_ticker")
    quotes = raw.quotes(spark, source_dir)
    last_batch = int((quotes.agg(F.max("batch_id")).first()[0] or 0) * PROCESSED_SHARE)
    INC.build_by_ticker(spark, quotes.where(F.col("batch_id") <= last_batch), silver_path, gold_path)
    return INC.incremental_refresh(spark, quotes, silver_path, gold_path, last_batch)


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the three layers, then refresh every dashboard dataset from the stored tables."""
    root = run_dir(spark, "dashboard")
    RF.full_refresh(spark, RF.Sources.read(spark, source_dir), root).collect()
    return D.refresh_dashboards(spark, root)


def price_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Threshold-crossing alerts per ticker and day over the cleaned quotes."""
    return AL.price_alerts(_stocks(spark, source_dir))


# ---------------------------------------------------------------- studies


def drawdown_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ticker's deepest fall from a peak."""
    return ST.drawdown_profile(_stocks(spark, source_dir))


def benchmark_beta(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ticker's beta and correlation with the benchmark index."""
    return ST.benchmark_beta(_stocks(spark, source_dir))


def golden_cross_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returns of trading on golden crosses against holding, per ticker."""
    return ST.golden_cross_backtest(_ma(spark, source_dir))


def energy_capacity_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capacity series with missing years filled in."""
    return ST.energy_capacity_filled(silver_energy_frame(spark, source_dir))


def company_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the company dimension with history and return it as stored."""
    return _store(spark, ST.company_history(silver_esg_frame(spark, source_dir)), "star", "gold", "company_history")


def esg_screen_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly returns of the stocks in each ESG risk category."""
    return ST.esg_screen_backtest(_stocks(spark, source_dir), silver_esg_frame(spark, source_dir))


# ---------------------------------------------------------------- audited publishing


def audited_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check new silver tables and publish those that pass; one row per check."""
    return AU.audited_refresh(spark, RF.Sources.read(spark, source_dir), run_dir(spark, "published"))


# ---------------------------------------------------------------- personal data

# Session setting that holds the secret key of masked values; without it each run has a key of its own.
MASKING_KEY = "spark.terrace.masking.key"


def personal_data_masking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored texts and web pages with their personal data masked, ready to be shared."""
    key = spark.conf.get(MASKING_KEY, None) or secrets.token_hex(32)
    texts = [("documents", "doc_id", "text"), ("pages", "page_id", "html")]
    parts = [
        spark.read.parquet(raw.source_path(source_dir, table)).select(F.lit(table).alias("source_table"), F.col(row).cast("long").alias("row_id"), masked(text, key).alias("m"))
        for table, row, text in texts
    ]
    return parts[0].unionByName(parts[1]).select(
        "source_table", "row_id", F.col("m.text").alias("masked_text"), "m.emails", "m.cards", "m.phones", "m.ips"
    )
