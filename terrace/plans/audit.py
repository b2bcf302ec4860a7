"""Rebuild the silver tables aside, check them, and publish only what passes."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions import columns as C
from terrace.plans import silver as S
from terrace.plans.refresh import Sources
from terrace.session import run_dir
from terrace.sources import storage as st
from terrace.sources.raw import nan_as_null

log = logging.getLogger("terrace")

#: Largest share of failing rows, in percent, with which a check still passes.
MAX_FAILING_PCT = 2.0
#: Ranges in which new silver values are expected, bounds included.
ESG_SCORE_RANGE = (15, 45)
CAPACITY_FACTOR_RANGE = (0.05, 0.95)

AUDIT_SCHEMA = "dataset string, check_name string, checked bigint, failing bigint"


def _outside(c: str, bounds: tuple[float, float]) -> Column:
    return (F.col(c) < bounds[0]) | (F.col(c) > bounds[1])


def audited_refresh(spark: SparkSession, sources: Sources, root: str, max_pct: float = MAX_FAILING_PCT, as_of: _dt.datetime | None = None) -> DataFrame:
    """Nine checks, three per dataset, on new silver tables; datasets that pass all three replace their published table.

    The new tables are built in a folder of their own, so the published tables under ``root`` are read by others
    as they were until all checks are known, and stay so where a check fails. A check of no rows fails.
    """
    datasets = {
        "stocks": (sources.quotes, S.quote_filter(), S.silver_quotes, "stocks_clean", ("date", "ticker"), (F.col("close") < F.col("low")) | (F.col("close") > F.col("high"))),
        "esg": (sources.esg, S.esg_filter(), S.silver_esg, "esg_clean", ("ticker", "last_processing_date"), _outside("total_esg_risk_score", ESG_SCORE_RANGE)),
        "energy": (sources.energy, S.energy_filter(), S.silver_energy, "energy_clean", ("country", "year", "energy_type"), _outside("capacity_factor", CAPACITY_FACTOR_RANGE)),
    }
    aside, counts, built = run_dir(spark, "audit"), [], {}
    for dataset, (raw, worth, build, table, keys, outside) in datasets.items():
        written = st.table_overwrite(build(raw, as_of), aside, "silver", table)
        built[dataset] = (table, written.path)
        lines = nan_as_null(raw).agg(F.count(F.lit(1)), F.count_if(worth)).first()
        missing = F.greatest(*[F.col(k).isNull() for k in keys])
        new = st.read_table(spark, written.path).agg(F.count(F.lit(1)), F.count_if(missing), F.count_if(outside)).first()
        counts += [(dataset, "rejected_rows", lines[0], lines[0] - lines[1]), (dataset, "missing_keys", new[0], new[1]), (dataset, "out_of_range", new[0], new[2])]

    checks = spark.createDataFrame(counts, AUDIT_SCHEMA).withColumn("failing_pct", C.count_ratio_pct("failing", "checked", 2))
    checks = checks.withColumn("passed", F.coalesce(F.col("failing_pct") <= max_pct, F.lit(False)))
    good = {r.dataset for r in checks.groupBy("dataset").agg(F.bool_and("passed").alias("ok")).where("ok").collect()}
    for dataset, (table, path) in built.items():
        if dataset in good:
            st.table_overwrite(st.read_table(spark, path), root, "silver", table)
        log.info("%s %s", "published" if dataset in good else "kept the old table of", dataset)
    return checks.withColumn("published", F.col("dataset").isin(*good) if good else F.lit(False))
