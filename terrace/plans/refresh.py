"""Full refresh of the three layers, the stored-table inventory and SQL access to the layers."""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from terrace.plans import bronze as B
from terrace.plans import gold as G
from terrace.plans import silver as S
from terrace.sources import raw
from terrace.sources import storage as st

log = logging.getLogger("terrace")

INVENTORY_SCHEMA = StructType(
    [
        StructField("layer", StringType()),
        StructField("table_name", StringType()),
        StructField("row_count", LongType()),
        StructField("status", StringType()),
    ]
)
EXPECTED_PER_LAYER = {layer: sum(1 for l, _ in st.LAYER_TABLES if l == layer) for layer in st.LAYERS}


@dataclass(frozen=True)
class Sources:
    """The three raw inputs of a refresh."""

    quotes: DataFrame
    esg: DataFrame
    energy: DataFrame

    @staticmethod
    def read(spark: SparkSession, source_dir: str) -> "Sources":
        """Read the raw tables; a missing or unreadable source raises here, before anything is written."""
        return Sources(raw.quotes(spark, source_dir), raw.esg_scores(spark, source_dir), raw.energy_capacity(spark, source_dir))


def full_refresh(
    spark: SparkSession, sources: Sources, root: str, fmt: str = st.DEFAULT_FORMAT, as_of: _dt.datetime | None = None
) -> DataFrame:
    """Rebuild all ten tables in layer order, then return their inventory as read back.

    Bronze lands the sources; silver reads the stored bronze tables and gold
    the stored silver tables, so each layer is rebuilt from what the layer
    below actually holds. Silver quotes are stored bucketed by ticker (for
    Parquet), so the gold moving averages and risk profile read them without a
    shuffle. Each write reports its row count from the write itself. Reruns
    replace every table and give the same rows apart from timestamp columns.
    """
    def put(df: DataFrame, layer: str, name: str) -> DataFrame:
        w = st.table_overwrite(df, root, layer, name, fmt)
        log.info("wrote %d rows to %s", w.row_count, w.path)
        return st.read_table(spark, w.path, fmt)

    def put_by_ticker(df: DataFrame, layer: str, name: str) -> DataFrame:
        if fmt != "parquet":
            return put(df, layer, name)
        w, table = st.bucketed_overwrite(df, root, layer, name, "ticker", ["ticker", "date"])
        log.info("wrote %d rows to %s, bucketed by ticker", w.row_count, w.path)
        return spark.table(table)

    bq = put(B.bronze_quotes(sources.quotes, as_of), "bronze", "stocks_raw")
    be = put(B.bronze_esg(sources.esg, as_of), "bronze", "esg_raw")
    bn = put(B.bronze_energy(sources.energy, as_of), "bronze", "energy_raw")
    sq = put_by_ticker(S.silver_quotes(bq, as_of), "silver", "stocks_clean")
    se = put(S.silver_esg(be, as_of), "silver", "esg_clean")
    sn = put(S.silver_energy(bn, as_of), "silver", "energy_clean")
    put(G.quotes_moving_avg(sq), "gold", "stocks_moving_avg")
    put(G.esg_sector_summary(se), "gold", "esg_sector_summary")
    put(G.energy_trend_summary(sn), "gold", "energy_trend_summary")
    put(G.portfolio_risk_profile(sq), "gold", "portfolio_risk_profile")
    return layer_inventory(spark, root, fmt)


def layer_inventory(spark: SparkSession, root: str, fmt: str = st.DEFAULT_FORMAT) -> DataFrame:
    """Row count of every expected table under ``root``; absent tables are reported ``missing``.

    A table whose folder exists but cannot be read raises instead of being
    reported missing. The counts run as one Spark job over all tables.
    """
    parts = []
    for layer, name in st.LAYER_TABLES:
        path = st.table_path(root, layer, name)
        if st.path_exists(spark, path):
            part = st.read_table(spark, path, fmt).agg(F.count(F.lit(1)).alias("row_count"))
            parts.append(
                part.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count", F.lit("present").alias("status"))
            )
        else:
            parts.append(spark.createDataFrame([(layer, name, None, "missing")], INVENTORY_SCHEMA))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_status(inventory: DataFrame) -> DataFrame:
    """SUCCESS when every expected table of a layer is present with rows, else FAILED."""
    expected = F.create_map(*[x for k, v in EXPECTED_PER_LAYER.items() for x in (F.lit(k), F.lit(v))])
    good = (F.col("status") == "present") & (F.col("row_count") > 0)
    per = inventory.groupBy("layer").agg(
        F.count_if(F.col("status") == "present").alias("table_count"),
        F.coalesce(F.sum(F.when(F.col("status") == "present", F.col("row_count"))), F.lit(0)).cast("long").alias("total_rows"),
        F.count_if(good).alias("good"),
    )
    ok = F.col("good") == expected[F.col("layer")]
    return per.select("layer", "table_count", "total_rows", F.when(ok, "SUCCESS").otherwise("FAILED").alias("status"))


def register_and_count(spark: SparkSession, root: str, fmt: str = st.DEFAULT_FORMAT) -> DataFrame:
    """Register the ten stored tables as ``<layer>.<table>`` and count each through SQL."""
    registered = st.register_layers(spark, root, st.LAYER_TABLES, fmt)
    parts = [
        spark.sql(f"SELECT '{layer}' AS database, '{name}' AS table_name, count(*) AS row_count FROM `{layer}`.`{name}`")
        for layer, name in registered
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Report statements over the registered silver tables.
SQL_MOVING_AVG = """
SELECT date, ticker, close,
       avg(close) OVER (PARTITION BY ticker ORDER BY date ASC NULLS FIRST
                        ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma_7d,
       avg(close) OVER (PARTITION BY ticker ORDER BY date ASC NULLS FIRST
                        ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma_30d,
       avg(close) OVER (PARTITION BY ticker ORDER BY date ASC NULLS FIRST
                        ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS ma_90d
FROM silver.stocks_clean
"""

SQL_SECTOR_SUMMARY = """
SELECT sector, year, quarter,
       COUNT(*) AS company_count,
       AVG(total_esg_risk_score) AS avg_total_esg_risk,
       COUNT_IF(risk_category = 'High') AS high_risk_count
FROM silver.esg_clean
GROUP BY sector, year, quarter
"""


def sql_moving_avg(spark: SparkSession) -> DataFrame:
    """Unrounded 7, 30 and 90 row moving means of close over the registered silver quotes."""
    return spark.sql(SQL_MOVING_AVG)


def sql_sector_summary(spark: SparkSession) -> DataFrame:
    """Assessments, unrounded mean total risk and high-risk count per sector and quarter."""
    return spark.sql(SQL_SECTOR_SUMMARY)
