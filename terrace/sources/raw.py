"""Readers of the raw source tables with declared schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from terrace.functions.columns import nan_to_null
from terrace.sources import schemas


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one raw table with its declared schema; columns are selected in declared order.

    Parquet carries its own types, so the declared schema is applied as a
    projection with casts: a file whose column types drift fails loudly on
    the cast instead of silently changing the tables built from it.
    """
    schema = schema or schemas.RAW[name]
    df = spark.read.parquet(source_path(source_dir, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def as_delivered(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table with the columns and types its file has, for checks of the delivery itself."""
    return spark.read.parquet(source_path(source_dir, name))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Every floating-point NaN becomes null; other values are unchanged."""
    return df.select(
        [
            nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "quotes")


def esg_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "esg_scores")


def energy_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "energy_capacity")


def companies(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "companies")


def countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "countries")


def technologies(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "technologies")
