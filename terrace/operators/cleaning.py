"""Shaping of delivered frames: per-feed normalization, column conforming and feed unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampNTZType, TimestampType

from terrace.functions.columns import format_date
from terrace.sources.storage import path_exists

# Column names of a per-ticker price download and their names in the quotes schema.
DOWNLOAD_COLUMNS = {"Date": "date", "Open": "open", "High": "high", "Low": "low", "Close": "close", "Volume": "volume"}


def normalize_quotes(df: DataFrame, ticker: str | Column) -> DataFrame:
    """A per-ticker price download in the quotes schema: lower-case names, ticker tagged, extras dropped.

    A date or timestamp ``Date`` column becomes ``yyyy-MM-dd`` text; text dates pass unchanged.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    date = F.col("Date")
    if isinstance(types.get("Date"), (DateType, TimestampType, TimestampNTZType)):
        date = format_date(date)
    tag = F.lit(ticker) if isinstance(ticker, str) else ticker
    return df.select(
        date.alias("date"),
        tag.alias("ticker"),
        *[F.col(src).alias(dst) for src, dst in DOWNLOAD_COLUMNS.items() if src != "Date"],
    )


def conform_columns(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Pick, order and rename columns: ``{output name: input column or expression}``."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(dst) for dst, src in mapping.items()])


def union_feeds(feeds: Sequence[DataFrame | None]) -> DataFrame:
    """Stack feeds by column name, keeping duplicates; missing feeds (``None``) are skipped."""
    present = [f for f in feeds if f is not None]
    if not present:
        raise ValueError("no feed is present")
    out = present[0]
    for f in present[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_feeds(spark: SparkSession, paths: Sequence[str], schema: StructType, fmt: str = "parquet") -> DataFrame:
    """All feeds at ``paths`` as one scan with a declared schema; absent paths are skipped."""
    present = [p for p in paths if path_exists(spark, p)]
    if not present:
        raise ValueError("none of the feed paths exists")
    return spark.read.schema(schema).format(fmt).load(present)
