"""Per-ticker price downloads: one folder per ticker, which alone says whose prices they are."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampNTZType

from terrace.operators.cleaning import normalize_quotes
from terrace.sources import storage as st
from terrace.sources.raw import nan_as_null

log = logging.getLogger("terrace")

#: Columns of a download that are read; others, such as dividends and splits, are not.
DOWNLOAD_SCHEMA = StructType(
    [
        StructField("Date", TimestampNTZType()),
        *[StructField(c, DoubleType()) for c in ("Open", "High", "Low", "Close")],
        StructField("Volume", LongType()),
    ]
)


def download_folder(ticker: str | Column = "ticker") -> Column:
    """Name of a ticker's download folder, or its value in a ``name=value`` folder: ``t`` and the hex of its UTF-8 bytes, because a folder name cannot hold every text."""
    return F.concat(F.lit("t"), F.hex(F.col(ticker) if isinstance(ticker, str) else ticker))


def _ticker_of(path: str) -> Column:
    return F.unhex(F.regexp_extract(path, "[/=]t([0-9A-F]*)/[^/]*$", 1)).cast("string")


@dataclass(frozen=True)
class Loaded:
    """The stacked downloads as stored, and the tickers of those that gave no rows."""

    quotes: DataFrame
    skipped: DataFrame


def load_downloads(spark: SparkSession, folder: str, root: str) -> Loaded:
    """Stack all Parquet downloads under ``folder`` into the bronze table ``quotes_downloaded`` of ``root``, replacing it.

    Every row of a download becomes one row in the quotes schema with NaN as null, repeats included. Empty and unreadable
    downloads are skipped and reported in the table ``downloads_skipped``. The downloads are read in one scan, whatever their number.
    """
    files = f"{folder.rstrip('/')}/*/*"
    rows = spark.read.schema(DOWNLOAD_SCHEMA).option("ignoreCorruptFiles", "true").parquet(files).withColumn("path", F.col("_metadata.file_path"))
    stacked = nan_as_null(normalize_quotes(rows, _ticker_of("path")))
    written = st.table_overwrite(stacked, root, "bronze", "quotes_downloaded")
    quotes = st.read_table(spark, written.path)
    found = spark.read.format("binaryFile").load(files).select(_ticker_of("path").alias("ticker")).distinct()
    skipped = st.table_overwrite(found.join(quotes.select("ticker").distinct(), "ticker", "left_anti"), root, "bronze", "downloads_skipped")
    log.info("stacked %d rows; skipped %d downloads", written.row_count, skipped.row_count)
    return Loaded(quotes, st.read_table(spark, skipped.path))
