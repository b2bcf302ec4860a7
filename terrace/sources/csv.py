"""Headed CSV export of the raw sources and CSV ingest with declared types.

CSV is read as text and converted column by column, never inferred: an
inferred schema would turn a ticker ``NA`` into a missing value and a volume
written as ``100.0`` into a double.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType, StringType, StructField, StructType

from terrace.sources.raw import nan_as_null
from terrace.sources.storage import Written, write_table

# Tokens that mean "no value" in numeric CSV columns.
MISSING_NUMBER_TOKENS = ("NaN", "NA", "N/A")

# Quotes inside a quoted field are doubled, as most CSV readers expect.
QUOTING = {"quote": '"', "escape": '"'}

QUOTES_CSV_COLUMNS = ("date", "ticker", "open", "high", "low", "close", "volume")


def csv_export(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> Written:
    """Write ``df`` as a folder of headed CSV files, replacing what was there.

    Null and NaN are written as empty fields (so is empty text), and numbers in
    Java's round-trip form, so reading back with the declared types restores
    the values.
    """
    out = nan_as_null(df.select(*(columns or df.columns)))
    options = QUOTING | {
        "header": "true",
        "nullValue": "",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return write_table(out, path, "overwrite", "csv", options=options)


def _number(c: str, target) -> Column:
    text = F.col(c)
    missing = text.isNull() | F.trim(text).isin("", *MISSING_NUMBER_TOKENS)
    if isinstance(target, LongType):
        # through decimal so that "100.0" reads as 100; fractions and numbers out of range are no whole numbers
        number = text.try_cast("decimal(38,10)")
        value = F.when(number == F.floor(number), number).try_cast("long")
    else:
        value = text.try_cast(target)
    return F.when(missing, F.lit(None).cast(target)).otherwise(value)


def csv_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV with declared column types.

    Columns are found by their names in the header; a missing one is an error, and
    so are files of one folder with different headers. Every field is read as text
    first and may hold line breaks. Empty fields are null in every column;
    in numeric columns ``NaN``, ``NA`` and ``N/A`` are null too, as is what does not
    fit the type; text columns keep non-empty values exactly as written.
    """
    raw = (
        spark.read.options(**QUOTING)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("multiLine", "true")
        .option("nullValue", "")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, StringType):
            cols.append(F.col(f.name))
        elif isinstance(f.dataType, (DoubleType, FloatType, LongType)) or f.dataType.typeName() in ("integer", "decimal"):
            cols.append(_number(f.name, f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)
