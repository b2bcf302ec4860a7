"""Bronze layer: raw rows landed unchanged, tagged with ingestion time and source."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions import columns as C
from terrace.sources import schemas
from terrace.sources.raw import nan_as_null


def ingest_stamp(df: DataFrame, source: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Add ``ingestion_timestamp`` (one value for the run) and a constant ``source`` tag."""
    ts = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return df.withColumns({"ingestion_timestamp": ts, "source": F.lit(source)})


def _land(df: DataFrame, schema, source: str, as_of) -> DataFrame:
    typed = df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
    return ingest_stamp(nan_as_null(typed), source, as_of)


def bronze_quotes(quotes: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Every quote line, repeats and faults kept; NaN prices become null; date stays text."""
    return _land(quotes, schemas.QUOTES, C.SOURCE_TAG_QUOTES, as_of)


def bronze_esg(esg: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Every ESG assessment, repeats and faults kept; NaN scores become null."""
    return _land(esg, schemas.ESG_SCORES, C.SOURCE_TAG_ESG, as_of)


def bronze_energy(energy: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Every capacity row, repeats and faults kept; NaN numbers become null."""
    return _land(energy, schemas.ENERGY_CAPACITY, C.SOURCE_TAG_ENERGY, as_of)
