"""Words and shared expressions used by several text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Regular expression of the white space that separates words.
SPACES = r"[\x20\x09-\x0D]+"

#: Frequent function words of each supported language.
COMMON_WORDS = {
    "en": "the of and to in is it that for on was with as be by this are from or an".split(),
    "de": "der die das und in zu den von mit sich auf für ist im dem nicht ein eine als auch".split(),
    "fr": "le la les de des du et en un une que est pour qui dans sur au par avec pas".split(),
    "es": "el la los de que y en un una se del las por con no para su al es lo".split(),
}


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text with A-Z lower-cased; none for null."""
    return text.lower().split() if text else []


def words(text: Column) -> Column:
    """Array of the words of a text column, in order; empty for null or blank texts."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def residue(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id's decimal text, modulo ``modulus``: a stable fold number."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


def stored(frame: DataFrame, path: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that later steps need not compute it again."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def numbered(docs: DataFrame, path: str) -> DataFrame:
    """The table stored with ``_row``, a number of each row's own, for documents whose keys are missing or repeated."""
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    rows.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(rows.schema).parquet(path)
