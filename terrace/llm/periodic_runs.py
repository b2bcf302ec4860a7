"""Passages that repeat with a fixed period, such as a looped sentence, found by tiles of matching scale.

Periods are taken by octaves [p, 2p). For each octave a document is laid out in overlapping tiles with a boundary every p words, so
every run of the octave holds a boundary early on. A tile is solved without its neighbours: the Z-values at a boundary say how far the
text before and after it equals itself one period later. What a tile sees of a run is a fragment; fragments of one document and
period are then brought together and stitched.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from terrace.session import run_dir

#: A run repeats its period at least this often and has at least this many words.
MIN_REPEATS = 4
MIN_WORDS = 6
#: Words between the first boundaries of two tiles; tiles of long periods are longer.
TILE_WORDS = 1 << 16

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _least_streak(period: np.ndarray) -> np.ndarray:
    """Positions in a row that must equal the one a period later, for a run of the least length."""
    return np.maximum(MIN_WORDS, MIN_REPEATS * period) - period


def _join_names(names: np.ndarray, width: int) -> np.ndarray:
    """64-bit names of windows of twice ``width`` words from those of ``width`` words."""
    a, b = names[:-width], names[width:]
    mixed = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(1)
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


def solve_tile(words: np.ndarray, names: np.ndarray, first: int, boundaries: int, octave: int) -> np.ndarray | None:
    """Rows (period, begin, end), or None: where words equal those one period later, around the tile's boundaries.

    ``names`` are those of windows of two octaves. A run's period is the least shift in the octave at which the window at a
    boundary recurs: two such shifts would have a common, shorter period, which belongs to a lower octave.
    """
    here = names[first : first + boundaries * octave : octave]
    later = names[first + octave : first + octave + len(here) * octave]
    rows = -(-len(later) // octave)
    if not rows:
        return None
    if rows * octave > len(later):
        later = np.concatenate([later, np.zeros(rows * octave - len(later), later.dtype)])
    same = later.reshape(rows, octave) == here[:rows, None]
    if not same.any():
        return None
    recurs = np.flatnonzero(same.any(axis=1))
    at, periods = first + recurs * octave, same[recurs].argmax(axis=1) + octave
    found = []
    for q in np.unique(periods).tolist():
        breaks = np.concatenate([[-1], np.flatnonzero(words[:-q] != words[q:]), [len(words) - q]])
        right = np.unique(np.searchsorted(breaks, at[periods == q]))
        found.append(np.column_stack([np.full(len(right), q), breaks[right - 1] + 1, breaks[right]]))
    return np.concatenate(found)


def fragments(words: np.ndarray, tile_words: int = TILE_WORDS) -> np.ndarray:
    """Rows (period, begin, end) of all tiles of a document, given a number for each word; only those that may be part of a run."""
    n, octave, found = len(words), 1, []
    names = words.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(0x632BE59BD9B4E019)
    while max(MIN_WORDS, MIN_REPEATS * octave) <= n:
        names = _join_names(names, octave)
        step = octave * max(16, tile_words // octave)
        for core in range(0, n, step):
            low, high = max(0, core - octave), min(n, core + step + 4 * octave)
            part = solve_tile(words[low:high], names[low : max(low, high - 2 * octave + 1)], core - low, step // octave, octave)
            if part is None:
                continue
            period, begin, end = part.T
            cut = ((begin == 0) & (low > 0)) | ((end == high - low - period) & (high < n))
            part = part[(end - begin >= _least_streak(period)) | cut]
            found.append(part + [0, low, low])
        octave *= 2
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def _numbers(words: list[bytes]) -> np.ndarray:
    seen: dict[bytes, int] = {}
    return np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))


def _lay_out(batches: Iterator[pd.DataFrame], tile_words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, parts = [], []
        for text in batch["text"]:
            words = text.encode().split() if text else []
            texts.append(b" ".join(words).decode())
            parts.append([dict(zip(("period", "begin", "end"), f)) for f in fragments(_numbers(words), tile_words).tolist()])
        yield pd.DataFrame({"key": batch["key"], "words": texts, "fragments": parts})


def _collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, kept = [], []
        for text, runs in zip(batch["words"], batch["runs"]):
            found = {}
            for r in runs:  # a stretch with period q also has the periods 2q, 3q ...: the smallest counts
                place = (r["start"], r["length"])
                found[place] = min(found.get(place, r["period"]), r["period"])
            runs = sorted((start, period, length) for (start, length), period in found.items())
            words = text.split(" ")
            keep = np.ones(len(words), bool)
            for start, period, length in runs:
                keep[start + period : start + length] = False
            texts.append(" ".join([words[i] for i in np.flatnonzero(keep)]))
            kept.append([{"start": s, "length": n, "period": q} for s, q, n in runs])
        yield pd.DataFrame({"key": batch["key"], "runs": kept, "collapsed": texts})


def stitch(parts: DataFrame) -> DataFrame:
    """Runs (row, start, length, period) from fragments (row, period, begin, end) that touch or overlap."""
    earlier = Window.partitionBy("row", "period").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    order = Window.partitionBy("row", "period").orderBy("begin", "end")
    apart = F.coalesce(F.col("begin") > F.max("end").over(earlier), F.lit(True)).cast("int")
    whole = parts.withColumn("apart", apart).withColumn("island", F.sum("apart").over(order)).groupBy("row", "period", "island")
    whole = whole.agg(F.min("begin").alias("start"), F.max("end").alias("end"))
    runs = whole.select("row", "start", (F.col("end") - F.col("start") + F.col("period")).alias("length"), "period")
    return runs.filter(F.col("length") >= F.greatest(F.lit(MIN_WORDS), MIN_REPEATS * F.col("period")))


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", tile_words: int = TILE_WORDS) -> DataFrame:
    """Per document: key, its runs in order of start, then period, and its words without the repeats, joined by single spaces.

    A run is a stretch of words whose smallest period q recurs at least four times, six words or more, that cannot be longer. Of each run
    its first q words stay, unless another run drops them. Null and empty texts have no runs and collapse to an empty text.
    Repeated rows and keys are judged each for itself, and other columns are left out. An empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "periodic-runs")
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    laid = rows.mapInPandas(partial(_lay_out, tile_words=tile_words), f"key {kind}, words string, fragments array<struct<period: bigint, begin: bigint, end: bigint>>")
    laid.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    laid = spark.read.parquet(folder)
    some = F.size("fragments") > 0
    runs = stitch(laid.filter(some).select("row", F.inline("fragments"))).groupBy("row")
    runs = runs.agg(F.collect_list(F.struct("start", "length", "period")).alias("runs"))
    repeated = laid.filter(some).select("row", "key", "words").join(runs, "row", "left")
    repeated = repeated.select("key", "words", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"))
    repeated = repeated.mapInPandas(_collapse, f"key {kind}, runs {RUNS}, collapsed string")
    plain = laid.filter(~some).select("key", F.array().cast(RUNS).alias("runs"), F.col("words").alias("collapsed"))
    return plain.union(repeated).withColumnRenamed("key", key)
