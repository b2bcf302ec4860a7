"""Document fingerprints from spot signatures.

A spot is a common word and the chain of content words that follows it. The set of a text's spots is its fingerprint: it keeps
to running prose, ignores what lies between, and equal texts have equal ones. Two fingerprints are compared by
Jaccard similarity, and only within reach of each other's set length.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window, functions as F

from terrace.llm.text import COMMON_WORDS, numbered, words_of
from terrace.session import run_dir

#: Common words of each language that start a spot.
ANCHORS_PER_LANGUAGE = 6
CHAIN_WORDS = 2
_MARKS = b".,;:!?\"'()[]{}*$%&|#<>+=/\\-_"
_COMMON = frozenset(w.encode() for ws in COMMON_WORDS.values() for w in ws)
_ANCHORS = frozenset(w.encode() for ws in COMMON_WORDS.values() for w in ws[:ANCHORS_PER_LANGUAGE]) | {b""}


def spots(text: str) -> np.ndarray:
    """Sorted distinct 32-bit hashes of a text's spots; only an empty text has none.

    The text's beginning also starts a spot, and so does a word of punctuation alone. A text without content words
    has its words as one spot.
    """
    content, starts = [], [(b"", 0)]
    for w in words_of(text.encode()):
        w = w.strip(_MARKS)
        if w in _ANCHORS:
            starts.append((w, len(content)))
        elif w not in _COMMON:
            content.append(w)
    if not content:
        return np.array([crc32(text.encode())] if text else [], np.uint32)
    found = {crc32(b" ".join(content[i : i + CHAIN_WORDS]), crc32(a)) for a, i in starts if i < len(content)}
    return np.array(sorted(found), np.uint32)


def as_text(found: np.ndarray) -> str:
    """A fingerprint as text: eight hexadecimal digits per spot, in order."""
    return found.astype(">u4").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    """The spots of a fingerprint given as text."""
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4")


def likeness(a: np.ndarray, b: np.ndarray, percent: int = 0) -> float:
    """Jaccard similarity of two fingerprints; 0 without comparing them if their lengths rule out ``percent``."""
    short, long = sorted((len(a), len(b)))
    if long == 0:
        return 1.0
    if 100 * short < percent * long or short == 0:
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (short + long - both)


def in_order(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows dealt out so that each partition holds whole runs of keys in order, each run followed by the row after it.

    Adds ``run`` and ``guest``, which marks the row that belongs to the next run. The last run is followed by the first row.
    Run borders are quantiles of the key, so a run holds about the same number of rows.
    """
    spark = docs.sparkSession
    runs = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(*columns).withColumn("_at", F.coalesce(F.col(key).cast("double"), F.lit(float("-inf"))))
    cuts = rows.agg(F.percentile_approx("_at", [i / runs for i in range(1, runs)] or [0.5], 10 * runs)).head()[0] or []
    splits = [float("-inf"), *sorted({c for c in cuts if c > float("-inf")} or {0.0}), float("inf")]
    rows = Bucketizer(splits=splits, inputCol="_at", outputCol="run").transform(rows)
    heads = {int(r["run"]): r["first"] for r in rows.groupBy("run").agg(F.min("_at").alias("first")).collect()}
    order = sorted(heads)
    before = spark.createDataFrame([(float(r), heads[r], float(order[i - 1])) for i, r in enumerate(order)], "run double, first double, previous double")
    rows = rows.join(F.broadcast(before), "run")
    own, guest = F.struct("run", F.lit(0).alias("guest")), F.struct(F.col("previous").alias("run"), F.lit(1).alias("guest"))
    places = F.when(F.col("_at") == F.col("first"), F.array(own, guest)).otherwise(F.array(own))
    rows = rows.withColumn("_place", F.explode(places)).select(*columns, "_at", "_place.run", "_place.guest")
    return rows.repartition(runs, "run").sortWithinPartitions("run", "guest", "_at", *columns[1:]).drop("_at")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text, and the text with its second half replaced by the next document's beginning.

    Per document: key, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (likeness to the
    edited text's and the next document's fingerprint). The next document is that of the next higher key; after the last
    comes the first. Null texts count as empty, whose fingerprint is empty. Keys are numbers; of rows that repeat a key, each is
    the other's neighbour.
    """
    from hashlib import sha256

    whole = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            out = []
            for row in zip(batch["key"], batch["text"], batch["run"], batch["guest"]):
                own = spots(row[1])
                if held and held[0][2] == row[2] and not held[0][3]:
                    (k, t, _, _), found = held
                    half = len(t) // 2
                    edited = t[: len(t) - half] + row[1][:half]
                    changed = spots(edited)
                    out.append((k, len(t), sha256(edited.encode()).hexdigest(), as_text(found), as_text(changed), likeness(found, changed), likeness(found, own)))
                held = (row, own)
            yield pd.DataFrame(out, columns=["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    ordered = in_order(whole, key, [key, "text"]).withColumnRenamed(key, "key")
    return ordered.mapInPandas(compare, schema).withColumnRenamed("key", key)


def near_copies(found: DataFrame, percent: int = 80, fingerprint: str = "fingerprint") -> DataFrame:
    """All pairs of different fingerprints with a likeness of at least ``percent`` (1 to 100): fingerprint, other, likeness.

    ``found`` has a fingerprint per document, as text. Documents with equal ones are copies already and count once here; a join on
    the fingerprint leads back to them. Each pair comes once, the shorter fingerprint first.

    Fingerprints are parted by set length, so that each meets only those within reach of its own. Two that are similar enough
    share a spot among the first few of each, rarest first; only pairs that do are compared.
    """
    different = found.select(F.col(fingerprint).alias("fingerprint")).filter("fingerprint <> ''").distinct()
    sets = numbered(different, f"{run_dir(found.sparkSession, 'near-copies')}/sets")
    spot = F.explode(F.regexp_extract_all("fingerprint", F.lit(".{8}"), F.lit(0))).alias("spot")
    listed = sets.select("_row", (F.char_length("fingerprint") / 8).cast("long").alias("size"), spot)
    listed = listed.join(listed.groupBy("spot").agg(F.count(F.lit(1)).alias("members")), "spot")
    rarest = F.row_number().over(Window.partitionBy("_row").orderBy("members", "spot"))
    least = F.expr(f"(size * {percent} + 99) div 100")
    leading = listed.withColumn("_at", rarest).filter((F.col("_at") <= F.col("size") - least + 1) & (F.col("members") > 1))

    # a set lies in one class of lengths and looks for shorter ones in all classes that they can lie in
    length_class = lambda size: F.floor(F.log(size) / log(100 / min(percent, 99)))
    short = leading.select("spot", length_class(F.col("size")).alias("class"), "_row", "size")
    classes = F.explode(F.sequence(length_class(least), length_class(F.col("size"))))
    long = leading.select("spot", classes.alias("class"), F.col("_row").alias("_row2"), F.col("size").alias("size2"))
    before = (F.col("size") < F.col("size2")) | ((F.col("size") == F.col("size2")) & (F.col("_row") < F.col("_row2")))
    pairs = short.join(long, ["class", "spot"]).filter(before & (100 * F.col("size") >= percent * F.col("size2"))).select("_row", "_row2").distinct()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            alike = [likeness(from_text(a), from_text(b), percent) for a, b in zip(batch["fingerprint"], batch["other"])]
            batch = batch.assign(likeness=np.array(alike, float))
            yield batch[batch["likeness"] >= percent / 100]

    other = sets.select(F.col("_row").alias("_row2"), F.col("fingerprint").alias("other"))
    texts = pairs.join(sets, "_row").join(other, "_row2").select("fingerprint", "other")
    return texts.mapInPandas(compare, "fingerprint string, other string, likeness double")
