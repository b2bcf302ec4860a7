"""Exact similarity join of documents on word n-grams, with set relations to skip work.

Two sets that are similar enough share a shingle among the first few of each, in any common order. Shingles are ordered
rarest first, so the lists of documents by leading shingle stay short. Lists are skipped by position: a document
whose first shared shingle comes late has too many others to be similar. Sets also answer for one another: every
document in a list is first held against one leader. Documents linked to the same leader are in one component, and are
not compared with each other again; only what lies in different components is. Where that leaves many pairs, single members
speak for their components first, so that groups of near copies grow together before the rest is compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from terrace.llm.components import connected_components
from terrace.llm.text import stored, words_of
from terrace.session import run_dir

#: Shingles known to be frequent, which are ordered last; the table is broadcast (16 bytes each).
FREQUENT_SHINGLES = 1 << 18
#: Documents of one batch that must share a shingle for it to be counted as frequent.
BATCH_COPIES = 4
#: 64-bit words of a parity sketch.
SKETCH_WORDS = 16
#: Most bits of the wide sketch of a large set.
WIDEST_SKETCH = 1 << 17
#: Most document ids to broadcast when texts are read again; beyond it Spark joins as it sees fit.
BROADCAST_IDS = 1_000_000
#: Pairs left for each member of a list, beyond which the components in it are first held against each other by single members.
PAIRS_A_MEMBER = 4
#: Bytes of text whose words one worker holds at a time; a longer text is taken alone.
BYTES_AT_ONCE = 1 << 21
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _scatter(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_sets(texts: list[bytes | None], n: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's n-word shingles; shorter texts are one shingle, empty ones have none."""
    some, held = [], 0
    for t in texts:
        size = len(t) if t else 0
        if some and held + size > BYTES_AT_ONCE:
            yield from _shingle_sets(some, n)
            some, held = [], 0
        some.append(t)
        held += size
    yield from _shingle_sets(some, n)


def _shingle_sets(texts: list[bytes | None], n: int) -> list[np.ndarray]:
    words = [words_of(t) for t in texts]
    flat = [w for ws in words for w in ws]
    if not flat:
        return [np.zeros(0, np.uint64) for _ in texts]
    hashed = pd.util.hash_array(np.array(flat, dtype=object), categorize=False)
    rolled = hashed.copy()
    for k in range(1, n):
        rolled[:-k] = rolled[:-k] * _MIX + hashed[k:]
    rolled, out, at = _scatter(rolled), [], 0
    for ws in words:
        if len(ws) >= n:
            out.append(np.unique(rolled[at : at + len(ws) - n + 1]))
        elif ws:
            short = hashlib.blake2b(b" ".join(ws), digest_size=8).digest()
            out.append(np.frombuffer(short, np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
        at += len(ws)
    return out


def frequent_shingles(rows: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the shingles most often repeated within batches, over all documents. They only set the order."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes = np.concatenate([*shingle_sets(batch["text"].drop_duplicates().tolist(), n), np.zeros(0, np.uint64)])
            hashes.sort()
            apart = BATCH_COPIES - 1
            often = np.unique(hashes[apart:][hashes[apart:] == hashes[: max(len(hashes) - apart, 0)]])
            counts = np.searchsorted(hashes, often, "right") - np.searchsorted(hashes, often)
            yield pd.DataFrame({"h": often.view(np.int64), "n": counts})

    top = rows.select("text").mapInPandas(count, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
    top = top.orderBy(F.desc("n"), "h").limit(FREQUENT_SHINGLES).toPandas()
    values = top["h"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(values)
    return values[order], top["n"].to_numpy(np.int64)[order]


def parity_sketch(s: np.ndarray, bits: int) -> bytes:
    """For each remainder modulo ``bits``, whether an odd number of elements has it."""
    odd = np.bincount((s % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def wide_sketch(s: np.ndarray) -> bytes | None:
    """A parity sketch with as many bits as a large set has elements, rounded up to a power of two; None for small sets."""
    return parity_sketch(s, min(1 << (len(s) - 1).bit_length(), WIDEST_SKETCH)) if len(s) > 64 * SKETCH_WORDS else None


def least_difference(x: bytes, y: bytes) -> int:
    """Number of elements in which two sets differ at least, by their sketches; the wider one is folded to the other's width."""
    a, b = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
    width = min(len(a), len(b))
    a, b = (np.bitwise_xor.reduce(v.reshape(-1, width), axis=0) for v in (a, b))
    return int(np.bitwise_count(a ^ b).sum())


def leading_shingles(rows: DataFrame, n: int, percent: int) -> DataFrame:
    """Per row: size of its set, a digest equal for equal sets, its leading shingles, a parity sketch, and a wide one of large sets."""
    frequent = rows.sparkSession.sparkContext.broadcast(frequent_shingles(rows, n))

    def lead(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values, counts = frequent.value
        for batch in batches:
            sizes, digests, leads, sketches, wide = [], [], [], [], []
            for s in shingle_sets(batch["text"].tolist(), n):
                sizes.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                rank = np.zeros(len(s), np.int64)
                if len(values):
                    at = np.minimum(np.searchsorted(values, s), len(values) - 1)
                    rank = np.where(values[at] == s, counts[at], 0)
                first = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
                leads.append(s[np.lexsort((s, rank))[:first]].view(np.int64))
                sketches.append(np.frombuffer(parity_sketch(s, 64 * SKETCH_WORDS), np.int64))
                wide.append(wide_sketch(s))
            yield pd.DataFrame({"id": batch["id"], "size": sizes, "digest": digests, "lead": leads, "sketch": sketches, "wide": wide})

    return rows.mapInPandas(lead, "id long, size long, digest binary, lead array<long>, sketch array<long>, wide binary")


def _room(percent: int) -> Column:
    """Most elements in which two sets may differ that are similar enough."""
    return F.floor((100 - percent) * (F.col("size") + F.col("size2")) / (100 + percent))


def _within_reach(percent: int) -> Column:
    """Whether sizes and positions let two sets be similar; never false for a pair that is.

    All shingles before the first common one are in the difference, and so is what one set has more than the other from there on.
    """
    apart = F.col("at") + F.col("at2") + F.abs((F.col("size") - F.col("at")) - (F.col("size2") - F.col("at2")))
    return (100 * F.least("size", "size2") >= percent * F.greatest("size", "size2")) & (apart <= _room(percent))


def _sketches_agree(percent: int) -> Column:
    """Whether sizes and sketches let two sets be similar: each bit in which they differ stands for an element in the difference."""
    bits = [F.bit_count(F.get("sketch", F.lit(i)).bitwiseXOR(F.get("sketch2", F.lit(i)))) for i in range(SKETCH_WORDS)]
    return (F.abs(F.col("size") - F.col("size2")) <= _room(percent)) & (reduce(add, bits) <= _room(percent))


def _of_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows whose id occurs in the pairs (a, b)."""
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id", "left_semi")


def not_told_apart(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) but for those of large sets whose wide sketches differ too much, so that few long texts are read again."""

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            room = (100 - percent) * (batch["size"] + batch["size2"]) // (100 + percent)
            yield batch.loc[[least_difference(x, y) <= r for x, y, r in zip(batch["wide"], batch["wide2"], room)], ["a", "b"]]

    wide = _of_pairs(sets.filter("wide is not null").select("id", "size", "wide"), pairs)
    both = pairs.join(wide.withColumnRenamed("id", "a"), "a", "left").join(wide.toDF("b", "size2", "wide2"), "b", "left")
    large = F.col("wide").isNotNull() & F.col("wide2").isNotNull()
    return both.filter(~large).select("a", "b").union(both.filter(large).mapInPandas(near, "a long, b long"))


def verified(pairs: DataFrame, rows: DataFrame, sets: DataFrame, n: int, percent: int, folder: str) -> DataFrame:
    """The pairs (a, b) whose sets really are similar, by comparing them element by element."""
    pairs = stored(pairs.distinct(), f"{folder}/found")
    pairs = stored(not_told_apart(pairs, sets, percent), f"{folder}/pairs")
    texts = _of_pairs(rows, pairs)

    def distinct_sets(texts: pd.Series) -> tuple[np.ndarray, list[np.ndarray]]:
        """Number of each text's set, and the sets; a leader's text occurs in many rows but is taken apart once."""
        number, different = pd.factorize(texts)
        return number, list(shingle_sets(list(different), n))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            (i, xs), (j, ys), keep = distinct_sets(batch["x"]), distinct_sets(batch["y"]), []
            for x, y in zip(map(xs.__getitem__, i), map(ys.__getitem__, j)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[keep, ["a", "b"]]

    # texts are sent rather than sets: they compress well, and hashes do not
    a, b = texts.select(F.col("id").alias("a"), F.col("text").alias("x")), texts.select(F.col("id").alias("b"), F.col("text").alias("y"))
    return stored(pairs.join(a, "a").join(b, "b").mapInPandas(compare, "a long, b long"), f"{folder}/links")


def parted_lists(rest: DataFrame, turn: int) -> tuple[DataFrame, DataFrame]:
    """Each list's components with a member to speak for them, and the lists that hold several components.

    The latter come with their members, the pairs between their components, and their largest component (``main``). Other
    turns and lists choose other speakers, so that one odd member does not keep two groups of near copies apart.
    """
    parts = rest.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("size"), F.min_by("id", F.xxhash64("shingle", "id", F.lit(turn))).alias("id"))
    members, size = F.sum("size"), F.col("size").cast("double")
    split = parts.groupBy("shingle").agg(
        members.alias("members"),
        ((members.cast("double") * members - F.sum(size * size)) / 2).alias("pairs"),
        F.max_by(F.struct("component", "id"), F.struct("size", "component")).alias("main"),
    )
    return parts, split.filter("pairs > 0")


def similar_components(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Per document: key, n_shingles (size of its set) and component_id, the smallest key it is linked to directly or through others.

    Documents link when the Jaccard similarity of their sets of n-word shingles is at least ``percent``. Words are parted by
    ASCII white space, with A-Z lower-cased. Null and blank texts have an empty set and link with nothing. Equal sets
    always link. Keys are whole numbers, and unique but for rows repeated as a whole, which each get a result.
    """
    folder = run_dir(docs.sparkSession, "similar-documents")
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    sets = stored(leading_shingles(rows, n, percent), f"{folder}/leading")
    groups = sets.filter("size > 0").groupBy("digest").agg(F.min("id").alias("group"))
    one = sets.join(groups.select(F.col("group").alias("id")), "id", "left_semi").dropDuplicates(["id"])

    about = one.select("id", "size", "sketch")
    other = about.select(F.col("id").alias("id2"), F.col("size").alias("size2"), F.col("sketch").alias("sketch2"))

    # lists of two or more sets by leading shingle; each set is held against its lists' leaders
    # (both uses of the exploded rows need the same columns, so that Spark shuffles the documents once; sizes follow later)
    listed = one.select("id", F.posexplode("lead").alias("at", "shingle"))
    shared = listed.groupBy("shingle").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    listed = stored(listed.join(shared, "shingle").join(one.select("id", "size"), "id"), f"{folder}/lists")
    leaders = listed.groupBy("shingle").agg(F.min(F.struct("id", "at", "size")).alias("leader"))
    listed = listed.join(leaders, "shingle").filter("id <> leader.id")
    led = listed.select("id", "size", "at", F.col("leader.id").alias("id2"), F.col("leader.size").alias("size2"), F.col("leader.at").alias("at2"))
    led = led.filter(_within_reach(percent)).select("id", "id2").distinct()
    led = led.join(about, "id").join(other, "id2").filter(_sketches_agree(percent)).select(F.col("id").alias("a"), F.col("id2").alias("b"))
    led = verified(led, rows, sets, n, percent, f"{folder}/led")

    # what is in different components by now is compared within the lists that hold both
    joined = stored(connected_components(led, f"{folder}/led/components"), f"{folder}/joined")
    listed = listed.filter("members > 2").select("shingle", "id", "at")
    turn, before = 0, float("inf")
    while True:
        rest = listed.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
        parts, split = parted_lists(rest, turn)
        pairs, members = split.agg(F.sum("pairs"), F.sum("members")).head()
        if not pairs or pairs <= PAIRS_A_MEMBER * members or pairs > before / 4:
            break
        turn, before = turn + 1, pairs
        bridges = parts.join(split, "shingle").filter("component <> main.component").select("id", F.col("main.id").alias("id2")).distinct()
        bridges = bridges.join(about, "id").join(other, "id2").filter(_sketches_agree(percent)).select(F.col("id").alias("a"), F.col("id2").alias("b"))
        bridges = verified(bridges, rows, sets, n, percent, f"{folder}/bridges{turn}")
        links = joined.select(F.col("id").alias("a"), F.col("component").alias("b")).union(bridges)
        joined = stored(connected_components(links, f"{folder}/bridges{turn}/components"), f"{folder}/joined{turn}")
    rest = stored(rest.join(split.select("shingle"), "shingle", "left_semi").join(about, "id"), f"{folder}/rest")
    again = rest.select("shingle", *[F.col(c).alias(f"{c}2") for c in ("id", "at", "component", "size", "sketch")])
    pairs = rest.join(again, "shingle")
    pairs = pairs.filter((F.col("id") < F.col("id2")) & (F.col("component") != F.col("component2")) & _within_reach(percent) & _sketches_agree(percent))
    more = verified(pairs.select(F.col("id").alias("a"), F.col("id2").alias("b")), rows, sets, n, percent, f"{folder}/more")

    final = connected_components(joined.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more), f"{folder}/components")
    final = final.select(F.col("id").alias("group"), "component")
    out = sets.select("id", "size", F.when(F.col("size") > 0, F.col("digest")).alias("digest"))
    out = out.join(groups, "digest", "left").join(final, "group", "left")
    return out.select(
        F.col("id").cast(docs.schema[key].dataType).alias(key), F.col("size").alias("n_shingles"),
        F.coalesce("component", "group", "id").cast(docs.schema[key].dataType).alias("component_id"),
    )
