"""Pack documents into training sequences of a fixed window with little padding.

Documents longer than the window give whole windows. What remains of each is rounded up to a unit of tokens, which
leaves a short histogram of sizes. All combinations of up to four sizes that fill a window are enumerated, and non-negative least
squares says how often to repeat each so that together they use up the histogram. The counts are rounded; pieces
they leave over are packed greedily, end to end, cut where a window ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from terrace.llm.tokens import ids_crc32, worker_encoder
from terrace.session import run_dir

WINDOW = 2048
#: Tokens per step of the histogram: the padding of a piece is below this.
UNIT = 16
#: Most pieces in a planned combination.
DEPTH = 4
#: Rows per group within which pieces are ranked.
BUCKET_ROWS = 20_000


def combinations(total: int, depth: int = DEPTH) -> list[tuple[int, ...]]:
    """All ways to write ``total`` as a sum of 1 to ``depth`` sizes, largest first."""

    def extend(left: int, most: int, parts: int):
        if left == 0:
            yield ()
        elif parts:
            for a in range(min(left, most), -(-left // parts) - 1, -1):
                for rest in extend(left - a, a, parts - 1):
                    yield (a, *rest)

    return list(extend(total, total, depth))


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |ax - b|, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gradient = a.T @ (b - a @ x)
        gradient[active] = -np.inf
        best = int(np.argmax(gradient))
        if gradient[best] <= 1e-8 * max(1.0, np.abs(b).max()):
            break
        active[best] = True
        while True:
            inside = np.flatnonzero(active)
            solved = np.linalg.lstsq(a[:, inside], b, rcond=None)[0]
            if (solved > 0).all():
                x[:] = 0
                x[inside] = solved
                break
            old, low = x[inside], solved <= 0
            step = np.min(old[low] / np.maximum(old[low] - solved[low], 1e-300))
            x[inside] = old + step * (solved - old)
            active[inside[(x[inside] <= 1e-10)]] = False
            x[~active] = 0
            if not active.any():
                break
    return x


def plan_windows(histogram: dict[int, int], units: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of sizes and how often to repeat each; never uses more pieces than the histogram has."""
    left = np.zeros(units + 1)
    for size, n in histogram.items():
        left[size] = n
    options = [c for c in combinations(units) if all(left[s] for s in c)]
    if not options:
        return []
    a = np.zeros((units + 1, len(options)))
    for j, c in enumerate(options):
        for s in c:
            a[s, j] += 1
    repeats, planned = nonnegative_least_squares(a, left.copy()), []
    for j in np.argsort(-repeats, kind="stable"):
        if repeats[j] < 0.5:
            break
        need = a[:, j]
        n = int(min(round(repeats[j]), np.min(left[need > 0] // need[need > 0])))
        if n > 0:
            left -= n * need
            planned.append((options[j], n))
    return planned


def encode_documents(docs: DataFrame, tokenizer_file: str, folder: str, key: str = "doc_id", text: str = "text", end_id: int = 1) -> DataFrame:
    """Encode whole texts once and store them: row (unique), the key, n_tokens and ids as bytes. Null counts as empty."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(tokenizer_file)
        end = np.asarray([end_id], encoder.dtype).tobytes()
        for batch in batches:
            ids = [encoder.encode(t) + end for t in batch["text"]]
            yield pd.DataFrame({"key": batch["key"], "n_tokens": [len(i) // len(end) for i in ids], "id_bytes": len(end), "ids": ids})

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    coded = rows.mapInPandas(encode, f"key {kind}, n_tokens long, id_bytes int, ids binary")
    coded.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _running(n: Column | str, *groups: str, order: str) -> Column:
    """Sum of ``n`` over the rows before this one; 0 for the first."""
    w = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(n).over(w), F.lit(0))


def place(lengths: DataFrame, window: int = WINDOW, unit: int = UNIT) -> DataFrame:
    """Where each piece of each row goes: row, start, length, sequence_id, offset. ``lengths`` has row and n_tokens."""
    spark = lengths.sparkSession
    buckets = max(1, -(-lengths.count() // BUCKET_ROWS))
    rest = F.col("n_tokens") % window
    base = lengths.select(
        "row", F.pmod(F.xxhash64("row"), F.lit(buckets)).alias("bucket"), F.floor(F.col("n_tokens") / window).alias("windows"),
        rest.alias("rest"), F.ceil(rest / unit).cast("int").alias("size"),
    )
    counts = base.groupBy("bucket", "size").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["size"]: r["n"] for r in counts.filter("size > 0").groupBy("size").agg(F.sum("n").alias("n")).collect()}
    plan = plan_windows(histogram, window // unit)

    used, slots, sequence = dict.fromkeys(histogram, 0), [], 0
    for sizes, repeats in plan:
        for slot, size in enumerate(sizes):
            slots.append((size, used[size], used[size] + repeats, sequence, slot))
            used[size] += repeats
        sequence += repeats
    slots = F.broadcast(spark.createDataFrame(slots, "slot_size int, low long, high long, first_sequence long, slot int"))

    ranked = (
        base.join(counts.withColumn("before", _running("n", "size", order="bucket")).drop("n"), ["bucket", "size"])
        .withColumn("rank", F.row_number().over(Window.partitionBy("bucket", "size").orderBy("row")) - 1 + F.col("before"))
        .join(slots, (F.col("size") == F.col("slot_size")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")), "left")
    )
    rest_start = (F.col("windows") * window).alias("start")
    planned = ranked.filter("slot is not null").select(
        "row", rest_start, F.col("rest").alias("length"), (F.col("first_sequence") + F.col("rank") - F.col("low")).alias("sequence_id"), "slot"
    )
    planned = planned.withColumn("offset", _running("length", "sequence_id", order="slot")).drop("slot")

    # the rest end to end: tokens before a bucket, then before a row within it
    over = ranked.filter("slot is null and rest > 0").select("row", "bucket", "windows", "rest")
    before = over.groupBy("bucket").agg(F.sum("rest").alias("n")).withColumn("before", _running("n", order="bucket")).drop("n")
    at = F.col("before") + _running("rest", "bucket", order="row")
    over = over.join(before, "bucket").withColumn("at", at)
    first = F.least(F.col("rest"), window - F.col("at") % window)
    cuts = F.array(F.struct(F.lit(0).cast("long").alias("a"), first.alias("n")), F.struct(first.alias("a"), (F.col("rest") - first).alias("n")))
    greedy = over.select("row", "windows", "at", F.explode(F.filter(cuts, lambda c: c["n"] > 0)).alias("c")).select(
        "row", (F.col("windows") * window + F.col("c.a")).alias("start"), F.col("c.n").alias("length"),
        (sequence + F.floor((F.col("at") + F.col("c.a")) / window)).alias("sequence_id"), ((F.col("at") + F.col("c.a")) % window).alias("offset"),
    )

    # whole windows, numbered downwards from -1 so that they need not know how many the others take
    long = base.filter("windows > 0").select("row", "bucket", "windows")
    before = long.groupBy("bucket").agg(F.sum("windows").alias("n")).withColumn("before", _running("n", order="bucket")).drop("n")
    whole = long.join(before, "bucket").withColumn("at", F.col("before") + _running("windows", "bucket", order="row"))
    whole = whole.select("row", "at", F.explode(F.sequence(F.lit(0).cast("long"), F.col("windows") - 1)).alias("i")).select(
        "row", (F.col("i") * window).alias("start"), F.lit(window).cast("long").alias("length"),
        (-1 - F.col("at") - F.col("i")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
    )
    return planned.unionByName(greedy).unionByName(whole)


def pack(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", end_id: int = 1, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """Pack whole documents into sequences of at most ``window`` tokens; one row per piece.

    Columns: key, start, length, ids_crc32, doc_tokens, sequence_id, offset, and the piece's ids if asked for. Every
    document ends with ``end_id``, so a null or empty text is one token long. Rows that repeat a key are packed each for
    itself. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    coded = encode_documents(docs, tokenizer_file, f"{run_dir(spark, 'packing')}/ids", key, text, end_id)
    pieces = place(coded.select("row", "n_tokens"), window)
    pieces = pieces.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "length", "sequence_id", "offset"))).alias("p"))
    joined = coded.join(pieces, "row").select("key", "n_tokens", "id_bytes", "ids", *[F.col(f"p.{c}").alias(c) for c in ("start", "length", "sequence_id", "offset")])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces = batch["start"].map(len).to_numpy(int)
            out = pd.DataFrame({"key": batch["key"].repeat(pieces), "doc_tokens": batch["n_tokens"].repeat(pieces)})
            for c in ("start", "length", "sequence_id", "offset"):
                out[c] = np.concatenate([*batch[c], np.zeros(0, np.int64)]).astype(np.int64)
            ids = batch["ids"].repeat(pieces)
            size = batch["id_bytes"].repeat(pieces)
            parts = [np.frombuffer(i, f"<u{w}")[a : a + n] for i, w, a, n in zip(ids, size, out["start"], out["length"])]
            out["ids_crc32"] = [ids_crc32(p) for p in parts]
            if with_ids:
                out["ids"] = [p.astype(np.int32) for p in parts]
            yield out

    kind = docs.schema[key].dataType.simpleString()
    more = ["ids"] if with_ids else []
    schema = f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids array<int>" * with_ids
    return joined.mapInPandas(cut, schema).select(F.col("key").alias(key), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *more)
