"""Mix sources to target weights by apportioning equal blocks of words.

Each source gets a whole number of blocks by the Sainte-Laguë method (highest quotients
``share / (2k + 1)``), and so does each shard of a source. A shard lays its documents end to end in
seeded order and takes a seeded run of its blocks; quotas beyond one pass repeat the shard.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, functions as F

from terrace.llm.text import SPACES, numbered
from terrace.session import run_dir

WEIGHTS = (5, 2, 1)
#: Words the mix takes as a share of all words.
BUDGET = 1.5
#: Most passes over one source.
MAX_PASSES = 2.0
BLOCK_WORDS = 32
#: Aim for the words in one shard; a source has as many shards as it needs.
SHARD_WORDS = 1 << 21


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    spread = F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")
    trimmed = F.trim(spread)
    return F.when(trimmed == "", F.lit(0)).otherwise(
        F.char_length(trimmed) - F.char_length(F.replace(trimmed, F.lit(" "), F.lit(""))) + 1
    ).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, budget: float = BUDGET, passes: float = MAX_PASSES) -> DataFrame:
    """Target words per source from (source, source_size): one row per source.

    Sources in code point order, null last, weigh ``weights`` in turn. A target never exceeds
    ``passes`` times its source's size; what a full source leaves is shared among the others by weight.
    With the sources ordered by size per weight, the first ones fill up, so one running sum finds
    the level common to the rest: the highest that any source left open would get.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("_rank", F.row_number().over(every) - 1).withColumn(
        "_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    )
    cap = F.col("source_size") * F.lit(passes)
    whole = Window.partitionBy()
    fill = Window.orderBy(cap / F.col("_weight"), "_rank")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        F.col("_total") * F.lit(budget) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    ) / (F.col("_weights") - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
    return (
        weighed.withColumn("_total", F.sum("source_size").over(whole))
        .withColumn("_weights", F.sum("_weight").over(whole))
        .withColumn("_level", level)
        .withColumn("_open", F.col("_level") * F.col("_weight") < cap)
        .withColumn("_level", F.max(F.when(F.col("_open"), F.col("_level"))).over(whole))
        .withColumn("target", F.coalesce(F.least(F.col("_level") * F.col("_weight"), cap), cap))
        .select("source", "source_size", "target")
    )


def apportion(shares: DataFrame, share: str, seats: Column, group: list[str], order: list[str]) -> DataFrame:
    """Add ``quota``: whole seats per row by the Sainte-Laguë method, within each group.

    ``shares`` holds each row's exact share of the group's ``seats`` (they add up to about that number).
    The method's quotas stay within ``share * rows / (2 * seats)`` and one seat of the share, so only quotients
    in that range compete; everything below is granted at once.
    """
    w = Window.partitionBy(*group)
    s = F.col(share)
    reach = s * F.col("_n") / (2 * F.greatest(F.col("_seats"), F.lit(1)))
    ranked = Window.partitionBy(*group).orderBy(F.col("_quotient").desc(), *[F.col(c).asc_nulls_last() for c in order])
    keys = [*group, *[c for c in order if c not in group]]
    bounds = (
        shares.withColumn("_n", F.count(F.lit(1)).over(w)).withColumn("_seats", seats)
        .withColumn("_low", F.greatest(F.floor(s - reach - 1), F.lit(0)))
        .withColumn("_high", F.ceil(s + reach + 1))
        .withColumn("_left", F.col("_seats") - F.sum("_low").over(w))
    )
    won = (
        bounds.select(*keys, share, "_low", "_left", F.explode(F.sequence("_low", "_high")).alias("_k"))
        .withColumn("_quotient", s / (2 * F.col("_k") + 1))
        .withColumn("_won", (F.row_number().over(ranked) <= F.col("_left")) & (s > 0))
        .groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys])
        .agg((F.first("_low") + F.sum(F.col("_won").cast("long"))).alias("quota"))
    )
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return shares.join(won, reduce(and_, same)).drop(*[f"_of_{k}" for k in keys])


def mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 17, weights=WEIGHTS,
        budget: float = BUDGET, passes: float = MAX_PASSES, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS,
        row: str | None = None) -> DataFrame:
    """What the mix takes of each document: key, size, source_size, target, taken, full_passes, and a run of words.

    A document's words are taken ``full_passes`` times whole, and once more from word ``run_start`` on, ``run_words``
    long, wrapping round at the document's end if ``run_wraps`` words remain from its start. Null and blank texts have
    size 0 and are taken 0 times. Rows that repeat a key count each for itself; ``row``, a column of unique numbers, tells
    them apart in the result. An empty table gives an empty result.
    """
    number = [row] if row else []
    sized = docs.select(F.col(key).alias("_key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), *number)
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, passes)
    targets = targets.withColumn("_shards", F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1)))
    block = F.lit(block_words)
    total = F.round(F.sum(F.col("target")).over(Window.partitionBy()) / block)
    by_source = apportion(targets.withColumn("_share", F.col("target") / block), "_share", total, [], ["source"])

    right = by_source.withColumnRenamed("source", "_source")
    placed = sized.join(right, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_shard", F.pmod(F.xxhash64(F.col("_key"), F.lit(seed)), F.col("_shards"))
    )
    shards = placed.groupBy("source", "_shard").agg(
        F.sum("size").alias("_words"), F.first("quota").alias("_quota"), F.first("source_size").alias("_source_words")
    ).withColumn("_share", F.col("_quota") * F.col("_words") / F.greatest(F.col("_source_words"), F.lit(1)))
    shards = apportion(shards, "_share", F.col("_quota"), ["source"], ["_shard"]).withColumnsRenamed(
        {"quota": "_shard_quota", "source": "_s", "_shard": "_h"}
    )
    line = Window.partitionBy("source", "_shard").orderBy(F.xxhash64(F.col("_key"), F.lit(seed + 1)), "_key", "size", *number)
    laid = placed.join(
        shards.select("_s", "_h", "_words", "_shard_quota"), F.col("source").eqNullSafe(F.col("_s")) & (F.col("_shard") == F.col("_h"))
    ).withColumn("_end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0))).withColumn("_start", F.col("_end") - F.col("size"))

    # quota in words, never above the allowed passes; then whole passes and a seeded run of blocks
    wanted = F.least(F.col("_shard_quota") * block, F.floor(F.col("_words") * F.lit(passes)))
    full = F.when(F.col("_words") > 0, F.floor(wanted / F.col("_words"))).otherwise(0)
    first_block = F.pmod(F.xxhash64(F.col("source"), F.col("_shard"), F.lit(seed + 2)), F.greatest(F.ceil(F.col("_words") / block), F.lit(1)))
    overlap = lambda a, b: F.greatest(F.least(F.col("_end"), b) - F.greatest(F.col("_start"), a), F.lit(0))
    run_end = F.col("_from") + F.col("_rest")
    return (
        laid.withColumn("full_passes", full.cast("int"))
        .withColumn("_rest", wanted - F.col("full_passes") * F.col("_words"))
        .withColumn("_from", first_block * block)
        .withColumn("run_words", overlap(F.col("_from"), F.least(run_end, F.col("_words"))))
        .withColumn("run_start", F.greatest(F.col("_from") - F.col("_start"), F.lit(0)))
        .withColumn("run_wraps", overlap(F.lit(0), run_end - F.col("_words")))
        .withColumn("taken", F.col("size") * F.col("full_passes") + F.col("run_words") + F.col("run_wraps"))
        .select(F.col("_key").alias(key), "source", "size", "source_size", "target", "taken", "full_passes", "run_start", "run_words", "run_wraps", *number)
    )


def mixed_documents(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", **options) -> DataFrame:
    """The documents the mix takes, in the input's columns: whole ones once per pass, partly taken ones cut to their run.

    Keys may be missing or repeated: each row is taken for itself. A cut text keeps the white space between its words;
    ``n_chars``, if present, follows the cut.
    """
    rows = numbered(docs, f"{run_dir(docs.sparkSession, 'mixed-documents')}/rows")
    taken = mix(rows, key, source, text, row="_row", **options).filter("taken > 0").select(
        "_row", "full_passes", "run_start", "run_words", "run_wraps", "size"
    )
    pieces = F.concat(
        F.when(F.col("full_passes") > 0, F.array_repeat(F.struct(F.lit(0).cast("long").alias("a"), F.col("size").alias("n")), F.col("full_passes")))
        .otherwise(F.expr("cast(array() as array<struct<a:bigint,n:bigint>>)")),
        F.array(
            F.struct(F.col("run_start").cast("long").alias("a"), F.col("run_words").cast("long").alias("n")),
            F.struct(F.lit(0).cast("long").alias("a"), F.col("run_wraps").cast("long").alias("n")),
        ),
    )
    pieces = taken.select("_row", F.col("size").alias("_size"), F.explode(F.filter(pieces, lambda p: p["n"] > 0)).alias("_p"))
    joined = rows.select("_row", F.struct(*docs.columns).alias("_document")).join(pieces, "_row")
    whole = F.col(f"_document.{text}")
    spaced = F.regexp_extract_all(whole, F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.rtrim(F.array_join(F.slice(spaced, (F.col("_p.a") + 1).cast("int"), F.col("_p.n").cast("int")), ""))
    columns = {c: F.col(f"_document.{c}") for c in docs.columns}
    columns[text] = F.when(F.col("_p.n") == F.col("_size"), whole).otherwise(cut)
    if "n_chars" in columns:
        columns["n_chars"] = F.char_length(columns[text]).cast(docs.schema["n_chars"].dataType)
    return joined.select(*[column.alias(c) for c, column in columns.items()])
