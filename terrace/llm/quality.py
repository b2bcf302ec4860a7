"""Quality rules: base counts and the divergence of a text from its language.

A text's shares of character classes and of common words are compared with reference shares by the Jensen-Shannon
distance. References come from all documents of a language, and a text is held against the nearest one, so no
language tag is needed to judge it. The distances count only from a minimum length on, below which shares are noise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from terrace.llm.text import COMMON_WORDS, words

#: Characters of each class as a regular expression; what is left over are white space, small letters and all others.
CLASSES = {"symbols": r"[#*$%&|<>]+", "capitals": r"[A-ZÀ-ÖØ-Þ]+", "digits": r"[0-9]+", "marks": r"[.,;:!?'\"()\-_/=@]+"}
#: Common words of each language that are counted.
PROFILE_WORDS = sorted({w for ws in COMMON_WORDS.values() for w in ws[:10]})
#: Greatest sum of both distances (each 0 to 1) from the nearest language at which a text is kept.
MAX_DISTANCE = 0.38
#: Fewest words for which the distances count.
MIN_JUDGED_WORDS = 40
#: Base rules: fewest words, and most words in repeated three-word windows, in percent.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50


def _next(array: str) -> Column:
    """The array moved up by one, so that zipping pairs each element with the next."""
    return F.slice(F.col(array), F.lit(2), F.greatest(F.size(array) - 1, F.lit(0)))


def with_repeated_words(docs: DataFrame, name: str) -> DataFrame:
    """Add ``name``: how many of the array ``_words`` lie in a three-word window found twice or more in it."""
    w = F.col("_words")
    window = lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.alias("at"))
    same = lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"]))
    gap = lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3))
    return (
        docs.withColumn("_windows", F.when(F.size(w) > 3, F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), window))))
        .withColumn("_repeats", F.filter(F.zip_with("_windows", _next("_windows"), same), lambda p: p.isNotNull()))
        .withColumn("_starts", F.sort_array(F.array_distinct(F.flatten("_repeats"))))
        .withColumn(name, F.coalesce(F.aggregate(F.zip_with("_starts", _next("_starts"), gap), F.lit(0), lambda a, g: a + g), F.lit(0)).cast("long"))
        .drop("_windows", "_repeats", "_starts")
    )


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the count arrays _characters and _common."""
    t = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumn("_words", words(F.col(text)))
    out = out.withColumn("_lines", F.filter(F.split(t, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]")))
    out = out.withColumn("_found", F.transform(F.filter("_words", lambda w: F.lower(w).isin(PROFILE_WORDS)), F.lower))
    out = out.withColumn("_length", F.char_length(t)).withColumn("_solid", F.char_length(F.array_join("_words", "")))
    counts = [F.col("_length") - F.char_length(F.regexp_replace(t, characters, "")) for characters in CLASSES.values()]
    out = out.withColumn("_classes", F.array(*counts, F.col("_length") - F.col("_solid")))
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.col("_solid").cast("long"),
        "n_symbols": F.get("_classes", F.lit(0)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_characters": F.concat("_classes", F.array(F.col("_length") - F.aggregate("_classes", F.lit(0), lambda a, c: a + c))),
        "_common": F.concat(F.array(*[F.size("_found") - F.size(F.array_remove("_found", w)) for w in PROFILE_WORDS]), F.array(F.size("_words") - F.size("_found"))),
    })
    return with_repeated_words(out, "n_repeat_words").drop("_words", "_lines", "_found", "_classes", "_length", "_solid")


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> list[tuple[list[float], list[float]]]:
    """Usual shares of character classes and common words over all documents of each supported language that occurs.

    Characters go by the median document, which junk cannot shift; common words by all words of the language.
    """
    m = measures(docs.select(F.col(lang).alias("_lang"), F.col(text).alias("_text")), "_text").filter(F.col("_lang").isin(*COMMON_WORDS))
    usual = [F.percentile_approx(F.get("_characters", F.lit(i)) / (F.col("n_chars") + 1), 0.5, 1000).alias(f"c{i}") for i in range(len(CLASSES) + 2)]
    sums = [F.sum(F.get("_common", F.lit(i))).alias(f"w{i}") for i in range(len(PROFILE_WORDS) + 1)]
    m = m.withColumn("n_chars", F.char_length("_text"))
    rows = m.groupBy("_lang").agg(*usual, *sums).orderBy("_lang").collect()
    shares = lambda v: [x / (sum(v) or 1) for x in v]
    return [(shares([x or 0 for x in r[1 : len(usual) + 1]]), shares([x or 0 for x in r[len(usual) + 1 :]])) for r in rows]


def divergence(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) between an array of shares and reference shares."""
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    parts = F.zip_with(shares, F.array(*[F.lit(float(q)) for q in reference]), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", references: list | None = None) -> DataFrame:
    """Add the base counts, distance, base_failed and kept to the documents, in place of columns so named.

    Null, empty and blank texts have no words and fail the base rules. Without any document in a supported language
    only the base rules decide.
    """
    references = language_references(docs, text, lang) if references is None else references
    out = measures(docs, text)
    for column, total in (("_characters", F.char_length(F.coalesce(F.col(text), F.lit("")))), ("_common", F.col("n_words"))):
        out = out.withColumn("_total", F.greatest(total, F.lit(1)).cast("double"))
        out = out.withColumn(column, F.transform(column, lambda c: c / F.col("_total"))).drop("_total")
    out = out.withColumn("distance", F.least(
        *[divergence(F.col("_characters"), c) + divergence(F.col("_common"), w) for c, w in references], F.lit(2.0)
    ) if references else F.lit(0.0))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    strange = (F.col("n_words") >= MIN_JUDGED_WORDS) & (F.col("distance") > MAX_DISTANCE)
    return out.withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & ~strange).drop("_characters", "_common")


def kept_documents(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents that pass, unchanged."""
    rows = docs.select(F.struct("*").alias("_document"), F.col(text).alias("_text"), F.col(lang).alias("_language"))
    judged = judge(rows, "_text", "_language").withColumn("_row", F.monotonically_increasing_id())
    # with the row number in it, the filter stays above the measures; pushed down, it would repeat them many times over
    return judged.filter(F.col("kept") & (F.col("_row") >= 0)).select("_document.*")
