"""URL filter: host and path rules first, then gradient-boosted trees on lexical features.

The trees learn from labelled URLs: length, depth, digits, entropy, parameters, the host's make-up, and how
often labelled URLs under the same top-level domain are bad.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

#: Words in a host that mark a URL as bad when nobody has labelled it.
BAD_WORDS = ("adult", "ads", "bets", "casino", "pills", "porn", "spam", "xxx")
#: Labelled URLs of each kind from which the trees are grown, taken by a hash of the URL and weighed by how many they stand for.
MAX_LABELLED = 10_000
TREES, DEPTH = 10, 4
FEATURES = ("url_length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "hyphens", "host_parts", "longest_part", "suffix_rate")
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add host (A-Z lower-cased) and path; both are empty for null and for text without ``://``."""
    at = F.instr(F.coalesce(F.col(url), F.lit("")), "://")
    rest = F.when(at > 0, F.substr(F.col(url), at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _CAPITALS, _SMALL)
    return pages.withColumn("host", host).withColumn("path", F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits (such as ``example.com/de/``) and its verdict, or nulls."""
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def with_features(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add the lexical features to pages that have host and path; a missing URL counts as empty."""
    text = F.coalesce(F.col(url), F.lit(""))
    count = lambda column, pattern: F.regexp_count(column, F.lit(pattern)).cast("double")
    share = lambda c: F.size(F.filter("_letters", lambda x: x == c)) / F.size("_letters")
    parts = F.split("host", r"\.")
    return (
        pages.withColumn("_letters", F.split("host", ""))
        .withColumn("url_length", F.char_length(text).cast("double"))
        .withColumn("host_length", F.char_length("host").cast("double"))
        .withColumn("depth", count(F.col("path"), "[^/]+"))
        .withColumn("digit_ratio", count(text, "[0-9]") / F.greatest(F.char_length(text), F.lit(1)))
        .withColumn("entropy", F.aggregate(F.transform(F.array_distinct("_letters"), lambda c: -share(c) * F.log2(share(c))), F.lit(0.0), lambda a, x: a + x))
        .withColumn("parameters", count(text, "[?&][^=&#]+="))
        .withColumn("hyphens", count(F.col("host"), "-"))
        .withColumn("host_parts", F.size(parts).cast("double"))
        .withColumn("longest_part", F.array_max(F.transform(parts, F.char_length)).cast("double"))
        .withColumn("suffix", F.element_at(parts, -1))
        .drop("_letters")
    )


def listed_labels(pages: DataFrame) -> DataFrame:
    """Label pages that have a host: 1 if a part of it is a listed bad word, else 0."""
    return pages.withColumn("label", F.arrays_overlap(F.split("host", r"[.\-]"), F.array(*map(F.lit, BAD_WORDS))).cast("int"))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]], labelled: DataFrame | None = None, url: str = "url") -> DataFrame:
    """Add host, path, rule, score and verdict (``allow`` or ``block``) to the pages.

    A rule fits its host and all subdomains if the path starts with its own; the longest one decides. For all other URLs the
    trees do: blocked from a probability of one half on. ``labelled`` has the URL column and label (1: bad); by default the pages label
    themselves by the listed words. Missing URLs have empty host and path and are judged like any other. With labels
    of only one kind, that kind decides.
    """
    seen = with_features(with_host_and_path(pages, url), url)
    known = listed_labels(seen) if labelled is None else with_features(with_host_and_path(labelled, url), url)
    known = known.filter(F.col("host") != "").select("label", "suffix", *FEATURES[:-1], F.col(url).alias("_url"))
    kinds = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    rule, says = matching_rule(rules)
    if len(kinds) < 2:
        scored = seen.withColumn("score", F.lit(float(max(kinds, default=0))))
    else:
        # a suffix's rate leans on the overall one until it has ten URLs of its own
        overall = known.agg(F.avg("label")).head()[0]
        rates = known.groupBy("suffix").agg(((F.sum("label") + 10 * overall) / (F.count(F.lit(1)) + 10)).alias("suffix_rate"))
        taken = [known.filter(F.col("label") == k).orderBy(F.xxhash64("_url"), "_url").limit(MAX_LABELLED) for k in (0, 1)]
        taken = [t.withColumn("_weight", F.lit(max(1.0, kinds[k] / MAX_LABELLED))) for k, t in enumerate(taken)]
        join = lambda t: t.join(rates, "suffix", "left").fillna(overall, ["suffix_rate"])
        gather = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
        trees = GBTClassifier(featuresCol="_features", labelCol="label", weightCol="_weight", maxIter=TREES, maxDepth=DEPTH, seed=11, predictionCol="_said")
        trees = trees.setRawPredictionCol("_raw").setProbabilityCol("_p")
        model = trees.fit(gather.transform(join(taken[0].union(taken[1]))).select("label", "_weight", "_features"))
        scored = model.transform(gather.transform(join(seen)))
        scored = scored.withColumn("score", _second(F.col("_p")))
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "score", "verdict")]
    verdict = F.coalesce(says, F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
    return scored.withColumn("rule", rule).withColumn("verdict", verdict).select(*own, "host", "path", "rule", "score", "verdict")


def _second(vector: Column) -> Column:
    from pyspark.ml.functions import vector_to_array

    return F.get(vector_to_array(vector), F.lit(1))
