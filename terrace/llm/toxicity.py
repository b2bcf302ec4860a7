"""Toxicity by weak supervision.

Many voters say "toxic" when a document has a certain word, a word with a certain beginning, or a certain
pattern. A generative label model estimates how often each voter speaks on toxic and on clean documents, and which
voters only repeat one another. Its posterior labels train a linear classifier over the same votes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Labelled rows from which the model is fitted, taken by a hash of their id.
MAX_LABELLED = 20_000
#: Most voters, and fewest documents one must speak on.
MAX_VOTERS, MIN_SUPPORT = 400, 3
#: Letters at a word's beginning that make a voter of their own.
STEM_LETTERS = (4, 5)
WORDS = re.compile(r"[^\W\d_]+")
#: Voters on the shape of a text rather than its words.
PATTERNS = {
    "pattern:shouting": re.compile(r"(?:\b[A-Z]{4,}\W+){5}"),
    "pattern:exclaiming": re.compile(r"!{2,}"),
    "pattern:masked": re.compile(r"\b[a-z]+[*@#]+[a-z]+\b", re.IGNORECASE),
}


def lexicon_terms(text: str | None) -> set[str]:
    """Distinct words of a text and their beginnings, as voter names."""
    words = set(WORDS.findall(text.lower())) if text else set()
    return {f"word:{w}" for w in words} | {f"stem:{w[:k]}" for k in STEM_LETTERS for w in words if len(w) >= k}


def pattern_terms(text: str | None) -> list[str]:
    return [name for name, p in PATTERNS.items() if text and p.search(text)]


@dataclass
class ToxicityModel:
    """A linear classifier over votes: weight by voter name, and the intercept."""

    weights: dict[str, float]
    intercept: float

    def scorer(self):
        """A function from a text to its probability of being toxic."""
        words = {k[5:]: w for k, w in self.weights.items() if k.startswith("word:")}
        stems = {k[5:]: w for k, w in self.weights.items() if k.startswith("stem:")}
        patterns = [(PATTERNS[k], w) for k, w in self.weights.items() if k in PATTERNS and w]
        ends = {n: [s for s in stems if len(s) == n] for n in STEM_LETTERS}
        ends = {n: set(s) for n, s in ends.items() if s}

        def score(text: str | None) -> float:
            z = self.intercept
            if text:
                found = set(WORDS.findall(text.lower()))
                z += sum(words[w] for w in words.keys() & found)
                for n, known in ends.items():
                    z += sum(stems[s] for s in known & {w[:n] for w in found})
                z += sum(w for p, w in patterns if p.search(text))
            return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))

        return score


def label_model(votes: np.ndarray, hint: np.ndarray, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Posterior probability of "toxic" per row, and each voter's weight against repetition.

    Votes are 1 or 0; a 0 abstains and says nothing. ``hint`` holds the given labels, one more voter that is nearly always right. The model is a mixture of
    two classes in which voters speak independently, but for those that correlate within a class: a voter
    that agrees with k others counts 1/k.
    """
    p, together, total = np.clip(hint.astype(float), 0.05, 0.95), _gram(votes), votes.sum(0, dtype=float)
    share = np.ones(votes.shape[1])
    for _ in range(rounds):
        classes = np.column_stack([1 - p, p])
        spoken_in = np.column_stack([total - p @ votes, p @ votes])
        rates = np.clip((spoken_in + 0.5) / (classes.sum(0) + 1), 1e-4, 1 - 1e-4)
        # products of what is left of two voters' votes once each class's rates are taken off, without a second table of votes
        expected = spoken_in @ rates.T
        residual = together - expected - expected.T + rates @ (classes.T @ classes) @ rates.T
        spread = np.sqrt(np.maximum(np.diag(residual), 0)) + 1e-9
        correlation = np.abs(residual) / np.outer(spread, spread)
        share = 1 / np.maximum(np.where(correlation > 0.5, correlation, 0).sum(1), 1)
        spoken = np.log(rates[:, 1] / rates[:, 0]) * share
        prior = np.clip(p.mean(), 1e-3, 1 - 1e-3)
        z = np.log(prior / (1 - prior)) + votes @ spoken.astype(np.float32) + np.where(hint > 0, 6.0, -6.0)
        new = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        if np.abs(new - p).max() < 1e-4:
            break
        p = new
    return p, share


def _gram(x: np.ndarray, weight: np.ndarray | None = None, rows: int = 1024) -> np.ndarray:
    """``x.T @ diag(weight) @ x``, a block of rows at a time."""
    out = np.zeros((x.shape[1], x.shape[1]))
    for a in range(0, len(x), rows):
        block = x[a : a + rows].astype(float)
        out += block.T @ (block if weight is None else block * weight[a : a + rows, None])
    return out


def linear_classifier(votes: np.ndarray, labels: np.ndarray, ridge: float = 0.05, steps: int = 25) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton's method: weights and intercept."""
    x = np.hstack([votes, np.ones((len(votes), 1), votes.dtype)])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w.astype(x.dtype), -30, 30).astype(float)))
        step = np.linalg.solve(_gram(x, p * (1 - p)) + np.diag(penalty), (labels - p).astype(x.dtype) @ x - penalty * w)
        w += step
        if np.abs(step).max() < 1e-5:
            break
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit the model from documents and their 0/1 labels; only rows with a label are learnt from.

    Without labels, or with labels of one kind only, the model scores every text by the share of toxic labels, or 0.
    """
    known = labels.filter(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_y"))
    known = F.broadcast(known.orderBy(F.xxhash64("_key"), "_key").limit(max_labelled))
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(known, "_key").select("_key", "_y", "text")

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted(lexicon_terms(t)) for t in batch["text"]]
            n = [len(f) for f in found]
            yield pd.DataFrame({"term": [t for f in found for t in f], "y": batch["_y"].repeat(n).to_numpy()})

    totals = {r["_y"]: r["count"] for r in rows.groupBy("_y").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel({}, 30.0 if toxic else -30.0)
    counts = rows.mapInPandas(terms, "term string, y int").groupBy("term").agg(F.sum("y").alias("t"), F.count(F.lit(1)).alias("n"))
    # how much more often toxic documents have the term, in standard errors of the difference
    share = F.col("n") / (clean + toxic)
    gain = (F.col("t") / toxic - (F.col("n") - F.col("t")) / clean) / F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean) + 1e-12)
    best = counts.filter(F.col("n") >= MIN_SUPPORT).withColumn("gain", gain).filter("gain > 5").orderBy(F.desc("gain"), "term").limit(MAX_VOTERS)
    voters = [r["term"] for r in best.collect()] + list(PATTERNS)
    place = {v: i for i, v in enumerate(voters)}

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spoken = [sorted(place[v] for v in [*(place.keys() & lexicon_terms(t)), *pattern_terms(t)]) for t in batch["text"]]
            yield pd.DataFrame({"_key": batch["_key"].astype(str), "y": batch["_y"], "spoken": spoken})

    found = rows.mapInPandas(vote, "_key string, y int, spoken array<int>").toPandas().sort_values(["_key", "y"], kind="stable")
    votes = np.zeros((len(found), len(voters)), np.float32)
    for i, spoken in enumerate(found["spoken"]):
        votes[i, spoken] = 1
    posterior, _ = label_model(votes, found["y"].to_numpy())
    weights, intercept = linear_classifier(votes, posterior)
    return ToxicityModel(dict(zip(voters, weights.tolist())), intercept)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to the documents; null and empty texts get the base rate's score."""
    scorer = model.scorer

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one = scorer()
        for texts in batches:
            yield texts.map(one, na_action=None).astype(float)

    return docs.withColumn("score", toxicity(F.col(text))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def clean_documents(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The documents not predicted to be toxic, unchanged."""
    rows = docs.select(F.struct("*").alias("_document"), F.col(text).alias("_text"))
    return score(rows, model, "_text").filter("predicted = 0").select("_document.*")
