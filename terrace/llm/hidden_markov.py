"""A hidden Markov language model, trained by Baum-Welch over all documents.

Words are emitted from a few latent states. The most frequent words are symbols of their own; all others
share symbols by their endings, and a word's share of its ending follows its count, which no state changes. So a text's
exact probability is a scaled forward pass over symbols, times the shares of its rarer words. In each
round of training every task adds up expected counts over its documents, and Spark sums them by symbol.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from terrace.llm.text import stored, words_of
from terrace.session import run_dir

STATES = 8
ROUNDS = 5
#: Words that are symbols of their own, and symbols shared by the other words' endings.
OWN_SYMBOLS, SHARED_SYMBOLS = 16_384, 512
ENDING_BYTES = 3
#: Words whose counts are broadcast; the counts of all others are joined.
BROADCAST_WORDS = 150_000
#: Tokens after which training starts a sequence anew, so that memory stays bounded.
TRAINING_TOKENS = 512
#: What every count is raised by, for words and symbols alike.
EXTRA = 0.1
#: The end of a text counts as a token; no word is empty, so this stands for it.
END = b""


@dataclass
class HiddenMarkovModel:
    """First-state, transition and emission probabilities."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @classmethod
    def random(cls, symbol_counts: np.ndarray, states: int = STATES, seed: int = 7) -> HiddenMarkovModel:
        """States that mostly stay, each with its own random emphasis on the overall symbol shares."""
        rng = np.random.default_rng(seed)
        emits = (symbol_counts + EXTRA) * np.exp(rng.normal(0, 1, (states, len(symbol_counts))))
        moves = np.full((states, states), 0.1 / max(states - 1, 1)) + np.eye(states) * (0.9 - 0.1 / max(states - 1, 1))
        return cls(np.full(states, 1 / states), moves / moves.sum(1, keepdims=True), emits / emits.sum(1, keepdims=True))

    @classmethod
    def from_counts(cls, counts: pd.DataFrame, symbols: int, states: int = STATES) -> HiddenMarkovModel:
        """Reestimate from summed expected counts as ``expected_counts`` names them."""
        table = np.zeros((symbols + states + 1, states))
        table[counts["symbol"].to_numpy()] = counts.drop(columns="symbol").to_numpy()
        emits, moves, start = table[:symbols].T, table[symbols:-1], table[-1]
        share = emits.sum(0) + EXTRA
        emits = emits + states * share / share.sum()
        moves, start = moves + EXTRA, start + EXTRA
        return cls(start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(1, keepdims=True))


def _grid(sequences: list[np.ndarray], steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols by (step, sequence), and how many sequences reach each step. Longest sequences come first."""
    grid = np.zeros((steps, len(sequences)), np.int64)
    for j, s in enumerate(sequences):
        grid[: len(s), j] = s[:steps]
    lengths = np.array([len(s) for s in sequences])
    return grid, (lengths[None, :] > np.arange(steps)[:, None]).sum(1)


def log10_likelihoods(sequences: list[np.ndarray], model: HiddenMarkovModel, block: int = 512, at_once: int = 1000) -> np.ndarray:
    """Exact log10 probability of each sequence of symbols, by the scaled forward recursion."""
    emits, out = np.ascontiguousarray(model.emits.T), np.zeros(len(sequences))
    order = np.argsort([-len(s) for s in sequences], kind="stable")
    for a in range(0, len(order), at_once):
        chosen = order[a : a + at_once]
        held = [sequences[i] for i in chosen]
        state, total = None, np.zeros(len(held))
        for t0 in range(0, max(len(held[0]), 1), block):
            held = [s for s in held if len(s) > t0]
            if not held:
                break
            grid, active = _grid([s[t0 : t0 + block] for s in held], min(block, len(held[0]) - t0))
            for t, m in enumerate(active):
                reached = np.broadcast_to(model.start, (m, len(model.start))) if state is None else state[:m] @ model.moves
                state = reached * emits[grid[t, :m]]
                scale = state.sum(1)
                state /= scale[:, None]
                total[:m] += np.log10(scale)
        out[chosen] = total
    return out


def expected_counts(sequences: list[np.ndarray], model: HiddenMarkovModel, tokens_at_once: int = 150_000) -> np.ndarray:
    """Expected emissions, moves and starts over the sequences: a row per symbol, then one per state, then one for the starts."""
    emits, (states, symbols) = np.ascontiguousarray(model.emits.T), model.emits.shape
    out = np.zeros((symbols + states + 1, states))
    cut = [s[a : a + TRAINING_TOKENS] for s in sequences for a in range(0, len(s), TRAINING_TOKENS)]
    cut.sort(key=len, reverse=True)
    while cut:
        n = max(1, tokens_at_once // len(cut[0]))
        held, cut = cut[:n], cut[n:]
        grid, active = _grid(held, len(held[0]))
        seen = emits[grid]
        forward, scale = np.zeros_like(seen), np.ones(grid.shape)
        for t, m in enumerate(active):
            state = (forward[t - 1, :m] @ model.moves if t else model.start) * seen[t, :m]
            scale[t, :m] = state.sum(1)
            forward[t, :m] = state / scale[t, :m, None]
        backward, moved = np.ones((len(held), states)), np.zeros((states, states))
        for t in range(len(active) - 1, 0, -1):
            m = active[t]
            ahead = seen[t, :m] * backward[:m] / scale[t, :m, None]
            forward[t, :m] *= backward[:m]
            moved += forward[t - 1, :m].T @ ahead
            backward[:m] = ahead @ model.moves.T
        forward[0] *= backward
        reached = np.arange(len(held))[None, :] < active[:, None]
        for k in range(states):
            out[:symbols, k] += np.bincount(grid[reached], forward[reached][:, k], symbols)
        out[symbols:-1] += moved * model.moves
        out[-1] += forward[0].sum(0)
    return out


def word_counts(rows: DataFrame) -> DataFrame:
    """(word, c) over the column ``text``; the end of each text counts as the word ``END``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        flush = lambda: pd.DataFrame({"word": list(seen.keys()), "n": list(seen.values())})
        for batch in batches:
            for t in batch["text"]:
                seen.update(words_of(t))
            seen[END] += len(batch)
            if len(seen) > 400_000:
                yield flush()
                seen.clear()
        yield flush()

    return rows.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("c"))


def _log_share(c: Column | float, total: Column | float, kinds: Column | float) -> Column:
    return F.log10((c + F.lit(EXTRA)) / (total + EXTRA * (kinds + F.lit(1))))


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Train on the documents where ``held_out`` is false and score all of them.

    Per document: key, held_out, n_tokens (words and the end), n_known (tokens seen in training), train_tokens, base_score (log10
    probability under smoothed word counts alone) and score (under the model). Words are parted by ASCII white space, with
    A-Z lower-cased. Null texts count as empty and consist of their end. Repeated rows are learnt from and scored each for itself.
    With nothing to train on, every text is as likely as under a model of one unseen word.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "hidden-markov")
    rows = docs.select(F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).cast("binary").alias("text"))
    counts = stored(word_counts(rows.filter(~F.col("held_out"))), f"{folder}/counts")
    total, kinds = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).head()
    frequent = counts.orderBy(F.desc("c"), "word").limit(BROADCAST_WORDS).toPandas()
    words = [bytes(w) for w in frequent["word"]]
    own = min(len(words), OWN_SYMBOLS)

    # share of each rarer word in its ending
    ending = OWN_SYMBOLS + F.crc32(F.substring("word", -ENDING_BYTES, ENDING_BYTES)) % SHARED_SYMBOLS
    own_words = F.broadcast(spark.createDataFrame(pd.DataFrame({"word": words[:own]}), "word binary"))
    shared = counts.join(own_words, "word", "left_anti").groupBy(ending.alias("symbol")).agg(F.sum("c").alias("of"), F.count(F.lit(1)).alias("kinds")).toPandas()
    symbols = OWN_SYMBOLS + SHARED_SYMBOLS
    ending_total, ending_kinds, symbol_counts = np.zeros(symbols), np.zeros(symbols), np.zeros(symbols)
    ending_total[shared["symbol"]], ending_kinds[shared["symbol"]] = shared["of"], shared["kinds"]
    symbol_counts[:own], symbol_counts[OWN_SYMBOLS:] = frequent["c"][:own], ending_total[OWN_SYMBOLS:]

    symbol_of = lambda w: OWN_SYMBOLS + crc32(w[-ENDING_BYTES:]) % SHARED_SYMBOLS
    symbol = np.array([i if i < own else symbol_of(w) for i, w in enumerate(words)] or [0], np.int64)
    c = frequent["c"].to_numpy(float) if len(words) else np.zeros(1)
    share = np.log10((c + EXTRA) / (ending_total[symbol] + EXTRA * (ending_kinds[symbol] + 1)))
    share[:own] = 0
    table = spark.sparkContext.broadcast((words, symbol, np.log10((c + EXTRA) / (total + EXTRA * (kinds + 1))), share))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, symbol, base, share = table.value
        place = {w: i for i, w in enumerate(words)}
        for batch in batches:
            out = []
            for t in batch["text"]:
                ws = words_of(t)
                ws.append(END)
                at = np.array([place.get(w, -1) for w in ws])
                known = at >= 0
                codes = symbol[at]
                rare = [ws[i] for i in np.flatnonzero(~known)]
                codes[~known] = [symbol_of(w) for w in rare]
                out.append((len(ws), int(known.sum()), base[at[known]].sum(), share[at[known]].sum(), codes.astype("<u2").tobytes(), rare))
            coded = pd.DataFrame(out, columns=["n_tokens", "known", "base", "share", "codes", "rare"])
            yield pd.concat([batch[["key", "held_out"]].reset_index(drop=True), coded], axis=1)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, held_out boolean, n_tokens long, known long, base double, share double, codes binary, rare array<binary>"
    coded = stored(rows.mapInPandas(encode, schema).withColumn("row", F.monotonically_increasing_id()), f"{folder}/coded")

    # rarer words take their counts from the whole table
    endings = spark.createDataFrame(pd.DataFrame({"symbol": np.arange(OWN_SYMBOLS, symbols), "of": ending_total[OWN_SYMBOLS:], "kinds": ending_kinds[OWN_SYMBOLS:]}))
    rare = coded.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").withColumn("symbol", ending).join(F.broadcast(endings), "symbol")
    n = F.coalesce("c", F.lit(0))
    rare = rare.groupBy("row").agg(
        F.count("c").alias("rare_known"), F.sum(_log_share(n, F.lit(total), F.lit(kinds))).alias("rare_base"),
        F.sum(_log_share(n, F.col("of"), F.col("kinds"))).alias("rare_share"),
    )

    model = HiddenMarkovModel.random(symbol_counts, states)
    learnt = coded.filter(~F.col("held_out")).select("codes")
    columns = [f"s{k}" for k in range(states)]
    for _ in range(rounds):
        model = _reestimate(learnt, model, columns)

    sent = spark.sparkContext.broadcast(model)

    def forward(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = log10_likelihoods([np.frombuffer(b, "<u2") for b in batch["codes"]], sent.value)
            yield batch.drop(columns="codes").assign(forward=scores)

    passed = f"row long, key {kind}, held_out boolean, n_tokens long, known long, base double, share double"
    scored = coded.select("row", "key", "held_out", "n_tokens", "known", "base", "share", "codes").mapInPandas(forward, f"{passed}, forward double")
    zero = lambda name: F.coalesce(name, F.lit(0))
    return scored.join(rare, "row", "left").select(
        F.col("key").alias(key), "held_out", "n_tokens", (F.col("known") + zero("rare_known")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + zero("rare_base")).alias("base_score"), (F.col("forward") + F.col("share") + zero("rare_share")).alias("score"),
    )


def _reestimate(learnt: DataFrame, model: HiddenMarkovModel, columns: list[str]) -> HiddenMarkovModel:
    """One round of Baum-Welch: expected counts per task, summed by symbol."""
    sent = learnt.sparkSession.sparkContext.broadcast(model)

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(expected_counts([np.frombuffer(b, "<u2") for b in batch["codes"]], sent.value) for batch in batches)
        if not np.isscalar(total):
            seen = np.flatnonzero(total.any(1))
            yield pd.DataFrame(total[seen], columns=columns).assign(symbol=seen)

    schema = ", ".join([*(f"{c} double" for c in columns), "symbol long"])
    summed = learnt.mapInPandas(expect, schema).groupBy("symbol").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    sent.unpersist()
    return HiddenMarkovModel.from_counts(summed, model.emits.shape[1], len(columns))
