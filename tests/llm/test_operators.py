"""The training-data operators on small rows, odd ones included, against plain recomputation."""

import math
import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from terrace.llm import hidden_markov, jaccard, mixing, packing, quality, spot_signatures, token_files, tokens, toxicity, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, size int, score string"
PROSE = "the cat and the dog sat on a mat in the house of an old man who was to leave it by noon with his bags"


def _texts():
    """Texts made up for the test: prose, near and exact copies, blanks, null, odd characters and a long one."""
    rng = random.Random(5)
    words = PROSE.split() + [f"w{i}" for i in range(40)]
    base = [" ".join(rng.choice(words) for _ in range(80)) for _ in range(12)]
    near = [t.replace(t.split()[40], "changed", 1) for t in base[:4]]
    odd = [None, "", "  \n\t ", "one", "a b c", "İ x y ½ 中文", "it's <|endoftext|> here", "x " * 5000, base[0], base[0], base[1].upper()]
    return base + near + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("en", None)[i % 2], ("a", "b", None)[i % 3], i, "extra") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def _tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/{name}"


def _ids(path, text, end):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, *end]


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_unknown_splitting_rules_leave_texts_to_the_library(tmp_path, name):
    from tokenizers import Regex, Tokenizer, pre_tokenizers

    changed = Tokenizer.from_file(_tokenizer(name))
    changed.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(Regex("o|[ ]+"), "removed"), pre_tokenizers.ByteLevel(False, use_regex=False)])
    changed.save(str(tmp_path / name))
    for path, by_pieces in ((_tokenizer(name), True), (str(tmp_path / name), False)):
        encoder = tokens.CachedEncoder(path, cache_entries=5)
        assert (encoder.pieces("a b") is not None) == by_pieces
        for t in [*(t for t in _texts() if t), "don't, o'er 12 the_end!", "Éa ß-é 'll"] * 2:
            assert encoder.encode(t) == np.array(_ids(path, t, []), encoder.dtype).tobytes()


def test_each_sequence_is_found_by_its_number(spark, tmp_path):
    path, texts = _tokenizer("byte_bpe_50k.json"), ["one two", "far " * 6000, "three", "wide " * 9000, "end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    files = token_files.write_sequences(docs, path, str(tmp_path), sequence_tokens=8).orderBy("part").collect()
    for f in files:
        ids = sum((_ids(path, t, [0]) for t in texts[: f.documents]), [])
        texts = texts[f.documents :]
        for i in (0, 1, 255, 256, 257, len(ids) // 8):
            found, mask = token_files.read_sequence("file://" + f.path.removeprefix("file://"), i)
            assert found[mask].tolist() == ids[8 * i : 8 * i + 8]


@pytest.mark.parametrize("n,percent", [(4, 85), (5, 80), (2, 60)])
def test_similar_components_equal_brute_force(docs, n, percent):
    sets = {}
    for i, t in enumerate(_texts()):
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    found = jaccard.similar_components(docs, n=n, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}


def test_groups_of_near_copies_grow_together_by_single_members(spark, monkeypatch):
    """Made-up near copies, each like its neighbours but not like the first, end in the same groups whether or not members speak for components."""
    rng = random.Random(9)
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(f"x{j}" if 0 <= j - i < 10 else w for j, w in enumerate(base)) for i in range(40)]
    texts += [" ".join(base[:30] + [f"y{rng.random()}" for _ in range(40)]) for _ in range(10)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    sets = [{tuple(t.split()[k : k + 3]) for k in range(len(t.split()) - 2)} for t in texts]
    root = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    turns, parted = [], jaccard.parted_lists
    monkeypatch.setattr(jaccard, "parted_lists", lambda rest, turn: turns.append(turn) or parted(rest, turn))
    for limit in (0, 10**9):
        monkeypatch.setattr(jaccard, "PAIRS_A_MEMBER", limit)
        assert {r.doc_id: r.component_id for r in jaccard.similar_components(rows, n=3, percent=75).collect()} == dict(enumerate(root))
    assert max(turns) >= 1 and turns[-1] == 0


def test_sequences_survive_the_round_trip(docs, tmp_path):
    path = _tokenizer("byte_bpe_50k.json")
    found = {r.doc_id: r for r in token_files.encode_to_files(docs, path, str(tmp_path)).collect()}
    start = 0
    for i, t in enumerate(_texts()):
        ids = _ids(path, t, [0])
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), _crc(ids))
        start += len(ids)


def test_every_token_is_packed_once(docs):
    path = _tokenizer("word_bpe_49k.json")
    pieces, held, filled = packing.pack(docs, path, with_ids=True).collect(), {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(held.setdefault(p.doc_id, [])) and p.ids_crc32 == _crc(p.ids)
        held[p.doc_id] += p.ids
    assert held == {i: _ids(path, t, [1]) for i, t in enumerate(_texts())}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 2048


def test_mix_meets_its_targets(docs):
    rows = mixing.mix(docs, block_words=4, shard_words=2000).collect()
    sizes = {i: len((t or "").encode().split()) for i, t in enumerate(_texts())}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.02 * own[0].target + 16
    mixed = mixing.mixed_documents(docs, block_words=4, shard_words=2000)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.encode().split()) for r in mixed.collect()) == sum(r.taken for r in rows)


def test_missing_and_repeated_ids_stay_apart(spark):
    # texts made up for the test: each of its own words, so that only exact copies are alike
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(40))
    rows = [(None, text(0)), (None, text(1)), (7, text(2)), (7, text(2)), (7, text(2)), (7, text(3)), (9, text(4)), (None, text(4)), (8, text(4))]
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, source string").repartition(3)
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(None, text(0)), (None, text(1)), (7, text(2)), (7, text(3)), (8, text(4))])
    mixed = Counter((r.doc_id, r.text) for r in mixing.mixed_documents(docs, budget=2.0).collect())
    assert mixed == Counter(rows * 2)


def test_base_score_and_forward_pass(docs):
    held_out = F.col("doc_id") % 5 == 0
    rows = {r.doc_id: r for r in hidden_markov.score_texts(docs, held_out, rounds=2).collect()}
    words = {i: [*(t or "").encode().lower().split(), b""] for i, t in enumerate(_texts())}
    counts = Counter(w for i, ws in words.items() if i % 5 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, ws in words.items():
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ws))
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(ws), sum(w in counts for w in ws), n)
    model = hidden_markov.HiddenMarkovModel.random(np.ones(3), states=2)
    all_of_two = [np.array([a, b]) for a in range(3) for b in range(3)]
    assert (10 ** hidden_markov.log10_likelihoods(all_of_two, model)).sum() == pytest.approx(1)


def test_fingerprints_see_the_edit(docs):
    rows = {r.doc_id: r for r in spot_signatures.fingerprints(docs).collect()}
    texts = [t or "" for t in _texts()]
    for i, t in enumerate(texts):
        following, half = texts[(i + 1) % len(texts)], len(t) // 2
        from hashlib import sha256

        assert rows[i].edited_sha256 == sha256((t[: len(t) - half] + following[:half]).encode()).hexdigest()
        assert rows[i].fingerprint == rows[texts.index(t)].fingerprint
        assert 0 <= rows[i].near_edited <= 1
    assert rows[2].near_edited > rows[5].near_next


@pytest.mark.parametrize("percent", [30, 70, 100])
def test_near_copies_are_found_wherever_they_lie(spark, percent):
    rng = random.Random(8)
    base = [rng.sample(range(500), rng.randint(1, 40)) for _ in range(12)]
    sets = {frozenset(rng.sample(b, rng.randint(1, len(b))) + rng.sample(range(500), rng.randint(0, 3))) for b in base for _ in range(8)}
    coded = {spot_signatures.as_text(np.array(sorted(s), np.uint32)): s for s in sets}
    docs = spark.createDataFrame([(f,) for f in [*coded, *coded, "", None]], "fingerprint string").repartition(3)
    found = spot_signatures.near_copies(docs, percent).collect()
    alike = {frozenset(p): len(coded[p[0]] & coded[p[1]]) / len(coded[p[0]] | coded[p[1]]) for p in combinations(coded, 2)}
    assert len(found) == len({frozenset(r[:2]) for r in found})
    assert {frozenset(r[:2]): r.likeness for r in found} == {p: x for p, x in alike.items() if x >= percent / 100}
    assert found or percent == 100


def test_toxicity_holds_out(spark):
    # insults made up for the test: "blarg" and words that begin with "zonk"
    rng = random.Random(3)
    toxic = [i % 4 == 0 for i in range(400)]
    texts = [" ".join([*rng.choices(PROSE.split(), k=30), *(["blarg", f"zonk{rng.choice('abcd')}"] if y else [])]) for y in toxic]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, y in enumerate(toxic) if i % 5], "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert all(found[i] == y for i, y in enumerate(toxic)) and found[400] == found[401] == 0
    assert toxicity.clean_documents(docs, toxicity.fit(docs, labels.limit(0))).count() == 402


def test_quality_rules_keep_prose(spark):
    rng = random.Random(2)
    prose = [" ".join(rng.choices([*PROSE.split(), *[f"{a}{b}ing" for a in "bcdfg" for b in "aeiou"]], k=200)) + "." for _ in range(40)]
    junk = [" ".join(f"{w}$$$" for w in prose[0].split()), "same words here " * 60, "short", None, ""]
    docs = spark.createDataFrame([(i, t, "en", "mine") for i, t in enumerate(prose + junk)], "doc_id long, text string, lang string, kept string")
    kept = quality.kept_documents(docs).collect()
    assert {r.doc_id for r in kept} == set(range(40)) and {r.kept for r in kept} == {"mine"}


def test_url_rules_come_first(spark):
    urls = [f"https://{h}.example.org/en/{i}" for i, h in enumerate(["spam-farm", "quiet", "cheap-pills", "garden"] * 20)]
    urls += [None, "no scheme", "http://X.net/", "http://a.example.net/en/1?u=http://b", "http://example.com/de/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [r for r in url_filter.filter_urls(pages, [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block")]).orderBy("page_id").collect()]
    assert [r.verdict for r in found[:4]] == ["block", "allow", "block", "allow"]
    assert [(r.host, r.path, r.rule) for r in found[80:]] == [
        ("", "", None), ("", "", None), ("x.net", "/", "net/"), ("a.example.net", "/en/1", "example.net/en/"), ("example.com", "/de/x", "example.com/de/")
    ]


def test_url_scores_follow_the_share_of_bad_ones_in_large_tables(spark, monkeypatch):
    # URLs made up for the test; one in ten is bad, and nothing in its form tells
    urls = [(f"https://site.example.org/{'a/' * (i % 3)}{i}", int(i % 10 == 0)) for i in range(100, 700)]
    labelled = spark.createDataFrame(urls, "url string, label int")
    monkeypatch.setattr(url_filter, "MAX_LABELLED", 60)
    found = url_filter.filter_urls(labelled.select("url"), [], labelled).agg(F.avg("score"), F.count_if(F.col("verdict") == "block")).head()
    assert found[0] == pytest.approx(0.1, abs=0.08) and found[1] < 60


def test_long_texts_that_differ_are_told_apart_without_reading_them_again(spark, monkeypatch):
    # made-up texts: long ones that share their rare opening words only, and one near copy
    words = lambda seed: [f"w{v}" for v in np.random.default_rng(seed).integers(0, 10**6, 4000)]
    texts = [words(0)[:40] + words(seed)[40:] for seed in range(1, 9)]
    texts.append(texts[0][:-20] + ["end"])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    read, of_pairs = [], jaccard._of_pairs
    monkeypatch.setattr(jaccard, "_of_pairs", lambda rows, pairs: read.extend(pairs.collect() if "text" in rows.columns else []) or of_pairs(rows, pairs))
    found = {r.doc_id: r.component_id for r in jaccard.similar_components(docs, n=3, percent=75).collect()}
    assert found == {**{i: i for i in range(8)}, 8: 0}
    assert [sorted(p) for p in read] == [[0, 8]]


def test_folded_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(5)
    for size, other in ((1500, 1500), (2000, 2100), (4000, 4200), (9000, 1100)):
        x = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        y = np.unique(np.concatenate([x[: other // 2], rng.integers(0, 2**63, other - other // 2).astype(np.uint64)]))
        apart, sketches = len(np.setxor1d(x, y)), (jaccard.wide_sketch(x), jaccard.wide_sketch(y))
        # different bits are half of the narrower sketch at most, on average
        shown = min(0.25 * apart, 0.4 * 8 * min(map(len, sketches)))
        assert shown < jaccard.least_difference(*sketches) <= apart
