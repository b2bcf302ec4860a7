"""Periodic runs, manifests and web archives against plain recomputation on small rows, odd ones included."""

import random
import struct
from collections import defaultdict
from hashlib import sha256
from io import BytesIO

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrace.llm import merkle, periodic_runs, warc


def _runs(words):
    """All runs (start, period, length) by trying every period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q) and j > i:
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((s, q, n) for (s, n), q in found.items())


def _repetitive(rng, n):
    words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(n)]
    for _ in range(rng.randrange(3)):
        if n > 8:
            a, p = rng.randrange(n), rng.randrange(1, n // 4 + 1)
            for i in range(a + p, rng.randrange(a, n + 1)):
                words[i] = words[i - p]
    return words


@pytest.mark.parametrize("tile_words", [1, 16, 1 << 16])
def test_runs_equal_a_search_over_all_periods(spark, tile_words):
    rng = random.Random(tile_words)
    texts = [" ".join(f"w{w}" for w in _repetitive(rng, rng.randrange(90))) for _ in range(300)]
    texts += [None, "", " \n ", "a\tb\x0bc  d", "x " * 40_000, "É é " * 9 + "e", "a\x1cb " * 7]
    docs = spark.createDataFrame([(i // 2 or None, t, "row") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    found = periodic_runs.find_runs(docs, tile_words=tile_words).collect()

    expected = []
    for i, t in enumerate(texts):
        words = (t or "").encode().split()
        runs = _runs(words) if len(words) < 1000 else [(0, 1, len(words))]
        dropped = {j for s, q, n in runs for j in range(s + q, s + n)}
        kept = b" ".join(w for j, w in enumerate(words) if j not in dropped).decode()
        expected.append((str(i // 2 or None), [(s, n, q) for s, q, n in runs], kept))
    assert sorted((str(r.doc_id), [tuple(x) for x in r.runs], r.collapsed) for r in found) == sorted(expected)
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0


def _h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _prove(leaves):
    """Siblings of each leaf from the bottom up, and the node above them all."""
    proofs, nodes, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            if (i ^ 1) < len(nodes):
                proof.append(nodes[i ^ 1])
        nodes = [_h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return proofs, nodes[0]


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_manifest_equals_whole_trees(spark, levels):
    sizes = {None: 1, "": 2, "=": 7, "de": 37, "en": 16, "é": 3, "z": 1}
    rows = [(i * 3 if i else None, lang, f"text {lang} {i}", i) for lang, n in sizes.items() for i in range(n)]
    rows += [(6, "de", "text de 2", 2)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, lang string, node string, n int").repartition(5)
    later = {"n": F.when(F.col("n") == 1, 100).otherwise(F.col("n"))}
    leaf, found = merkle.record_digest(["doc_id", "lang", "node", "n"]), merkle.record_digest(["doc_id", "lang", "node", "n"], later)
    result = merkle.verify(docs.select("*", leaf.alias("leaf"), found.alias("found")), by="lang", levels=levels).collect()

    groups = defaultdict(list)
    for doc_id, lang, text, n in rows:
        digest = _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, lang, text, n)])
        groups[lang].append((doc_id is not None, doc_id or 0, digest, n))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    inner = {g: _prove([r[2] for r in sorted(groups[g])]) for g in order}
    outer, root = _prove([inner[g][1] for g in order])
    expected = []
    for g, above in zip(order, outer):
        for (_, _, digest, n), proof in zip(sorted(groups[g]), inner[g][0]):
            expected.append((digest, inner[g][1], root, _h(*proof, *above), n != 1))
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in result) == sorted(expected)
    assert all((r.folded_root == root) == r.verified for r in result)
    assert merkle.verify(docs.limit(0).select("*", leaf.alias("leaf"), found.alias("found")), by="lang").count() == 0


def test_a_lone_row_is_its_own_root(spark):
    rows = spark.createDataFrame([(1, None, "a", "a")], "doc_id long, lang string, leaf string, found string")
    r = merkle.verify(rows, by="lang").first()
    assert (r.subroot, r.root, r.folded_root, r.proof_sha256, r.verified) == ("a", "a", "a", _h(), True)


PAGE = "<html><body>" + "many words " * 20 + "</body></html>"


def test_archives_return_the_pages_written(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, f"http://example.org/{i}", PAGE + str(i % 40) * (i % 3)) for i in range(300)]
    rows += [(1000, None, None), (1001, "http://example.org/a b\r\nX: 1", ""), (1002, "no address", "short"), (1003, "é", "short"),
             (1004, "", PAGE + "é中\r\n\r\n"), (1005, "x", "long " * 2_000_000), (None, "x", PAGE), (7, "again", PAGE + "7")]
    rng.shuffle(rows)
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string").repartition(4)
    found = warc.read_archives(warc.write_archives(pages, str(tmp_path))).collect()

    first = {}
    for i, _, html in rows:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    expected = []
    for i, _, html in rows:
        data = (html or "").encode()
        again = len(data) >= 100 and first.get(html) != i
        expected.append((str(i), len(data), sha256(data).hexdigest(), first[html] if again else None, None if again else data))
    same = lambda r: tuple(str(v) for v in r)
    assert sorted(map(same, ((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to, r.payload and bytes(r.payload) or (None if r.record_type == "revisit" else b"")) for r in found))) == sorted(map(same, expected))
    urls = {r.page_id: r.url for r in found}
    assert urls[1000] is None and urls[1001] == "http://example.org/a%20b%0D%0AX:%201" and urls[1003] == "é"
    assert warc.archive_pages(pages.limit(0), str(tmp_path / "none")).count() == 0


def test_faulty_archives_are_refused():
    sink = BytesIO()
    sink.close = lambda: None
    writer = warc.ArchiveWriter(sink)
    raw = warc.record(5, "u", b"payload", sha256(b"payload").hexdigest(), None, "2020-01-01T00:00:00Z")
    for _ in range(3):
        writer.add(raw)
    writer.close()
    whole = sink.getvalue()
    assert struct.unpack("<I", whole[:4])[0] == 0x184D2A5D and list(warc.read_records(BytesIO(whole))) == [raw] * 3
    for broken in (b"", whole[8:], whole[:50], whole[:-3]):
        with pytest.raises(ValueError):
            list(warc.read_records(BytesIO(broken)))
    for a, b in ((b"payload\r\n", b"other__\r\n"), (b"WARC/1.1", b"WARC/9.9"), (b"WARC-Type", b"Type"), (b"Content-Length: 7", b"Content-Length: 8"), (b"\r\n\r\npay", b"\r\n\r\nmore pay")):
        with pytest.raises(ValueError):
            warc.parse(raw.replace(a, b, 1))
    assert warc.parse(raw)["payload"] == b"payload"
    assert np.isclose(warc.parse(raw)["payload_bytes"], 7)
