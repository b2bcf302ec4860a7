"""A manifest of a table as a tree of digests, with a proof for every row.

Rows are leaves, in key order within each group; every two neighbours become their parent's digest until one, the group's subroot, is
left. The subroots become the root in the same way. Trees of any size are cut into superblocks of 1024 neighbours: each is reduced to
one outer node, and the outer nodes are handled as a smaller forest of the same kind. Their proofs then come back to the superblocks, where each
group of leaves meets its outer nodes once and finishes its own levels, joins both parts of each proof, and folds the leaves found later.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from terrace.llm.text import stored
from terrace.session import run_dir

#: Levels of a tree that one superblock covers: it has at most 1024 neighbours.
BLOCK_LEVELS = 10

PATH = "array<struct<sibling: string, left: boolean>>"


def digest(*parts: str) -> str:
    """Lowercase hex SHA-256 of texts in a row."""
    return sha256("".join(parts).encode()).hexdigest()


def record_digest(fields: list[str], changed: dict[str, Column] | None = None) -> Column:
    """Digest of a row's fields: ``-`` for null, else the value's UTF-8 length, a colon and the value.

    ``changed`` gives other values for some of the fields.
    """
    values = [(changed or {}).get(f, F.col(f)).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def levels_of(n: int) -> int:
    """Levels between ``n`` leaves and the one node above them."""
    return (n - 1).bit_length()


def reduce_block(nodes: list[str], levels: int) -> list[list[str]]:
    """All levels of a superblock, from its nodes up; a node without a neighbour is digested alone."""
    rows = [nodes]
    for _ in range(levels):
        below = rows[-1]
        rows.append([digest(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return rows


def path_in_block(rows: list[list[str]], i: int) -> list[tuple[str, bool]]:
    """Siblings of leaf ``i`` from the lowest level up, each with whether it lies to the left; None marks a level without one."""
    path = []
    for level in rows[:-1]:
        j = i ^ 1
        path.append((level[j], j < i) if j < len(level) else (None, False))
        i >>= 1
    return path


def fold(leaf: str, path: list[tuple[str | None, bool]]) -> str:
    """The root that a leaf and the siblings on its way lead to."""
    for sibling, left in path:
        leaf = digest(leaf) if sibling is None else digest(sibling, leaf) if left else digest(leaf, sibling)
    return leaf


def in_order(nodes: DataFrame, folder: str, *order: str) -> DataFrame:
    """The table stored with ``i``, each row's place in its tree from 0 on, and ``n``, the tree's number of rows.

    Places come from counts per stored part, so no task sees a whole tree.
    """
    sorted_ = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    at = F.monotonically_increasing_id()
    rows = stored(sorted_.withColumn("part", F.shiftright(at, 33)).withColumn("at", at), folder)
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n"))
    return rows.join(parts, ["tree", "part"]).withColumn("i", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _inner_levels(block: pd.DataFrame, levels: int) -> list[list[str]]:
    """All levels of a superblock (i, n, node) in order of ``i``."""
    return reduce_block(block["node"].tolist(), min(levels, levels_of(int(block["n"].iloc[0]))))


def _superblock(levels: int) -> Column:
    return F.floor(F.col("i") / (1 << levels)).alias("block")


def outer_nodes(nodes: DataFrame, levels: int) -> DataFrame:
    """One node per superblock (tree, i, n, node) from nodes (tree, i, n, node)."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("i")
        tree, i, n = block[["tree", "i", "n"]].iloc[0]
        node = _inner_levels(block, levels)[-1][0]
        return pd.DataFrame({"tree": [tree], "i": [i >> levels], "n": [-(-n >> levels)], "node": [node]})

    blocks = nodes.select("tree", "i", "n", "node").groupBy("tree", _superblock(levels))
    return blocks.applyInPandas(top, "tree string, i long, n long, node string")


def _meet(nodes: DataFrame, outer: DataFrame, levels: int, finish, schema: str) -> DataFrame:
    """Cogroup nodes with the outer node of their superblock, whose ``i`` is the superblock's number."""
    blocks = nodes.groupBy("tree", _superblock(levels))
    return blocks.cogroup(outer.groupBy("tree", F.col("i").alias("block"))).applyInPandas(finish, schema)


def _path(value) -> list[tuple[str | None, bool]]:
    return [(s["sibling"], s["left"]) for s in value]


def paths(nodes: DataFrame, levels: int, folder: str) -> DataFrame:
    """(tree, i, path, top) for nodes (tree, i, n, node): the siblings from each node up to its tree's top, and that top."""
    nodes = stored(nodes.select("tree", "i", "n", "node"), f"{folder}/nodes")
    if (nodes.agg(F.max("n")).first()[0] or 0) <= 1:
        return nodes.select("tree", "i", F.array().cast(PATH).alias("path"), F.col("node").alias("top"))
    above = paths(outer_nodes(nodes, levels), levels, f"{folder}/up")

    def finish(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("i")
        rows, rest = _inner_levels(block, levels), _path(outer["path"].iloc[0])
        joined = [[{"sibling": s, "left": left} for s, left in path_in_block(rows, i) + rest] for i in range(len(block))]
        return pd.DataFrame({"tree": block["tree"], "i": block["i"], "path": joined, "top": outer["top"].iloc[0]})

    return _meet(nodes, above, levels, finish, f"tree string, i long, path {PATH}, top string")


def verify(rows: DataFrame, by: str, key: str = "doc_id", leaf: str = "leaf", found: str = "found", levels: int = BLOCK_LEVELS) -> DataFrame:
    """Prove every row against the root of all, and check the rows as found later.

    ``leaf`` is a row's digest when the manifest was made and ``found`` the one it has now. Returns per row: key, leaf, subroot (of its
    group in ``by``), root, proof_sha256 (digest of the siblings on its way to the root), folded_root (what ``found`` and these
    siblings lead to) and verified. Groups lie in the order of their UTF-8 bytes, null first; rows in key order, null first, and rows
    that repeat a key in order of their digests. A lone row is its group's subroot. An empty table gives an empty result. ``levels`` sets the superblocks' size only.
    """
    spark, folder = rows.sparkSession, run_dir(rows.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col(by).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("node"), F.col(found).alias("found"))
    leaves = stored(in_order(leaves, f"{folder}/rows", "key", "node", "found"), f"{folder}/leaves")
    outer = stored(paths(outer_nodes(leaves, levels), levels, f"{folder}/outer"), f"{folder}/outer-paths")
    subroots = outer.filter("i = 0").select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("top").alias("node"))
    subroots = stored(in_order(subroots, f"{folder}/subroots", "of"), f"{folder}/groups")
    last = paths(subroots, levels, f"{folder}/root").select("i", F.col("path").alias("last"), F.col("top").alias("root"))
    last = subroots.select("i", F.col("of").alias("tree")).join(last, "i").drop("i")
    outer = outer.join(last, "tree").select("tree", "i", "path", "top", "last", "root")

    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("i"), above.iloc[0]
        inner, rest = _inner_levels(block, levels), _path(above["path"]) + _path(above["last"])
        proofs, folded = [], []
        for i, now in enumerate(block["found"]):
            path = path_in_block(inner, i) + rest
            proofs.append(digest(*[s for s, _ in path if s is not None]))
            folded.append(fold(now, path))
        out = pd.DataFrame({"key": block["key"], "leaf": block["node"], "subroot": above["top"], "root": above["root"]})
        return out.assign(proof_sha256=proofs, folded_root=folded, verified=[f == above["root"] for f in folded])

    kind = rows.schema[key].dataType.simpleString()
    schema = f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _meet(leaves, outer, levels, finish, schema).withColumnRenamed("key", key)
