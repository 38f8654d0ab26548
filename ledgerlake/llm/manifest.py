"""Merkle manifest of a dataset: one digest that stands for all rows, and proofs that a row belongs to it.

Every row is a leaf of the tree of its part (a language, say); the roots of
those trees are the leaves of one last tree. A node is the digest of up to
``FANOUT`` consecutive nodes below it. Digests are SHA-256 in lower-case hex,
and a node hashes that text.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored
from ledgerlake.sources.tables import SourceTables

FANOUT = 8
#: Levels that one task builds on its leaves; a block is what they cover.
HEIGHT = 4
BLOCK = FANOUT**HEIGHT
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value as ``bytes:value``, a null as ``-``, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their place ``pos`` in their ``tree`` by ``rank``, and that tree's ``size``.

    Rows are dealt out by ranges, so a tree that holds most rows is shared by
    many tasks; only the counts per task are added up.
    """
    order = ["tree", "rank", "digest"]
    dealt = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    dealt = dealt.withColumn("_task", F.shiftright("_at", 33))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    runs = (
        dealt.groupBy("tree", "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .select("tree", "_task", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("size"))
    )
    return dealt.join(runs, ["tree", "_task"]).withColumn("pos", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift", "rank")


def digest_of(nodes: Sequence[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def built(leaves: DataFrame) -> DataFrame:
    """All nodes over ``leaves`` (tree, size, pos, digest), leaves included, as (tree, level, pos, digest, top)."""

    def grow(block: pa.Table) -> pa.Table:
        block = block.sort_by("pos")
        level, pos = block["level"][0].as_py(), block["pos"][0].as_py()
        nodes, count = block["digest"].to_pylist(), block["count"][0].as_py()
        rows = []
        for step in range(1, HEIGHT + 1):
            if count == 1:
                break
            nodes = [digest_of(nodes[i : i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
            pos, count = pos // FANOUT, -(-count // FANOUT)
            rows += [{"level": level + step, "pos": pos + i, "count": count, "digest": d} for i, d in enumerate(nodes)]
        out = pa.Table.from_pylist(rows, pa.schema([("level", pa.int32()), ("pos", pa.int64()), ("count", pa.int64()), ("digest", pa.string())]))
        return out.add_column(0, "tree", pa.array([block["tree"][0].as_py()] * len(rows), pa.string()))

    layer = leaves.select("tree", F.lit(0).alias("level"), "pos", F.col("size").alias("count"), "digest")
    layers, largest = [layer], leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        grown = layer.where("count > 1").groupBy("tree", F.expr(f"pos div {BLOCK}")).applyInArrow(grow, "tree string, level int, pos long, count long, digest string")
        layers.append(stored(grown))
        layer, largest = layers[-1].where(F.col("level") == HEIGHT * (len(layers) - 1)), -(-largest // BLOCK)
    nodes = layers[0]
    for other in layers[1:]:
        nodes = nodes.unionByName(other)
    return nodes.select("tree", "level", "pos", "digest", (F.col("count") == 1).alias("top"))


def climb(at: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per level from the leaves ``at`` to the root: the nodes that are hashed there, and those of them not yet known."""
    while size > 1:
        at = np.unique(at)
        runs = np.unique(at // FANOUT)
        hashed = (runs[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        hashed = hashed[hashed < size]
        yield hashed, np.setdiff1d(hashed, at, assume_unique=True)
        at, size = runs, -(-size // FANOUT)


def proved(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """``leaves`` (all or some of a tree) with ``proof``: per level, the joined siblings before and after the node.

    The leaves of a block are proved together: the block names the fewest
    nodes that its leaves don't yield themselves, gets each once, hashes
    every shared node once and writes out the proof of each leaf from there.
    Columns beside tree, size, pos and digest are passed on.
    """

    def missing(block: pa.Table) -> pa.Table:
        levels = [unknown for _, unknown in climb(block["pos"].to_numpy(), block["size"][0].as_py())]
        n = sum(map(len, levels))
        return pa.table({
            "tree": pa.array([block["tree"][0].as_py()] * n, pa.string()),
            "block": pa.array([block["block"][0].as_py()] * n, pa.int64()),
            "level": pa.array(np.repeat(np.arange(len(levels)), list(map(len, levels))), pa.int32()),
            "pos": pa.array(np.concatenate([*levels, []]), pa.int64()),
        })

    def expand(block: pa.Table, fetched: pa.Table) -> pa.Table:
        block = block.drop_columns("block")
        if not len(block):
            return block.append_column("proof", pa.array([], pa.list_(step)))
        pos = block["pos"].to_numpy()
        have = {(0, p): d for p, d in zip(pos.tolist(), block["digest"].to_pylist())}
        have |= {(r["level"], r["pos"]): r["digest"] for r in fetched.select(["level", "pos", "digest"]).to_pylist()}
        before, after, picks = [], [], []
        for level, (hashed, _) in enumerate(climb(pos, block["size"][0].as_py())):
            picks.append(len(before) + np.searchsorted(hashed, pos // FANOUT**level))
            for run in np.split(hashed, np.flatnonzero(np.diff(hashed // FANOUT)) + 1):
                members = [have[level, p] for p in run.tolist()]
                have[level + 1, int(run[0]) // FANOUT] = digest_of(members)
                before += ["".join(members[:i]) for i in range(len(members))]
                after += ["".join(members[i + 1 :]) for i in range(len(members))]
        steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], fields=list(step))
        ends = pa.array(np.arange(len(pos) + 1) * len(picks), pa.int32())
        flat = np.stack(picks, axis=1).ravel() if picks else np.zeros(0, int)
        return block.append_column("proof", pa.ListArray.from_arrays(ends, steps.take(pa.array(flat, pa.int64())), type=pa.list_(step)))

    step = pa.struct([("before", pa.string()), ("after", pa.string())])
    rows = leaves.withColumn("block", F.expr(f"pos div {BLOCK}"))
    key = ["tree", "block"]
    wanted = rows.select(*key, "size", "pos").groupBy(*key).applyInArrow(missing, "tree string, block long, level int, pos long")
    fetched = wanted.join(nodes.select("tree", "level", "pos", "digest"), ["tree", "level", "pos"])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema)
    return rows.groupBy(*key).cogroup(fetched.groupBy(*key)).applyInArrow(expand, f"{fields}, proof array<struct<before:string,after:string>>")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with a proof."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def siblings_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def sealed(leaves: DataFrame) -> DataFrame:
    """Proofs of all ``leaves`` against one root.

    ``leaves`` has the digest of each row, its part in ``part``, and ``rank``,
    which orders the rows of a part; other columns are passed on, but none
    may be named tree, pos, size, block, proof, subroot or root. A null part
    is a part of its own and comes first, as do null ranks. Rows that repeat
    are leaves like any other and lie side by side. No leaves give no rows.
    """
    # The mark in front keeps a null apart from an empty text and before it.
    rows = placed(leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col("part").cast("string")), F.lit(""))))
    nodes = built(rows)
    roots = nodes.where("top").select(F.lit("").alias("tree"), F.col("tree").alias("rank"), F.col("tree").alias("_part"), "digest")
    roots = placed(roots)
    over = built(roots)
    root = over.where("top").select("tree", F.col("digest").alias("root"))
    parts = proved(roots, over).join(root, "tree").select(F.col("_part").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("proof").alias("_above"))
    return proved(rows, nodes).join(parts, "tree").withColumn("proof", F.concat("proof", "_above")).drop("tree", "pos", "size", "_above")


def document_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Membership proof of every document, tried on documents of which about a third were altered.

    Altered are the capitals A to Z of a text, in documents chosen by a
    checksum of their id; ``verified`` is true where the text had none.
    """
    values = {c: F.col(c) for c in FIELDS}
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = SourceTables(spark, source_dir).read("documents").select(
        "doc_id", F.col("lang").alias("part"), F.col("doc_id").alias("rank"), row_digest(list(values.values())).alias("digest"),
        F.when(chosen, row_digest(list((values | {"text": lower}).values()))).alias("altered"),
    )
    found = folded(F.coalesce("altered", "digest"), F.col("proof"))
    return sealed(stored(leaves)).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", siblings_digest(F.col("proof")).alias("proof_sha256"), found.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
