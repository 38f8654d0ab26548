"""Join of documents whose word shingles overlap, and the groups that these links form."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import row_mark, stored
from ledgerlake.llm.shingles import alike, bitmap, most_common, shingle_sets, tile_keys
from ledgerlake.sources.tables import SourceTables

CHUNK_CHARS = 400_000
SIGNED = "doc_id long, mark long, n_shingles long, low long, high long, bits binary, tiles array<long>"


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``CHUNK_CHARS`` characters of text each."""
    first = size = 0
    for i, n in enumerate(batch["size"].to_pylist()):
        size += n or 0
        if size >= CHUNK_CHARS or i == batch.num_rows - 1:
            yield batch.slice(first, i + 1 - first)
            first, size = i + 1, 0


def sign(docs: DataFrame, percent: int = 75, tiles: int = 40) -> DataFrame:
    """Per row: size of its shingle set, a 128-bit digest, the bitmap and the keys of its tiles."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in _chunks(b)):
            sets = shingle_sets(part["text"].to_pylist())
            keys = tile_keys(sets, tiles, percent)
            digest = lambda shift: [int(np.bitwise_xor.reduce(s * np.uint64(2 * shift + 1) ^ (s >> np.uint64(shift)), initial=np.uint64(len(s))).view(np.int64)) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["mark"], pa.array(map(len, sets), pa.int64()), pa.array(digest(7), pa.int64()), pa.array(digest(31), pa.int64()),
                 pa.array(map(bitmap, sets), pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=[c.split()[0] for c in SIGNED.split(", ")],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_mark().alias("mark"), "text", F.length("text").alias("size"))
    return rows.mapInArrow(signed, SIGNED)


def _sets(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """``mark`` and sorted shingle hashes of the rows of ``docs`` that ``marks`` names."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in _chunks(b)):
            sets = [s.view(np.int64) for s in shingle_sets(part["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([part["mark"], pa.array(sets, pa.list_(pa.int64()))], names=["mark", "hashes"])

    rows = docs.select(row_mark().alias("mark"), "text", F.length("text").alias("size")).join(marks, "mark", "left_semi")
    return rows.dropDuplicates(["mark"]).mapInArrow(made, "mark long, hashes array<long>")


def _both(pairs: DataFrame, nodes: DataFrame, columns: list[str]) -> DataFrame:
    """``pairs`` with ``columns`` of both of their nodes, ending in _a and _b."""
    side = lambda s: nodes.select(F.col("mark").alias(s), *(F.col(c).alias(f"{c}_{s}") for c in columns))
    return pairs.join(side("a"), "a").join(side("b"), "b")


def _could_link(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sizes and bitmaps leave room for enough common shingles."""

    def passed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in batches:
            columns = (p[c] for c in ("bits_a", "n_shingles_a", "bits_b", "n_shingles_b"))
            words = lambda x: np.frombuffer(x, np.uint64)
            ok = [alike(most_common(words(x), n, words(y), m), n, m, percent) for x, n, y, m in zip(*columns, strict=True)]
            yield p.loc[np.array(ok, bool), ["a", "b"]]

    return _both(pairs, nodes, ["bits", "n_shingles"]).mapInPandas(passed, "a long, b long")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose exact intersection is large enough."""

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for p in batches:
            ok = []
            for i in range(p.num_rows):
                x, y = (p[c][i].values.to_numpy() for c in ("hashes_a", "hashes_b"))
                ok.append(alike(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), percent))
            yield p.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    return _both(pairs, sets, ["hashes"]).mapInArrow(exact, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node that it reaches, for every node of ``links`` (``a``, ``b``).

    Each round ties the larger neighbours of a node to its least neighbour,
    then the smaller ones, until only stars are left; that takes about as many
    rounds as the logarithm of the longest chain. No node's links are gathered
    in one place.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(edges.select("v", "v").distinct())
        before = state
        both = edges.unionAll(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.unionAll(lowest).distinct())


def similar_groups(docs: DataFrame, percent: int = 75, tiles: int = 40) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``mark``, ``n_shingles``, its ``group`` and ``component_id``, the least id in it.

    Two rows link when their common shingles are ``percent`` of all they have.

    1. Rows with equal sets form one class, and only classes are compared.
    2. Classes enter tiles by size band and by hashes of their shingles. At the
       default settings a pair that links fails to share a tile with a chance
       of less than 1e-9.
    3. In each tile, the class that has most company in its tiles leads: of
       copies of one text, that is the one nearest to all others. Classes are
       compared with the best of their leaders, then with the other ones, and
       last with all that no chain of links reaches yet, in blocks.
    4. A comparison first bounds the overlap by bitmaps; what passes is settled
       by exact intersection.

    Texts without words have no shingles and link with nothing. Repeated rows
    are copies like others. Null ids are kept; a group's id is then the least
    that is not null. Other columns are ignored.
    """
    signed = stored(sign(docs, percent, tiles))
    nodes = stored(
        signed.where("n_shingles > 0").groupBy("low", "high", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.min(F.struct("mark", "bits", "tiles")).alias("s"))
        .select("low", "high", "n_shingles", "doc_id", "s.mark", "s.bits", "s.tiles")
    )
    entries = nodes.select(F.explode("tiles").alias("tile"), "mark", "n_shingles")
    shared = entries.groupBy("tile").agg(F.count("*").alias("n")).where("n > 1")
    entries = stored(entries.join(shared, "tile"))
    crowd = entries.groupBy("mark").agg(F.sum("n").alias("crowd"))
    entries = stored(entries.drop("n").join(crowd, "mark"))
    sets = stored(_sets(docs, entries.select("mark").distinct()))
    roots = None
    for pairs_of in (_with_best, _with_each, _across):
        labelled = entries.withColumn("root", F.col("mark"))
        if roots is not None:
            labelled = entries.join(roots.withColumnRenamed("node", "mark"), "mark", "left").withColumn("root", F.coalesce("root", "mark"))
        links = stored(_links(pairs_of(labelled, nodes, percent), sets, percent))
        if roots is None:
            roots = stored(components(links))
        elif not links.isEmpty():
            roots = stored(components(links.unionAll(roots)))
    named = nodes.join(roots.withColumnRenamed("node", "mark"), "mark", "left").withColumn("root", F.coalesce("root", "mark"))
    names = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    classes = named.join(names, "root").select("low", "high", "n_shingles", "component_id", F.col("root").alias("group"))
    return signed.select("doc_id", "mark", "n_shingles", "low", "high").join(classes, ["low", "high", "n_shingles"], "left").select(
        "doc_id", "mark", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("group", "mark").alias("group")
    )


def _led(entries: DataFrame) -> DataFrame:
    """Entries with the leader of their tile, where no links join the two yet."""
    leaders = entries.groupBy("tile").agg(F.max(F.struct("crowd", "mark", "root")).alias("leader"), F.min("root").alias("r"), F.max("root").alias("s"))
    return entries.join(leaders.where("r <> s").select("tile", "leader"), "tile").where(F.col("root") != F.col("leader.root"))


def _with_best(entries: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Each class with the best of the leaders of its tiles."""
    return _could_link(_led(entries).groupBy(F.col("mark").alias("a")).agg(F.max("leader")["mark"].alias("b")), nodes, percent)


def _with_each(entries: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Each class with all leaders of its tiles."""
    return _could_link(_led(entries).select(F.col("mark").alias("a"), F.col("leader.mark").alias("b")).distinct(), nodes, percent)


def _across(entries: DataFrame, nodes: DataFrame, percent: int, block: int = 512) -> DataFrame:
    """All pairs of a tile that no links join yet and that could link.

    A tile is cut into blocks of about ``block`` classes and each two blocks
    meet in a cell of their own, so no task holds a whole tile. Only pairs that
    pass the bound leave a cell.
    """
    mixed = entries.groupBy("tile").agg(F.min("root").alias("r"), F.max("root").alias("s"), F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("r <> s").select("tile", "blocks")
    own = F.pmod(F.xxhash64("mark"), F.col("blocks")).cast("int")
    cells = (
        entries.join(mixed, "tile").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64("tile", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), (F.col("own") == F.col("other")).alias("within"), "own", "mark", "root")
        .join(nodes.select("mark", "n_shingles", "bits"), "mark")
    )

    def passed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            cell = held["cell"].to_numpy()
            cuts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1]))) if len(cell) else np.zeros(0, int)
            if len(cuts) > 1:
                yield _open_pairs(held.iloc[: cuts[-1]], cuts, percent)
                held = held.iloc[cuts[-1] :]
        if held is not None and len(held):
            yield _open_pairs(held, np.array([0, len(held)]), percent)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(passed, "a long, b long").distinct()


def _open_pairs(rows: pd.DataFrame, cuts: np.ndarray, percent: int) -> pd.DataFrame:
    """Pairs of each cell that could link; ``cuts`` are the places where cells begin, and the end of the last."""
    mark, root, size, own, within, bits = (rows[c].to_numpy() for c in ("mark", "root", "n_shingles", "own", "within", "bits"))
    width = np.array([len(b) for b in bits])
    found = [np.zeros((0, 2), np.int64)]
    for first, last in zip(cuts, cuts[1:], strict=False):
        for w in np.unique(width[first:last]):
            right = first + np.flatnonzero(width[first:last] == w)
            words = np.frombuffer(b"".join(bits[right]), np.uint64).reshape(len(right), -1)
            for i in range(first, last):
                fits = (root[right] != root[i]) & (100 * np.minimum(size[right], size[i]) >= percent * np.maximum(size[right], size[i])) & (mark[right] > mark[i])
                fits &= within[i] | (own[right] != own[i])
                if fits.any():
                    some = right[fits]
                    some = some[alike(most_common(np.frombuffer(bits[i], np.uint64)[None, :], size[i], words[fits], size[some]), size[i], size[some], percent)]
                    found.append(np.stack([np.full(len(some), mark[i]), mark[some]], axis=1))
    return pd.DataFrame(np.concatenate(found), columns=["a", "b"])


def drop_similar(docs: DataFrame, percent: int = 75, tiles: int = 40) -> DataFrame:
    """One row of each group of similar rows, that with the least id, with all its columns.

    A row without words is a group of its own. Of rows equal in id and text one
    stays, whatever their other columns hold.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "mark"))["mark"]
    kept = similar_groups(docs, percent, tiles).groupBy("group").agg(first.alias("_mark")).select("_mark")
    return docs.withColumn("_mark", row_mark()).join(kept, "_mark", "left_semi").dropDuplicates(["_mark"]).drop("_mark")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near copies of every document."""
    return similar_groups(SourceTables(spark, source_dir).read("documents")).drop("mark", "group")
