"""Benchmark items leaked into documents, found by pigeonhole pieces and verified by edit distance."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import row_mark
from ledgerlake.sources.tables import SourceTables

HITS = "doc_id long, mark long, item_id long, distance int, budget int"


def plain(text: Column) -> Column:
    """Lower-cased words joined by single spaces, without punctuation."""
    return F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``item`` cut into ``budget`` + 1 parts of nearly equal length: (offset, part)."""
    cuts = [i * len(item) // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def least_distance(item: str, text: str) -> int:
    """Least edit distance between ``item`` and any substring of ``text``: Myers' bit-parallel search."""
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    up, down, score = full, 0, len(item)
    best = score
    for c in text:
        match = where.get(c, 0)
        zero = (((match & up) + up) ^ up) | match | down
        grow, shrink = down | (full & ~(zero | up)), up & zero
        score += bool(grow & top) - bool(shrink & top)
        best = min(best, score)
        grow, shrink = grow << 1 & full, shrink << 1 & full
        up, down = shrink | (full & ~(zero | grow)), grow & zero
    return best


class Matcher:
    """Finds every item that a text holds with at most its budget of edits.

    Items of under ``short`` characters have no budget and must stand between
    word borders: the spaces around them are searched for as well.
    """

    def __init__(self, items: list[tuple[int, str]], errors: float, short: int = 40):
        self.items = [(i, t, int(errors * len(t))) if len(t) >= short else (i, f" {t} ", 0) for i, t in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, budget) in enumerate(self.items):
            for offset, piece in pieces(text, budget):
                places.setdefault(piece, []).append((n, offset + len(piece) - 1))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, found)
        if places:
            self.automaton.make_automaton()
        self.empty = not places

    def search(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(item id, least distance, budget) of each item in ``text``, which is plain.

        A copy within its budget keeps one piece whole, at most ``budget``
        places from where it belongs, so the text around each piece is enough.
        """
        if self.empty:
            return
        text = f" {text} "
        windows: dict[int, list[list[int]]] = {}
        for end, found in self.automaton.iter(text):
            for n, offset in found:
                _, item, budget = self.items[n]
                a, b = max(0, end - offset - budget), end - offset + len(item) + budget
                spans = windows.setdefault(n, [])
                if spans and spans[-1][0] <= a <= spans[-1][0] + 2 * budget:
                    spans[-1][1] = max(b, spans[-1][1])
                elif not spans or [a, b] != spans[-1]:
                    spans.append([a, b])
        for n, spans in windows.items():
            i, item, budget = self.items[n]
            best = min(least_distance(item, text[a:b]) for a, b in spans)
            if best <= budget:
                yield i, best, budget


def find_leaks(docs: DataFrame, benchmark: DataFrame, errors: float = 0.05, least: int = 16, block_chars: int = 2_000_000) -> DataFrame:
    """Per document and benchmark item found in it: ids, ``mark`` of the row, edit distance and budget.

    Both sides are compared as plain lower-case words. An item may differ from
    the document in ``errors`` of its characters, and one of under 40
    characters in none. Items of under ``least`` plain characters ("yes",
    "12 apples"), null ones included, are too common to prove a leak and are
    left out. Items with equal ids and texts count once; documents that repeat
    are each reported. Without items or documents nothing is found.

    The items go to the tasks in blocks of about ``block_chars`` characters,
    one pass over the documents for each, so memory does not grow with the
    benchmark.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), plain(F.col("text")).alias("text")).where(F.length("text") >= least).distinct()
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_mark().alias("mark"), plain(F.col("text")).alias("text")).where(F.length("text") >= least // 2)
    found = None
    for block in range(blocks):
        chosen = [(r["item_id"], r["text"]) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        hits = texts.mapInPandas(_searcher(docs.sparkSession, chosen, errors), HITS)
        found = hits if found is None else found.unionAll(hits)
    return docs.sparkSession.createDataFrame([], HITS) if found is None else found


def _searcher(spark: SparkSession, items: list[tuple[int, str]], errors: float):
    shared = spark.sparkContext.broadcast(items)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(shared.value, errors)
        for batch in batches:
            rows = [(d, m, *hit) for d, m, t in zip(batch["doc_id"], batch["mark"], batch["text"], strict=True) for hit in matcher.search(t)]
            yield pd.DataFrame(rows, columns=["doc_id", "mark", "item_id", "distance", "budget"])

    return search


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns; null and empty texts stay."""
    leaks = find_leaks(docs, benchmark, **options).select(F.col("mark").alias("_mark"), F.col("doc_id").alias("_id")).distinct()
    return docs.join(leaks, (row_mark() == F.col("_mark")) & F.col("doc_id").cast("long").eqNullSafe(F.col("_id")), "left_anti")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its edit distance."""
    tables = SourceTables(spark, source_dir)
    return find_leaks(tables.read("documents"), tables.read("benchmark")).drop("mark")
