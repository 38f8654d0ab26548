"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import WORD, row_mark, stored
from ledgerlake.sources.tables import SourceTables

SOURCE = ["_no_source", "_source"]
CELL = [*SOURCE, "_class", "_slice"]


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words to take from each source; ``sizes`` has one row per source with ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times all words. No target exceeds ``most`` times its source;
    what a source cannot take goes to the others by weight. Going through the
    sources from the one that fills first, a source is full while its limit is
    below what the remaining words would give it.
    """
    everyone = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everyone.orderBy(*SOURCE)) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights)).cast("int") + 1)
    order = everyone.orderBy(F.col("_limit") / F.col("_weight"), *SOURCE)
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_limit", most * F.col("source_size"))
        .withColumn("_level", left / F.sum("_weight").over(after))
        .withColumn("_open", F.col("_limit") > F.col("_level") * F.col("_weight"))
        .withColumn("_place", F.row_number().over(order))
        .withColumn("_first", F.min(F.when(F.col("_open"), F.struct("_place", "_level"))).over(everyone))
        .withColumn("target", F.when(F.col("_place") >= F.col("_first._place"), F.col("_first._level") * F.col("_weight")).otherwise(F.col("_limit")))
        .select(*SOURCE, "source_size", "target")
    )


def _offset(seed: int) -> Column:
    """The one random offset of a source, an odd multiple of 2^-17: adding it to a whole number is exact."""
    return (F.pmod(F.xxhash64(F.lit(seed), *SOURCE), F.lit(65536)) + 0.5) / 65536


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 7, slices: int = 1024) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``: how often the mix takes each row.

    Within a source every document expects target / size copies. Documents
    stand in order of size; the running sum of expected copies plus one random
    offset passes a whole number once for each copy. As neighbours are of like
    size, the words taken from a source differ from its target by about the
    length of one long document.

    Positions come from counts: a source is cut into size classes and hashed
    ``slices``, whose row counts give where each slice begins, and rows are
    numbered only within a slice. So a source with a third of all rows spreads
    over many tasks. The result depends on the rows alone, and reruns agree.

    Repeated rows count as separate documents. A null text has size 0; rows of
    size 0 may be taken and add no words. Null is a source of its own. Input
    columns named like an added one are replaced.
    """
    sized = (
        docs.drop("size", "source_size", "target", "copies")
        .withColumn("_no_source", F.col("source").isNull())
        .withColumn("_source", F.coalesce(F.col("source").cast("string"), F.lit("")))
        .withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
        .withColumn("_class", F.floor(8 * F.log2(F.col("size") + F.lit(1.0))))
        .withColumn("_mark", row_mark())
        .withColumn("_slice", F.pmod(F.col("_mark"), F.lit(slices)))
    )
    cells = stored(sized.groupBy(*CELL).agg(F.count("*").alias("_n"), F.sum("size").alias("_words")))
    earlier = lambda w: F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    classes = cells.groupBy(*SOURCE, "_class").agg(F.sum("_n").alias("_n")).withColumn("_class_at", earlier(Window.partitionBy(*SOURCE).orderBy("_class"))).drop("_n")
    targets = source_targets(cells.groupBy(*SOURCE).agg(F.sum("_words").alias("source_size")), weights, share, most)
    starts = (
        cells.withColumn("_slice_at", earlier(Window.partitionBy(*SOURCE, "_class").orderBy("_slice")))
        .join(classes, [*SOURCE, "_class"])
        .join(targets, SOURCE)
        .select(*CELL, "source_size", "target", (F.col("_class_at") + F.col("_slice_at")).alias("_start"))
    )
    position = F.col("_start") + F.row_number().over(Window.partitionBy(*CELL).orderBy("_mark", "doc_id"))
    expected = F.coalesce(F.try_divide(F.col("target"), F.col("source_size").cast("double")), F.lit(0.0))
    passed = lambda n: F.floor(_offset(seed) + n * expected)
    return (
        sized.join(starts, CELL)
        .withColumn("_position", position)
        .withColumn("copies", passed(F.col("_position")) - passed(F.col("_position") - 1))
        .drop(*CELL, "_mark", "_start", "_position")
    )


def draw_mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` once per copy, numbered from 1 in ``copy``."""
    mixed = mix_sources(docs.drop("copy"), **options).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("copies", "size", "source_size", "target")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    mixed = mix_sources(SourceTables(spark, source_dir).read("documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
