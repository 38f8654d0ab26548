"""Ranks over whole tables, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.tables import isolate


def ranked(df: DataFrame, group: str, value: str, name: str = "rank", bands: int = 200) -> DataFrame:
    """``df`` with ``name``: 1 plus the rows of the same ``group`` that have a larger ``value``.

    Equal values share a rank; neither column may hold nulls. Values are
    counted first, then dealt into bands by quantiles of the group: a value's
    rank is the size of the bands above its own plus the larger values within
    it. So no task sorts more than a band, and the quantiles only set the size
    of bands, never a rank. Groups are few, such as report dates.
    """
    above = F.desc(value)
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    steps = [i / bands for i in range(1, bands)]
    # Stored, as a second computation could cut the bands elsewhere.
    limits = isolate(counts.groupBy(group).agg(F.percentile_approx(value, steps, 10_000).alias("_limits")))
    banded = counts.join(F.broadcast(limits), group).withColumn("_band", F.size(F.filter("_limits", lambda x: x > F.col(value)))).drop("_limits")
    before = lambda w: F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = banded.groupBy(group, "_band").agg(F.sum("_n").alias("_n"))
    offsets = sizes.select(group, "_band", before(Window.partitionBy(group).orderBy("_band")).alias("_above"))
    within = banded.withColumn("_larger", before(Window.partitionBy(group, "_band").orderBy(above)))
    ranks = within.join(F.broadcast(offsets), [group, "_band"]).select(group, value, (F.col("_above") + F.col("_larger") + 1).alias(name))
    return df.join(ranks, [group, value])
