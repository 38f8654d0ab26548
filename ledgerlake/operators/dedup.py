"""Deduplication rules.

Three rules occur in the warehouse:

* ``keep_last``: a feed delivers a key again on a later line; the last
  delivery (largest ``feed_row``) wins whole. This is how every keyed feed
  is "counted as loaded".
* ``keep_first``: clean-ups of stored tables keep the first row of a key,
  by delivery order or by an explicit ordering of the remaining columns.
* ``distinct_rows``: postings have no key; only fully identical rows collapse.
  ``distinct_rare_repeats`` gives the same rows, but moves few of them between
  tasks where repeats are rare.

``keep_last``/``keep_first`` are a ``row_number() == 1`` window, which Spark
plans with a partial ``WindowGroupLimit`` before the shuffle: each map task
sends at most one row per key, so a key holding a third of the rows does not
land whole in one task. Null keys form a group of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEED_ROW = "feed_row"


def _first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def keep_last(df: DataFrame, keys: Sequence[str], order_by: str = FEED_ROW, drop_order: bool = True) -> DataFrame:
    """One row per key: the row with the largest ``order_by`` value."""
    out = _first_by(df, keys, [F.col(order_by).desc_nulls_last()])
    return out.drop(order_by) if drop_order else out


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the first when ordered by ``order_by`` ascending, nulls first.

    Without ``order_by`` the remaining columns are used, in table order, so
    the survivor is deterministic. Strings compare by code point (binary).
    """
    rest = list(order_by) if order_by is not None else [c for c in df.columns if c not in keys]
    return _first_by(df, keys, [F.col(c).asc_nulls_first() for c in rest])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Fully identical rows collapse to one; nulls compare equal."""
    return df.dropDuplicates()


def distinct_rare_repeats(df: DataFrame, size: int, most: int = 1 << 27) -> DataFrame:
    """``distinct_rows`` for a table in which few rows repeat: a Bloom filter picks those that may.

    A first pass moves only an 8-byte hash of each row and marks the hashes seen twice
    in a filter. Rows that miss the filter are surely unique and stay where
    they are; the others, false alarms included, are compared whole. The
    filter has a bit for every eight of the ``size`` bytes of ``df``, and
    ``most`` bits (16 MB) at most: beyond about a hundred million repeats it
    raises more and more false alarms, which cost time but never a row. The
    input is read three times.
    """
    bits = min(most, max(64, 1 << (size // 8).bit_length()))
    mark = F.xxhash64(*df.columns)
    slot = F.pmod("_mark", F.lit(bits))
    # The lowest six bits of a slot name a bit, the others its 64-bit word.
    words = (
        df.groupBy(mark.alias("_mark")).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
        .groupBy(F.shiftright(slot, 6).alias("id")).agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(_mark, 64) as int))")).alias("_bits"))
    )
    every = df.sparkSession.range(bits // 64).join(words, "id", "left").select("id", F.coalesce("_bits", F.lit(0)).alias("_bits"))
    filled = every.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "_bits"))), lambda w: w["_bits"]).alias("words")).scalar()
    looked_up = df.withColumn("_mark", mark).withColumn("_bits", F.get(filled, F.shiftright(slot, 6).cast("int")))
    tested = looked_up.withColumn("_again", F.expr("(shiftright(_bits, cast(pmod(_mark, 64) as int)) & 1) = 1"))
    rows = lambda again: tested.filter(F.col("_again") == again).select(*df.columns)
    return rows(False).unionByName(distinct_rows(rows(True)))


def as_loaded(df: DataFrame, keys: Sequence[str], order_by: str = FEED_ROW, keep_order: bool = False) -> DataFrame:
    """A delivered feed as it stands once loaded: the last delivery of each key.

    Rows with a null key are never written by a load, so they are dropped.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return keep_last(df.filter(not_null), keys, order_by, drop_order=not keep_order)
