"""Validity intervals of versioned tables.

A version is valid from its start date to its end date, both included. These
helpers filter versions by a date or a period, expand them to days and attach
to facts the version valid on the fact's date. Where several versions of a
key are valid on one day, the one with the latest start wins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.codes import OPEN_END

DateLike = str | dt.date


def lit_date(value: DateLike | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("date")


def as_date(value: DateLike) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def end_of(end: str, open_end: bool) -> Column:
    """The end column, with a null end read as open when ``open_end``."""
    c = F.col(end)
    return F.coalesce(c, lit_date(OPEN_END)) if open_end else c


def valid_at(df: DataFrame, at: DateLike | Column, start: str, end: str, open_end: bool = False) -> DataFrame:
    """Versions in force on ``at``: ``start <= at <= end`` (a null end never matches unless open)."""
    d = lit_date(at)
    return df.filter((F.col(start) <= d) & (end_of(end, open_end) >= d))


def valid_during(
    df: DataFrame, lo: DateLike, hi: DateLike, start: str, end: str, open_end: bool = False
) -> DataFrame:
    """Versions overlapping the period ``[lo, hi]``."""
    return df.filter((F.col(start) <= lit_date(hi)) & (end_of(end, open_end) >= lit_date(lo)))


def calendar(spark, start: DateLike, end: DateLike, name: str = "on_date") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; empty when ``start > end``."""
    s, e = lit_date(start), lit_date(end)
    return (
        spark.range(1)
        .select(F.explode(F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))).alias(name))
    )


def expand_days(
    versions: DataFrame,
    start: str,
    end: str,
    lo: DateLike,
    hi: DateLike,
    day: str = "on_date",
    open_end: bool = False,
) -> DataFrame:
    """One row per version and day of ``[lo, hi]`` on which the version is valid.

    The version is clipped to the period before expansion, so the output is
    bounded by versions times days of the period.
    """
    first = F.greatest(F.col(start), lit_date(lo))
    last = F.least(end_of(end, open_end), lit_date(hi))
    # A version whose end precedes its start is never valid; sequence() would count down.
    clipped = valid_during(versions, lo, hi, start, end, open_end).filter(first <= last)
    return clipped.withColumn(day, F.explode(F.sequence(first, last)))


def latest_per_day(
    versions: DataFrame,
    key: str,
    start: str,
    end: str,
    lo: DateLike,
    hi: DateLike,
    columns: Sequence[str],
    day: str = "on_date",
    open_end: bool = False,
) -> DataFrame:
    """For each key and day of ``[lo, hi]`` the attributes of the latest valid version.

    Returns ``key, day, *columns``, unique on ``(key, day)``. Partial
    aggregation folds overlapping versions before the shuffle.
    """
    days = expand_days(versions.select(key, start, end, *columns), start, end, lo, hi, day, open_end)
    picked = days.groupBy(key, day).agg(F.max(F.struct(F.col(start), *[F.col(c) for c in columns])).alias("_v"))
    return picked.select(key, day, *[F.col(f"_v.{c}").alias(c) for c in columns])


def without_overlaps(versions: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """``versions`` cut so that each day keeps only the version that counts on it, the one with the latest start.

    Returns one row per longest run of days on which the same version counts,
    dated from the run's first to its last day. ``versions`` holds one row per
    key and start. Versions that never count, or hold no day, disappear.
    """
    held = versions.filter(F.col(start) <= F.col(end))
    by_day = Window.partitionBy(key).orderBy("_from")
    cuts = held.select(key, F.explode(F.array(F.col(start), F.date_add(end, 1))).alias("_from")).distinct()
    spans = cuts.withColumn("_to", F.date_sub(F.lead("_from").over(by_day), 1)).filter("_to is not null")
    counting = (
        spans.join(held.select(key, F.col(start).alias("_start"), F.col(end).alias("_end")), key)
        .filter(F.col("_from").between(F.col("_start"), F.col("_end")))
        .groupBy(key, "_from", "_to")
        .agg(F.max("_start").alias("_start"))
    )
    goes_on = (F.lag("_start").over(by_day) == F.col("_start")) & (F.lag("_to").over(by_day) == F.date_sub("_from", 1))
    runs = (
        counting.withColumn("_new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
        .withColumn("_run", F.sum("_new").over(by_day))
        .groupBy(key, "_run", "_start")
        .agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"))
    )
    dated = {start: "_from", end: "_to"}
    joined = runs.join(held.withColumn("_start", F.col(start)), [key, "_start"])
    return joined.select(*(F.col(dated[c]).alias(c) if c in dated else F.col(c) for c in versions.columns))


def attach_valid_version(
    facts: DataFrame,
    versions: DataFrame,
    fact_key: str,
    at: str,
    version_key: str,
    start: str,
    end: str,
    columns: Sequence[str],
    open_end: bool = False,
    prefix: str = "",
    facts_unique: bool = False,
) -> DataFrame:
    """Left-join to each fact the attributes of the version valid on its date.

    The version is looked up once per distinct ``(key, date)`` of the facts:
    those pairs are range-joined to the versions (an equi join on the key
    with a residual date condition), the latest start is kept, and the
    result is equi-joined back. Facts with no valid version get nulls.
    Columns are added as ``prefix + name``.

    With ``facts_unique`` (at most one fact per ``(key, date)``, as for
    aggregated turnover) the versions of a key, few as they are, become one
    row holding an array, and each fact picks its own from there: the facts
    are moved once and neither sorted nor grouped afterwards.
    """
    if facts_unique:
        listed = versions.groupBy(F.col(version_key).alias("_vk")).agg(
            F.collect_list(F.struct(F.col(start).alias("s"), *[F.col(c).alias(f"a_{c}") for c in columns], end_of(end, open_end).alias("e"))).alias("_versions")
        )
        valid = F.filter("_versions", lambda x: (x["s"] <= F.col(at)) & (F.col(at) <= x["e"]))
        # A hash join, as sorting many facts for few versions takes time and memory.
        found = facts.join(listed.hint("shuffle_hash"), F.col(fact_key) == F.col("_vk"), "left").select(*facts.columns, F.array_max(valid).alias("_v"))
        return found.select(*facts.columns, *[F.col(f"_v.a_{c}").alias(prefix + c) for c in columns])
    v = versions.select(
        F.col(version_key).alias("_vk"),
        F.col(start).alias("_vs"),
        end_of(end, open_end).alias("_ve"),
        *[F.col(c).alias(f"_a_{c}") for c in columns],
    )
    pairs = facts.select(F.col(fact_key).alias("_k"), F.col(at).alias("_d")).distinct()
    matched = pairs.join(
        v, (F.col("_k") == F.col("_vk")) & (F.col("_vs") <= F.col("_d")) & (F.col("_d") <= F.col("_ve")), "left"
    )
    # The latest start wins; versions sharing a start are ordered by their
    # attributes, so the choice never depends on how rows were split.
    resolved = matched.groupBy("_k", "_d").agg(
        F.max(F.struct(F.col("_vs"), *[F.col(f"_a_{c}") for c in columns])).alias("_v")
    ).select("_k", "_d", *[F.col(f"_v._a_{c}").alias(prefix + c) for c in columns])
    out = facts.join(resolved, (facts[fact_key] == resolved["_k"]) & (facts[at] == resolved["_d"]), "left")
    return out.drop("_k", "_d")


def attach_from_dictionary(
    facts: DataFrame, dictionary: DataFrame, key: str, at: str, start: str, end: str, column: str
) -> DataFrame:
    """Left-join to each fact the dictionary's ``column`` valid on its date, without shuffling facts by date.

    All versions of a key become one row holding an array, so the join is on
    the key alone and Spark broadcasts the dictionary while it is small. The
    version with the latest start among those valid is taken.
    """
    versions = dictionary.groupBy(F.col(key).alias("_k")).agg(
        F.collect_list(F.struct(F.col(start).alias("s"), F.col(column).alias("v"), F.col(end).alias("e"))).alias("_versions")
    )
    valid = F.filter("_versions", lambda x: (x["s"] <= F.col(at)) & (F.col(at) <= x["e"]))
    return facts.join(versions, F.col(key) == F.col("_k"), "left").withColumn(column, F.array_max(valid)["v"]).drop("_k", "_versions")
