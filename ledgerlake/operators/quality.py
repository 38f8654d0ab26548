"""Data-quality checks: repeated keys, key violations, interval overlaps and coverage.

All checks return DataFrames a test or a person can read; none collects data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.temporal import DateLike, lit_date


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Key values held by more than one row, with the number of rows holding them.

    The count is a grouped aggregate with partial aggregation, so a hot key
    costs one row per map task before the shuffle. Null keys group together.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1)


def key_violations(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """One row summarising how the rows of a table break its declared key.

    ``repeated_keys``: key values held by more than one row; ``surplus_rows``:
    rows minus distinct key values; ``null_key_rows``: rows with a null in
    any key column. Null key values group together.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(any_null.cast("long")).alias("_nulls")
    )
    return per_key.agg(
        F.count_if(F.col("_n") > 1).cast("long").alias("repeated_keys"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("surplus_rows"),
        F.sum("_nulls").cast("long").alias("null_key_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("repeated_keys", F.lit(0).cast("long")).alias("repeated_keys"),
        F.coalesce("surplus_rows", F.lit(0).cast("long")).alias("surplus_rows"),
        F.coalesce("null_key_rows", F.lit(0).cast("long")).alias("null_key_rows"),
    )


def constraint_violations(df: DataFrame, spec, table_name: str | None = None) -> DataFrame:
    """Rows breaking the stored table's declared rules, per rule and column.

    Rules: ``not_null`` for each required column, ``max_length`` for each
    bounded text column, ``primary_key`` (surplus rows over distinct keys,
    nulls grouping together). Parquet enforces none of these, so a write
    that must respect them checks first. One aggregation pass plus one
    grouped count for the key; every rule appears, with 0 when clean.
    """
    name = table_name or spec.name
    checks = []
    for c in spec.not_null:
        checks.append(("not_null", c, F.count_if(F.col(c).isNull())))
    for c, n in spec.max_lengths.items():
        checks.append(("max_length", c, F.count_if(F.length(F.col(c)) > n)))
    rows = F.count(F.lit(1))
    agg = df.agg(rows.alias("_rows"), *[e.cast("long").alias(f"_c{i}") for i, (_, _, e) in enumerate(checks)])
    entries = [
        F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(f"_c{i}").alias("violations"))
        for i, (rule, col, _) in enumerate(checks)
    ]
    out = agg.select(F.inline(F.array(*entries))) if entries else None
    if spec.key:
        kv = key_violations(df, list(spec.key), name).select(
            F.lit("primary_key").alias("rule"),
            F.lit(", ".join(spec.key)).alias("column_name"),
            F.col("surplus_rows").alias("violations"),
        )
        out = kv if out is None else out.unionByName(kv)
    return out.select(F.lit(name).alias("table_name"), "rule", "column_name", F.col("violations").cast("long"))


def repeated_rows(df: DataFrame, count_name: str = "occurrences") -> DataFrame:
    """Fully identical rows occurring more than once, with their count (nulls equal)."""
    return duplicate_keys(df, df.columns, count_name)


def overlapping_pairs(versions: DataFrame, key: str, start: str, end: str, carry: Sequence[str] = ()) -> DataFrame:
    """Unordered pairs of versions of one key whose intervals share a day (ends included).

    Output-sensitive sweep instead of a self-join: versions are numbered by
    start within their key; for each version the number of versions starting
    on or before its end is found with one running count over the merged
    start and end events; the pairs are then generated from those position
    ranges. Only overlapping pairs are ever produced. Versions with a null
    end, or an end before their start, hold no day and are left out. A key has at most one version per start day, so a
    per-key window is bounded by the calendar.

    Returns ``key, first_from, second_from, first_to, second_to`` plus
    ``first_<c>``/``second_<c>`` for each ``carry`` column.
    """
    v = versions.filter(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end))).select(
        F.col(key).alias("_k"), F.col(start).alias("_s"), F.col(end).alias("_e"), *[F.col(c) for c in carry]
    )
    by_start = Window.partitionBy("_k").orderBy("_s")
    numbered = v.withColumn("_pos", F.row_number().over(by_start))
    starts = numbered.select("_k", F.col("_s").alias("_t"), F.lit(0).alias("_kind"), "_pos", F.lit(None).cast("int").alias("_of"))
    ends = numbered.select("_k", F.col("_e").alias("_t"), F.lit(1).alias("_kind"), F.lit(None).cast("int").alias("_pos"), F.col("_pos").alias("_of"))
    sweep = Window.partitionBy("_k").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reach = (
        starts.unionByName(ends)
        .withColumn("_last", F.count("_pos").over(sweep))
        .filter(F.col("_kind") == 1)
        .select("_k", F.col("_of").alias("_pos"), "_last")
    )
    firsts = numbered.join(reach, ["_k", "_pos"]).filter(F.col("_last") > F.col("_pos"))
    pairs = firsts.select(
        "_k",
        F.col("_s").alias("first_from"),
        F.col("_e").alias("first_to"),
        *[F.col(c).alias(f"first_{c}") for c in carry],
        F.explode(F.sequence(F.col("_pos") + 1, F.col("_last").cast("int"))).alias("_pos2"),
    )
    seconds = numbered.select(
        "_k",
        F.col("_pos").alias("_pos2"),
        F.col("_s").alias("second_from"),
        F.col("_e").alias("second_to"),
        *[F.col(c).alias(f"second_{c}") for c in carry],
    )
    return pairs.join(seconds, ["_k", "_pos2"]).drop("_pos2").withColumnRenamed("_k", key)


def consecutive_changes(versions: DataFrame, key: str, start: str, column: str) -> DataFrame:
    """Consecutive versions (by start) of a key whose ``column`` differs; a null differs from any value."""
    w = Window.partitionBy(key).orderBy(start)
    staged = versions.select(
        key,
        F.lag(start).over(w).alias("first_from"),
        F.col(start).alias("second_from"),
        F.lag(column).over(w).alias("old_value"),
        F.col(column).alias("new_value"),
        F.lag(F.lit(1)).over(w).alias("_has_prev"),
    )
    changed = ~F.col("old_value").eqNullSafe(F.col("new_value"))
    return staged.filter(F.col("_has_prev").isNotNull() & changed).drop("_has_prev")


def not_in(values: DataFrame, column: str, source: DataFrame, source_column: str) -> DataFrame:
    """Distinct ``values.column`` not among ``source.source_column``, with SQL ``NOT IN`` semantics.

    One null in the source empties the result; a null value is reported
    only when the source is empty. Written as an anti join plus two scalar
    facts about the source (row count, null count), so the source is never
    broadcast whole as a null-aware anti join would.
    """
    v = values.select(F.col(column).alias("_v")).distinct()
    s = source.select(F.col(source_column).alias("_s"))
    summary = s.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_s").isNull()).alias("nulls")).first()
    if summary["nulls"] > 0:
        return v.filter(F.lit(False)).select(F.col("_v").alias(column))
    if summary["rows"] == 0:
        return v.select(F.col("_v").alias(column))
    anti = v.filter(F.col("_v").isNotNull()).join(s.distinct(), F.col("_v") == F.col("_s"), "left_anti")
    return anti.select(F.col("_v").alias(column))


def period_profile(df: DataFrame, table_name: str, date_columns: Sequence[str]) -> DataFrame:
    """Row counts per distinct value of each date column (null is a value of its own)."""
    out = None
    for c in date_columns:
        part = df.groupBy(F.col(c).alias("period_date")).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table_name).alias("table_name"), F.lit(c).alias("date_column"), "period_date", "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out


def active_days(
    versions: DataFrame, key: str, start: str, end: str, lo: DateLike, hi: DateLike
) -> DataFrame:
    """Per key: days of ``[lo, hi]`` covered by at least one version, first and last such day, gaps.

    Intervals are clipped to the period and merged per key with a running
    maximum of ends (a new island starts when a start lies beyond every
    earlier end plus one), so overlapping versions never count a day twice.
    """
    lo_c, hi_c = lit_date(lo), lit_date(hi)
    keys = versions.select(key).distinct()
    clipped = versions.select(
        key,
        F.greatest(F.col(start), lo_c).alias("_s"),
        F.least(F.col(end), hi_c).alias("_e"),
    ).filter(F.col("_s") <= F.col("_e"))
    w = Window.partitionBy(key).orderBy("_s", "_e")
    prior_end = F.max(F.col("_e")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    islands = clipped.withColumn("_new", (prior_end.isNull() | (F.col("_s") > F.date_add(prior_end, 1))).cast("int"))
    islands = islands.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = islands.groupBy(key, "_island").agg(F.min("_s").alias("_s"), F.max("_e").alias("_e"))
    per_key = merged.groupBy(key).agg(
        F.sum(F.datediff("_e", "_s") + 1).cast("int").alias("active_days"),
        F.min("_s").alias("first_active_date"),
        F.max("_e").alias("last_active_date"),
    )
    out = keys.join(per_key, key, "left")
    days = F.coalesce(F.col("active_days"), F.lit(0))
    span = F.datediff("last_active_date", "first_active_date") + 1
    return out.select(
        key,
        days.cast("int").alias("active_days"),
        "first_active_date",
        "last_active_date",
        F.when(F.col("first_active_date").isNotNull(), span - days).cast("int").alias("gap_days"),
    )


def first_row_per(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
