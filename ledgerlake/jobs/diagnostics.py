"""Diagnostic jobs on the ledger feeds: versions, keys, coverage and unknown accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.codes import is_rouble, ledger_account
from ledgerlake.functions.temporal import attach_valid_version, lit_date, valid_at, valid_during
from ledgerlake.jobs.inputs import PERIOD_END, PERIOD_START, SNAPSHOT_DATE, Feeds
from ledgerlake.operators import quality as Q
from ledgerlake.operators.dedup import distinct_rows
from ledgerlake.plans.ledger import daily_rates, posting_legs
from ledgerlake.schemas import (
    DEAL_INFO,
    FT_BALANCE_F,
    FT_POSTING_F,
    MD_ACCOUNT_D,
    MD_EXCHANGE_RATE_D,
    MD_LEDGER_ACCOUNT_S,
    PRODUCT,
)

ACCOUNT_COLUMNS = MD_ACCOUNT_D.columns
VALID_AT_DATE = "2018-02-15"
FEBRUARY = ("2018-02-01", "2018-02-28")
CHAPTER_DATE = "2018-03-31"


def accounts_valid_at(spark: SparkSession, source_dir: str, on: str = VALID_AT_DATE) -> DataFrame:
    """Loaded account versions in force on a date (2018-02-15 by default)."""
    f = Feeds(spark, source_dir)
    return valid_at(f.accounts, on, "data_actual_date", "data_actual_end_date").select(*ACCOUNT_COLUMNS)


def accounts_valid_during(
    spark: SparkSession, source_dir: str, lo: str = FEBRUARY[0], hi: str = FEBRUARY[1]
) -> DataFrame:
    """Loaded account versions in force at any time in a period (February 2018 by default)."""
    f = Feeds(spark, source_dir)
    return valid_during(f.accounts, lo, hi, "data_actual_date", "data_actual_end_date").select(*ACCOUNT_COLUMNS)


def account_ledger_chapter(spark: SparkSession, source_dir: str, on: str = CHAPTER_DATE) -> DataFrame:
    """Ledger account, chapter and ledger name of each account in force on a date (2018-03-31 by default)."""
    f = Feeds(spark, source_dir)
    acc = valid_at(f.accounts, on, "data_actual_date", "data_actual_end_date")
    latest = acc.groupBy("account_rk").agg(F.max_by("account_number", "data_actual_date").alias("account_number"))
    with_ledger = latest.select("account_rk", ledger_account("account_number").alias("ledger_account"))
    chart = valid_at(f.ledger, on, "start_date", "end_date", open_end=True)
    names = chart.groupBy(F.col("ledger_account").cast("string").alias("ledger_account")).agg(
        F.max_by(F.struct("chapter", "ledger_account_name"), "start_date").alias("_c")
    )
    # One chart row per five-digit ledger account (at most 100,000 rows): broadcast.
    return with_ledger.join(F.broadcast(names), "ledger_account", "left").select(
        "account_rk", "ledger_account", F.col("_c.chapter").alias("chapter"), F.col("_c.ledger_account_name").alias("ledger_account_name")
    )


def account_active_days(
    spark: SparkSession, source_dir: str, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Days of a period (the first quarter by default) each account was in force, first and last such day."""
    f = Feeds(spark, source_dir)
    return Q.active_days(f.accounts, "account_rk", "data_actual_date", "data_actual_end_date", start, end)


def account_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys of the account feed delivered more than once, worst first."""
    f = Feeds(spark, source_dir)
    return Q.duplicate_keys(f.raw("md_account_d"), list(MD_ACCOUNT_D.key)).orderBy(
        F.col("row_count").desc(), "account_rk", "data_actual_date"
    )


def overlapping_account_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of loaded versions of one account whose validity intervals overlap."""
    f = Feeds(spark, source_dir)
    pairs = Q.overlapping_pairs(f.accounts, "account_rk", "data_actual_date", "data_actual_end_date")
    overlap_to = F.least("first_to", "second_to")
    return pairs.select(
        "account_rk",
        "first_from",
        "second_from",
        F.col("second_from").alias("overlap_from"),
        overlap_to.alias("overlap_to"),
        (F.datediff(overlap_to, F.col("second_from")) + 1).cast("int").alias("overlap_days"),
    )


def rate_version_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of loaded rate versions of one currency whose intervals overlap."""
    f = Feeds(spark, source_dir)
    pairs = Q.overlapping_pairs(f.rates, "currency_rk", "data_actual_date", "data_actual_end_date", ["reduced_cource"])
    overlap_to = F.least("first_to", "second_to")
    return pairs.select(
        "currency_rk",
        "first_from",
        "second_from",
        F.col("first_reduced_cource").alias("first_rate"),
        F.col("second_reduced_cource").alias("second_rate"),
        (F.datediff(overlap_to, F.col("second_from")) + 1).cast("int").alias("overlap_days"),
    )


def account_side_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consecutive account versions whose asset/liability side differs (compared exactly)."""
    f = Feeds(spark, source_dir)
    ch = Q.consecutive_changes(f.accounts, "account_rk", "data_actual_date", "char_type")
    return ch.select(
        "account_rk",
        "first_from",
        "second_from",
        F.col("old_value").alias("old_char_type"),
        F.col("new_value").alias("new_char_type"),
    )


def unmatched_opening_balances(spark: SparkSession, source_dir: str, snapshot_date: str = SNAPSHOT_DATE) -> DataFrame:
    """Snapshot balances (2017-12-31 by default) no account version covers on that day, with the reason."""
    f = Feeds(spark, source_dir)
    d = lit_date(snapshot_date)
    snap = f.balances.filter(F.col("on_date") == d)
    per_account = f.accounts.groupBy("account_rk").agg(
        F.count_if((F.col("data_actual_date") <= d) & (F.col("data_actual_end_date") >= d)).alias("_valid"),
        F.min("data_actual_date").alias("_first_start"),
        F.lit(True).alias("_known"),
    )
    joined = snap.join(per_account, "account_rk", "left").filter(F.coalesce(F.col("_valid"), F.lit(0)) == 0)
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_account"))
        .when(F.col("_first_start") > d, F.lit("not_yet_open"))
        .otherwise(F.lit("inactive"))
    )
    return joined.select("account_rk", "currency_rk", "balance_out", reason.alias("reason"))


def unknown_account_postings(
    spark: SparkSession, source_dir: str, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Posting legs of a period (the first quarter by default) whose account has no version in force on the day."""
    f = Feeds(spark, source_dir)
    period = f.postings.filter(F.col("oper_date").between(lit_date(start), lit_date(end)))
    legs = posting_legs(distinct_rows(period)).groupBy("on_date", "account_rk").agg(F.count(F.lit(1)).alias("legs"))
    flagged = attach_valid_version(
        legs,
        f.accounts.withColumn("_hit", F.lit(True)),
        "account_rk",
        "on_date",
        "account_rk",
        "data_actual_date",
        "data_actual_end_date",
        ["_hit"],
        facts_unique=True,
    ).filter(F.col("_hit").isNull())
    known = f.accounts.select("account_rk").distinct().withColumn("known_account", F.lit(True))
    return flagged.join(known, "account_rk", "left").select(
        "on_date", "account_rk", "legs", F.coalesce("known_account", F.lit(False)).alias("known_account")
    )


def missing_rate_days(spark: SparkSession, source_dir: str, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Days of a period (the first quarter by default) on which a held foreign currency has no rate."""
    f = Feeds(spark, source_dir)
    currencies = f.accounts.filter(~is_rouble("currency_code") & F.col("currency_rk").isNotNull()).select("currency_rk").distinct()
    wanted = currencies.select(
        "currency_rk", F.explode(F.sequence(lit_date(start), lit_date(end))).alias("on_date")
    )
    have = daily_rates(f.rates, start, end).select("currency_rk", "on_date")
    return wanted.join(have, ["currency_rk", "on_date"], "left_anti")


def feed_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the rows of each keyed feed break its declared key, before any deduplication."""
    f = Feeds(spark, source_dir)
    specs = [
        ("ft_balance_f", FT_BALANCE_F),
        ("md_account_d", MD_ACCOUNT_D),
        ("md_exchange_rate_d", MD_EXCHANGE_RATE_D),
        ("md_ledger_account_s", MD_LEDGER_ACCOUNT_S),
        ("deal_info", DEAL_INFO),
        ("product", PRODUCT),
    ]
    out = None
    for name, spec in specs:
        part = Q.key_violations(f.raw(name), list(spec.key), name)
        out = part if out is None else out.unionByName(part)
    return out


def feed_constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each ledger feed breaking its stored table's not-null, length and key rules."""
    f = Feeds(spark, source_dir)
    specs = [
        ("ft_balance_f", FT_BALANCE_F),
        ("ft_posting_f", FT_POSTING_F),
        ("md_account_d", MD_ACCOUNT_D),
        ("md_exchange_rate_d", MD_EXCHANGE_RATE_D),
        ("md_ledger_account_s", MD_LEDGER_ACCOUNT_S),
    ]
    out = None
    for name, spec in specs:
        part = Q.constraint_violations(f.raw(name), spec, name)
        out = part if out is None else out.unionByName(part)
    return out


def posting_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings delivered more than once, with how many times each occurs."""
    return Q.repeated_rows(Feeds(spark, source_dir).postings)

