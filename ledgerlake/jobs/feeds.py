"""Feed-loading jobs: the ledger and loan load jobs and their single-feed parts.

Each job loads into a fresh warehouse and returns the stored table (or the
run log) read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.audit import RunLog, run_history as fold_runs
from ledgerlake.schemas import (
    DEAL_INFO,
    FT_BALANCE_F,
    FT_POSTING_F,
    MD_ACCOUNT_D,
    MD_CURRENCY_D,
    MD_EXCHANGE_RATE_D,
    MD_LEDGER_ACCOUNT_S,
    PRODUCT,
)
from ledgerlake.sources.feeds import FeedSpec, LoadResult, load_feed, load_feeds, load_text_feed, normalize_codes_transform
from ledgerlake.sources.tables import SourceTables, Warehouse

# How each feed is loaded: key-last upserts, except postings (identical rows
# collapse, full reload) and products (full reload after key-last).
BALANCE_FEED = FeedSpec(FT_BALANCE_F, "ft_balance_f", date_formats=("d.M.yyyy", "yyyy-MM-dd"))
POSTING_FEED = FeedSpec(FT_POSTING_F, "ft_posting_f", mode="reload", dedup="rows", date_formats=("d-M-yyyy", "yyyy-MM-dd"))
ACCOUNT_FEED = FeedSpec(MD_ACCOUNT_D, "md_account_d", required=MD_ACCOUNT_D.columns)
CURRENCY_FEED = FeedSpec(
    MD_CURRENCY_D, "md_currency_d", encoding="ISO-8859-1", transform=normalize_codes_transform("currency_code")
)
RATE_FEED = FeedSpec(MD_EXCHANGE_RATE_D, "md_exchange_rate_d", encoding="ISO-8859-1")
LEDGER_FEED = FeedSpec(MD_LEDGER_ACCOUNT_S, "md_ledger_account_s")
DEAL_FEED = FeedSpec(DEAL_INFO, "deal_info", sep=",", encoding="cp1252")
PRODUCT_FEED = FeedSpec(PRODUCT, "product", mode="reload", sep=",", encoding="cp1252")

LEDGER_JOB = (BALANCE_FEED, POSTING_FEED, ACCOUNT_FEED, RATE_FEED, LEDGER_FEED)
LOAN_JOB = (DEAL_FEED, PRODUCT_FEED)
# As delivered in text files, the ledger job also loads the currencies.
TEXT_LEDGER_JOB = (BALANCE_FEED, POSTING_FEED, ACCOUNT_FEED, CURRENCY_FEED, RATE_FEED, LEDGER_FEED)
# Columns that date a stored row, one of which every feed table has.
DATED_BY = ("on_date", "oper_date", "data_actual_date", "start_date", "effective_from_date")


def _load_one(spark: SparkSession, source_dir: str, spec: FeedSpec, label: str) -> DataFrame:
    wh = Warehouse.fresh(spark, label)
    load_feed(wh, RunLog(wh), spec, SourceTables(spark, source_dir).read(spec.source))
    return wh.read(spec.table)


def load_balance_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the opening-balance feed: last delivery per key, upsert, logged."""
    return _load_one(spark, source_dir, BALANCE_FEED, "load-balance-feed")


def load_account_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the account-version feed: last delivery per key, upsert, logged."""
    return _load_one(spark, source_dir, ACCOUNT_FEED, "load-account-feed")


def load_rate_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the exchange-rate feed: last delivery per key, upsert, logged."""
    return _load_one(spark, source_dir, RATE_FEED, "load-rate-feed")


def load_currency_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the currency feed with normalised numeric codes: last delivery per key, upsert, logged."""
    return _load_one(spark, source_dir, CURRENCY_FEED, "load-currency-feed")


def load_text_deliveries(warehouse: Warehouse, log: RunLog, folder: str) -> DataFrame:
    """Load every feed from its text file ``folder/<feed>``, ledger feeds before loan feeds, and profile each load.

    A feed that fails ends its job and keeps the loads before it; the error is
    in the run log, and the feed has an ``ERROR`` row without counts.
    """
    rows = None
    for job in (TEXT_LEDGER_JOB, LOAN_JOB):
        for spec in job:
            try:
                loaded = load_text_feed(warehouse, log, spec, f"{folder}/{spec.source}")
            except Exception:
                failed = warehouse.spark.createDataFrame([(spec.process_name,)], "process_name string").select("process_name", F.lit("ERROR").alias("status"))
                rows = failed if rows is None else rows.unionByName(failed, allowMissingColumns=True)
                break
            row = _load_profile(warehouse, spec, loaded)
            rows = row if rows is None else rows.unionByName(row, allowMissingColumns=True)
    return rows


def _load_profile(warehouse: Warehouse, spec: FeedSpec, loaded: LoadResult) -> DataFrame:
    stored = warehouse.read(spec.table)
    day = next(c for c in DATED_BY if c in stored.columns)
    nulls = sum((F.count_if(F.col(c).isNull()) for c in stored.columns), F.lit(0).cast("long"))
    return stored.agg(nulls.alias("null_values"), F.min(day).alias("first_date"), F.max(day).alias("last_date")).select(
        F.lit(loaded.process_name).alias("process_name"),
        F.lit("SUCCESS").alias("status"),
        F.lit(loaded.rows_read).cast("long").alias("rows_read"),
        F.lit(loaded.rows_dropped).cast("long").alias("rows_dropped"),
        F.lit(loaded.rows_written).cast("long").alias("rows_loaded"),
        "null_values", "first_date", "last_date",
    )


def load_ledger_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the chart of ledger accounts: last delivery per key, upsert, logged."""
    return _load_one(spark, source_dir, LEDGER_FEED, "load-ledger-feed")


def load_deal_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the loan-deal feed: last delivery per version key, upsert, logged."""
    return _load_one(spark, source_dir, DEAL_FEED, "load-deal-feed")


def load_posting_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the posting table from the feed with identical rows collapsed, logged."""
    return _load_one(spark, source_dir, POSTING_FEED, "load-posting-feed")


def load_product_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the product table with the last delivery per version key, logged."""
    return _load_one(spark, source_dir, PRODUCT_FEED, "load-product-feed")


def _job_summary(events: DataFrame) -> DataFrame:
    runs = fold_runs(events)
    return runs.select("process_name", "status", "rows_loaded")


def run_load_job(spark: SparkSession, source_dir: str, specs, warehouse: Warehouse) -> RunLog:
    src = SourceTables(spark, source_dir)
    log = RunLog(warehouse)
    load_feeds(warehouse, log, [(s, src.read(s.source)) for s in specs])
    return log


def load_ledger_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger load job: balances, postings, accounts, rates and chart, in order."""
    wh = Warehouse.fresh(spark, "load-ledger-feeds")
    log = run_load_job(spark, source_dir, LEDGER_JOB, wh)
    return _job_summary(log.events())


def load_loan_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loan load job: upsert deals, then reload products."""
    wh = Warehouse.fresh(spark, "load-loan-feeds")
    log = run_load_job(spark, source_dir, LOAN_JOB, wh)
    return _job_summary(log.events())


def run_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of the ledger load job, newest first: run the job twice and list every run."""
    wh = Warehouse.fresh(spark, "run-history")
    run_load_job(spark, source_dir, LEDGER_JOB, wh)
    log = run_load_job(spark, source_dir, LEDGER_JOB, wh)
    return fold_runs(log.events())


def normalize_currency_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw numeric currency codes of the rate feed, normalised as the currency feed's hook does."""
    rates = SourceTables(spark, source_dir).read("md_exchange_rate_d")
    hook = normalize_codes_transform("code_iso_num")
    return hook(rates).select("feed_row", "currency_rk", F.col("code_iso_num"))
