"""Loan-holiday mart jobs: rebuild, diagnose and reconcile; client clean-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlake.audit import RunLog
from ledgerlake.jobs.inputs import QUARTER_MONTH_ENDS, Feeds
from ledgerlake.operators.dedup import as_loaded, keep_first
from ledgerlake.operators.quality import duplicate_keys
from ledgerlake.plans import loans as LN
from ledgerlake.schemas import CLIENT, DEAL_INFO, LOAN_HOLIDAY_INFO, PRODUCT, TableSpec
from ledgerlake.sources.tables import SourceTables, Warehouse

# The stored deal table of the clean-up keeps each row's delivery line.
DEAL_INFO_STORED = TableSpec(
    DEAL_INFO.name, StructType(DEAL_INFO.schema.fields + [StructField("feed_row", LongType())]), key=DEAL_INFO.key
)
MART_PROCESS = LOAN_HOLIDAY_INFO.name


class LoanSources:
    def __init__(self, spark: SparkSession, source_dir: str):
        src = SourceTables(spark, source_dir)
        self.deals = src.read("deal_info")
        self.holidays = src.read("loan_holiday")
        self.products = src.read("product")


def _mart(s: LoanSources) -> DataFrame:
    return LN.loan_holiday_mart(
        LN.first_delivered(s.deals, LN.DEAL_KEY),
        LN.one_holiday_per_version(s.holidays),
        LN.first_delivered(s.products, LN.PRODUCT_KEY),
    )


def loan_holiday_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the stored loan-holiday mart (full replace) and log the run."""
    s = LoanSources(spark, source_dir)
    wh = Warehouse.fresh(spark, "loan-holiday-mart")
    RunLog(wh).run(MART_PROCESS, lambda: wh.overwrite(LOAN_HOLIDAY_INFO, _mart(s)))
    return wh.read(LOAN_HOLIDAY_INFO)


def loan_mart_period_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts per start and end date of the mart and each raw loan source."""
    s = LoanSources(spark, source_dir)
    return LN.mart_period_profile(_mart(s), s.deals, s.holidays, s.products)


def loan_mart_missing_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart start dates absent from the deal or holiday source."""
    s = LoanSources(spark, source_dir)
    return LN.mart_missing_periods(_mart(s), s.deals, s.holidays)


def loan_source_period_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start dates found in one loan source but not the other."""
    s = LoanSources(spark, source_dir)
    return LN.source_period_gaps(s.deals, s.holidays)


def loan_mart_orphan_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products the mart references that the product table lacks."""
    s = LoanSources(spark, source_dir)
    return LN.mart_orphan_products(_mart(s), s.products)


def loan_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated version keys in the deal, holiday and product tables."""
    s = LoanSources(spark, source_dir)
    return LN.loan_duplicate_keys(s.deals, s.holidays, s.products)


def _assert_unique(df: DataFrame, keys: list[str], table: str) -> None:
    if duplicate_keys(df, keys).limit(1).count():
        raise RuntimeError(f"{table}: key {keys} is not unique")


def dedup_deals_keep_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite the deal table keeping the first delivered row per version key, then enforce the key."""
    s = LoanSources(spark, source_dir)
    wh = Warehouse.fresh(spark, "dedup-deals")
    wh.overwrite(DEAL_INFO_STORED, s.deals)
    cleaned = LN.first_delivered(wh.read(DEAL_INFO_STORED), LN.DEAL_KEY)
    wh.overwrite(DEAL_INFO_STORED, cleaned, reads_target=True)
    stored = wh.read(DEAL_INFO_STORED)
    _assert_unique(stored, LN.DEAL_KEY, DEAL_INFO.name)
    return stored


def reconcile_loan_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diagnose, clean the deal table, reload the feeds, rebuild and verify the mart."""
    s = LoanSources(spark, source_dir)
    wh = Warehouse.fresh(spark, "reconcile-loan-mart")
    log = RunLog(wh)
    wh.overwrite(DEAL_INFO_STORED, s.deals)
    stored_mart = _mart(s)
    wh.save_report("loan_period_profile", LN.mart_period_profile(stored_mart, s.deals, s.holidays, s.products))
    wh.save_report("loan_missing_periods", LN.mart_missing_periods(stored_mart, s.deals, s.holidays))
    wh.save_report("loan_orphan_products", LN.mart_orphan_products(stored_mart, s.products))
    wh.save_report("loan_duplicate_keys", LN.loan_duplicate_keys(s.deals, s.holidays, s.products))
    cleaned = LN.first_delivered(wh.read(DEAL_INFO_STORED), LN.DEAL_KEY)
    wh.overwrite(DEAL_INFO_STORED, cleaned, reads_target=True)
    _assert_unique(wh.read(DEAL_INFO_STORED), LN.DEAL_KEY, DEAL_INFO.name)
    feed = as_loaded(s.deals, list(DEAL_INFO.key), keep_order=True)
    log.run(DEAL_INFO.process_name, lambda: wh.upsert(DEAL_INFO_STORED, feed))
    products = as_loaded(s.products, list(PRODUCT.key))
    log.run(PRODUCT.process_name, lambda: wh.overwrite(PRODUCT, products))
    mart = LN.loan_holiday_mart(wh.read(DEAL_INFO_STORED), LN.one_holiday_per_version(s.holidays), wh.read(PRODUCT))
    log.run(MART_PROCESS, lambda: wh.overwrite(LOAN_HOLIDAY_INFO, mart))
    rebuilt = wh.read(LOAN_HOLIDAY_INFO)
    missing = LN.mart_missing_periods(rebuilt, wh.read(DEAL_INFO_STORED), s.holidays)
    if missing.limit(1).count():
        raise RuntimeError("rebuilt loan-holiday mart has start dates missing from its sources")
    return rebuilt


def client_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client versions stored more than once, with their row counts."""
    clients = SourceTables(spark, source_dir).read("client")
    return duplicate_keys(clients, ["client_rk", "effective_from_date"])


def dedup_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite the client table with one row per version key.

    The survivor is the first by end date, name and type, ascending with
    nulls first, text compared by code point and never trimmed or folded.
    """
    clients = SourceTables(spark, source_dir).read("client")
    wh = Warehouse.fresh(spark, "dedup-clients")
    wh.overwrite(CLIENT, clients)
    cleaned = keep_first(wh.read(CLIENT), ["client_rk", "effective_from_date"], ["effective_to_date", "client_name", "client_type_cd"])
    wh.overwrite(CLIENT, cleaned, reads_target=True)
    return wh.read(CLIENT)


def loan_holiday_portfolio(spark: SparkSession, source_dir: str, dates=QUARTER_MONTH_ENDS) -> DataFrame:
    """Share of the portfolio on payment holiday per product and month-end (the first quarter of 2018 by default)."""
    f = Feeds(spark, source_dir)
    return LN.holiday_portfolio(f.deals, f.raw("loan_holiday"), f.products, dates)


def client_loan_exposure(spark: SparkSession, source_dir: str, dates=QUARTER_MONTH_ENDS) -> DataFrame:
    """Loans of each client at each month-end, with share and rank (the first quarter of 2018 by default)."""
    return LN.client_exposure(Feeds(spark, source_dir).deals, dedup_clients(spark, source_dir), dates)
