"""Ledger jobs over a folder of delivered feeds.

Each function takes ``(spark, source_dir)``, runs one job of the month-end
process and returns its result as a DataFrame. Jobs that store marts write
them to a fresh warehouse under the session's warehouse folder and return
the stored rows read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.audit import RunLog
from ledgerlake.functions.temporal import DateLike, as_date, lit_date, without_overlaps
from ledgerlake.jobs.inputs import (
    JANUARY_END,
    MONTH_END_SNAPSHOTS,
    PERIOD_END,
    PERIOD_START,
    QUARTER_MONTH_ENDS,
    QUARTER_REPORT_DATES,
    REPORT_DATE,
    SNAPSHOT_DATE,
    Feeds,
)
from ledgerlake.plans import ledger as L
from ledgerlake.plans import reports as R
from ledgerlake.schemas import ACCOUNT_BALANCE, ACCOUNT_TURNOVER, F101, F101_COLUMNS, MD_ACCOUNT_D
from ledgerlake.sources.tables import Warehouse, isolate


def _days(lo: DateLike, hi: DateLike) -> list[dt.date]:
    a, b = as_date(lo), as_date(hi)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


class MonthEnd:
    """The month-end process on stored marts: seed, turnover, balances, Form 101.

    Every step replaces only its own date slices, so any step can be rerun
    without doubling rows, and every step is logged with its row count.
    """

    def __init__(self, feeds: Feeds, warehouse: Warehouse, log: RunLog | None = None):
        self.feeds = feeds
        self.warehouse = warehouse
        self.log = log or RunLog(warehouse)

    def seed(self, snapshot_date: DateLike = SNAPSHOT_DATE) -> int:
        df = L.opening_balances(self.feeds.balances, self.feeds.accounts, self.feeds.rates, snapshot_date)
        return self.log.run(
            "DM.DM_ACCOUNT_BALANCE_F",
            lambda: self.warehouse.replace_slices(ACCOUNT_BALANCE, df, [as_date(snapshot_date)]),
        )

    def turnover(self, lo: DateLike, hi: DateLike, postings: DataFrame | None = None) -> int:
        p = self.feeds.postings if postings is None else postings
        df = L.daily_turnover(p, self.feeds.accounts, self.feeds.rates, lo, hi, gather_days=True)
        return self.log.run(
            "DM.DM_ACCOUNT_TURNOVER_F",
            lambda: self.warehouse.replace_slices(ACCOUNT_TURNOVER, df, _days(lo, hi), gathered=True),
        )

    def balances(self, lo: DateLike, hi: DateLike) -> int:
        """Balances of ``[lo, hi]`` seeded with the stored balances of ``lo - 1``."""
        seed_day = as_date(lo) - dt.timedelta(days=1)
        stored = self.warehouse.read(ACCOUNT_BALANCE)
        turnover = self.warehouse.read(ACCOUNT_TURNOVER)
        several = as_date(lo) < as_date(hi)
        if not several:
            df = L.next_balances(stored, turnover, self.feeds.accounts, lo)
        else:
            seed = stored.filter(F.col("on_date") == lit_date(seed_day))
            df = L.daily_balances(seed, turnover, self.feeds.accounts, lo, hi, include_seed=False, gather_days=True)
        # The plan reads only the slice before ``lo`` and replaces ``lo..hi``;
        # a dynamic partition overwrite of other slices may read it directly.
        return self.log.run(
            "DM.DM_ACCOUNT_BALANCE_F",
            lambda: self.warehouse.replace_slices(ACCOUNT_BALANCE, df, _days(lo, hi), gathered=several),
        )

    def correct(self, snapshot_date: DateLike) -> int:
        """Put the delivered balances of a day in place of the stored ones; other accounts keep theirs."""
        given = L.opening_balances(self.feeds.balances, self.feeds.accounts, self.feeds.rates, snapshot_date)
        stored = self.warehouse.read(ACCOUNT_BALANCE).filter(F.col("on_date") == lit_date(snapshot_date))
        day = stored.join(given, "account_rk", "left_anti").select(*L.BALANCE_COLUMNS).unionByName(given)
        return self.log.run(
            "DM.DM_ACCOUNT_BALANCE_F",
            lambda: self.warehouse.replace_slices(ACCOUNT_BALANCE, day, [as_date(snapshot_date)], reads_target=True),
        )

    def recompute_after_late_postings(self, late_days, end: DateLike) -> None:
        """Recompute turnover of the late days and carry what changed into the balances up to ``end``.

        Later balances are moved by the difference instead of being computed
        anew; earlier days, and later ones that no change reaches, keep their
        files. After a run that broke off, call ``balances`` from the earliest
        late day on: it doesn't depend on what was stored for the later days.
        """
        days = sorted(as_date(d) for d in late_days)
        late = self.warehouse.read(ACCOUNT_TURNOVER).filter(F.col("on_date").isin(days)).select(*L.TURNOVER_COLUMNS)
        before = isolate(late)
        for d in days:
            self.turnover(d, d)
        after = self.warehouse.read(ACCOUNT_TURNOVER).filter(F.col("on_date").isin(days)).select(*L.TURNOVER_COLUMNS)
        stored = self.warehouse.read(ACCOUNT_BALANCE).filter(F.col("on_date").between(lit_date(days[0]), lit_date(end)))
        moved, touched = L.shifted_balances(stored, isolate(L.turnover_changes(before, after)), self.feeds.accounts)
        self.log.run(
            "DM.DM_ACCOUNT_BALANCE_F",
            lambda: self.warehouse.replace_slices(ACCOUNT_BALANCE, moved, touched, reads_target=True) if touched else 0,
        )

    def report(self, report_date: DateLike = REPORT_DATE) -> int:
        lo, _ = R.report_period(report_date)
        df = R.form_101(
            self.feeds.accounts,
            self.feeds.ledger,
            self.warehouse.read(ACCOUNT_BALANCE),
            self.warehouse.read(ACCOUNT_TURNOVER),
            report_date,
        )
        return self.log.run("DM.DM_F101_ROUND_F", lambda: self.warehouse.replace_slices(F101, df, [lo]))

    def reports(self, report_dates) -> int:
        """Form 101 for several report dates, computed and stored in one job."""
        starts = [R.report_period(d)[0] for d in report_dates]
        df = R.form_101_many(
            self.feeds.accounts,
            self.feeds.ledger,
            self.warehouse.read(ACCOUNT_BALANCE),
            self.warehouse.read(ACCOUNT_TURNOVER),
            report_dates,
        )
        return self.log.run("DM.DM_F101_ROUND_F", lambda: self.warehouse.replace_slices(F101, df, starts))

    def stored(self, spec) -> DataFrame:
        return self.warehouse.read(spec)


def _month_end(spark: SparkSession, source_dir: str, label: str) -> MonthEnd:
    return MonthEnd(Feeds(spark, source_dir), Warehouse.fresh(spark, label))


def _turnover_mem(feeds: Feeds, lo: DateLike = PERIOD_START, hi: DateLike = PERIOD_END) -> DataFrame:
    return L.daily_turnover(feeds.postings, feeds.accounts, feeds.rates, lo, hi)


def _balances_mem(feeds: Feeds, end: DateLike = PERIOD_END, snapshot_date: DateLike = SNAPSHOT_DATE) -> DataFrame:
    """Balances of every day from the full snapshot to ``end``; reports then pick their period.

    Later snapshots cover few accounts, so a balance always starts from the first.
    """
    seed = L.opening_balances(feeds.balances, feeds.accounts, feeds.rates, snapshot_date)
    first = _after(snapshot_date)
    return L.daily_balances(seed, _turnover_mem(feeds, first, end), feeds.accounts, first, end)


def _after(day: DateLike) -> dt.date:
    return as_date(day) + dt.timedelta(days=1)


def _stored_marts(spark: SparkSession, source_dir: str, label: str, end: DateLike, snapshot_date: DateLike = SNAPSHOT_DATE) -> MonthEnd:
    """Turnover and balances from the snapshot to ``end``, computed once and stored."""
    job = _month_end(spark, source_dir, label)
    job.seed(snapshot_date)
    job.turnover(_after(snapshot_date), end)
    job.balances(_after(snapshot_date), end)
    return job


# -- stored marts ------------------------------------------------------------
#
# Every job takes the business dates as keyword arguments; the defaults are
# the bundled feeds' calendar (snapshot 2017-12-31, first quarter of 2018).


def opening_balances(spark: SparkSession, source_dir: str, snapshot_date: DateLike = SNAPSHOT_DATE) -> DataFrame:
    """Seed the balance mart from the snapshot (2017-12-31 by default), with rouble values."""
    job = _month_end(spark, source_dir, "opening-balances")
    job.seed(snapshot_date)
    return job.stored(ACCOUNT_BALANCE).select(*L.BALANCE_COLUMNS)


def daily_turnover(
    spark: SparkSession, source_dir: str, start: DateLike = PERIOD_START, end: DateLike = PERIOD_END
) -> DataFrame:
    """Store daily turnover for a period (the first quarter of 2018 by default), one slice per day."""
    job = _month_end(spark, source_dir, "daily-turnover")
    job.turnover(start, end)
    return job.stored(ACCOUNT_TURNOVER).select(*L.TURNOVER_COLUMNS)


def daily_balances(
    spark: SparkSession, source_dir: str, snapshot_date: DateLike = SNAPSHOT_DATE, end: DateLike = PERIOD_END
) -> DataFrame:
    """Seed, turnover and closing balances from the day after the snapshot to ``end``, stored."""
    job = _stored_marts(spark, source_dir, "daily-balances", end, snapshot_date)
    return job.stored(ACCOUNT_BALANCE).select(*L.BALANCE_COLUMNS)


def close_month(
    spark: SparkSession, source_dir: str, report_date: DateLike = REPORT_DATE, snapshot_date: DateLike = SNAPSHOT_DATE
) -> DataFrame:
    """Month-end close (January 2018 by default): seed, turnover, balances and Form 101, stored and logged.

    Balances run from the day after the snapshot to the last day of the
    report's period; the stored Form 101 rows of that period are returned.
    """
    lo, hi = R.report_period(report_date)
    job = _month_end(spark, source_dir, "close-month")
    job.seed(snapshot_date)
    job.turnover(_after(snapshot_date), hi)
    job.balances(_after(snapshot_date), hi)
    job.report(report_date)
    return job.stored(F101).filter(F.col("from_date") == lit_date(lo)).select(*F101_COLUMNS)


def form_101(spark: SparkSession, source_dir: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """Form 101 for a report date (2018-02-01 by default) from the stored marts."""
    return close_month(spark, source_dir, report_date)


def form_101_quarter(
    spark: SparkSession,
    source_dir: str,
    report_dates=QUARTER_REPORT_DATES,
    snapshot_date: DateLike = SNAPSHOT_DATE,
) -> DataFrame:
    """Form 101 for several report dates (each month of the first quarter of 2018 by default)."""
    last = max(R.report_period(d)[1] for d in report_dates)
    job = _month_end(spark, source_dir, "form-101-quarter")
    job.seed(snapshot_date)
    job.turnover(_after(snapshot_date), last)
    job.balances(_after(snapshot_date), last)
    job.reports(report_dates)
    return job.stored(F101).select(*F101_COLUMNS)


def backfill_balances_day_by_day(
    spark: SparkSession, source_dir: str, snapshot_date: DateLike = SNAPSHOT_DATE, end: DateLike = JANUARY_END
) -> DataFrame:
    """Close a month one day at a time (January 2018 by default), each day from the stored day before.

    This is the daily procedure run once per day; ``daily_balances`` computes
    the same rows in one pass. Each daily run replaces only its own slices.
    """
    job = _month_end(spark, source_dir, "backfill")
    job.seed(snapshot_date)
    for day in _days(_after(snapshot_date), end):
        job.turnover(day, day)
        job.balances(day, day)
    job.log.compact()
    return job.stored(ACCOUNT_BALANCE).select(*L.BALANCE_COLUMNS)


def daily_balances_from_month(
    spark: SparkSession, source_dir: str, month_end: DateLike = JANUARY_END, end: DateLike = "2018-02-28"
) -> DataFrame:
    """Balances after ``month_end`` up to ``end`` (February 2018 by default), from its stored and then corrected balances."""
    job = _stored_marts(spark, source_dir, "balances-from-month", month_end)
    job.correct(month_end)
    job.turnover(_after(month_end), end)
    job.balances(_after(month_end), end)
    return job.stored(ACCOUNT_BALANCE).filter(F.col("on_date") > lit_date(month_end)).select(*L.BALANCE_COLUMNS)


def restate_reports(job: MonthEnd, corrected: Feeds, report_dates=QUARTER_REPORT_DATES, snapshot_date: DateLike = SNAPSHOT_DATE) -> DataFrame:
    """Compute the marts and reports of ``job``, then again from ``corrected`` feeds; returns the report figures that changed."""
    last = max(R.report_period(d)[1] for d in report_dates)

    def run() -> None:
        job.seed(snapshot_date)
        job.turnover(_after(snapshot_date), last)
        job.balances(_after(snapshot_date), last)
        job.reports(report_dates)

    run()
    job.warehouse.save_report("f101_before", job.stored(F101))
    job.feeds = corrected
    run()
    return R.changed_figures(job.warehouse.report("f101_before"), job.stored(F101))


def resolve_account_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite the account table so that no day has two versions of an account."""
    warehouse = Warehouse.fresh(spark, "account-versions")
    single = without_overlaps(Feeds(spark, source_dir).accounts, "account_rk", "data_actual_date", "data_actual_end_date")
    RunLog(warehouse).run(MD_ACCOUNT_D.process_name, lambda: warehouse.overwrite(MD_ACCOUNT_D, single))
    return warehouse.read(MD_ACCOUNT_D)


def revalue_currency_balances(spark: SparkSession, source_dir: str, dates=QUARTER_MONTH_ENDS) -> DataFrame:
    """Foreign-currency balances at each month-end's rate, against the rouble value in the mart."""
    job = _stored_marts(spark, source_dir, "revalued-balances", max(dates))
    return L.revalued_balances(job.stored(ACCOUNT_BALANCE), job.feeds.accounts, job.feeds.rates, dates)


def currency_position(
    spark: SparkSession, source_dir: str, snapshot_date: DateLike = SNAPSHOT_DATE, end: DateLike = PERIOD_END
) -> DataFrame:
    """Open position per foreign currency and day from the snapshot to ``end`` (the first quarter of 2018 by default)."""
    job = _stored_marts(spark, source_dir, "currency-position", end, snapshot_date)
    return R.currency_position(job.stored(ACCOUNT_BALANCE), job.feeds.accounts, job.feeds.rates, snapshot_date, end)


def balance_sheet(spark: SparkSession, source_dir: str, report_dates=QUARTER_REPORT_DATES) -> DataFrame:
    """Form 101 of the quarter with subtotals per first-order account, section and chapter."""
    return R.balance_sheet(form_101_quarter(spark, source_dir, report_dates), Feeds(spark, source_dir).ledger)


# -- reports on the in-memory chain -------------------------------------------


def account_statement_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every posting leg with its account currency and rouble amount on the posting day."""
    f = Feeds(spark, source_dir)
    return L.statement_lines(f.postings, f.accounts, f.rates)


def ledger_correspondence(
    spark: SparkSession, source_dir: str, start: DateLike = PERIOD_START, end: DateLike = PERIOD_END
) -> DataFrame:
    """Monthly turnover between ledger accounts over a period (the first quarter of 2018 by default)."""
    f = Feeds(spark, source_dir)
    return L.correspondence(f.postings, f.accounts, f.rates, start, end)


def negative_balances(
    spark: SparkSession, source_dir: str, start: DateLike = PERIOD_START, end: DateLike = PERIOD_END
) -> DataFrame:
    """Accounts whose closing balance went below zero in a period (the first quarter of 2018 by default)."""
    f = Feeds(spark, source_dir)
    bal = _balances_mem(f, end)
    return R.negative_balances(bal, start, end)


def snapshot_reconciliation(
    spark: SparkSession, source_dir: str, dates=MONTH_END_SNAPSHOTS, end: DateLike = PERIOD_END
) -> DataFrame:
    """Delivered month-end snapshots against balances computed from postings."""
    f = Feeds(spark, source_dir)
    bal = _balances_mem(f, end)
    return R.snapshot_reconciliation(f.balances, bal, dates)


def ledger_daily_balances(
    spark: SparkSession, source_dir: str, start: DateLike = PERIOD_START, end: DateLike = PERIOD_END
) -> DataFrame:
    """Daily rouble balance per ledger account and side over a period (the first quarter by default)."""
    f = Feeds(spark, source_dir)
    bal = _balances_mem(f, end)
    return R.ledger_daily_balances(bal, f.accounts, start, end)


def top_turnover_accounts(
    spark: SparkSession, source_dir: str, start: DateLike = PERIOD_START, end: DateLike = PERIOD_END, n: int = 100
) -> DataFrame:
    """The ``n`` (100) accounts with the largest rouble turnover over a period (the first quarter)."""
    f = Feeds(spark, source_dir)
    return R.top_turnover_accounts(_turnover_mem(f, start, end), start, end, n)


def currency_daily_turnover(
    spark: SparkSession, source_dir: str, start: DateLike = PERIOD_START, end: DateLike = PERIOD_END
) -> DataFrame:
    """Daily rouble turnover per account currency over a period (the first quarter by default)."""
    f = Feeds(spark, source_dir)
    return R.currency_daily_turnover(_turnover_mem(f, start, end), f.accounts, start, end)


def account_trial_balance(
    spark: SparkSession, source_dir: str, start: DateLike = PERIOD_START, end: DateLike = PERIOD_END
) -> DataFrame:
    """Per-account opening, movements and closing for a period (the first quarter of 2018 by default)."""
    job = _stored_marts(spark, source_dir, "account-trial-balance", end)
    return R.account_trial_balance(job.stored(ACCOUNT_BALANCE), job.stored(ACCOUNT_TURNOVER), job.feeds.accounts, start, end)


def trial_balance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Internal consistency of the quarter's Form 101 rows."""
    job = _stored_marts(spark, source_dir, "trial-balance-check", PERIOD_END)
    job.reports(QUARTER_REPORT_DATES)
    return R.trial_balance_check(job.stored(F101))
