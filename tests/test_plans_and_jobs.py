"""Physical plans stay JVM-side and pair-free; stored jobs rerun safely; the posting stream resumes."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from ledgerlake.jobs import ledger as LJ
from ledgerlake.jobs.inputs import Feeds
from ledgerlake.plans import ledger as L
from ledgerlake.plans import reports as R
from ledgerlake.schemas import ACCOUNT_BALANCE, ACCOUNT_TURNOVER
from ledgerlake.sources.tables import Warehouse

D = dt.date
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def feeds(spark):
    return Feeds(spark, data_dir("sf0.001"))


def test_ledger_plans_have_no_python_or_pair_operators(feeds):
    turnover = L.daily_turnover(feeds.postings, feeds.accounts, feeds.rates, "2018-01-01", "2018-03-31")
    seed = L.opening_balances(feeds.balances, feeds.accounts, feeds.rates, "2017-12-31")
    balances = L.daily_balances(seed, turnover, feeds.accounts, "2018-01-01", "2018-03-31")
    report = R.form_101(feeds.accounts, feeds.ledger, balances, turnover, "2018-02-01")
    for df in (turnover, balances, report):
        text = plan_text(df)
        for op in FORBIDDEN:
            assert op not in text, op


def test_posting_scan_prunes_columns_and_pushes_the_period(feeds):
    turnover = L.daily_turnover(feeds.postings, feeds.accounts, feeds.rates, "2018-01-01", "2018-01-31")
    text = plan_text(turnover)
    assert "PushedFilters: [IsNotNull(oper_date), GreaterThanOrEqual(oper_date,2018-01-01), LessThanOrEqual(oper_date,2018-01-31)]" in text


def test_keep_last_trims_before_the_shuffle(feeds):
    text = plan_text(feeds.accounts)
    assert "WindowGroupLimit" in text


def test_daily_balances_equal_day_by_day_close(spark, feeds):
    """The set-wise recurrence equals running the daily procedure day after day."""
    job = LJ.MonthEnd(feeds, Warehouse.fresh(spark, "day-by-day"))
    job.seed("2017-12-31")
    days = [D(2018, 1, d) for d in range(1, 6)]
    for d in days:
        job.turnover(d, d)
        job.balances(d, d)
    stepwise = job.stored(ACCOUNT_BALANCE)
    turnover = L.daily_turnover(feeds.postings, feeds.accounts, feeds.rates, days[0], days[-1])
    seed = L.opening_balances(feeds.balances, feeds.accounts, feeds.rates, "2017-12-31")
    setwise = L.daily_balances(seed, turnover, feeds.accounts, days[0], days[-1])
    cols = L.BALANCE_COLUMNS
    assert stepwise.select(*cols).exceptAll(setwise.select(*cols)).count() == 0
    assert setwise.select(*cols).exceptAll(stepwise.select(*cols)).count() == 0
    # Rerunning a day replaces its slices instead of doubling them.
    before = stepwise.count()
    job.turnover(days[2], days[2])
    job.balances(days[2], days[2])
    assert job.stored(ACCOUNT_BALANCE).count() == before


def test_month_close_twice_leaves_the_marts_as_after_one_run(spark, feeds):
    from ledgerlake.schemas import F101

    job = LJ.MonthEnd(feeds, Warehouse.fresh(spark, "close-twice"))

    def close():
        job.seed("2017-12-31")
        job.turnover("2018-01-01", "2018-01-31")
        job.balances("2018-01-01", "2018-01-31")
        job.report("2018-02-01")
        return {spec.name: sorted(map(repr, job.stored(spec).collect())) for spec in (ACCOUNT_TURNOVER, ACCOUNT_BALANCE, F101)}

    first = close()
    assert close() == first
    assert all(first.values())


def test_ledger_load_job_rerun_gives_the_same_tables(spark):
    from ledgerlake.jobs import feeds as FJ

    wh = Warehouse.fresh(spark, "load-twice")
    FJ.run_load_job(spark, data_dir("sf0.001"), FJ.LEDGER_JOB, wh)
    first = {s.table.name: sorted(map(repr, wh.read(s.table).collect())) for s in FJ.LEDGER_JOB}
    log = FJ.run_load_job(spark, data_dir("sf0.001"), FJ.LEDGER_JOB, wh)
    second = {s.table.name: sorted(map(repr, wh.read(s.table).collect())) for s in FJ.LEDGER_JOB}
    assert first == second
    statuses = {r.status for r in log.events().collect()}
    assert statuses == {"STARTED", "SUCCESS"}


def test_jobs_for_other_periods_agree_with_the_quarter(spark):
    folder = data_dir("sf0.001")
    feb = LJ.daily_turnover(spark, folder, "2018-02-01", "2018-02-28")
    quarter = LJ.daily_turnover(spark, folder).filter(F.col("on_date").between(D(2018, 2, 1), D(2018, 2, 28)))
    assert feb.exceptAll(quarter).count() == 0 and quarter.exceptAll(feb).count() == 0
    closed = LJ.close_month(spark, folder, "2018-03-01")
    reports = LJ.form_101_quarter(spark, folder).filter(F.col("from_date") == D(2018, 2, 1))
    assert closed.count() > 0
    assert closed.exceptAll(reports).count() == 0 and reports.exceptAll(closed).count() == 0
