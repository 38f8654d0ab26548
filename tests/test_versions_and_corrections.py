"""Overlapping versions, refused deliveries, corrected balances and the reports built on them, against hand-worked rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from conftest import data_dir

from ledgerlake.audit import RunLog
from ledgerlake.functions.temporal import without_overlaps
from ledgerlake.jobs import ledger
from ledgerlake.jobs.feeds import ACCOUNT_FEED
from ledgerlake.plans.ledger import correspondence, revalued_balances
from ledgerlake.plans.loans import holiday_portfolio
from ledgerlake.plans.reports import changed_figures, compared_cells
from ledgerlake.schemas import F101_SCHEMA, MD_ACCOUNT_D
from ledgerlake.sources.feeds import BrokenRulesError, FeedSpec, load_feed
from ledgerlake.sources.tables import Warehouse

DAY = dt.date(2018, 1, 1)
on = lambda n: DAY + dt.timedelta(days=n)
ACCOUNTS = "account_rk long, data_actual_date date, data_actual_end_date date, account_number string, char_type string, currency_rk long, currency_code string"
RATES = "currency_rk long, data_actual_date date, data_actual_end_date date, reduced_cource double"


def test_each_day_keeps_the_version_that_counts(spark):
    pick = random.Random(4)
    rows = []
    for key in range(40):
        for start in pick.sample(range(20), pick.randrange(1, 6)):
            end = pick.choice([None, start - 1, *range(start, 25)])
            rows.append((key, on(start), None if end is None else on(end), f"{key}-{start}"))
    schema = "k long, a date, b date, name string"
    once = without_overlaps(spark.createDataFrame(rows, schema), "k", "a", "b")
    cut = once.collect()
    counting = lambda found, key, day: max(((r[1], r[3]) for r in found if r[0] == key and r[2] and r[1] <= day <= r[2]), default=(None, None))[1]
    for key in range(40):
        for n in range(-1, 27):
            assert sum(r.k == key and r.a <= on(n) <= r.b for r in cut) <= 1
            assert counting(cut, key, on(n)) == counting(rows, key, on(n))
        runs = sorted(r[1:] for r in cut if r.k == key)
        assert not any(x[2] == y[2] and x[1] + dt.timedelta(days=1) == y[0] for x, y in zip(runs, runs[1:], strict=False))
    assert sorted(without_overlaps(once, "k", "a", "b").collect()) == sorted(cut)


def test_a_guarded_load_refuses_the_whole_delivery(spark):
    wh = Warehouse.fresh(spark, "guarded")
    log = RunLog(wh)
    spec = FeedSpec(MD_ACCOUNT_D, "accounts", required=ACCOUNT_FEED.required, guarded=True)
    good = (7, DAY, on(9), "40701810000000000007", "А", 30, "643", 1)
    delivery = lambda *rows: spark.createDataFrame(list(rows), ACCOUNTS + ", feed_row long")
    load_feed(wh, log, spec, delivery(good))
    with pytest.raises(BrokenRulesError, match="max_length char_type: 1 rows; not_null currency_code: 1 rows"):
        load_feed(wh, log, spec, delivery((8, *good[1:]), (9, DAY, on(9), "1", "AB", 30, None, 2)))
    assert [r.account_rk for r in wh.read(MD_ACCOUNT_D).collect()] == [7]
    assert "not_null currency_code" in log.events().where("status = 'ERROR'").first().error_message


def test_correspondence_and_revaluation(spark):
    accounts = spark.createDataFrame(
        [(1, DAY, on(99), "11111x", "А", 35, "840"), (2, DAY, on(99), "22222x", "П", 30, "643"), (4, DAY, on(99), "44444x", "П", 36, None)], ACCOUNTS
    )
    rates = spark.createDataFrame([(35, DAY, on(40), 60.0), (35, on(1), on(1), 50.0)], RATES)
    postings = spark.createDataFrame(
        [(2, 1, DAY, 10.0, 1.0), (2, 1, DAY, 10.0, 1.0), (2, 1, on(1), None, 2.0), (1, 1, DAY, 1.0, 1.0), (3, 2, on(31), 5.0, 5.0), (3, 2, on(99), 5.0, 5.0)],
        "credit_account_rk long, debet_account_rk long, oper_date date, credit_amount double, debet_amount double",
    )
    moved = {tuple(r)[:4]: tuple(map(float, tuple(r)[4:])) for r in correspondence(postings, accounts, rates, DAY, on(58)).collect()}
    assert moved == {
        (DAY, "11111", "22222", 2): (160.0, 10.0),
        (DAY, "11111", "11111", 1): (60.0, 60.0),
        (on(31), "22222", None, 1): (5.0, 5.0),
    }
    held = spark.createDataFrame([(d, a, Decimal(2), Decimal(90)) for d in (DAY, on(50)) for a in (1, 2, 3, 4)], "on_date date, account_rk long, balance_out decimal(23,8), balance_out_rub decimal(23,8)")
    new = {(r.on_date, r.account_rk): (r.revalued_rub, r.difference) for r in revalued_balances(held, accounts, rates, [DAY, on(50)]).collect()}
    assert new == {(DAY, 1): (120, 30), (on(50), 1): (None, None), (DAY, 4): (None, None), (on(50), 4): (None, None)}


def test_deals_on_holiday_count_once(spark):
    deals = spark.createDataFrame(
        [(1, 5, 10.0, DAY, on(99)), (1, 6, 20.0, on(1), on(99)), (2, 6, None, DAY, on(99)), (3, None, 7.0, DAY, on(99)), (4, 6, 1.0, DAY, None)],
        "deal_rk long, product_rk long, deal_sum double, effective_from_date date, effective_to_date date",
    )
    holidays = spark.createDataFrame(
        [(1, DAY, on(99), DAY, on(9), None), (1, DAY, on(99), DAY, on(9), on(8)), (2, DAY, on(99), DAY, on(9), on(1))],
        "deal_rk long, effective_from_date date, effective_to_date date, loan_holiday_start_date date, loan_holiday_finish_date date, loan_holiday_fact_finish_date date",
    )
    products = spark.createDataFrame([(6, "old ", DAY, on(1)), (6, "new ", on(1), on(3))], "product_rk long, product_name string, effective_from_date date, effective_to_date date")
    got = {tuple(r)[1:] for r in holiday_portfolio(deals, holidays, products, [on(3)]).collect()}
    assert got == {(6, "new ", 2, 20, 1, 20), (None, None, 1, 7, 0, 0)}


def test_report_tables_are_compared_cell_by_cell(spark):
    row = (DAY, on(30), None, "11111", "А", *[Decimal(1)] * 12)
    table = lambda *rows: spark.createDataFrame(list(rows), F101_SCHEMA)
    edited = (*row[:5], Decimal(3), *row[6:])
    changed = changed_figures(table(row), table(edited)).collect()
    assert [tuple(r)[4:] for r in changed] == [("balance_in_rub", 1, 3, 2)]
    cells = {r.column_name: tuple(r)[1:] for r in compared_cells(table(row), table((*edited[:2], "", *edited[3:]), (on(1), *row[1:]))).collect()}
    assert len(cells) == 17 and cells["chapter"] == (1, 2, 1) and cells["balance_in_rub"] == (1, 2, 2)


def test_february_restarts_from_the_corrected_month_end(spark):
    source = data_dir("sf0.001")
    rerun = {(r.on_date, r.account_rk): r for r in ledger.daily_balances_from_month(spark, source).collect()}
    plain = {(r.on_date, r.account_rk): r for r in ledger.daily_balances(spark, source).where("on_date between '2018-02-01' and '2018-02-28'").collect()}
    corrected = {r.account_rk for r in spark.read.parquet(f"{source}/ft_balance_f.parquet").where("on_date = '2018-01-31'").collect()}
    assert rerun.keys() == plain.keys()
    assert {k[1] for k in plain if plain[k] != rerun[k]} <= corrected
    assert len(plain) > 0
