"""A small ledger worked by hand: seed, turnover, balances and Form 101.

All accounts, numbers, rates and postings here are made up for the test.

Three accounts: 1 is a rouble asset, 2 a dollar liability that opens on
2018-01-01 (so its 2017-12-31 balance enters at rate 1), 3 a dollar asset
already open in December. The dollar rate is 50 until 2018-01-01, then 60.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake.plans import ledger as L
from ledgerlake.plans import reports as R

D = dt.date
ACC_SCHEMA = (
    "data_actual_date date, data_actual_end_date date, account_rk long, account_number string, "
    "char_type string, currency_rk long, currency_code string"
)
RATE_SCHEMA = "data_actual_date date, data_actual_end_date date, currency_rk long, reduced_cource double, code_iso_num string"
POST_SCHEMA = "oper_date date, credit_account_rk long, debet_account_rk long, credit_amount double, debet_amount double"
BAL_SCHEMA = "on_date date, account_rk long, currency_rk long, balance_out double"
LEDGER_SCHEMA = "ledger_account int, start_date date, end_date date, chapter string"


@pytest.fixture(scope="module")
def example(spark):
    end = D(2018, 1, 31)
    accounts = spark.createDataFrame(
        [
            (D(2018, 1, 1), end, 1, "11111643000000000001", "А", 30, "643"),
            (D(2018, 1, 1), end, 2, "22222840000000000002", "П", 35, "840"),
            (D(2017, 12, 1), end, 3, "11111840000000000003", "А", 35, "840"),
        ],
        ACC_SCHEMA,
    )
    rates = spark.createDataFrame(
        [(D(2017, 12, 1), D(2018, 1, 1), 35, 50.0, "840"), (D(2018, 1, 2), end, 35, 60.0, "840")], RATE_SCHEMA
    )
    postings = spark.createDataFrame(
        [(D(2018, 1, 1), 2, 1, 2.0, 100.0), (D(2018, 1, 2), 3, 2, 1.0, 1.0)], POST_SCHEMA
    )
    balances = spark.createDataFrame(
        [(D(2017, 12, 31), 1, 30, 1000.0), (D(2017, 12, 31), 2, 35, 10.0), (D(2017, 12, 31), 3, 35, 4.0)], BAL_SCHEMA
    )
    ledger = spark.createDataFrame([(11111, D(2017, 1, 1), None, "А")], LEDGER_SCHEMA)
    seed = L.opening_balances(balances, accounts, rates, "2017-12-31")
    turnover = L.daily_turnover(postings, accounts, rates, "2018-01-01", "2018-01-31")
    bal = L.daily_balances(seed, turnover, accounts, "2018-01-01", "2018-01-31")
    return dict(accounts=accounts, ledger=ledger, turnover=turnover, balances=bal)


def _balances(df):
    return {(r.account_rk, r.on_date): (r.balance_out, r.balance_out_rub) for r in df.collect()}


def test_balances_match_hand_worked_values(example):
    b = _balances(example["balances"])
    n = Decimal
    assert b[(1, D(2017, 12, 31))] == (n(1000), n(1000))
    assert b[(2, D(2017, 12, 31))] == (n(10), n(10))
    assert b[(3, D(2017, 12, 31))] == (n(4), n(200))
    assert b[(1, D(2018, 1, 1))] == (n(1100), n(1100))
    assert b[(2, D(2018, 1, 1))] == (n(12), n(110))
    assert b[(3, D(2018, 1, 1))] == (n(4), n(200))
    for day in range(2, 32):
        d = D(2018, 1, day)
        assert b[(1, d)] == (n(1100), n(1100))
        assert b[(2, d)] == (n(11), n(50))
        assert b[(3, d)] == (n(3), n(140))
    assert len(b) == 3 + 3 * 31


def test_form_101_matches_hand_worked_report(example):
    rows = R.form_101(example["accounts"], example["ledger"], example["balances"], example["turnover"], "2018-02-01")
    got = {(r.chapter, r.ledger_account, r.characteristic): r for r in rows.collect()}
    assert set(got) == {("А", "11111", "А"), (None, "22222", "П")}
    a = got[("А", "11111", "А")]
    assert (a.balance_in_rub, a.balance_in_val, a.balance_in_total) == (1000, 200, 1200)
    assert (a.turn_deb_rub, a.turn_deb_val, a.turn_deb_total) == (100, 0, 100)
    assert (a.turn_cre_rub, a.turn_cre_val, a.turn_cre_total) == (0, 60, 60)
    assert (a.balance_out_rub, a.balance_out_val, a.balance_out_total) == (1100, 140, 1240)
    p = got[(None, "22222", "П")]
    assert (p.balance_in_rub, p.balance_in_val, p.balance_in_total) == (0, 10, 10)
    assert (p.turn_deb_rub, p.turn_deb_val, p.turn_deb_total) == (0, 60, 60)
    assert (p.turn_cre_rub, p.turn_cre_val, p.turn_cre_total) == (0, 100, 100)
    assert (p.balance_out_rub, p.balance_out_val, p.balance_out_total) == (0, 50, 50)
    assert a.from_date == D(2018, 1, 1) and a.to_date == D(2018, 1, 31)


def test_turnover_rules(spark):
    """Self-postings count on both sides, null amounts are skipped, unknown accounts convert at 1."""
    accounts = spark.createDataFrame([(D(2018, 1, 1), D(2018, 1, 31), 7, "1" * 20, "А", 35, "840")], ACC_SCHEMA)
    rates = spark.createDataFrame([(D(2018, 1, 1), D(2018, 1, 31), 35, 2.5, "840")], RATE_SCHEMA)
    postings = spark.createDataFrame(
        [
            (D(2018, 1, 3), 7, 7, 10.0, 10.0),
            (D(2018, 1, 3), 9, 7, None, 4.0),
            (D(2018, 1, 3), 9, 7, None, 4.0),
            (D(2018, 1, 4), 9, 8, None, None),
        ],
        POST_SCHEMA,
    )
    t = {(r.on_date, r.account_rk): r for r in L.daily_turnover(postings, accounts, rates, "2018-01-01", "2018-01-31").collect()}
    r7 = t[(D(2018, 1, 3), 7)]
    assert (r7.credit_amount, r7.debet_amount) == (10, 14)
    assert (r7.credit_amount_rub, r7.debet_amount_rub) == (25, 35)
    r9 = t[(D(2018, 1, 3), 9)]
    assert r9.credit_amount is None and r9.debet_amount == 0
    r9b, r8 = t[(D(2018, 1, 4), 9)], t[(D(2018, 1, 4), 8)]
    assert r9b.credit_amount is None and r9b.debet_amount == 0
    assert r8.credit_amount == 0 and r8.debet_amount is None


def test_balance_restarts_after_gap_and_unknown_side(spark):
    """An inactive day or a non-Cyrillic side breaks the chain; a side change carries the balance."""
    accounts = spark.createDataFrame(
        [
            (D(2018, 1, 1), D(2018, 1, 2), 1, "1" * 20, "А", 30, "643"),
            (D(2018, 1, 4), D(2018, 1, 5), 1, "1" * 20, "П", 30, "643"),
            (D(2018, 1, 1), D(2018, 1, 1), 2, "2" * 20, "A", 30, "643"),
            (D(2018, 1, 2), D(2018, 1, 3), 2, "2" * 20, "А", 30, "643"),
            (D(2018, 1, 4), D(2018, 1, 4), 2, "2" * 20, "П", 30, "643"),
        ],
        ACC_SCHEMA,
    )
    rates = spark.createDataFrame([], RATE_SCHEMA)
    postings = spark.createDataFrame(
        [(D(2018, 1, d), 99, 1, 0.0, 5.0) for d in range(1, 6)] + [(D(2018, 1, d), 99, 2, 0.0, 3.0) for d in range(1, 5)],
        POST_SCHEMA,
    )
    seed_rows = spark.createDataFrame([(D(2017, 12, 31), 1, 30, 100.0), (D(2017, 12, 31), 2, 30, 7.0)], BAL_SCHEMA)
    seed = L.opening_balances(seed_rows, accounts, rates, "2017-12-31")
    turnover = L.daily_turnover(postings, accounts, rates, "2018-01-01", "2018-01-05")
    b = _balances(L.daily_balances(seed, turnover, accounts, "2018-01-01", "2018-01-05"))
    n = Decimal
    assert b[(1, D(2018, 1, 1))][0] == n(105)
    assert b[(1, D(2018, 1, 2))][0] == n(110)
    assert (1, D(2018, 1, 3)) not in b
    assert b[(1, D(2018, 1, 4))][0] == n(-5)
    assert b[(1, D(2018, 1, 5))][0] == n(-10)
    assert b[(2, D(2018, 1, 1))] == (None, None)
    assert b[(2, D(2018, 1, 2))][0] == n(3)
    assert b[(2, D(2018, 1, 3))][0] == n(6)
    assert b[(2, D(2018, 1, 4))][0] == n(3)


def test_account_trial_balance_matches_hand_worked_values(example):
    rows = R.account_trial_balance(
        example["balances"], example["turnover"], example["accounts"], "2018-01-01", "2018-01-31"
    ).collect()
    got = {r.account_rk: r for r in rows}
    assert set(got) == {1, 2, 3}
    a1, a2, a3 = got[1], got[2], got[3]
    assert (a1.balance_in, a1.turn_deb, a1.turn_cre, a1.balance_out) == (1000, 100, 0, 1100)
    assert (a2.balance_in_rub, a2.turn_deb_rub, a2.turn_cre_rub, a2.balance_out_rub) == (10, 60, 100, 50)
    assert (a3.balance_in, a3.turn_cre, a3.balance_out, a3.balance_out_rub) == (4, 1, 3, 140)
