"""Balances over changes of state and turnover, against a plain loop over days. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from ledgerlake.functions.temporal import attach_valid_version
from ledgerlake.plans.ledger import BALANCE_COLUMNS, daily_balances

START = dt.date(2018, 1, 1)
DAYS = [START + dt.timedelta(days=i) for i in range(20)]
ACCOUNTS = "account_rk long, data_actual_date date, data_actual_end_date date, char_type string"
MOVES = "on_date date, account_rk long, credit_amount decimal(23,8), credit_amount_rub decimal(23,8), debet_amount decimal(23,8), debet_amount_rub decimal(23,8)"
SEED = "account_rk long, balance_out decimal(23,8), balance_out_rub decimal(23,8)"


def made_up(spark):
    """Accounts with gaps, overlapping and reversed versions, unknown sides, null openings and turnover on any day."""
    pick, day = random.Random(7), lambda r: START + dt.timedelta(days=r.randrange(-3, 24))
    versions = {(a, day(pick)): (day(pick), pick.choice(["А", "П", "А", "П", None, "X"])) for a in range(60) for _ in range(a % 5)}
    moves = {(d, a): [Decimal(pick.randrange(100)) for _ in range(4)] for a in range(62) for d in DAYS if pick.random() < 0.3}
    seed = {a: (pick.choice([None, Decimal(5), Decimal(50)]), pick.choice([None, Decimal(7)])) for a in range(0, 62, 2)}
    frames = (
        spark.createDataFrame([(a, *v) for a, v in seed.items()], SEED),
        spark.createDataFrame([(*k, *v) for k, v in moves.items()], MOVES),
        spark.createDataFrame([(a, s, *v) for (a, s), v in versions.items()], ACCOUNTS),
    )
    return versions, moves, seed, frames


def day_by_day(versions, moves, seed):
    rows, before = {}, dict(seed)
    for d in DAYS:
        now = {}
        for a in {a for a, _ in versions}:
            valid = [(s, side) for (b, s), (e, side) in versions.items() if b == a and s <= d <= e]
            if valid:
                side = max(valid, key=lambda v: v[0])[1]
                own, rub = before.get(a, (None, None))
                cre, cre_rub, deb, deb_rub = moves.get((d, a), [0] * 4)
                sign = {"А": 1, "П": -1}.get(side)
                opening = (0, 0) if own is None else (own, rub or 0)
                now[a] = (opening[0] + sign * (deb - cre), opening[1] + sign * (deb_rub - cre_rub)) if sign else (None, None)
                rows[d, a] = now[a]
        before = now
    return rows


def test_balances_equal_a_loop_over_days(spark):
    versions, moves, seed, frames = made_up(spark)
    expected = day_by_day(versions, moves, seed)
    for gather in (False, True):
        got = daily_balances(*frames, DAYS[0], DAYS[-1], include_seed=False, gather_days=gather).select(*BALANCE_COLUMNS).collect()
        assert len(got) == len(expected)
        assert {(r[0], r[1]): (r[2], r[3]) for r in got} == expected


def test_days_are_spread_after_the_running_sums(spark):
    """Sorting and summing every day of every account takes memory that grows with the period."""
    *_, frames = made_up(spark)
    plan = daily_balances(*frames, DAYS[0], DAYS[-1], include_seed=False, gather_days=True)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode(sequence(on_date") < plan.index("RebalancePartitions") < plan.index("Window")


def test_unique_facts_are_not_sorted_for_their_versions(spark):
    *_, (seed, moves, accounts) = made_up(spark)
    found = attach_valid_version(
        moves, accounts, "account_rk", "on_date", "account_rk", "data_actual_date", "data_actual_end_date", ["char_type"], facts_unique=True
    )
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert found.count() == moves.count()
