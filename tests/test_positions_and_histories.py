"""Currency positions, subtotals of the trial balance, ranks and histories built from snapshots."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from ledgerlake.audit import RunLog, run_history
from ledgerlake.operators.history import load_snapshot, with_snapshot
from ledgerlake.operators.ranking import ranked
from ledgerlake.plans.reports import SHEET_LEVELS, balance_sheet, currency_position
from ledgerlake.schemas import F101_SCHEMA, TableSpec
from ledgerlake.sources.tables import Warehouse

DAY = dt.date(2018, 1, 1)
on = lambda n: DAY + dt.timedelta(days=n)
END = dt.date(9999, 12, 31)
HISTORY = "k long, since date, until date, name string, side string"


def test_history_follows_snapshots(spark):
    pick = random.Random(3)
    days = [on(0), on(30), on(31), on(90)]
    shown = [{k: (pick.choice(["a", "b", None]), pick.choice("xy")) for k in range(60) if pick.random() < 0.7} for _ in days]
    table = TableSpec("hist.named", spark.createDataFrame([], HISTORY).schema, key=("k", "since"))
    warehouse = Warehouse.fresh(spark, "history")
    log = RunLog(warehouse)

    def load(i, rows):
        given = spark.createDataFrame([(k, *v) for k, v in rows.items()], "k long, name string, side string")
        return load_snapshot(warehouse, log, table, given, days[i], "k", "since", "until")

    stored = lambda: sorted(map(tuple, warehouse.read(table).collect()), key=str)
    for i, rows in enumerate(shown):
        load(i, rows)
    expected = []
    for k in range(60):
        for i, rows in enumerate(shown):
            if k in rows and (i == 0 or shown[i - 1].get(k) != rows[k]):
                over = next((j for j in range(i + 1, len(days)) if shown[j].get(k) != rows[k]), None)
                expected.append((k, days[i], END if over is None else days[over] - dt.timedelta(days=1), *rows[k]))
    assert stored() == sorted(expected, key=str)
    assert load(3, shown[3]) == len(expected) and stored() == sorted(expected, key=str)
    load(3, shown[2])
    assert {r[0]: r[3:] for r in stored() if r[1] <= days[3] <= r[2]} == shown[2]
    assert not any(r[1] == days[3] for r in stored())


def test_an_empty_snapshot_closes_every_version(spark):
    one = spark.createDataFrame([(1, DAY, END, None, None)], HISTORY)
    none = spark.createDataFrame([], HISTORY)
    assert [r.until for r in with_snapshot(one, none, on(5), "k", "since", "until").collect()] == [on(4)]
    assert with_snapshot(none, none, on(5), "k", "since", "until").count() == 0
    # A row whose attributes are all null is still a row.
    assert with_snapshot(one, one, on(5), "k", "since", "until").collect() == one.collect()


def test_ranks_count_the_larger_rows(spark):
    pick = random.Random(5)
    rows = [(pick.choice("ab"), Decimal(pick.choice([7, 7, pick.randrange(-50, 900)]))) for _ in range(1500)]
    df = spark.createDataFrame(rows, "g string, v decimal(20,2)")
    for bands in (2, 40):
        got = Counter(tuple(r) for r in ranked(df, "g", "v", bands=bands).select("g", "v", "rank").collect())
        assert got == Counter((g, v, 1 + sum(h == g and w > v for h, w in rows)) for g, v in rows)
    assert ranked(df.limit(0), "g", "v").count() == 0


def test_position_per_currency_and_its_revaluation(spark):
    accounts = spark.createDataFrame(
        [(1, DAY, on(9), "А", 35, "840"), (2, DAY, on(9), "П", 35, "840"), (3, DAY, on(9), "А", 30, "810"), (4, DAY, on(9), "A", 36, None), (1, on(3), on(3), "П", 35, "840")],
        "account_rk long, data_actual_date date, data_actual_end_date date, char_type string, currency_rk long, currency_code string",
    )
    rates = spark.createDataFrame([(35, DAY, on(0), 60.5), (35, on(1), on(1), 58.25), (35, on(3), on(9), 70.0)], "currency_rk long, data_actual_date date, data_actual_end_date date, reduced_cource double")
    huge = Decimal("400000000000000.00000003")
    held = [(on(0), 1, huge), (on(0), 2, Decimal(1)), (on(1), 1, Decimal(5)), (on(3), 1, Decimal(2)), (on(3), 3, Decimal(9)), (on(3), 4, Decimal(9)), (on(3), 8, Decimal(9)), (on(20), 1, Decimal(1)), (on(1), 2, None)]
    balances = spark.createDataFrame(held, "on_date date, account_rk long, balance_out decimal(23,8)")
    got = {(r.on_date, r.currency_rk): tuple(r)[2:] for r in currency_position(balances, accounts, rates, DAY, on(20)).collect()}
    first = huge - 1
    assert got == {
        (on(0), 35): (huge, 1, first, Decimal("60.5"), Decimal("24199999999999939.50000182"), None),
        (on(1), 35): (5, 0, 5, Decimal("58.25"), Decimal("291.25"), Decimal("-899999999999997.75000007")),
        (on(3), 35): (0, 2, -2, 70, -140, None),
        (on(3), 36): (0, 0, 0, None, None, None),
    }
    assert currency_position(balances.limit(0), accounts, rates, DAY, on(20)).count() == 0


def test_subtotals_add_up_along_the_chart(spark):
    row = lambda chapter, account, side, amount: (DAY, on(30), chapter, account, side, *[Decimal(amount)] * 12)
    report = [row("А", "10101", "А", 1), row("А", "10102", "А", 2), row("А", "10201", "А", 4), row("А", "20101", "П", 8), row(None, "99999", "А", 16), row(None, None, "А", 32)]
    chart = spark.createDataFrame(
        [(10101, DAY, None, 1, 101), (10101, on(40), None, 7, 777), (10102, DAY, on(30), 1, 101), (10201, DAY, None, 1, 102), (20101, DAY, None, 2, 201)],
        "ledger_account int, start_date date, end_date date, section_number int, ledger1_account int",
    )
    got = {tuple(r)[1:7]: r.turn_cre_total for r in balance_sheet(spark.createDataFrame(report, F101_SCHEMA), chart).collect()}
    side = {k[:5]: v for k, v in got.items() if k[5] == "А"}
    assert side == {
        ("total", None, None, None, None): 55, ("chapter", "А", None, None, None): 7, ("chapter", None, None, None, None): 48,
        ("section", "А", 1, None, None): 7, ("section", None, None, None, None): 48,
        ("ledger1_account", "А", 1, 101, None): 3, ("ledger1_account", "А", 1, 102, None): 4, ("ledger1_account", None, None, None, None): 48,
        ("ledger_account", "А", 1, 101, "10101"): 1, ("ledger_account", "А", 1, 101, "10102"): 2, ("ledger_account", "А", 1, 102, "10201"): 4,
        ("ledger_account", None, None, None, "99999"): 16, ("ledger_account", None, None, None, None): 32,
    }
    assert [v for k, v in got.items() if k[5] == "П"] == [8] * len(SHEET_LEVELS)


def test_a_compacted_run_log_keeps_its_history(spark):
    log = RunLog(Warehouse.fresh(spark, "compacted-log"))
    for rows in (3, None):
        log.run("load", lambda rows=rows: rows)
    before = run_history(log.events()).collect()
    assert len(log.events().inputFiles()) > 1
    assert log.compact() == 4 and len(log.events().inputFiles()) == 1
    assert run_history(log.events()).collect() == before
    log.run("load", lambda: 5)
    assert [r.rows_loaded for r in run_history(log.events()).collect()] == [5, None, 3]
