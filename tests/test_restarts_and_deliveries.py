"""Jobs that stop half-way, deliveries as text, and reports over part of a period."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_dir

from ledgerlake.audit import RunLog
from ledgerlake.functions.codes import normalize_currency_code, parse_date
from ledgerlake.jobs import ledger
from ledgerlake.schemas import DEAL_INFO, MD_ACCOUNT_D
from ledgerlake.sources.feeds import FeedSpec, load_text_feed
from ledgerlake.sources.report import export_report
from ledgerlake.sources.tables import Warehouse


def test_a_long_error_is_stored_whole(spark):
    log = RunLog(Warehouse.fresh(spark, "long-error"))

    def step():
        raise ValueError("x" * 9000)

    with pytest.raises(ValueError):
        log.run("P", step)
    assert log.events().where("status = 'ERROR'").first().error_message == "ValueError: " + "x" * 9000


def test_reports_of_february_continue_january(spark):
    source = data_dir("sf0.001")
    quarter = ledger.ledger_daily_balances(spark, source).where("on_date between '2018-02-01' and '2018-02-28'")
    february = ledger.ledger_daily_balances(spark, source, "2018-02-01", "2018-02-28")
    assert february.count() > 0
    assert sorted(map(str, quarter.collect())) == sorted(map(str, february.collect()))


def test_text_deliveries_load_by_their_spec(spark, tmp_path):
    # Made-up deliveries: one UTF-8 with semicolons, one Windows-1252 with commas.
    accounts = tmp_path / "accounts.csv"
    accounts.write_text("DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;ACCOUNT_RK;ACCOUNT_NUMBER;CHAR_TYPE\n2018-01-01 00:00:00;2018-12-31;7;40701810000000000007;А\n", encoding="utf-8")
    deals = tmp_path / "deals.csv"
    deals.write_bytes("deal_rk,effective_from_date,deal_name,deal_sum\n5,2018-01-01,“Loan” – 5 €,NaN\n".encode("cp1252"))
    wh = Warehouse.fresh(spark, "text-feeds")
    log = RunLog(wh)
    load_text_feed(wh, log, FeedSpec(MD_ACCOUNT_D, "accounts"), str(accounts))
    load_text_feed(wh, log, FeedSpec(DEAL_INFO, "deals", sep=",", encoding="cp1252"), str(deals))
    row = wh.read(MD_ACCOUNT_D).first()
    assert (row.account_rk, row.data_actual_date, row.char_type) == (7, dt.date(2018, 1, 1), "А")
    deal = wh.read(DEAL_INFO).first()
    assert (deal.deal_name, deal.deal_sum) == ("“Loan” – 5 €", None)


def test_codes_lose_their_fraction_and_dates_their_time(spark):
    df = spark.createDataFrame([("840.7", "2018-01-02 13:45:00"), ("-036", "02.01.2018"), (None, None)], "c string, d string")
    got = df.select(normalize_currency_code("c"), parse_date("d")).collect()
    assert [tuple(r) for r in got] == [("840", dt.date(2018, 1, 2)), ("36", dt.date(2018, 1, 2)), ("", None)]


def test_export_keeps_outer_spaces(spark, tmp_path):
    export_report(spark.createDataFrame([(" x ",)], "chapter string"), str(tmp_path / "out"), ["chapter"])
    assert spark.read.text(str(tmp_path / "out")).where("value like '%x%'").first().value == " x "


def test_an_unreadable_table_stops_an_upsert(spark):
    wh = Warehouse.fresh(spark, "unreadable")
    row = spark.createDataFrame([(1, dt.date(2018, 1, 1))], "account_rk long, data_actual_date date")
    wh.upsert(MD_ACCOUNT_D, row)
    whole = wh.path
    wh.path = lambda spec: f"{whole(spec)}/[" if spec is MD_ACCOUNT_D else whole(spec)
    wh.exists = lambda spec: True
    with pytest.raises(Exception):
        wh.upsert(MD_ACCOUNT_D, row)
    del wh.path, wh.exists
    assert wh.read(MD_ACCOUNT_D).count() == 1
