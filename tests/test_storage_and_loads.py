"""Stored-table writes, feed loading and the run log on small rows built here.

Every account, feed line and amount below is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.audit import ERROR, STARTED, SUCCESS, RunLog, run_history
from ledgerlake.jobs import feeds as FJ
from ledgerlake.schemas import ACCOUNT_TURNOVER, MD_ACCOUNT_D, TableSpec
from ledgerlake.sources.feeds import MissingColumnsError, load_feed, read_feed
from ledgerlake.sources.report import export_report, import_report, read_report_lines
from ledgerlake.sources.tables import Warehouse

D = dt.date


@pytest.fixture()
def wh(spark):
    return Warehouse.fresh(spark, "test")


def _accounts(spark, rows):
    return spark.createDataFrame(rows, MD_ACCOUNT_D.schema)


def test_upsert_overwrites_only_supplied_columns(spark, wh):
    stored = _accounts(
        spark,
        [
            (D(2018, 1, 1), 1, D(2018, 12, 31), "n1", "А", 30, "643"),
            (D(2018, 1, 1), 2, D(2018, 12, 31), "n2", "П", 35, "840"),
        ],
    )
    wh.overwrite(MD_ACCOUNT_D, stored)
    update = spark.createDataFrame(
        [(D(2018, 1, 1), 1, None), (D(2018, 2, 1), 3, "А"), (None, 4, "А")],
        "data_actual_date date, account_rk long, char_type string",
    )
    assert wh.upsert(MD_ACCOUNT_D, update) == 2
    once = {r.account_rk: r for r in wh.read(MD_ACCOUNT_D).collect()}
    assert set(once) == {1, 2, 3}
    assert once[1].char_type is None and once[1].account_number == "n1" and once[1].currency_rk == 30
    assert once[2].char_type == "П"
    assert once[3].char_type == "А" and once[3].account_number is None
    wh.upsert(MD_ACCOUNT_D, update)
    twice = {r.account_rk: r for r in wh.read(MD_ACCOUNT_D).collect()}
    assert twice == once


def test_replace_slices_clears_slices_that_became_empty(spark, wh):
    spec = ACCOUNT_TURNOVER
    rows = [(1, 1, 1, 1, 1, D(2018, 1, d)) for d in (1, 2, 3)]
    df = spark.createDataFrame(rows, "account_rk long, credit_amount int, credit_amount_rub int, debet_amount int, debet_amount_rub int, on_date date")
    wh.replace_slices(spec, df, [D(2018, 1, d) for d in (1, 2, 3)])
    new = spark.createDataFrame([(2, 5, 5, 5, 5, D(2018, 1, 2))], df.schema)
    wh.replace_slices(spec, new, [D(2018, 1, 1), D(2018, 1, 2)])
    got = sorted((r.on_date, r.account_rk) for r in wh.read(spec).collect())
    assert got == [(D(2018, 1, 2), 2), (D(2018, 1, 3), 1)]


def test_overwrite_of_a_table_read_by_its_own_input(spark, wh):
    spec = TableSpec("rd.t", spark.createDataFrame([], "a long").schema)
    wh.overwrite(spec, spark.createDataFrame([(1,), (2,)], "a long"))
    wh.overwrite(spec, wh.read(spec).withColumn("a", F.col("a") * 10), reads_target=True)
    assert sorted(r.a for r in wh.read(spec).collect()) == [10, 20]


def test_csv_feed_binds_by_name_and_keeps_last_delivery(spark, wh, scratch):
    path = str(scratch / "accounts_feed")
    # Columns deliberately reordered and upper-cased; key (2018-01-01, 1) is delivered twice.
    lines = [
        "ACCOUNT_RK;CHAR_TYPE;DATA_ACTUAL_END_DATE;ACCOUNT_NUMBER;DATA_ACTUAL_DATE;CURRENCY_CODE;CURRENCY_RK",
        "1;А;2018-12-31;first;2018-01-01;643;30",
        "2;П;2018-12-31;other;2018-01-01;840;35",
        "1;П;2018-12-31;second;2018-01-01;643;30",
    ]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("overwrite").text(path)
    feed = read_feed(spark, path)
    result = load_feed(wh, RunLog(wh), FJ.ACCOUNT_FEED, feed)
    assert (result.rows_read, result.rows_written, result.rows_dropped) == (3, 2, 1)
    got = {r.account_rk: (r.account_number, r.char_type) for r in wh.read(MD_ACCOUNT_D).collect()}
    assert got == {1: ("second", "П"), 2: ("other", "П")}


def test_failed_load_is_logged_and_reraised(spark, wh):
    feed = spark.createDataFrame([(D(2018, 1, 1), 1)], "data_actual_date date, account_rk long")
    log = RunLog(wh)
    with pytest.raises(MissingColumnsError) as err:
        load_feed(wh, log, FJ.ACCOUNT_FEED, feed)
    assert "char_type" in str(err.value) and "currency_code" in str(err.value)
    events = [(r.status, r.rows_loaded) for r in log.events().orderBy("seq").collect()]
    assert events == [(STARTED, None), (ERROR, 0)]
    assert not wh.exists(MD_ACCOUNT_D)
    hist = run_history(log.events()).collect()
    assert [h.status for h in hist] == [ERROR]


def test_empty_reload_feed_leaves_table(spark, wh):
    postings = spark.createDataFrame(
        [(D(2018, 1, 1), 1, 2, 3.0, 3.0), (D(2018, 1, 1), 1, 2, 3.0, 3.0)],
        "oper_date date, credit_account_rk long, debet_account_rk long, credit_amount double, debet_amount double",
    )
    log = RunLog(wh)
    assert load_feed(wh, log, FJ.POSTING_FEED, postings).rows_written == 1
    assert load_feed(wh, log, FJ.POSTING_FEED, postings.limit(0)).rows_written == 0
    assert wh.read(FJ.POSTING_FEED.table).count() == 1
    statuses = [r.status for r in log.events().orderBy("seq").collect()]
    assert statuses == [STARTED, SUCCESS, STARTED, SUCCESS]


def test_report_round_trip_is_exact(spark, wh):
    df = spark.sql(
        "SELECT DATE'2018-01-01' AS d, 'x' AS s, CAST(0 AS DECIMAL(23,8)) AS a, "
        "CAST(123456789012345.12345678 AS DECIMAL(23,8)) AS b, CAST(NULL AS DECIMAL(23,8)) AS c"
    )
    path = f"{wh.root}/exports/r"
    export_report(df, path, ["s"])
    text = spark.read.text(path).collect()
    assert text[0].value == "d;s;a;b;c"
    assert text[1].value == "2018-01-01;x;0.00000000;123456789012345.12345678;"
    back = read_report_lines(spark, path, df.schema).collect()[0]
    assert back.line_no == 1 and back.a == 0 and str(back.b) == "123456789012345.12345678" and back.c is None
    with pytest.raises(MissingColumnsError):
        import_report(spark, path, spark.sql("SELECT 1 AS missing").schema)


def test_last_delivery_survives_many_file_splits(spark, wh, scratch):
    """A key delivered early and again late in one file keeps the late row even when the scan splits the file."""
    path = str(scratch / "split_feed")
    header = "DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;ACCOUNT_RK;ACCOUNT_NUMBER;CHAR_TYPE;CURRENCY_RK;CURRENCY_CODE"
    body = [f"2018-01-01;2018-12-31;{i};n{i};А;30;643" for i in range(2000)]
    body.append("2018-01-01;2018-12-31;7;late;П;30;643")
    text = "\n".join([header, *body]) + "\n"
    import os

    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "feed.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        feed = read_feed(spark, path)
        assert feed.rdd.getNumPartitions() > 5
        load_feed(wh, RunLog(wh), FJ.ACCOUNT_FEED, feed)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {r.account_rk: r for r in wh.read(MD_ACCOUNT_D).collect()}
    assert len(got) == 2000
    assert got[7].account_number == "late" and got[7].char_type == "П"


def test_latin1_feed_decodes(spark, wh, scratch):
    path = str(scratch / "latin1_feed")
    import os

    os.makedirs(path, exist_ok=True)
    # A made-up rate line whose code field carries a Latin-1 character.
    with open(os.path.join(path, "rates.csv"), "wb") as fh:
        fh.write("DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_RK;REDUCED_COURCE;CODE_ISO_NUM\n".encode("latin-1"))
        fh.write("2018-01-01;2018-01-31;35;57.5;é\n".encode("latin-1"))
    feed = read_feed(spark, path, encoding="ISO-8859-1")
    rows = feed.collect()
    assert rows[0]["code_iso_num"] == "é"
    assert rows[0]["reduced_cource"] == "57.5"
