"""Writes that leave the rest of a table alone, breaks between two steps, and awkward texts in files.

Every row below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from dataclasses import replace

import pytest

from ledgerlake.audit import RunLog
from ledgerlake.jobs import feeds as FJ
from ledgerlake.schemas import DEAL_INFO, FT_POSTING_F, MD_ACCOUNT_D
from ledgerlake.sources.feeds import BrokenRulesError, load_feed, read_feed
from ledgerlake.sources.report import export_report, import_report
from ledgerlake.sources.tables import Warehouse

DAY = dt.date(2018, 1, 1)


@pytest.fixture()
def wh(spark):
    return Warehouse.fresh(spark, "partial")


def files(wh, spec):
    found = glob.glob(f"{wh.location(spec).removeprefix('file:')}/**/*.parquet", recursive=True)
    return {f: os.stat(f).st_mtime_ns for f in found}


def accounts(spark, keys, number):
    return spark.createDataFrame([(DAY, k, DAY, number, "А", 30, "643") for k in keys], MD_ACCOUNT_D.schema)


def test_an_update_of_one_key_leaves_all_other_files(spark, wh):
    wh.upsert(MD_ACCOUNT_D, accounts(spark, range(500), "old"))
    before = files(wh, MD_ACCOUNT_D)
    assert wh.upsert(MD_ACCOUNT_D, accounts(spark, [7], "new")) == 1
    after = files(wh, MD_ACCOUNT_D)
    bucket = {os.path.dirname(f) for f in before.items() ^ after.items() for f in [f[0]]}
    assert len(bucket) == 1 and len({os.path.dirname(f) for f in before}) == 32
    assert {r.account_rk: r.account_number for r in wh.read(MD_ACCOUNT_D).collect()} == {k: "new" if k == 7 else "old" for k in range(500)}
    assert wh.upsert(MD_ACCOUNT_D, accounts(spark, [], "none")) == 0 and files(wh, MD_ACCOUNT_D) == after


def test_another_number_of_buckets_deals_the_table_anew(spark, wh):
    wh.upsert(MD_ACCOUNT_D, accounts(spark, range(50), "old"))
    more = replace(MD_ACCOUNT_D, buckets=5)
    wh.upsert(more, accounts(spark, [3], "new"))
    wh.upsert(more, accounts(spark, [4, 90], "new"))
    assert {r.account_rk for r in wh.read(more).collect() if r.account_number == "new"} == {3, 4, 90}
    assert wh.read(more).count() == 51


class StoppingWarehouse(Warehouse):
    def publish(self, staged):
        raise RuntimeError("stopped before publishing")


def postings(spark, amounts, account=2):
    return spark.createDataFrame([(DAY, 1, account, a, a) for a in amounts], FT_POSTING_F.schema)


def test_a_reload_that_breaks_off_or_is_refused_leaves_the_old_table(spark, wh):
    log, guarded = RunLog(wh), replace(FJ.POSTING_FEED, guarded=True)
    held = lambda: sorted(r.debet_amount for r in wh.read(FT_POSTING_F).collect())
    load_feed(wh, log, guarded, postings(spark, [1.0, 2.0, 2.0]))
    with pytest.raises(RuntimeError, match="stopped"):
        load_feed(StoppingWarehouse(spark, wh.root), log, guarded, postings(spark, [3.0]))
    assert held() == [1.0, 2.0]
    with pytest.raises(BrokenRulesError, match="debet_account_rk: 1"):
        load_feed(wh, log, guarded, postings(spark, [4.0]).union(postings(spark, [5.0], None)))
    assert held() == [1.0, 2.0]
    load_feed(wh, log, guarded, postings(spark, [6.0]))
    assert held() == [6.0]
    assert [r.status for r in log.events().orderBy("event_time", "seq").collect()][1::2] == ["SUCCESS", "ERROR", "ERROR", "SUCCESS"]


def test_a_delivery_with_a_null_key_is_refused_whole(spark, wh):
    guarded = replace(FJ.ACCOUNT_FEED, guarded=True)
    feed = accounts(spark, [1], "n").union(accounts(spark, [None], "n")).selectExpr("*", "1L as feed_row")
    with pytest.raises(BrokenRulesError, match="not_null account_rk: 1"):
        load_feed(wh, RunLog(wh), guarded, feed)
    assert not wh.exists(MD_ACCOUNT_D)


TEXTS = ['q"x', '"', '""', 'a;b,c', "two\nlines", 'all "of;\r\nit",\\', "\\", "\\\"", " outer ", "é\n\n", None]


def test_awkward_texts_survive_load_export_and_import(spark, wh, tmp_path):
    quote = lambda t: "" if t is None else '"' + t.replace('"', '""') + '"'
    lines = ["DEAL_RK,EFFECTIVE_FROM_DATE,DEAL_NAME", *(f"{i},2018-01-01,{quote(t)}" for i, t in enumerate(TEXTS)), '1,2018-01-01,"later\n1"']
    (tmp_path / "deals.csv").write_bytes("\n".join(lines).encode())
    load_feed(wh, RunLog(wh), FJ.DEAL_FEED, read_feed(spark, str(tmp_path / "deals.csv"), sep=","))
    want = dict(enumerate(TEXTS)) | {1: "later\n1"}
    stored = wh.read(DEAL_INFO)
    assert {r.deal_rk: r.deal_name for r in stored.collect()} == want
    export_report(stored, str(tmp_path / "out"), ["deal_rk"])
    back = import_report(spark, str(tmp_path / "out"), DEAL_INFO.schema)
    assert {r.deal_rk: r.deal_name for r in back.collect()} == want


def test_files_without_broken_lines_stay_splittable(spark, tmp_path):
    (tmp_path / "plain.csv").write_text('a;b\n1;"x ""y"""\n2;z\n')
    feed = read_feed(spark, str(tmp_path / "plain.csv"))
    assert [(r.a, r.b) for r in feed.collect()] == [("1", 'x "y"'), ("2", "z")]
