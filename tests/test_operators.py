"""Operators checked against brute-force Python on small rows built here, odd rows included.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random

from ledgerlake.functions.codes import normalize_currency_code, parse_date
from ledgerlake.operators import quality as Q
from ledgerlake.operators.dedup import as_loaded, keep_first, keep_last

D = dt.date
BAL_SCHEMA = "account_rk long, effective_date date, account_in_sum double, account_out_sum double"


def test_overlapping_pairs_equal_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for key in range(30):
        starts = sorted(rnd.sample(range(0, 60), rnd.randint(1, 6)))
        for s in starts:
            e = s + rnd.randint(-2, 15)
            rows.append((key, D(2018, 1, 1) + dt.timedelta(days=s), D(2018, 1, 1) + dt.timedelta(days=e)))
    rows.append((99, D(2018, 1, 1), None))
    df = spark.createDataFrame(rows, "k long, s date, e date")
    got = {(r.k, r.first_from, r.second_from) for r in Q.overlapping_pairs(df, "k", "s", "e").collect()}
    want = set()
    for (k1, s1, e1), (k2, s2, e2) in itertools.combinations(rows, 2):
        if k1 != k2 or e1 is None or e2 is None or s1 > e1 or s2 > e2:
            continue
        if max(s1, s2) <= min(e1, e2):
            want.add((k1, min(s1, s2), max(s1, s2)))
    assert got == want


def test_not_in_follows_sql_null_rules(spark):
    values = spark.createDataFrame([(1,), (2,), (None,)], "v long")
    src = spark.createDataFrame([(1,)], "s long")
    assert {r.v for r in Q.not_in(values, "v", src, "s").collect()} == {2}
    with_null = spark.createDataFrame([(1,), (None,)], "s long")
    assert Q.not_in(values, "v", with_null, "s").count() == 0
    empty = spark.createDataFrame([], "s long")
    assert {r.v for r in Q.not_in(values, "v", empty, "s").collect()} == {1, 2, None}


def test_active_days_equal_brute_force(spark):
    rnd = random.Random(3)
    lo, hi = D(2018, 1, 1), D(2018, 3, 31)
    rows = []
    for key in range(25):
        for _ in range(rnd.randint(1, 4)):
            s = D(2017, 12, 1) + dt.timedelta(days=rnd.randint(0, 150))
            rows.append((key, s, s + dt.timedelta(days=rnd.randint(-3, 40))))
    df = spark.createDataFrame(rows, "k long, s date, e date")
    got = {r.k: r for r in Q.active_days(df, "k", "s", "e", lo, hi).collect()}
    for key in range(25):
        days = {
            d
            for (k, s, e) in rows
            if k == key
            for d in (s + dt.timedelta(days=i) for i in range((e - s).days + 1))
            if lo <= d <= hi
        }
        r = got[key]
        assert r.active_days == len(days)
        if days:
            assert (r.first_active_date, r.last_active_date) == (min(days), max(days))
            assert r.gap_days == (max(days) - min(days)).days + 1 - len(days)
        else:
            assert r.first_active_date is None and r.gap_days is None


def test_keep_last_and_first_choose_by_order_column(spark):
    df = spark.createDataFrame(
        [(1, "a", 1), (1, "b", 3), (1, "c", 2), (2, "x", 5), (None, "n1", 6), (None, "n2", 7)],
        "k long, v string, feed_row long",
    ).repartition(3)
    last = {r.k: r.v for r in keep_last(df, ["k"]).collect()}
    assert last == {1: "b", 2: "x", None: "n2"}
    first = {r.k: r.v for r in keep_first(df, ["k"], ["feed_row"]).collect()}
    assert first == {1: "a", 2: "x", None: "n1"}
    loaded = {r.k for r in as_loaded(df, ["k"]).collect()}
    assert loaded == {1, 2}


def test_currency_codes_normalise_idempotently(spark):
    df = spark.createDataFrame([("840",), ("036",), ("840.0",), (" 36 ",), ("",), (None,)], "c string")
    once = [r.n for r in df.select(normalize_currency_code("c").alias("n")).collect()]
    assert once == ["840", "36", "840", "36", "", ""]
    twice = df.select(normalize_currency_code(normalize_currency_code("c")).alias("n")).collect()
    assert [r.n for r in twice] == once


def test_feed_dates_parse_with_and_without_zeros(spark):
    df = spark.createDataFrame([("31.12.2017",), ("5.1.2018",), ("05.01.2018",), ("7-2-2018",), (None,)], "t string")
    got = [r.d for r in df.select(parse_date("t").alias("d")).collect()]
    assert got == [D(2017, 12, 31), D(2018, 1, 5), D(2018, 1, 5), D(2018, 2, 7), None]


def test_bad_feed_date_fails(spark):
    import pytest

    df = spark.createDataFrame([("31.02.2018",)], "t string")
    with pytest.raises(Exception):
        df.select(parse_date("t")).collect()


def test_key_violations_count_surplus_and_nulls(spark):
    df = spark.createDataFrame(
        [(1, D(2018, 1, 1)), (1, D(2018, 1, 1)), (1, D(2018, 1, 1)), (2, None), (2, None), (3, D(2018, 1, 1))],
        "k long, d date",
    )
    r = Q.key_violations(df, ["k", "d"], "t").collect()[0]
    assert (r.repeated_keys, r.surplus_rows, r.null_key_rows) == (2, 3, 2)


def test_every_fact_of_a_hot_key_gets_the_latest_valid_version(spark):
    from ledgerlake.functions.temporal import attach_valid_version

    versions = spark.createDataFrame(
        [(1, D(2018, 1, 1), D(2018, 12, 31), "a"), (1, D(2018, 2, 1), D(2018, 2, 10), "b"), (2, D(2018, 1, 1), D(2018, 1, 1), "c")],
        "k long, s date, e date, attr string",
    )
    # Account 1 on 2018-02-05 is hot: 200 facts.
    facts = spark.createDataFrame(
        [(1, D(2018, 2, 5), i) for i in range(200)] + [(1, D(2018, 3, 1), 1), (2, D(2018, 1, 1), 2), (3, D(2018, 1, 1), 3)],
        "k long, d date, n long",
    )
    joined = attach_valid_version(facts, versions, "k", "d", "k", "s", "e", ["attr"])
    got = {(r.k, r.d): r.attr for r in joined.collect()}
    assert got == {(1, D(2018, 2, 5)): "b", (1, D(2018, 3, 1)): "a", (2, D(2018, 1, 1)): "c", (3, D(2018, 1, 1)): None}
    assert joined.count() == 203
