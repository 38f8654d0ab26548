"""Turnover of postings that seldom repeat: the same rows with less moved between tasks."""

from __future__ import annotations

import datetime as dt
import random

from conftest import data_dir
from pyspark.sql import functions as F

from ledgerlake.jobs.inputs import Feeds
from ledgerlake.operators.dedup import distinct_rare_repeats
from ledgerlake.plans import ledger as L
from ledgerlake.schemas import FT_POSTING_F


def test_planted_repeats_collapse_whatever_the_size_of_the_filter(spark):
    """Made-up rows with nulls, some of them three times; the smallest filter takes nearly every row for a repeat."""
    pick = random.Random(6)
    rows = [(dt.date(2018, 1, 1 + i % 9), i % 7, i % 5, pick.choice([None, i / 8]), 1.0) for i in range(600)]
    df = spark.createDataFrame(rows + rows[:80] * 2, FT_POSTING_F.schema).repartition(5)
    want = sorted(map(str, set(rows)))
    for size in (0, 1 << 19):
        assert sorted(str(tuple(r)) for r in distinct_rare_repeats(df, size).collect()) == want
    assert distinct_rare_repeats(df.limit(0), 64).count() == 0


def test_less_is_shuffled_and_turnover_is_equal(spark):
    feeds = Feeds(spark, data_dir("sf0.01"))

    def run(filter_from):
        moved = lambda: sum(e.totalShuffleWrite() for e in list(spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(spark._jsc.sc().statusStore().executorList(True))))
        before = moved()
        rows = sorted(map(str, L.daily_turnover(feeds.postings, feeds.accounts, feeds.rates, "2018-01-01", "2018-03-31", filter_from).collect()))
        return rows, moved() - before

    whole, filtered = run(1 << 50), run(0)
    assert filtered[0] == whole[0] and 0 < filtered[1] < whole[1]
