"""Balances after late postings: moved by the difference, equal to a full recomputation."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerlake.jobs.ledger import MonthEnd
from ledgerlake.plans import ledger as L
from ledgerlake.schemas import ACCOUNT_BALANCE, FT_BALANCE_F, FT_POSTING_F, MD_ACCOUNT_D, MD_EXCHANGE_RATE_D
from ledgerlake.sources.tables import Warehouse

D = lambda d: dt.date(2018, 1, d)


class MadeUpFeeds:
    """Twelve made-up accounts: with gaps, a change of side, an unknown side, and one that opens late."""

    def __init__(self, spark):
        spans = {k: [(1, 20, "А")] for k in range(6)}
        spans |= {6: [(1, 5, "П"), (9, 20, "П")], 7: [(1, 8, "А"), (9, 20, "П")], 8: [(1, 6, "А"), (7, 8, "A"), (9, 20, "А")], 9: [(1, 20, "A")], 10: [(12, 20, "П")]}
        rows = [(D(a), k, D(b), "n", side, 30 + k % 2, "x") for k, parts in spans.items() for a, b, side in parts]
        self.accounts = spark.createDataFrame(rows, MD_ACCOUNT_D.schema)
        self.rates = spark.createDataFrame([(D(1), 31, D(20), 3.333, "x")], MD_EXCHANGE_RATE_D.schema)
        self.balances = spark.createDataFrame([(dt.date(2017, 12, 31), k, 30, 100.0 * k) for k in range(9)], FT_BALANCE_F.schema)
        pick = random.Random(4)
        made = [(D(pick.randrange(1, 21)), pick.randrange(12), pick.randrange(12), pick.randrange(99) / 4, pick.randrange(99) / 4) for _ in range(300)]
        self.postings = spark.createDataFrame(made, FT_POSTING_F.schema)


def test_later_balances_move_by_the_difference(spark):
    feeds = MadeUpFeeds(spark)
    late = [D(4), D(10)]
    job = MonthEnd(feeds, Warehouse.fresh(spark, "late"))
    job.seed("2017-12-31")
    job.turnover(D(1), D(20), postings=feeds.postings.filter(~F.col("oper_date").isin(late)))
    job.balances(D(1), D(20))
    rows = lambda: sorted(map(str, job.stored(ACCOUNT_BALANCE).select(*L.BALANCE_COLUMNS).collect()))
    early = rows()
    job.recompute_after_late_postings(late, D(20))
    moved = rows()
    job.balances(D(1), D(20))
    assert moved == rows() != early
