"""Inputs of the standard jobs: the delivered feeds of a source folder.

Each keyed feed is taken "as loaded": per key, the row of the latest
delivery. Postings are kept raw; the marts collapse identical rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.dedup import as_loaded
from ledgerlake.schemas import (
    DEAL_INFO,
    FT_BALANCE_F,
    MD_ACCOUNT_D,
    MD_EXCHANGE_RATE_D,
    MD_LEDGER_ACCOUNT_S,
    PRODUCT,
)
from ledgerlake.sources.tables import SourceTables

# Business calendar of the bundled feeds: the opening snapshot, the first
# quarter of 2018 and the report date of January's Form 101.
SNAPSHOT_DATE = "2017-12-31"
PERIOD_START = "2018-01-01"
PERIOD_END = "2018-03-31"
JANUARY_END = "2018-01-31"
REPORT_DATE = "2018-02-01"
QUARTER_REPORT_DATES = ("2018-02-01", "2018-03-01", "2018-04-01")
MONTH_END_SNAPSHOTS = ("2018-01-31", "2018-02-28")
QUARTER_MONTH_ENDS = ("2018-01-31", "2018-02-28", "2018-03-31")


class Feeds:
    """Raw and loaded views of the feeds in ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source = SourceTables(spark, source_dir)

    def raw(self, name: str) -> DataFrame:
        return self.source.read(name)

    @cached_property
    def postings(self) -> DataFrame:
        return self.raw("ft_posting_f")

    @property
    def balances(self) -> DataFrame:
        return as_loaded(self.raw("ft_balance_f"), FT_BALANCE_F.key)

    @property
    def accounts(self) -> DataFrame:
        return as_loaded(self.raw("md_account_d"), MD_ACCOUNT_D.key)

    @cached_property
    def rates(self) -> DataFrame:
        return as_loaded(self.raw("md_exchange_rate_d"), MD_EXCHANGE_RATE_D.key)

    @property
    def ledger(self) -> DataFrame:
        return as_loaded(self.raw("md_ledger_account_s"), MD_LEDGER_ACCOUNT_S.key)

    @property
    def deals(self) -> DataFrame:
        return as_loaded(self.raw("deal_info"), DEAL_INFO.key)

    @property
    def products(self) -> DataFrame:
        return as_loaded(self.raw("product"), PRODUCT.key)
