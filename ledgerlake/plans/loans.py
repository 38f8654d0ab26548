"""Loan-holiday mart and its reconciliation diagnostics.

The mart holds one row per deal version with the deal's payment holiday
(matched on deal and equal version start date) and product name (matched on
product and the deal version's start date). Its effective dates come from
the holiday, so a deal version without holiday keeps null dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import MONEY_WIDE, to_money
from ledgerlake.functions.temporal import DateLike, lit_date
from ledgerlake.operators.dedup import keep_first
from ledgerlake.operators.quality import duplicate_keys, not_in, period_profile
from ledgerlake.operators.ranking import ranked
from ledgerlake.schemas import LOAN_HOLIDAY_INFO_COLUMNS

DEAL_KEY = ["deal_rk", "effective_from_date"]
PRODUCT_KEY = ["product_rk", "effective_from_date"]
HOLIDAY_COLUMNS = [
    "loan_holiday_type_cd",
    "loan_holiday_start_date",
    "loan_holiday_finish_date",
    "loan_holiday_fact_finish_date",
    "loan_holiday_finish_flg",
    "loan_holiday_last_possible_date",
]
MART_NAME = "dm.loan_holiday_info"
SOURCE_NAMES = {"deals": "rd.deal_info", "holidays": "rd.loan_holiday", "products": "rd.product"}


def first_delivered(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the first delivered (smallest ``feed_row``), all columns kept."""
    return keep_first(df, keys, ["feed_row"])


def one_holiday_per_version(holidays: DataFrame) -> DataFrame:
    """One holiday per ``(deal_rk, effective_from_date)``: the first by the remaining columns."""
    return keep_first(holidays, DEAL_KEY)


def loan_holiday_mart(deals: DataFrame, holidays: DataFrame, products: DataFrame) -> DataFrame:
    """The 19-column mart from one row per deal version, holiday version and product version.

    Callers pass inputs already reduced to one row per key; the joins are
    equi joins on full keys, so they shuffle on unique keys and cannot skew.
    """
    d = deals.select(
        "deal_rk",
        F.col("effective_from_date").alias("_deal_from"),
        "agreement_rk",
        "client_rk",
        "department_rk",
        "product_rk",
        "deal_type_cd",
        "deal_start_date",
        "deal_name",
        F.col("deal_num").alias("deal_number"),
        "deal_sum",
    )
    h = holidays.select(
        "deal_rk", F.col("effective_from_date").alias("_hol_from"), "effective_from_date", "effective_to_date", *HOLIDAY_COLUMNS
    )
    p = products.select(
        F.col("product_rk").alias("_p_rk"), F.col("effective_from_date").alias("_p_from"), "product_name"
    )
    joined = d.join(h, (d["deal_rk"] == h["deal_rk"]) & (F.col("_deal_from") == F.col("_hol_from")), "left").drop(h["deal_rk"])
    joined = joined.join(p, (F.col("product_rk") == F.col("_p_rk")) & (F.col("_deal_from") == F.col("_p_from")), "left")
    return joined.select(*LOAN_HOLIDAY_INFO_COLUMNS)


def mart_period_profile(mart: DataFrame, deals: DataFrame, holidays: DataFrame, products: DataFrame) -> DataFrame:
    """Row counts per start and end date of the mart and each raw source."""
    cols = ["effective_from_date", "effective_to_date"]
    return (
        period_profile(mart, MART_NAME, cols)
        .unionByName(period_profile(deals, SOURCE_NAMES["deals"], cols))
        .unionByName(period_profile(holidays, SOURCE_NAMES["holidays"], cols))
        .unionByName(period_profile(products, SOURCE_NAMES["products"], cols))
    )


def mart_missing_periods(mart: DataFrame, deals: DataFrame, holidays: DataFrame) -> DataFrame:
    """Mart start dates absent from each source, with ``NOT IN`` semantics."""
    out = None
    for name, src in ((SOURCE_NAMES["deals"], deals), (SOURCE_NAMES["holidays"], holidays)):
        part = not_in(mart, "effective_from_date", src, "effective_from_date").select(
            F.lit(name).alias("source_table"), "effective_from_date"
        )
        out = part if out is None else out.unionByName(part)
    return out


def source_period_gaps(deals: DataFrame, holidays: DataFrame) -> DataFrame:
    """Version start dates in one loan source but not the other, with row counts."""
    d = deals.groupBy("effective_from_date").agg(F.count(F.lit(1)).alias("deal_rows"))
    h = holidays.groupBy("effective_from_date").agg(F.count(F.lit(1)).alias("holiday_rows"))
    both = d.join(h, "effective_from_date", "full_outer").select(
        "effective_from_date",
        F.coalesce("deal_rows", F.lit(0).cast("long")).alias("deal_rows"),
        F.coalesce("holiday_rows", F.lit(0).cast("long")).alias("holiday_rows"),
    )
    gaps = both.filter((F.col("deal_rows") == 0) | (F.col("holiday_rows") == 0))
    return gaps.select(
        "effective_from_date",
        F.when(F.col("holiday_rows") == 0, F.lit("deal_info")).otherwise(F.lit("loan_holiday")).alias("present_in"),
        "deal_rows",
        "holiday_rows",
    )


def mart_orphan_products(mart: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct ``(product_rk, product_name)`` of the mart whose product the product table lacks."""
    missing = not_in(mart, "product_rk", products, "product_rk")
    pairs = mart.select("product_rk", "product_name").distinct()
    return pairs.join(missing, pairs["product_rk"].eqNullSafe(missing["product_rk"]), "left_semi")


def loan_duplicate_keys(deals: DataFrame, holidays: DataFrame, products: DataFrame) -> DataFrame:
    """Repeated version keys of the three loan sources with their row counts."""
    def part(df, name, rk):
        return duplicate_keys(df, [rk, "effective_from_date"]).select(
            F.lit(name).alias("table_name"), F.col(rk).alias("key_rk"), "effective_from_date", "row_count"
        )

    return (
        part(deals, SOURCE_NAMES["deals"], "deal_rk")
        .unionByName(part(holidays, SOURCE_NAMES["holidays"], "deal_rk"))
        .unionByName(part(products, SOURCE_NAMES["products"], "product_rk"))
    )


def valid_on_dates(versions: DataFrame, dates: Sequence[DateLike]) -> DataFrame:
    """Each version once for every one of ``dates``, as ``report_date``, on which it is valid."""
    days = F.filter(F.array(*map(lit_date, dates)), lambda d: d.between(F.col("effective_from_date"), F.col("effective_to_date")))
    return versions.withColumn("report_date", F.explode(days))


def _latest(*columns: str) -> F.Column:
    return F.max_by(F.struct(*columns), F.col("effective_from_date"))


def client_exposure(deals: DataFrame, clients: DataFrame, dates: Sequence[DateLike]) -> DataFrame:
    """What each client has borrowed on each of ``dates``, its share of all loans and its rank.

    Deals and clients count by the version valid on the date, of several the
    latest; deals without a client form a group of their own. Clients with
    equal sums share a rank. ``share`` is null where nothing is lent at all.
    """
    held = valid_on_dates(deals, dates).groupBy("deal_rk", "report_date").agg(_latest("client_rk", "deal_sum").alias("_deal"))
    names = valid_on_dates(clients, dates).groupBy("client_rk", "report_date").agg(_latest("client_name", "client_type_cd").alias("_client"))
    lent = (
        held.select("report_date", "_deal.*").groupBy("report_date", "client_rk")
        .agg(F.count(F.lit(1)).alias("deals"), F.coalesce(F.sum(to_money("deal_sum")), F.lit(0)).cast(MONEY_WIDE).alias("deal_sum"))
    )
    # One row per date.
    totals = lent.groupBy("report_date").agg(F.sum(F.col("deal_sum").cast("decimal(28,8)")).alias("_total"))
    share = F.try_divide(F.col("deal_sum").cast("double"), F.col("_total").cast("double"))
    return (
        ranked(lent, "report_date", "deal_sum").join(F.broadcast(totals), "report_date").join(names, ["report_date", "client_rk"], "left")
        .select("report_date", "client_rk", "_client.*", "deals", "deal_sum", share.alias("share"), "rank")
    )


def holiday_portfolio(deals: DataFrame, holidays: DataFrame, products: DataFrame, dates: Sequence[DateLike]) -> DataFrame:
    """Deals and money per product on each of ``dates``, in all and on payment holiday.

    Deals and products count by the version valid on the date, of several the
    latest. A deal is on holiday while any valid holiday row covers the date,
    up to its actual finish or, while it runs, its planned one.
    """
    valid_on = lambda df: valid_on_dates(df, dates)
    held = valid_on(deals).groupBy("deal_rk", "report_date").agg(_latest("product_rk", "deal_sum").alias("_deal"))
    names = valid_on(products).groupBy("product_rk", "report_date").agg(_latest("product_name")["product_name"].alias("product_name"))
    finish = F.coalesce("loan_holiday_fact_finish_date", "loan_holiday_finish_date")
    paused = valid_on(holidays).filter(F.col("report_date").between(F.col("loan_holiday_start_date"), finish)).select("deal_rk", "report_date").distinct()
    lent = to_money("deal_sum")
    total = lambda amount, name: F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_WIDE).alias(name)
    return (
        held.join(paused.withColumn("_paused", F.lit(True)), ["deal_rk", "report_date"], "left")
        .select("report_date", "_deal.*", "_paused")
        .groupBy("report_date", "product_rk")
        .agg(
            F.count(F.lit(1)).alias("deals"), total(lent, "deal_sum"),
            F.count("_paused").alias("holiday_deals"), total(F.when(F.col("_paused"), lent), "holiday_sum"),
        )
        .join(names, ["report_date", "product_rk"], "left")
        .select("report_date", "product_rk", "product_name", "deals", "deal_sum", "holiday_deals", "holiday_sum")
    )
