"""Form 101 (monthly trial balance) and reports built on the ledger marts."""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.codes import ASSET, LIABILITY, is_rouble, ledger_account
from ledgerlake.functions.money import MONEY, MONEY_SUM, MONEY_WIDE, convert_sum
from ledgerlake.functions.temporal import (
    DateLike,
    as_date,
    attach_valid_version,
    lit_date,
    valid_at,
    valid_during,
)
from ledgerlake.plans.ledger import daily_rates
from ledgerlake.schemas import F101_COLUMNS, F101_MEASURES


def report_period(report_date: DateLike) -> tuple[dt.date, dt.date]:
    """Form 101 period for a report date ``D``: ``D - 1 month`` to ``D - 1 day``."""
    d = as_date(report_date)
    month, year = d.month - 1, d.year
    if month == 0:
        month, year = 12, year - 1
    # Month ends clamp, as adding months to a date does.
    day = min(d.day, calendar.monthrange(year, month)[1])
    return dt.date(year, month, day), d - dt.timedelta(days=1)


def _zero() -> F.Column:
    return F.lit(0).cast(MONEY)


def form_101(
    accounts: DataFrame,
    ledger: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    report_date: DateLike,
) -> DataFrame:
    """Opening, debit, credit and closing per chapter, ledger account and side.

    Every account version overlapping the period contributes its distinct
    ``(ledger account, side, rouble flag)``; an account in several such
    tuples counts fully in each. All measures are in roubles: ``_rub`` sums
    rouble accounts, ``_val`` the others and ``_total`` all; an empty sum is
    0. ``chapter`` comes from the chart version valid on the period's last
    day (a null end is open) and may be null.
    """
    lo, hi = report_period(report_date)
    opening_day = lo - dt.timedelta(days=1)
    tuples = (
        valid_during(accounts, lo, hi, "data_actual_date", "data_actual_end_date")
        .select(
            "account_rk",
            ledger_account("account_number").alias("ledger_account"),
            F.col("char_type").alias("characteristic"),
            is_rouble("currency_code").alias("_rub"),
        )
        .distinct()
    )
    chart = valid_at(ledger, hi, "start_date", "end_date", open_end=True)
    chapters = chart.groupBy(F.col("ledger_account").cast("string").alias("ledger_account")).agg(
        F.max_by("chapter", "start_date").alias("chapter")
    )
    zero = _zero()
    opening = balances.filter(F.col("on_date") == lit_date(opening_day)).groupBy("account_rk").agg(
        F.sum("balance_out_rub").alias("balance_in")
    )
    closing = balances.filter(F.col("on_date") == lit_date(hi)).groupBy("account_rk").agg(
        F.sum("balance_out_rub").alias("balance_out")
    )
    moves = (
        turnover.filter(F.col("on_date").between(lit_date(lo), lit_date(hi)))
        .groupBy("account_rk")
        .agg(F.sum("debet_amount_rub").alias("turn_deb"), F.sum("credit_amount_rub").alias("turn_cre"))
    )
    per_account = (
        tuples.join(opening, "account_rk", "left")
        .join(moves, "account_rk", "left")
        .join(closing, "account_rk", "left")
        # One chart row per five-digit ledger account: at most 100,000 rows,
        # so it is broadcast and a busy ledger account never lands in one task.
        .join(F.broadcast(chapters), "ledger_account", "left")
    )
    aggs = []
    for m in F101_MEASURES:
        v = F.coalesce(F.col(m), zero)
        aggs += [
            F.coalesce(F.sum(F.when(F.col("_rub"), v)), zero).cast(MONEY).alias(f"{m}_rub"),
            F.coalesce(F.sum(F.when(~F.col("_rub"), v)), zero).cast(MONEY).alias(f"{m}_val"),
            F.coalesce(F.sum(v), zero).cast(MONEY).alias(f"{m}_total"),
        ]
    report = per_account.groupBy("chapter", "ledger_account", "characteristic").agg(*aggs)
    return report.select(
        lit_date(lo).alias("from_date"), lit_date(hi).alias("to_date"), *F101_COLUMNS[2:]
    )


def form_101_many(
    accounts: DataFrame,
    ledger: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    report_dates: Sequence[DateLike],
) -> DataFrame:
    """Form 101 for several report dates, stacked."""
    out = None
    for d in report_dates:
        r = form_101(accounts, ledger, balances, turnover, d)
        out = r if out is None else out.unionByName(r)
    return out


def account_trial_balance(
    balances: DataFrame, turnover: DataFrame, accounts: DataFrame, lo: DateLike, hi: DateLike
) -> DataFrame:
    """Per account in force during ``[lo, hi]``: opening, debit, credit and closing.

    Opening is the balance on ``lo - 1``, closing the balance on ``hi``,
    movements the sums of daily turnover over the period, each in account
    currency and in roubles; missing values are 0 and an opening or
    closing stays null only where the stored balance itself is null.
    Every per-account input is unique per account, so the joins are
    one-to-one on ``account_rk``.
    """
    lo_d, hi_d = as_date(lo), as_date(hi)
    zero = _zero()
    active = valid_during(accounts, lo_d, hi_d, "data_actual_date", "data_actual_end_date").select("account_rk").distinct()
    opening = balances.filter(F.col("on_date") == lit_date(lo_d - dt.timedelta(days=1))).select(
        "account_rk", F.col("balance_out").alias("balance_in"), F.col("balance_out_rub").alias("balance_in_rub"), F.lit(True).alias("_opened")
    )
    closing = balances.filter(F.col("on_date") == lit_date(hi_d)).select("account_rk", "balance_out", "balance_out_rub", F.lit(True).alias("_closed"))
    moves = (
        turnover.filter(F.col("on_date").between(lit_date(lo_d), lit_date(hi_d)))
        .groupBy("account_rk")
        .agg(
            F.sum(F.coalesce("debet_amount", zero)).alias("turn_deb"),
            F.sum(F.coalesce("debet_amount_rub", zero)).alias("turn_deb_rub"),
            F.sum(F.coalesce("credit_amount", zero)).alias("turn_cre"),
            F.sum(F.coalesce("credit_amount_rub", zero)).alias("turn_cre_rub"),
        )
    )
    joined = active.join(opening, "account_rk", "left").join(moves, "account_rk", "left").join(closing, "account_rk", "left")
    wide = "decimal(38,8)"
    held = lambda there, c: F.when(F.col(there).isNull(), zero).otherwise(F.col(c)).cast(MONEY).alias(c)
    return joined.select(
        "account_rk",
        held("_opened", "balance_in"),
        held("_opened", "balance_in_rub"),
        *[F.coalesce(F.col(c), zero).cast(wide).alias(c) for c in ("turn_deb", "turn_deb_rub", "turn_cre", "turn_cre_rub")],
        held("_closed", "balance_out"),
        held("_closed", "balance_out_rub"),
    )


def trial_balance_check(report: DataFrame) -> DataFrame:
    """Failed consistency checks of Form 101 rows.

    ``split_<m>``: ``m_rub + m_val`` must equal ``m_total``. ``movement``:
    opening plus movements by the side rule must equal closing; rows whose
    side is neither А nor П get no movement check.
    """
    checks = []
    for m in F101_MEASURES:
        checks.append(
            F.struct(
                F.lit(f"split_{m}").alias("check_name"),
                (F.col(f"{m}_rub") + F.col(f"{m}_val")).cast("decimal(25,8)").alias("expected"),
                F.col(f"{m}_total").cast(MONEY).alias("actual"),
            )
        )
    movement = (
        F.when(
            F.col("characteristic") == F.lit(ASSET),
            F.col("balance_in_total") + F.col("turn_deb_total") - F.col("turn_cre_total"),
        ).when(
            F.col("characteristic") == F.lit(LIABILITY),
            F.col("balance_in_total") - F.col("turn_deb_total") + F.col("turn_cre_total"),
        )
    )
    checks.append(
        F.struct(
            F.lit("movement").alias("check_name"),
            movement.cast("decimal(25,8)").alias("expected"),
            F.col("balance_out_total").cast(MONEY).alias("actual"),
        )
    )
    exploded = report.select("from_date", "chapter", "ledger_account", "characteristic", F.inline(F.array(*checks)))
    return exploded.filter(F.col("expected").isNotNull() & ~F.col("expected").eqNullSafe(F.col("actual")))


def ledger_daily_balances(balances: DataFrame, accounts: DataFrame, lo: DateLike, hi: DateLike) -> DataFrame:
    """Rouble balance per day, ledger account and side, summed over accounts."""
    b = balances.filter(F.col("on_date").between(lit_date(lo), lit_date(hi)))
    enriched = attach_valid_version(
        b,
        accounts,
        "account_rk",
        "on_date",
        "account_rk",
        "data_actual_date",
        "data_actual_end_date",
        ["account_number", "char_type"],
        facts_unique=True,
    )
    return enriched.groupBy(
        ledger_account("account_number").alias("ledger_account"), F.col("char_type").alias("characteristic"), "on_date"
    ).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("balance_out_rub").cast(MONEY_SUM).alias("balance_out_rub"),
    ).select("on_date", "ledger_account", "characteristic", "accounts", "balance_out_rub")


SHEET_LEVELS = ("total", "chapter", "section", "ledger1_account", "ledger_account")


def balance_sheet(report: DataFrame, ledger: DataFrame) -> DataFrame:
    """Form 101 rows with subtotals along the chart of accounts, per period and side.

    ``level`` names what a row adds up: ``ledger_account`` (the report rows
    themselves), ``ledger1_account``, ``section``, ``chapter`` or ``total``.
    Columns below its level are null. A null chapter, section or account of
    the report is a group of its own, told from a subtotal by ``level``.
    Section and first-order account come from the chart version in force on
    the period's last day, as the report's chapter does.
    """
    chart = ledger.withColumn("ledger_account", F.col("ledger_account").cast("string"))
    placed = attach_valid_version(
        report, chart, "ledger_account", "to_date", "ledger_account", "start_date", "end_date", ["section_number", "ledger1_account"], open_end=True
    )
    path = ["chapter", "section_number", "ledger1_account", "ledger_account"]
    sets = [["from_date", "characteristic", *path[:n]] for n in range(len(path) + 1)]
    left_out = sum((F.grouping(c) for c in path), F.lit(0))
    sums = [F.sum(c).cast(MONEY_WIDE).alias(c) for c in F101_COLUMNS[5:]]
    added = placed.groupingSets(sets, "from_date", "characteristic", *path).agg(left_out.alias("_left_out"), *sums)
    level = F.get(F.array(*map(F.lit, SHEET_LEVELS)), (F.lit(len(path)) - F.col("_left_out")).cast("int"))
    return added.select("from_date", level.alias("level"), *path, "characteristic", *F101_COLUMNS[5:])


def currency_position(balances: DataFrame, accounts: DataFrame, rates: DataFrame, lo: DateLike, hi: DateLike) -> DataFrame:
    """Assets less liabilities in each foreign currency per day of ``[lo, hi]``, and what the day's change of rate gained or lost.

    An account's side and currency are those of its version valid on the day;
    balances without one, and rouble accounts, are left out. ``balances`` holds
    one row per account and day. The gain is the previous calendar day's
    position at the difference of both days' rates, null where one is missing.
    """
    held = attach_valid_version(
        balances.filter(F.col("on_date").between(lit_date(lo), lit_date(hi))), accounts, "account_rk", "on_date", "account_rk", "data_actual_date", "data_actual_end_date",
        ["data_actual_date", "char_type", "currency_rk", "currency_code"], facts_unique=True,
    ).filter(F.col("data_actual_date").isNotNull() & ~is_rouble("currency_code"))
    side = lambda marker: F.coalesce(F.sum(F.when(F.col("char_type") == marker, F.col("balance_out"))), F.lit(0)).cast(MONEY_SUM)
    sums = held.groupBy("on_date", "currency_rk").agg(side(ASSET).alias("assets"), side(LIABILITY).alias("liabilities"))
    # One row per currency and day from here on.
    quoted = daily_rates(rates, lo, hi)
    rated = sums.withColumn("position", F.col("assets") - F.col("liabilities")).join(F.broadcast(quoted), ["currency_rk", "on_date"], "left")
    by_day = Window.partitionBy("currency_rk").orderBy("on_date")
    follows = F.lag("on_date").over(by_day) == F.date_sub("on_date", 1)
    gained = F.when(follows, convert_sum(F.lag("position").over(by_day), F.col("rate") - F.lag("rate").over(by_day)))
    return rated.select(
        "on_date", "currency_rk", *(F.col(c).cast(MONEY_WIDE).alias(c) for c in ("assets", "liabilities", "position")), "rate",
        convert_sum(F.col("position"), F.col("rate")).alias("position_rub"), gained.alias("revaluation_rub"),
    )


def top_turnover_accounts(turnover: DataFrame, lo: DateLike, hi: DateLike, n: int = 100) -> DataFrame:
    """The ``n`` accounts with the largest rouble turnover (debit plus credit).

    Ties are broken by ``account_rk``. The top-k is a global sort with a
    limit, which Spark runs as a per-partition top-k followed by a merge of
    at most ``n`` rows per partition.
    """
    zero = _zero()
    per_account = (
        turnover.filter(F.col("on_date").between(lit_date(lo), lit_date(hi)))
        .groupBy("account_rk")
        .agg(
            F.sum(F.coalesce("debet_amount_rub", zero) + F.coalesce("credit_amount_rub", zero))
            .cast(MONEY_WIDE)
            .alias("turnover_rub")
        )
    )
    top = per_account.orderBy(F.col("turnover_rub").desc(), F.col("account_rk").asc()).limit(n)
    w = Window.orderBy(F.col("turnover_rub").desc(), F.col("account_rk").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "account_rk", "turnover_rub")


def currency_daily_turnover(turnover: DataFrame, accounts: DataFrame, lo: DateLike, hi: DateLike) -> DataFrame:
    """Rouble turnover per day and account currency; unknown currency forms its own group."""
    zero = _zero()
    t = turnover.filter(F.col("on_date").between(lit_date(lo), lit_date(hi)))
    enriched = attach_valid_version(
        t,
        accounts,
        "account_rk",
        "on_date",
        "account_rk",
        "data_actual_date",
        "data_actual_end_date",
        ["currency_rk"],
        facts_unique=True,
    )
    return enriched.groupBy("on_date", "currency_rk").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum(F.coalesce("debet_amount_rub", zero)).cast(MONEY_WIDE).alias("debet_rub"),
        F.sum(F.coalesce("credit_amount_rub", zero)).cast(MONEY_WIDE).alias("credit_rub"),
    )


def negative_balances(balances: DataFrame, lo: DateLike, hi: DateLike) -> DataFrame:
    """Accounts whose closing balance went below zero in the period."""
    b = balances.filter(F.col("on_date").between(lit_date(lo), lit_date(hi)))
    per_account = b.groupBy("account_rk").agg(
        F.count(F.when(F.col("balance_out") < 0, F.lit(1))).cast("int").alias("negative_days"),
        F.min(F.when(F.col("balance_out") < 0, F.col("on_date"))).alias("first_negative_date"),
        F.min("balance_out").cast(MONEY).alias("min_balance_out"),
    )
    return per_account.filter(F.col("negative_days") > 0)


def snapshot_reconciliation(snapshots: DataFrame, balances: DataFrame, dates: Sequence[DateLike]) -> DataFrame:
    """Delivered month-end snapshots against balances computed from postings."""
    ds = [lit_date(d) for d in dates]
    snap = snapshots.filter(F.col("on_date").isin(*ds)).select(
        "on_date", "account_rk", F.col("balance_out").cast(MONEY).alias("snapshot_balance")
    )
    comp = balances.filter(F.col("on_date").isin(*ds)).select(
        "on_date", "account_rk", F.col("balance_out").alias("computed_balance"), F.lit(True).alias("_computed")
    )
    joined = snap.join(comp, ["on_date", "account_rk"], "left")
    status = (
        F.when(F.col("_computed").isNull(), F.lit("not_computed"))
        .when(F.col("computed_balance").eqNullSafe(F.col("snapshot_balance")), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(
        "on_date",
        "account_rk",
        "snapshot_balance",
        "computed_balance",
        (F.col("computed_balance") - F.col("snapshot_balance")).cast(MONEY).alias("difference"),
        status.alias("status"),
    )


REPORT_KEY = ("from_date", "chapter", "ledger_account", "characteristic")


def _side_by_side(first: DataFrame, second: DataFrame) -> DataFrame:
    """Report rows of two tables matched on their key, null matching null, as structs ``a`` and ``b``."""
    a, b = (df.select(F.struct(*F101_COLUMNS).alias(n)) for df, n in ((first, "a"), (second, "b")))
    same = F.lit(True)
    for c in REPORT_KEY:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    return a.join(b, same, "full_outer")


def changed_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each figure of Form 101 that differs between two computations of it, with both values."""
    figures = F.array(*(F.struct(F.lit(c).alias("measure"), F.col(f"a.{c}").alias("old_value"), F.col(f"b.{c}").alias("new_value")) for c in F101_COLUMNS[5:]))
    keys = [F.coalesce(f"b.{c}", f"a.{c}").alias(c) for c in REPORT_KEY]
    rows = _side_by_side(before, after).select(*keys, F.inline(figures)).filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    return rows.withColumn("difference", (F.col("new_value") - F.col("old_value")).cast(MONEY))


def compared_cells(exported: DataFrame, imported: DataFrame) -> DataFrame:
    """Per report column, the rows of two report tables and the cells that differ; empty text counts as null."""
    blank = lambda df: df.select(*(F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes))
    rows = _side_by_side(blank(exported), blank(imported))
    paired = F.col("a").isNotNull() & F.col("b").isNotNull()
    counts = rows.agg(
        F.count("a").alias("exported_rows"), F.count("b").alias("imported_rows"),
        *(F.count_if(~(paired & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")))).alias(f"_{c}") for c in F101_COLUMNS),
    )
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"_{c}").alias("differing_cells")) for c in F101_COLUMNS))
    return counts.select("exported_rows", "imported_rows", F.inline(cells)).select("column_name", "exported_rows", "imported_rows", "differing_cells")
