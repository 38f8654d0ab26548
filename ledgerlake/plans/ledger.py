"""Ledger marts: opening balances, daily turnover and daily balances.

All functions take DataFrames of loaded feeds (one row per key, see
``operators.dedup.as_loaded``) and return DataFrames; writing is separate.

Shuffle plan at scale:

* Postings are filtered to the period at the scan, collapsed to distinct
  rows and split into two legs with one ``inline``; legs are summed per
  ``(day, account)`` with partial aggregation, so a hot account costs one
  row per map task and day before the shuffle.
* Versioned lookups (account on a day, rate on a day) run once per distinct
  ``(key, day)`` pair, never per posting.
* Balances need one shuffle by account: changes of state (a few rows per
  account) and daily turnover are hash-partitioned by ``account_rk`` and
  sorted once; windows over them give the balances, which are then expanded
  to days row by row. Each account carries at most a few rows per day of the
  period, so no account can overload a task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.codes import ASSET, LIABILITY, is_rouble, ledger_account
from ledgerlake.functions.money import MONEY, MONEY_WIDE, convert, money_sum, to_money, to_rate
from ledgerlake.functions.temporal import (
    DateLike,
    as_date,
    attach_valid_version,
    latest_per_day,
    lit_date,
    valid_at,
    valid_during,
)
from ledgerlake.operators.dedup import distinct_rare_repeats, distinct_rows
from ledgerlake.sources.tables import isolate

ACCOUNT_KEY = "account_rk"
# Side markers as small integers for aggregation: asset, liability, anything else.
SIDE_ASSET, SIDE_LIABILITY, SIDE_OTHER = 1, 2, 3
#: State of an account on a day without a valid version.
INACTIVE = 0


def side_code(char_type: str) -> F.Column:
    """1 for Cyrillic А, 2 for Cyrillic П, 3 for any other marker, null included."""
    c = F.col(char_type)
    return F.when(c == F.lit(ASSET), F.lit(SIDE_ASSET)).when(c == F.lit(LIABILITY), F.lit(SIDE_LIABILITY)).otherwise(
        F.lit(SIDE_OTHER)
    )
TURNOVER_COLUMNS = ["on_date", "account_rk", "credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"]
#: Size of postings from which a filter pass costs less than moving them all; Spark's own runtime filters start there too.
FILTER_FROM = 10 << 30
BALANCE_COLUMNS = ["on_date", "account_rk", "balance_out", "balance_out_rub"]


def _latest_at(versions: DataFrame, key: str, at: DateLike, start: str, end: str, columns: list[str]) -> DataFrame:
    """Per key, the attributes of the latest version valid on ``at``."""
    v = valid_at(versions, at, start, end)
    picked = v.groupBy(key).agg(F.max_by(F.struct(*columns), F.col(start)).alias("_v"))
    return picked.select(key, *[F.col(f"_v.{c}").alias(c) for c in columns])


def opening_balances(balances: DataFrame, accounts: DataFrame, rates: DataFrame, snapshot_date: DateLike) -> DataFrame:
    """Seed rows for the balance mart from the snapshot dated ``snapshot_date``.

    The rouble value uses the currency of the account version valid on the
    snapshot date (the balance's own currency is ignored) and that
    currency's rate on the date; without a valid account or rate the
    balance enters at rate 1.
    """
    snap = balances.filter(F.col("on_date") == lit_date(snapshot_date)).select("on_date", "account_rk", "balance_out")
    acct = _latest_at(accounts, "account_rk", snapshot_date, "data_actual_date", "data_actual_end_date", ["currency_rk"])
    rate = _latest_at(rates, "currency_rk", snapshot_date, "data_actual_date", "data_actual_end_date", ["reduced_cource"])
    out = snap.join(acct, "account_rk", "left").join(rate, "currency_rk", "left")
    amount = to_money("balance_out")
    return out.select(
        "on_date",
        "account_rk",
        amount.alias("balance_out"),
        convert(amount, to_rate("reduced_cource")).alias("balance_out_rub"),
    )


def posting_legs(postings: DataFrame) -> DataFrame:
    """Each posting as a credit leg and a debit leg, both with the other side at 0.

    Returns ``on_date, account_rk, credit, debet`` in money. One scan yields
    both legs; a self-posting yields two rows for its account.
    """
    zero = F.lit(0).cast(MONEY)
    legs = F.array(
        F.struct(
            F.col("oper_date").alias("on_date"),
            F.col("credit_account_rk").alias("account_rk"),
            to_money("credit_amount").alias("credit"),
            zero.alias("debet"),
        ),
        F.struct(
            F.col("oper_date").alias("on_date"),
            F.col("debet_account_rk").alias("account_rk"),
            zero.alias("credit"),
            to_money("debet_amount").alias("debet"),
        ),
    )
    return postings.select(F.inline(legs))


def daily_rates(rates: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """``currency_rk, on_date, rate`` for each day of the period with a valid rate.

    A null end date never matches; of overlapping versions the latest start wins.
    """
    r = rates.filter(F.col("data_actual_end_date").isNotNull())
    days = latest_per_day(r, "currency_rk", "data_actual_date", "data_actual_end_date", start, end, ["reduced_cource"])
    return days.select("currency_rk", "on_date", to_rate("reduced_cource").alias("rate"))


def scanned_bytes(df: DataFrame) -> int:
    """Spark's estimate of the size of ``df``."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def daily_turnover(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, start: DateLike, end: DateLike, filter_from: int = FILTER_FROM,
    gather_days: bool = False,
) -> DataFrame:
    """Debit and credit turnover per account and day, in account currency and roubles.

    Postings count once per distinct row. Sums are taken first, then
    converted at the rate of the account's currency on that day (1 without
    one). Accounts unknown on the day keep their row and convert at 1.

    From ``filter_from`` bytes of postings on, unique ones are summed where
    they lie and only possible repeats are moved to be compared. With
    ``gather_days`` the rows of a day come from few tasks, ready to be stored.
    """
    period = postings.filter(F.col("oper_date").between(lit_date(start), lit_date(end)))
    size = scanned_bytes(period)
    distinct = distinct_rare_repeats(period, size) if size >= filter_from else distinct_rows(period)
    return rated_turnover(account_sums(posting_legs(distinct)), accounts, rates, start, end, gather_days)


def account_sums(legs: DataFrame) -> DataFrame:
    """Credit and debit per day and account."""
    return legs.groupBy("on_date", "account_rk").agg(
        money_sum("credit").alias("credit_amount"), money_sum("debet").alias("debet_amount")
    )


def rated_turnover(
    sums: DataFrame, accounts: DataFrame, rates: DataFrame, start: DateLike, end: DateLike, gather_days: bool = False
) -> DataFrame:
    """Sums per day and account with their value in roubles, at the rate of the account's currency that day."""
    with_ccy = attach_valid_version(
        sums,
        accounts,
        "account_rk",
        "on_date",
        "account_rk",
        "data_actual_date",
        "data_actual_end_date",
        ["currency_rk"],
        facts_unique=True,
    )
    if gather_days:
        # Before the conversion, which adds two amounts to each row that moves.
        with_ccy = with_ccy.hint("rebalance", "on_date")
    # Daily rates hold one row per currency and day of the period; currencies
    # are bounded by the three-digit ISO codes, so the table is broadcast.
    rated = with_ccy.join(F.broadcast(daily_rates(rates, start, end)), ["currency_rk", "on_date"], "left")
    return rated.select(
        "on_date",
        "account_rk",
        "credit_amount",
        convert(F.col("credit_amount"), F.col("rate")).alias("credit_amount_rub"),
        "debet_amount",
        convert(F.col("debet_amount"), F.col("rate")).alias("debet_amount_rub"),
    )


def daily_balances(
    seed: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    start: DateLike,
    end: DateLike,
    include_seed: bool = True,
    gather_days: bool = False,
) -> DataFrame:
    """Closing balances per active account and day of ``[start, end]``.

    ``seed`` holds balances dated ``start - 1`` (``account_rk, balance_out,
    balance_out_rub``). For each account with a version valid on day ``d``
    (latest start wins), with ``P`` the balance of that account on exactly
    ``d - 1`` (missing or null: 0): side А gives ``P + debit - credit``,
    side П gives ``P - debit + credit``, any other side gives null and the
    row is still written. The rouble column follows the same rule on rouble
    amounts and is never revalued.

    The day-by-day recurrence is evaluated over changes, not days: an account's
    state (side or inactive) changes where a version starts or ends, and its
    balance where there is turnover. Balances are running sums over these few
    rows, restarted after inactive days and null balances, and only the
    result is spread over the days on which it holds.
    The result includes the seed rows when ``include_seed``. With
    ``gather_days`` the rows of a week come from few tasks, ready to be stored
    by day; the spans of equal balances are moved for it, not their days.
    """
    s, e = as_date(start), as_date(end)
    seed_date = s - dt.timedelta(days=1)
    zero = F.lit(0).cast(MONEY)

    opening = seed.groupBy("account_rk").agg(money_sum("balance_out").alias("_open"), money_sum("balance_out_rub").alias("_open_rub"))
    first = F.greatest(F.col("data_actual_date"), lit_date(s))
    last = F.least(F.col("data_actual_end_date"), lit_date(e))
    held = (
        valid_during(accounts, s, e, "data_actual_date", "data_actual_end_date")
        # A version whose end precedes its start is never valid.
        .filter(first <= last)
        .groupBy("account_rk")
        .agg(F.collect_list(F.struct(F.col("data_actual_date").alias("since"), side_code("char_type").alias("side"), first.alias("first"), last.alias("last"))).alias("_versions"))
    )
    # The first day always counts as a change, so that an opening balance ends there if the account is inactive.
    days = F.array_distinct(F.concat(F.array(lit_date(s)), F.col("_versions.first"), F.transform("_versions.last", lambda d: F.date_add(d, 1))))
    on_day = F.filter("_versions", lambda v: F.col("on_date").between(v["first"], v["last"]))
    is_first = F.col("on_date") == lit_date(s)
    states = (
        held.join(opening, "account_rk", "left")
        .select("account_rk", "_versions", "_open", "_open_rub", F.explode(days).alias("on_date"))
        .filter(F.col("on_date") <= lit_date(e))
        .select(
            "account_rk",
            "on_date",
            F.coalesce(F.array_max(on_day)["side"], F.lit(INACTIVE)).alias("_state"),
            F.when(is_first, F.col("_open")).alias("_mv"),
            F.when(is_first & F.col("_open").isNotNull(), F.col("_open_rub")).alias("_mv_rub"),
        )
    )
    moves = turnover.filter(F.col("on_date").between(lit_date(s), lit_date(e))).select(
        "account_rk",
        "on_date",
        F.lit(None).cast("int").alias("_state"),
        (F.coalesce("debet_amount", zero) - F.coalesce("credit_amount", zero)).cast(MONEY).alias("_mv"),
        (F.coalesce("debet_amount_rub", zero) - F.coalesce("credit_amount_rub", zero)).cast(MONEY).alias("_mv_rub"),
    )
    # A change of state comes before the turnover of its day. All windows share one sort.
    by_account = Window.partitionBy("account_rk").orderBy("on_date", F.col("_state").asc_nulls_last())
    so_far = by_account.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = F.col("_now").isin(SIDE_ASSET, SIDE_LIABILITY)
    # An opening balance is taken as it is, turnover by the side of its day.
    minus = F.col("_state").isNull() & (F.col("_now") == SIDE_LIABILITY)
    signed = lambda c: F.coalesce(F.when(counts, F.when(minus, -F.col(c)).otherwise(F.col(c))), zero).cast(MONEY)
    summed = (
        states.unionByName(moves)
        .repartition("account_rk")
        .withColumn("_now", F.last("_state", ignorenulls=True).over(so_far))
        .select("account_rk", "on_date", "_state", "_now", signed("_mv").alias("_c"), signed("_mv_rub").alias("_c_rub"))
        .withColumns({
            "_sum": F.sum("_c").over(so_far),
            "_sum_rub": F.sum("_c_rub").over(so_far),
            "_restart": counts & ~F.coalesce(F.lag(counts).over(by_account), F.lit(False)),
            "_until": F.coalesce(F.date_sub(F.lead("on_date").over(by_account), 1), lit_date(e)),
        })
    )
    before = F.last(F.when(F.col("_restart"), F.struct((F.col("_sum") - F.col("_c")).alias("own"), (F.col("_sum_rub") - F.col("_c_rub")).alias("rub"))), ignorenulls=True)
    spans = (
        summed.withColumn("_before", before.over(so_far))
        .filter((F.col("_now") != INACTIVE) & (F.col("on_date") <= F.col("_until")))
        .select(
            "on_date",
            "_until",
            "account_rk",
            F.when(counts, F.col("_sum") - F.col("_before.own")).cast(MONEY).alias("balance_out"),
            F.when(counts, F.col("_sum_rub") - F.col("_before.rub")).cast(MONEY).alias("balance_out_rub"),
        )
    )
    if gather_days:
        week = lambda c: F.floor(F.date_diff(F.col(c), lit_date(s)) / 7).cast("int")
        opens = F.date_add(lit_date(s), F.col("_week") * 7)
        spans = (
            spans.select("*", F.explode(F.sequence(week("on_date"), week("_until"))).alias("_week"))
            .withColumns({"on_date": F.greatest("on_date", opens), "_until": F.least("_until", F.date_add(opens, 6))})
            .hint("rebalance", "_week")
        )
    computed = spans.select(F.explode(F.sequence("on_date", "_until")).alias("on_date"), *BALANCE_COLUMNS[1:])
    if not include_seed:
        return computed
    seed_out = seed.select(
        lit_date(seed_date).alias("on_date"),
        "account_rk",
        F.col("balance_out").cast(MONEY).alias("balance_out"),
        F.col("balance_out_rub").cast(MONEY).alias("balance_out_rub"),
    )
    return seed_out.unionByName(computed)


def next_balances(previous: DataFrame, turnover: DataFrame, accounts: DataFrame, on_date: DateLike) -> DataFrame:
    """One day's closing balances from the balances stored for the day before.

    The daily procedure: every account with a version valid on ``on_date``
    gets ``previous`` (0 when missing or null) moved by that day's turnover
    under its side rule. Equal to ``daily_balances`` over a one-day range.
    """
    d = as_date(on_date)
    prev_day = d - dt.timedelta(days=1)
    seed = previous.filter(F.col("on_date") == lit_date(prev_day))
    return daily_balances(seed, turnover, accounts, d, d, include_seed=False)


def shifted_balances(balances: DataFrame, changes: DataFrame, accounts: DataFrame) -> tuple[DataFrame, list[dt.date]]:
    """Balances after changed turnover, and the days on which any differs; nothing else is computed anew.

    A movement of one day moves every later balance of its account by the
    same amount, up to the next restart (an inactive day or a null balance).
    So the changes, signed by the side of their day, are only added up along
    the stored balances of the accounts they touch.

    ``balances`` holds the stored rows from the first changed day on,
    ``changes`` per account and day the added ``moved`` and ``moved_rub``
    (debit less credit).
    """
    sided = attach_valid_version(
        changes, accounts, "account_rk", "on_date", "account_rk", "data_actual_date", "data_actual_end_date", ["char_type"], facts_unique=True
    )
    side = side_code("char_type")
    sign = F.when(side == SIDE_ASSET, 1).when(side == SIDE_LIABILITY, -1).otherwise(0)
    signed = sided.select("account_rk", "on_date", *((F.col(c) * sign).cast(MONEY).alias(c) for c in ("moved", "moved_rub")))
    by_account = Window.partitionBy("account_rk").orderBy("on_date")
    follows = F.lag(F.col("balance_out").isNotNull()).over(by_account) & (F.lag("on_date").over(by_account) == F.date_sub("on_date", 1))
    by_segment = Window.partitionBy("account_rk", "_seg").orderBy("on_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shifts = (
        balances.join(changes.select("account_rk").distinct(), "account_rk", "left_semi")
        .join(signed, ["account_rk", "on_date"], "left")
        .withColumn("_restart", F.when(follows, 0).otherwise(1))
        .withColumn("_seg", F.sum("_restart").over(by_account.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .select("account_rk", "on_date", *(F.sum(c).over(by_segment).cast(MONEY).alias(c) for c in ("moved", "moved_rub")))
        .filter("moved <> 0 or moved_rub <> 0")
    )
    shifts = isolate(shifts)
    days = sorted(r[0] for r in shifts.select("on_date").distinct().collect())
    zero = F.lit(0).cast(MONEY)
    moved = balances.filter(F.col("on_date").isin(days)).join(shifts, ["account_rk", "on_date"], "left")
    return moved.select(
        "on_date", "account_rk",
        (F.col("balance_out") + F.coalesce("moved", zero)).cast(MONEY).alias("balance_out"),
        (F.col("balance_out_rub") + F.coalesce("moved_rub", zero)).cast(MONEY).alias("balance_out_rub"),
    ), days


def turnover_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per account and day, how much more ``after`` moves the balance than ``before`` (debit less credit)."""
    both = before.select("*", F.lit(-1).alias("_sign")).unionByName(after.select("*", F.lit(1).alias("_sign")))
    moved = lambda suffix: F.sum((F.col(f"debet_amount{suffix}") - F.col(f"credit_amount{suffix}")) * F.col("_sign")).cast(MONEY).alias(f"moved{suffix}")
    return both.groupBy("account_rk", "on_date").agg(moved(""), moved("_rub")).filter("moved <> 0 or moved_rub <> 0")


def _rated_account_days(legs: DataFrame, accounts: DataFrame, rates: DataFrame, columns: list[str]) -> DataFrame:
    """Per account and day of ``legs``, ``columns`` of the valid account version and its currency's rate."""
    days = attach_valid_version(
        legs.select("account_rk", "oper_date").distinct(),
        accounts,
        "account_rk",
        "oper_date",
        "account_rk",
        "data_actual_date",
        "data_actual_end_date",
        columns,
        facts_unique=True,
    )
    return attach_valid_version(
        days,
        rates.filter(F.col("data_actual_end_date").isNotNull()),
        "currency_rk",
        "oper_date",
        "currency_rk",
        "data_actual_date",
        "data_actual_end_date",
        ["reduced_cource"],
    )


def correspondence(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Postings and roubles moved per month between each debited and credited ledger account.

    A side whose account has no valid version on the day has a null ledger
    account. Each leg is converted and rounded by itself, as in statement lines.
    """
    period = distinct_rows(postings.filter(F.col("oper_date").between(lit_date(start), lit_date(end))))
    sides = F.array(*(F.struct("oper_date", F.col(f"{s}_account_rk").alias("account_rk")) for s in ("debet", "credit")))
    days = _rated_account_days(period.select(F.inline(sides)), accounts, rates, ["currency_rk", "account_number"])

    def side(s: str) -> DataFrame:
        return days.select(
            "oper_date",
            F.col("account_rk").alias(f"{s}_account_rk"),
            ledger_account("account_number").alias(f"{s}_ledger_account"),
            to_rate("reduced_cource").alias(f"_{s}_rate"),
        )

    def roubles(s: str) -> F.Column:
        total = F.sum(convert(to_money(f"{s}_amount"), F.col(f"_{s}_rate")))
        return F.coalesce(total, F.lit(0)).cast(MONEY_WIDE).alias(f"{s}_amount_rub")

    both = period
    for s in ("debet", "credit"):
        both = both.join(side(s), ["oper_date", f"{s}_account_rk"], "left")
    return both.groupBy(F.trunc("oper_date", "month").alias("month"), "debet_ledger_account", "credit_ledger_account").agg(
        F.count(F.lit(1)).alias("postings"), roubles("debet"), roubles("credit")
    )


def revalued_balances(balances: DataFrame, accounts: DataFrame, rates: DataFrame, dates: Sequence[DateLike]) -> DataFrame:
    """Balances of foreign-currency accounts on ``dates`` at the rate of the day, against their stored rouble value.

    An account is foreign unless its version valid on the day is in roubles.
    Without a rate there is nothing to revalue, and the new value is null.
    """
    held = attach_valid_version(
        balances.filter(F.col("on_date").isin([as_date(d) for d in dates])).select(*BALANCE_COLUMNS),
        accounts,
        "account_rk",
        "on_date",
        "account_rk",
        "data_actual_date",
        "data_actual_end_date",
        ["currency_rk", "currency_code", "data_actual_date"],
        facts_unique=True,
    )
    foreign = F.col("data_actual_date").isNotNull() & ~F.coalesce(is_rouble("currency_code"), F.lit(False))
    days = daily_rates(rates, min(map(as_date, dates)), max(map(as_date, dates)))
    revalued = F.when(F.col("rate").isNotNull(), convert(F.col("balance_out"), F.col("rate")))
    return (
        held.filter(foreign)
        .join(days, ["currency_rk", "on_date"], "left")
        .withColumn("revalued_rub", revalued)
        .select(
            "on_date", "account_rk", "currency_rk", "balance_out", "balance_out_rub", "rate", "revalued_rub",
            (F.col("revalued_rub") - F.col("balance_out_rub")).cast(MONEY).alias("difference"),
        )
    )


def statement_lines(postings: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Every leg of every distinct posting, with the account currency and rouble amount.

    One scan yields both legs. Currency and rate are resolved once per
    distinct ``(account, day)`` and joined to the legs together, in a join that
    adaptive execution can split where one account-day holds many legs.
    """
    distinct = distinct_rows(postings)
    legs = distinct.select(
        "*",
        F.inline(
            F.array(
                F.struct(
                    F.col("debet_account_rk").alias("account_rk"),
                    F.lit("D").alias("side"),
                    to_money("debet_amount").alias("amount"),
                ),
                F.struct(
                    F.col("credit_account_rk").alias("account_rk"),
                    F.lit("C").alias("side"),
                    to_money("credit_amount").alias("amount"),
                ),
            )
        ),
    )
    rated = _rated_account_days(legs, accounts, rates, ["currency_rk"])
    out = legs.join(rated, ["account_rk", "oper_date"], "left")
    return out.select(
        "oper_date",
        "account_rk",
        "side",
        "amount",
        "currency_rk",
        convert(F.col("amount"), to_rate("reduced_cource")).alias("amount_rub"),
    )
