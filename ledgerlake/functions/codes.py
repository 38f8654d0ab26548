"""Scalar rules on codes, account numbers and text dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO numeric codes that both denote the rouble (the current and the pre-1998 code).
ROUBLE_CODES = ("810", "643")
# Asset and liability side markers: Cyrillic А (U+0410) and П (U+041F).
ASSET = "А"
LIABILITY = "П"
# Number of leading account-number characters that form the ledger account.
LEDGER_PREFIX_LEN = 5
# Date standing for an open validity end in the ledger chart.
OPEN_END = "9999-12-31"
# Text date spellings accepted by the feeds: day.month.year and day-month-year
# (with or without leading zeros), then ISO.
FEED_DATE_FORMATS = ("d.M.yyyy", "d-M-yyyy", "yyyy-MM-dd")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_rouble(code: Column | str) -> Column:
    """True when the currency code is a rouble code; a null code is not."""
    return F.coalesce(_c(code).isin(*ROUBLE_CODES), F.lit(False))


def ledger_account(account_number: Column | str) -> Column:
    """Ledger account: the first five characters of an account number."""
    return F.substring(_c(account_number), 1, LEDGER_PREFIX_LEN)


def side_sign(char_type: Column | str) -> Column:
    """+1 for an asset account, -1 for a liability, null for any other marker.

    The comparison is exact: a Latin ``A`` is not an asset marker.
    """
    c = _c(char_type)
    return F.when(c == F.lit(ASSET), F.lit(1)).when(c == F.lit(LIABILITY), F.lit(-1))


def normalize_currency_code(code: Column | str) -> Column:
    """Canonical text of a numeric currency code.

    ``'840'`` -> ``'840'``, ``'036'`` -> ``'36'``, ``'840.7'`` -> ``'840'``;
    spaces around the code are ignored and a null or empty code gives ``''``.
    The code is read as a number, so the rule is idempotent. A code that is
    not a number fails the cast, as a bad feed value should.
    """
    raw = F.trim(_c(code).cast("string"))
    as_number = F.when(raw != F.lit(""), raw.cast("decimal(38,10)"))
    text = F.floor(F.abs(as_number)).cast("decimal(38,0)").cast("string")
    return F.coalesce(text, F.lit(""))


def parse_date(text: Column | str, formats: Sequence[str] = FEED_DATE_FORMATS) -> Column:
    """Parse a text date trying each format in turn; a text no format accepts fails.

    A time of day after the date is dropped. A value that no format parses
    raises an error, so a bad date fails the whole load.
    """
    c = F.regexp_replace(F.trim(_c(text).cast("string")), r"[ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?$", "")
    attempts = [F.try_to_date(c, fmt) for fmt in formats]
    parsed = F.coalesce(*attempts)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(None).cast("date")).otherwise(
        F.coalesce(parsed, F.raise_error(F.concat(F.lit("unparseable date: "), c)).cast("date"))
    )
