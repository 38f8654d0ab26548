"""Personal data in text: patterns propose spans, checksums confirm them, context words set the score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import bound, count_kind, match_spans, spans_text
from ledgerlake.sources.tables import SourceTables

#: Kind -> pattern. Runs are taken whole (possessive), and a search starts only
#: at the head of a run or where the last match ended, which changes no match
#: and keeps the time linear in the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=(?:\x20?[A-Z0-9]){11})",
}
#: Length of an account number -> the countries that use it.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
#: Kind -> score without context, and the words nearby that raise it.
SCORES = {
    "email": (0.9, r"(?i)\b(e-?mail|mail|contact|write)\b"),
    "ip": (0.6, r"(?i)\b(ip|host|server|address|login)\b"),
    "card": (0.8, r"(?i)\b(card|visa|credit|debit|payment)\b"),
    "phone": (0.7, r"(?i)\b(phone|tel|call|mobile|fax)\b"),
    "iban": (0.9, r"(?i)\b(iban|account|bank|transfer)\b"),
}
CONTEXT = 40


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    places = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 1, doubled(c.cast("int"))).otherwise(c.cast("int")))
    return F.aggregate(places, F.lit(0), lambda a, d: a + d) % 10 == 0


def mod97(iban: Column) -> Column:
    """Whether an account number passes the mod-97 check: first four characters last, letters as 10 to 35."""
    bare = F.replace(iban, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(bare, 5, 40), F.substring(bare, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        digit = F.ascii(c) - 48
        return F.when(digit < 10, (rest * 10 + digit) % 97).otherwise((rest * 100 + digit - 7) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


def _ibans(heads: Column, text: Column) -> Column:
    """Account numbers that begin at ``heads``, the spans of country codes with check digits.

    Capitals and digits that follow a number look like more of it, so mod-97
    decides where it ends: at the length its country uses or else at the last
    word end that passes.
    """

    def ended(head: Column) -> Column:
        # At most 34 characters with single spaces between them, and the one after.
        return bound(F.substring(text, head["start"] + 1, 68), lambda near: bound(F.regexp_extract(near, r"^[A-Z0-9](?:\x20?[A-Z0-9]){14,33}+", 0), lambda run: longest(head, near, run)))

    def longest(head: Column, near: Column, run: Column) -> Column:
        usual = F.lit(0)
        for length, countries in IBAN_COUNTRIES.items():
            usual = F.when(F.substring(run, 1, 2).isin(*countries.split()), length).otherwise(usual)

        def tried(end: Column) -> Column:
            value = F.substring(run, F.lit(1), end)
            fits = F.length(F.replace(value, F.lit(" "), F.lit(""))) == usual
            return F.struct(fits.alias("fits"), end.alias("length"), value.alias("value"), F.regexp_like(F.substring(near, end + 1, F.lit(1)), F.lit("[A-Za-z0-9]")).alias("inside"))

        ends = F.transform(F.sequence(F.lit(15), F.length(run)), tried)
        possible = lambda e: ~e["value"].endswith(" ") & (F.length(F.replace(e["value"], F.lit(" "), F.lit(""))) >= 15) & (e["fits"] | ~e["inside"])
        best = F.array_max(F.filter(ends, lambda e: possible(e) & mod97(e["value"])))
        return bound(best, lambda b: F.when(b.isNotNull(), F.struct(head["rank"].alias("rank"), head["kind"].alias("kind"), head["start"].alias("start"), (head["start"] + b["length"]).alias("end"), b["value"].alias("value"))))

    found = F.filter(F.transform(heads, ended), lambda s: s.isNotNull())
    last_end = lambda kept: F.coalesce(F.get(kept, F.size(kept) - 1)["end"], F.lit(0))
    return F.aggregate(found, F.filter(heads, lambda _: F.lit(False)), lambda kept, s: F.when(s["start"] >= last_end(kept), F.concat(kept, F.array(s))).otherwise(kept))


def _confirmed(kind: str):
    def short_parts(value: Column) -> Column:
        return F.forall(F.split(value, r"\."), lambda p: p.cast("double") <= 255)

    def card(value: Column) -> Column:
        return bound(_digits(value), lambda d: F.when(F.length(d).between(13, 19), luhn(d)).otherwise(F.lit(False)))

    return {
        "email": None,
        "ip": short_parts,
        "card": card,
        "phone": lambda value: F.length(_digits(value)).between(9, 15),
        "iban": None,
    }[kind]


def find_pii(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: kind, start, end, value and score of each find, by kind and start.

    Positions are code points, the end exclusive. A context word within 40
    characters before a span adds 0.1 to its score. Spans of different kinds
    may overlap. A null text has no spans, and an input column ``spans`` is
    replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = {kind: match_spans(text, kind, i, pattern, _confirmed(kind)) for i, (kind, pattern) in enumerate(PATTERNS.items())}
    found = F.concat(*(spans | {"iban": bound(spans["iban"], lambda heads: _ibans(heads, text))}).values())

    def scored(s: Column) -> Column:
        begin = F.greatest(s["start"] - CONTEXT, F.lit(0))
        before = F.substring(text, begin + 1, s["start"] - begin)
        plain = F.lit(0.0)
        for kind, (base, near) in SCORES.items():
            plain = F.when(s["kind"] == kind, base + F.when(F.regexp_like(before, F.lit(near)), 0.1).otherwise(0.0)).otherwise(plain)
        return F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), plain.alias("score"))

    return docs.withColumn("spans", F.transform(found, scored))


def redact_pii(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` with every span that scores ``least`` or more replaced by its kind, as in ``[EMAIL]``.

    Of overlapping spans the one that starts first names the placeholder, which
    stands for all their characters. Rows without spans keep their text as it
    is, null included; all other columns stay, but ``n_chars``, where it
    exists, is counted anew for changed texts.
    """
    columns = docs.columns
    found = find_pii(docs.drop("spans"))
    spans = F.array_sort(F.transform(F.filter("spans", lambda s: s["score"] >= least), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(acc: Column, s: Column) -> Column:
        piece = F.concat(F.substring("text", acc["at"] + 1, s["start"] - acc["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        inside = s["start"] < acc["at"]
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(inside, acc["parts"]).otherwise(F.concat(acc["parts"], F.array(piece))).alias("parts"))

    rest = lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(F.col("text"), acc["at"] + 1, F.length("text")))
    clean = F.when(F.size("spans") == 0, F.col("text")).otherwise(F.aggregate(spans, start, add, rest))
    out = found.withColumn("_clean", clean)
    if "n_chars" in columns:
        out = out.withColumn("n_chars", F.when(F.size("spans") == 0, F.col("n_chars")).otherwise(F.length("_clean").cast(docs.schema["n_chars"].dataType)))
    if "spans" in columns:
        columns = [c for c in columns if c != "spans"]
    return out.withColumn("text", F.col("_clean")).select(*columns)


def document_pii(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts, all spans, and a digest of the kinds that need no bank context."""
    found = find_pii(SourceTables(spark, source_dir).read("documents"))
    base = ("email", "ip", "card", "phone")
    return found.select(
        "doc_id",
        *(count_kind(F.col("spans"), k).alias(f"n_{k}") for k in base),
        F.sha2(spans_text(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: F.round(s["score"], 2)).alias("scores"),
    )
