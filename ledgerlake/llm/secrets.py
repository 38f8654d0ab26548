"""Secrets in text: known shapes, and tokens that a battery of randomness tests finds too random for prose."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import bound, count_kind, match_spans, spans_text
from ledgerlake.sources.tables import SourceTables

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
#: Tokens to test: 12 characters or more, or 8 with both a letter and a digit; plain words of that length are too many to tell apart.
TOKEN = r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{12,}+|(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{8,11}+)=*+"
DIGITS, LOWER, UPPER, VOWELS = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "aeiouyAEIOUY"


@dataclass(frozen=True)
class Encoding:
    """An alphabet that random tokens are written in, and how ordinary tokens look that fit it too.

    ``classes`` are sets of characters, all others forming one more. Of an
    ordinary token, ``match`` is the chance that two characters agree,
    ``turn`` that neighbours are of different classes, and ``serial`` the
    correlation of neighbours' classes.
    """

    pattern: str
    alphabet: str
    classes: tuple[str, ...]
    match: float
    turn: float
    serial: float

    @property
    def random_turn(self) -> float:
        """The chance that neighbours are of different classes where all characters are equally likely."""
        counts = [sum(c in group for c in self.alphabet) for group in self.classes]
        return 1 - sum((n / len(self.alphabet)) ** 2 for n in (*counts, len(self.alphabet) - sum(counts)))


#: The first encoding that fits a token is taken. Words alternate between vowels and consonants more than
#: random letters do; names with numbers change between letters and digits less.
ENCODINGS = (
    Encoding(r"^(?:[0-9a-f]+|[0-9A-F]+)$", DIGITS + "abcdef", (DIGITS,), 0.12, 0.12, 0.6),
    Encoding(r"^(?:[A-Z]?[a-z]+|[A-Z]+)$", LOWER, (VOWELS,), 0.065, 0.65, -0.35),
    Encoding(r"^[A-Z2-7]+$", UPPER + "234567", (DIGITS,), 0.08, 0.12, 0.6),
    Encoding(r"^(?:[0-9a-z]+|[0-9A-Z]+)$", DIGITS + LOWER, (DIGITS,), 0.075, 0.12, 0.6),
    Encoding(r"^[A-Za-z]+$", UPPER + LOWER, (VOWELS,), 0.06, 0.65, -0.35),
    Encoding(r"^[0-9A-Za-z]+$", DIGITS + UPPER + LOWER, (DIGITS, UPPER, LOWER), 0.06, 0.25, 0.4),
    Encoding(r"", DIGITS + UPPER + LOWER + "+/-_", (DIGITS, UPPER, LOWER), 0.06, 0.33, 0.3),
)
#: Random numbers look like ordinary ones, so tokens without a letter aren't tested.
NUMBER = r"^[0-9+/_-]+$"
LENGTHS = (10, 12, 14, 16, 20, 24, 32, 48, 72, 128)
BINS_PER_DECADE, TOP_BIN = 10, 300


def _tail(z: Column) -> Column:
    """-log10 of the normal tail above ``z``, by a logistic approximation."""
    return F.log10(1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _by_encoding(number: Column, value: Callable[[Encoding], object]) -> Column:
    return F.get(F.array(*(F.lit(value(e)) for e in ENCODINGS)), number)


def _kinds(token: Column, number: Column) -> Column:
    """The class of each character under the token's encoding."""
    every = DIGITS + UPPER + LOWER + "+/-_"

    def coded(groups: tuple[str, ...]) -> Column:
        codes = "".join(str(next((i for i, g in enumerate(groups) if c in g), len(groups))) for c in every)
        return F.translate(token, every, codes)

    users = {e.classes: [i for i, f in enumerate(ENCODINGS) if f.classes == e.classes] for e in ENCODINGS}
    return F.split(F.coalesce(*(F.when(number.isin(numbers), coded(groups)) for groups, numbers in users.items())), "").cast("array<int>")


def encoding_of(token: Column) -> Column:
    """Number of the first encoding that fits ``token``, null for numbers."""
    fits = F.coalesce(*(F.when(F.regexp_like(token, F.lit(e.pattern)), i) for i, e in enumerate(ENCODINGS)))
    return F.when(~F.regexp_like(token, F.lit(NUMBER)), fits)


def randomness(token: Column, number: Column) -> Column:
    """-log10 of the chance that an ordinary token of this length and encoding looks as random as ``token``.

    Three statistics, each against ordinary tokens of the encoding: the
    chi-squared distance from a uniform alphabet (it grows with the pairs of
    equal characters), the number of runs of one character class, and the
    serial correlation of the classes. Each weighs as much as random tokens
    of that length and alphabet differ in it from ordinary ones; the last two
    overlap, which the spread of their sum allows for.
    """

    def battery(chars: Column) -> Column:
        n = F.size(chars).cast("double")
        # A character that stands r-th among its equals matches r - 1 earlier ones.
        repeats = F.aggregate(
            F.array_sort(chars),
            F.struct(F.lit("").alias("last"), F.lit(0).alias("run"), F.lit(0).alias("pairs")),
            lambda a, c: bound(F.when(a["last"] == c, a["run"] + 1).otherwise(F.lit(0)), lambda r: F.struct(c.alias("last"), r.alias("run"), (a["pairs"] + r).alias("pairs"))),
            lambda a: a["pairs"].cast("double"),
        )

        def measured(kinds: Column) -> Column:
            """Turns and serial correlation, from sums gathered in one pass."""
            first, zero = F.get(kinds, F.lit(0)), F.lit(0)
            fields = ("last", "turns", "sum", "squares", "products")
            row = lambda *values: F.struct(*(v.alias(f) for f, v in zip(fields, values, strict=True)))
            add = lambda a, k: row(k, a["turns"] + (k != a["last"]).cast("int"), a["sum"] + k, a["squares"] + k * k, a["products"] + k * a["last"])

            def result(a: Column) -> Column:
                mean = a["sum"] / n
                lagged = a["products"] - first * first - mean * (2 * a["sum"] - first - a["last"]) + (n - 1) * mean * mean
                spread = a["squares"] - a["sum"] * mean
                # Below the least spread that two classes can have, only rounding is left.
                return F.struct(repeats.alias("repeats"), a["turns"].alias("turns"), F.when(spread > 0.5, lagged / spread).alias("serial"))

            return bound(F.aggregate(kinds, row(first, zero, zero, zero, zero), add), result)

        def scored(x: Column) -> Column:
            of = lambda value: _by_encoding(number, value)
            toward = of(lambda e: 1.0 if e.random_turn > e.turn else -1.0)
            pairs = n * (n - 1) / 2
            match_sd = F.sqrt(pairs * of(lambda e: e.match * (1 - e.match)) * (1 + 0.02 * n))
            turn_sd = F.sqrt((n - 1) * of(lambda e: e.turn * (1 - e.turn)))
            uniform = (pairs * of(lambda e: e.match) - x["repeats"]) / match_sd
            runs = toward * (x["turns"] - (n - 1) * of(lambda e: e.turn)) / turn_sd
            # Without a second class there is no correlation; such a token counts as ordinary.
            serial = toward * (of(lambda e: e.serial) - F.coalesce(x["serial"], toward)) * F.sqrt(n)
            weights = F.struct(
                (pairs * of(lambda e: e.match - 1 / len(e.alphabet)) / match_sd).alias("u"),
                ((n - 1) * of(lambda e: abs(e.random_turn - e.turn)) / turn_sd).alias("r"),
                (of(lambda e: abs(e.serial)) * F.sqrt(n)).alias("s"),
            )
            total = lambda w: (w["u"] * uniform + w["r"] * runs + w["s"] * serial) / F.sqrt(w["u"] * w["u"] + w["r"] * w["r"] + w["s"] * w["s"] + 1.8 * w["r"] * w["s"])
            return _tail(bound(weights, total))

        return bound(bound(_kinds(token, number), measured), scored)

    return bound(F.split(token, ""), battery)


def _tested(text: Column) -> Column:
    """Token spans of a text with their class, by encoding and length, and the bin of their randomness."""
    bare = lambda s: F.rtrim(s["value"], F.lit("="))
    length = lambda v: sum(((F.length(v) >= n).cast("int") for n in LENGTHS), F.lit(0))
    bin_of = lambda v, number: F.greatest(F.lit(0), F.least(F.lit(TOP_BIN), F.floor(randomness(v, number) * BINS_PER_DECADE).cast("int")))
    tested = lambda s: bound(
        F.struct(bare(s).alias("token"), encoding_of(bare(s)).alias("number")),
        lambda t: F.struct(s.alias("span"), (t["number"] * (len(LENGTHS) + 1) + length(t["token"])).alias("class"), F.when(t["number"].isNotNull(), bin_of(t["token"], t["number"])).alias("bin")),
    )
    return F.filter(F.transform(match_spans(text, "random", 3, TOKEN), tested), lambda t: t["bin"].isNotNull())


def random_limits(docs: DataFrame, rate: float = 0.01) -> dict[int, int]:
    """Least bin at which tokens of a class count as random, so that at most ``rate`` of them are false.

    Benjamini and Hochberg's rule within each class of one encoding and
    similar length, as short tokens carry less evidence and would else profit
    from long ones. Works on counts per class and bin, at most 77 x 301 of
    them whatever the corpus holds.
    """
    tests = docs.select(F.explode(_tested(F.coalesce(F.col("text"), F.lit("")))).alias("t"))
    counts = tests.groupBy(F.col("t.class").alias("class"), F.col("t.bin").alias("bin")).agg(F.count("*").alias("n"))
    by_class = Window.partitionBy("class")
    found = F.sum("n").over(by_class.orderBy(F.desc("bin")))
    chance = F.pow(F.lit(10.0), -F.col("bin") / BINS_PER_DECADE)
    passing = counts.withColumn("ok", chance * F.sum("n").over(by_class) <= rate * found).where("ok")
    return {r["class"]: r["bin"] for r in passing.groupBy("class").agg(F.min("bin").alias("bin")).collect()}


def find_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """``docs`` with ``spans``: kind, start, end and value of each secret, by start, then kind.

    Kinds: ``assign`` (a value of 6 characters or more assigned to a telling
    name), ``access`` (access key ids), ``hex`` (24 hexadecimal digits or
    more) and ``random`` (tokens that the test battery singles out; they may
    overlap the others). A null text has no spans; an input column ``spans``
    is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    limits = random_limits(docs, rate)
    long_value = lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 6
    random = F.transform(F.filter(_tested(text), lambda t: _passes(t, limits)), lambda t: t["span"]) if limits else match_spans(F.lit(""), "random", 3, TOKEN)
    found = F.concat(match_spans(text, "assign", 0, ASSIGN, long_value), match_spans(text, "access", 1, ACCESS), match_spans(text, "hex", 2, HEX), random)
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value"))))
    return docs.withColumn("spans", F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"))))


def _passes(test: Column, limits: dict[int, int]) -> Column:
    least = F.array(*(F.lit(limits.get(c, TOP_BIN + 1)) for c in range(len(ENCODINGS) * (len(LENGTHS) + 1))))
    return test["bin"] >= F.get(least, test["class"])


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of the known shapes, and all spans."""
    found = find_secrets(SourceTables(spark, source_dir).read("documents"))
    base = ("assign", "access", "hex")
    return found.select(
        "doc_id",
        *(count_kind(F.col("spans"), k).alias(f"n_{k}") for k in base),
        F.sha2(spans_text(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )
