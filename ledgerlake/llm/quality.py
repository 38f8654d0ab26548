"""Quality rules whose limits follow the corpus: quantile sketches per language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import GAP, WHITE, bound, row_mark, stored
from ledgerlake.sources.tables import SourceTables

SYMBOLS = "#*$%&|<>"
#: Measure -> least spread that counts. A group in which nearly all texts agree
#: has quartiles that coincide; without a floor its limit would sit on them.
SLACK = {"symbol_share": 0.02, "capital_share": 0.05, "dup_line_share": 0.15, "repeat_share": 0.15, "mean_word": 1.5}


def _words_in_repeated_windows(words: Column) -> Column:
    """How many words lie in a 3-word window that occurs at least twice.

    Each window's hash and position share one long, the position in as many
    low bits as the text needs, so that sorting brings equal windows together.
    """

    def measured(bits: Column) -> Column:
        n = F.size(words)
        shift = lambda f, x: F.call_function(f, x, bits)
        keys = F.transform(
            F.sequence(F.lit(0), n - 3),
            lambda i: shift("shiftleft", F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))).bitwiseOR(i.cast("long")),
        )

        mask = shift("shiftleft", F.lit(1).cast("long")) - 1

        def repeated(s: Column) -> Column:
            # Equal hashes are rare but for equal words; these are compared as well.
            word = lambda x, k: F.get(words, (x.bitwiseAND(mask) + k).cast("int"))
            equal = lambda a, b: (word(a, 0) == word(b, 0)) & (word(a, 1) == word(b, 1)) & (word(a, 2) == word(b, 2))
            same = lambda a, b: F.coalesce((shift("shiftright", a) == shift("shiftright", b)) & equal(a, b), F.lit(False))
            hits = F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1)))
            at = F.sort_array(F.transform(hits, lambda x: x.bitwiseAND(mask)))
            new = bound(at, lambda p: F.transform(p, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(p, i + 1) - x, F.lit(3).cast("long")))))
            return F.aggregate(new, F.lit(0).cast("long"), lambda a, x: a + x)

        return bound(F.sort_array(keys), repeated)

    bits = F.ceil(F.log2(F.size(words) + F.lit(1))).cast("int")
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(bound(bits, measured))


def measures(docs: DataFrame) -> DataFrame:
    """Per row: id, mark, language, source, the counts of its text and the shares that the rules judge.

    A null text counts as empty. Lines without a word are no repeated lines.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = lambda c, chars: F.length(F.translate(c, chars, ""))
    words = F.filter(F.split(text, GAP, -1), lambda w: w != "")
    lines = F.filter(F.split(text, "\n", -1), lambda x: bare(x, WHITE) > 0)
    counted = docs.select(
        "doc_id",
        row_mark().alias("mark"),
        F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"),
        bare(text, WHITE).cast("long").alias("word_chars"),
        (F.length(text) - bare(text, SYMBOLS)).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).alias("capitals"),
        bound(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"))).alias("lines"),
        bound(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), _words_in_repeated_windows(w).alias("again"))).alias("words"),
    )
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b).cast("double")), F.lit(0.0))
    return counted.select(
        "doc_id", "mark", "lang", "source",
        F.col("words.n").alias("n_words"), "word_chars", "n_symbols",
        F.col("lines.again").alias("n_dup_lines"), F.col("words.again").alias("n_repeat_words"),
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("capitals", "word_chars").alias("capital_share"),
        share("lines.again", "lines.all").alias("dup_line_share"),
        share("words.again", "words.n").alias("repeat_share"),
        share("word_chars", "words.n").alias("mean_word"),
    )


def limits(measured: DataFrame, spread: float = 3.0, prior_docs: int = 20) -> DataFrame:
    """Upper limit of each measure per language and source: upper quartile plus ``spread`` interquartile ranges.

    Sketches are built per group and merged upwards. The limit of a group is
    a mean of its own and that of its language, weighed by its number of
    documents against ``prior_docs``; that of a language likewise leans on the
    whole corpus. So the limits of a growing group move steadily to its own.
    """
    groups = stored(measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in SLACK)))
    merged = lambda df: df.agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in SLACK))

    def fences(df: DataFrame, name: str) -> DataFrame:
        q = lambda m, p: F.kll_sketch_get_quantile_double(F.col(m), F.lit(p))
        fence = lambda m: q(m, 0.75) + spread * F.greatest(q(m, 0.75) - q(m, 0.25), F.lit(SLACK[m]))
        keys = [c for c in ("lang", "source") if c in df.columns]
        return df.select(*(F.col(k).alias(f"{name}_{k}") for k in keys), F.col("n").alias(f"{name}_n"), F.struct(*(fence(m).alias(m) for m in SLACK)).alias(name))

    def leaning(name: str, wider: Column) -> Column:
        own = F.col(f"{name}_n") / (F.col(f"{name}_n") + prior_docs)
        return F.struct(*((own * F.col(name)[m] + (1 - own) * wider[m]).alias(m) for m in SLACK))

    by_lang = fences(merged(groups.groupBy("lang")), "of_lang").join(F.broadcast(fences(merged(groups.groupBy()), "of_all")))
    by_lang = by_lang.select("of_lang_lang", leaning("of_lang", F.col("of_all")).alias("wider"))
    return (
        fences(groups, "own").join(by_lang, F.col("own_lang").eqNullSafe(F.col("of_lang_lang")))
        .select(F.col("own_lang").alias("limit_lang"), F.col("own_source").alias("limit_source"), leaning("own", F.col("wider")).alias("limit"))
    )


def judge(measured: DataFrame, spread: float = 3.0, prior_docs: int = 20) -> DataFrame:
    """``measured`` with ``base_failed``, ``kept`` and, for a rejected row, the measures over their limit (``over``).

    A text fails the base rule with fewer than 50 words or with more than half
    of its words in repeated windows, and is then rejected whatever the limits.
    """
    rules = limits(measured, spread, prior_docs)
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    over = F.array_compact(F.array(*(F.when(F.col(m) > F.col("limit")[m], F.lit(m)) for m in SLACK)))
    return (
        measured.join(rules, F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source")), "left")
        .withColumn("base_failed", base)
        .withColumn("over", over)
        .withColumn("kept", ~F.col("base_failed") & (F.size("over") == 0))
        .drop("limit", "limit_lang", "limit_source")
    )


def filter_quality(docs: DataFrame, spread: float = 3.0, prior_docs: int = 20) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns.

    Repeated rows pass or fail together; a null text has no words and fails;
    null languages and sources form groups of their own. An empty table stays
    empty. Extra columns are carried and never read.
    """
    passed = judge(stored(measures(docs)), spread, prior_docs).where("kept").select(F.col("mark").alias("_mark"), F.col("doc_id").alias("_id"))
    return docs.join(passed, (row_mark() == F.col("_mark")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = judge(stored(measures(SourceTables(spark, source_dir).read("documents"))))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "over")
