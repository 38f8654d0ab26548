"""Token totals by source, language and tokenizer, kept current by signed changes."""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerlake.llm.common import row_mark, stored
from ledgerlake.operators.dedup import keep_last
from ledgerlake.session import ensure_checkpoint_dir
from ledgerlake.sources.tables import SourceTables

#: How text is split before byte pairs are merged: the rule that the rank files were made with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the rule above has it, in runs that would exhaust its matcher.
LONG_GAP = re.compile(r"[^\S\x1c-\x1f]{10000,}")
KEYS = ["source", "lang", "tokenizer"]
SCHEMA = "batch long, doc_id long, mark long, source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(encoding: tiktoken.Encoding, text: str) -> int:
    """Number of tokens of a text, whatever the length of its white space.

    The splitting rule takes a run of white space as one piece, but leaves its
    last character to a word that follows; long runs are taken out that way
    and encoded by themselves.
    """
    total, at = 0, 0
    for gap in LONG_GAP.finditer(text):
        end = gap.end() - (gap.end() < len(text))
        total += len(encoding.encode_ordinary(text[at : gap.start()])) + len(encoding._encode_single_piece(text[gap.start() : end]))
        at = end
    return total + len(encoding.encode_ordinary(text[at:]))


def token_count(text: Column, ranks: bytes) -> Column:
    """Number of tokens of a text under a byte-pair vocabulary; ``ranks`` is the content of a ``.tiktoken`` file."""

    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        merges = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        for batch in texts:
            yield batch.map(lambda t: count_tokens(encoding, t)).astype("int64")

    return F.pandas_udf(counted, LongType(), F.PandasUDFType.SCALAR_ITER)(F.coalesce(text, F.lit("")))


class TokenRollup:
    """Additive totals of documents and tokens in a folder of signed changes, one subfolder for each batch.

    Each batch stores, per changed document, -1 and its old count where it
    was, and +1 and its new count where it is now. Totals are plain sums, so
    batches can be added up in any order. A batch is written under its own
    number and replaces what an earlier attempt left there: committing it again
    changes nothing. Batches are numbered in the order in which they happened.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def changes(self) -> DataFrame:
        """All signed changes so far; no rows before the first batch."""
        return self.spark.read.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(self.path)

    def commit(self, batch: int, changed: DataFrame, tokenizer: str, ranks: bytes) -> None:
        """Record a batch: rows of ``changed`` are documents as they are now, ``deleted`` ones are gone.

        ``changed`` has doc_id, text, source, lang and, where documents can go,
        a boolean ``deleted``. A document that the rollup holds is revised, any
        other is inserted; deleting an unknown one does nothing. Nulls in
        source and lang are groups of their own and a null text has 0 tokens.
        Rows that repeat a doc_id within a batch are one document and must
        agree; of differing ones that with the largest hash is taken. Rows
        without a doc_id are told apart by their text instead: each text is a
        document, which a later row with the same text revises or deletes.
        Other columns are ignored.
        """
        gone = F.coalesce(F.col("deleted"), F.lit(False)) if "deleted" in changed.columns else F.lit(False)
        key = [F.col(c).cast("string").alias(c) for c in ("source", "lang")]
        changed = changed.withColumn("doc_id", F.col("doc_id").cast("long"))
        unnamed = F.when(F.col("doc_id").isNull(), F.col("mark")).alias("unnamed")
        live = changed.where(~gone).select("doc_id", row_mark().alias("mark"), *key, token_count(F.col("text"), ranks).alias("tokens"))
        new = (
            live.groupBy("doc_id", unnamed).agg(F.max(F.struct("mark", "source", "lang", "tokens")).alias("d"))
            .select("doc_id", "d.mark", "d.source", "d.lang", F.lit(tokenizer).alias("tokenizer"), F.lit(1).cast("long").alias("documents"), "d.tokens")
        )
        out = new
        if batch_before := self._before(batch):
            ids = changed.select("doc_id", row_mark().alias("mark")).select("doc_id", unnamed).distinct()
            same = [F.col(f"h.{c}").eqNullSafe(F.col(f"i.{c}")) for c in ("doc_id", "unnamed")]
            held = batch_before.where(F.col("tokenizer") == tokenizer).select("*", unnamed).alias("h").join(ids.alias("i"), same, "left_semi")
            old = (
                held.groupBy("doc_id", "mark", *KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents <> 0").withColumns({c: -F.col(c) for c in ("documents", "tokens")})
            )
            out = new.unionByName(old)
        out.select(F.lit(batch).cast("long").alias("batch"), *[c.split()[0] for c in SCHEMA.split(", ")[1:]]).write.mode("overwrite").parquet(f"{self.path}/batch-{batch}")

    def _before(self, batch: int) -> DataFrame | None:
        """Changes of earlier batches, or None before the first: the folder doesn't exist then."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        if not folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder):
            return None
        return self.changes().where(F.col("batch") < batch)

    def totals(self) -> DataFrame:
        """Documents and tokens per source, language and tokenizer; groups that have emptied are left out."""
        sums = self.changes().groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents <> 0")


def new_rollup(spark: SparkSession) -> TokenRollup:
    """An empty rollup in the session's shared checkpoint folder."""
    return TokenRollup(spark, f"{ensure_checkpoint_dir(spark)}/{uuid.uuid4().hex}")


def vocabulary(ranks_file: str | None = None) -> tuple[str, bytes]:
    """Name and content of a rank file: by default the multilingual one in the folder that ``TOKENIZER_DIR`` names."""
    file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(file, "rb") as f:
        return os.path.basename(file).removesuffix(".tiktoken"), f.read()


def token_rollup_changes(spark: SparkSession, source_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Documents and tokens per source and language before and after a second delivery.

    ``document_feed`` is the first delivery; ``document_changes`` deletes,
    revises and adds documents. The last row of a document counts in each.
    Groups that a delivery leaves without documents have 0.
    """
    tables, rollup, (name, ranks) = SourceTables(spark, source_dir), new_rollup(spark), vocabulary(ranks_file)
    rollup.commit(1, keep_last(tables.read("document_feed"), ["doc_id"]), name, ranks)
    before = stored(rollup.totals())
    rollup.commit(2, keep_last(tables.read("document_changes"), ["doc_id"]), name, ranks)
    sides = {"before": before, "after": rollup.totals()}
    columns = [f"{c}_{side}" for side in sides for c in ("documents", "tokens")]
    rows = [df.select("source", "lang", *(F.col(c).alias(f"{c}_{side}") for c in ("documents", "tokens"))) for side, df in sides.items()]
    return rows[0].unionByName(rows[1], allowMissingColumns=True).groupBy("source", "lang").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns))
