"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact, mix.

Each stage takes (spark, docs, source_dir), works on all that the stage before
it kept and returns a DataFrame with the columns of ``docs``; the mix, the last
one, adds ``copy``. ``run`` writes the result of each stage in the session's
shared checkpoint folder and reads it back as the input of the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.common import stored
from ledgerlake.llm.decontaminate import drop_leaks
from ledgerlake.llm.mixing import draw_mix
from ledgerlake.llm.pii import redact_pii
from ledgerlake.llm.quality import filter_quality
from ledgerlake.llm.similar import drop_similar
from ledgerlake.sources.tables import SourceTables


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return filter_quality(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_similar(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, SourceTables(spark, source_dir).read("benchmark"))


def private_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with personal data replaced by placeholders."""
    return redact_pii(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's target asks for."""
    return draw_mix(docs)


STAGES = [
    ("quality rules", good_documents),
    ("similar documents", distinct_documents),
    ("benchmark leaks", clean_documents),
    ("personal data", private_documents),
    ("source mix", mixed_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training mix made from the ``documents`` of a folder."""
    docs = SourceTables(spark, source_dir).read("documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir))
    return STAGES[-1][1](spark, docs, source_dir)
