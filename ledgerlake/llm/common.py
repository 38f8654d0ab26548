"""Shared pieces of the corpus operators: storage, word splitting and span lists as SQL expressions."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir

WHITE = " \t\n\x0b\f\r"
#: White space that separates words; everything else belongs to a word.
GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet in the session's shared checkpoint folder and read back.

    Cuts the lineage, so that an executor lost later costs no recomputation.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def row_mark(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A hash of a row's id and text: equal rows share it, and no other column matters."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def match_spans(text: Column, kind: str, rank: int, pattern: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as structs (rank, kind, start, end, value).

    Positions are code points, the end exclusive. The text between matches
    gives the positions: a match starts where the pieces before it end.
    ``keep`` decides on a match by its text; what it refuses is dropped.
    """
    span = "struct<rank:int,kind:string,start:int,end:int,value:string>"

    def placed(found: Column) -> Column:
        between = F.split(text, pattern, -1)
        steps = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda gap, m: F.struct(F.length(gap).alias("gap"), m.alias("value")))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

        def add(acc: Column, step: Column) -> Column:
            begin = acc["at"] + step["gap"]
            end = begin + F.length(step["value"])
            one = F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), step["value"].alias("value"))
            return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(one)).alias("spans"))

        return F.aggregate(steps, start, add, lambda acc: acc["spans"])

    none = F.array().cast(f"array<{span}>")
    spans = bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) == 0, none).otherwise(placed(found)))
    return F.filter(spans, lambda s: keep(s["value"])) if keep else spans


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
