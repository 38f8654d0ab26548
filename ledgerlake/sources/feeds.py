"""Delivered feeds: reading, validation and loading into stored tables.

A feed is a delimited text file with a header, or a Parquet table with the
same columns. Loading one feed is:

1. check the required columns (all missing ones are named at once);
2. parse text dates and cast every column by name to the table's type;
3. apply the feed's transform hook;
4. deduplicate - keep the last delivery of each key, or collapse identical
   rows for keyless postings;
5. write - upsert on the key, or reload the whole table (an empty feed
   leaves the stored table alone, and so does a run that breaks off);
6. log the run with its row count, recording and re-raising a failure.

Within a text feed the delivery order is the file order. It is captured at
the scan from the file path, the split start and the row's position within
the split, so "last delivery" survives any number of splits. A file in which
quoted texts run over several lines can't be split and is read by one task.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from ledgerlake.audit import RunLog
from ledgerlake.functions.codes import FEED_DATE_FORMATS, normalize_currency_code, parse_date
from ledgerlake.operators.dedup import FEED_ROW, as_loaded, distinct_rows, keep_last
from ledgerlake.operators.quality import constraint_violations
from ledgerlake.schemas import TableSpec
from ledgerlake.sources.tables import Warehouse, isolate

log = logging.getLogger(__name__)

FEED_POSITION = "_feed_position"


class MissingColumnsError(ValueError):
    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__("feed lacks required columns: " + ", ".join(self.missing))


class BrokenRulesError(ValueError):
    """A delivery holds rows that the stored table's declared rules forbid."""


def require_rules(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``df`` unchanged when every row keeps the rules of ``spec``, a full key included; otherwise raise naming the broken ones."""
    spec = replace(spec, not_null=tuple(dict.fromkeys((*spec.not_null, *spec.key))))
    broken = constraint_violations(df, spec).filter("violations > 0").orderBy("rule", "column_name").collect()
    if broken:
        raise BrokenRulesError(f"{spec.name}: " + "; ".join(f"{r['rule']} {r['column_name']}: {r['violations']} rows" for r in broken))
    return df


def lower_headers(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating-point NaN values turned into nulls; other columns untouched."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("double", "float"):
            cols.append(F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Required columns absent from ``df``, matched case-insensitively, in required order."""
    present = {c.lower() for c in df.columns}
    return [c for c in required if c.lower() not in present]


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """``df`` unchanged when every required column is present; otherwise raise naming all missing."""
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(missing)
    return df


def has_broken_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted text of the file goes on in the next line: then some line has an odd number of quote marks."""
    quotes = F.length(F.regexp_replace("value", '[^"]', ""))
    return bool(spark.read.text(path).filter(quotes % 2 == 1).take(1))


def read_feed(
    spark: SparkSession, path: str, sep: str = ";", encoding: str = "UTF-8", keep_position: bool = True, line_breaks: bool | None = None
) -> DataFrame:
    """A headed delimited file as all-string columns with lower-cased names.

    Columns are bound by name later, never by position. Empty fields read
    as null. With ``keep_position`` a sortable ``_feed_position`` records the
    delivery order of each row. Text in double quotes may hold separators,
    doubled quotes and line breaks; ``line_breaks`` states whether any does,
    and where it is None the file is searched for them first.

    Spark has no reader for Windows-1252, which differs from Latin-1 in the
    bytes 80 to 9F only: such a feed is read as Latin-1 and these are replaced.
    """
    windows = encoding.lower() in ("cp1252", "windows-1252")
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", "ISO-8859-1" if windows else encoding)
        .option("escape", '"')
        .option("multiLine", has_broken_lines(spark, path) if line_breaks is None else line_breaks)
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    df = lower_headers(df)
    text = df.columns
    if keep_position:
        df = df.withColumn(
            FEED_POSITION,
            F.struct(
                F.col("_metadata.file_path"),
                F.col("_metadata.file_block_start"),
                F.monotonically_increasing_id(),
            ),
        )
    if windows:
        codes = range(0x80, 0xA0)
        meant = "".join(bytes([c]).decode("cp1252", "ignore") or chr(c) for c in codes)
        df = df.withColumns({c: F.translate(c, "".join(map(chr, codes)), meant) for c in text})
    return df


def cast_to(df: DataFrame, spec: TableSpec, date_formats: Sequence[str] = FEED_DATE_FORMATS) -> DataFrame:
    """Columns of ``spec`` present in ``df`` cast by name; text dates parsed with ``date_formats``.

    Columns the table does not know, other than ordering columns, are dropped.
    """
    types = {f.name: f.dataType for f in spec.schema.fields}
    cols = []
    for c in df.columns:
        if c in types:
            t = types[c]
            src_type = df.schema[c].dataType
            if isinstance(t, DateType) and not isinstance(src_type, DateType):
                cols.append(parse_date(F.col(c), date_formats).alias(c))
            else:
                cols.append(F.col(c).cast(t).alias(c))
        elif c in (FEED_ROW, FEED_POSITION):
            cols.append(F.col(c))
    return nan_to_null(df.select(*cols))


@dataclass
class FeedSpec:
    """How one feed is loaded."""

    table: TableSpec
    source: str
    mode: str = "upsert"  # or "reload"
    dedup: str = "last"  # or "rows" (identical rows only) or "none"
    required: Sequence[str] = ()
    transform: Callable[[DataFrame], DataFrame] | None = None
    sep: str = ";"
    encoding: str = "UTF-8"
    date_formats: Sequence[str] = FEED_DATE_FORMATS
    guarded: bool = False  # refuse the whole delivery if a row breaks the table's rules

    @property
    def process_name(self) -> str:
        return self.table.process_name


@dataclass
class LoadResult:
    process_name: str
    rows_read: int
    rows_written: int

    @property
    def rows_dropped(self) -> int:
        return self.rows_read - self.rows_written


def normalize_codes_transform(column: str) -> Callable[[DataFrame], DataFrame]:
    """Feed hook replacing a raw numeric currency code by its canonical text."""

    def apply(df: DataFrame) -> DataFrame:
        return df.withColumn(column, normalize_currency_code(column)) if column in df.columns else df

    return apply


def prepare(spec: FeedSpec, feed: DataFrame) -> DataFrame:
    """Validated, typed, transformed and deduplicated rows of a feed (lazy)."""
    feed = lower_headers(feed)
    require_columns(feed, spec.required or [k for k in spec.table.key])
    typed = cast_to(feed, spec.table, spec.date_formats)
    if spec.transform is not None:
        typed = typed.transform(spec.transform)
    table_cols = [c for c in spec.table.columns if c in typed.columns]
    if spec.dedup == "rows":
        return distinct_rows(typed.select(*table_cols))
    if spec.dedup == "last":
        order = FEED_ROW if FEED_ROW in typed.columns else FEED_POSITION
        if order not in typed.columns:
            raise ValueError(f"{spec.source}: no delivery order column to keep the last delivery")
        # Rows without a full key are not loaded, but a guard has to see them.
        last = keep_last if spec.guarded else as_loaded
        return last(typed, list(spec.table.key), order_by=order).select(*table_cols)
    return typed.select(*table_cols)


def load_feed(warehouse: Warehouse, run_log: RunLog, spec: FeedSpec, feed: DataFrame) -> LoadResult:
    """Load one delivered feed into its stored table, logged as the table's process name."""
    result: dict[str, int] = {}

    def step() -> int:
        obs = Observation(f"feed_{spec.table.name}")
        rows = prepare(spec, feed.observe(obs, F.count(F.lit(1)).alias("rows")))
        if spec.mode == "reload":
            staged = warehouse.stage(spec.table, rows)
            if spec.guarded:
                require_rules(staged.rows, spec.table)
            written = warehouse.publish(staged) if obs.get["rows"] else 0
        else:
            written = warehouse.upsert(spec.table, require_rules(isolate(rows), spec.table) if spec.guarded else rows)
        result.update(read=int(obs.get["rows"]), written=written)
        return written

    run_log.run(spec.process_name, step)
    res = LoadResult(spec.process_name, result["read"], result["written"])
    log.info("%s: read %d rows, wrote %d, dropped %d repeated", res.process_name, res.rows_read, res.rows_written, res.rows_dropped)
    return res


def load_text_feed(warehouse: Warehouse, run_log: RunLog, spec: FeedSpec, path: str) -> LoadResult:
    """Load a delivered text file with the separator and encoding of its ``spec``."""
    return load_feed(warehouse, run_log, spec, read_feed(warehouse.spark, path, spec.sep, spec.encoding))


def load_feeds(
    warehouse: Warehouse, run_log: RunLog, plan: Sequence[tuple[FeedSpec, DataFrame]]
) -> list[LoadResult]:
    """Load feeds in order; each commits alone and the first failure stops the job."""
    results = []
    for spec, feed in plan:
        results.append(load_feed(warehouse, run_log, spec, feed))
    return results
