"""Report exchange: export a report to one delimited text file and import an edited copy.

The export writes a header line with the column names in lower case, then
the rows sorted as asked. Text that holds a separator, a quote mark or a line
break stands in double quotes, with quotes inside doubled. Amounts are written as plain decimals with their
full scale (never ``0E-8``), dates as ``yyyy-mm-dd`` and nulls as empty
fields. The import binds columns by name (case-insensitive), checks that
every required column is present before reading any row, parses dates and
reads amounts straight into decimals without passing through floating point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StructType

from ledgerlake.sources.feeds import read_feed, require_columns

EXPORT_SEP = ";"
EXPORT_ENCODING = "UTF-8"


def _as_text(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name.lower()))
    return df.select(*cols)


def export_report(df: DataFrame, path: str, order_by: Sequence[str]) -> str:
    """Write ``df`` sorted by ``order_by`` as one headed, ``;``-separated UTF-8 file under ``path``.

    A report is small (one row per ledger account and side), so it is
    gathered into one sorted partition to give exactly one file.
    """
    text = _as_text(df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]))
    (
        text.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("sep", EXPORT_SEP)
        .option("encoding", EXPORT_ENCODING)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_report_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Data lines of an exported report, in file order, numbered from 1, typed by ``schema``."""
    raw = read_feed(spark, path, sep=EXPORT_SEP, encoding=EXPORT_ENCODING, keep_position=True)
    typed = typed_report(raw, schema)
    order = Window.orderBy("_feed_position")
    return typed.withColumn("line_no", F.row_number().over(order).cast("int")).select(
        "line_no", *[f.name for f in schema.fields]
    )


def typed_report(raw: DataFrame, schema: StructType) -> DataFrame:
    """Text columns bound by name and cast: dates parsed, amounts read as exact decimals."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, DateType):
            c = F.to_date(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, DecimalType):
            c = F.trim(c).cast(f.dataType)
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    keep = ["_feed_position"] if "_feed_position" in raw.columns else []
    return raw.select(*cols, *keep)


def import_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of an edited report file, validated and typed (lazy); raises naming every missing column."""
    raw = read_feed(spark, path, sep=EXPORT_SEP, encoding=EXPORT_ENCODING, keep_position=False)
    require_columns(raw, [f.name for f in schema.fields])
    return typed_report(raw, schema)
