"""Version history of a table that is delivered as full snapshots without validity dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.audit import RunLog
from ledgerlake.functions.codes import OPEN_END
from ledgerlake.functions.temporal import DateLike, as_date, lit_date
from ledgerlake.schemas import TableSpec
from ledgerlake.sources.tables import Warehouse


def with_snapshot(history: DataFrame, snapshot: DataFrame, at: DateLike, key: str, start: str, end: str) -> DataFrame:
    """``history`` after a full snapshot of the day ``at``.

    A row whose attributes are unchanged (null equals null) keeps its open
    version. A changed one closes it on the day before and opens another; a
    row missing from the snapshot is closed, and one that is new or has
    returned is opened. ``snapshot`` holds one row per ``key``.

    What earlier calls made of ``at`` and later days is taken back first, so a
    snapshot that arrives again changes nothing and a corrected one replaces
    the first; snapshots after it must then follow again.
    """
    attributes = [c for c in history.columns if c not in (key, start, end)]
    eve, forever = lit_date(as_date(at) - dt.timedelta(days=1)), lit_date(OPEN_END)
    before = history.filter(F.col(start) < lit_date(at)).withColumn(end, F.when(F.col(end) >= eve, forever).otherwise(F.col(end)))
    closed = before.filter(F.col(end) < forever)
    held = before.filter(F.col(end) == forever).select(F.col(key), F.col(start).alias("_start"), F.struct(*attributes).alias("_old"))
    given = snapshot.select(F.col(key), F.struct(*attributes).alias("_new"))
    same = F.col("_old").isNotNull() & F.col("_old").eqNullSafe(F.col("_new"))
    version = lambda since, until, values: F.struct(since.alias("since"), until.alias("until"), values.alias("row"))
    old = F.when(F.col("_old").isNotNull(), version(F.col("_start"), F.when(same, forever).otherwise(eve), F.col("_old")))
    new = F.when(F.col("_new").isNotNull() & ~same, version(lit_date(at), forever, F.col("_new")))
    rows = held.join(given, key, "full_outer").select(key, F.inline(F.array_compact(F.array(old, new))))
    return closed.unionByName(rows.select(key, F.col("since").alias(start), F.col("until").alias(end), "row.*")).select(*history.columns)


def load_snapshot(warehouse: Warehouse, log: RunLog, spec: TableSpec, snapshot: DataFrame, at: DateLike, key: str, start: str, end: str) -> int:
    """Bring the stored history up to the snapshot of ``at``, logged with the rows it then holds.

    The new history is written beside the old one and shown at once, so a run
    that breaks off leaves the stored history as it was.
    """
    df = with_snapshot(warehouse.read(spec), snapshot, at, key, start, end)
    return log.run(spec.process_name, lambda: warehouse.publish(warehouse.stage(spec, df)))
