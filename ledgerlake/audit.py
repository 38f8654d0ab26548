"""Run audit: an append-only log of job events.

Each audited step appends a ``STARTED`` event when it begins and a
``SUCCESS`` or ``ERROR`` event, with real times, when it ends. A failure is
recorded and then re-raised, so the caller still sees it. ``run_history``
folds the events of a process into one row per run, newest first.

Row counts come from Spark observations taken during the write, so counting
never runs a second job over the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.schemas import ETL_LOG
from ledgerlake.session import new_run_id
from ledgerlake.sources.tables import Warehouse

STARTED, SUCCESS, ERROR = "STARTED", "SUCCESS", "ERROR"


class RunLog:
    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._seq = 0

    def _event(self, log_id: str, process: str, status: str, rows: int | None, error: str | None) -> None:
        self._seq += 1
        row = (log_id, self._seq, process, dt.datetime.now(), status, rows, error)
        df = self.warehouse.spark.createDataFrame([row], ETL_LOG.schema)
        self.warehouse.append(ETL_LOG, df)

    def run(self, process: str, step: Callable[[], int | None]) -> Any:
        """Run ``step``, which returns the rows it wrote, between start and end events."""
        log_id = new_run_id()
        self._event(log_id, process, STARTED, None, None)
        try:
            rows = step()
        except Exception as exc:
            self._event(log_id, process, ERROR, 0, f"{type(exc).__name__}: {exc}")
            raise
        self._event(log_id, process, SUCCESS, None if rows is None else int(rows), None)
        return rows

    def events(self) -> DataFrame:
        return self.warehouse.read(ETL_LOG)

    def compact(self) -> int:
        """Merge the event files, one for each event, into few; returns the events kept, which are all.

        Readers see the old files or the new ones. Call it between runs, as an
        event written meanwhile would stay behind in the old files.
        """
        return self.warehouse.publish(self.warehouse.stage(ETL_LOG, self.events().hint("rebalance")))


def run_history(events: DataFrame, process: str | None = None) -> DataFrame:
    """One row per run: start, end, final status, rows loaded and error, newest first."""
    ev = events if process is None else events.filter(F.col("process_name") == process)
    runs = ev.groupBy("log_id", "process_name").agg(
        F.min(F.when(F.col("status") == STARTED, F.col("event_time"))).alias("start_time"),
        F.max(F.when(F.col("status") != STARTED, F.col("event_time"))).alias("end_time"),
        F.max_by(F.struct("status", "rows_loaded", "error_message"), F.struct("event_time", "seq")).alias("_last"),
    )
    return runs.select(
        "log_id",
        "process_name",
        "start_time",
        "end_time",
        F.col("_last.status").alias("status"),
        F.col("_last.rows_loaded").alias("rows_loaded"),
        F.col("_last.error_message").alias("error_message"),
    ).orderBy(F.col("start_time").desc_nulls_first(), F.col("log_id"))


def event_trail(events: DataFrame) -> DataFrame:
    """Events in the order they were written, numbered from 1."""
    w = Window.orderBy("event_time", "seq")
    return events.withColumn("seq", F.row_number().over(w).cast("int"))
