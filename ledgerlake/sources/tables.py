"""Source feeds and stored warehouse tables.

``SourceTables`` reads the delivered feeds, one Parquet table per feed, from a
folder given by the caller. ``Warehouse`` holds the stored tables under a
root folder, one Parquet directory per ``layer.table``, and implements the
write modes the loads and marts need:

* ``overwrite`` (full reload),
* ``append``,
* ``upsert`` (insert new keys, overwrite only the supplied columns of
  existing keys, a supplied null included),
* ``replace_slices`` (replace whole date slices of a partitioned mart,
  clearing requested slices whose recomputation is empty),
* ``stage`` and ``publish`` (write new contents beside the table, look at
  them, then let readers see them, all at once).

Plain Parquet has no MERGE or UPDATE. A write whose input reads the table it
replaces first materialises the new contents with ``checkpoint()`` in the
session's checkpoint folder, then overwrites from there. Tables with buckets
are rewritten only where an update falls. This assumes one writer per table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schemas import TableSpec
from ledgerlake.session import ensure_checkpoint_dir, warehouse_dir


def in_buckets(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``df`` with the bucket of each row's key."""
    return df.withColumn(spec.bucket_column, F.pmod(F.xxhash64(*spec.key), F.lit(spec.buckets)).cast("int"))


class SourceTables:
    """Delivered feeds stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Columns of the table in its order and types; absent columns become null."""
    present = set(df.columns)
    cols = []
    for f in spec.schema.fields:
        c = F.col(f.name) if f.name in present else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def isolate(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder, cutting its lineage.

    Used before overwriting a table the plan reads from; the reliable
    checkpoint survives the loss of an executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@dataclass(frozen=True)
class Staged:
    """Contents written for a table that readers don't see yet."""

    spec: TableSpec
    version: str
    rows: DataFrame
    count: int


class Warehouse:
    """Stored tables under ``root``; ``layer.table`` maps to ``root/layer/table``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> Warehouse:
        """An empty warehouse in a new folder under the session's warehouse dir."""
        return cls(spark, f"{warehouse_dir(spark)}/ledgerlake/{label}-{uuid.uuid4().hex[:12]}")

    def path(self, spec: TableSpec | str) -> str:
        name = spec.name if isinstance(spec, TableSpec) else spec
        layer, table = name.split(".")
        return f"{self.root}/{layer}/{table}"

    def _children(self, path: str) -> list[str]:
        """Names in a folder, none if it doesn't exist, through the Hadoop file system of its path."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []

    def location(self, spec: TableSpec) -> str:
        """Folder that readers see: the version published last, or the table's own folder before any."""
        published = self._children(f"{self.root}/published/{spec.name}")
        return f"{self.root}/versions/{spec.name}/{max(published)}" if published else self.path(spec)

    def exists(self, spec: TableSpec) -> bool:
        """Whether the table was ever written."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.location(spec))
        return bool(path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path))

    def read(self, spec: TableSpec) -> DataFrame:
        """The stored table, or an empty frame with its schema when never written."""
        if self.exists(spec):
            return self._read(spec, self.location(spec)).select(*spec.columns)
        return self.spark.createDataFrame([], spec.schema).select(*spec.columns)

    def _read(self, spec: TableSpec, folder: str) -> DataFrame:
        return self.spark.read.schema(spec.schema).parquet(folder)

    def create(self, spec: TableSpec) -> None:
        """Declare an empty table with the spec's columns, unless it already exists."""
        if not self.exists(spec):
            self._writer(self.spark.createDataFrame([], spec.schema), spec).mode("overwrite").save(self.location(spec))

    def save_report(self, name: str, df: DataFrame) -> str:
        """Store a diagnostic result under ``root/reports/name`` for people and tests to read."""
        path = f"{self.root}/reports/{name}"
        df.write.format("parquet").mode("overwrite").save(path)
        return path

    def report(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/reports/{name}")

    # -- writers -----------------------------------------------------------

    def _writer(self, df: DataFrame, spec: TableSpec, gathered: bool = False):
        slices = spec.partition_by
        if spec.buckets:
            df, slices = in_buckets(df, spec), (*slices, spec.bucket_column)
        if slices:
            # Group each slice into few tasks before writing, so a slice is a
            # few files rather than one per task; adaptive execution splits a
            # heavy slice (a busy day) and merges light ones.
            df = df if gathered else df.hint("rebalance", *slices)
            return df.write.format("parquet").option("compression", "zstd").partitionBy(*slices)
        return df.write.format("parquet").option("compression", "zstd")

    def overwrite(self, spec: TableSpec, df: DataFrame, reads_target: bool = False) -> int:
        """Replace the whole table with ``df``; returns the rows written."""
        out = conform(df, spec)
        if reads_target:
            out = isolate(out)
        obs = Observation(f"overwrite_{uuid.uuid4().hex[:8]}")
        out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
        self._writer(out, spec).mode("overwrite").option("partitionOverwriteMode", "static").save(self.location(spec))
        return int(obs.get["rows"])

    def append(self, spec: TableSpec, df: DataFrame) -> int:
        out = conform(df, spec)
        obs = Observation(f"append_{uuid.uuid4().hex[:8]}")
        out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
        self._writer(out, spec).mode("append").save(self.location(spec))
        return int(obs.get["rows"])

    def upsert(self, spec: TableSpec, updates: DataFrame, keys: Sequence[str] | None = None) -> int:
        """Insert new keys; for stored keys overwrite exactly the columns ``updates`` carries.

        Columns missing from ``updates`` keep their stored values, while a
        supplied null overwrites. Rows with a null key are not written.
        Where the table lies in buckets, those without an update keep their
        files. Returns the number of update rows applied.
        """
        keys = list(keys or spec.key)
        supplied = [c for c in spec.columns if c in updates.columns]
        missing_keys = [k for k in keys if k not in supplied]
        if missing_keys:
            raise ValueError(f"upsert into {spec.name}: update lacks key columns {missing_keys}")
        key_ok = F.lit(True)
        for k in keys:
            key_ok = key_ok & F.col(k).isNotNull()
        typed = {f.name: f.dataType for f in spec.schema.fields}
        u = updates.filter(key_ok).select(*[F.col(c).cast(typed[c]).alias(c) for c in supplied])
        obs = Observation(f"upsert_{uuid.uuid4().hex[:8]}")
        u = u.observe(obs, F.count(F.lit(1)).alias("rows"))
        if not self.exists(spec):
            return self.overwrite(spec, u)
        folder = self.location(spec)
        partly = keys == list(spec.key) and spec.buckets and any(c.startswith(f"{spec.bucket_column}=") for c in self._children(folder))
        target = self._read(spec, folder)
        if partly:
            u = isolate(u)
            # At most one number for each bucket.
            touched = [r[0] for r in in_buckets(u, spec).select(spec.bucket_column).distinct().collect()]
            target = target.filter(F.col(spec.bucket_column).isin(touched))
        target, u = target.select(*spec.columns), u.withColumn("_supplied", F.lit(True))
        joined = target.alias("t").join(u.alias("u"), keys, "full_outer")
        cols = []
        for c in spec.columns:
            if c in keys:
                cols.append(F.col(c))
            elif c in supplied:
                cols.append(F.when(F.col("u._supplied"), F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
            else:
                cols.append(F.col(f"t.{c}").alias(c))
        result = joined.select(*cols)
        if partly:
            self._writer(isolate(conform(result, spec)), spec).mode("overwrite").option("partitionOverwriteMode", "dynamic").save(folder)
        else:
            self.overwrite(spec, result, reads_target=True)
        return int(obs.get["rows"])

    def stage(self, spec: TableSpec, df: DataFrame) -> Staged:
        """Write ``df`` as the next version of a table without showing it to readers."""
        last = max(self._children(f"{self.root}/published/{spec.name}"), default="0-")
        version = f"{int(last.split('-')[0]) + 1:09d}-{uuid.uuid4().hex[:12]}"
        folder = f"{self.root}/versions/{spec.name}/{version}"
        obs = Observation(f"stage_{version}")
        out = conform(df, spec).observe(obs, F.count(F.lit(1)).alias("rows"))
        self._writer(out, spec).save(folder)
        return Staged(spec, version, self._read(spec, folder).select(*spec.columns), int(obs.get["rows"]))

    def publish(self, staged: Staged) -> int:
        """Let readers see a staged version; returns its rows.

        Creating one empty file is the whole step, so it is done or not done.
        Earlier versions stay as they are until the storage expires them.
        """
        mark = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/published/{staged.spec.name}/{staged.version}")
        mark.getFileSystem(self.spark._jsc.hadoopConfiguration()).create(mark, False).close()
        return staged.count

    def replace_slices(
        self,
        spec: TableSpec,
        df: DataFrame,
        values: Iterable,
        column: str | None = None,
        reads_target: bool = False,
        gathered: bool = False,
    ) -> int:
        """Replace the slices ``column in values`` with the rows of ``df`` for them.

        Slices in ``values`` that ``df`` has no rows for are cleared; other
        slices are untouched. Returns the rows written. ``gathered`` says that
        the rows of a slice already come from few tasks.
        """
        column = column or spec.partition_by[0]
        values = [str(v) for v in values]
        out = conform(df, spec).filter(F.col(column).cast("string").isin(values))
        if reads_target:
            out = isolate(out)
        obs = Observation(f"slices_{uuid.uuid4().hex[:8]}")
        out = out.observe(
            obs,
            F.count(F.lit(1)).alias("rows"),
            F.collect_set(F.col(column).cast("string")).alias("present"),
        )
        (
            self._writer(out, spec, gathered)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .save(self.location(spec))
        )
        result = obs.get
        present = set(result["present"] or [])
        empty_schema = conform(self.spark.createDataFrame([], spec.schema), spec).drop(column)
        for value in values:
            if value not in present:
                empty_schema.write.format("parquet").mode("overwrite").save(f"{self.location(spec)}/{column}={value}")
        return int(result["rows"])
