"""Compare a Spark result with an SQL statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (int, str, bool, dt.date)):
        return v
    return str(v)


def rows_of(records) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in records)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, ignore_columns=()) -> tuple[bool, str]:
    """``(equal, message)`` comparing columns by name and rows as multisets."""
    rel = con.sql(sql)
    d_cols = list(rel.columns)
    s_cols = list(spark_df.columns)
    if [c.lower() for c in d_cols] != [c.lower() for c in s_cols]:
        return False, f"columns differ: spark {s_cols} vs sql {d_cols}"
    keep = [i for i, c in enumerate(s_cols) if c not in ignore_columns]
    s_rows = rows_of([tuple(r[i] for i in keep) for r in spark_df.collect()])
    d_rows = rows_of([tuple(r[i] for i in keep) for r in rel.fetchall()])
    if s_rows == d_rows:
        return True, f"{sum(s_rows.values())} rows equal"
    only_s = list((s_rows - d_rows).items())[:5]
    only_d = list((d_rows - s_rows).items())[:5]
    return False, (
        f"spark {sum(s_rows.values())} rows, sql {sum(d_rows.values())} rows; "
        f"only in spark {only_s}; only in sql {only_d}"
    )
