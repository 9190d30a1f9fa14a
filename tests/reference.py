"""Compare a Spark result with a reference SQL query run by DuckDB over the same tables."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A connection with every Parquet table of ``data_dir`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def _sort_key(row: tuple):
    exact = tuple(repr(x) for x in row if not isinstance(x, float))
    approx = tuple(x for x in row if isinstance(x, float))
    return exact, approx


def rows_of(records: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=_sort_key)


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duckdb_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def mismatches(spark_df, con, sql: str, rel: float = 1e-9) -> list[str]:
    """Differences between the two results as a multiset (empty when they agree).

    Rows are sorted on their exact values, then their doubles; doubles must agree to a
    relative ``rel`` (the engines sum in different orders).
    """
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(con, sql)
    if s_cols != d_cols:
        return [f"columns differ: {s_cols} vs {d_cols}"]
    a, b = rows_of(s_rows), rows_of(d_rows)
    if len(a) != len(b):
        return [f"row counts differ: spark {len(a)} vs reference {len(b)}"]
    bad = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_same(p, q, rel) for p, q in zip(x, y))]
    return [f"{len(bad)} rows differ, first: spark {bad[0][0]} vs reference {bad[0][1]}"] if bad else []
