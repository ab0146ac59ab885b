"""Comparison of Spark results with the same question asked in SQL to DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, con, sql: str, ordered: bool = False) -> list[str]:
    """Differences between a Spark DataFrame and a SQL query, as readable lines (empty when equal)."""
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    expected = rel.fetchall()
    got = [tuple(r) for r in spark_df.collect()]
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark {spark_df.columns} vs sql {cols}")
    if ordered:
        if [tuple(map(_norm, r)) for r in got] != [tuple(map(_norm, r)) for r in expected]:
            problems.append("ordered rows differ")
    a, b = normalise(got), normalise(expected)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_sql = list((b - a).elements())[:5]
        problems.append(
            f"rows differ: spark {sum(a.values())} sql {sum(b.values())}; "
            f"only in spark {only_spark}; only in sql {only_sql}"
        )
    return problems
