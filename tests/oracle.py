"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("retail_lines", "late_lines", "stock_codes")


def data_dir(scale: str) -> str:
    """Folder of one scale of the shared test tables (``TEST_DATA_DIR``/scale).

    Skips the calling test when that folder is not there.
    """
    import pytest

    path = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables at {path}")
    return path


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, decimal.Decimal):
        return ("n", v.normalize() if v != 0 else decimal.Decimal(0))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("d", v)
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", str(v))


def _rows(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def compare(df, con: duckdb.DuckDBPyConnection, sql: str) -> list[str]:
    """Differences between the DataFrame and the query result (empty if equal)."""
    rel = con.sql(sql)
    problems = []
    if [c.lower() for c in rel.columns] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: {rel.columns} vs {df.columns}")
        return problems
    spark_rows = _rows(df.collect())
    duck_rows = _rows(rel.fetchall())
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row count {len(spark_rows)} (spark) vs {len(duck_rows)} (duckdb)")
    if spark_rows != duck_rows:
        only_s = [r for r in spark_rows if r not in set(duck_rows)][:3]
        only_d = [r for r in duck_rows if r not in set(spark_rows)][:3]
        problems.append(f"values differ; spark only {only_s}; duckdb only {only_d}")
    return problems
