"""Every named query against its reference SQL, run by DuckDB on the same tables."""

import inspect

import pytest

from tillroll.operators import (
    analysis_sql,
    audit_sql,
    baskets_sql,
    marts_sql,
    quality_sql,
    reports_sql,
    staging_sql,
    timelines_sql,
)
from tillroll.plans import jobs

from .oracle import compare, data_dir, duck

SQL_MODULES = [staging_sql, marts_sql, quality_sql, analysis_sql, reports_sql, audit_sql, baskets_sql, timelines_sql]


def _pairs():
    sql = {}
    for module in SQL_MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and isinstance(value, str):
                sql[name[: -len("_SQL")].lower()] = value
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and name in sql:
            yield name, fn, sql[name]


PAIRS = sorted(_pairs())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name, job, sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_reference_sql(spark, name, job, sql, scale):
    tables = data_dir(scale)
    assert compare(job(spark, tables), duck(tables), sql) == []
