"""Spark jobs against the DuckDB SQL that states their result."""

import duckdb
import pytest

from conftest import data_dir
from keyledger.plans import history_jobs, route_jobs
from keyledger.plans.oracle import ORACLE_SQL
from keyledger.schemas import TABLES

JOBS = {name: getattr(history_jobs, name, None) or getattr(route_jobs, name) for name in ORACLE_SQL}


def duck(root):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


def key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_equals_sql(spark, scale, name):
    root = data_dir(scale)
    got = JOBS[name](spark, root)
    expected = duck(root).execute(ORACLE_SQL[name]).fetchall()
    cols = got.columns
    got_rows = sorted((tuple(norm(v) for v in r) for r in got.collect()), key=key)
    exp_rows = sorted((tuple(norm(v) for v in r) for r in expected), key=key)
    assert len(got_rows) == len(exp_rows), name
    assert got_rows == exp_rows, (name, cols)
