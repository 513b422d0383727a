"""Each job that has reference SQL returns the same rows as DuckDB over the same tables."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from listory.oracles import STATEMENTS, TABLES, oracle_statements
from listory.plans import jobs


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    yield root, con
    con.close()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, tables, name):
    root, duck = tables
    sql = oracle_statements()[name]
    rel = duck.execute(sql)
    want_cols = [d[0] for d in rel.description]
    want = _rows(rel.fetchall())
    df = getattr(jobs, name)(spark, root)
    assert df.columns == want_cols
    got = _rows(df.collect())
    assert len(got) == len(want)
    assert got == want
