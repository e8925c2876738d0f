"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import json
import math
import os

import duckdb
import pytest

from bibflow.jobs import pages, runs, storage, streams, works
from bibflow.jobs.sql import oracle_queries
from bibflow.sources.tables import TABLES
from tests.samples import sample_pages, sample_requests, sample_works
from tests.tables import write_tables

SQL = oracle_queries()
MODULES = (works, pages, storage, runs, streams)


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def normal(v):
    if isinstance(v, str) and v[:1] == "{":
        # JSON objects are compared as parsed JSON (key order is not part of the result).
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    if isinstance(v, dict):
        return tuple(normal(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    return v


def rows_of(records, columns):
    return sorted((tuple(normal(r[c]) for c in columns) for r in records), key=repr)


@pytest.fixture(scope="module")
def made(spark):
    return write_tables(spark, works=sample_works(), work_pages=sample_pages(), refresh_requests=sample_requests())


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "made"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_dir, made, folder, name):
    tables = made if folder == "made" else os.path.join(data_dir, folder)
    df = job(name)(spark, tables)
    columns = df.columns
    got = rows_of([r.asDict() for r in df.collect()], columns)
    con = duckdb.connect()
    for t in TABLES:
        source = f"{tables}/{t}.parquet"
        if os.path.isdir(source):
            source += "/*.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}')")
    cur = con.execute(SQL[name])
    names = [d[0] for d in cur.description]
    expected = rows_of([dict(zip(names, r)) for r in cur.fetchall()], columns)
    assert got == expected
