"""Each job with a DuckDB statement returns exactly the statement's rows."""

import datetime
import math
import os

import duckdb
import pytest

from dockflow import jobs
from dockflow.reference_sql import available, reference_sql

TABLES = ["trip_files", "trip_records", "legacy_trip_records", "daily_counts_archive"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6) + 0.0
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for sf in ("sf0.01", "odd"):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_root, sf, t)}.parquet')")
        cons[sf] = con
    return cons


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, data_root, duck, name, folder):
    df = getattr(jobs, name)(spark, os.path.join(data_root, folder))
    res = duck[folder].execute(reference_sql(name))
    assert [d[0] for d in res.description] == df.columns
    assert _rows(df.collect()) == _rows(res.fetchall())
