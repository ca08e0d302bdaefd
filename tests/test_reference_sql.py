"""Each job with reference SQL gives the same rows as that SQL run by DuckDB over the same
stored tables, at two scales and on the table copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import duckdb
import pytest

from airmesh.catalog import JOBS
from airmesh.compare import diff
from airmesh.plans.reference_sql import names, reference_sql
from airmesh.sources.tables import NETWORK_TABLES
from conftest import data_folder

FOLDERS = ["sf0.001", "odd", "sf0.01"]


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in NETWORK_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", names())
def test_matches_reference_sql(spark, name, folder):
    path = data_folder(folder)
    got = JOBS[name](spark, path).collect()
    want = duck_rows(path, reference_sql(name))
    report = diff(got, want)
    assert not report, f"{name} at {folder}: {report}"
