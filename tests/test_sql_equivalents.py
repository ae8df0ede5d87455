"""Every job with a SQL equivalent returns the same bag of rows as DuckDB.

The DuckDB side parses the raw lines with its own functions, so this checks
the Spark parsers, joins and aggregates against an independent statement
of the same result, on the odd tables (nulls, repeats, repeated keys) and
on the smallest generated tables.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from cinestat import jobs
from cinestat.sql_equivalents import BY_JOB
from cinestat.sources.tables import RAW_TABLES

from row_bags import bag

FOLDERS = ["odd", "sf0.001"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_matches_sql(spark, data_root, folder, name):
    source = os.path.join(data_root, folder)
    got = bag(getattr(jobs, name)(spark, source).collect())
    want = bag(duck(source, BY_JOB[name]))
    assert len(got) == len(want)
    assert got == want
