"""Queries whose result plain SQL can state, compared with that SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
import pytest

from rxingest.plans import steps


def _duck(tables: str, sql: str):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW envelopes AS SELECT * FROM '{tables}/envelopes.parquet'")
    return con.sql(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize(
    "name,query,sql",
    [
        ("scan_envelopes", steps.scan_envelopes, steps.SCAN_ENVELOPES_SQL),
        ("patient_key", steps.patient_key, steps.PATIENT_KEY_SQL),
    ],
)
def test_query_matches_sql(spark, small_tables, odd_tables, which, name, query, sql):
    tables = small_tables if which == "small" else odd_tables
    got = Counter(tuple(_norm(v) for v in r) for r in query(spark, tables).collect())
    want = Counter(tuple(_norm(v) for v in r) for r in _duck(tables, sql))
    assert got == want
