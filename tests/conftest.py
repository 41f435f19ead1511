"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession


# The plain-Python rules (brute_force.py) sit beside the tests.
sys.path.insert(0, os.path.dirname(__file__))


def tables_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="rxingest-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("rxingest-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoint)
        .config("spark.sql.warehouse.dir", os.path.join(checkpoint, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(tables_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    return os.path.join(tables_root(), "odd")


@pytest.fixture(scope="session")
def judged(spark, odd_tables):
    """(source_file, line, outcome) of every envelope of the odd tables."""
    import brute_force as B
    from rxingest.plans import steps

    outcomes = {(r.source_file, r.line_sha256): r.outcome for r in steps.validate_messages(spark, odd_tables).collect()}
    rows = spark.read.parquet(f"{odd_tables}/envelopes.parquet").collect()
    return [(r.source_file, r.line, outcomes[(r.source_file, B.sha(r.line))]) for r in rows]
