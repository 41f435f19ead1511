"""Lasting tables in key buckets: only touched buckets are replaced, and repeats change nothing."""

from __future__ import annotations

from rxingest.operators.dedup import keep_latest
from rxingest.operators.upsert import BUCKET, BUCKETS, read_table, upsert
from rxingest.sources import storage

COLUMNS = "k1 string, k2 string, version int, v string"


def _settle(rows):
    return keep_latest(rows, ["k1", "k2"], ["version"])


def _files(spark, table: str) -> dict[str, list[str]]:
    return {b: storage.list_names(spark, f"{table}/{b}") for b in storage.list_names(spark, table) if b.startswith(BUCKET)}


def test_upsert(spark):
    table, staging = storage.new_run_dir(spark, "upsert-test"), f"{storage.shared_dir(spark)}/staging"
    left = storage.list_names(spark, staging)
    assert upsert(table, spark.createDataFrame([], COLUMNS), ["k1", "k2"], _settle) == []
    assert read_table(spark, table).count() == 0
    first = spark.createDataFrame([(f"m{i}", None if i % 3 == 0 else "g", 1, "a") for i in range(200)], COLUMNS)
    assert len(upsert(table, first, ["k1", "k2"], _settle)) == 16
    before = _files(spark, table)
    # One key updated (its null part matches), one older version that loses, one new key.
    second = spark.createDataFrame([("m3", None, 2, "b"), ("m4", "g", 0, "old"), ("new", "g", 1, "c")], COLUMNS)
    for _ in range(2):
        touched = upsert(table, second, ["k1", "k2"], _settle)
        after = _files(spark, table)
        assert {b for b in before if before[b] != after[b]} == {f"{BUCKET}={b}" for b in touched} and len(touched) <= 3
        rows = {(r.k1, r.k2): (r.version, r.v) for r in read_table(spark, table).collect()}
        assert len(rows) == read_table(spark, table).count() == 201
        assert rows["m3", None] == (2, "b") and rows["m4", "g"] == (1, "a") and rows["new", "g"] == (1, "c")
        assert storage.list_names(spark, staging) == left


def test_rows_of_a_bucket_are_kept_in_key_order(spark):
    table = storage.new_run_dir(spark, "upsert-test")
    for start in (0, 1):
        rows = spark.createDataFrame([(f"m{i * 7919 % 400:03}", "g", 1, "a") for i in range(start, 400, 2)], COLUMNS)
        upsert(table, rows, ["k1", "k2"], lambda df: keep_latest(df, [BUCKET, "k1", "k2"], ["version"]))
    buckets = [spark.read.parquet(f"{table}/{b}").coalesce(1).collect() for b in _files(spark, table)]
    assert sum(map(len, buckets)) == 400
    assert all([r.k1 for r in b] == sorted(r.k1 for r in b) for b in buckets)


def test_a_large_bucket_is_spread_over_tasks(spark):
    table, rows = storage.new_run_dir(spark, "upsert-test"), spark.range(4000).selectExpr("'m' || id AS k1", "'g' AS k2", "1 AS version", "'a' AS v")
    settings = {BUCKETS: "1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        for _ in range(2):
            upsert(table, rows, ["k1", "k2"], lambda df: keep_latest(df, [BUCKET, "k1", "k2"], ["version"]))
    finally:
        for name in settings:
            spark.conf.unset(name)
    sizes = [r["count"] for r in spark.read.parquet(table).groupBy("_metadata.file_path").count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 1000
