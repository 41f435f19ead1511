"""Reading landed gzipped JSON-lines files and the sinks' round trips."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import uuid

from pyspark.sql import functions as F

from rxingest.plans import batch, steps
from rxingest.sources import landing, storage


def test_read_line_files_keeps_lineage(spark):
    root = f"{storage.shared_dir(spark)}/landing-{uuid.uuid4().hex}"
    folder = os.path.join(root, "202309", "20230901")
    os.makedirs(folder)
    # Made-up envelope lines for the test, one of them cut off.
    lines = ['{"smc":"PHgvPg==","operation":"add","patient":"p1"}', '{"smc":"PHgv']
    with gzip.open(os.path.join(folder, "21000001_0000000.annon.gz"), "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    df = landing.parse_envelopes(landing.read_line_files(spark, f"{root}/*/*/*.annon.gz", root=root))
    rows = df.orderBy("malformed").collect()
    assert [r.source_file for r in rows] == ["202309/20230901/21000001_0000000.annon.gz"] * 2
    assert [r.malformed for r in rows] == [False, True]
    assert rows[0].batch_day.isoformat() == "2023-09-01" and rows[0].patient == "p1"


def test_quarantine_round_trip_is_byte_exact(spark, odd_tables):
    written = steps.quarantine_envelopes(spark, odd_tables)
    back = batch.sink_quarantine_query(spark, odd_tables)
    assert back.columns == written.columns
    assert back.exceptAll(written).count() == 0 and written.exceptAll(back).count() == 0
    assert back.where(F.col("line").rlike("[^\\x00-\\x7f]")).count() == written.where(
        F.col("line").rlike("[^\\x00-\\x7f]")
    ).count()


def test_catalog_table_replaced_not_appended(spark, small_tables):
    first = batch.sink_catalog_table_query(spark, small_tables).count()
    second = batch.sink_catalog_table_query(spark, small_tables).count()
    assert first == second == steps.dedup_dispenses(spark, small_tables).count()


def test_only_the_wanted_days_are_read(spark, tmp_path):
    # Made-up landed lines for the test.
    for day in ("20230901", "20230902", "20231001"):
        folder = tmp_path / day[:6] / day
        folder.mkdir(parents=True)
        (folder / "1_2.annon.gz").write_bytes(gzip.compress(f'{{"operation":"{day}"}}\n'.encode()))
    days = [dt.date(2023, 9, 2), dt.date(2023, 10, 1), dt.date(2024, 1, 1)]
    lines = landing.read_day_files(spark, str(tmp_path), days)
    wanted = ["202309/20230902/1_2.annon.gz", "202310/20231001/1_2.annon.gz"]
    assert sorted(f.split(f"{tmp_path}/")[-1] for f in lines.inputFiles()) == wanted
    assert sorted(r.source_file for r in lines.collect()) == wanted
    assert landing.read_day_files(spark, str(tmp_path), days[2:]).count() == 0
