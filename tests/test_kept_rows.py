"""Rows that must not get lost on the way in.  All lines and messages here are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rxingest.functions import payload
from rxingest.plans import batch, feeds, messages
from rxingest.sources import landing


def test_days_match_below_any_folder(spark):
    paths = ["202309/20230901/a_1.annon.gz", "/data/landing/202309/20230901/a_1.annon.gz", "202309/20230902/a_1.annon.gz"]
    rows = spark.createDataFrame([(p,) for p in paths], "source_file string")
    assert rows.where(landing.on_days([dt.date(2023, 9, 1)])).count() == 2


def test_only_whole_json_objects_pass(spark):
    lines = {'{"smc":"PHgv"}': True, '{}': True, '{"smc":"PHgv"} garbage': False, '{"a":1}{"a":2}': False, '{"a":1},{"a":2}': False,
             "{'smc':'PHgv'}": False, "[1]": False, "": False, '{"smc":': False, '{"a":{"b":[1]}}': True}
    rows = spark.createDataFrame([(x,) for x in lines], "line string")
    assert {r.line: r.ok for r in rows.select("line", landing.is_json_object(F.col("line")).alias("ok")).collect()} == lines


def test_base64_ends_with_its_last_character(spark):
    rows = spark.createDataFrame([("PHgvPjE=",), ("PHgvPjE\n",)], "smc string")
    assert [r[0] for r in rows.select(payload.payload_status(F.lit(False), F.col("smc"))).collect()] == ["ok", "bad_encoding"]


def test_cdata_and_comments_keep_their_prefixes(spark):
    xml = "<ns2:a><![CDATA[see <ns2:b>]]><!-- <ns3:c> --><ns3:d>ns2:x</ns3:d></ns2:a>"
    [row] = spark.createDataFrame([(xml,)], "x string").select(payload.strip_tag_prefixes(F.col("x"))).collect()
    assert row[0] == "<a><![CDATA[see <ns2:b>]]><!-- <ns3:c> --><d>ns2:x</d></a>"


def test_register_lines_of_later_weeks_stay(spark, small_tables, tmp_path):
    drops = spark.read.parquet(f"{small_tables}/json_drops.parquet")
    late = drops.withColumn("source_file", F.regexp_replace("source_file", r"\.202309", ".202310"))
    drops.union(late).write.parquet(str(tmp_path / "json_drops.parquet"))
    assert feeds.align_register_weeks(spark, str(tmp_path)).count() == 2 * feeds.align_register_weeks(spark, small_tables).count()


def test_one_day_loads_alike_by_both_jobs(spark, small_tables, tmp_path):
    lines, catalog = messages.envelope_lines(spark, small_tables), messages.xsd_catalog(spark, small_tables)
    day = dt.date(2023, 9, 2)
    days = batch.ingest_days(spark, lines, catalog, str(tmp_path / "days"), [day])
    one = batch.ingest_batch(spark, lines.where(landing.on_days([day])), catalog, str(tmp_path / "one"))
    assert {name: n for _, name, n in days} == dict(one)
    # Nothing valid lands on a day: it loads, and nothing of an earlier run stays.
    broken = lines.where(landing.on_days([day])).withColumn("line", F.lit("{"))
    again = {name: n for _, name, n in batch.ingest_days(spark, broken, catalog, str(tmp_path / "days"), [day])}
    assert again.pop(batch.QUARANTINE) == broken.count() and not any(again.values())
    assert batch.upsert_dispenses(spark, broken, catalog, str(tmp_path / "table")).count() == 0
