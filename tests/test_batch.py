"""Batch jobs: reruns, per-day partitions, upserts that resume."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from rxingest.plans import batch, profile, steps
from rxingest.plans import messages as M
from rxingest.sources import storage
from rxingest.sources.landing import batch_day


def _fresh(spark, name):
    return f"{storage.shared_dir(spark)}/test-{name}-{uuid.uuid4().hex}"


def test_one_day_batch_rerun_is_identical(spark, small_tables):
    lines = M.envelope_lines(spark, small_tables)
    catalog = M.xsd_catalog(spark, small_tables)
    day = batch.first_batch_day(lines)
    day_lines = lines.where(batch_day(F.col("source_file")) == F.lit(day))
    out = _fresh(spark, "batch")
    first = batch.ingest_batch(spark, day_lines, catalog, out, batch_date="2023-09-02 03:00:00")
    snap = {n: spark.read.parquet(f"{out}/{n}").collect() for n, _ in first if n != batch.QUARANTINE}
    second = batch.ingest_batch(spark, day_lines, catalog, out, batch_date="2023-09-02 03:00:00")
    assert first == second
    for n, rows in snap.items():
        assert sorted(map(repr, spark.read.parquet(f"{out}/{n}").collect())) == sorted(map(repr, rows))
    counts = dict(first)
    assert counts[batch.QUARANTINE] == steps.quarantine_envelopes(spark, small_tables).where(
        F.col("batch_day") == F.lit(day)
    ).count()
    totals = spark.read.parquet(f"{out}/{batch.TOTALS}").first()
    assert totals.envelopes == day_lines.count()
    assert totals.quarantined == counts[batch.QUARANTINE]
    assert totals.valid + totals.quarantined == totals.envelopes
    assert storage.list_names(spark, f"{storage.shared_dir(spark)}/staging") == [] or all(
        not storage.list_names(spark, f"{storage.shared_dir(spark)}/staging/{d}")
        for d in storage.list_names(spark, f"{storage.shared_dir(spark)}/staging")
    )


def test_ingest_days_replaces_only_its_days(spark, small_tables):
    lines = M.envelope_lines(spark, small_tables)
    catalog = M.xsd_catalog(spark, small_tables)
    out = _fresh(spark, "days")
    full = batch.ingest_days(spark, lines, catalog, out, batch_date="x")
    days = sorted({d for d, _, _ in full})
    # Rerun the first two days, the first of them with no lines at all.
    empty_day, kept_day = days[0], days[1]
    partial = lines.where(batch_day(F.col("source_file")) != F.lit(empty_day))
    again = batch.ingest_days(spark, partial, catalog, out, days=[empty_day, kept_day], batch_date="x")
    before = {(d, o): n for d, o, n in full}
    after = {(d, o): n for d, o, n in again}
    emptied = [n for (d, _), n in after.items() if d == empty_day]
    assert emptied and not any(emptied)
    for (d, o), n in before.items():
        if d != empty_day:
            assert after.get((d, o), 0) == n


def test_upsert_resumes_and_equals_full_dedup(spark, small_tables):
    lines = M.envelope_lines(spark, small_tables)
    catalog = M.xsd_catalog(spark, small_tables)
    target = _fresh(spark, "upsert")
    days = sorted(r[0] for r in lines.select(batch_day(F.col("source_file"))).distinct().collect())
    first_half = lines.where(batch_day(F.col("source_file")) <= F.lit(days[len(days) // 2]))
    batch.upsert_dispenses(spark, first_half, catalog, target)
    merged = batch.upsert_dispenses(spark, lines, catalog, target)
    log = storage.list_names(spark, f"{target}/_log")
    assert len(log) == len(days)
    cols = ["messageID", "sessionID", "dispensationGUID", "batch_day", "operation", "messageCreateDate",
            "nihiiPharmacyNumber", "dispensedWithPrescription", "cnk", "quantity"]
    full = steps.dedup_dispenses(spark, small_tables).select(*cols)
    got = merged.select(*cols)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
    again = batch.upsert_dispenses(spark, lines, catalog, target)
    assert storage.list_names(spark, f"{target}/_log") == log
    assert again.count() == merged.count()


def test_audit_and_patients_read_no_messages(spark, small_tables):
    lines, catalog = M.envelope_lines(spark, small_tables), M.xsd_catalog(spark, small_tables)
    run = storage.new_run_dir(spark, "batch-test")
    staged = batch.stage_validated(spark, lines, catalog, run)
    out = _fresh(spark, "batch")
    batch.write_batch(spark, staged, out)
    rows = M.dispense_rows(M.valid_messages(staged)).select("patientConcat", *profile.PATIENT_COLUMNS).distinct()
    patients = spark.read.parquet(f"{out}/{batch.PATIENT}").select(rows.columns)
    assert patients.count() == rows.count() and patients.exceptAll(rows).count() == 0
    # A message that cannot be read any more does no harm to what needs none.
    unread = staged.withColumn("msg", F.raise_error(F.lit("read")).cast(staged.schema["msg"].dataType))
    assert batch.audit_rows(unread).agg(F.sum("envelopes")).first()[0] == lines.count()
