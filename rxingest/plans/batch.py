"""Batch jobs: one day to quarantine plus tables, many days by partition, and upserts.

``ingest_batch`` is the whole job for one batch of envelope lines:

1. validate and parse every line once, and stage the result as Parquet in a
   folder of its own below the shared checkpoint folder (cuts lineage, survives
   executor loss, and is read column-pruned by every later write);
2. write the quarantine as JSON (raw line and reason);
3. explode the valid messages to dispense rows, deduplicate once, stage;
4. write the six tables from the staged dispenses, each stamped with BatchDate;
5. write the audit table; remove the staging folder.

``ingest_days`` runs the same job for many days at once, deduplicating within
each day and replacing only the written days' partitions.  ``upsert_dispenses``
merges day after day into one lasting table, and a rerun resumes at the first
day not yet merged.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxingest.functions import keys as K
from rxingest.functions import payload as P
from rxingest.operators import nested
from rxingest.operators.dedup import keep_latest
from rxingest.operators.upsert import BUCKET, read_table, upsert
from rxingest.operators.xml import XsdCatalog
from rxingest.plans import messages as M
from rxingest.plans import profile, tables
from rxingest.plans.steps import quarantine_rows
from rxingest.sources import sinks, storage
from rxingest.sources.landing import batch_day as folder_day
from rxingest.sources.landing import on_days, read_day_files, read_line_files

QUARANTINE = "corruptedRecords"
MESSAGES = "smc_messages"
PATIENT = "smc_patient"
PRODUCT = "smc_product"
HCPARTY = "smc_hcparty"
METADATA = "smc_metaDataList"
CARE = "smc_pharmaceuticalCareActivities"
PRODUCT_CARE = "smc_productCare"
COMPOUNDS = "smc_compounds"
PATIENT_MASTER = "smc_patientMaster"
PRESCRIPTIONS = "smc_prescriptions"
AUDIT = "validation_audit"
TOTALS = "validation_totals"
PRODUCTS = "products"  # staged: how many a valid message has

# Tables that are only written where some message has the event subtree they are built from.
SUBTREES = {METADATA: "metaDataList", CARE: "pharmaceuticalCareActivities"}

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("batch_day", T.DateType()),
        T.StructField("line_sha256", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

def _staged(validated: DataFrame) -> DataFrame:
    """What later writes need from the parse: the raw line only for rejected rows (the quarantine).

    How many products a valid message has, and which optional subtrees, stands in columns
    of its own, so that asking for it reads no messages.
    """
    valid, msg_t = F.col("outcome") == P.VALID, validated.schema["msg"].dataType
    event_t = nested.field_type(msg_t, profile.EVENTS)
    while isinstance(event_t, T.ArrayType):
        event_t = event_t.elementType
    subtrees = [field for field in SUBTREES.values() if field in event_t.fieldNames()]
    return validated.select(
        "source_file", "batch_day", "line_sha256",
        F.when(~valid, F.col("line")).alias("line"),
        "status", "version", "outcome", "operation", *profile.PATIENT_COLUMNS, "msg",
        F.when(valid, F.size(M.product_items(msg_t))).alias(PRODUCTS),
        *[F.when(valid, _event_has(field)).alias(f"has_{field}") for field in subtrees],
    )


def stage_validated(
    spark: SparkSession, lines: DataFrame, catalog: XsdCatalog, path: str, paths: Sequence[str] | None = None
) -> DataFrame:
    """Validate and parse every line once, and keep at ``path`` what later writes need."""
    return sinks.stage_parquet(spark, _staged(M.validate_lines(lines, catalog, paths)), path)


def default_batch_date() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def audit_rows(staged: DataFrame) -> DataFrame:
    """Envelopes read, valid, quarantined and valid-without-products per day, file and version."""
    return staged.groupBy(
        "batch_day", "source_file",
        F.when(F.col("status") == P.OK, F.col("version")).alias("version"),
    ).agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.count_if(F.col("outcome") == P.VALID).alias("valid"),
        F.count_if(F.col("outcome") != P.VALID).alias("quarantined"),
        F.count_if(F.col(PRODUCTS) == 0).alias("messages_without_products"),
    )


def _event_has(field: str):
    return F.exists(M.events_col(), lambda e: e.getField(field).isNotNull())


def _subtrees_present(staged_valid: DataFrame, fields: dict[str, str]) -> dict[str, bool]:
    """For each table, whether any valid message has the event subtree that it is built from."""
    found = staged_valid.agg(*[F.max(f"has_{field}").alias(name) for name, field in fields.items()]).first()
    return {name: bool(found[name]) for name in fields}


def _dispensed_to(staged_valid: DataFrame) -> DataFrame:
    """The patient columns of the messages that yield dispense rows."""
    patient = [F.col(c) for c in profile.PATIENT_COLUMNS]
    return staged_valid.where(F.col(PRODUCTS) > 0).select("batch_day", K.patient_concat(patient).alias("patientConcat"), *patient)


def _tables(dispenses: DataFrame, patients: DataFrame, batch_date: str, extra: tuple = ()) -> dict[str, DataFrame]:
    return {
        MESSAGES: tables.stamp(tables.messages_table(dispenses), batch_date),
        PRODUCT: tables.stamp(tables.product_table(dispenses, full=True, extra=extra), batch_date),
        HCPARTY: tables.stamp(tables.hcparty_table(dispenses, extra=extra), batch_date),
        METADATA: tables.stamp(tables.metadata_table(dispenses, extra=extra), batch_date),
        CARE: tables.stamp(tables.care_activities_table(dispenses, extra=extra), batch_date),
        PATIENT: tables.stamp(tables.patient_table(patients), batch_date),
    }


def ingest_batch(
    spark: SparkSession,
    lines: DataFrame,
    catalog: XsdCatalog,
    output_dir: str,
    batch_date: str | None = None,
) -> list[tuple[str, int]]:
    """Run the whole job over ``lines``; returns (output, rows read back) per output written."""
    run = storage.new_run_dir(spark, "staging")
    try:
        return write_batch(spark, stage_validated(spark, lines, catalog, run), output_dir, batch_date)
    finally:
        storage.remove_own_dir(spark, run)


def write_batch(
    spark: SparkSession, staged: DataFrame, output_dir: str, batch_date: str | None = None
) -> list[tuple[str, int]]:
    """Write quarantine, tables and audit of the envelopes staged by ``stage_validated``, over earlier ones."""
    batch_date = batch_date or default_batch_date()
    out = output_dir.rstrip("/")
    run = storage.new_run_dir(spark, "staging")
    try:
        totals = staged.agg(
            F.count(F.lit(1)).alias("envelopes"),
            F.count_if(F.col("outcome") == P.VALID).alias("valid"),
            F.count_if(F.col("outcome") != P.VALID).alias("quarantined"),
        )
        sinks.sink_parquet(totals.select(F.lit(batch_date).alias("BatchDate"), "*"), f"{out}/{TOTALS}")
        sinks.sink_json(quarantine_rows(staged), f"{out}/{QUARANTINE}")
        valid = M.valid_messages(staged)
        dispenses = sinks.stage_parquet(spark, M.dedup_dispenses(M.dispense_rows(valid)), f"{run}/dispenses")
        subtree_present = _subtrees_present(valid, SUBTREES)
        built = _tables(dispenses, _dispensed_to(valid), batch_date)
        writes = {name: df for name, df in built.items() if subtree_present.get(name, True)}
        # A table without its subtree isn't written, but must not keep an earlier run's rows.
        for name in subtree_present.keys() - writes.keys():
            if storage.path_exists(spark, f"{out}/{name}"):
                sinks.sink_parquet(built[name].limit(0), f"{out}/{name}")
        writes[AUDIT] = tables.stamp(audit_rows(staged), batch_date)
        # The tables read the same staged data and do not depend on each other, so
        # their jobs are submitted together and Spark schedules them side by side.
        concurrently([lambda n=n, df=df: sinks.sink_parquet(df, f"{out}/{n}") for n, df in writes.items()])
        written = [QUARANTINE] + [n for n in writes if n != AUDIT]
    finally:
        storage.remove_own_dir(spark, run)

    def read_back(name: str) -> tuple[str, int]:
        if name == QUARANTINE:
            return name, sinks.read_json(spark, f"{out}/{name}", QUARANTINE_SCHEMA).count()
        return name, spark.read.parquet(f"{out}/{name}").count()

    return concurrently([lambda n=n: read_back(n) for n in written])


def concurrently(tasks: list, workers: int = 4) -> list:
    """Run independent Spark actions from a few driver threads; results in task order."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def ingest_days(
    spark: SparkSession,
    lines: DataFrame,
    catalog: XsdCatalog,
    output_dir: str,
    days: list[dt.date] | None = None,
    batch_date: str | None = None,
) -> list[tuple[dt.date, str, int]]:
    """Each batch day as its own batch, in one job; only the days run are replaced.

    Outputs are partitioned by ``batch_day`` and written with dynamic partition
    overwrite.  A day that now yields no rows for an output has its old
    partition overwritten with an empty one.
    """
    batch_date = batch_date or default_batch_date()
    out = output_dir.rstrip("/")
    if days is None:
        days = [r["d"] for r in lines.select(folder_day(F.col("source_file")).alias("d")).distinct().collect()]
    days = sorted(d for d in days if d is not None)
    lines = lines.where(on_days(days))
    run = storage.new_run_dir(spark, "staging")
    try:
        staged = stage_validated(spark, lines, catalog, f"{run}/validated")
        outputs: dict[str, DataFrame] = {QUARANTINE: quarantine_rows(staged)}
        valid = M.valid_messages(staged)
        # Dedup within each day: batch_day joins the key.
        per_day = keep_latest(M.dispense_rows(valid), [*profile.DISPENSE_KEY, "batch_day"], M.dedup_order())
        dispenses = sinks.stage_parquet(spark, per_day, f"{run}/dispenses")
        patients = _dispensed_to(valid)
        built = _tables(dispenses, patients, batch_date, extra=("batch_day",))
        built[PATIENT] = tables.stamp(patients.distinct(), batch_date)
        # As in a one-day batch, the metadata and care tables only get days where
        # some valid message has that subtree (a semi-join with a set of days).
        for name, field in SUBTREES.items():
            with_subtree = valid.where(f"has_{field}").select("batch_day").distinct()
            built[name] = built[name].join(with_subtree, "batch_day", "left_semi")
        outputs.update(built)
        audit = tables.stamp(audit_rows(staged), batch_date)

        def replace(name: str, df: DataFrame) -> None:
            path, write = f"{out}/{name}", sinks.sink_json if name == QUARANTINE else sinks.sink_parquet
            earlier = {d: f"{path}/batch_day={d.isoformat()}" for d in days}
            earlier = {d: p for d, p in earlier.items() if storage.path_exists(spark, p)}
            write(df, path, partition_by=["batch_day"])
            if earlier:
                present = {r["batch_day"] for r in df.select("batch_day").distinct().collect()}
                for d in earlier.keys() - present:
                    write(df.drop("batch_day").limit(0), earlier[d])

        concurrently([lambda n=n, df=df: replace(n, df) for n, df in {**outputs, AUDIT: audit}.items()])
    finally:
        storage.remove_own_dir(spark, run)
    result = []
    for name in outputs:
        path = f"{out}/{name}"
        if not storage.path_exists(spark, path):
            continue
        if name == QUARANTINE:
            df = sinks.read_json(spark, path, QUARANTINE_SCHEMA)
        else:
            df = spark.read.schema(outputs[name].schema).parquet(path)
        counts = {r["batch_day"]: r["count"] for r in df.groupBy("batch_day").count().collect()}
        # As in a one-day batch: only the tables of optional subtrees may be missing.
        expected = [] if name in (METADATA, CARE) else days
        result += [(d, name, counts.get(d, 0)) for d in sorted({*counts, *expected})]
    return result


UPSERT_COLUMNS = (
    "messageID", "sessionID", "dispensationGUID", "source_file", "line_sha256", "batch_day",
    "operation", "messageCreateDate", "position", "nihiiPharmacyNumber", "dispensedWithPrescription",
    "cnk", "quantity",
)


def upsert_dispenses(
    spark: SparkSession, lines: DataFrame, catalog: XsdCatalog, target_dir: str
) -> DataFrame:
    """Merge each day's dispenses, in day order, into one lasting dispense table.

    Each day replaces the key buckets that it touches.  A marker is kept for each merged
    day, so a stopped run resumes at the first day without one.  The winner rule is the
    dedup rule, so the final table equals deduplicating all days at once, and merging a day
    again changes nothing.
    """
    keys, markers = list(profile.DISPENSE_KEY), f"{target_dir}/_log"
    merged = set(storage.list_names(spark, markers))
    days = sorted(
        r["d"] for r in lines.select(folder_day(F.col("source_file")).alias("d")).distinct().collect()
        if r["d"] is not None and r["d"].isoformat() not in merged
    )
    # Parse every pending day in one pass; each merge then reads its own partition.
    run = storage.new_run_dir(spark, "staging")
    try:
        valid = M.valid_messages(M.validate_lines(lines.where(on_days(days)), catalog, M.CORE_PATHS))
        rows = keep_latest(M.dispense_rows(valid).select(*UPSERT_COLUMNS), [*keys, "batch_day"], M.dedup_order())
        sinks.sink_parquet(rows, run, partition_by=["batch_day"])
        staged = spark.read.schema(rows.schema).parquet(run).select(*UPSERT_COLUMNS)
        if not storage.path_exists(spark, target_dir):
            upsert(target_dir, staged.limit(0), keys, lambda df: df)
        for day in days:
            upsert(
                target_dir, staged.where(F.col("batch_day") == F.lit(day)), keys,
                lambda df: keep_latest(df, [BUCKET, *keys], M.dedup_order()),
            )
            storage.write_marker(spark, f"{markers}/{day.isoformat()}", "")
    finally:
        storage.remove_own_dir(spark, run)
    return read_table(spark, target_dir)


# Queries over a folder of landed tables -------------------------------------------------


def _landed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, XsdCatalog]:
    return M.envelope_lines(spark, tables_dir), M.xsd_catalog(spark, tables_dir)


def first_batch_day(lines: DataFrame) -> dt.date:
    return lines.select(F.min(folder_day(F.col("source_file"))).alias("d")).first()["d"]


def ingest_messages(spark: SparkSession, tables_dir: str, day: dt.date | None = None,
                    output_dir: str | None = None, batch_date: str | None = None) -> DataFrame:
    """Run the batch job for one batch day (default: the first) and report rows per output."""
    lines, catalog = _landed(spark, tables_dir)
    day = day or first_batch_day(lines)
    output_dir = output_dir or storage.new_run_dir(spark, "outputs")
    day_lines = lines.where(on_days([day]))
    counts = ingest_batch(spark, day_lines, catalog, output_dir, batch_date)
    return spark.createDataFrame(counts, "output string, rows bigint")


def ingest_landed_files(
    spark: SparkSession, landing_dir: str, catalog: XsdCatalog, output_dir: str | None = None,
    batch_date: str | None = None, days: list[dt.date] | None = None,
) -> DataFrame:
    """Run the batch job over a tree of landed (gzipped) files; one row per dispense from its tables.

    The files of all days below ``landing_dir``, or just of ``days``, form one batch.  The written tables are
    read back and joined on the dispense key, which is unique in each of them.  Metadata
    and problem counts are null where that table was not written.
    """
    output_dir = (output_dir or storage.new_run_dir(spark, "outputs")).rstrip("/")
    if days is None:
        lines = read_line_files(spark, landing_dir, root=landing_dir)
    else:
        lines = read_day_files(spark, landing_dir, days)
    written = dict(ingest_batch(spark, lines, catalog, output_dir, batch_date))
    keys = list(profile.DISPENSE_KEY)
    result = spark.read.parquet(f"{output_dir}/{MESSAGES}").select(
        *keys, "batch_day", "nihiiPharmacyNumber", "dispensedWithPrescription", "patientConcat"
    )
    absent = F.lit(None).cast("int")
    parts = (
        (PRODUCT, {"cnk": F.col("cnk"), "quantity": F.col("quantity"), "compoundsID": F.col("compoundsID")}),
        (HCPARTY, {"ids": F.col("ids")}),
        (METADATA, {"metadata": F.when(F.col("metaData").isNotNull(), F.size("metaData"))}),
        (CARE, {"problems": F.when(F.col("drugRelatedProblem").isNotNull(), F.size("drugRelatedProblem"))}),
    )
    for name, values in parts:
        if name not in written:
            result = result.select("*", *[absent.alias(c) for c in values])
            continue
        part = spark.read.parquet(f"{output_dir}/{name}").select(
            *[F.col(k).alias(f"_{k}") for k in keys], *[v.alias(c) for c, v in values.items()]
        )
        same_key = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        result = result.join(part, same_key, "left").drop(*[f"_{k}" for k in keys])
    return result


def ingest_days_query(spark: SparkSession, tables_dir: str, days: list[dt.date] | None = None,
                      output_dir: str | None = None, batch_date: str | None = None) -> DataFrame:
    """Run every batch day (default all) as its own batch; rows per (day, output) read back."""
    lines, catalog = _landed(spark, tables_dir)
    output_dir = output_dir or storage.new_run_dir(spark, "outputs")
    result = ingest_days(spark, lines, catalog, output_dir, days, batch_date)
    return spark.createDataFrame(result, "batch_day date, output string, rows bigint")


def upsert_dispenses_query(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge all days in order into a fresh lasting dispense table and return it."""
    lines, catalog = _landed(spark, tables_dir)
    target_dir = target_dir or storage.new_run_dir(spark, "dispense-table")
    merged = upsert_dispenses(spark, lines, catalog, target_dir)
    return merged.select(
        "messageID", "sessionID", "dispensationGUID", "batch_day", "operation", "messageCreateDate",
        "nihiiPharmacyNumber", "dispensedWithPrescription", "cnk", "quantity",
    )


def validation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch day, file and version: envelopes read, valid, quarantined, valid without products."""
    return audit_rows(_staged(M.validated_envelopes(spark, tables_dir, paths=M.CORE_PATHS)))


def _publish_and_read(spark: SparkSession, df: DataFrame, name: str, batch_date: str | None) -> DataFrame:
    """Write a table stamped with BatchDate to a fresh folder and read it back."""
    path = f"{storage.new_run_dir(spark, 'outputs')}/{name}"
    sinks.sink_parquet(tables.stamp(df, batch_date or default_batch_date()), path)
    return spark.read.parquet(path).drop(tables.BATCH_DATE)


def table_messages(spark: SparkSession, tables_dir: str, batch_date: str | None = None) -> DataFrame:
    """The messages table: one row per dispense with a patient key, written and read back."""
    d = M.dispenses(spark, tables_dir, *tables.MESSAGE_COLUMNS)
    return _publish_and_read(spark, tables.messages_table(d), MESSAGES, batch_date)


def table_patient(spark: SparkSession, tables_dir: str, batch_date: str | None = None) -> DataFrame:
    """The patient dimension, written and read back."""
    valid = M.valid_messages(M.validated_envelopes(spark, tables_dir, paths=M.CORE_PATHS))
    return _publish_and_read(spark, tables.patient_table(M.dispense_rows(valid)), PATIENT, batch_date)


def table_product(spark: SparkSession, tables_dir: str, batch_date: str | None = None) -> DataFrame:
    """The flattened product table (written with its lists), read back."""
    d = M.dispenses(spark, tables_dir, *tables.PRODUCT_COLUMNS)
    full = _publish_and_read(spark, tables.product_table(d, full=True), PRODUCT, batch_date)
    return full.select(
        *tables.KEY_COLUMNS, "cnk", "name", "quantity", "site", "dayperiod", "instruction_text",
        "compoundsID", "patient", "patientConcat", "dispensedWithPrescription", "nihiiPharmacyNumber",
    )


def table_hcparty(spark: SparkSession, tables_dir: str, batch_date: str | None = None) -> DataFrame:
    """The care-party table, written and read back."""
    d = M.dispenses(spark, tables_dir, *tables.KEY_COLUMNS, "hcparty")
    return _publish_and_read(spark, tables.hcparty_table(d), HCPARTY, batch_date)


def table_metadata(spark: SparkSession, tables_dir: str, batch_date: str | None = None) -> DataFrame:
    """The event-metadata table, written and read back."""
    d = M.dispenses(spark, tables_dir, *tables.KEY_COLUMNS, "metaData")
    return _publish_and_read(spark, tables.metadata_table(d), METADATA, batch_date)


def table_care_activities(spark: SparkSession, tables_dir: str, batch_date: str | None = None) -> DataFrame:
    """The event care-activities table, written and read back."""
    return _publish_and_read(
        spark, tables.care_activities_table(M.dispenses(spark, tables_dir, *tables.KEY_COLUMNS, "drugRelatedProblem")),
        CARE, batch_date,
    )


def table_product_care(spark: SparkSession, tables_dir: str, batch_date: str | None = None) -> DataFrame:
    """Care given with each dispensed product, one row per problem, written and read back."""
    d = M.dispenses(
        spark, tables_dir, "cnk", F.col("product.pharmaceuticalCare").alias("care"),
        paths=M.product_paths("pharmaceuticalCare"),
    )
    return _publish_and_read(spark, tables.product_care_table(d), PRODUCT_CARE, batch_date)


def table_compounds(spark: SparkSession, tables_dir: str, batch_date: str | None = None) -> DataFrame:
    """The components of all magistral preparations, written and read back."""
    path = "description.magistralPreparation.compound"
    d = M.dispenses(spark, tables_dir, F.col(f"product.{path}").alias("compounds"), paths=M.product_paths(path))
    return _publish_and_read(spark, tables.compounds_table(d), COMPOUNDS, batch_date)


def table_prescriptions(spark: SparkSession, tables_dir: str, batch_date: str | None = None) -> DataFrame:
    """The products handed over on each prescription, written and read back."""
    paths = M.product_paths("description.magistralPreparation.compound")
    valid = M.valid_messages(M.validated_envelopes(spark, tables_dir, paths=(*M.CORE_PATHS, *paths)))
    return _publish_and_read(spark, tables.prescriptions_table(valid), PRESCRIPTIONS, batch_date)


def patient_master(spark: SparkSession, tables_dir: str, batch_date: str | None = None) -> DataFrame:
    """One settled row per patient, written and read back."""
    valid = M.valid_messages(M.validated_envelopes(
        spark, tables_dir, paths=("unsigned.header.messageID", "unsigned.header.messageCreateDate")
    ))
    return _publish_and_read(spark, tables.patient_master(valid), PATIENT_MASTER, batch_date)


def sink_parquet_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the messages table to a folder twice (replacing) and read back what is there."""
    path = f"{storage.new_run_dir(spark, 'outputs')}/{MESSAGES}"
    d = tables.messages_table(M.dispenses(spark, tables_dir, *tables.MESSAGE_COLUMNS))
    sinks.sink_parquet(d.limit(0), path)
    sinks.sink_parquet(d, path)
    return spark.read.parquet(path)


def sink_catalog_table_query(spark: SparkSession, tables_dir: str, database: str = "bronze",
                             table: str = "messages") -> DataFrame:
    """Publish the messages table as ``bronze.messages`` and read it back from the catalog."""
    d = tables.messages_table(M.dispenses(spark, tables_dir, *tables.MESSAGE_COLUMNS))
    name = sinks.sink_catalog_table(spark, d, database, table)
    return spark.table(name)


def sink_quarantine_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write rejected envelopes as JSON lines and read back exactly what was written."""
    path = f"{storage.new_run_dir(spark, 'outputs')}/{QUARANTINE}"
    sinks.sink_json(quarantine_rows(M.validated_envelopes(spark, tables_dir, paths=())), path)
    return sinks.read_json(spark, path, QUARANTINE_SCHEMA)
