"""What happens around failed deliveries: gaps, later corrections and replays after a schema fix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxingest.functions import payload as P
from rxingest.operators import conformity
from rxingest.operators.dedup import keep_latest
from rxingest.operators.upsert import BUCKET, read_table, upsert
from rxingest.operators.xml import XsdCatalog, is_corrupt, parse_once, validating_parse
from rxingest.plans import messages as M
from rxingest.plans import profile, steps
from rxingest.sources import landing, sinks, storage


def delivery_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days on which a sender delivered nothing, from its first day to the latest of all."""
    days = M.envelope_lines(spark, tables_dir).select(
        landing.sender(F.col("source_file")).alias("sender"), landing.batch_day(F.col("source_file")).alias("day")
    ).where(F.col("day").isNotNull()).distinct()
    last_day = F.lit(days.agg(F.max("day").alias("d")).first()["d"]).cast("date")
    following = F.lead("day").over(Window.partitionBy("sender").orderBy("day"))
    gaps = days.select(
        "sender",
        F.date_add("day", 1).alias("gap_from"),
        F.coalesce(F.date_sub(following, 1), last_day).alias("gap_to"),
    ).where(F.col("gap_from") <= F.col("gap_to"))
    return gaps.select(
        "sender", "gap_from", "gap_to",
        (F.datediff("gap_to", "gap_from") + 1).alias("days"),
        (F.col("gap_to") == last_day).alias("ongoing"),
    )


def quarantine_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which single element makes messages fail their XSD, per batch day: a sender's changed format shows at once.

    Messages with faults in several elements, or of another kind, count under no element.
    Only rejected messages are looked into.
    """
    catalog = M.xsd_catalog(spark, tables_dir)
    rejected = M.validated_envelopes(spark, tables_dir, paths=()).where(F.col("outcome") == P.INVALID_XML)
    found = conformity.fault_of(F.col("stripped"), F.col("xsd_name"), {name: catalog.tree(name) for name in catalog.texts})
    return rejected.select("batch_day", "xsd_name", found.alias("found")).groupBy(
        "batch_day", "xsd_name", F.col("found.element").alias("element"), F.col("found.fault").alias("fault")
    ).agg(F.count("*").alias("envelopes"))


def rejected_message_followup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages rejected by their XSD: who sent them, when, and whether a valid version ever came.

    Rejected and valid envelopes meet in one aggregate by message ID, so each payload is
    parsed once and no join is needed.
    """
    v = M.validated_envelopes(spark, tables_dir, paths=("unsigned.header.messageID",))
    rejected, valid = F.col("outcome") == P.INVALID_XML, F.col("outcome") == P.VALID
    message_id = F.when(rejected, steps.raw_message_id()).when(valid, P.trim_space(M.header("messageID")))
    found = v.select(
        message_id.alias("messageID"), "batch_day", rejected.alias("rejected"),
        landing.sender(F.col("source_file")).alias("sender"),
    ).where(F.col("messageID").isNotNull())
    bad_day = F.when(F.col("rejected"), F.col("batch_day"))
    good_day = F.when(~F.col("rejected"), F.col("batch_day"))
    return found.groupBy("messageID").agg(
        F.count_if("rejected").alias("rejected"),
        F.min(bad_day).alias("first_rejected"),
        F.max(bad_day).alias("last_rejected"),
        F.array_sort(F.collect_set(F.when(F.col("rejected"), F.col("sender")))).alias("senders"),
        (F.count_if(~F.col("rejected")) > 0).alias("delivered"),
        F.min(good_day).alias("delivered_day"),
    ).where(F.col("rejected") > 0)


LOADED_COLUMNS = (
    *profile.DISPENSE_KEY, "batch_day", "messageCreateDate", "nihiiPharmacyNumber", "dispensedWithPrescription",
    "cnk", "quantity", "patient", "operation", "position", "source_file", "line_sha256",
)


def merge_loaded(table_dir: str, rows: DataFrame, replayed: bool) -> None:
    """Merge dispense rows by key; on a full tie a row loaded from the start stays."""
    keys = list(profile.DISPENSE_KEY)
    created, operation, position, *line = M.dedup_order()
    order = [created, operation, position, ~F.col("replayed"), *line]
    incoming = rows.select(*LOADED_COLUMNS).withColumn("replayed", F.lit(replayed))
    upsert(table_dir, incoming, keys, lambda df: keep_latest(df, [BUCKET, *keys], order))


def replay_rejected(
    spark: SparkSession, rejected: DataFrame, catalog: XsdCatalog, xsd_name: str, table_dir: str, quarantine_dir: str
) -> DataFrame:
    """Check rejected envelopes against ``xsd_name`` and merge what passes into the dispense table.

    ``rejected`` holds rows of ``validate_lines``.  Those that fail again are written to
    ``quarantine_dir``.  Returns the table's rows that come from a replayed envelope, with
    ``replaced`` telling whether their key was loaded before.  A second replay changes nothing.
    """
    schema = catalog.parse_schema(leaves_as_text=True)
    parsed = validating_parse(F.col("stripped"), F.lit(xsd_name), catalog, schema)
    again = parse_once(rejected.drop("msg"), parsed, "msg")
    run = storage.new_run_dir(spark, "staging")
    checked = sinks.stage_parquet(spark, again, f"{run}/checked")
    failed = is_corrupt(F.col("msg"))
    sinks.sink_json(steps.quarantine_rows(checked.where(failed)), quarantine_dir)
    keys = list(profile.DISPENSE_KEY)
    rows = M.dispense_rows(checked.where(~failed))
    # The keys of these rows that were loaded before, noted down before the merge.
    found = rows.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    same_key = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    known = sinks.stage_parquet(
        spark, found.join(read_table(spark, table_dir).select(*keys), same_key, "left_semi"), storage.new_run_dir(spark, "known")
    ).withColumn("_known", F.lit(True))
    merge_loaded(table_dir, rows, replayed=True)
    storage.remove_own_dir(spark, run)
    recovered = read_table(spark, table_dir).where("replayed").join(known, same_key, "left")
    return recovered.select(
        *profile.DISPENSE_KEY, "batch_day", "messageCreateDate", "nihiiPharmacyNumber", "dispensedWithPrescription",
        "cnk", "quantity", "patient", F.col("_known").isNotNull().alias("replaced"),
    )


def replay_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all days, then replay the messages their XSD rejected against the newer XSD."""
    catalog = M.xsd_catalog(spark, tables_dir)
    work = storage.new_run_dir(spark, "replay")
    validated = M.validated_envelopes(spark, tables_dir, paths=M.CORE_PATHS)
    staged = sinks.stage_parquet(spark, validated, f"{work}/validated")
    merge_loaded(f"{work}/dispenses", M.dispense_rows(M.valid_messages(staged)), replayed=False)
    rejected = staged.where(F.col("outcome") == P.INVALID_XML)
    return replay_rejected(
        spark, rejected, catalog, profile.XSD_V2, f"{work}/dispenses", f"{work}/quarantine"
    )
