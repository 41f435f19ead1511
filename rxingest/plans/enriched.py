"""The table analysts work from: dispenses with the settled facts of patient, product, pharmacy and prescriber."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxingest.operators import nested
from rxingest.operators.dedup import keep_latest
from rxingest.plans import feeds, profile, register, tables
from rxingest.plans import messages as M
from rxingest.sources import sinks, storage

DISPENSE_FACTS = (
    "sessionDateTime", "cnk", "quantity", "dispensedWithPrescription", "patient", "nihiiPharmacyNumber", "prescriber_id",
)


def usual_names(dispenses: DataFrame) -> DataFrame:
    """The name that most dispenses of each product code carry; of equally frequent ones the first in order."""
    counts = dispenses.where("cnk IS NOT NULL AND name IS NOT NULL").groupBy("cnk", "name").count()
    return counts.groupBy("cnk").agg(F.min(F.struct(-F.col("count"), "name")).getField("name").alias("product_name"))


def latest_prescribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest directory entry of each prescriber, as it stands."""
    entries = feeds.parsed_feed(spark, tables_dir, "prescriber_directory", ("file_time", "line"))
    flat = nested.flatten_structs(nested.drop_namespaced_fields(entries), keep=["file_time", "line"]).where("id IS NOT NULL")
    latest = keep_latest(flat.select("id", "type", "given", "family", "file_time", "line"), ["id"], ["file_time", "line"])
    return latest.select(
        F.col("id").alias("prescriber_id"), *(F.col(c).alias(f"prescriber_{c}") for c in ("type", "given", "family"))
    )


def enriched_dispenses(
    spark: SparkSession, tables_dir: str, database: str = "bronze", table: str = "enriched_dispenses"
) -> DataFrame:
    """Publish the enriched dispenses as a catalog table, replacing the earlier one, and read it.

    Every dispense stays, once; what finds no match is null.  The table is bucketed by
    dispense key, so that joining it with others of that kind needs no shuffle.
    """
    run = storage.new_run_dir(spark, "staging")
    try:
        parsed = M.validated_envelopes(spark, tables_dir, paths=(*M.CORE_PATHS, *M.product_paths("description.name")))
        valid = sinks.stage_parquet(spark, M.valid_messages(parsed).drop("line", "smc", "xml", "stripped"), f"{run}/valid")
        rows = M.dispense_rows(valid).select(
            *dict.fromkeys([*profile.DISPENSE_KEY, *M.ORDER_COLUMNS, *DISPENSE_FACTS]), F.col("product.description.name").alias("name")
        )
        dispenses = sinks.stage_parquet(spark, M.dedup_dispenses(rows), f"{run}/dispenses")
        patients = tables.patient_master(valid).drop("messages", "last_message")
        located = register.at_their_pharmacy(dispenses, register.pharmacy_register_history(spark, tables_dir))
        enriched = located.join(patients, "patient", "left").join(usual_names(dispenses), "cnk", "left").join(
            latest_prescribers(spark, tables_dir), "prescriber_id", "left"
        ).select(
            *profile.DISPENSE_KEY, "sessionDateTime", "cnk", "product_name", "quantity", "dispensedWithPrescription", "patient",
            "patientBirthYear", "patientGender", "patientPostcode", "nihiiPharmacyNumber",
            F.col("register_name").alias("pharmacy_name"), F.col("postcode").alias("pharmacy_postcode"),
            "prescriber_id", "prescriber_type", "prescriber_given", "prescriber_family",
        )
        name = sinks.sink_catalog_table(spark, enriched, database, table, bucket_by=profile.DISPENSE_KEY)
    finally:
        storage.remove_own_dir(spark, run)
    return spark.table(name)
