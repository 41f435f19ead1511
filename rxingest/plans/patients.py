"""What patients were given, double treatment, extracts for research, and erasure on demand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxingest.functions import keys as K
from rxingest.functions import payload as P
from rxingest.functions.timeutil import utc_date
from rxingest.plans import batch, profile, tables
from rxingest.plans import messages as M
from rxingest.sources import sinks, storage
from rxingest.sources.landing import parse_envelopes

_COMPOUNDS = "description.magistralPreparation.compound"


def medication_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per patient and product: how much, over what time, and how to take it.

    Magistral preparations under one code are told apart by their components.  Name,
    instructions, prescriber and pharmacy are those of the latest dispense, nulls included.
    """
    product, how = F.col("product"), F.col("product.dispensation.administrationInstructions")
    d = M.dispenses(
        spark, tables_dir, "patient", "cnk", "quantity", "sessionDateTime", "prescriber_id", "nihiiPharmacyNumber",
        product.getField("description").getField("name").alias("name"), how.alias("how"), F.col(f"product.{_COMPOUNDS}").alias("compounds"),
        paths=M.product_paths("description.name", "dispensation.administrationInstructions", _COMPOUNDS),
    ).where("patient IS NOT NULL")
    facts = F.struct(
        "name", F.col("how.site").alias("site"), F.col("how.dayperiod").alias("dayperiod"),
        F.col("how.text").alias("instruction_text"), "prescriber_id", "nihiiPharmacyNumber",
    )
    latest = F.max(F.struct("sessionDateTime", "messageCreateDate", *profile.DISPENSE_KEY, facts.alias("facts")))
    return d.groupBy("patient", "cnk", K.compound_signature(F.col("compounds")).alias("compoundsID")).agg(
        F.count("*").alias("dispenses"), F.sum(F.col("quantity").cast("bigint")).alias("packs"),
        F.min("sessionDateTime").alias("first_session"), F.max("sessionDateTime").alias("last_session"),
        latest.getField("facts").alias("latest"),
    ).select(
        "patient", "cnk", "compoundsID", F.col("latest.name").alias("name"), "dispenses", "packs", "first_session", "last_session",
        *[F.col(f"latest.{c}").alias(c) for c in ("site", "dayperiod", "instruction_text", "prescriber_id", "nihiiPharmacyNumber")],
    )


def repeats_elsewhere(dispenses: DataFrame, hours: int = 168) -> DataFrame:
    """Dispenses before which the patient got the same product at another pharmacy, at most ``hours`` earlier.

    Each dispense enters the window just after its time and leaves it just after the last
    time that still looks back on it.  Running totals over these events give the packs and
    pharmacies in the window, so the cost doesn't grow with the number of dispenses in it.
    Time is cut into blocks as long as the window, and a dispense counts in its own block
    and the next: a patient's whole history never has to meet in one task.
    """
    span = hours * 3_600_000_000
    at = F.unix_micros("sessionDateTime")
    block = F.floor(at / span)

    def event(kind: str, place: Column, time: Column, change: int) -> Column:
        return F.struct(F.lit(kind).alias("kind"), place.alias("block"), time.alias("time"), F.lit(change).alias("change"))

    # Of events at one time, questions come before changes.
    events = F.array(
        event("ask", block, at, 0), event("change", block, at, 1),
        event("change", block + 1, at, 1), event("change", block + 1, at + span, -1),
    )
    group = ["patient", "cnk", "compoundsID", "block"]
    rows = dispenses.where("patient IS NOT NULL AND sessionDateTime IS NOT NULL").select("*", F.explode(events).alias("e")).select("*", "e.*").drop("e")
    here = Window.partitionBy(*group, "nihiiPharmacyNumber").orderBy("time", "kind").rowsBetween(Window.unboundedPreceding, 0)
    all_over = Window.partitionBy(*group).orderBy("time", "kind", "nihiiPharmacyNumber").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*group).orderBy("time", "kind", "nihiiPharmacyNumber").rowsBetween(Window.unboundedPreceding, -1)
    packs = F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint") * F.col("change")
    open_here = F.sum("change").over(here)
    rows = rows.select("*", packs.alias("moved"), open_here.alias("open"), F.sum(packs).over(here).alias("packs_here"))
    # A pharmacy opens with its first dispense in the window and closes with its last.
    opened = (F.col("open") > 0).cast("int") - (F.col("open") - F.col("change") > 0).cast("int")
    # The latest dispense, and the latest before it at a pharmacy other than that one's.
    came = F.when(F.col("change") > 0, F.struct("time", "nihiiPharmacyNumber"))
    rows = rows.select("*", opened.alias("opened"), F.last(came, ignorenulls=True).over(before).alias("last"))
    moved_on = F.when((F.col("change") > 0) & (F.col("last.nihiiPharmacyNumber") != F.col("nihiiPharmacyNumber")), F.col("last.time"))
    rows = rows.select(
        "*", (F.sum("opened").over(all_over) - (F.col("open") > 0).cast("int")).alias("other_pharmacies"),
        (F.sum("moved").over(all_over) - F.col("packs_here")).alias("earlier_packs"),
        F.last(moved_on, ignorenulls=True).over(before).alias("last_but_one"),
    )
    elsewhere = F.when(F.col("last.nihiiPharmacyNumber") != F.col("nihiiPharmacyNumber"), F.col("last.time")).otherwise(F.col("last_but_one"))
    return rows.where("kind = 'ask' AND other_pharmacies > 0").select(
        *dispenses.columns, "other_pharmacies", "earlier_packs", F.timestamp_micros(elsewhere).alias("last_elsewhere")
    )


def repeat_dispenses_elsewhere(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that a patient had got at another pharmacy within the week before."""
    d = M.dispenses(
        spark, tables_dir, "patient", "cnk", "nihiiPharmacyNumber", "sessionDateTime", "quantity",
        F.col(f"product.{_COMPOUNDS}").alias("compounds"), paths=M.product_paths(_COMPOUNDS),
    )
    columns = [*profile.DISPENSE_KEY, "patient", "cnk", "nihiiPharmacyNumber", "sessionDateTime"]
    found = repeats_elsewhere(d.select(*columns, "quantity", K.compound_signature(F.col("compounds")).alias("compoundsID")))
    return found.select(*columns, "other_pharmacies", "earlier_packs", "last_elsewhere")


def hidden_profiles(patients: DataFrame, k: int) -> DataFrame:
    """``patients`` with the most exact profile that at least ``k`` of them share, and its level.

    Levels 1 and 2 tell two characters and one of the postcode, level 3 none, and level 4
    nothing at all.  Patients whom even that does not hide among ``k`` are left out.
    """
    exact = [(F.floor(F.col("patientBirthYear") / 10) * 10).cast("int"), F.col("patientGender"), F.substring("patientPostcode", 1, 2)]
    known = patients.select("*", *[c.alias(f"_{i}") for i, c in enumerate(exact)])
    left = known.groupBy("_0", "_1", "_2").agg(F.count("*").alias("n"))
    placed = None
    nothing = F.lit(None)
    levels = (
        (F.col("_0"), F.col("_1"), F.col("_2")), (F.col("_0"), F.col("_1"), F.substring("_2", 1, 1)),
        (F.col("_0"), F.col("_1"), nothing.cast("string")), (nothing.cast("int"), nothing.cast("string"), nothing.cast("string")),
    )
    # Only counts of profiles go through the levels, not patients.
    for level, parts in enumerate(levels, 1):
        shown = F.struct(*[p.alias(n) for p, n in zip(parts, ("birth_decade", "gender", "postcode_area"))])
        left = left.withColumn("shown", shown)
        left = left.withColumn("sharing", F.sum("n").over(Window.partitionBy("shown")))
        here = left.where(F.col("sharing") >= k).select("_0", "_1", "_2", F.lit(level).alias("level"), "shown")
        placed = here if placed is None else placed.union(here)
        left = left.where(F.col("sharing") < k).select("_0", "_1", "_2", "n")
    placed = placed.select(*[F.col(f"_{i}").alias(f"p{i}") for i in range(3)], "level", "shown")
    same = [F.col(f"_{i}").eqNullSafe(F.col(f"p{i}")) for i in range(3)]
    return known.join(placed, same).select(*patients.columns, "level", "shown.*")


def research_extract(spark: SparkSession, tables_dir: str, k: int = 5, output_dir: str | None = None) -> DataFrame:
    """Write dispenses in which no patient stands out among fewer than ``k``, and read them back.

    Patients get random identifiers.  What links these to pseudonyms is deleted when the
    extract is written.
    """
    path = f"{(output_dir or storage.new_run_dir(spark, 'outputs')).rstrip('/')}/research_extract"
    run = storage.new_run_dir(spark, "staging")
    facts = ["patient", "sessionDateTime", "cnk", "quantity", "dispensedWithPrescription"]
    try:
        parsed = M.validated_envelopes(spark, tables_dir, paths=M.CORE_PATHS)
        valid = sinks.stage_parquet(spark, M.valid_messages(parsed).drop("line", "smc", "xml", "stripped"), f"{run}/valid")
        rows = M.dispense_rows(valid).select(*dict.fromkeys([*profile.DISPENSE_KEY, *M.ORDER_COLUMNS, *facts]))
        dispenses = sinks.stage_parquet(spark, M.dedup_dispenses(rows).where("patient IS NOT NULL").select(*facts), f"{run}/dispenses")
        patients = tables.patient_master(valid).join(dispenses.select("patient"), "patient", "left_semi")
        people = hidden_profiles(sinks.stage_parquet(spark, patients, f"{run}/patients"), k)
        people = people.select("patient", F.uuid().alias("person"), "level", "birth_decade", "gender", "postcode_area")
        # Written once, so that a task run again can't give a patient a second identifier.
        people = sinks.stage_parquet(spark, people, f"{run}/people")
        extract = dispenses.join(people, "patient").select(
            "person", "level", "birth_decade", "gender", "postcode_area", utc_date(F.col("sessionDateTime")).alias("session_date"),
            "cnk", "quantity", "dispensedWithPrescription",
        )
        sinks.sink_parquet(extract, path)
    finally:
        storage.remove_own_dir(spark, run)
    return spark.read.parquet(path)


def most_frequent_patients(lines: DataFrame, n: int = 10) -> list[str]:
    """The patients with the most landed envelopes; of equals, the first in order."""
    return _most_frequent(parse_envelopes(lines), n)


def _most_frequent(envelopes: DataFrame, n: int = 10) -> list[str]:
    counts = envelopes.where("patient != ''").groupBy("patient").count()
    return [r.patient for r in counts.orderBy(F.desc("count"), "patient").limit(n).collect()]


def without_patients(lines: DataFrame, patients: Sequence[str]) -> DataFrame:
    """The landed lines that don't belong to the patients; unreadable lines must not name them either."""
    return parse_envelopes(lines).where(~_theirs(F.col("malformed"), patients)).select(*lines.columns)


def _theirs(malformed: Column, patients: Sequence[str]) -> Column:
    """True for envelopes of the patients, and for unreadable ones that name them."""
    named = F.exists(F.array(*map(F.lit, patients)).cast("array<string>"), lambda p: F.contains("line", p))
    return F.coalesce(F.when(malformed, named).otherwise(F.col("patient").isin(list(patients))), F.lit(False))


def erase_patients(
    spark: SparkSession, tables_dir: str, patients: Sequence[str] | None = None, output_dir: str | None = None
) -> DataFrame:
    """Erase patients from landed lines, quarantine and all tables; rows of each output before and after.

    The lines that stay are written below ``output_dir`` as the new landed table.  Quarantine
    and tables are then written anew from their envelopes, over the earlier ones, so nothing
    derived from an erased line is left.  Each line is parsed once for both.  By default the
    ten patients with the most envelopes go.
    """
    lines, catalog = M.envelope_lines(spark, tables_dir), M.xsd_catalog(spark, tables_dir)
    out = (output_dir or storage.new_run_dir(spark, "outputs")).rstrip("/")
    run = storage.new_run_dir(spark, "staging")
    try:
        staged = batch.stage_validated(spark, lines, catalog, run)
        patients = _most_frequent(staged) if patients is None else patients
        before = {"landed": lines.count(), **dict(batch.write_batch(spark, staged, out))}
        kept = sinks.stage_parquet(spark, without_patients(lines, patients), f"{out}/landed")
        left = staged.where(~_theirs(F.col("status") == P.BAD_ENVELOPE, patients))
        after = {"landed": kept.count(), **dict(batch.write_batch(spark, left, out))}
    finally:
        storage.remove_own_dir(spark, run)
    rows = [(name, n, after.get(name, 0)) for name, n in before.items()]
    return spark.createDataFrame(rows, "output string, rows_before bigint, rows_after bigint")
