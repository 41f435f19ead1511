"""Reports over the dispense table and the validated envelopes.

All of them are plain aggregations: Spark combines partial results on the map
side, so a hot pharmacy or product is reduced inside every task before the
shuffle.  Top-k reports end in ``orderBy(...).limit(k)``, which Spark plans as a
per-partition top-k followed by a final merge of at most k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxingest.functions import keys as K
from rxingest.functions import payload as P
from rxingest.functions.timeutil import utc_date, utc_timestamp
from rxingest.operators.dedup import keep_latest
from rxingest.plans import messages as M
from rxingest.plans import profile
from rxingest.sources import sinks, storage


def _count() -> Column:
    return F.count(F.lit(1))


def _dispenses(spark: SparkSession, tables_dir: str, *columns, paths=()) -> DataFrame:
    """Deduplicated dispenses carrying only the columns (and message paths) a report needs."""
    return M.dispenses(spark, tables_dir, *columns, paths=paths)


def pharmacy_dispense_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products each pharmacy dispensed with and without prescription, each dispense once."""
    return _dispenses(spark, tables_dir, "nihiiPharmacyNumber", "dispensedWithPrescription").groupBy(
        "nihiiPharmacyNumber", "dispensedWithPrescription"
    ).agg(
        _count().alias("dispenses")
    )


def daily_dispenses_by_pharmacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispenses, sessions, packs and prescribed dispenses per pharmacy and UTC session day."""
    d = _dispenses(
        spark, tables_dir, "nihiiPharmacyNumber", "sessionDateTime", "quantity", "dispensedWithPrescription"
    ).withColumn("session_day", utc_date(F.col("sessionDateTime")))
    return d.groupBy("nihiiPharmacyNumber", "session_day").agg(
        _count().alias("dispenses"),
        F.count_distinct("sessionID").alias("sessions"),
        F.sum(F.col("quantity").cast("bigint")).alias("packs"),
        F.count_if(F.col("dispensedWithPrescription")).alias("prescribed"),
    )


def top_pharmacies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k pharmacies with the most dispenses (ties broken by pharmacy number)."""
    counts = _dispenses(spark, tables_dir, "nihiiPharmacyNumber").groupBy("nihiiPharmacyNumber").agg(
        _count().alias("dispenses")
    )
    top = counts.orderBy(F.desc("dispenses"), F.asc("nihiiPharmacyNumber")).limit(k)
    w = Window.orderBy(F.desc("dispenses"), F.asc("nihiiPharmacyNumber"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "nihiiPharmacyNumber", "dispenses")


def top_products(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k product codes with the most packs dispensed."""
    counts = _dispenses(spark, tables_dir, "cnk", "quantity", "nihiiPharmacyNumber").groupBy("cnk").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("packs"),
        _count().alias("dispenses"),
        F.count_distinct("nihiiPharmacyNumber").alias("pharmacies"),
    )
    order = [F.desc_nulls_last("packs"), F.desc("dispenses"), F.asc("cnk")]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "cnk", "packs", "dispenses", "pharmacies",
    )


def magistral_signature_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each magistral recipe is dispensed and by how many pharmacies."""
    compounds = F.col("compounds")
    d = _dispenses(
        spark, tables_dir, "nihiiPharmacyNumber",
        F.col("product.description.magistralPreparation.compound").alias("compounds"),
        paths=M.product_paths("description.magistralPreparation.compound"),
    ).select(
        "nihiiPharmacyNumber",
        K.compound_signature(compounds).alias("compoundsID"),
        K.list_size(compounds).alias("components"),
    )
    return d.where(F.col("compoundsID") != "").groupBy("compoundsID").agg(
        F.max("components").cast("int").alias("components"),
        _count().alias("dispenses"),
        F.count_distinct("nihiiPharmacyNumber").alias("pharmacies"),
    )


def prescriber_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per prescriber: dispenses, patients, pharmacies, first and last session."""
    d = _dispenses(
        spark, tables_dir, "prescriber_id", "patient", "nihiiPharmacyNumber", "sessionDateTime"
    ).where(F.col("prescriber_id").isNotNull())
    return d.groupBy("prescriber_id").agg(
        _count().alias("dispenses"),
        F.count_distinct("patient").alias("patients"),
        F.count_distinct("nihiiPharmacyNumber").alias("pharmacies"),
        F.min("sessionDateTime").alias("first_session"),
        F.max("sessionDateTime").alias("last_session"),
    )


def prescriber_problem_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per prescriber: how many dispenses the pharmacy found a drug-related problem with, and their causes."""
    path = "pharmaceuticalCare.drugRelatedProblem"
    d = _dispenses(
        spark, tables_dir, "prescriber_id", F.col("product.pharmaceuticalCare").alias("care"), paths=M.product_paths(path)
    ).where(F.col("prescriber_id").isNotNull())
    listed = F.filter(F.transform("care", lambda c: c["drugRelatedProblem"]), lambda p: p.isNotNull())
    d = d.select("prescriber_id", F.coalesce(F.flatten(listed), F.array()).alias("problems"))
    causes = F.flatten(F.filter(F.transform("problems", lambda p: p["cause"]), lambda c: c.isNotNull()))
    known = F.array_sort(F.array_distinct(F.filter(causes, lambda c: c.isNotNull())))
    rates = d.groupBy("prescriber_id").agg(
        _count().alias("dispenses"),
        F.count_if(F.size("problems") > 0).alias("with_problem"),
        F.sum(F.size("problems").cast("bigint")).alias("problems"),
        F.sum(F.size(F.filter("problems", lambda p: K.list_size(p["intervention"]) > 0)).cast("bigint")).alias("with_intervention"),
        F.collect_set(F.when(F.size("problems") > 0, known)).alias("causes"),
    )
    return rates.select(
        "prescriber_id", "dispenses", "with_problem", (F.col("with_problem") / F.col("dispenses")).alias("share"),
        "problems", "with_intervention", F.array_sort(F.array_distinct(F.flatten("causes"))).alias("causes"),
    )


def patient_dispense_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient: dispenses, sessions, pharmacies, prescribed, packs and period."""
    d = _dispenses(
        spark, tables_dir, "patient", "nihiiPharmacyNumber", "dispensedWithPrescription", "quantity",
        "sessionDateTime",
    ).where(F.col("patient").isNotNull())
    return d.groupBy("patient").agg(
        _count().alias("dispenses"),
        F.count_distinct("sessionID").alias("sessions"),
        F.count_distinct("nihiiPharmacyNumber").alias("pharmacies"),
        F.count_if(F.col("dispensedWithPrescription")).alias("prescribed"),
        F.sum(F.col("quantity").cast("bigint")).alias("packs"),
        F.min("sessionDateTime").alias("first_session"),
        F.max("sessionDateTime").alias("last_session"),
    )


def unprescribed_share_by_pharmacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each pharmacy's dispenses sold without prescription."""
    agg = _dispenses(spark, tables_dir, "nihiiPharmacyNumber", "dispensedWithPrescription").groupBy(
        "nihiiPharmacyNumber"
    ).agg(
        _count().alias("dispenses"),
        F.count_if(~F.col("dispensedWithPrescription")).alias("unprescribed"),
    )
    return agg.withColumn("share", F.col("unprescribed") / F.col("dispenses"))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per basket size (products handed over in one session)."""
    per_session = _dispenses(spark, tables_dir, "quantity").groupBy("messageID", "sessionID").agg(
        _count().alias("products_per_session"),
        F.sum(F.col("quantity").cast("bigint")).alias("packs"),
    )
    return per_session.groupBy("products_per_session").agg(
        _count().alias("sessions"), F.sum("packs").alias("packs")
    )


def administration_instruction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each administration site and day period is instructed."""
    instr = F.col("instr")
    d = _dispenses(
        spark, tables_dir, F.col("product.dispensation.administrationInstructions").alias("instr"),
        paths=M.product_paths("dispensation.administrationInstructions"),
    ).select(
        F.explode(
            F.array(
                F.struct(F.lit("site").alias("kind"), instr.getField("site").alias("vals")),
                F.struct(F.lit("dayperiod").alias("kind"), instr.getField("dayperiod").alias("vals")),
            )
        ).alias("k")
    )
    # One row per (dispense, kind, distinct value), carrying how often the value occurs.
    per_value = d.select(
        F.col("k.kind").alias("kind"),
        F.col("k.vals").alias("vals"),
        F.explode(F.array_distinct(F.col("k.vals"))).alias("value"),
    ).select(
        "kind", "value",
        F.size(F.filter(F.col("vals"), lambda x: x.eqNullSafe(F.col("value")))).alias("m"),
    )
    return per_value.groupBy("kind", "value").agg(
        _count().alias("dispenses"), F.sum(F.col("m").cast("bigint")).alias("mentions")
    )


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between the session and the batch day it landed in."""
    d = _dispenses(spark, tables_dir, "batch_day", "sessionDateTime", "nihiiPharmacyNumber").withColumn(
        "lag_days", F.datediff(F.col("batch_day"), utc_date(F.col("sessionDateTime"))).cast("int")
    )
    return d.groupBy("batch_day", "lag_days").agg(
        _count().alias("dispenses"), F.count_distinct("nihiiPharmacyNumber").alias("pharmacies")
    )


def product_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes that arrive under more than one exact name."""
    d = _dispenses(
        spark, tables_dir, "cnk", F.col("product.description.name").alias("name"),
        paths=M.product_paths("description.name"),
    )
    per_code = d.groupBy("cnk").agg(
        _count().alias("dispenses"),
        F.array_sort(F.collect_set("name")).alias("name_list"),
    )
    return per_code.where(F.size("name_list") >= 2).select(
        "cnk", F.size("name_list").cast("bigint").alias("names"), "name_list", "dispenses"
    )


def latest_events(spark: SparkSession, tables_dir: str, holder: str, name: str) -> DataFrame:
    """One row per (messageID, sessionID) event, carrying the event's list ``holder.name``.

    The latest version of the event's message wins; no other subtree is parsed or shuffled.
    """
    paths = (*M.CORE_PATHS, f"{profile.EVENTS}.{holder}")
    v = M.valid_messages(M.validated_envelopes(spark, tables_dir, paths=paths))
    ev = v.select(
        "operation",
        M.header("messageID").alias("messageID"),
        M.header("messageCreateDate").alias("_created"),
        F.posexplode(M.events_col()).alias("_ev", "e"),
    ).select(
        "messageID", "operation",
        F.col("e.id").alias("sessionID"),
        F.col("_created"),
        F.col("e.PharmacyID.nihiiPharmacyNumber").alias("nihiiPharmacyNumber"),
        F.col(f"e.{holder}.{name}").alias(name),
        (-F.col("_ev")).alias("_first"),
    )
    ev = ev.withColumn("messageCreateDate", utc_timestamp(F.col("_created"))).drop("_created")
    return keep_latest(
        ev, ["messageID", "sessionID"],
        ["messageCreateDate", "operation", "_first"],
    )


def drug_problem_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drug-related problems by cause, counted once per distinct session."""
    ev = latest_events(spark, tables_dir, "pharmaceuticalCareActivities", "drugRelatedProblem")
    problems = ev.select(
        "messageID", "sessionID", F.posexplode("drugRelatedProblem").alias("_p", "p")
    )
    per_cause = problems.select(
        "messageID", "sessionID", "_p",
        (K.list_size(F.col("p.intervention")) > 0).alias("with_intervention"),
        F.explode(F.array_distinct(F.col("p.cause"))).alias("cause"),
    )
    return per_cause.groupBy("cause").agg(
        _count().alias("problems"),
        F.count_distinct(F.struct("messageID", "sessionID")).alias("events"),
        F.count_if("with_intervention").alias("with_intervention"),
    )


def metadata_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata (key, value) pairs reported on events, with event and pharmacy counts."""
    ev = latest_events(spark, tables_dir, "metaDataList", "metaData")
    pairs = ev.select(
        "messageID", "sessionID", "nihiiPharmacyNumber", F.explode("metaData").alias("m")
    ).select("messageID", "sessionID", "nihiiPharmacyNumber",
             F.col("m.key").alias("key"), F.col("m.value").alias("value"))
    return pairs.groupBy("key", "value").agg(
        F.count_distinct(F.struct("messageID", "sessionID")).alias("events"),
        F.count_distinct("nihiiPharmacyNumber").alias("pharmacies"),
    )


def duplicate_guid_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispense keys used by more than one product inside a single envelope."""
    valid = M.valid_messages(M.validated_envelopes(spark, tables_dir, paths=M.CORE_PATHS))
    rows = M.dispense_rows(valid, envelope_row=True)
    per_envelope = rows.groupBy("envelope_row", "batch_day", *profile.DISPENSE_KEY).agg(
        _count().alias("products")
    ).where(F.col("products") >= 2)
    return per_envelope.groupBy(*profile.DISPENSE_KEY).agg(
        F.max("products").alias("products"), F.min("batch_day").alias("batch_day")
    )


def patient_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients whose attributes differ between valid envelopes."""
    v = M.valid_messages(M.validated_envelopes(spark, tables_dir, paths=())).where(F.col("patient").isNotNull())
    tuples = v.groupBy("patient", "patientBirthYear", "patientGender", "patientPostcode").agg(
        _count().alias("n")
    )
    return tuples.groupBy("patient").agg(
        _count().alias("tuples"), F.sum("n").alias("envelopes")
    ).where(F.col("tuples") >= 2)


def resend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch day: repeated lines, corrected resends and superseded dispense rows.

    Day totals, including the dispense rows each valid message yields, come from
    one aggregate over the envelopes; the kept rows per day come from the dedup.
    Superseded rows are the difference, so no row-level join is needed.
    """
    # Both aggregates read one staged parse, so no payload is parsed twice.
    v = sinks.stage_parquet(
        spark,
        M.validated_envelopes(spark, tables_dir, paths=M.CORE_PATHS).select(
            "source_file", "batch_day", "line_sha256", "operation", *profile.PATIENT_COLUMNS, "outcome", "msg"
        ),
        storage.new_run_dir(spark, "staging"),
    )
    valid = F.col("outcome") == P.VALID
    products = F.when(valid, F.size(M.product_items(v.schema["msg"].dataType)))
    per_day = v.groupBy("batch_day").agg(
        _count().alias("envelopes"),
        # Distinct lines by their SHA-256: the same equality, a 64-byte shuffle key
        # instead of the whole line text.
        F.count_distinct("line_sha256").alias("_distinct_lines"),
        F.count_if(valid & (F.col("operation") == "update")).alias("updates"),
        F.coalesce(F.sum(products), F.lit(0)).alias("_rows"),
    )
    kept = M.dedup_dispenses(
        M.dispense_rows(M.valid_messages(v)).select(*profile.DISPENSE_KEY, *M.ORDER_COLUMNS, "batch_day")
    ).groupBy("batch_day").agg(_count().alias("_kept"))
    out = per_day.join(kept, "batch_day", "left")
    return out.select(
        "batch_day", "envelopes",
        (F.col("envelopes") - F.col("_distinct_lines")).alias("duplicate_lines"),
        "updates",
        (F.col("_rows") - F.coalesce(F.col("_kept"), F.lit(0))).alias("superseded_dispenses"),
    )


def approx_distinct_patients_by_pharmacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact dispenses and a HyperLogLog++ estimate of distinct patients per pharmacy."""
    return _dispenses(spark, tables_dir, "nihiiPharmacyNumber", "patient").groupBy("nihiiPharmacyNumber").agg(
        _count().alias("dispenses"),
        F.approx_count_distinct("patient", 0.01).alias("patients_estimate"),
    )


def approx_payload_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of valid payload sizes per batch day."""
    v = M.valid_messages(M.validated_envelopes(spark, tables_dir, paths=()))
    q = F.percentile_approx(F.char_length("xml"), [0.5, 0.9, 0.99], 10000)
    agg = v.groupBy("batch_day").agg(_count().alias("valid_envelopes"), q.alias("q"))
    return agg.select(
        "batch_day", "valid_envelopes",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def frequent_products(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Product codes making up at least ``share`` of all dispenses, with their counts.

    Counts per code are exact (a map-side combined aggregate over a bounded code
    list).
    """
    counts = _dispenses(spark, tables_dir, "cnk").groupBy("cnk").agg(_count().alias("dispenses_estimate"))
    # One row per product code: the code list is a bounded catalogue, so the
    # grand total is a window over the aggregated rows rather than a second pass.
    total = F.sum("dispenses_estimate").over(Window.partitionBy())
    with_total = counts.withColumn("_total", total)
    return with_total.where(F.col("dispenses_estimate") >= F.lit(share) * F.col("_total")).drop("_total")


def quarantine_by_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sending pharmacy (from the landed file name) and reason: rejected envelopes and their share.

    Landed files are named ``<pharmacy>_<seq>.annon.gz``; a sender whose files
    keep failing validation shows up here before its dispenses go missing.
    """
    v = M.validated_envelopes(spark, tables_dir, paths=()).withColumn(
        "sender", F.regexp_extract(F.col("source_file"), r"([^/]+)_[^/_]*$", 1)
    )
    per_outcome = v.groupBy("sender", "outcome").agg(_count().alias("rejected"))
    # A sender has at most one row per outcome, so this window is tiny.
    envelopes = F.sum("rejected").over(Window.partitionBy("sender"))
    with_total = per_outcome.withColumn("envelopes", envelopes)
    return with_total.where(F.col("outcome") != P.VALID).select(
        "sender", F.col("outcome").alias("reason"), "rejected", "envelopes",
        (F.col("rejected") / F.col("envelopes")).alias("share"),
    )


def substance_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each substance or product goes into magistral preparations, per unit."""
    d = _dispenses(
        spark, tables_dir, "nihiiPharmacyNumber",
        F.col("product.description.magistralPreparation.compound").alias("compounds"),
        paths=M.product_paths("description.magistralPreparation.compound"),
    )

    def used(c: Column) -> Column:
        substance, product = c["substance"]["substancecode"], c["medicinalproduct"]["intendedProduct"]
        kind = F.when(substance.isNotNull(), "substance").when(product.isNotNull(), "medicinalproduct")
        return F.struct(
            kind.alias("kind"), F.coalesce(substance, product).alias("code"), c["quantity"]["unit"].alias("unit")
        )

    parts = d.select("nihiiPharmacyNumber", "compounds", F.transform("compounds", used).alias("_all")).select(
        "nihiiPharmacyNumber", "_all", F.posexplode("compounds").alias("_at", "c")
    ).select("nihiiPharmacyNumber", "_all", "_at", "c", used(F.col("c")).alias("used"))
    # A dispense counts at the first of its equal compounds, which needs no shuffle by dispense.
    first = F.array_position("_all", F.col("used")) == F.col("_at") + 1
    amount = F.trim(F.col("c.quantity.decimal")).try_cast("decimal(38,12)")
    return parts.groupBy("used.kind", "used.code", "used.unit").agg(
        _count().alias("components"),
        F.count_if(first).alias("dispenses"),
        F.count_distinct("nihiiPharmacyNumber").alias("pharmacies"),
        # Summed as decimals, so the total does not depend on the order of the rows.
        F.sum(amount).cast("double").alias("amount"),
    )


def co_dispensed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products handed over in the same session, and how much more often than by chance.

    Each session's distinct products are staged once; pairs form inside a session only and
    are counted before they are shuffled.
    """
    products = sinks.stage_parquet(
        spark, _dispenses(spark, tables_dir, "cnk").select("messageID", "sessionID", "cnk").distinct(),
        storage.new_run_dir(spark, "staging"),
    )
    sessions = products.select("messageID", "sessionID").distinct().count()
    a = products.where(F.col("cnk").isNotNull()).select(
        F.col("messageID").alias("m"), F.col("sessionID").alias("s"), F.col("cnk").alias("cnk_a")
    )
    b = products.select("messageID", "sessionID", F.col("cnk").alias("cnk_b"))
    together = [
        F.col("m").eqNullSafe(F.col("messageID")), F.col("s").eqNullSafe(F.col("sessionID")),
        F.col("cnk_a") < F.col("cnk_b"),
    ]
    pairs = a.join(b, together).groupBy("cnk_a", "cnk_b").agg(_count().alias("sessions"))
    per_product = a.groupBy("cnk_a").agg(_count().alias("sessions_a"))
    return pairs.join(per_product, "cnk_a").join(
        per_product.select(F.col("cnk_a").alias("cnk_b"), F.col("sessions_a").alias("sessions_b")), "cnk_b"
    ).select(
        "cnk_a", "cnk_b", "sessions", "sessions_a", "sessions_b",
        (F.col("sessions") * F.lit(float(sessions)) / (F.col("sessions_a") * F.col("sessions_b"))).alias("lift"),
    )


CORRECTED_FIELDS = (
    "nihiiPharmacyNumber", "dispensedWithPrescription", "cnk", "quantity", "prescriber_id", "patient",
)


def dispense_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each field of a dispense that a resend changed, with the value before and after."""
    keys = list(profile.DISPENSE_KEY)
    rows = M.dispense_rows(M.valid_messages(M.validated_envelopes(spark, tables_dir, paths=M.CORE_PATHS)))
    needed = dict.fromkeys([*keys, *M.ORDER_COLUMNS, *CORRECTED_FIELDS])
    # One row per version first, so the window below only holds a dispense's own versions.
    versions = keep_latest(rows.select(*needed), [*keys, "messageCreateDate"], M.dedup_order()[1:])
    history = Window.partitionBy(*keys).orderBy("messageCreateDate")
    fields = F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in CORRECTED_FIELDS
    ])
    changes = versions.select(*keys, "messageCreateDate", fields.alias("new")).withColumn(
        "old", F.lag("new").over(history)
    ).where(F.col("old").isNotNull())
    return changes.select(
        *keys, F.col("messageCreateDate").alias("corrected_at"), F.explode(F.arrays_zip("old", "new")).alias("c")
    ).where(~F.col("c.old.value").eqNullSafe(F.col("c.new.value"))).select(
        *keys, "corrected_at", F.col("c.new.field").alias("field"),
        F.col("c.old.value").alias("old_value"), F.col("c.new.value").alias("new_value"),
    )
