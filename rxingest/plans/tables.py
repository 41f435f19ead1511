"""The six published dispensing tables, built from one deduplicated dispense set.

Deduplication happens once, before the tables split; every table is a
projection of the same dispense rows, so the six writes share one shuffle.
Every table carries the run's ``BatchDate`` stamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxingest.functions import keys as K
from rxingest.functions.timeutil import utc_timestamp
from rxingest.operators import nested
from rxingest.operators.dedup import keep_latest
from rxingest.plans import profile
from rxingest.plans.messages import events_col, header, prescriber_id

KEY_COLUMNS = (
    "operation", "sessionID", "sessionDateTime", "messageID", "messageCreateDate", "dispensationGUID",
)

MESSAGE_COLUMNS = (
    *KEY_COLUMNS, "nihiiPharmacyNumber", "dispensedWithPrescription", "patientConcat", "batch_day",
)

# Dispense columns that the product table is built from.
PRODUCT_COLUMNS = (
    *KEY_COLUMNS, "product", "patient", "patientConcat", "dispensedWithPrescription", "nihiiPharmacyNumber",
)

BATCH_DATE = "BatchDate"


def stamp(df: DataFrame, batch_date: str) -> DataFrame:
    """Add the run's BatchDate to every row."""
    return df.withColumn(BATCH_DATE, F.lit(batch_date))


def messages_table(dispenses: DataFrame) -> DataFrame:
    """Dispense facts without entity subtrees, with a patient key."""
    return dispenses.select(*MESSAGE_COLUMNS)


def patient_table(dispense_rows: DataFrame) -> DataFrame:
    """Each distinct patient tuple of envelopes that yield a dispense row."""
    return dispense_rows.select("patientConcat", *profile.PATIENT_COLUMNS).distinct()


def patient_master(valid: DataFrame) -> DataFrame:
    """One row per patient of the valid messages, each attribute settled on its own.

    An attribute takes its value from the latest message that has one (the greatest value
    if messages of the same date disagree), so a newer null never hides an older value.
    """
    created = utc_timestamp(header("messageCreateDate"))
    v = valid.where(F.col("patient").isNotNull()).select(
        *profile.PATIENT_COLUMNS, header("messageID").alias("messageID"), created.alias("created")
    )

    def settled(name: str) -> Column:
        dated = F.when(F.col(name).isNotNull(), F.struct("created", F.col(name).alias("value")))
        return F.max(dated).getField("value").alias(name)

    return v.groupBy("patient").agg(
        *[settled(c) for c in ("patientBirthYear", "patientGender", "patientPostcode")],
        F.count_distinct("messageID").alias("messages"),
        F.max("created").alias("last_message"),
    )


def product_care_table(dispenses: DataFrame) -> DataFrame:
    """One row per problem of each ``care`` element of a dispense; a care without problems keeps one row."""
    cares = dispenses.select(*profile.DISPENSE_KEY, "cnk", F.posexplode("care").alias("_care", "care"))
    problems = cares.select(
        "*", F.posexplode_outer(F.col("care.drugRelatedProblem")).alias("_problem", "problem")
    )
    return problems.select(
        *profile.DISPENSE_KEY, "cnk",
        (F.col("_care") + 1).alias("care_no"),
        (F.col("_problem") + 1).alias("problem_no"),
        F.col("care.productInformation").alias("productInformation"),
        *[F.col("problem").getField(c).alias(c) for c in ("cause", "intervention", "result")],
    )


def compounds_table(dispenses: DataFrame) -> DataFrame:
    """One row per component of each magistral preparation in ``compounds``, numbered in document order."""
    signed = dispenses.select(*profile.DISPENSE_KEY, "compounds", K.compound_signature(F.col("compounds")).alias("compoundsID"))
    rows = signed.select("*", F.posexplode("compounds").alias("_no", "c"))
    substance, product = F.col("c.substance.substancecode"), F.col("c.medicinalproduct.intendedProduct")
    return rows.select(
        *profile.DISPENSE_KEY, (F.col("_no") + 1).alias("compound_no"), F.trim("c.order").try_cast("int").alias("order"),
        F.when(substance.isNotNull(), "substance").when(product.isNotNull(), "medicinalproduct").alias("kind"),
        F.coalesce(substance, product).alias("code"), F.trim("c.quantity.decimal").try_cast("double").alias("amount"),
        F.col("c.quantity.unit").alias("unit"), "compoundsID",
    )


def prescriptions_table(valid: DataFrame) -> DataFrame:
    """One row per prescription of each session, with the products handed over on it.

    Of a session sent more than once, the latest envelope counts, also if it holds no
    prescription any more.  Prescriptions are numbered over all events of the session.
    """
    events, branch = events_col(), profile.PRESCRIBED_BRANCH

    def prescription(event: Column, group: Column) -> Column:
        products = F.coalesce(group.getField("product"), F.array())
        compounds = lambda p: p.getField("description").getField("magistralPreparation").getField("compound")
        packs = F.transform(products, lambda p: F.trim(p.getField("dispensation").getField("quantity")).try_cast("bigint"))
        return F.struct(
            utc_timestamp(event.getField("sessionDateTime")).alias("sessionDateTime"),
            event.getField("PharmacyID").getField("nihiiPharmacyNumber").alias("nihiiPharmacyNumber"),
            prescriber_id(group.getField("hcparty")).alias("prescriber_id"),
            F.transform(products, lambda p: p.getField("description").getField("cnk")).alias("products"),
            F.aggregate(packs, F.lit(0).cast("bigint"), lambda a, n: a + F.coalesce(n, F.lit(0))).alias("packs"),
            F.size(F.filter(products, lambda p: K.list_size(compounds(p)) > 0)).alias("magistral"),
        )

    def prescriptions(session: Column) -> Column:
        own = F.filter(events, lambda e: e.getField("id").eqNullSafe(session))
        groups = lambda e: F.coalesce(F.transform(e.getField(branch), lambda g: prescription(e, g)), F.array())
        return F.flatten(F.transform(own, groups))

    sessions = valid.select(
        header("messageID").alias("messageID"), utc_timestamp(header("messageCreateDate")).alias("created"), "operation", "line",
        "patient", "msg", F.explode(F.array_distinct(F.transform(events, lambda e: e.getField("id")))).alias("sessionID"),
    )
    sent = sessions.select("messageID", "sessionID", "created", "operation", "line", "patient", prescriptions(F.col("sessionID")).alias("all"))
    latest = keep_latest(sent, ["messageID", "sessionID"], ["created", "operation", "line"])
    rows = latest.select("messageID", "sessionID", "patient", F.posexplode("all").alias("no", "p"))
    return rows.select(
        "messageID", "sessionID", (F.col("no") + 1).alias("prescription_no"), "p.sessionDateTime", "p.nihiiPharmacyNumber", "patient",
        "p.prescriber_id", "p.products", "p.packs", "p.magistral",
    )


def _typed_product(product: Column) -> Column:
    """The product with its pack count typed as int (other leaves stay text)."""
    return product.withField(
        "dispensation.quantity",
        F.trim(product.getField("dispensation").getField("quantity")).try_cast("int"),
    )


def product_table(dispenses: DataFrame, full: bool = False, extra: Sequence[str] = ()) -> DataFrame:
    """Flattened product with patient, pharmacy, flag and compound signature.

    With ``full`` the compound and product-care lists are kept too (the written
    table); fields whose name holds ':' are dropped at every depth.
    """
    compounds = F.col("product.description.magistralPreparation.compound")
    base = dispenses.select(
        *KEY_COLUMNS,
        _typed_product(F.col("product")).dropFields("dispensationGUID").alias("product"),
        K.compound_signature(compounds).alias("compoundsID"),
        "patient", "patientConcat", "dispensedWithPrescription", "nihiiPharmacyNumber", *extra,
    )
    base = nested.drop_namespaced_fields(base)
    flat = nested.flatten_structs(
        base,
        keep=[c for c in base.columns if c != "product"],
    )
    renames = {"text": "instruction_text"}
    flat = flat.select(*[F.col(f"`{c}`").alias(renames.get(c, c)) for c in flat.columns])
    if full:
        return flat
    return flat.select(
        *KEY_COLUMNS, "cnk", "name", "quantity", "site", "dayperiod", "instruction_text",
        "compoundsID", "patient", "patientConcat", "dispensedWithPrescription", "nihiiPharmacyNumber",
    )


def hcparty_table(dispenses: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The prescription group's care party of each dispense, lists kept as lists."""
    h = F.col("hcparty")
    return dispenses.select(
        *KEY_COLUMNS,
        F.transform(h.getField("id"), lambda i: i.getField("_VALUE")).alias("ids"),
        F.transform(h.getField("id"), lambda i: i.getField("_s")).alias("id_schemes"),
        h.getField("type").alias("type"),
        h.getField("name").alias("name"),
        h.getField("address").alias("address"),
        h.getField("telecom").alias("telecom"),
        *extra,
    )


def metadata_table(dispenses: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The event's metadata entries, repeated on each of its dispenses."""
    return dispenses.select(*KEY_COLUMNS, "metaData", *extra)


def care_activities_table(dispenses: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The event's drug-related problems, repeated on each of its dispenses."""
    return dispenses.select(*KEY_COLUMNS, "drugRelatedProblem", *extra)
