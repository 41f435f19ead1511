"""The ingest's individual steps, each exposed as a query over the landed tables.

Every function takes ``(spark, tables_dir)`` where ``tables_dir`` holds the
``envelopes`` and ``xsd_files`` tables, and returns a lazy DataFrame.  They
share the plans in ``rxingest.plans.messages``; none of them shuffles except
where the step itself is an aggregation or the dedup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxingest.functions import keys as K
from rxingest.functions import payload as P
from rxingest.functions.timeutil import utc_timestamp
from rxingest.operators import nested
from rxingest.plans import messages as M
from rxingest.plans import profile
from rxingest.sources import landing


# The scan stated in DuckDB SQL over the ``envelopes`` table (used by the tests).
SCAN_ENVELOPES_SQL = r"""
WITH e AS (
  SELECT source_file, file_time, line,
         TRY(json_valid(line) AND json_type(line::JSON) = 'OBJECT') AS obj
  FROM envelopes
)
SELECT source_file,
       TRY(strptime(regexp_extract(source_file, '(?:^|/)(\d{8})/[^/]*$', 1), '%Y%m%d')::DATE) AS batch_day,
       file_time,
       sha256(line) AS line_sha256,
       NOT coalesce(obj, false) AS malformed,
       CASE WHEN obj THEN line::JSON->>'smc' END AS smc,
       CASE WHEN obj THEN line::JSON->>'operation' END AS operation,
       CASE WHEN obj THEN line::JSON->>'patient' END AS patient,
       CASE WHEN obj THEN TRY_CAST(trim(line::JSON->>'patientBirthYear') AS BIGINT) END AS patientBirthYear,
       CASE WHEN obj THEN line::JSON->>'patientGender' END AS patientGender,
       CASE WHEN obj THEN line::JSON->>'patientPostcode' END AS patientPostcode
FROM e
"""

# The patient key stated in DuckDB SQL over the ``envelopes`` table (used by the tests).
PATIENT_KEY_SQL = (
    "WITH s AS (" + SCAN_ENVELOPES_SQL + r""")
SELECT source_file, line_sha256, patient, patientBirthYear, patientGender, patientPostcode,
       concat_ws('||', patient, CAST(patientBirthYear AS VARCHAR), patientGender, patientPostcode)
         AS patientConcat,
       concat_ws('||', coalesce(patient, '\N'), coalesce(CAST(patientBirthYear AS VARCHAR), '\N'),
                 coalesce(patientGender, '\N'), coalesce(patientPostcode, '\N')) AS patientConcatNullSafe
FROM s WHERE NOT malformed
"""
)


def scan_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope lines with a declared schema, file lineage and batch day."""
    env = landing.parse_envelopes(M.envelope_lines(spark, tables_dir))
    return env.select(
        "source_file", "batch_day", "file_time", "line_sha256", "malformed",
        "smc", "operation", "patient", "patientBirthYear", "patientGender", "patientPostcode",
    )


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each envelope's payload as XML text, or the reason it cannot be decoded."""
    df = M.decode_envelopes(M.envelope_lines(spark, tables_dir))
    return df.select("source_file", "line_sha256", "status", "xml")


def _decoded_ok(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = M.decode_envelopes(M.envelope_lines(spark, tables_dir))
    return df.where(F.col("status") == P.OK)


def strip_namespace_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages with the ns2:/ns3:/ns4: tag prefixes removed."""
    return _decoded_ok(spark, tables_dir).select("source_file", "line_sha256", "stripped")


def extract_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message version read from the text, without parsing."""
    return _decoded_ok(spark, tables_dir).select("source_file", "line_sha256", "version")


def route_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The XSD each decoded message is validated against."""
    return _decoded_ok(spark, tables_dir).select("source_file", "line_sha256", "version", "xsd_name")


def validate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one outcome per envelope: valid or the reason it is rejected."""
    v = M.validated_envelopes(spark, tables_dir, paths=())
    return v.select("source_file", "batch_day", "line_sha256", "outcome")


def quarantine_rows(validated: DataFrame) -> DataFrame:
    """Rejected envelopes with reason, version (when the payload decodes) and raw line."""
    return validated.where(F.col("outcome") != P.VALID).select(
        "source_file", "batch_day", "line_sha256",
        F.col("outcome").alias("reason"),
        F.when(F.col("status") == P.OK, F.col("version")).alias("version"),
        "line",
    )


def quarantine_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected envelope, raw line kept, with its reason."""
    return quarantine_rows(M.validated_envelopes(spark, tables_dir, paths=()))


def raw_message_id() -> Column:
    """The first message ID in the raw text of a payload, trimmed; null where there is none."""
    pattern = r"(?s)<messageID>(.*?)</messageID>"
    return F.when(F.col("stripped").rlike(pattern), P.trim_space(F.regexp_extract(F.col("stripped"), pattern, 1)))


def quarantined_message_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message IDs of envelopes rejected as invalid XML, read from the raw text, per batch day."""
    v = M.validated_envelopes(spark, tables_dir, paths=()).where(F.col("outcome") == P.INVALID_XML)
    found = v.select("batch_day", raw_message_id().alias("messageID")).where(F.col("messageID").isNotNull())
    return found.groupBy("batch_day", "messageID").agg(F.count(F.lit(1)).alias("envelopes"))


def outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes per batch day and outcome."""
    v = M.validated_envelopes(spark, tables_dir, paths=())
    return v.groupBy("batch_day", "outcome").agg(F.count(F.lit(1)).alias("envelopes"))


def parse_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header facts and element counts of every valid message."""
    paths = (*M.CORE_PATHS, "unsigned.header.version", "unsigned.header.channel")
    v = M.valid_messages(M.validated_envelopes(spark, tables_dir, paths=paths))
    v = M.with_items(v)
    return v.select(
        "source_file", "line_sha256",
        M.header("messageID").alias("messageID"),
        P.trim_space(M.header("version")).alias("version"),
        utc_timestamp(M.header("messageCreateDate")).alias("messageCreateDate"),
        M.header("channel").alias("channel"),
        K.list_size(M.events_col()).cast("int").alias("events"),
        F.size("items").cast("int").alias("products"),
        P.has_xml_declaration(F.col("xml")).alias("has_xml_declaration"),
    )


def parse_with_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product: the product code as written and its compounds' intended products."""
    paths = (*M.CORE_PATHS, *M.product_paths("description.magistralPreparation.compound"))
    v = M.valid_messages(M.validated_envelopes(spark, tables_dir, paths=paths))
    items = M.with_items(v).select(
        M.header("messageID").alias("messageID"), F.explode("items").alias("it")
    )
    p = F.col("it.product")
    intended = F.filter(
        F.transform(
            p.getField("description").getField("magistralPreparation").getField("compound"),
            lambda c: c.getField("medicinalproduct").getField("intendedProduct"),
        ),
        lambda x: x.isNotNull(),
    )
    return items.select(
        "messageID",
        p.getField("dispensationGUID").alias("dispensationGUID"),
        p.getField("description").getField("cnk").alias("cnk"),
        F.when(F.size(intended) > 0, intended).alias("intended_products"),
    )


def project_nested_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header and event identifiers lifted to columns, one row per event."""
    v = M.valid_messages(M.validated_envelopes(spark, tables_dir, paths=M.CORE_PATHS))
    ev = v.select(
        "operation",
        M.header("messageID").alias("messageID"),
        M.header("messageCreateDate").alias("_created"),
        F.explode(M.events_col()).alias("e"),
    )
    return ev.select(
        "operation", "messageID",
        utc_timestamp(F.col("_created")).alias("messageCreateDate"),
        F.col("e.id").alias("sessionID"),
        utc_timestamp(F.col("e.sessionDateTime")).alias("sessionDateTime"),
        F.col("e.PharmacyID.nihiiPharmacyNumber").alias("nihiiPharmacyNumber"),
    )


def patient_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The envelope's patient columns and the patient key built from them."""
    env = landing.parse_envelopes(M.envelope_lines(spark, tables_dir)).where(~F.col("malformed"))
    # Envelope fields named patient*, in name order (the order schema inference gives them).
    patient_cols = sorted(c for c in env.columns if c.startswith("patient"))
    cols = [F.col(c) for c in patient_cols]
    return env.select(
        "source_file", "line_sha256", *patient_cols,
        K.patient_concat(cols).alias("patientConcat"),
        K.patient_concat_null_safe(cols).alias("patientConcatNullSafe"),
    )


def messages_with_unprescribed_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that have at least one no-prescription wrapper, with wrapper and product counts."""
    v = M.valid_messages(M.validated_envelopes(spark, tables_dir, paths=M.CORE_PATHS))
    ev = v.select(M.header("messageID").alias("messageID"), F.explode(M.events_col()).alias("e"))
    wrappers = F.col("e").getField(profile.UNPRESCRIBED_BRANCH)
    products = F.aggregate(wrappers, F.lit(0), lambda acc, w: acc + K.list_size(w.getField("product")))
    return ev.where(K.list_size(wrappers) > 0).select(
        "messageID",
        F.col("e.id").alias("sessionID"),
        F.size(wrappers).cast("int").alias("wrappers"),
        products.cast("int").alias("products"),
    )


_PRESCRIBED_COLUMNS = (
    "batch_day", "operation", "messageID", "messageCreateDate", "sessionID", "sessionDateTime",
    "nihiiPharmacyNumber", "dispensationGUID", "position", "cnk", "quantity", "prescriber_id",
    "patient", "patientBirthYear", "patientGender", "patientPostcode",
)


def dispenses_prescribed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product handed over on a prescription (repeats kept, no dedup)."""
    rows = M.dispense_rows(M.valid_messages(M.validated_envelopes(spark, tables_dir, paths=M.CORE_PATHS)))
    return rows.where(F.col("dispensedWithPrescription")).select(*_PRESCRIBED_COLUMNS)


def dispenses_unprescribed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product sold without prescription, across every wrapper."""
    rows = M.dispense_rows(M.valid_messages(M.validated_envelopes(spark, tables_dir, paths=M.CORE_PATHS)))
    cols = [c for c in _PRESCRIBED_COLUMNS if c != "prescriber_id"]
    return rows.where(~F.col("dispensedWithPrescription")).select(*cols)


DISPENSE_COLUMNS = (
    "messageID", "sessionID", "dispensationGUID", "batch_day", "operation", "messageCreateDate",
    "sessionDateTime", "nihiiPharmacyNumber", "dispensedWithPrescription", "position", "cnk",
    "quantity", "prescriber_id", "patient",
)


def dedup_dispenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per dispense key across all resends, the latest version winning."""
    return M.dispenses(spark, tables_dir, *DISPENSE_COLUMNS).select(*DISPENSE_COLUMNS)


def compound_signature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dispense's magistral preparation signature and component count."""
    d = M.dispenses(
        spark, tables_dir, F.col("product.description.magistralPreparation.compound").alias("c"),
        paths=M.product_paths("description.magistralPreparation.compound"),
    )
    compounds = F.col("c")
    return d.select(
        "messageID", "sessionID", "dispensationGUID",
        K.list_size(compounds).cast("int").alias("compounds"),
        K.compound_signature(compounds).alias("compoundsID"),
    )


def coerce_to_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item counts of every repeatable element of each dispense, after list coercion."""
    d = M.dispenses(spark, tables_dir, "product", "hcparty", "metaData", "drugRelatedProblem")
    d = nested.coerce_to_array(
        d.select(*profile.DISPENSE_KEY, "product", "hcparty", "metaData", "drugRelatedProblem"),
        [
            "hcparty.id", "hcparty.type", "hcparty.name", "hcparty.address", "hcparty.telecom",
            "product.description.magistralPreparation.compound",
            "product.dispensation.administrationInstructions.site",
            "product.dispensation.administrationInstructions.dayperiod",
            "product.pharmaceuticalCare", "drugRelatedProblem", "metaData",
        ],
    )

    def n(c: str):
        return F.when(F.col(c).isNotNull(), F.size(F.col(c))).cast("int")

    return d.select(
        *profile.DISPENSE_KEY,
        n("hcparty.id").alias("hcparty_ids"),
        n("hcparty.type").alias("hcparty_types"),
        n("hcparty.name").alias("hcparty_names"),
        n("hcparty.address").alias("hcparty_addresses"),
        n("hcparty.telecom").alias("hcparty_telecoms"),
        n("product.description.magistralPreparation.compound").alias("compounds"),
        n("product.dispensation.administrationInstructions.site").alias("sites"),
        n("product.dispensation.administrationInstructions.dayperiod").alias("dayperiods"),
        n("product.pharmaceuticalCare").alias("product_care"),
        n("drugRelatedProblem").alias("event_problems"),
        n("metaData").alias("metadata"),
    )
