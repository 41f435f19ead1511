"""From landed envelope lines to validated messages and dispense rows.

    lines -> envelope fields -> payload status -> decoded XML -> prefixes stripped
          -> version -> XSD route -> validated parse (once) -> outcome
    valid messages -> one row per product of either branch -> dispenses (dedup)

Everything is lazy and declarative.  The dedup is the only shuffle, plus a
round-robin spread before the parse when the input has too few splits.  The
XSDs are shipped once per application; each payload is parsed once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxingest.functions import keys as K
from rxingest.functions import payload as P
from rxingest.functions.timeutil import utc_timestamp
from rxingest.operators.dedup import keep_latest
from rxingest.operators import nested
from rxingest.operators.xml import CORRUPT_FIELD, XsdCatalog, is_corrupt, parse_once, validating_parse
from rxingest.plans import profile
from rxingest.sources import landing, storage

ENVELOPE_TABLE = "envelopes"
XSD_TABLE = "xsd_files"
SIDE_FEED_TABLE = "json_drops"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def envelope_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.read_line_table(spark, table_path(tables_dir, ENVELOPE_TABLE))


_CATALOGS: dict[tuple, XsdCatalog] = {}


def xsd_catalog(spark: SparkSession, tables_dir: str) -> XsdCatalog:
    """The feed's XSDs, shipped to the executors once per application.

    Kept per (application, table, modification time), so a rewritten XSD table
    is read and shipped again.
    """
    path = table_path(tables_dir, XSD_TABLE)
    key = (spark.sparkContext.applicationId, path, storage.modification_time(spark, path))
    if key not in _CATALOGS:
        df = spark.read.parquet(path)
        _CATALOGS[key] = XsdCatalog.from_table(df, profile.TYPE_OVERRIDES).ship(spark)
    return _CATALOGS[key]


PARSE_TASKS = "spark.rxingest.parseTasks"


def spread_for_parsing(lines: DataFrame) -> DataFrame:
    """Deal the lines over as many tasks as the setting ``spark.rxingest.parseTasks`` names.

    Unset, lines are parsed where they are read.  It helps when a few files, or one
    Parquet row group, hold all lines, so that their parse would run on a few cores.
    """
    tasks = None if lines.isStreaming else lines.sparkSession.conf.get(PARSE_TASKS, None)
    return lines.repartition(int(tasks)) if tasks else lines


def decode_envelopes(lines: DataFrame) -> DataFrame:
    """Envelope fields plus status, decoded ``xml``, ``stripped`` text, ``version`` and route."""
    env = landing.parse_envelopes(spread_for_parsing(lines))
    ok = F.col("status") == P.OK
    # A projection for each step: within one, every use of a step would compute it again.
    df = env.select("*", P.payload_status(F.col("malformed"), F.col("smc")).alias("status"))
    df = df.select("*", P.decoded_xml(F.col("status"), F.col("smc")).alias("xml"))
    df = df.select("*", P.strip_tag_prefixes(F.col("xml"), profile.TAG_PREFIXES).alias("stripped"))
    df = df.select("*", F.when(ok, P.first_element_text(F.col("stripped"), "version")).alias("version"))
    route = P.route_xsd(F.col("version"), profile.VERSION_ROUTES, profile.DEFAULT_XSD)
    return df.select("*", F.when(ok, route).alias("xsd_name"))


def validate_lines(lines: DataFrame, catalog: XsdCatalog, paths: Sequence[str] | None = None) -> DataFrame:
    """One row per line with ``outcome`` (valid or a reason) and the parsed message ``msg``.

    With ``paths`` only those message paths are parsed into ``msg``.  Validation
    still checks the whole document against its XSD, so outcomes do not change;
    the parse just skips subtrees nobody reads (Catalyst cannot prune inside
    ``from_xml`` by itself).
    """
    df = decode_envelopes(lines)
    schema = catalog.parse_schema(leaves_as_text=True)
    if paths is not None:
        schema = nested.prune_to_paths(schema, [*paths, CORRUPT_FIELD])
    parsed = validating_parse(F.col("stripped"), F.col("xsd_name"), catalog, schema)
    df = parse_once(df, F.when(F.col("status") == P.OK, parsed), "msg")
    outcome = (
        F.when(F.col("status") != P.OK, F.col("status"))
        .when(is_corrupt(F.col("msg")), F.lit(P.INVALID_XML))
        .otherwise(F.lit(P.VALID))
    )
    return df.withColumn("outcome", outcome)


def validated_envelopes(
    spark: SparkSession, tables_dir: str, days: Iterable | None = None, paths: Sequence[str] | None = None
) -> DataFrame:
    lines = envelope_lines(spark, tables_dir)
    if days is not None:
        lines = lines.where(landing.on_days(days))
    return validate_lines(lines, xsd_catalog(spark, tables_dir), paths)


def valid_messages(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("outcome") == P.VALID)


def header(field: str) -> Column:
    return F.col("msg.unsigned.header").getField(field)


def events_col() -> Column:
    return F.col("msg.unsigned.eventFolder.events.event")


def _empty_array(t: T.DataType) -> Column:
    return F.array().cast(T.ArrayType(t))


def product_items(msg_schema: T.StructType) -> Column:
    """Every product of the message, tagged with event index, branch and care party.

    Order (the product's position in its message): the products of all
    prescription groups, event after event and group after group, then those of
    all no-prescription wrappers in the same way.
    """
    event_path = "unsigned.eventFolder.events.event"
    product_t = nested.field_type(msg_schema, f"{event_path}.{profile.PRESCRIBED_BRANCH}.product")
    hcparty_t = nested.field_type(msg_schema, f"{event_path}.{profile.PRESCRIBED_BRANCH}.hcparty")
    while isinstance(product_t, T.ArrayType):
        product_t = product_t.elementType
    item_t = T.StructType(
        [
            T.StructField("ev", T.IntegerType(), False),
            T.StructField("prescribed", T.BooleanType(), False),
            T.StructField("hcparty", hcparty_t),
            T.StructField("product", product_t),
        ]
    )

    def item(ev: Column, prescribed: bool, hcparty: Column, p: Column) -> Column:
        return F.struct(
            ev.alias("ev"), F.lit(prescribed).alias("prescribed"),
            hcparty.alias("hcparty"), p.alias("product"),
        )

    def branch_items(e: Column, ei: Column, branch: str, prescribed: bool) -> Column:
        groups = e.getField(branch)
        per_group = F.transform(
            groups,
            lambda g: F.transform(
                F.coalesce(g.getField("product"), _empty_array(product_t)),
                lambda p: item(
                    ei, prescribed,
                    g.getField("hcparty") if prescribed else F.lit(None).cast(hcparty_t), p,
                ),
            ),
        )
        return F.coalesce(F.flatten(per_group), _empty_array(item_t))

    def branch_over_events(branch: str, prescribed: bool) -> Column:
        per_event = F.transform(
            F.col(f"msg.{event_path}"), lambda e, ei: branch_items(e, ei, branch, prescribed)
        )
        return F.coalesce(F.flatten(per_event), _empty_array(item_t))

    return F.coalesce(
        F.concat(
            branch_over_events(profile.PRESCRIBED_BRANCH, True),
            branch_over_events(profile.UNPRESCRIBED_BRANCH, False),
        ),
        _empty_array(item_t),
    )


def with_items(valid: DataFrame) -> DataFrame:
    msg_t = valid.schema["msg"].dataType
    return valid.withColumn("items", product_items(msg_t))


def prescriber_id(hcparty: Column) -> Column:
    ids = F.filter(hcparty.getField("id"), lambda i: i.getField("_s") == profile.PRESCRIBER_ID_SCHEME)
    return F.get(ids, 0).getField("_VALUE")


def dispense_rows(valid: DataFrame, envelope_row: bool = False) -> DataFrame:
    """One row per product of every valid message (both branches, repeats kept, no dedup).

    With ``envelope_row`` each row also carries an id of the envelope row it came
    from (repeated identical lines get distinct ids).
    """
    msg_t = valid.schema["msg"].dataType
    event_t = nested.field_type(msg_t, "unsigned.eventFolder.events.event")
    while isinstance(event_t, T.ArrayType):
        event_t = event_t.elementType
    # Computed before the explode so all products of one envelope row share it.
    row_id = F.monotonically_increasing_id() if envelope_row else F.lit(None).cast("bigint")
    df = valid.select("*", product_items(msg_t).alias("items"), row_id.alias("envelope_row"))
    df = df.select(
        "source_file", "line_sha256", "batch_day", "operation", *profile.PATIENT_COLUMNS, "envelope_row",
        header("messageID").alias("messageID"),
        utc_timestamp(header("messageCreateDate")).alias("messageCreateDate"),
        events_col().alias("_events"),
        F.posexplode("items").alias("_pos", "_it"),
    )
    ev = F.get(F.col("_events"), F.col("_it.ev"))
    product = F.col("_it.product")
    hcparty = F.col("_it.hcparty")
    return df.select(
        "source_file", "line_sha256", "envelope_row", "batch_day", "operation", "messageID", "messageCreateDate",
        ev.getField("id").alias("sessionID"),
        utc_timestamp(ev.getField("sessionDateTime")).alias("sessionDateTime"),
        ev.getField("PharmacyID").getField("nihiiPharmacyNumber").alias("nihiiPharmacyNumber"),
        product.getField("dispensationGUID").alias("dispensationGUID"),
        (F.col("_pos") + 1).cast("int").alias("position"),
        product.getField("description").getField("cnk").alias("cnk"),
        F.trim(product.getField("dispensation").getField("quantity")).try_cast("int").alias("quantity"),
        prescriber_id(hcparty).alias("prescriber_id"),
        F.col("_it.prescribed").alias("dispensedWithPrescription"),
        *profile.PATIENT_COLUMNS,
        K.patient_concat([F.col(c) for c in profile.PATIENT_COLUMNS]).alias("patientConcat"),
        product.alias("product"),
        hcparty.alias("hcparty"),
        _event_list(ev, event_t, "metaDataList", "metaData").alias("metaData"),
        _event_list(ev, event_t, "pharmaceuticalCareActivities", "drugRelatedProblem").alias("drugRelatedProblem"),
    )


def _event_list(ev: Column, event_t: T.DataType, holder: str, name: str) -> Column:
    """``ev.holder.name``, or a null when the parse left that subtree out."""
    if isinstance(event_t, T.StructType) and holder in event_t.fieldNames():
        return ev.getField(holder).getField(name)
    return F.lit(None)


def dedup_order() -> list[Column | str]:
    """Latest create date, then greatest operation (null lowest), then first position.

    Ties beyond that (the same message in several envelopes) go to the greatest
    (source_file, line) so the choice never depends on row order.
    """
    return ["messageCreateDate", "operation", -F.col("position"), "source_file", "line_sha256"]


def dedup_dispenses(rows: DataFrame) -> DataFrame:
    """Exactly one row per dispense key across all resends."""
    return keep_latest(rows, list(profile.DISPENSE_KEY), dedup_order())


ORDER_COLUMNS = ("messageCreateDate", "operation", "position", "source_file", "line_sha256")

# Message paths every dispense row reads: header, event and product keys, pack
# count and the prescriber id.
_E = profile.EVENTS
CORE_PATHS = (
    "unsigned.header.messageID",
    "unsigned.header.messageCreateDate",
    f"{_E}.id",
    f"{_E}.sessionDateTime",
    f"{_E}.PharmacyID.nihiiPharmacyNumber",
    f"{_E}.{profile.PRESCRIBED_BRANCH}.hcparty.id",
) + tuple(
    f"{_E}.{branch}.product.{leaf}"
    for branch in (profile.PRESCRIBED_BRANCH, profile.UNPRESCRIBED_BRANCH)
    for leaf in ("dispensationGUID", "description.cnk", "dispensation.quantity")
)

# Dispense-row columns that carry whole message subtrees, and the paths they need.
_SUBTREE_PATHS = {
    "product": tuple(f"{_E}.{b}.product" for b in (profile.PRESCRIBED_BRANCH, profile.UNPRESCRIBED_BRANCH)),
    "hcparty": (f"{_E}.{profile.PRESCRIBED_BRANCH}.hcparty",),
    "metaData": (f"{_E}.metaDataList",),
    "drugRelatedProblem": (f"{_E}.pharmaceuticalCareActivities",),
}


def product_paths(*leaves: str) -> tuple[str, ...]:
    """Message paths of a product leaf in both branches (e.g. ``description.name``)."""
    return tuple(
        f"{_E}.{b}.product.{leaf}" for b in (profile.PRESCRIBED_BRANCH, profile.UNPRESCRIBED_BRANCH) for leaf in leaves
    )


def parse_paths(names: Iterable[str], extra: Iterable[str] = ()) -> tuple[str, ...]:
    """The message paths needed for dispense rows carrying the named columns."""
    out = list(CORE_PATHS) + list(extra)
    for n in names:
        out.extend(_SUBTREE_PATHS.get(n, ()))
    return tuple(out)


def dispenses(
    spark: SparkSession, tables_dir: str, *columns: str | Column, paths: Sequence[str] = ()
) -> DataFrame:
    """The dispense table of all days as one batch.

    With ``columns``, only those (plus key and ordering columns) travel through
    the dedup shuffle, and only the message paths they need are parsed
    (``paths`` adds paths that column expressions read).  The winner rule ends
    in (source_file, line), which pins down one envelope line, so pruning never
    changes which row wins.
    """
    if not columns:
        return dedup_dispenses(dispense_rows(valid_messages(validated_envelopes(spark, tables_dir))))
    names = [c for c in columns if isinstance(c, str)]
    parsed = validated_envelopes(spark, tables_dir, paths=parse_paths(names, paths))
    rows = dispense_rows(valid_messages(parsed))
    extra = [c for c in columns if not isinstance(c, str)]
    keep = list(dict.fromkeys([*profile.DISPENSE_KEY, *ORDER_COLUMNS, *names]))
    return dedup_dispenses(rows.select(*keep, *extra))
