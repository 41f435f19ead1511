"""Side-feed JSON: generic copy to Parquet, schema inference, drift and alignment.

Side feeds (pharmacy register, prescriber directory, stock levels) land as JSON
lines whose schema drifts over time.  The feed is the file name up to its first
dot.  Schemas are inferred with one distributed aggregate; each
feed's schema is then applied with ``from_json`` so the lines are parsed once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxingest.functions.timeutil import utc_timestamp
from rxingest.operators import inference, nested
from rxingest.operators.dedup import keep_latest
from rxingest.operators.xml import parse_once
from rxingest.plans import reports
from rxingest.plans.messages import SIDE_FEED_TABLE, table_path
from rxingest.sources import landing, sinks, storage

CORRUPT = "_corrupt_record"

# The fields that each feed documents.  They exist in every result, also if no line has them.
DOCUMENTED = {
    "pharmacy_register": (
        "nihii string, name string, address array<struct<street: string, postcode: string, city: string>>, "
        "gps struct<lat: double, lon: double>"
    ),
    "prescriber_directory": "id string, type string, name struct<given: string, family: string>, specialities array<string>",
    "stock_levels": (
        "nihii string, cnk string, onHand double, reorderLevel bigint, asOf string, "
        "lots array<struct<lot: string, expiry: string>>"
    ),
}


def side_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed side-feed lines with feed name, file day and a well-formed flag."""
    lines = landing.read_line_table(spark, table_path(tables_dir, SIDE_FEED_TABLE))
    return landing.read_json_lines(lines).withColumn("well_formed", landing.is_json_object(F.col("line")))


def feed_schemas(lines: DataFrame, group_cols: list[str]) -> dict[tuple, T.StructType]:
    """Inferred schema per group of well-formed lines."""
    inferred = lines.where("well_formed").groupBy(*group_cols).agg(
        inference.json_schema_text(F.col("line")).alias("schema_text")
    )
    return {tuple(r)[:-1]: inference.json_struct(r["schema_text"]) for r in inferred.collect()}


def infer_json_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(feed, path, type) of every node of each feed's inferred schema, all days."""
    schemas = feed_schemas(side_feed_lines(spark, tables_dir), ["feed"])
    rows = [(g[0], p, t) for g, s in schemas.items() for p, t in nested.schema_paths(s)]
    return spark.createDataFrame(rows, "feed string, path string, type string")


# The first day of the landing zone, from which weeks are counted.
FIRST_DAY = dt.date(2023, 9, 1)


def week_of(file_day, first_day: dt.date):
    """'week1' for the seven days from ``first_day``, 'week2' for the next seven, and so on."""
    return F.concat(F.lit("week"), F.floor(F.datediff(file_day, F.lit(first_day)) / 7) + 1)


def _filled_rows(lines: DataFrame, schemas: dict[tuple, T.StructType]) -> dict[tuple, int]:
    """Rows that fill each path of each (feed, week), counted in one pass over the lines."""
    parsed, counts = [], {}
    for i, ((feed, week), schema) in enumerate(schemas.items()):
        own = (F.col("feed") == feed) & (F.col("week") == week)
        parsed.append(F.when(own, F.from_json("line", schema)).alias(f"_{i}"))
        for path in field_paths(schema):
            counts[feed, week, ".".join(path)] = F.count_if(inference.is_filled(F.col(f"_{i}"), schema, path))
    if not counts:
        return {}
    row = lines.select(*parsed).agg(*[c.alias(f"c{i}") for i, c in enumerate(counts.values())]).first()
    return dict(zip(counts, row))


def field_paths(kind: T.DataType) -> list[tuple[str, ...]]:
    """Every field of a schema as the names that lead to it, lists passed over."""
    while isinstance(kind, T.ArrayType):
        kind = kind.elementType
    if not isinstance(kind, T.StructType):
        return []
    return [p for f in kind.fields for p in [(f.name,), *((f.name, *rest) for rest in field_paths(f.dataType))]]


def schema_drift_report(spark: SparkSession, tables_dir: str, first_day: dt.date = FIRST_DAY) -> DataFrame:
    """Per feed and path: type and filled rows in each week, and how they changed."""
    lines = side_feed_lines(spark, tables_dir)
    lines = lines.withColumn("week", week_of(F.col("file_day"), first_day)).where(F.col("week").isin("week1", "week2"))
    schemas = feed_schemas(lines, ["feed", "week"])
    filled = _filled_rows(lines.where("well_formed"), schemas)
    per_feed: dict[str, dict[str, dict[str, tuple[str, int]]]] = {}
    for (feed, week), schema in schemas.items():
        paths = per_feed.setdefault(feed, {})
        for path, t in nested.schema_paths(schema):
            paths.setdefault(path, {})[week] = (t, filled[feed, week, path])
    rows = []
    for feed, paths in per_feed.items():
        for path, weeks in paths.items():
            t1, r1 = weeks.get("week1", (None, 0))
            t2, r2 = weeks.get("week2", (None, 0))
            if t1 is None:
                status = "only_week2"
            elif t2 is None:
                status = "only_week1"
            else:
                status = "same" if t1 == t2 else "type_changed"
            rows.append((feed, path, t1, t2, r1, r2, status))
    return spark.createDataFrame(
        rows,
        "feed string, path string, type_week1 string, type_week2 string, "
        "rows_week1 bigint, rows_week2 bigint, status string",
    )


def drop_namespaced_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's schema after removing ':' fields at every depth and emptied structs."""
    schemas = feed_schemas(side_feed_lines(spark, tables_dir), ["feed"])
    rows = []
    for (feed,), schema in schemas.items():
        pruned = nested.prune_namespaced(schema) or T.StructType([])
        rows.extend((feed, p, t) for p, t in nested.schema_paths(pruned))
    return spark.createDataFrame(rows, "feed string, path string, type string")


def parse_feed(lines: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ("source_file", "file_day")) -> DataFrame:
    """Well-formed lines parsed with ``schema``; the columns in ``keep`` stay."""
    return lines.select(*keep, F.from_json("line", schema).alias("_j")).select(*keep, "_j.*")


def documented_schema(feed: str) -> T.StructType:
    return T.DataType.fromDDL(DOCUMENTED[feed])


def parsed_feed(
    spark: SparkSession, tables_dir: str, name: str, keep: tuple[str, ...] = ("source_file", "file_day")
) -> DataFrame:
    """The feed's well-formed lines, parsed with what it documents and what its lines hold beyond that."""
    lines = side_feed_lines(spark, tables_dir).where((F.col("feed") == name) & F.col("well_formed"))
    schema: T.DataType = documented_schema(name)
    for inferred in feed_schemas(lines, ["feed"]).values():
        schema = nested.merge_types(schema, inferred)
    return parse_feed(lines, schema, keep)


def flatten_structs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prescriber directory with struct fields lifted to leaf-named columns."""
    df = nested.drop_namespaced_fields(parsed_feed(spark, tables_dir, "prescriber_directory").drop("source_file", "file_day"))
    flat = nested.flatten_structs(df)
    # Directory fields in the order the feed documents them; anything else after.
    order = ["id", "type", "given", "family", "specialities"]
    return flat.select(*[c for c in order if c in flat.columns], *[c for c in flat.columns if c not in order])


def align_register_weeks(spark: SparkSession, tables_dir: str, first_day: dt.date = FIRST_DAY) -> DataFrame:
    """All weeks of the pharmacy register, aligned to one nested schema and unioned."""
    return register_entries(side_feed_lines(spark, tables_dir), first_day).drop("_landed")


def register_entries(lines: DataFrame, first_day: dt.date = FIRST_DAY) -> DataFrame:
    """Register entries of the side-feed lines, each with its time and text of landing in ``_landed``."""
    lines = lines.where((F.col("feed") == "pharmacy_register") & F.col("well_formed"))
    lines = lines.withColumn("_landed", F.struct("file_time", "line"))
    lines = lines.withColumn("week", F.coalesce(week_of(F.col("file_day"), first_day), F.lit("undated")))
    # Weeks of one shape are read alike; every line is parsed once, by the schema of its week.
    shapes: dict[str, tuple[T.StructType, list[str]]] = {}
    merged: T.DataType = documented_schema("pharmacy_register")
    for (week,), schema in sorted(feed_schemas(lines, ["week"]).items()):
        shapes.setdefault(schema.json(), (schema, []))[1].append(week)
        merged = nested.merge_types(merged, schema)
    entry = F.lit(None).cast(merged)
    for schema, weeks in shapes.values():
        aligned = nested.align_column(F.from_json("line", schema), schema, merged)
        entry = F.when(F.col("week").isin(weeks), aligned).otherwise(entry)
    entries = parse_once(lines, entry, "_entry").select("source_file", "_landed", "_entry.*")
    address = F.get("address", 0)
    return entries.select(
        "source_file", "nihii", "name", F.when(F.col("address").isNotNull(), F.size("address")).cast("int").alias("addresses"),
        *(address.getField(c).alias(c) for c in ("street", "postcode", "city")),
        F.col("gps.lat").cast("double").alias("lat"), F.col("gps.lon").cast("double").alias("lon"), "_landed",
    )


def union_stock_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock level lines of all days by name, numbers widened: one schema and one parse for all."""
    lots = F.col("lots")
    return parsed_feed(spark, tables_dir, "stock_levels").select(
        "source_file",
        F.col("nihii").cast("string").alias("nihii"),
        F.col("cnk").cast("string").alias("cnk"),
        F.col("onHand").cast("double").alias("onHand"),
        F.col("reorderLevel").cast("bigint").alias("reorderLevel"),
        F.col("asOf").cast("string").alias("asOf"),
        F.when(lots.isNotNull(), F.size(lots)).cast("int").alias("lots"),
    )


def ingest_json(spark: SparkSession, lines: DataFrame, output_dir: str) -> list[tuple]:
    """Copy each feed's lines to ``output_dir/<feed>`` as Parquet with an inferred schema.

    A line that is not a JSON object becomes a row of nulls with its text in
    ``_corrupt_record``; that column exists only for feeds that have such lines.
    """
    schemas = feed_schemas(lines, ["feed"])
    bad = {
        r["feed"]: r["n"]
        for r in lines.groupBy("feed").agg(F.count_if(~F.col("well_formed")).alias("n")).collect()
    }
    result = []
    for feed in sorted(bad):
        schema = schemas.get((feed,), T.StructType([]))
        part = lines.where(F.col("feed") == feed)
        parsed = F.when(F.col("well_formed"), F.from_json("line", schema))
        cols = [F.col("_j").getField(f.name).alias(f.name) for f in schema.fields]
        if bad[feed]:
            cols.append(F.when(~F.col("well_formed"), F.col("line")).alias(CORRUPT))
        df = part.select("well_formed", "line", parsed.alias("_j")).select(*cols)
        path = f"{output_dir.rstrip('/')}/{feed}"
        sinks.sink_parquet(df, path)
        back = spark.read.parquet(path)
        malformed = back.where(F.col(CORRUPT).isNotNull()).count() if CORRUPT in back.columns else 0
        result.append((feed, back.count(), malformed, sorted(back.columns)))
    return result


def ingest_json_files(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Generic mode: one Parquet dataset per feed; rows, malformed rows and columns read back."""
    output_dir = output_dir or storage.new_run_dir(spark, "outputs")
    result = ingest_json(spark, side_feed_lines(spark, tables_dir), output_dir)
    return spark.createDataFrame(result, "output string, rows bigint, malformed bigint, columns array<string>")


def pharmacy_directory_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dispensing pharmacy's volume next to its latest pharmacy-register entry.

    The register (both weeks aligned to one schema) is reduced to its latest
    line per pharmacy number and joined to the per-pharmacy dispense counts; both
    sides are aggregates, one row per pharmacy, so the join is small.  Pharmacies
    without a register entry keep null name and address.
    """
    register = align_register_weeks(spark, tables_dir).withColumn(
        "file_day", F.to_date(F.regexp_extract(F.col("source_file"), r"\.(\d{8})\.", 1), "yyyyMMdd")
    )
    latest = keep_latest(
        register.where(F.col("nihii").isNotNull()), ["nihii"], ["file_day", "source_file"]
    ).select(F.col("nihii").alias("nihiiPharmacyNumber"), "name", "street", "postcode", "city")
    activity = reports.unprescribed_share_by_pharmacy(spark, tables_dir)
    return activity.join(latest, "nihiiPharmacyNumber", "left").select(
        "nihiiPharmacyNumber", "name", "city", "postcode", "dispenses", "unprescribed", "share"
    )


def prescriber_directory_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prescriber's dispense activity next to the latest prescriber-directory entry.

    The directory's ``id`` arrives as a number in early files and as text later;
    inference settles it as text (digits kept), so it joins the prescriber id of
    the dispenses exactly.  The latest line per id wins (by file day, then file).
    Both sides hold one row per prescriber before the join.
    """
    parsed = nested.drop_namespaced_fields(parsed_feed(spark, tables_dir, "prescriber_directory"))
    flat = nested.flatten_structs(parsed, keep=["source_file", "file_day"])
    cols = ("type", "given", "family")
    directory = flat.select(F.col("id").alias("prescriber_id"), *cols, "file_day", "source_file").where("id IS NOT NULL")
    latest = keep_latest(directory, ["prescriber_id"], ["file_day", "source_file"])
    activity = reports.prescriber_activity(spark, tables_dir)
    return activity.join(latest.select("prescriber_id", *cols), "prescriber_id", "left").select(
        "prescriber_id", *cols, "dispenses", "patients", "pharmacies", "first_session", "last_session"
    )


def stock_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stock per pharmacy and product code against the packs dispensed since.

    The newest stock line per (nihii, cnk) (by ``asOf``, then file) is joined on
    that pair to the deduplicated dispenses; dispenses whose session is at or
    after the stock time count towards ``packs_since``.  The stock side holds one
    row per pair, so the join is an equi-join that Spark can broadcast when it is
    small enough; the time condition is a filter after it.
    """
    union = union_stock_levels(spark, tables_dir)
    stock = union.select(
        F.col("nihii").alias("nihiiPharmacyNumber"), "cnk", "onHand", "reorderLevel",
        utc_timestamp(F.col("asOf")).alias("as_of"), "source_file",
    ).where(F.col("nihiiPharmacyNumber").isNotNull() & F.col("cnk").isNotNull())
    latest = keep_latest(stock, ["nihiiPharmacyNumber", "cnk"], ["as_of", "source_file"])
    d = reports._dispenses(spark, tables_dir, "nihiiPharmacyNumber", "cnk", "quantity", "sessionDateTime")
    joined = latest.join(
        d.select("nihiiPharmacyNumber", "cnk", "quantity", "sessionDateTime"),
        ["nihiiPharmacyNumber", "cnk"], "left",
    )
    since = F.col("sessionDateTime") >= F.col("as_of")
    out = joined.groupBy("nihiiPharmacyNumber", "cnk", "onHand", "reorderLevel", "as_of").agg(
        F.coalesce(F.sum(F.when(since, F.col("quantity").cast("bigint"))), F.lit(0)).alias("packs_since"),
        F.count_if(since).alias("dispenses_since"),
    )
    return out.withColumn(
        "below_reorder", F.col("onHand") - F.col("packs_since") < F.col("reorderLevel")
    )
