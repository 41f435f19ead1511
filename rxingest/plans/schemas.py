"""Schema work on the message payloads: inference, growth by day, branch drift, XSD typing.

Inference runs as one distributed pass (``xml_node_facts``) and the type of
every node is decided by a Spark expression over the combined facts, so even
the day-by-day growth of the schema is a window over (path, day) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyspark.sql import types as T

from rxingest.operators import inference, nested
from rxingest.operators.xml import CORRUPT_FIELD, XsdCatalog, parse_once, xml_options
from rxingest.operators.xsd import tree_paths
from rxingest.plans import messages as M
from rxingest.plans import profile, tables
from rxingest.sources import landing, sinks, storage

def _message_facts(valid: DataFrame, *group_cols: str) -> DataFrame:
    """What the nodes of valid messages held; the field for rejected text is none of them."""
    return inference.xml_node_facts(valid, group_cols, "msg").where(F.col("node") != CORRUPT_FIELD)


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.valid_messages(M.validated_envelopes(spark, tables_dir))


def infer_xml_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, type) of the schema inferred over every valid payload, in one pass."""
    facts = _message_facts(_valid(spark, tables_dir))
    return facts.select(F.col("node").alias("path"), inference.xml_type(F.col("flags")).alias("type"))


def cumulative_schema_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every batch day, the schema inferred over all valid payloads up to that day.

    Node facts are inferred per day in one pass; a running ``bit_or`` per node
    (a window over that node's days) gives the merged facts up to each day, and
    each node then holds for every batch day until it is seen again.  The batch
    days come from the landed file paths (a cheap column-pruned scan).
    """
    lines = M.envelope_lines(spark, tables_dir)
    days = sorted(
        r["d"] for r in lines.select(landing.batch_day(F.col("source_file")).alias("d")).distinct().collect()
        if r["d"] is not None
    )
    if not days:
        return spark.createDataFrame([], "batch_day date, path string, type string")
    facts = _message_facts(_valid(spark, tables_dir), "batch_day")
    per_node = Window.partitionBy("node").orderBy("batch_day")
    cum = facts.select(
        "node", "batch_day",
        F.bit_or("flags").over(per_node.rowsBetween(Window.unboundedPreceding, 0)).alias("flags"),
        F.lead("batch_day").over(per_node).alias("_next"),
    )
    all_days = F.array(*[F.lit(d) for d in days])
    held = F.filter(
        all_days,
        lambda d: (d >= F.col("batch_day")) & (F.col("_next").isNull() | (d < F.col("_next"))),
    )
    return cum.select(
        F.explode(held).alias("batch_day"),
        F.col("node").alias("path"),
        inference.xml_type(F.col("flags")).alias("type"),
    )


def branch_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product schema of the prescription branch against the no-prescription branch."""
    items = M.with_items(_valid(spark, tables_dir)).select(F.explode("items").alias("item"))
    products = items.select(F.when(F.col("item.prescribed"), "prescribed").otherwise("unprescribed").alias("scope"), "item.product")
    facts = inference.xml_node_facts(products, ["scope"], "product")
    typed = facts.select("scope", "node", inference.xml_type(F.col("flags")).alias("type"), "rows")

    def side(scope: str, col: str):
        return F.max(F.when(F.col("scope") == scope, F.col(col)))

    # One row per path with both sides side by side: a pivot, not a join.
    both = typed.groupBy("node").agg(
        side("prescribed", "type").alias("type_prescribed"),
        side("unprescribed", "type").alias("type_unprescribed"),
        side("prescribed", "rows").alias("rows_prescribed"),
        side("unprescribed", "rows").alias("rows_unprescribed"),
    )
    status = (
        F.when(F.col("type_prescribed").isNull(), F.lit("only_unprescribed"))
        .when(F.col("type_unprescribed").isNull(), F.lit("only_prescribed"))
        .when(F.col("type_prescribed") == F.col("type_unprescribed"), F.lit("same"))
        .otherwise(F.lit("type_changed"))
    )
    return both.select(
        F.col("node").alias("path"), "type_prescribed", "type_unprescribed",
        F.coalesce("rows_prescribed", F.lit(0)).alias("rows_prescribed"),
        F.coalesce("rows_unprescribed", F.lit(0)).alias("rows_unprescribed"),
        status.alias("status"),
    )


def parse_xsd_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(xsd_name, path, type) of every element and attribute each XSD declares."""
    xsds = spark.read.parquet(M.table_path(tables_dir, M.XSD_TABLE))
    catalog = XsdCatalog.from_table(xsds, profile.TYPE_OVERRIDES)
    rows = [(name, p, t) for name in sorted(catalog.texts) for p, t in tree_paths(catalog.tree(name))]
    return spark.createDataFrame(rows, "xsd_name string, path string, type string")


def patched_schema(inferred: dict[str, str], catalog: XsdCatalog) -> T.StructType:
    """The inferred schema with XSD leaf types by path, overrides, and repeatable paths as lists."""
    types = dict(inferred)
    xsd_types: dict[str, str] = {}
    for name in sorted(catalog.texts):
        for p, t in tree_paths(catalog.tree(name)):
            xsd_types.setdefault(p, t)
    for p, t in list(types.items()):
        base = t[len("array<"):-1] if t.startswith("array<") else t
        if base == "struct":
            continue
        leaf = xsd_types.get(p)
        if leaf is not None:
            leaf_base = leaf[len("array<"):-1] if leaf.startswith("array<") else leaf
            if leaf_base != "struct":
                base = leaf_base
        name = p.rsplit(".", 1)[-1]
        if name in profile.TYPE_OVERRIDES:
            base = profile.TYPE_OVERRIDES[name]
        types[p] = f"array<{base}>" if t.startswith("array<") else base
    for p in profile.REPEATABLE_PATHS:
        if p in types and not types[p].startswith("array<"):
            types[p] = f"array<{types[p]}>"
    schema = _struct_from_types(types)
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT_FIELD, T.StringType())])


_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "timestamp": T.TimestampType(),
}


def _struct_from_types(types: dict[str, str]) -> T.StructType:
    children: dict[tuple, list[str]] = {}
    for p in types:
        parts = tuple(p.split("."))
        children.setdefault(parts[:-1], []).append(parts[-1])

    def build(node: tuple) -> T.DataType:
        t = types[".".join(node)]
        is_list = t.startswith("array<")
        base = t[len("array<"):-1] if is_list else t
        if base == "struct":
            names = sorted(set(children.get(node, [])))
            dt: T.DataType = T.StructType([T.StructField(n, build(node + (n,))) for n in names])
        else:
            dt = _TYPES[base]
        return T.ArrayType(dt) if is_list else dt

    return T.StructType([T.StructField(n, build((n,))) for n in sorted(set(children.get((), [])))])


def ingest_inferred_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product table, parsed with an inferred-then-patched schema instead of a declared one."""
    catalog = M.xsd_catalog(spark, tables_dir)
    path, run = f"{storage.new_run_dir(spark, 'outputs')}/smc_product", storage.new_run_dir(spark, "staging")
    try:
        # Checked against their XSDs once; the schema is inferred from this parse and the texts are parsed again with it.
        columns = ("source_file", "batch_day", "line_sha256", "operation", *profile.PATIENT_COLUMNS, "stripped", "msg")
        valid = sinks.stage_parquet(spark, _valid(spark, tables_dir).select(*columns), run)
        facts = _message_facts(valid)
        inferred = {
            r["path"]: r["type"]
            for r in facts.select(F.col("node").alias("path"), inference.xml_type(F.col("flags")).alias("type")).collect()
        }
        # Leaves stay text: a value that its XSD allows, such as a padded number, may not fit the inferred type.
        schema = inference.text_leaves(patched_schema(inferred, catalog))
        reparsed = parse_once(valid.drop("msg"), F.from_xml("stripped", schema, xml_options()), "msg")
        # Bring the typed parse to the text shape the dispense plans expect.
        text_schema = catalog.parse_schema(leaves_as_text=True)
        msg_t = reparsed.schema["msg"].dataType
        aligned = reparsed.withColumn("msg", nested.align_column(F.col("msg"), msg_t, text_schema))
        needed = dict.fromkeys([*tables.PRODUCT_COLUMNS, *M.ORDER_COLUMNS])
        dispenses = M.dedup_dispenses(M.dispense_rows(aligned).select(*needed))
        sinks.sink_parquet(tables.product_table(dispenses), path)
    finally:
        storage.remove_own_dir(spark, run)
    return spark.read.parquet(path)
