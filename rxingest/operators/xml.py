"""Validate and parse XML held in a column, with Spark's built-in ``from_xml``.

Each XSD is written once to the shared folder and shipped to the executors with
``SparkContext.addFile``; ``from_xml`` then validates every row against it
(``rowValidationXSDPath``) while parsing.  A row that is not well-formed, fails
the XSD or does not fit the schema gets its raw text in ``_corrupt_record``.

The parse sits behind ``explode(array(...))`` so that the optimizer cannot copy
the ``from_xml`` expression into every later projection or filter: each message
is parsed exactly once per version route.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxingest.operators import nested
from rxingest.operators.xsd import Node, tree_struct, xsd_tree
from rxingest.sources import storage

CORRUPT_FIELD = "_corrupt_record"


def xml_options(xsd_file: str | None = None) -> dict[str, str]:
    opts = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT_FIELD,
        # Text is kept exactly (a trailing space in a name is data).
        "ignoreSurroundingSpaces": "false",
    }
    if xsd_file is not None:
        opts["rowValidationXSDPath"] = xsd_file
    return opts


@dataclass
class XsdCatalog:
    """The XSDs a feed is validated against, keyed by name (e.g. ``xsdv1.xsd``)."""

    texts: dict[str, str]
    overrides: Mapping[str, str] = field(default_factory=dict)
    shipped: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_table(cls, df: DataFrame, overrides: Mapping[str, str] | None = None) -> XsdCatalog:
        """Load from a (name, text) table; it holds one row per XSD, a handful at most."""
        rows = df.select("xsd_name", "xsd_text").collect()
        return cls({r["xsd_name"]: r["xsd_text"] for r in rows}, dict(overrides or {}))

    def tree(self, name: str) -> Node:
        return xsd_tree(self.texts[name], self.overrides)

    def ship(self, spark: SparkSession) -> XsdCatalog:
        """Write each XSD once to shared storage and register it with ``addFile``."""
        base = f"{storage.shared_dir(spark)}/xsd"
        for name, text in sorted(self.texts.items()):
            digest = hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]
            stem = name.rsplit(".", 1)[0]
            file_name = f"{stem}-{digest}.xsd"
            path = f"{base}/{file_name}"
            if not storage.path_exists(spark, path):
                storage.write_marker(spark, path, text)
            spark.sparkContext.addFile(path)
            self.shipped[name] = file_name
        return self

    def parse_schema(self, leaves_as_text: bool = True) -> T.StructType:
        """One schema covering every version, plus the corrupt-record field."""
        merged: T.StructType | None = None
        for name in sorted(self.texts):
            s = tree_struct(self.tree(name), leaves_as_text=leaves_as_text)
            merged = s if merged is None else nested.merge_types(merged, s)
        assert merged is not None
        return T.StructType(list(merged.fields) + [T.StructField(CORRUPT_FIELD, T.StringType())])


def validating_parse(
    xml: Column, route: Column, catalog: XsdCatalog, schema: T.StructType
) -> Column:
    """``from_xml`` against the XSD named by ``route``; null where ``xml`` is null."""
    if not catalog.shipped:
        raise ValueError("ship the XSD catalog before parsing")
    expr = None
    for name, file_name in sorted(catalog.shipped.items()):
        parsed = F.from_xml(xml, schema, xml_options(file_name))
        cond = route == name
        expr = F.when(cond, parsed) if expr is None else expr.when(cond, parsed)
    return expr


def parse_once(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Add ``parsed`` as column ``name`` behind a generator, so it is evaluated once."""
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def is_corrupt(parsed: Column) -> Column:
    return parsed.isNull() | parsed[CORRUPT_FIELD].isNotNull()
