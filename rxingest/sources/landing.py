"""Readers for the landing zone: envelope lines, side-feed JSON lines and XSDs.

Landed data has the shape ``(source_file, file_time, line)``.  It can come from
a table that already holds the lines (``read_line_table``) or straight from the
gzipped JSON-lines files (``read_line_files``), where Spark's hidden
``_metadata`` column supplies the file path and modification time.

Envelopes are parsed with a declared schema (no inference pass).  All fields are
read as text first, so a value of an unexpected JSON type never marks a whole
line as malformed; only a line that is not a JSON object is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxingest.sources import storage

# Envelope fields in the order the landing zone writes them, with their types.
ENVELOPE_FIELDS = (
    ("smc", "string"),
    ("operation", "string"),
    ("patient", "string"),
    ("patientGender", "string"),
    ("patientBirthYear", "bigint"),
    ("patientPostcode", "string"),
)

_CORRUPT = "_corrupt_record"
_FLAT_OBJECT = r"\A[ \t\r\n]*+\{[^{}]*+\}[ \t\r\n]*+\z"
_STRICT = {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"}
_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name, _ in ENVELOPE_FIELDS]
    + [T.StructField(_CORRUPT, T.StringType())]
)


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of landed lines: source_file, file_time, line."""
    return spark.read.parquet(path).select("source_file", "file_time", "line")


def read_line_files(spark: SparkSession, pattern: str | list[str], root: str | None = None) -> DataFrame:
    """Landed text files (gzip is read transparently) of a folder tree or pattern, one row per line.

    ``source_file`` is the file path relative to ``root`` when given.
    """
    # Only a line feed ends a line, so that a carriage return stays part of its text.
    df = spark.read.text(pattern, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("value").alias("line"),
    )
    return df.select(relative_path(F.col("_path"), root).alias("source_file"), "file_time", "line")


def day_folders(spark: SparkSession, root: str, days: Iterable[dt.date]) -> list[str]:
    """The folders of the given batch days below ``root``, found by listing month and day folders."""
    names = {d.strftime("%Y%m%d") for d in days}
    months = [m for m in storage.list_names(spark, root) if any(n.startswith(m) for n in names)]
    return [f"{root.rstrip('/')}/{m}/{d}" for m in months for d in storage.list_names(spark, f"{root}/{m}") if d in names]


def read_day_files(spark: SparkSession, root: str, days: Iterable[dt.date]) -> DataFrame:
    """The landed lines of some batch days; files of other days are neither listed nor opened."""
    folders = day_folders(spark, root, days)
    if not folders:
        return spark.createDataFrame([], "source_file string, file_time timestamp, line string")
    return read_line_files(spark, folders, root=root)


def relative_path(path: Column, root: str | None) -> Column:
    if not root:
        return path
    root = root.rstrip("/")
    # Paths come back as URIs (file:/..., s3a://...); cut everything up to the root.
    return F.regexp_replace(path, r"^.*?\Q" + root.split("://")[-1].lstrip("/") + r"\E/", "")


def batch_day(source_file: Column) -> Column:
    """The yyyyMMdd folder that holds the file, as a date."""
    folder = F.regexp_extract(source_file, r"(?:^|/)(\d{8})/[^/]*$", 1)
    return F.to_date(F.nullif(folder, F.lit("")), "yyyyMMdd")


def sender(source_file: Column) -> Column:
    """Who sent a file: its name up to the first underscore."""
    return F.substring_index(F.substring_index(source_file, "/", -1), "_", 1)


def on_days(days) -> Column:
    """Lines landed in the given batch days, whatever folders stand above the day's."""
    return batch_day(F.col("source_file")).isin(list(days))


def parse_envelopes(lines: DataFrame) -> DataFrame:
    """Lines to envelope columns plus lineage: batch_day, line_sha256, malformed."""
    parsed = F.from_json(F.col("line"), _TEXT_SCHEMA, _STRICT)
    df = lines.select(
        "*",
        batch_day(F.col("source_file")).alias("batch_day"),
        F.sha2(F.col("line"), 256).alias("line_sha256"),
        parsed.alias("_env"),
    )
    # With no brace inside, an object that parses is the whole line; only other lines need the slow test.
    whole = F.when(F.col("line").rlike(_FLAT_OBJECT), F.lit(True)).otherwise(is_json_object(F.col("line")))
    malformed = ~whole | F.col("_env").isNull() | F.col(f"_env.{_CORRUPT}").isNotNull()
    fields = []
    for name, dtype in ENVELOPE_FIELDS:
        v = F.col(f"_env.{name}")
        if dtype != "string":
            v = F.trim(v).try_cast(dtype)
        fields.append(F.when(~malformed, v).alias(name))
    return df.select(
        "source_file", "batch_day", "file_time", "line_sha256", "line",
        malformed.alias("malformed"), *fields,
    )


def read_json_lines(lines: DataFrame) -> DataFrame:
    """Side-feed lines with their feed name (file name up to the first dot) and date."""
    name = F.regexp_extract(F.col("source_file"), r"([^/]*)$", 1)
    return lines.select(
        "*",
        F.regexp_extract(name, r"^([^.]*)", 1).alias("feed"),
        F.to_date(F.nullif(F.regexp_extract(name, r"\.(\d{8})\.", 1), F.lit("")), "yyyyMMdd").alias("file_day"),
    )


def is_json_object(line: Column) -> Column:
    """True when the text is one JSON object and nothing else; names and texts stand in double quotes."""
    alone = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    strict = F.from_json(line, "map<string,string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.json_object_keys(line).isNotNull() & alone & strict.isNotNull(), F.lit(False))
