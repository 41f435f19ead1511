"""Sinks for published tables and staged intermediates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def sink_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a Parquet dataset.  With ``partition_by`` only the partitions written are replaced."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def sink_json(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a folder of JSON-lines files (UTF-8, one object per row)."""
    w = df.write.mode("overwrite").option("ignoreNullFields", "false")
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    w.json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def sink_catalog_table(
    spark: SparkSession, df: DataFrame, database: str, table: str, bucket_by: Sequence[str] = (), buckets: int = 16
) -> str:
    """Create the database if needed and replace the managed table ``database.table``.

    Tables bucketed by the same columns into the same number of buckets are joined on these
    columns without a shuffle.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    writer = df.write.mode("overwrite").format("parquet")
    if bucket_by:
        # One task per bucket, so that a bucket is one sorted file.
        writer = df.repartition(buckets, *bucket_by).write.mode("overwrite").format("parquet")
        writer = writer.bucketBy(buckets, *bucket_by).sortBy(*bucket_by)
    writer.saveAsTable(name)
    return name


def stage_parquet(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate result and scan it back; cuts lineage and is reused by later writes."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
