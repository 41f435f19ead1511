"""Lasting tables that take new versions of their rows: plain Parquet in key buckets.

Rows are dealt by a hash of their key over a fixed number of partitions.  New rows are
settled with those of their buckets, and Spark's dynamic partition overwrite replaces just
these buckets.  Settling is idempotent ("the latest version wins"), so a merge that was
stopped half-way, or is run twice, ends in the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxingest.sources import sinks, storage

BUCKET = "key_bucket"
BUCKETS = "spark.rxingest.keyBuckets"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a lasting table."""
    return spark.read.parquet(path).drop(BUCKET)


def upsert(
    path: str, incoming: DataFrame, keys: Sequence[str], settle: Callable[[DataFrame], DataFrame]
) -> list[int]:
    """Merge rows into the table at ``path``, which is created if absent; returns the buckets replaced.

    ``settle`` gets all rows, old and new, that share a bucket with a new one, and returns
    what stays of them; nulls in keys are equal.  The rows come in ranges of ``BUCKET`` and
    keys, so a bucket of any size is spread over many tasks.  A ``settle`` that groups by
    these columns moves the rows no second time, and leaves them in key order, in which they
    take less room.  The setting ``spark.rxingest.keyBuckets``
    (16 if unset) must stay the same for the life of a table: a bucket is what one merge
    rewrites at least.
    """
    spark = incoming.sparkSession
    bucket = F.pmod(F.xxhash64(*keys), F.lit(int(spark.conf.get(BUCKETS, "16")))).cast("int")
    if not storage.path_exists(spark, path):
        # An empty file gives a table without rows its columns.
        sinks.sink_parquet(incoming.limit(0), f"{path}/{BUCKET}=0")
    run = storage.new_run_dir(spark, "staging")
    try:
        new = sinks.stage_parquet(spark, incoming.withColumn(BUCKET, bucket), f"{run}/incoming")
        touched = sorted(r[BUCKET] for r in new.select(BUCKET).distinct().collect())
        if touched:
            old = spark.read.parquet(path).where(F.col(BUCKET).isin(touched))
            settled = settle(old.unionByName(new).repartitionByRange(BUCKET, *keys))
            if BUCKET not in settled.columns:
                settled = settled.withColumn(BUCKET, bucket).repartitionByRange(BUCKET, *keys)
            # Old buckets are read while the new ones are written beside them; Spark swaps them at the end.
            sinks.sink_parquet(settled.select(*incoming.columns, BUCKET), path, partition_by=[BUCKET])
        return touched
    finally:
        storage.remove_own_dir(spark, run)
