"""Where each row starts if the rows of a group are laid end to end in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxingest.sources import storage


def running_starts(rows: DataFrame, group: str, order: list[str], length: str) -> DataFrame:
    """``rows`` with ``start``, the sum of ``length`` over the rows before, and ``total``, that of the group.

    ``group`` has no nulls; ``order`` sorts nulls first.  Rows are dealt by ranges of group
    and order, so a group of any size spreads over many tasks, and a second, small table
    holds what each range adds.  Rows equal in ``order`` may swap places from run to run.
    """
    spark = rows.sparkSession
    path = f"{storage.new_run_dir(spark, 'positions')}/ranges"
    dealt = rows.repartitionByRange(group, *order).withColumn("range", F.spark_partition_id())
    dealt.write.parquet(path)
    dealt = spark.read.schema(dealt.schema).parquet(path)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = dealt.groupBy(group, "range").agg(F.sum(length).alias("added")).select(
        group, "range",
        F.coalesce(F.sum("added").over(earlier.partitionBy(group).orderBy("range")), F.lit(0)).alias("before"),
        F.sum("added").over(Window.partitionBy(group)).alias("total"),
    )
    inside = F.coalesce(F.sum(length).over(earlier.partitionBy(group, "range").orderBy(*order)), F.lit(0))
    return dealt.withColumn("inside", inside).join(ranges, [group, "range"]).withColumn(
        "start", F.col("inside") + F.col("before")
    ).drop("range", "inside", "before")
