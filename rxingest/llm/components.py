"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxingest.sources import storage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes but the roots.

    ``edges`` has two columns of one orderable type, ``a`` and ``b``.  Loops, repeated
    edges and either direction are fine; an edge with a null is none.  Two steps
    alternate: each node hands its larger neighbours to its smallest one, then its
    smaller ones.  Both keep the components and shorten the paths, until every
    component is a star around its root, after about as many rounds as the logarithm
    of the longest path.  Each round is written to the shared folder, so a lost
    executor costs no earlier round.
    """
    spark = edges.sparkSession
    folder = storage.new_run_dir(spark, "components")
    star = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    for step in range(1_000):
        if step:
            both = star.union(star.select("b", "a"))
            star = _to_smallest(both.where("a is not null"), larger=True)
            star = _to_smallest(star, larger=False).distinct()
        star.write.parquet(f"{folder}/{step}")
        star = spark.read.schema(star.schema).parquet(f"{folder}/{step}")
        now = star.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return star.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
    raise RuntimeError("the components did not settle")


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` to the smallest of them and ``a``."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = edges.join(smallest, "a")
    if larger:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.select(F.explode(F.array(
        F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))
    )).alias("e")).select("e.*").where("a != b")
