"""A mix of sources in given proportions, dealt over output shards.

The words of each source are one stream, cut into blocks of a fixed length.  How many
blocks of a source each shard gets is a multinomial draw, so shards are alike but not
the same.  The draws of a source are numbered through; a pseudorandom permutation turns
a number into the index of a block, a new one for each pass over the source.  So every
block comes once before any comes again, and the blocks are found by a join on the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxingest.llm.positions import running_starts
from rxingest.sources import storage

BLOCK_WORDS = 128
SHARD_WORDS = 1 << 22
MOST_PASSES = 3
WORD = r"[^\x20\x09-\x0D]+"
_MIXERS = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)``, chosen by ``key``, puts each index.

    A Feistel network permutes the numbers of an even number of bits; one that leaves the
    range goes through it again until it is back inside.
    """
    size, key = size.astype(np.uint64), key.astype(np.int64).view(np.uint64)
    bits = np.frexp(np.maximum(size, np.uint64(2)).astype(np.float64))[1]
    half = ((bits + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    found = index.astype(np.uint64)
    todo = np.arange(len(found))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo]
        left, right = found[todo] >> h, found[todo] & m
        for mixer in _MIXERS:
            mixed = (right + k) * mixer
            mixed = (mixed ^ (mixed >> np.uint64(31))) * _MIXERS[0]
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        found[todo] = (left << h) | right
        todo = todo[found[todo] >= size[todo]]
    return found.astype(np.int64)


def targets(sources: DataFrame, most_passes: int = MOST_PASSES) -> DataFrame:
    """``sources`` (``size``, ``weight``) with ``target``, the words to take from each.

    All sizes together are shared out by weight.  No source gives more than
    ``most_passes`` times its size; what is over goes to the others by weight, until none
    is above.  A weight that is null, zero or less takes nothing.
    """
    weight, most = F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)), most_passes * F.col("size")
    level, full = 0.0, -1
    while True:
        at_most = (weight > 0) & (most <= level * weight)
        row = sources.agg(
            F.sum("size"), F.sum(F.when(at_most, most)), F.sum(F.when(~at_most, weight)), F.count_if(at_most & (most > 0))
        ).first()
        words, given, weights, now = (v or 0 for v in row)
        if now == full or not weights:
            return sources.withColumn("target", F.least(most.cast("double"), F.lit(float(level)) * weight))
        level, full = (words - given) / weights, now


def _numbered(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """For each source (``name``) and shard the numbers of its draws: ``count`` from ``first`` on."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, blocks, draws in zip(batch["name"], batch["blocks"], batch["draws"]):
                random = np.random.default_rng([seed, crc32(name.encode())])
                counts = random.multinomial(draws, np.full(shards, 1 / shards))
                shard = np.flatnonzero(counts)
                first = (np.cumsum(counts) - counts)[shard]
                yield pd.DataFrame({"name": name, "blocks": blocks, "shard": shard, "first": first, "count": counts[shard]})

    dealt = sources.select("name", "blocks", "draws").mapInPandas(deal, "name string, blocks long, shard long, first long, count long")
    return dealt.repartition("name", "shard")


def mix(
    docs: DataFrame, weights: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
    block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """The documents with their sources' targets, and the pieces of them that make up the mix.

    ``weights`` has a ``source`` and its ``weight``; a null source is one of its own, and a
    source without a weight is left out of the mix.  The first result has a row per
    document: ``id``, ``source``, ``size`` in words, ``start`` in its source's stream,
    ``source_size`` and ``target``.  The second has a row per piece: ``name`` and ``start``
    of its document, ``shard``, ``place`` of its block in the shard, ``word`` where it
    begins in the document and ``words``, its length.  A document without words, or with a
    null text, has no piece.  A document is taken at most three times.  Equal input and
    seed give equal mixes, however the rows are stored.
    """
    spark = docs.sparkSession
    folder = storage.new_run_dir(spark, "mixing")

    def staged(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    # A null source gets an empty name, any other one a mark before its own.
    name = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("name")
    sized = staged(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), name,
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ), "sizes")
    laid = running_starts(sized, "name", ["id", "size"], "size")
    named = weights.select(F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("name"), "weight")
    totals = sized.groupBy("name").agg(F.sum("size").alias("size")).join(named.dropDuplicates(["name"]), "name", "left")
    blocks = F.ceil(F.col("size") / block_words)
    # As many draws as give the target with blocks of the source's mean length.
    sources = staged(targets(staged(totals, "totals")), "sources").withColumn("blocks", blocks).withColumn(
        "draws", F.when(F.col("size") > 0, F.round(F.col("target") / F.col("size") * F.col("blocks"))).otherwise(0).cast("long")
    )
    words = sources.agg(F.sum("target")).first()[0] or 0
    dealt = _numbered(sources, max(1, round(words / shard_words)), seed)
    draws = dealt.select("name", "blocks", "shard", F.explode(F.sequence("first", F.expr("first + count - 1"))).alias("draw"))
    passed = F.expr("draw div blocks")

    @F.pandas_udf("long")
    def shuffled(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), size.to_numpy(), key.to_numpy()))

    drawn = draws.select(
        "name", "shard", F.xxhash64(F.lit(seed), "name", "draw").alias("place"),
        shuffled(F.col("draw") % F.col("blocks"), "blocks", F.xxhash64(F.lit(seed), "name", passed)).alias("block"),
    )
    ends = F.col("start") + F.col("size")
    pieces = laid.where("size > 0").select(
        "name", "start", ends.alias("end"),
        F.explode(F.sequence(F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}"))).alias("block"),
    )
    begins = F.greatest(F.col("start"), F.col("block") * block_words)
    pieces = pieces.select(
        "name", "start", "block", (begins - F.col("start")).alias("word"),
        (F.least("end", (F.col("block") + 1) * block_words) - begins).alias("words"),
    )
    documents = laid.join(sources.select("name", "target"), "name").select(
        "id", "source", "name", "size", "start", F.col("total").alias("source_size"), "target"
    )
    # Both sides come out of short tables that were exploded, so their sizes look small
    # to the planner: the hint keeps it from sending one of them to every task.
    return documents, drawn.hint("merge").join(pieces, ["name", "block"]).select("name", "start", "shard", "place", "block", "word", "words")


def taken_words(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """How many words of each document the mix takes, repeats counted."""
    documents, pieces = mix(docs, weights)
    taken = pieces.groupBy("name", "start").agg(F.sum("words").alias("taken")).withColumn("some", F.lit(True))
    # A document without words shares its start with the next one, but is never taken.
    found = documents.withColumn("some", F.col("size") > 0).join(taken, ["name", "start", "some"], "left")
    return found.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )
