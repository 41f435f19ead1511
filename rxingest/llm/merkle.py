"""Merkle manifest of a table: one root for all rows, and for each row the proof that it belongs there.

The rows of a group are the leaves of a tree in which up to eight nodes share a parent.
The groups' roots are in turn the leaves of one last tree, whose root stands for the table.

A superblock is the part of a tree below one node of the fourth level.  Each is first
reduced to that node.  Those nodes are few; the same steps find their way to the root.
Then the leaves of a superblock and the way from its top to the root meet in one task,
which completes each leaf's proof and follows it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxingest.llm.positions import running_starts
from rxingest.sources import storage

FAN_OUT = 8
LEVELS = 4  # of a superblock, unless told otherwise


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row: of each field its length in bytes, a colon and its text, or ``-`` for a null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reduce_nodes(nodes: list[str], whole_tree: bool, levels: int) -> list[list[str]]:
    """The nodes of each level, from ``nodes`` up; a whole tree ends as soon as one node is left."""
    found = [nodes]
    for _ in range(levels):
        if whole_tree and len(nodes) == 1:
            break
        nodes = [_digest("".join(nodes[i : i + FAN_OUT])) for i in range(0, len(nodes), FAN_OUT)]
        found.append(nodes)
    return found


def ways_up(levels: list[list[str]], above: str) -> list[str]:
    """The proof of each lowest node, given that of the top one.

    A proof has one part per level, each ended by ``/``: the siblings before the node, a
    dot for the node itself, and the siblings after it.
    """
    ways = [above]
    for nodes in reversed(levels[:-1]):
        below = []
        for i in range(len(nodes)):
            first = i - i % FAN_OUT
            below.append(f"{''.join(nodes[first:i])}.{''.join(nodes[i + 1 : first + FAN_OUT])}/{ways[i // FAN_OUT]}")
        ways = below
    return ways


def fold(digest: str, way: str) -> str:
    """The root that a leaf and its proof lead to."""
    for part in way.split("/")[:-1]:
        before, after = part.split(".")
        digest = _digest(before + digest + after)
    return digest


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """One node for each superblock, as ``tree``, ``index``, ``size`` (of its tree) and ``digest``."""
    block = FAN_OUT**levels

    def top(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        size = int(rows["size"].iloc[0])
        node = reduce_nodes(rows.sort_values("index")["digest"].tolist(), size <= block, levels)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "index": [key[1]], "size": [-(-size // block)], "digest": [node]})

    light = nodes.select("tree", "index", "size", "digest")
    return light.groupBy("tree", F.expr(f"index div {block}").alias("block")).applyInPandas(
        top, "tree string, index long, size long, digest string"
    )


def _with_proofs(nodes: DataFrame, ways: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with ``top``, ``root``, ``way`` and ``folded``; ``ways`` has those of their superblocks' tops."""
    names, block = nodes.columns, FAN_OUT**levels

    def finish(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("index")
        local = reduce_nodes(rows["digest"].tolist(), int(rows["size"].iloc[0]) <= block, levels)
        found = rows[names].assign(top=above["top"].iloc[0], root=above["root"].iloc[0], way=ways_up(local, above["way"].iloc[0]))
        return found.assign(folded=[fold(d, w) for d, w in zip(found["arrived"], found["way"])])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    mine = nodes.withColumn("block", F.expr(f"index div {block}")).groupBy("tree", "block")
    return mine.cogroup(ways.withColumn("block", F.col("index")).groupBy("tree", "block")).applyInPandas(
        finish, f"{fields}, top string, root string, way string, folded string"
    )


def _ways(nodes: DataFrame, largest: int, levels: int) -> DataFrame:
    """The way of each node to the top of its own tree, which holds ``largest`` nodes at most."""
    if largest <= 1:
        return nodes.select("tree", "index", F.col("digest").alias("top"), F.col("digest").alias("root"), F.lit("").alias("way"))
    above = _ways(_tops(nodes, levels), -(-largest // FAN_OUT**levels), levels)
    return _with_proofs(nodes.withColumn("arrived", F.col("digest")), above, levels).select("tree", "index", "top", "root", "way")


def prove(rows: DataFrame, group: str, order: str, digest: str, arrived: str, levels: int = LEVELS) -> DataFrame:
    """The manifest of ``rows`` with a check of what arrived.

    ``digest`` holds each row's digest, ``arrived`` that of the copy to be checked.  The
    trees are those of the values of ``group``, with leaves in ``order``.  Adds:

    * ``subroot``: the root of the row's own tree;
    * ``root``: the root of the table;
    * ``proof``: the siblings on the way to the root, as in ``ways_up``;
    * ``folded``: the root that ``arrived`` leads to; it is ``root`` only for a true copy.

    Trees follow each other by their group's bytes, a null group first.  A null in
    ``order`` comes first, and rows that share a place in it follow by digest, so equal
    tables have equal roots however they are stored.  No row gives no row.
    """
    spark = rows.sparkSession
    folder = storage.new_run_dir(spark, "merkle")

    def staged(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def placed(df: DataFrame, by: list[str]) -> DataFrame:
        return running_starts(df.withColumn("one", F.lit(1)), "tree", by, "one").drop("one").withColumnsRenamed(
            {"start": "index", "total": "size"}
        )

    # A null group gets an empty name, any other one a mark before its own.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = staged(rows.select(
        F.col(order).alias("key"), F.col(group).alias("group"), F.col(digest).alias("digest"),
        F.col(arrived).alias("arrived"), tree.alias("tree"),
    ), "leaves")
    leaves = placed(leaves, ["key", "digest", "arrived"])
    tops = staged(_tops(leaves, levels), "tops")
    largest = tops.agg(F.max("size")).first()[0] or 0
    inner = staged(_ways(tops, largest, levels), "inner")
    # The trees' roots are the leaves of the last tree.
    roots = staged(placed(
        inner.where("index = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest")), ["name"]
    ), "roots")
    outer = _ways(roots, roots.count(), levels).select("index", F.col("root").alias("table_root"), F.col("way").alias("rest"))
    outer = roots.select("index", F.col("name").alias("tree")).join(outer, "index").drop("index")
    ways = inner.join(outer, "tree").select(
        "tree", "index", "top", F.col("table_root").alias("root"), F.concat("way", "rest").alias("way")
    )
    return _with_proofs(leaves, ways, levels).select(
        F.col("key").alias(order), F.col("group").alias(group), F.col("digest").alias(digest), F.col("arrived").alias(arrived),
        F.col("top").alias("subroot"), "root", F.col("way").alias("proof"), "folded",
    )


def check_documents(docs: DataFrame, arrived_text: str, levels: int = LEVELS) -> DataFrame:
    """For each document its place in the manifest, and whether the text in ``arrived_text`` is the true one.

    A tree per language, leaves by ``doc_id``.  ``proof_sha256`` is the digest of the
    proof's siblings, from the leaf's level up to the root and from left to right.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    known = row_digest([F.col(c) for c in (*fields, "text")])
    changed = ~F.col("text").eqNullSafe(F.col(arrived_text))
    came = F.when(changed, row_digest([F.col(c) for c in (*fields, arrived_text)])).otherwise(known)
    proven = prove(docs.select("doc_id", "lang", known.alias("leaf"), came.alias("arrived")), "lang", "doc_id", "leaf", "arrived", levels)
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.translate("proof", "./", ""), 256).alias("proof_sha256"),
        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"),
    )
