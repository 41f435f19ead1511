"""The Merkle manifest against a plain recursive one.  All rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rxingest.llm import merkle

DOCS = "doc_id long, text string, lang string, source string, n_chars long, arrived string, root string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and the siblings of each leaf on the way to it."""
    members, siblings = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    siblings[leaf] += [nodes[j] for j in run if j != i]
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], siblings


def plain_manifest(docs: list[tuple]) -> set[tuple]:
    def leaf(doc: tuple) -> str:
        fields = [None if v is None else str(v) for v in (doc[0], doc[3], doc[2], doc[4], doc[1])]
        return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in fields))

    trees = []
    for lang in sorted({d[2] for d in docs}, key=lambda v: (v is not None, (v or "").encode())):
        rows = sorted((d for d in docs if d[2] == lang), key=lambda d: (d[0] is not None, d[0] or 0, leaf(d)))
        trees.append((rows, *plain_tree([leaf(d) for d in rows])))
    root, above = plain_tree([subroot for _, subroot, _ in trees])
    return {
        (d[0], leaf(d), subroot, root, digest("".join(siblings + outer)), d[1] == d[5])
        for (rows, subroot, ways), outer in zip(trees, above) for d, siblings in zip(rows, ways)
    }


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_equals_the_plain_one(spark, levels):
    """With one level a superblock, trees of 70 leaves are put together from several layers of them."""
    docs = [(i, f"Text {i} é", lang, "s" if i % 5 else None, i, f"Text {i} é", "clash") for lang, n in [("en", 70), ("de", 9), ("fr", 1), ("é", 8)] for i in range(n)]
    docs += [(i, None, f"x{i}", None, None, None, None) for i in range(7)] + [(None, "", None, None, None, "", None)] * 2
    docs += [(500, "Changed", "en", None, 7, "changed", None), (501, "Lost", "en", None, 4, None, None)]
    got = merkle.check_documents(spark.createDataFrame(docs, DOCS), "arrived", levels).collect()
    assert len(got) == len(docs)
    assert {(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got} == plain_manifest(docs)
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_no_rows_and_one_row(spark):
    one = spark.createDataFrame([(1, "a", None, None, 1, "a", None)], DOCS)
    assert merkle.check_documents(one.limit(0), "arrived").count() == 0
    [row] = merkle.check_documents(one, "arrived").collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == digest("")


def test_a_proof_leads_to_the_root(spark):
    rows = spark.range(40).select("id", F.lit("g").alias("g"), F.sha2(F.col("id").cast("string"), 256).alias("d"))
    for r in merkle.prove(rows.withColumn("a", F.col("d")), "g", "id", "d", "a").collect():
        assert merkle.fold(r.d, r.proof) == r.root == r.folded and merkle.fold(digest("other"), r.proof) != r.root
