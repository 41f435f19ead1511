"""Mixing sources against the rules a mix must keep.  All texts are made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from rxingest.llm import mixing

DOCS = "doc_id long, text string, source string, size string, target string"


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation(size):
    seen = [mixing.permuted(np.arange(size), np.full(size, size), np.full(size, key)).tolist() for key in (-5, 7)]
    assert all(sorted(p) == list(range(size)) for p in seen)
    assert size < 16 or seen[0] != seen[1] != list(range(size))


def plain_targets(sizes: dict, weights: dict) -> dict:
    """Share out by weight; what goes beyond three times a size is shared out again."""
    fixed: dict = {}
    while True:
        rest = sum(sizes.values()) - sum(fixed.values())
        open_weights = sum(w for s, w in weights.items() if s not in fixed)
        shares = {s: rest * w / open_weights for s, w in weights.items() if s not in fixed}
        over = {s: 3 * sizes[s] for s, share in shares.items() if share > 3 * sizes[s]}
        if not over:
            return fixed | shares
        fixed |= over


def documents() -> list[tuple]:
    rows = [(i, " word\t" * (i % 90), f"s{i % 7 if i % 3 else 0}", "clash", None) for i in range(400)]
    rows += [(None, "no id here", None, None, None), (7, "same same", None, None, None), (7, "same same", None, None, None)]
    return rows + [(900, None, "s1", None, None), (901, "", "empty", None, None), (902, "one", "tiny", None, None)]


def test_mix(spark):
    docs = documents()
    sizes: Counter = Counter()
    for _, text, source, *_ in docs:
        sizes[source] += len((text or "").split())
    weights = {s: [5, 2, 1, 40][i % 4] for i, s in enumerate(sorted(sizes, key=str))}
    frames = [spark.createDataFrame(docs, DOCS).repartition(n) for n in (1, 5)]
    table = spark.createDataFrame(list(weights.items()), "source string, weight int")
    results = []
    for frame in frames:
        found, pieces = mixing.mix(frame, table, block_words=8, shard_words=2000)
        found, pieces = found.collect(), pieces.collect()
        results.append(Counter(pieces))
        assert sorted((r.id or 0, r.source or "", r.size) for r in found) == sorted((d[0] or 0, d[2] or "", len((d[1] or "").split())) for d in docs)
        want = plain_targets(sizes, weights)
        taken, blocks, shards = Counter(), defaultdict(set), defaultdict(Counter)
        spans = {(r.name, r.start): r for r in found if r.size}
        used = {s: defaultdict(Counter) for s in sizes}
        for p in pieces:
            doc = spans[p.name, p.start]
            assert 0 <= p.word < p.word + p.words <= doc.size and (doc.start + p.word) // 8 == p.block
            taken[doc.source] += p.words
            blocks[p.shard, p.place].add((p.name, p.block))
            shards[doc.source][p.shard] += p.words
            used[doc.source][p.block][p.start] += 1
        assert all(len(b) == 1 for b in blocks.values())
        for r in found:
            assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        for source, size in sizes.items():
            assert abs(taken[source] - want[source]) <= 8 + 8 * (want[source] > size)
            times = {max(used[source][b].values(), default=0) for b in range(-(-size // 8))}
            assert not times or max(times) - min(times) <= 1 and max(times) <= 3
        assert len(shards["s0"]) > 1 and len(set(shards["s0"].values())) > 1
    assert results[0] == results[1]


def test_taken_words(spark):
    weights = spark.createDataFrame([("a", 1), ("b", None), ("a", 1)], "source string, weight int")
    docs = spark.createDataFrame([(1, "x " * 9, "a", None, None), (2, "y z", "b", None, None), (3, "y z", "c", None, None), (4, "", "a", None, None)], DOCS)
    rows = {r.doc_id: (r.size, r.source_size, r.target, r.taken) for r in mixing.taken_words(docs, weights).collect()}
    assert rows == {1: (9, 9, 13.0, 9), 2: (2, 2, 0.0, 0), 3: (2, 2, 0.0, 0), 4: (0, 9, 13.0, 0)}
    assert mixing.taken_words(docs.limit(0), weights).count() == 0
