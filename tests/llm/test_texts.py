"""Quality rules, SimHash, benchmark search, licence notices and scoring against plain rules.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rxingest.llm import decontamination, licenses, quality_rules, simhash, toxic_words
from rxingest.llm.components import connected_components

DOCS = "doc_id long, text string, measured string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice("river stone lamp quiet harbour seven walk under morning bread".split()) + str(draw.randrange(30)) for _ in range(n))


def test_quality_rules(spark):
    texts = {1: prose(1, 80), 2: "few words", 3: "again and again " * 40, 4: " ".join(w + "%%" for w in prose(2, 80).split()), 5: None, 6: ""}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()] + [(1, texts[1], "clash"), (None, texts[1], None)], DOCS)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 1]
    effect = {r.rule: (r.failing, r.only) for r in quality_rules.ablations(quality_rules.ledger(docs), quality_rules.CURRENT).collect()}
    assert effect["few_words"] == (3, 3) and effect["many_symbols"] == (1, 1)
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_toxic_words_of_each_language(spark):
    """Learnt from half of the labels, the words find the toxic texts of the other half and few others."""
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    rows = quality_rules.ledger(docs.join(labels.where(held_out), "doc_id"), toxic=toxic_words.learn(docs, labels.where(~held_out)))
    failing = F.col("failed").bitwiseAND(1 << list(quality_rules.RULES).index("toxic_words")) != 0
    shares = {(r.lang, r.toxic): r.share for r in rows.groupBy("row.lang", "row.toxic").agg(F.avg(failing.cast("int")).alias("share")).collect()}
    assert {lang for lang, _ in shares} == {"de", "en", "es", "fr"}
    assert all(share > 0.85 if toxic else share < 0.03 for (_, toxic), share in shares.items()), shares


def test_toxic_words_without_labels_or_language(spark):
    docs = spark.createDataFrame([(1, "Vile vileness", "xx"), (2, "vile, VILE", None), (3, None, "xx"), (4, "vile vile", "yy")], "doc_id long, text string, lang string")
    assert toxic_words.learn(docs, spark.createDataFrame([], "doc_id long, toxic int")) == {}
    kept = quality_rules.ledger(docs, toxic={"xx": ("vile",), "yy": ("other",)}).select("row.doc_id", "measured.n_toxic").collect()
    assert {r.doc_id: r.n_toxic for r in kept} == {1: 2, 2: 2, 3: 0, 4: 0}


def test_measurements():
    assert quality_rules.measure_text("a b c a b c\n\n x#\nx#\n x#\u00a0é") == (9, 14, 3, 0, 6, 4, 0, 0)
    assert quality_rules.measure_text("x\nx\n \n \nx")[3] == 2


def slow_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", "One", "One two", "É à É à", prose(3, 700), "same same " * 300])
def test_fingerprint(text):
    assert simhash.fingerprint(text, 3) == slow_fingerprint(text)


def test_links_connect_all_near_fingerprints(spark):
    draw = random.Random(4)
    found = {0}
    for centre in [draw.getrandbits(64) for _ in range(12)]:
        for _ in range(60):
            found.add(centre := centre ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(1, 5))))
    fps = np.array(sorted(found), np.uint64)
    parent = list(range(len(fps)))

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(fps)):
        for j in np.flatnonzero(np.bitwise_count(fps[i:] ^ fps[i]) <= 3) + i:
            parent[root(int(j))] = root(i)
    want = Counter(Counter(root(i) for i in range(len(fps))).values())
    nodes = spark.createDataFrame([(int(x),) for x in fps.view(np.int64)], "fp long")
    for cell_size in (8192, 5):
        linked = connected_components(simhash.links(nodes, 3, cell_size))
        roots = nodes.join(linked, F.col("fp") == F.col("node"), "left").groupBy(F.coalesce("root", "fp").alias("r")).count()
        assert Counter(r["count"] for r in roots.collect()) == want


def test_one_of_each_group_stays(spark):
    long = prose(5, 400)
    docs = spark.createDataFrame([(3, long, None), (2, long + " end", None), (9, prose(6, 400), None), (7, None, None), (8, "", None)], DOCS)
    assert sorted(r.doc_id for r in simhash.keep_one(docs).collect()) == [2, 7, 9]
    assert simhash.keep_one(docs.limit(0)).count() == 0


def test_one_row_stays_whatever_the_ids(spark):
    texts = {i: prose(300 + i, 200) for i in range(4)}
    rows = [(None, texts[0]), (5, texts[1]), (5, texts[1]), (6, texts[2]), (6, texts[3]), (None, texts[3]), (None, texts[0])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS)
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    want = [(None, texts[0]), (5, texts[1]), (6, texts[2]), (6, texts[3])]
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(want)


def test_benchmark_items_are_found(spark):
    items = [(i, f"{prose(100 + i, 14)}? The answer is {prose(200 + i, 5)}.") for i in range(70)] + [(70, None), (71, ""), (0, f"{prose(100, 14)}? The answer is {prose(200, 5)}.")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    changed = items[3][1].split()
    changed[0] = "other"
    texts = {
        1: prose(7, 500) + " " + items[5][1].upper() + " " + prose(8, 90), 2: prose(9, 900), 3: items[6][1] + " " + items[7][1],
        4: " ".join(changed), 5: " ".join(items[8][1].split()[:9]), 6: None, 7: "",
    }
    docs = spark.createDataFrame([(i, t, None) for i, t in texts.items()], DOCS)
    found = docs.select("doc_id", F.inline(decontamination.matches(F.col("text"), decontamination.build_index(benchmark)))).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 5), (3, 6), (3, 7), (4, 3)}
    assert next(r.first_word for r in found if r.doc_id == 1) == 500
    assert sorted(r.doc_id for r in decontamination.without_benchmark(docs, benchmark).collect()) == [2, 5, 6, 7]
    assert decontamination.without_benchmark(docs, benchmark.limit(0)).count() == len(texts)


def test_copied_items_with_other_marks_or_endings(spark):
    """Typographic marks and no-break spaces part words, and a changed last fragment hides no copy."""
    said = [prose(400 + i, 16) for i in range(3)]
    items = [(0, f"{said[0]}, isn't it - \"so\"? {said[1]}."), (1, f"{said[2]}. {prose(410, 8)}. Ed.")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    copies = {
        1: items[0][1].replace("'", "\u2019").replace(" - ", "\u2014").replace('"so"', "\u201cso\u201d").replace(" ", "\u00a0"),
        2: items[1][1].replace("Ed.", "Anon."), 3: prose(420, 60),
    }
    docs = spark.createDataFrame([(i, t, None) for i, t in copies.items()], DOCS)
    for max_mb in (32, 1e-4):  # one index, then one for each few items
        assert {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, benchmark, max_mb=max_mb).collect()} == {(1, 0), (2, 1)}
        assert [r.doc_id for r in decontamination.without_benchmark(docs, benchmark, max_mb=max_mb).collect()] == [3]
    assert len(decontamination.in_parts(benchmark, max_mb=1e-4)) > 1
    assert decontamination.find_items(docs.limit(0), benchmark).count() == 0


def test_found_items_equal_those_of_a_plain_search(spark):
    """Copies with some words replaced: those are found whose windows hold 80 % of the shingles."""
    draw = random.Random(11)
    items = {i: f"{prose(500 + i, 20)}? {prose(600 + i, 12)}." for i in range(40)}
    texts = {}
    for i, item in items.items():
        copy = item.split()
        for at in draw.sample(range(len(copy)), draw.randrange(4)):
            copy[at] = "replaced"
        texts[i] = f"{prose(700 + i, draw.randrange(90))} {' '.join(copy)} {prose(800 + i, draw.randrange(90))}"
    shingles = lambda t: {tuple(w[i : i + 5]) for w in [decontamination.words(t)] for i in range(len(w) - 4)}
    want = {(d, i) for d, t in texts.items() for i, item in items.items() if len(shingles(item) & shingles(t)) >= 0.8 * len(shingles(item))}
    docs = spark.createDataFrame([(i, t, None) for i, t in texts.items()], DOCS)
    found = decontamination.find_items(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and 10 < len(want) < 40


def test_licences_told_apart_and_short_forms(spark):
    head = next(n for name, n in licenses.NOTICES if name == "BSD-2-Clause")
    clause = "Neither the name of the owner may be used to endorse or promote products derived from this software without specific prior written permission."
    free = "This is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"
    texts = [
        (f"{head}: {prose(1, 40)}", {"BSD-2-Clause"}), (f"{head}: {prose(1, 70)} {clause}", {"BSD-3-Clause"}),
        ("# SPDX-License-Identifier: MIT", {"MIT"}), ("// SPDX-License-Identifier: Apache-2.0", {"Apache-2.0"}),
        ("SPDX-License-Identifier: GPL-2.0-only", {"GPL-2.0"}), ("The photos are licensed under CC BY 4.0 by their owners", {"CC-BY-4.0"}),
        (f"{free}. {prose(2, 30)}", {"GPL-1.0-or-later"}),
        (f"{free} as published by the Free Software Foundation, either version 3 of the License, or later", {"GPL-3.0"}),
    ]
    docs = [(i, f"{prose(i, 50)}\n{t}\n{prose(i + 9, 30)}", None) for i, (t, _) in enumerate(texts)]
    found = licenses.find_notices(spark.createDataFrame(docs, DOCS)).collect()
    assert {i: {r.license for r in found if r.id == i} for i in range(len(texts))} == {i: names for i, (_, names) in enumerate(texts)}
    assert licenses.find_notices(spark.createDataFrame([], DOCS)).count() == 0


def test_licence_notices(spark):
    notices = dict(enumerate(licenses.NOTICES))
    docs = [(i, f"{prose(i, 37 + i)} {notice.upper()} {prose(i + 50, 60)}", None) for i, (_, notice) in notices.items()]
    docs += [(50, "The license was released under pressure.", None), (51, None, None), (52, "", None), (0, docs[0][1], None)]
    found = licenses.find_notices(spark.createDataFrame(docs, DOCS)).collect()
    for i, pair in notices.items():
        assert pair in {(r.license, r.notice) for r in found if r.id == i}
        match = next(r for r in found if r.id == i and r.notice == pair[1])
        assert match.first_word <= 37 + i <= match.last_word and match.share == 1
    assert max(r.id for r in found) < 50


def test_similar_and_short_licence_notices(spark):
    """Each notice inside a longer text gives its own licence only, and each short one counts."""
    docs = [(i, f"{prose(i, 90)} {notice} {prose(i + 50, 60)}", None) for i, (_, notice) in enumerate(licenses.NOTICES)]
    docs.append((90, f"{prose(1, 60)}\nAll rights reserved.\n{prose(2, 9)} (c) 2020, all rights reserved", None))
    found = licenses.find_notices(spark.createDataFrame(docs, DOCS)).collect()
    for i, (name, _) in enumerate(licenses.NOTICES):
        assert {r.license for r in found if r.id == i} == {name}
    assert {name for name, _ in licenses.NOTICES} >= {"GPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "ISC", "CC0-1.0", "Unlicense"}
    reserved = sorted((r.license, r.first_word, r.last_word) for r in found if r.id == 90)
    assert reserved == [("LicenseRef-All-Rights-Reserved", 60, 62), ("LicenseRef-All-Rights-Reserved", 74, 76)]
