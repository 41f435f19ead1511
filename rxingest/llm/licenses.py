"""Licence notices in texts, found by MinHash and verified word by word.

Texts and notices are compared as sets of five-word shingles.  A notice may stand anywhere
in a text, so the text is read in overlapping windows about as long as the notice.  One-row
MinHash bands of the windows retrieve the notices; with ``BANDS`` of them, a window that
holds 80 % of a notice's shingles meets it with a probability above 99.98 %.  A match then
needs that share of the notice's shingles to stand in the window.  Notices of two licences
may differ in a version or a name only; the one whose own shingles the window holds counts.
Notices of fewer than five words are looked up as they are.

Texts that hold none of the words that every match needs are left out before that.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE, SHARE, BANDS = 5, 0.8, 32

#: Notices by licence (SPDX identifiers).
NOTICES = (
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("GPL-1.0-or-later", "you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
NOTICES += tuple((name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in NOTICES}))

#: Licences whose notice also stands in the texts of others, which count instead if found nearby.
CONTAINED = {"BSD-2-Clause": ("BSD-3-Clause",), "GPL-1.0-or-later": ("GPL-2.0", "GPL-3.0")}
NEARBY = 250  # words

Notice = tuple[str, str]


def words(text: str) -> list[str]:
    """The lower-case words of a notice: runs of letters and digits."""
    return re.findall(r"[^\W_]+", text.lower())


def needed_words(notices: tuple[Notice, ...]) -> list[str]:
    """Words of which any text with a match holds at least one, the longest of each notice first."""
    found: set[str] = set()
    for _, notice in notices:
        w = words(notice)
        shingles = [set(w[i : i + SHINGLE]) for i in range(max(1, len(w) - SHINGLE + 1))]
        for word in sorted(set(w), key=lambda x: (x not in found, -len(x), x)):
            if sum(not s & found for s in shingles) < math.ceil(SHARE * len(shingles)):
                break
            found.add(word)
    return sorted(found)


def _size_class(shingles: int) -> int:
    """The size of the windows that look for a notice: a power of two, and four for two shingles."""
    return 1 if shingles < 2 else max(4, 1 << math.ceil(math.log2(shingles)))


def _with_words(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` with the words of a text column in ``words``, for texts that have any.

    The one-row explode keeps the words a column of their own; merged into later
    expressions, they would be cut anew for every shingle.
    """
    cut = F.filter(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), lambda x: x != "")
    return rows.withColumn("words", F.explode(F.array(cut))).where(F.size("words") > 0)


def _shingles() -> Column:
    """Hashes of the five-word shingles of ``words``, in order; fewer words are one shingle."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - SHINGLE + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice("words", i, SHINGLE), " ")))


def _bands(shingles: str) -> Column:
    """The least hash of a set of shingles under each band's hash function."""
    least = lambda band: F.array_min(F.transform(F.col(shingles), lambda s: F.xxhash64(s, band)))
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), least)


def _places(license: str, notice: str) -> Column:
    """Each place in ``words`` where a notice of fewer than five words stands."""
    said = words(notice)
    stands = lambda i: reduce(and_, (F.get("words", i + k) == w for k, w in enumerate(said)))
    place = lambda i: F.struct(
        F.lit(license).alias("license"), F.lit(notice).alias("notice"), i.alias("first_word"),
        (i + len(said) - 1).alias("last_word"), F.lit(1.0).alias("share"),
    )
    return F.transform(F.filter(F.sequence(F.lit(0), F.size("words") - 1), stands), place)


def _find_short(texts: DataFrame, notices: list[Notice]) -> DataFrame:
    return texts.select("id", F.inline(F.concat(*(_places(*x) for x in notices)))).distinct()


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``id``, ``license``, ``notice``, ``first_word``, ``last_word`` and ``share`` for every window that holds a notice.

    ``share`` is that of the notice's shingles in the window, and the words (from 0) are the
    window's.  A run of overlapping windows with the same notice counts once: the one with the
    largest share, then the first.  A null or empty text has none, and repeated rows give one result.
    """
    spark = docs.sparkSession
    text = F.lower(F.col(text_col))
    holds = lambda some: reduce(or_, (text.contains(w) for w in needed_words(some)))
    cut = lambda some: _with_words(docs.where(holds(some)).select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text")
    short = [x for x in notices if len(words(x[1])) < SHINGLE]
    notices = tuple(x for x in notices if x not in short)
    if not notices:
        return _find_short(cut(short), short)
    templates = spark.createDataFrame([(n, *pair) for n, pair in enumerate(notices)], "n int, license string, notice string")
    templates = _with_words(templates, "notice").select("n", "license", "notice", F.array_distinct(_shingles()).alias("wanted"))
    # Notices go by size: those of a class have at least half its size in shingles.
    power = F.pow(2, F.ceil(F.log2(F.size("wanted")))).cast("int")
    size = F.when(F.size("wanted") < 2, 1).otherwise(F.greatest(power, F.lit(4)))
    templates = templates.withColumn("size", size)
    sizes = sorted({_size_class(len(words(t)) - SHINGLE + 1) for _, t in notices})
    # For each similar notice of another licence: the shingles that only one of the two has.
    other = templates.select(F.col("license").alias("other"), F.col("wanted").alias("theirs"))
    rivals = templates.join(other, (F.col("license") != F.col("other")) & F.arrays_overlap("wanted", "theirs")).groupBy("n").agg(
        F.collect_list(F.struct(F.array_except("wanted", "theirs").alias("own"), F.array_except("theirs", "wanted").alias("theirs"))).alias("rivals")
    )
    templates = templates.join(rivals, "n", "left")
    templates = spark.createDataFrame(templates.collect(), templates.schema)  # one row a notice
    index = templates.select("n", "license", "notice", "wanted", "rivals", "size", F.explode(_bands("wanted")).alias("least"))
    retrieving = sorted({r.least for r in index.select("least").collect()})  # some hundred numbers

    hashed = cut(notices).select("id", F.explode(F.array(_shingles())).alias("shingles"))
    # A window is half again as long as its class and starts at every half, so it holds any notice of the class whole.
    classes = F.explode(F.array(*(
        F.struct(F.lit(s).alias("size"), F.lit(max(1, s // 2)).alias("step"), F.lit(s + s // 2).alias("width")) for s in sizes
    )))
    placed = hashed.select("id", "shingles", classes.alias("c")).select("id", "shingles", "c.*")
    starts = F.sequence(F.lit(0), F.size("shingles") - 1, F.col("step"))
    window = lambda at: F.struct(at.alias("first_word"), F.slice("shingles", at + 1, F.col("width")).alias("held"))
    windows = placed.select("id", "size", "width", F.explode(F.transform(starts, window)).alias("w")).select("id", "size", "width", "w.*")
    windows = windows.select("*", F.explode(F.array(_bands("held"))).alias("bands"))
    met = windows.where(F.exists("bands", lambda b: b.isin(retrieving))).withColumn("least", F.explode("bands"))
    share = F.size(F.array_intersect("held", "wanted")) / F.size("wanted")
    held = lambda some: F.size(F.array_intersect("held", some)) / F.greatest(F.size(some), F.lit(1))
    # A window may end before the words that tell, so some of them must stand in it.
    tells = lambda r: (held(r["own"]) >= held(r["theirs"])) & ((F.size(r["own"]) == 0) | (held(r["own"]) > 0))
    own = F.coalesce(F.forall("rivals", tells), F.lit(True))
    found = met.join(index, ["size", "least"]).where((share >= SHARE) & own).select(
        "id", "license", "notice", "first_word", "width", share.alias("share")
    ).distinct()
    # Windows that overlap hold the same notice.
    in_order = Window.partitionBy("id", "license", "notice").orderBy("first_word")
    before = F.lag("first_word").over(in_order)
    starts = F.coalesce(F.col("first_word") - before >= F.col("width"), F.lit(True))
    groups = found.withColumn("place", F.sum(starts.cast("int")).over(in_order))
    best = F.max_by(F.struct("first_word", "width", "share"), F.struct("share", -F.col("first_word"))).alias("m")
    long = groups.groupBy("id", "license", "notice", "place").agg(best).select(
        "id", "license", "notice", F.col("m.first_word"),
        (F.col("m.first_word") + F.col("m.width") + SHINGLE - 2).alias("last_word"), "m.share",
    )
    return _without_contained(long.union(_find_short(cut(short), short)) if short else long)


def _without_contained(found: DataFrame) -> DataFrame:
    """Leave out notices that are part of another licence's text."""
    around = Window.partitionBy("id").orderBy("first_word").rangeBetween(-NEARBY, NEARBY)
    nearby = lambda others: F.coalesce(F.bool_or(F.col("license").isin(*others)).over(around), F.lit(False))
    contained = reduce(or_, ((F.col("license") == name) & nearby(others) for name, others in CONTAINED.items()))
    return found.withColumn("contained", contained).where(~F.col("contained")).drop("contained")


def license_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with where it stands."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return find_notices(docs).withColumnRenamed("id", "doc_id")
