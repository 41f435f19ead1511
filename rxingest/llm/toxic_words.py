"""Toxic words of each language, learnt from labelled texts.

Words are known by their beginnings, so inflected and compound forms count too.  A
beginning is toxic if it stands far more often in texts labelled toxic than in the
others of its language, either at all or in two or more words of a text.

At most ``SAMPLE`` texts of each language and label are read, chosen by a hash of
their ids, and of each the first ``WORDS`` words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE, WORDS = 2000, 2000
SHORTEST, LONGEST = 3, 12  # letters of a beginning
LEAST_TEXTS = 4  # toxic texts that a beginning must stand in
LEAST_RATIO = 40  # of its share of the toxic texts to that of the others

_WORD = re.compile(r"[^\W\d_]+")
_COUNTS = ("toxic", "toxic_twice", "clean", "clean_twice")
_HELD = 200_000  # beginnings counted before they are passed on

ToxicWords = dict[str, tuple[str, ...]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language and beginning the texts that hold it, and those that do so twice."""
    counts: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0] * 4)

    def passed_on() -> pa.RecordBatch:
        langs, beginnings = zip(*counts)
        columns = [pa.array(langs), pa.array(beginnings), *(pa.array(c, pa.int64()) for c in zip(*counts.values()))]
        counts.clear()
        return pa.RecordBatch.from_arrays(columns, names=["lang", "beginning", *_COUNTS])

    for batch in batches:
        for lang, toxic, text in zip(*(column.to_pylist() for column in batch.columns)):
            words = [w for w, _ in zip((x[0] for x in _WORD.finditer(text.lower())), range(WORDS))]
            held = Counter(w[:k] for w in words for k in range(SHORTEST, min(LONGEST, len(w)) + 1))
            at = 0 if toxic else 2
            for beginning, n in held.items():
                count = counts[lang, beginning]
                count[at] += 1
                count[at + 1] += n > 1
            if len(counts) > _HELD:
                yield passed_on()
    if counts:
        yield passed_on()


def _shortest(texts: dict[str, int]) -> tuple[str, ...]:
    """The beginnings that no other one begins, each as long as it can be and keep nine in ten of its texts."""
    found = []
    for beginning in texts:
        if any(beginning[:k] in texts for k in range(SHORTEST, len(beginning))):
            continue
        longer = [x for x in texts if x.startswith(beginning) and 10 * texts[x] >= 9 * texts[beginning]]
        found.append(max(longer, key=len))
    return tuple(sorted(found))


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ToxicWords:
    """The beginnings of toxic words by language; ``labels`` has the id and ``toxic`` (0 or 1).

    Texts without a language are not learnt from.  A text labelled both ways is toxic.
    """
    spark = docs.sparkSession
    marked = labels.where("toxic is not null").groupBy(F.col(id_col).alias("id")).agg((F.max("toxic") > 0).alias("toxic"))
    known = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
    known = known.where("lang is not null").join(marked, "id")
    sizes = known.groupBy("lang", "toxic").count()
    chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) * F.col("count") < SAMPLE << 20
    sample = known.join(F.broadcast(sizes), ["lang", "toxic"]).where(chosen).select("id", "lang", "toxic").distinct()
    picked = sample.collect()
    totals = Counter((r.lang, r.toxic) for r in picked)
    langs = [(lang, n, totals[lang, False]) for (lang, toxic), n in totals.items() if toxic]
    if not langs:
        return {}
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(spark.createDataFrame(picked, sample.schema)), "id"
    ).select("lang", "toxic", "text")
    counts = texts.mapInArrow(_count, "lang string, beginning string, " + ", ".join(f"{c} bigint" for c in _COUNTS))
    counts = counts.groupBy("lang", "beginning").agg(*(F.sum(c).alias(c) for c in _COUNTS))
    marks = lambda toxic, clean: (
        f"({toxic} >= {LEAST_TEXTS} and {toxic} * (n_clean + 1) >= {LEAST_RATIO} * n_toxic * ({clean} + 1))"
    )
    counts = counts.join(F.broadcast(spark.createDataFrame(langs, "lang string, n_toxic bigint, n_clean bigint")), "lang")
    found: dict[str, dict[str, int]] = defaultdict(dict)
    for r in counts.where(f"{marks('toxic', 'clean')} or {marks('toxic_twice', 'clean_twice')}").collect():
        found[r.lang][r.beginning] = r.toxic
    return {lang: _shortest(texts) for lang, texts in sorted(found.items())}


class Finder:
    """Counts toxic words in texts.  Texts of no known language are held against all words."""

    def __init__(self, words: ToxicWords) -> None:
        self.words = words | {None: tuple(sorted({w for some in words.values() for w in some}))}
        self.patterns = {
            lang: re.compile(r"(?<![^\W\d_])(?:" + "|".join(map(re.escape, some)) + ")") for lang, some in self.words.items()
        }

    def count(self, text: str | None, lang: str | None) -> int:
        lang = lang if lang in self.words else None
        lowered = (text or "").lower()
        return len(self.patterns[lang].findall(lowered)) if any(w in lowered for w in self.words[lang]) else 0
