"""Benchmark items that stand in training texts.

The test items form a BM25 index, and every passage of every text is a query.  Items
are indexed in blocks with the highest weight of each term in the block.  As in
block-max WAND, a block is opened only for passages whose terms' highest weights reach
the threshold together; the test is made for many passages at once.

The threshold is no guess.  A match needs 80 % of an item's five-word shingles in the
passage, so it can lack few of the item's words, and each item's threshold is its score
without the heaviest words it may lack.  All passages above it are retrieved and then
verified by shingles and by the answer's words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxingest.sources import storage

SHINGLE, SHARE, ANSWER_SHARE = 5, 0.8, 0.5
ANSWER_WORDS = 0.25  # of an item's words stand in its answer, at least
MATCH = "array<struct<item_id:bigint,score:double,share:double,answer_share:double,first_word:bigint>>"

_K1, _B = 1.2, 0.75
_BLOCK, _SHARD = 32, 1024  # items
_WORDS = 1 << 18  # words of texts scored at a time
_SEPARATORS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_FOREIGN_MARKS = re.compile(r"[^\w\x00-\x7f]+")  # typographic quotes and dashes, no-break spaces
_SALTS = np.random.default_rng(7).integers(1, 1 << 63, SHINGLE, np.uint64) | np.uint64(1)


def words(text: str | None) -> list[bytes]:
    """Lower-case words: runs of letters and digits of any script."""
    text = (text or "").lower()
    if not text.isascii():
        text = _FOREIGN_MARKS.sub(" ", text)
    return text.encode().translate(_SEPARATORS).split()


def split_answer(text: str) -> tuple[str, str]:
    """Question and answer of an item given as one text.

    Its last sentences answer, as many as hold a quarter of its words, so that a changed
    fragment at the end can't hide a copy.  A single sentence is all question.
    """
    parts = re.split(r"(?<=[.!?])\s+(?=\S)", text.strip())
    needed, answer = ANSWER_WORDS * len(words(text)), len(parts) - 1
    while answer > 1 and len(words(" ".join(parts[answer:]))) < needed:
        answer -= 1
    if answer < 1 or len(words(" ".join(parts[answer:]))) < needed:
        return text, ""
    return " ".join(parts[:answer]), " ".join(parts[answer:])


class Terms(dict):
    """Numbers of the index's terms; any other word is -1."""

    def __missing__(self, word: bytes) -> int:
        return -1


@dataclass
class Shard:
    """Up to 1,024 items.  Weights are divided by the item's threshold, so that 1 retrieves it."""

    terms: Terms
    block_max: np.ndarray  # term, block: highest weight
    first: np.ndarray  # term: its first posting
    item: np.ndarray  # posting: item
    weight: np.ndarray  # posting: weight
    thresholds: np.ndarray  # item: BM25 score that retrieves it
    ids: list[int]
    shingles: list[np.ndarray]  # item: hash of the shingle at each word
    lengths: list[int]  # item: words in a shingle
    answers: list[np.ndarray]  # item: terms of the answer
    window: int  # words that hold any match


def _hashes(terms: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` terms from each word on; 0 where a word is no term."""
    n = len(terms) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    total, known = np.zeros(n, np.uint64), np.ones(n, bool)
    for i in range(size):
        part = terms[i : i + n]
        mixed = (part + 1).astype(np.uint64) * _SALTS[i]
        total += mixed ^ (mixed >> np.uint64(29))
        known &= part >= 0
    return np.where(known, total | np.uint64(1), np.uint64(0))


def build_shard(items: list[tuple[int, str, str]]) -> Shard:
    """Index items, given as id, question and answer."""
    texts = [words(f"{question} {answer}") for _, question, answer in items]
    terms = Terms({w: i for i, w in enumerate(dict.fromkeys(w for t in texts for w in t))})
    average = sum(map(len, texts)) / len(texts)
    spread = Counter(w for t in texts for w in set(t))
    postings, thresholds, shingles, lengths, window = [], [], [], [], 0
    for i, text in enumerate(texts):
        norm = _K1 * (1 - _B + _B * len(text) / average)
        weight = {
            w: math.log(1 + (len(texts) - spread[w] + 0.5) / (spread[w] + 0.5)) * n * (_K1 + 1) / (n + norm)
            for w, n in Counter(text).items()
        }
        size = min(SHINGLE, len(text))
        may_miss = math.floor((1 - SHARE) * (len(text) - size + 1) + 1e-9)
        kept = sorted(weight.values())[: max(1, len(weight) - may_miss)]
        thresholds.append(sum(kept))
        postings += [(terms[w], i, x / thresholds[-1]) for w, x in weight.items()]
        shingles.append(_hashes(np.array([terms[w] for w in text]), size))
        lengths.append(size)
        window = max(window, len(text) + len(text) // 4 + SHINGLE)
    term, item, weight = map(np.array, zip(*sorted(postings)))
    block_max = np.zeros((len(terms), -(-len(items) // _BLOCK)), np.float32)
    np.maximum.at(block_max, (term, item // _BLOCK), weight)
    return Shard(
        terms, block_max, np.searchsorted(term, np.arange(len(terms) + 1)), item, weight, np.array(thresholds),
        [i for i, _, _ in items], shingles, lengths,
        [np.unique([terms[w] for w in words(a)]).astype(np.int64) for _, _, a in items], window,
    )


def search(texts: list[list[bytes]], shard: Shard) -> Iterator[tuple[int, tuple]]:
    """The verified matches of texts, as text number and the values of MATCH.

    Passages are two windows long and start at every window, so each match lies in one whole.
    """
    step = shard.window
    spans = [-(-len(t) // step) * step for t in texts]
    begins = np.cumsum([0, *spans])
    terms = np.full(begins[-1] + step, -1, np.int64)
    for begin, text in zip(begins.tolist(), texts):
        terms[begin : begin + len(text)] = np.fromiter(map(shard.terms.__getitem__, text), np.int64, len(text))
    at = np.flatnonzero(terms >= 0)
    place, term = at // step, terms[at]
    size = len(shard.terms)
    opens_text = np.zeros(begins[-1] // step + 1, bool)
    opens_text[begins // step] = True
    second = ~opens_text[place]  # also the later half of a passage
    pairs = np.unique(np.concatenate([place * size + term, (place[second] - 1) * size + term[second]]))
    if not len(pairs):
        return
    passage, term = np.divmod(pairs, size)
    starts = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
    likely = np.add.reduceat(shard.block_max[term], starts, axis=0) >= 1 - 1e-4
    opened = np.zeros((begins[-1] // step + 1, likely.shape[1]), bool)
    opened[passage[starts]] = likely
    # Score the items of opened blocks: all postings of the passages that opened one.
    wanted = opened.any(axis=1)[passage]
    passage, term = passage[wanted], term[wanted]
    counts = shard.first[term + 1] - shard.first[term]
    posting = np.repeat(shard.first[term] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    passage, item = np.repeat(passage, counts), shard.item[posting]
    inside = opened[passage, item // _BLOCK]
    keys, inverse = np.unique(passage[inside] * len(shard.ids) + item[inside], return_inverse=True)
    scores = np.bincount(inverse, shard.weight[posting[inside]], len(keys))
    best: dict[tuple[int, int], tuple] = {}
    for key, score in zip(keys[scores >= 1 - 1e-6].tolist(), scores[scores >= 1 - 1e-6].tolist()):
        passage_at, i = divmod(key, len(shard.ids))
        part = terms[passage_at * step : (passage_at + 2 - opens_text[passage_at + 1]) * step]
        held = _hashes(part, shard.lengths[i])
        share = float(np.isin(shard.shingles[i], held).mean())
        answer = shard.answers[i]
        answered = float(np.isin(answer, part).mean()) if len(answer) else 1.0
        if share >= SHARE - 1e-9 and answered >= ANSWER_SHARE:
            text = int(np.searchsorted(begins, passage_at * step, side="right")) - 1
            first = passage_at * step - int(begins[text]) + int(np.isin(held, shard.shingles[i]).argmax())
            found = (share, score * float(shard.thresholds[i]), answered, -first)
            best[text, i] = max(best.get((text, i), found), found)
    for (text, i), (share, score, answered, first) in sorted(best.items()):
        yield text, (shard.ids[i], score, share, answered, -first)


def in_parts(items: DataFrame, text_col: str = "text", max_mb: float = 32) -> list[DataFrame]:
    """A benchmark cut by the hash of its texts into parts of about ``max_mb`` megabytes."""
    size = items.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n = math.ceil(size / (max_mb * 2**20)) or 1
    return [items.where(F.pmod(F.xxhash64(text_col), F.lit(n)) == part) for part in range(n)]


def build_index(part: DataFrame, id_col: str = "item_id", text_col: str = "text") -> list[Shard]:
    """The index of a benchmark, or of a part of one, that is small enough to go to every task.

    Items without a word, and repeated rows, are left out.
    """
    rows = part.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    found = sorted({(r.id, r.text) for r in rows.collect() if words(r.text)}, key=lambda r: (r[0] is None, r))
    parts = [found[i : i + _SHARD] for i in range(0, len(found), _SHARD)]
    return [build_shard([(i, *split_answer(text)) for i, text in part]) for part in parts]


def matches(text: Column, index: list[Shard]) -> Column:
    """The benchmark items in each text, with score, shares and first word; none for a null text."""
    context = SparkSession.active().sparkContext
    shared = context.broadcast(index)
    window = max((s.window for s in index), default=1)

    @F.arrow_udf(MATCH)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows: list[dict[int, tuple]] = [{} for _ in range(len(batch))]
            waiting: list[tuple[int, int, list[bytes]]] = []  # row, first word, words

            def run() -> None:
                for shard in shared.value:
                    for i, match in search([part for _, _, part in waiting], shard):
                        row, offset, _ = waiting[i]
                        match = (*match[:4], match[4] + offset)
                        old = rows[row].get(match[0], match)
                        rows[row][match[0]] = max(old, match, key=lambda m: (m[2], -m[4]))
                waiting.clear()

            size = 0
            for row, text in enumerate(batch):
                said = words(text.as_py())
                # Long texts go in parts that overlap by the longest match.
                for start in range(0, len(said), _WORDS):
                    waiting.append((row, start, said[start : start + _WORDS + 2 * window]))
                    size += len(waiting[-1][2])
                    if size >= _WORDS:
                        run()
                        size = 0
            run()
            names = ["item_id", "score", "share", "answer_share", "first_word"]
            kind = pa.list_(pa.struct(list(zip(names, [pa.int64(), *[pa.float64()] * 3, pa.int64()]))))
            yield pa.array([[dict(zip(names, m)) for _, m in sorted(r.items())] for r in rows], kind)

    return found.asNondeterministic()(text)  # else a filter on the result searches again


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_mb: float = 32) -> DataFrame:
    """``id_col`` and the values of MATCH for each benchmark item in a text.

    A benchmark too large for one index is searched part by part, each part's matches
    being written before the next index is sent out.
    """
    search = lambda part: docs.select(id_col, matches(F.col(text_col), build_index(part)).alias("found")).select(id_col, F.inline("found"))
    parts = in_parts(items, max_mb=max_mb)
    if len(parts) == 1:
        return search(parts[0])
    path = f"{storage.new_run_dir(docs.sparkSession, 'benchmark')}/matches"
    for part in parts:
        search(part).write.mode("append").parquet(path)
    return docs.sparkSession.read.parquet(path)


def without_benchmark(docs: DataFrame, items: DataFrame, text_col: str = "text", max_mb: float = 32) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item."""
    parts = in_parts(items, max_mb=max_mb)
    for number, part in enumerate(parts, 1):
        rows = docs.select(F.struct("*").alias("row"), matches(F.col(text_col), build_index(part)).alias("found"))
        docs = rows.where(F.size("found") == 0).select("row.*")
        if number < len(parts):
            path = f"{storage.new_run_dir(docs.sparkSession, 'benchmark')}/left"
            docs.write.parquet(path)
            docs = docs.sparkSession.read.parquet(path)
    return docs


def decontamination_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return find_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
