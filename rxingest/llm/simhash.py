"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has a bit set where over half of the text's shingle hashes have it.
Two texts are near duplicates if their fingerprints differ in few bits.

The search for such pairs embeds each fingerprint as the number of bits set in
each of 32 segments.  The Manhattan distance of two embeddings never exceeds the
Hamming distance of the fingerprints.  The segments are dealt into ``distance + 3``
groups; a pair within the distance has equal counts in at least three of them, and
so meets in a cell of one of the grids that three groups span.  Cell mates are then
compared bit by bit.  Equal fingerprints are one node, so copies cost nothing here.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxingest.llm.components import connected_components
from rxingest.sources import storage

SEED = 42
_BYTES = np.uint64(0x0101010101010101)
_PAIRS = 0x5555555555555555
_BLOCK = 1 << 18  # shingles hashed at a time
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The unsigned 64-bit fingerprint of a whole text; zero if it has no word.

    A-Z are lower-cased and words are runs of anything but ASCII white space.
    Repeated shingles count each time; a shorter text is one shingle.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, n, _BLOCK):
        part = words[start : min(n, start + _BLOCK) + shingle_words - 1]
        shifted = [part[i:] for i in range(min(shingle_words, len(words)))]
        hashes = np.fromiter((digest(b" ".join(s), SEED) for s in zip(*shifted)), np.uint64)
        # Each byte of a word counts one bit of up to 255 hashes.
        padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
        padded[: len(hashes)] = hashes
        for bit in range(8):
            lanes = (((padded >> np.uint64(bit)) & _BYTES).reshape(-1, 255)).sum(axis=1)
            ones[bit::8] += lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(sum(1 << i for i, k in enumerate(ones.tolist()) if 2 * k > n))


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, *others: str) -> DataFrame:
    """``id``, ``fp`` (the fingerprint as a signed long) and other columns of every row; a null text is an empty one."""

    @F.arrow_udf("bigint")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.array(found.view(np.int64))

    return docs.select(F.col(id_col).alias("id"), of_texts(F.col(text_col)).alias("fp"), *others)


def grid_masks(distance: int) -> list[int]:
    """Which counts of an embedding each grid reads: every choice of three of the groups.

    An embedding packs 32 counts of two bits each into one long.
    """
    groups = [0] * (distance + 3)
    for segment in range(32):
        groups[segment * len(groups) // 32] |= 3 << (2 * segment)
    masks = [sum(three) for three in itertools.combinations(groups, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links(nodes: DataFrame, distance: int, cell_size: int = 8192) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints within the distance of each other.

    ``nodes`` has distinct fingerprints ``fp``.  A pair within the distance is linked
    directly or over others that are, so a dense cell gives about as many edges as it
    has rows.  A cell with more than ``cell_size`` rows is cut into blocks, and each
    pair of blocks is compared in a task of its own: no row is left out.
    """
    # Both bits of a segment set: its count reads 10; one of them: 01.
    next_bit = "shiftrightunsigned(fp, 1)"
    counts = F.expr(f"shiftleft(fp & {next_bit} & {_PAIRS}L, 1) | ((fp ^ {next_bit}) & {_PAIRS}L)")
    grids = F.array(*(F.lit(m) for m in grid_masks(distance)))
    cells = nodes.select("fp", counts.alias("counts")).select("fp", "counts", F.posexplode(grids).alias("grid", "mask"))
    cells = cells.select("fp", F.xxhash64("grid", F.col("counts").bitwiseAND(F.col("mask"))).alias("cell"))
    large = cells.groupBy("cell").count().where(F.col("count") > cell_size)
    blocks = F.coalesce(F.ceil(F.col("count") / cell_size), F.lit(1)).cast("int")
    dealt = cells.join(large, "cell", "left").select("cell", "fp", blocks.alias("n"))
    own = F.pmod(F.xxhash64("fp"), F.col("n")).cast("int")
    dealt = dealt.select("cell", "fp", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other"))
    task = F.when(F.col("own") + F.col("other") > 0, F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")))
    dealt = dealt.select(F.coalesce(task, F.col("cell")).alias("cell"), "fp")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_cell, rest_fp = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in itertools.chain(batches, [None]):
            cell, fp = rest_cell, rest_fp
            if batch is not None:
                cell = np.concatenate([cell, batch.column(0).to_numpy()])
                fp = np.concatenate([fp, batch.column(1).to_numpy()])
            if not len(cell):
                continue
            # The last cell may go on in the next batch.
            whole = len(cell) if batch is None else int(np.searchsorted(cell, cell[-1]))
            rest_cell, rest_fp = cell[whole:], fp[whole:]
            a, b = cell_links(cell[:whole], fp[:whole], distance)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a bigint, b bigint")


def cell_links(cell: np.ndarray, fp: np.ndarray, distance: int, few: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect the fingerprints of each cell; ``cell`` is sorted."""
    bits = fp.view(np.uint64)
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]) if len(cell) else np.empty(0, np.int64)
    sizes = np.diff(np.r_[starts, len(cell)])
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    small = np.repeat(sizes <= few, sizes)
    for k in range(1, few):
        near = np.flatnonzero((cell[k:] == cell[:-k]) & small[k:])
        near = near[np.bitwise_count(bits[near] ^ bits[near + k]) <= distance]
        a.append(fp[near])
        b.append(fp[near + k])
    for start, size in zip(starts[sizes > few], sizes[sizes > few]):
        # Breadth first over those not reached yet: each of them is met by one edge.
        left = bits[start : start + size]
        queue: list[np.uint64] = []
        while len(left):
            if not queue:
                queue, left = [left[0]], left[1:]
            node = queue.pop()
            close = np.bitwise_count(left ^ node) <= distance
            reached, left = left[close], left[~close]
            queue.extend(reached)
            a.append(np.full(len(reached), node, np.uint64).view(np.int64))
            b.append(reached.view(np.int64))
    return np.concatenate(a), np.concatenate(b)


def _groups(rows: DataFrame, first: Column, distance: int) -> DataFrame:
    """``fp`` and ``first``, the smallest value of ``first`` in its group, for every fingerprint of ``rows``."""
    nodes = rows.groupBy("fp").agg(F.min(first).alias("first"))
    roots = connected_components(links(nodes.select("fp"), distance))
    grouped = nodes.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("first"))
    return grouped.select("fp", "root").join(smallest, "root").select("fp", "first")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """``id``, ``fp`` and ``component``, the smallest id that a row reaches over near duplicates.

    Rows with a null id keep a component if their text has copies with an id.
    """
    spark = docs.sparkSession
    path = f"{storage.new_run_dir(spark, 'simhash')}/fingerprints"
    fingerprints(docs, id_col, text_col, shingle_words).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = _groups(rows, F.col("id"), distance).select("fp", F.col("first").alias("component"))
    return rows.join(groups, "fp").select("id", "fp", "component")


def keep_one(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """Exactly one row of each group of near duplicates: one with the smallest id, or any if none has an id.

    Ids may be null or repeated, so each row gets a key of its own.  The rows are written
    with their keys, which would change if ``docs`` were read again.
    """
    spark = docs.sparkSession
    path = f"{storage.new_run_dir(spark, 'simhash')}/rows"
    keyed = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key"))
    fingerprints(keyed, f"row.{id_col}", f"row.{text_col}", shingle_words, "key", "row").write.parquet(path)
    rows = spark.read.parquet(path)
    first = F.struct(F.col("id").isNull().alias("no_id"), "id", "key")
    kept = _groups(rows.select("id", "fp", "key"), first, distance).select("first.key").distinct()
    return rows.select("key", "row").join(kept, "key", "left_semi").select("row.*")


def simhash_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it belongs to."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicates(docs, shingle_words=3, distance=3).select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
