"""Packing texts into training sequences of a fixed length, in their order.

The tokens of a partition form one stream.  Cuts are chosen by dynamic programming
over the places where a document or sentence ends: the cost of a packing is its
padding plus a penalty for each cut inside a document.  The best start for a window
is the cheapest one at most a window back, which a monotone queue keeps at hand.

A window is padded to the full length, except where it has a power of two tokens:
such a window needs none.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER_FILE = "word_bpe_49k.json"
PIECES = (
    "id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
)

_STREAM = 1 << 20  # tokens packed at a time
# Bytes that are no printable character of Latin-1 stand for characters from U+0100 on.
_BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
_TEXTS = 256  # texts encoded at a time
_CACHED_WORDS = 1 << 20
_NOT_WHITE_SPACE = "\x1c\x1d\x1e\x1f"  # str.split cuts at these, the tokenizer does not


@dataclass(frozen=True)
class Costs:
    """What a cut costs, in tokens of padding."""

    sentence: int = 4
    inside: int = 64


class WordEncoder:
    """Token ids of many plain words at once, from the same merges as the tokenizer's.

    The tokenizer tells a word's last byte from the same byte elsewhere.  Here each byte is
    a character, and 256 further ones stand for last bytes, so that one call of a faster
    encoder reads all words.  It merges what gives the token of the lowest rank, which is
    what the tokenizer's list of merges says, as each merge stands after those of its parts.
    """

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocabulary = model["vocab"]
        byte_of = {chr(_BYTE_CHARACTERS.get(b, b)): b for b in range(256)}

        def characters(token: str) -> bytes:
            ends = len(token) > 4 and token.endswith("</w>")
            codes = [byte_of[c] for c in (token[:-4] if ends else token)]
            codes[-1] += 256 * ends
            return "".join(map(chr, codes)).encode()

        single = [t for t in vocabulary if len(t.removesuffix("</w>") or t) == 1]
        ranks = {bytes([b]): b for b in range(256)}
        self._ids = np.zeros(256 + len(vocabulary), "<u4")
        for token in single + ["".join(pair) for pair in model["merges"]]:
            self._ids[ranks.setdefault(characters(token), len(ranks))] = vocabulary[token]
        self._last = np.zeros(max(vocabulary.values()) + 1, bool)
        self._last[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self._encoding = tiktoken.Encoding("words", pat_str="[^ ]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[str]) -> list[bytes]:
        if not words:
            return []
        codes = np.frombuffer(f"{' '.join(words)} ".lower().encode(), np.uint8).astype("<u2")
        codes[np.flatnonzero(codes == ord(" ")) - 1] += 256
        ids = self._ids[self._encoding.encode_to_numpy(codes.tobytes().decode("utf-16-le"))]
        ends = (4 * np.flatnonzero(self._last[ids]) + 4).tolist()
        tokens = ids.tobytes()
        return [tokens[a:b] for a, b in zip([0, *ends], ends)]


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit numbers.

    The tokenizer drops white space and never joins what it separates, so the ids of
    a text are those of its words, each of which is encoded once and remembered.
    """

    _MARK = "\x01"  # encodes to one token of its own between white space

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._plain = WordEncoder(path)
        self._known: dict[str, bytes] = {}
        [self._mark] = self._tokenizer.encode(self._MARK, add_special_tokens=False).ids
        vocabulary = self._tokenizer.get_vocab()
        self.ends_sentence = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_sentence[[i for t, i in vocabulary.items() if t[0] in ".!?" and t.endswith("</w>")]] = True

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, words: set[str]) -> None:
        known = self._known
        marked = {w for w in words if self._MARK in w}
        known.update((w, self._encode(w).tobytes()) for w in marked)
        known.update((c, self._encode(c).tobytes()) for c in ".,")
        # Letters and the punctuation after them are encoded apart.
        stems = {w[:-1] if w[-1] in ".," and w[-2:-1].isalpha() and w[-2] <= "\xff" else w for w in words - marked}
        stems.difference_update(known)
        # Normalising and splitting leave words of letters up to U+00FF whole.
        plain = [w for w in stems if w.isalpha() and (w.isascii() or max(w) <= "\xff")]
        known.update(zip(plain, self._plain.encode(plain)))
        new = list(stems.difference(plain))
        ids = self._encode(f" {self._MARK} ".join(new))
        marks = np.flatnonzero(ids == self._mark)
        tokens, starts, ends = ids.tobytes(), np.r_[0, marks + 1] * 4, np.r_[marks, len(ids)] * 4
        known.update((w, tokens[a:b]) for w, a, b in zip(new, starts.tolist(), ends.tolist()))
        for w in words.difference(known):
            known[w] = known[w[:-1]] + known[w[-1]]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [(t or "").split() for t in texts]
        words = set().union(*split)
        if missing := words.difference(self._known):
            if len(self._known) > _CACHED_WORDS:
                self._known.clear()
                missing = words
            self._learn(missing)
        find = self._known.__getitem__
        found = [b"".join(map(find, words)) for words in split]
        for i, text in enumerate(texts):
            if text and any(c in text for c in _NOT_WHITE_SPACE):
                found[i] = self._encode(text).tobytes()
        return found


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(path)


def choose_cuts(places: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """Indexes into ``places`` of the cuts with the least padding and penalties.

    ``places`` rises from the stream's start to its end, in steps of at most the
    window; ``penalties`` has the cost of a cut at each of them.
    """
    # Windows of a large power of two tokens need no padding: their starts, by end.
    exact: dict[int, list[int]] = {}
    for size in (window // 2, window // 4, window // 8):
        start = np.searchsorted(places, places - size)
        for end in np.flatnonzero(places[start] == places - size).tolist():
            exact.setdefault(end, []).append(int(start[end]))
    at, penalty = places.tolist(), penalties.tolist()
    cost, back = [0] * len(at), [0] * len(at)
    # Starts that may still be the best, with their cost plus place, which rises.
    keys, starts, first = [at[0]], [0], 0
    for j in range(1, len(at)):
        here = at[j]
        while at[starts[first]] < here - window:
            first += 1
        best, start = keys[first] + window - here, starts[first]
        if j in exact:
            for i in exact[j]:
                if cost[i] < best:
                    best, start = cost[i], i
        cost[j] = best = best + penalty[j]
        back[j] = start
        key = best + here
        while len(keys) > first and keys[-1] >= key:
            keys.pop()
            starts.pop()
        keys.append(key)
        starts.append(j)
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return cuts[::-1]


def cut_places(ids: np.ndarray, ends: np.ndarray, ends_sentence: np.ndarray, costs: Costs) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, and the penalty there; ``ends`` are the documents' ends."""
    penalty = np.full(len(ids) + 1, -1, np.int16)
    penalty[1:][ends_sentence[np.minimum(ids, len(ends_sentence) - 1)]] = costs.sentence
    penalty[0] = penalty[ends] = 0
    places = np.flatnonzero(penalty >= 0)
    # Long stretches without an end can be cut at regular places inside.
    step = 2 * costs.inside
    for gap in np.flatnonzero(np.diff(places) > step):
        penalty[places[gap] + step : places[gap + 1] : step] = costs.inside
    places = np.flatnonzero(penalty >= 0)
    return places, penalty[places]


def split_last(length: int, window: int, costs: Costs) -> list[int]:
    """The lengths a window is written in: powers of two where they cost less than padding."""
    powers = [1 << b for b in range(length.bit_length() - 1, -1, -1) if length >> b & 1]
    cheaper = costs.inside * (len(powers) - 1) < window - length
    return powers if cheaper else [length]


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 2048,
    end_token: int = 1,
    costs: Costs = Costs(),
) -> DataFrame:
    """The pieces of all documents, one row each, with the columns of PIECES.

    A document is its text's tokens and ``end_token``; a null text has the end token
    alone.  A piece is ``length`` tokens from ``start`` of its document, at ``offset``
    in its sequence; ``token_ids`` holds them as little-endian unsigned 32-bit numbers.
    Repeated rows are packed as often as they occur.  Each partition is packed on its
    own, in its order, and needs memory for about a million tokens and one document.
    """
    if window & (window - 1):
        raise ValueError("the window must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        known = encoder(tokenizer_path)
        end = np.array([end_token], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        # Documents not packed yet: id, tokens, and how many of them are packed.
        waiting: list[tuple[int | None, bytes, int]] = []
        size = 0
        rows: list[tuple] = []

        def write(last: bool) -> None:
            nonlocal waiting, size, sequence
            ids = np.frombuffer(b"".join(tokens[4 * done :] for _, tokens, done in waiting), "<u4")
            ends = np.cumsum([len(tokens) // 4 - done for _, tokens, done in waiting])
            places, penalties = cut_places(ids, ends, known.ends_sentence, costs)
            cuts = places[choose_cuts(places, penalties, window)].tolist()
            if not last:
                cuts = cuts[: bisect_left(cuts, cuts[-1] - 8 * window) + 1]  # the next tokens may move the last cuts
            lengths = [n for a, b in zip(cuts, cuts[1:]) for n in split_last(b - a, window, costs)]
            doc = 0
            for length in lengths:
                offset = 0
                while offset < length:
                    key, tokens, done = waiting[doc]
                    piece = min(length - offset, len(tokens) // 4 - done)
                    rows.append((key, done, piece, len(tokens) // 4, sequence, offset, tokens[4 * done : 4 * (done + piece)]))
                    offset += piece
                    waiting[doc] = (key, tokens, done + piece)
                    doc += 4 * (done + piece) == len(tokens)
                sequence += 1
            waiting = waiting[doc:]
            size = sum(len(tokens) // 4 - done for _, tokens, done in waiting)

        def written() -> pa.RecordBatch:
            kinds = [id_type, *[pa.int64()] * 5, pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names=names)

        names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
        id_type = pa.int64()
        for batch in batches:
            for first in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(first, _TEXTS)
                for key, tokens in zip(part.column(0).to_pylist(), known.encode(part.column(1).to_pylist())):
                    waiting.append((key, tokens + end, 0))
                    size += len(tokens) // 4 + 1
                    if size >= _STREAM:
                        write(last=False)
                        yield written()
        if waiting:
            write(last=True)
            yield written()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, PIECES)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packing_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack(docs, default_tokenizer()).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
