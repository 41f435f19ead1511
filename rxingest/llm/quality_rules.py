"""Quality rules as a ledger of failure bits.

Every text is measured once and every rule is evaluated once.  The ledger keeps
the measurements and one bit per failed rule, so a policy (a version and the
rules it enforces) is a single bitwise test, and the effect of dropping or adding
a rule is a bitwise aggregation over the ledger, not another pass over the texts.

Toxic words are learnt per language from labelled texts (see ``toxic_words``) and given
to the functions here; without them, only insults in English count.

A null text counts as an empty one.  Null identifiers, repeated rows and further
columns are carried along; an empty table gives an empty ledger.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxingest.llm.toxic_words import Finder, ToxicWords, learn

MEASUREMENTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_exclamations", "n_insults", "n_toxic",
)

# Insults: a text with several of them is abuse rather than prose.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")

_SYMBOL = re.compile(r"[#*$%&|<>]")
_INSULT = re.compile(rb"\b(?:" + "|".join(INSULTS).encode() + rb")\b")

#: Each rule's failing condition over the measurements.  A rule's place is its bit
#: in the ledger, so new rules go at the end.
RULES = {
    "few_words": "measured.n_words < 50",
    "repeated_phrases": "100 * measured.n_repeat_words > 50 * measured.n_words",
    "many_symbols": "10 * measured.n_symbols > measured.n_words",
    "repeated_lines": "5 * measured.n_dup_lines > 4 * measured.n_lines",
    "shouting": "10 * measured.n_exclamations > 3 * measured.n_words",
    "long_words": "measured.word_chars > 20 * measured.n_words",
    "insults": "measured.n_insults >= 2",
    "toxic_words": "measured.n_toxic >= 2",
}


@dataclass(frozen=True)
class Policy:
    """A version and the rules it enforces."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", ("few_words", "repeated_phrases"))
PROSE = Policy("prose-1", (*BASE.rules, "many_symbols", "repeated_lines", "shouting", "long_words"))
CURRENT = Policy("prose-3", (*PROSE.rules, "insults", "toxic_words"))


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measurements of one whole text, in the order of MEASUREMENTS, without the toxic words.

    Words are runs of anything but ASCII white space, which is how ``bytes.split``
    cuts.  A repeated word lies in a three-word window that occurs twice or more.
    """
    text = text or ""
    raw = text.encode()
    words = raw.split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(found := Counter(windows)) < len(windows):
        last = -1  # the last word counted so far
        for i, window in enumerate(windows):
            if found[window] > 1:
                repeated += i + 2 - max(last, i - 1)
                last = i + 2
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    lowered = raw.lower()
    insults = len(_INSULT.findall(lowered)) if any(x.encode() in lowered for x in INSULTS) else 0
    return (
        len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), len(_SYMBOL.findall(text)),
        len(lines) - len(set(lines)), repeated, len(lines), text.count("!"), insults,
    )


def measure(docs: DataFrame, text_col: str = "text", toxic: ToxicWords | None = None, lang_col: str = "lang") -> DataFrame:
    """Each row of ``docs`` as a struct ``row``, beside its measurements, a struct ``measured``.

    Toxic words are those of the text's language, or of all if ``docs`` does not tell it.
    """
    finder = Finder(toxic or {})
    lang = F.col(lang_col) if lang_col in docs.columns else F.lit(None)

    @F.arrow_udf("struct<" + ",".join(f"{m}:bigint" for m in MEASUREMENTS) + ">")
    def measured(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, langs in batches:
            said = ((x.as_py(), y.as_py()) for x, y in zip(texts, langs))
            rows = [(*measure_text(text), finder.count(text, lang)) for text, lang in said]
            columns = zip(*rows) if rows else [()] * len(MEASUREMENTS)
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=MEASUREMENTS)

    return docs.select(F.struct("*").alias("row"), measured(F.col(text_col), lang.cast("string")).alias("measured"))


def ledger(docs: DataFrame, text_col: str = "text", toxic: ToxicWords | None = None) -> DataFrame:
    """``row``, ``measured`` and ``failed``, in which bit i is set if rule i failed."""
    bits = " | ".join(f"if({rule}, {1 << i}L, 0L)" for i, rule in enumerate(RULES.values()))
    return measure(docs, text_col, toxic).withColumn("failed", F.expr(bits))


def passes(policy: Policy) -> Column:
    """Whether a row of the ledger passes every rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(rows: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of the policy: the rows that fail it, and those that only it rejects.

    ``only`` is what the policy would additionally keep without the rule.
    """
    names = list(RULES)
    enforced = F.col("failed").bitwiseAND(F.lit(policy.mask))
    counted = rows.agg(*(
        F.struct(
            F.lit(policy.version).alias("version"),
            F.lit(rule).alias("rule"),
            F.count_if(enforced.bitwiseAND(F.lit(1 << names.index(rule))) != 0).alias("failing"),
            F.count_if(enforced == 1 << names.index(rule)).alias("only"),
        ).alias(rule)
        for rule in policy.rules
    ))
    return counted.select(F.inline(F.array(*policy.rules)))


def keep_good(
    docs: DataFrame, policy: Policy = CURRENT, text_col: str = "text", toxic: ToxicWords | None = None
) -> DataFrame:
    """The rows of ``docs`` that pass the policy, with their own columns."""
    return ledger(docs, text_col, toxic).where(passes(policy)).select("row.*")


def quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and verdict of the current policy for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    toxic = learn(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return ledger(docs, toxic=toxic).select(
        "row.doc_id",
        *(f"measured.{m}" for m in MEASUREMENTS),
        (~passes(BASE)).alias("base_failed"),
        passes(CURRENT).alias("kept"),
        F.col("failed").alias("failed_rules"),
        F.lit(CURRENT.version).alias("policy_version"),
    )
