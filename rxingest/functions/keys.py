"""Key and signature expressions shared by the dispensing tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "\\N"


def patient_concat(cols: Sequence[Column]) -> Column:
    """Join the non-null patient values with '||' (nulls skipped; all null gives '')."""
    return F.concat_ws("||", *[c.cast("string") for c in cols])


def patient_concat_null_safe(cols: Sequence[Column]) -> Column:
    """Join all patient values with '||', writing a null as \\N so positions stay apart."""
    return F.concat_ws("||", *[F.coalesce(c.cast("string"), F.lit(NULL_TOKEN)) for c in cols])


def double_text(c: Column) -> Column:
    """A decimal text as a double in shortest round-trip form, plain notation (2.50 -> 2.5, 148 -> 148.0).

    Spark prints doubles outside 1e-3..1e7 in E notation; those go through an
    exact decimal and lose their trailing zeros instead.
    """
    d = F.trim(c).try_cast("double")
    shortest = d.cast("string")
    plain = F.regexp_replace(
        F.regexp_replace(d.cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", ".0"
    )
    in_range = (F.abs(d) < F.lit(1e20)) & (F.abs(d) >= F.lit(1e-18))
    return F.when(shortest.contains("E") & in_range, plain).otherwise(shortest)


def compound_key(compound: Column) -> Column:
    """code|quantity|unit of one compound; code is the substance, else the intended product."""
    code = F.coalesce(
        compound["substance"]["substancecode"], compound["medicinalproduct"]["intendedProduct"]
    )
    return F.concat_ws(
        "|", code, double_text(compound["quantity"]["decimal"]), compound["quantity"]["unit"]
    )


def compound_signature(compounds: Column) -> Column:
    """Component keys sorted by ``order`` and joined with '||'; '' when there are none."""
    keyed = F.transform(
        compounds,
        lambda c: F.struct(
            F.trim(c["order"]).try_cast("int").alias("o"), compound_key(c).alias("k")
        ),
    )
    joined = F.array_join(F.transform(F.array_sort(keyed), lambda x: x["k"]), "||")
    return F.coalesce(joined, F.lit(""))


def list_size(arr: Column) -> Column:
    """Number of items, 0 for a null list."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))
