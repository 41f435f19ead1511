"""Keep one row per key, the winner chosen by an explicit order.

The winner is taken with ``max`` over a struct of (ordering values, whole row),
grouped by the key.  ``max`` is an ordinary aggregate, so Spark combines rows on
the map side before the shuffle: a key that holds a large share of the rows is
reduced in every task first and never gathered raw into one task, unlike a
``row_number`` window.  Nulls in keys compare equal (``groupBy`` semantics),
nulls in ordering values sort lowest, and the full row acts as the last tie-break,
so the result does not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple (nulls lowest).

    A column of ``df`` given by name is carried once, as its part of the order; an
    expression travels beside the row it was computed from.
    """
    others = [c for c in df.columns if c not in keys]
    place = {o: f"_o{i}" for i, o in enumerate(order) if isinstance(o, str)}
    rest = [c for c in others if c not in place]
    ranks = [F.col(f"`{o}`") if isinstance(o, str) else o for o in order]
    ranked = [r.alias(f"_o{i}") for i, r in enumerate(ranks)]
    if rest:
        ranked.append(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("_row"))
    best = df.groupBy(*keys).agg(F.max(F.struct(*ranked)).alias("_best"))

    def winner(c: str) -> Column:
        return F.col("_best").getField(place[c]) if c in place else F.col("_best._row").getField(c)

    return best.select(*keys, *[winner(c).alias(c) for c in others])
