"""Reshaping operators for nested tables whose schema drifts.

Everything here is driven by the schema (known on the driver) and compiles to a
single ``select`` of built-in expressions (``struct``, ``transform``, ``cast``),
so the work itself runs inside whole-stage codegen with no Python per row.

* ``merge_types``     -- the common type of two schemas (numbers widen, a struct
                         meets a list of structs as a list, other clashes become string).
* ``align_column``    -- rewrite a value of one type into another (typed nulls for
                         missing fields at any depth, singletons wrapped into lists).
* ``align_frame`` / ``union_aligned`` -- union by name after alignment; no value is lost.
* ``coerce_to_array`` -- make listed repeatable paths lists whatever their inferred shape.
* ``explode_one_or_many`` -- one row per item of a struct-or-list column.
* ``flatten_structs`` -- lift struct fields to top-level leaf-named columns.
* ``drop_namespaced_fields`` -- remove fields whose name has ':' at every depth.
* ``schema_paths``    -- (path, printed type) of every node of a schema.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)


def _is_scalar(t: T.DataType) -> bool:
    return not isinstance(t, (T.StructType, T.ArrayType, T.MapType))


def merge_types(a: T.DataType, b: T.DataType) -> T.DataType:
    """Common type of ``a`` and ``b``; never loses a value."""
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        fields: list[T.StructField] = []
        b_fields = {f.name: f for f in b.fields}
        for f in a.fields:
            if f.name in b_fields:
                fields.append(T.StructField(f.name, merge_types(f.dataType, b_fields[f.name].dataType)))
            else:
                fields.append(T.StructField(f.name, f.dataType))
        a_names = {f.name for f in a.fields}
        fields.extend(T.StructField(f.name, f.dataType) for f in b.fields if f.name not in a_names)
        return T.StructType(fields)
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(merge_types(a.elementType, b.elementType))
    if isinstance(a, T.ArrayType) and isinstance(b, T.StructType) and isinstance(a.elementType, T.StructType):
        return T.ArrayType(merge_types(a.elementType, b))
    if isinstance(b, T.ArrayType) and isinstance(a, T.StructType) and isinstance(b.elementType, T.StructType):
        return T.ArrayType(merge_types(a, b.elementType))
    if isinstance(a, _NUMERIC) and isinstance(b, _NUMERIC):
        if isinstance(a, _INTEGRAL) and isinstance(b, _INTEGRAL):
            return T.LongType()
        return T.DoubleType()
    return T.StringType()


def align_column(c: Column, src: T.DataType, dst: T.DataType) -> Column:
    """Expression turning ``c`` of type ``src`` into type ``dst`` (see ``merge_types``)."""
    if src == dst:
        return c
    if isinstance(src, T.NullType):
        return F.lit(None).cast(dst)
    if isinstance(dst, T.StringType):
        if isinstance(src, (T.TimestampType, T.TimestampNTZType)):
            return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
        if _is_scalar(src):
            return c.cast("string")
        return F.to_json(c)
    if isinstance(dst, T.StructType) and isinstance(src, T.StructType):
        src_fields = {f.name: f.dataType for f in src.fields}
        parts = []
        for f in dst.fields:
            if f.name in src_fields:
                parts.append(align_column(c.getField(f.name), src_fields[f.name], f.dataType).alias(f.name))
            else:
                parts.append(F.lit(None).cast(f.dataType).alias(f.name))
        if not parts:
            return F.lit(None).cast(dst)
        return F.when(c.isNull(), F.lit(None).cast(dst)).otherwise(F.struct(*parts))
    if isinstance(dst, T.ArrayType):
        if isinstance(src, T.ArrayType):
            if src.elementType == dst.elementType:
                return c
            return F.transform(c, lambda x: align_column(x, src.elementType, dst.elementType))
        # A singleton becomes a one-item list; a null stays null.
        return F.when(c.isNull(), F.lit(None).cast(dst)).otherwise(
            F.array(align_column(c, src, dst.elementType))
        )
    if _is_scalar(src) and _is_scalar(dst):
        return c.try_cast(dst) if not isinstance(src, T.StringType) else F.trim(c).try_cast(dst)
    raise TypeError(f"cannot align {src.simpleString()} to {dst.simpleString()}")


def align_frame(df: DataFrame, target: T.StructType) -> DataFrame:
    """Project ``df`` onto ``target``: fields re-typed, missing columns as typed nulls."""
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in target.fields:
        if f.name in have:
            cols.append(align_column(F.col(f"`{f.name}`"), have[f.name], f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def union_aligned(*frames: DataFrame) -> DataFrame:
    """Bag union by name after aligning nested schemas to their common type."""
    target: T.DataType = frames[0].schema
    for df in frames[1:]:
        target = merge_types(target, df.schema)
    assert isinstance(target, T.StructType)
    out = align_frame(frames[0], target)
    for df in frames[1:]:
        out = out.unionByName(align_frame(df, target))
    return out


def select_present(
    df: DataFrame, path: str, names: Sequence[str], fill: dict[str, T.DataType] | None = None
) -> list[Column]:
    """Columns for the children of struct ``path`` that the schema really has.

    A wanted child the struct lacks is left out, or, when ``fill`` names its
    type, given as a typed null, so one projection serves schemas that drift.
    """
    t: T.DataType = df.schema
    for part in path.split("."):
        while isinstance(t, T.ArrayType):
            t = t.elementType
        if not isinstance(t, T.StructType) or part not in t.fieldNames():
            t = T.StructType([])
            break
        t = t[part].dataType
    have = set(t.fieldNames()) if isinstance(t, T.StructType) else set()
    fill = fill or {}
    cols = []
    for n in names:
        if n in have:
            cols.append(F.col(path).getField(n).alias(n))
        elif n in fill:
            cols.append(F.lit(None).cast(fill[n]).alias(n))
    return cols


def prune_to_paths(t: T.DataType, paths: Iterable[str]) -> T.DataType:
    """``t`` keeping only the nodes on the given dotted paths (and everything below them).

    Lists are descended transparently (paths name fields, not list levels).
    """
    wanted = [tuple(p.split(".")) for p in paths]

    def walk(dt: T.DataType, prefix: tuple[str, ...]) -> T.DataType:
        if isinstance(dt, T.ArrayType):
            return T.ArrayType(walk(dt.elementType, prefix))
        if not isinstance(dt, T.StructType):
            return dt
        fields = []
        for f in dt.fields:
            p = prefix + (f.name,)
            if any(w[: len(p)] == p for w in wanted):
                full = any(len(w) <= len(p) and p[: len(w)] == w for w in wanted)
                fields.append(T.StructField(f.name, f.dataType if full else walk(f.dataType, p)))
        return T.StructType(fields)

    return walk(t, ())


def field_type(kind: T.DataType, path: str) -> T.DataType:
    """The type at a dot path, that of an item where the path ends in a list."""
    for part in path.split("."):
        kind = kind[part].dataType
        while isinstance(kind, T.ArrayType):
            kind = kind.elementType
    return kind


def _as_list_at(t: T.DataType, path: Sequence[str]) -> T.DataType:
    """``t`` with the node at ``path`` turned into a list (descending through lists)."""
    if isinstance(t, T.ArrayType):
        return T.ArrayType(_as_list_at(t.elementType, path))
    if not isinstance(t, T.StructType) or not path:
        return t
    head, rest = path[0], path[1:]
    fields = []
    for f in t.fields:
        if f.name == head:
            if rest:
                fields.append(T.StructField(f.name, _as_list_at(f.dataType, rest)))
            elif isinstance(f.dataType, T.ArrayType):
                fields.append(f)
            else:
                fields.append(T.StructField(f.name, T.ArrayType(f.dataType)))
        else:
            fields.append(f)
    return T.StructType(fields)


def coerce_to_array(df: DataFrame, paths: Iterable[str]) -> DataFrame:
    """Make every listed dotted path a list: one occurrence -> one item; null stays null."""
    target: T.DataType = df.schema
    for p in paths:
        target = _as_list_at(target, p.split("."))
    assert isinstance(target, T.StructType)
    return align_frame(df, target)


def explode_one_or_many(df: DataFrame, column: str, alias: str, pos: str | None = None) -> DataFrame:
    """One row per item of ``column`` whether it is a struct or a list; null/empty give none."""
    t = df.schema[column].dataType
    c = F.col(column)
    items = c if isinstance(t, T.ArrayType) else F.when(c.isNotNull(), F.array(c))
    others = [F.col(f"`{n}`") for n in df.columns if n != column]
    if pos is None:
        return df.select(*others, F.explode(items).alias(alias))
    return df.select(*others, F.posexplode(items).alias(pos, alias))


def _leaf_paths(t: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], T.DataType]]:
    out = []
    for f in t.fields:
        p = prefix + (f.name,)
        if isinstance(f.dataType, T.StructType) and f.dataType.fields:
            out.extend(_leaf_paths(f.dataType, p))
        else:
            out.append((p, f.dataType))
    return out


def leaf_names(paths: Sequence[tuple[str, ...]]) -> list[str]:
    """Leaf name if unique ignoring case, else the shortest unique suffix joined by '_'."""
    names: list[str] = []
    for p in paths:
        chosen = "_".join(p)
        for k in range(1, len(p) + 1):
            cand = "_".join(p[-k:]).lower()
            clash = any(
                q != p and "_".join(q[-k:]).lower() == cand for q in paths
            )
            if not clash:
                chosen = "_".join(p[-k:])
                break
        names.append(chosen)
    return names


def flatten_structs(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Lift nested struct fields to top-level columns; lists are kept, never entered.

    The row count never changes.  Columns in ``keep`` are carried under their own
    names and do not take part in naming.
    """
    keep = list(keep)
    rest = T.StructType([f for f in df.schema.fields if f.name not in keep])
    leaves = _leaf_paths(rest)
    names = leaf_names([p for p, _ in leaves])
    cols = [F.col(f"`{k}`") for k in keep]
    for (path, _), name in zip(leaves, names):
        c = F.col(f"`{path[0]}`")
        for part in path[1:]:
            c = c.getField(part)
        cols.append(c.alias(name))
    return df.select(*cols)


def prune_namespaced(t: T.DataType) -> T.DataType | None:
    """``t`` without fields whose name has ':'; None if a struct ends up empty."""
    if isinstance(t, T.StructType):
        fields = []
        for f in t.fields:
            if ":" in f.name:
                continue
            sub = prune_namespaced(f.dataType)
            if sub is not None:
                fields.append(T.StructField(f.name, sub))
        return T.StructType(fields) if fields else None
    if isinstance(t, T.ArrayType):
        sub = prune_namespaced(t.elementType)
        return None if sub is None else T.ArrayType(sub)
    return t


def drop_namespaced_fields(df: DataFrame) -> DataFrame:
    """Remove ':' fields at every depth (inside lists too) and structs left empty."""
    target = prune_namespaced(df.schema)
    if target is None:
        return df.select()
    assert isinstance(target, T.StructType)
    return align_frame(df, target)


def type_name(t: T.DataType) -> str:
    """Printed type: string, bigint, int, double, boolean, timestamp, struct, array<...>."""
    if isinstance(t, T.StructType):
        return "struct"
    if isinstance(t, T.ArrayType):
        return f"array<{type_name(t.elementType)}>"
    if isinstance(t, T.LongType):
        return "bigint"
    if isinstance(t, T.IntegerType):
        return "int"
    if isinstance(t, (T.NullType,)):
        return "string"
    return t.simpleString()


def schema_paths(t: T.StructType, prefix: str = "") -> list[tuple[str, str]]:
    """(dot path, printed type) for every node; list elements add no path segment."""
    out: list[tuple[str, str]] = []
    for f in t.fields:
        path = f"{prefix}{f.name}"
        out.append((path, type_name(f.dataType)))
        inner = f.dataType
        while isinstance(inner, T.ArrayType):
            inner = inner.elementType
        if isinstance(inner, T.StructType):
            out.extend(schema_paths(inner, path + "."))
    return out
