"""Schema inference over a column of JSON texts or parsed XML messages, as a Spark job.

JSON schemas come from Spark's own aggregate over variants.  XML messages are parsed
against their XSD first, so their nodes are known; built-in expressions state what each
node held (which kinds of value, whether it repeated), and a ``groupBy`` combines that.
No document leaves the JVM, and Spark's driver only ever sees schemas.

JSON typing: integer -> bigint, other number -> double, text -> string,
true/false -> boolean, object -> struct, list -> array of its merged element
type; nulls and empty lists add nothing; bigint with double gives double; any
other clash gives string and the node's children disappear.

XML typing: a node is a list if it occurs more than once under one parent, a
struct if it ever has child elements or attributes; leaf text is bigint if every
non-empty value is an optionally signed integer, else double if all are
numbers, boolean if all are true/false, timestamp if all are
yyyy-MM-ddTHH:mm:ss, else string.  Attributes are ``_name`` children and the
text beside them ``_VALUE``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxingest.operators.xsd import VALUE_TAG

# XML node facts (bit flags).
X_LIST, X_STRUCT, X_TEXT, X_NOT_INT, X_NOT_NUM, X_NOT_BOOL, X_NOT_TS = 1, 2, 4, 8, 16, 32, 64

_INTEGER = r"^[+-]?\d+\z"
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"
_WHITE_SPACE = r"' \t\n\r'"


# ---------------------------------------------------------------- JSON


def json_schema_text(text: Column) -> Column:
    """Aggregate: the merged schema of the JSON objects in ``text``, as text for ``json_struct``."""
    return F.schema_of_variant_agg(F.try_parse_json(text))


def json_struct(schema_text: str) -> T.StructType:
    """The inferred schema as a StructType, its fields sorted by name."""
    # Field names with other characters than letters and digits stand in backquotes.
    ddl = re.sub(r"`(?:[^`]|``)*`|OBJECT<", lambda m: "STRUCT<" if m[0] == "OBJECT<" else m[0], schema_text)
    return _settled(T.DataType.fromDDL(ddl))


def _settled(kind: T.DataType) -> T.DataType:
    """Decimals become double; what has no type of its own, or clashing ones, becomes string."""
    if isinstance(kind, T.StructType):
        return T.StructType([
            T.StructField(f.name, _settled(f.dataType)) for f in sorted(kind.fields, key=lambda f: f.name)
        ])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_settled(kind.elementType))
    if isinstance(kind, T.DecimalType):
        return T.DoubleType()
    return T.StringType() if isinstance(kind, (T.NullType, T.VariantType)) else kind


def is_filled(column: Column, kind: T.DataType, path: Sequence[str]) -> Column:
    """True where the field at ``path`` below ``column`` holds a value (in a list: in any element)."""
    if not path:
        return column.isNotNull()
    if isinstance(kind, T.ArrayType):
        return F.coalesce(F.exists(column, lambda x: is_filled(x, kind.elementType, path)), F.lit(False))
    return is_filled(column.getField(path[0]), kind[path[0]].dataType, path[1:])


# ---------------------------------------------------------------- XML


def _kinds_of_text(texts: str) -> str:
    """SQL: which kinds of value the non-empty ones of ``texts`` rule out, as flags."""
    ruled_out = X_TEXT | X_NOT_INT | X_NOT_NUM | X_NOT_BOOL | X_NOT_TS
    # No text is of two kinds, but for integers, which are numbers too: the first match settles it.
    flags = (
        f"CASE WHEN t = '' THEN 0 WHEN rlike(t, r'{_INTEGER}') THEN {ruled_out & ~X_NOT_INT & ~X_NOT_NUM} "
        f"WHEN rlike(t, r'{_NUMBER}') THEN {ruled_out & ~X_NOT_NUM} WHEN t IN ('true', 'false') THEN {ruled_out & ~X_NOT_BOOL} "
        f"WHEN rlike(t, r'{_TIMESTAMP}') THEN {ruled_out & ~X_NOT_TS} WHEN t IS NULL THEN 0 ELSE {ruled_out} END"
    )
    # A lambda gives the trimmed text a name, so that it is trimmed once.
    trimmed = f"transform({texts}, t -> trim({_WHITE_SPACE} FROM t))"
    return f"coalesce(aggregate({trimmed}, 0, (all, t) -> all | {flags}), 0)"


def _facts_below(parent: str, kind: T.StructType, prefix: str = "", depth: int = 0) -> str:
    """SQL: (node, flags) of the elements inside ``parent``, each as often as a parent holds it.

    This is text because it is long: hundreds of nested calls are slow to build as columns.
    """
    own: list[str] = []
    deeper: list[str] = []
    v = f"v{depth}"

    def node(path: str, held: str, flags: str) -> None:
        own.append(f"if(size({held}) > 0, named_struct('node', '{path}', 'flags', bigint({flags})), null)")

    for field in kind.fields:
        value, inner, path = f"{parent}.`{field.name}`", field.dataType, f"{prefix}{field.name}"
        if isinstance(inner, T.ArrayType):
            held, inner, flags = value, inner.elementType, f"if(size({value}) > 1, {X_LIST}, 0)"
        else:
            held, flags = f"if({value} IS NULL, null, array({value}))", "0"
        if not isinstance(inner, T.StructType):
            node(path, held, f"{flags} + {_kinds_of_text(held)}")
            continue
        inside = [f for f in inner.fields if f.name != VALUE_TAG]
        filled = " OR ".join(f"{v}.`{f.name}` IS NOT NULL" for f in inside) or "false"
        flags += f" + if(exists({held}, {v} -> {filled}), {X_STRUCT}, 0)"
        if len(inside) < len(inner.fields):
            # Text is a node of its own only beside attributes.
            texts = f"filter(transform(filter({held}, {v} -> %s ({filled})), {v} -> {v}.{VALUE_TAG}), t -> trim({_WHITE_SPACE} FROM t) != '')"
            flags += f" + {_kinds_of_text(texts % 'NOT')}"
            node(f"{path}.{VALUE_TAG}", texts % "", _kinds_of_text(texts % ""))
        node(path, held, flags)
        if inside:
            deeper.append(f"flatten(transform({held}, {v} -> {_facts_below(v, T.StructType(inside), f'{path}.', depth + 1)}))")
    return f"concat({', '.join([f'array_compact(array({', '.join(own)}))', *(f'coalesce({d}, array())' for d in deeper)])})"


def xml_node_facts(elements: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """(group..., node, flags, rows) over the parsed XML elements in ``column``.

    The elements were parsed with all their leaves as text.  ``node`` is the dot path
    below them, ``rows`` counts the elements in which it occurs, and ``xml_type`` reads
    the combined ``flags``.
    """
    below = F.expr(_facts_below(column, elements.schema[column].dataType))
    # The facts of one element are sorted by node, so the first of each node is easy to tell.
    facts = elements.select(*group_cols, F.sort_array(below).alias("facts")).select(*group_cols, F.inline(F.transform(
        "facts", lambda f, i: F.struct(
            f.getField("node").alias("node"), f.getField("flags").alias("flags"),
            (~F.get("facts", i - 1).getField("node").eqNullSafe(f.getField("node"))).alias("first"),
        )
    )))
    return facts.groupBy(*group_cols, "node").agg(F.bit_or("flags").alias("flags"), F.count_if("first").alias("rows"))


def xml_type(flags: Column) -> Column:
    """Printed type of a node from its combined facts."""

    def has(bit: int) -> Column:
        return (flags.bitwiseAND(F.lit(bit))) != 0

    leaf = (
        F.when(~has(X_TEXT), F.lit("string"))
        .when(~has(X_NOT_INT), F.lit("bigint"))
        .when(~has(X_NOT_NUM), F.lit("double"))
        .when(~has(X_NOT_BOOL), F.lit("boolean"))
        .when(~has(X_NOT_TS), F.lit("timestamp"))
        .otherwise(F.lit("string"))
    )
    base = F.when(has(X_STRUCT), F.lit("struct")).otherwise(leaf)
    return F.when(has(X_LIST), F.concat(F.lit("array<"), base, F.lit(">"))).otherwise(base)


XML_SPARK_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
}


def xml_struct(path_types: dict[str, str]) -> T.StructType:
    """Build a parse schema from collected (dot path -> printed type) rows."""
    children: dict[tuple, list[str]] = {}
    for p in path_types:
        parts = tuple(p.split("."))
        children.setdefault(parts[:-1], []).append(parts[-1])

    def build(node: tuple) -> T.DataType:
        t = path_types[".".join(node)]
        is_list = t.startswith("array<")
        base = t[len("array<"):-1] if is_list else t
        if base == "struct":
            names = sorted(set(children.get(node, [])))
            dtype: T.DataType = T.StructType([T.StructField(n, build(node + (n,))) for n in names])
        else:
            dtype = XML_SPARK_TYPES[base]
        return T.ArrayType(dtype) if is_list else dtype

    top = sorted(set(children.get((), [])))
    return T.StructType([T.StructField(n, build((n,))) for n in top])


def text_leaves(kind: T.DataType) -> T.DataType:
    """The same nesting with every leaf as text."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, text_leaves(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(text_leaves(kind.elementType))
    return T.StringType()
