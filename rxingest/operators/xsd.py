"""Derive Spark schemas from an XSD.

An XSD is configuration, a few kilobytes per message version, so it is read on
the driver with ``xml.etree``.  The result is a small tree of element nodes from
which we build the ``StructType`` handed to ``from_xml`` and the per-path type
listing.  Validation itself stays with Spark (``rowValidationXSDPath``).

Mapping of XSD built-in types (everything else reads as string):
string -> string; int, positiveInteger -> int; boolean -> boolean;
double, decimal -> double; dateTime -> timestamp.
Named simple types resolve through any chain of restrictions.  ``maxOccurs``
above 1 or ``unbounded`` (on the element or an enclosing compositor) makes a
list.  Elements with children, or with attributes, are structs; attributes
become ``_name`` fields and the text beside them ``_VALUE``.
"""

from __future__ import annotations

import itertools
import xml.etree.ElementTree as ET
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

XS = "{http://www.w3.org/2001/XMLSchema}"

# Texts that built-in types allow, outer white space aside.
LEXICAL = {
    "int": r"[+-]?[0-9]+",
    "integer": r"[+-]?[0-9]+",
    "long": r"[+-]?[0-9]+",
    "positiveInteger": r"[+]?0*[1-9][0-9]*",
    "nonNegativeInteger": r"[+]?[0-9]+|-0+",
    "boolean": r"true|false|0|1",
    "decimal": r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)",
    "double": r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|-?INF|NaN",
    "dateTime": (
        r"-?[0-9]{4,}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?"
        r"(Z|[+-][0-9]{2}:[0-9]{2})?"
    ),
}

# XSD built-in type -> our base type name.
BUILTIN_TYPES = {
    "string": "string",
    "int": "int",
    "positiveInteger": "int",
    "boolean": "boolean",
    "double": "double",
    "decimal": "double",
    "dateTime": "timestamp",
}

SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
}

ATTRIBUTE_PREFIX = "_"
VALUE_TAG = "_VALUE"


@dataclass
class Node:
    """One element or attribute of the schema tree."""

    name: str
    base: str | None = None  # leaf type; None for a struct
    repeated: bool = False
    children: list[Node] = field(default_factory=list)
    builtin: str = "string"  # XSD built-in type of the text
    facets: tuple[tuple[str, str], ...] = ()  # what restricts the text further
    required: bool = False
    # Elements follow each other by place; a choice's elements share one.  None: any order.
    place: int | None = None
    choice: bool = False  # one of the elements at this place must occur

    @property
    def is_struct(self) -> bool:
        return self.base is None

    def child(self, name: str) -> Node | None:
        for c in self.children:
            if c.name == name:
                return c
        return None

    def at(self, path: str) -> Node:
        """The element at a dot path below this one."""
        node = self
        for name in path.split("."):
            node = next(c for c in node.children if c.name == name)
        return node


def _local(qname: str | None) -> str | None:
    if qname is None:
        return None
    return qname.split(":", 1)[1] if ":" in qname else qname


def _many(el: ET.Element) -> bool:
    occurs = el.get("maxOccurs", "1")
    return occurs == "unbounded" or int(occurs) > 1


class _Reader:
    def __init__(self, text: str):
        self.root = ET.fromstring(text)
        self.simple = {st.get("name"): st for st in self.root.findall(f"{XS}simpleType")}
        self.complex = {ct.get("name"): ct for ct in self.root.findall(f"{XS}complexType")}
        self.elements = {el.get("name"): el for el in self.root.findall(f"{XS}element")}

    def text_rules(self, type_name: str | None, inline: ET.Element | None = None) -> tuple[str, tuple[tuple[str, str], ...]]:
        """The built-in type behind a named or inline simple type, and all facets on the way to it."""
        facets: list[tuple[str, str]] = []
        name = _local(type_name)
        while inline is not None or name in self.simple:
            restriction = (inline if inline is not None else self.simple[name]).find(f"{XS}restriction")
            if restriction is None:  # a list or union: any text
                return "string", ()
            found = [(f.tag.rsplit("}", 1)[-1], f.get("value")) for f in restriction if f.get("value") is not None]
            facets += found
            name, inline = _local(restriction.get("base")), restriction.find(f"{XS}simpleType")
        return name or "string", tuple(facets)

    def simple_base(self, type_name: str | None, seen: frozenset = frozenset()) -> str:
        name = _local(type_name)
        if name is None:
            return "string"
        if name in self.simple and name not in seen:
            st = self.simple[name]
            restriction = st.find(f"{XS}restriction")
            if restriction is not None:
                inner = restriction.find(f"{XS}simpleType")
                if restriction.get("base") is None and inner is not None:
                    return self._inline_simple(inner, seen | {name})
                return self.simple_base(restriction.get("base"), seen | {name})
            return "string"
        return BUILTIN_TYPES.get(name, "string")

    def _inline_simple(self, st: ET.Element, seen: frozenset = frozenset()) -> str:
        restriction = st.find(f"{XS}restriction")
        if restriction is not None:
            return self.simple_base(restriction.get("base"), seen)
        return "string"

    def element(self, el: ET.Element, repeated_scope: bool) -> Node:
        if el.get("ref") is not None:
            target = self.elements[_local(el.get("ref"))]
            node = self.element(target, False)
            node.repeated = repeated_scope or _many(el)
            return node
        name = el.get("name")
        repeated = repeated_scope or _many(el)
        type_name = _local(el.get("type"))
        if type_name is not None:
            if type_name in self.complex:
                node = self.complex_type(self.complex[type_name], name)
            else:
                node = Node(name, self.simple_base(type_name))
                node.builtin, node.facets = self.text_rules(type_name)
        else:
            ct = el.find(f"{XS}complexType")
            st = el.find(f"{XS}simpleType")
            if ct is not None:
                node = self.complex_type(ct, name)
            elif st is not None:
                node = Node(name, self._inline_simple(st))
                node.builtin, node.facets = self.text_rules(None, st)
            else:
                node = Node(name, "string")
        node.repeated = repeated
        return node

    def _particles(
        self, group: ET.Element, repeated_scope: bool, optional: bool = False, places: Iterator[int] | None = None
    ) -> list[Node]:
        out: list[Node] = []
        scope = repeated_scope or _many(group)
        optional = optional or group.get("minOccurs") == "0"
        choice = group.tag == f"{XS}choice"
        places = places or itertools.count()
        # One place for all elements of a choice; none where groups repeat or come in any order.
        shared = next(places) if choice else None
        for part in group:
            if part.tag == f"{XS}element":
                node = self.element(part, scope)
                least = not optional and part.get("minOccurs", "1") != "0"
                node.required, node.choice = least and not choice, least and choice
                node.place = None if scope or group.tag == f"{XS}all" else shared if choice else next(places)
                out.append(node)
            elif part.tag in (f"{XS}sequence", f"{XS}choice", f"{XS}all"):
                nested = self._particles(part, scope, optional or choice, places)
                for node in nested if choice else ():
                    node.place = None
                out.extend(nested)
        return out

    def _attributes(self, holder: ET.Element) -> list[Node]:
        return [
            Node(ATTRIBUTE_PREFIX + a.get("name"), self.simple_base(a.get("type")))
            for a in holder.findall(f"{XS}attribute")
            if a.get("name") is not None
        ]

    def complex_type(self, ct: ET.Element, name: str) -> Node:
        node = Node(name)
        simple = ct.find(f"{XS}simpleContent")
        complex_content = ct.find(f"{XS}complexContent")
        if simple is not None:
            ext = simple.find(f"{XS}extension")
            if ext is None:
                ext = simple.find(f"{XS}restriction")
            builtin, facets = self.text_rules(ext.get("base"))
            node.children.append(Node(VALUE_TAG, self.simple_base(ext.get("base")), builtin=builtin, facets=facets))
            node.children.extend(self._attributes(ext))
            return node
        if complex_content is not None:
            ext = complex_content.find(f"{XS}extension")
            if ext is not None:
                base = _local(ext.get("base"))
                if base in self.complex:
                    node.children.extend(self.complex_type(self.complex[base], name).children)
                node.children.extend(self._particles(ext, False))
                node.children.extend(self._attributes(ext))
            return node
        for part in ct:
            if part.tag in (f"{XS}sequence", f"{XS}choice", f"{XS}all"):
                node.children.extend(self._particles(part, False))
        node.children.extend(self._attributes(ct))
        return node

    def root_node(self) -> Node:
        top = next(iter(self.elements.values()))
        return self.element(top, False)


def xsd_tree(xsd_text: str, overrides: Mapping[str, str] | None = None) -> Node:
    """The root element of an XSD as a node tree; ``overrides`` force leaf types by name."""
    root = _Reader(xsd_text).root_node()
    if overrides:
        _apply_overrides(root, overrides)
    return root


def _apply_overrides(node: Node, overrides: Mapping[str, str]) -> None:
    for c in node.children:
        if c.name in overrides and not c.is_struct:
            c.base = overrides[c.name]
        _apply_overrides(c, overrides)


def node_type_name(node: Node) -> str:
    inner = "struct" if node.is_struct else node.base
    return f"array<{inner}>" if node.repeated else inner


def tree_paths(root: Node) -> list[tuple[str, str]]:
    """(dot path below the root, printed type) for every element and attribute."""
    out: list[tuple[str, str]] = []

    def walk(node: Node, prefix: str) -> None:
        for c in node.children:
            path = f"{prefix}{c.name}"
            out.append((path, node_type_name(c)))
            if c.is_struct:
                walk(c, path + ".")

    walk(root, "")
    return out


def tree_struct(root: Node, leaves_as_text: bool = False) -> T.StructType:
    """Spark schema of the root's content; with ``leaves_as_text`` every leaf is a string."""

    def dtype(node: Node) -> T.DataType:
        if node.is_struct:
            t: T.DataType = T.StructType([T.StructField(c.name, dtype(c)) for c in node.children])
        else:
            t = T.StringType() if leaves_as_text else SPARK_TYPES[node.base]
        return T.ArrayType(t) if node.repeated else t

    return T.StructType([T.StructField(c.name, dtype(c)) for c in root.children])


def path_types(root: Node) -> dict[str, str]:
    return dict(tree_paths(root))


def pruned(node: Node, paths: Iterable[str]) -> Node:
    """``node`` with only the elements on the given dot paths below it, and all that is inside the last of each."""
    rest: dict[str, list[str]] = {}
    for path in paths:
        name, _, more = path.partition(".")
        rest.setdefault(name, []).append(more)
    kept = [c if "" in rest[c.name] else pruned(c, rest[c.name]) for c in node.children if c.name in rest]
    return replace(node, children=kept)
