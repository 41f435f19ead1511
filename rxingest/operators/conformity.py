"""Where an XML message departs from its XSD.

Spark's validation only says that a message fails.  For those few messages this module
walks the document along the XSD's elements and names what is wrong: an element that is
not declared in its parent, a required one that is missing, or a text outside its type.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections import Counter
from collections.abc import Iterator, Mapping
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from rxingest.operators.xsd import ATTRIBUTE_PREFIX, LEXICAL, VALUE_TAG, Node

UNEXPECTED, MISSING, BAD_VALUE, OTHER = "unexpected", "missing", "bad_value", "other"
_RANGES = {"int": 1 << 31, "long": 1 << 63}
_BOUNDS = {
    "minInclusive": lambda value, bound: value >= bound, "maxInclusive": lambda value, bound: value <= bound,
    "minExclusive": lambda value, bound: value > bound, "maxExclusive": lambda value, bound: value < bound,
}


def fits(text: str, node: Node) -> bool:
    """Whether ``text`` is of the XSD type of ``node``, facets included."""
    if node.builtin != "string":
        text = " ".join(text.split())
    if node.builtin in LEXICAL and not re.fullmatch(LEXICAL[node.builtin], text):
        return False
    size = _RANGES.get(node.builtin)
    if size and not -size <= int(text) < size:
        return False
    options = [value for name, value in node.facets if name == "enumeration"]
    if options and text not in options:
        return False
    for name, value in node.facets:
        if name == "pattern" and not re.fullmatch(value, text):
            return False
        if name in _BOUNDS and not _BOUNDS[name](Decimal(text), Decimal(value)):
            return False
        if name in ("minLength", "length") and len(text) < int(value):
            return False
        if name in ("maxLength", "length") and len(text) > int(value):
            return False
    return True


def faults(element: ET.Element, node: Node) -> Iterator[tuple[str | None, str]]:
    """(parent.element, fault) of everything inside ``element`` that ``node`` does not allow.

    What is inside an undeclared element is not looked at.  A violation of another kind,
    such as a wrong order, has no element.
    """
    declared = {c.name: c for c in node.children}
    seen: Counter[str] = Counter()
    last = -1
    for child in element:
        name = child.tag.rsplit("}", 1)[-1]
        inner = declared.get(name)
        if inner is None:
            yield f"{node.name}.{name}", UNEXPECTED
            continue
        seen[name] += 1
        if inner.place is not None:
            if inner.place < last:
                yield None, OTHER
            last = inner.place
        value = inner if not inner.is_struct else inner.child(VALUE_TAG)
        if value is not None and not fits(child.text or "", value):
            yield f"{node.name}.{name}", BAD_VALUE
        if value is None and (child.text or "").strip():
            yield None, OTHER
        if any(ATTRIBUTE_PREFIX + a not in {c.name for c in inner.children} for a in child.attrib if "}" not in a):
            yield None, OTHER
        yield from faults(child, inner)
    for name, inner in declared.items():
        if inner.required and not seen[name]:
            yield f"{node.name}.{name}", MISSING
        if seen[name] > 1 and not inner.repeated:
            yield None, OTHER
    for place in {c.place for c in node.children if c.choice}:
        if sum(seen[c.name] > 0 for c in node.children if c.place == place) != 1:
            yield None, OTHER


def single_fault(text: str, root: Node) -> tuple[str | None, str]:
    """The one element and fault that all faults of a message share, or no element and ``other``."""
    try:
        document = ET.fromstring(text)
    except ET.ParseError:
        return None, OTHER
    if document.tag.rsplit("}", 1)[-1] != root.name:
        return None, OTHER
    found = set(faults(document, root))
    return found.pop() if len(found) == 1 else (None, OTHER)


def fault_of(text: Column, xsd_name: Column, roots: Mapping[str, Node]) -> Column:
    """A struct of ``element`` and ``fault`` for a message that failed the XSD named by ``xsd_name``."""

    @F.pandas_udf("element string, fault string")
    def find(texts: pd.Series, names: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([single_fault(t, roots[n]) for t, n in zip(texts, names)], columns=["element", "fault"])

    return find(text, xsd_name)
