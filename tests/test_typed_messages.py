"""Typed loading and fault search against plain-Python rules over the same messages."""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET

import brute_force as B
import pytest
from pyspark.sql import functions as F

from rxingest.operators import conformity
from rxingest.operators.xsd import xsd_tree
from rxingest.plans import deliveries, steps

DECIMAL = r"[+-]?(\d+(\.\d*)?|\.\d+)"


def instant(element, name: str, misfits: list):
    text = text_of(element, name)
    if text is None:
        return None
    try:
        found = dt.datetime.fromisoformat(text.strip())
        return found.astimezone(dt.timezone.utc).replace(tzinfo=None) if found.tzinfo else found
    except ValueError:
        misfits.append((name, text))
        return None


def text_of(element, path: str) -> str | None:
    found = None if element is None else element.find(path)
    return None if found is None else found.text or ""


def plain_rows(stripped: str):
    root = ET.fromstring(stripped)
    header = root.find("unsigned/header")
    events = root.findall("unsigned/eventFolder/events/event") or [None]
    number = 0
    for event in events:
        products = [] if event is None else [
            p for branch in ("dispensedForSamePrescription", "dispensedWithoutPrescription") for g in event.findall(branch) for p in g.findall("product")
        ]
        for product in products or [None]:
            misfits: list = []
            created = instant(header, "messageCreateDate", misfits)
            session = instant(event, "sessionDateTime", misfits)
            amounts = None
            for compound in [] if product is None else product.findall("description/magistralPreparation/compound"):
                value = text_of(compound, "quantity/decimal")
                fits = value is not None and re.fullmatch(DECIMAL, value.strip())
                amounts = (amounts or []) + [float(value) if fits else None]
                if value is not None and not fits:
                    misfits.append(("decimal", value))
            packs = text_of(product, "dispensation/quantity")
            fits = packs is not None and re.fullmatch(r"\+?\d+", packs.strip()) and 0 < int(packs) < 2**31
            if packs is not None and not fits:
                misfits.append(("quantity", packs))
            number += product is not None
            yield (
                text_of(header, "messageID"), created, text_of(event, "id"), session, None if product is None else number,
                text_of(product, "description/cnk"), int(packs) if fits else None, None if amounts is None else tuple(amounts), tuple(misfits),
            )


# A made-up schema and made-up documents for it.
XSD = """<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema">
<xs:simpleType name="code"><xs:restriction base="xs:string"><xs:pattern value="[0-9]{3}"/></xs:restriction></xs:simpleType>
<xs:element name="r"><xs:complexType><xs:sequence>
  <xs:element name="c" type="code"/>
  <xs:element name="n" type="xs:positiveInteger" minOccurs="0" maxOccurs="unbounded"/>
  <xs:element name="b" minOccurs="0"><xs:complexType><xs:choice><xs:element name="x" type="xs:int"/><xs:element name="y" type="xs:dateTime"/></xs:choice></xs:complexType></xs:element>
</xs:sequence></xs:complexType></xs:element></xs:schema>"""


@pytest.mark.parametrize("text, found", [
    ("<r><c>12</c></r>", ("r.c", "bad_value")),
    ("<r><n>1</n></r>", ("r.c", "missing")),
    ("<r><c>123</c><z><q/></z><z/></r>", ("r.z", "unexpected")),
    ("<r><c>123</c><n>0</n><n> 7 </n><n>-1</n></r>", ("r.n", "bad_value")),
    ("<r><c>123</c><b><x>9999999999</x></b></r>", ("b.x", "bad_value")),
    ("<r><c>123</c><b><y>2024-13-01T00:00:00</y></b></r>", ("b.y", "bad_value")),
    ("<r><c>12</c><n>0</n></r>", (None, "other")),
    ("<r><n>1</n><c>123</c></r>", (None, "other")),
    ("<r><c>123</c><c>123</c></r>", (None, "other")),
    ("<r><c>123</c><b/></r>", (None, "other")),
    ("<r><c>123</c><b><x>1</x><y>2024-01-01T00:00:00Z</y></b></r>", (None, "other")),
    ("<r><c>123</r>", (None, "other")),
    ("<other/>", (None, "other")),
])
def test_single_faults(text, found):
    assert conformity.single_fault(text, xsd_tree(XSD)) == found


def test_fault_counts_add_up_to_the_rejected(spark, small_tables):
    drift = deliveries.quarantine_drift(spark, small_tables)
    counts = steps.outcome_counts(spark, small_tables).where("outcome = 'invalid_xml'")
    per_day = {r.batch_day: r.n for r in drift.groupBy("batch_day").agg(F.sum("envelopes").alias("n")).collect()}
    assert per_day == {r.batch_day: r.envelopes for r in counts.collect()}
