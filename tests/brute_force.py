"""Plain-Python versions of the ingest rules, used to check the Spark plans on small tables."""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
import xml.etree.ElementTree as ET

V1 = {"2.0.1", "2.0.2", "2.0.3", "2.0.4", "2.0.5"}
FIELDS = ("smc", "operation", "patient", "patientGender", "patientBirthYear", "patientPostcode")


def envelope(line: str):
    try:
        doc = json.loads(line)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def status(line: str) -> tuple[str, str | None]:
    doc = envelope(line)
    if doc is None:
        return "bad_envelope", None
    smc = doc.get("smc")
    if smc is not None and not isinstance(smc, str):
        smc = json.dumps(smc)
    if smc is None or smc.strip() == "":
        return "missing_payload", None
    if not re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", smc) or len(smc) % 4:
        return "bad_encoding", None
    try:
        text = base64.b64decode(smc, validate=True).decode("utf-8")
    except (binascii.Error, UnicodeDecodeError):
        return "bad_encoding", None
    return "ok", text


def strip(xml: str) -> str:
    return re.sub(r"<(/?)(?:ns2|ns3|ns4):", r"<\1", xml)


def version(stripped: str) -> str:
    m = re.search(r"<version>(.*?)</version>", stripped, re.S)
    return m.group(1).strip() if m else ""


def sha(line: str) -> str:
    return hashlib.sha256(line.encode("utf-8")).hexdigest()


def products(stripped: str):
    """(event, prescribed, position, product element, group element): all prescription
    groups of the message first (event by event), then all no-prescription wrappers."""
    root = ET.fromstring(stripped)
    out = []
    pos = 0
    events = root.findall("unsigned/eventFolder/events/event")
    for branch, presc in (("dispensedForSamePrescription", True), ("dispensedWithoutPrescription", False)):
        for ev in events:
            for g in ev.findall(branch):
                for p in g.findall("product"):
                    pos += 1
                    out.append((ev, presc, pos, p, g))
    return root, out


def dispense_rows(lines_with_outcome):
    """Rows (key, created, operation, position, pharmacy, prescribed, cnk, quantity, day) of valid envelopes."""
    rows = []
    for source_file, line, outcome in lines_with_outcome:
        if outcome != "valid":
            continue
        _, text = status(line)
        s = strip(text)
        doc = envelope(line)
        root, items = products(s)
        h = root.find("unsigned/header")
        for ev, presc, pos, p, g in items:
            guid = p.findtext("dispensationGUID")
            rows.append({
                "key": (h.findtext("messageID"), ev.findtext("id"), guid),
                "created": h.findtext("messageCreateDate").strip(),
                "operation": doc.get("operation"),
                "position": pos,
                "source_file": source_file,
                "sha": sha(line),
                "pharmacy": ev.findtext("PharmacyID/nihiiPharmacyNumber"),
                "prescribed": presc,
                "cnk": p.findtext("description/cnk"),
                "quantity": int(p.findtext("dispensation/quantity").strip()),
                "day": re.search(r"(\d{8})/[^/]*$", source_file).group(1),
            })
    return rows


def dedup(rows):
    best = {}
    for r in rows:
        order = (r["created"], (r["operation"] is not None, r["operation"] or ""), -r["position"],
                 r["source_file"], r["sha"])
        if r["key"] not in best or order > best[r["key"]][0]:
            best[r["key"]] = (order, r)
    return {k: v[1] for k, v in best.items()}


def winners(lines_with_outcome):
    """Winning (product element, group element or None, event element) per dispense key, by the dedup rule."""
    best = {}
    for source_file, line, outcome in lines_with_outcome:
        if outcome != "valid":
            continue
        _, text = status(line)
        root, items = products(strip(text))
        h = root.find("unsigned/header")
        op = envelope(line).get("operation")
        for ev, presc, pos, p, g in items:
            key = (h.findtext("messageID"), ev.findtext("id"), p.findtext("dispensationGUID"))
            order = (h.findtext("messageCreateDate").strip(), (op is not None, op or ""), -pos, source_file, sha(line))
            if key not in best or order > best[key][0]:
                best[key] = (order, p, g if presc else None, ev)
    return {k: (p, g, ev) for k, (_, p, g, ev) in best.items()}


def signature(p) -> str:
    parts = []
    for c in p.findall("description/magistralPreparation/compound"):
        code = c.findtext("substance/substancecode") or c.findtext("medicinalproduct/intendedProduct")
        dec = c.findtext("quantity/decimal")
        q = repr(float(dec)) if dec is not None else None
        parts.append((int(c.findtext("order")), "|".join(x for x in (code, q, c.findtext("quantity/unit")) if x is not None)))
    return "||".join(k for _, k in sorted(parts))


def texts(el, tag):
    found = [x.text or "" for x in el.findall(tag)] if el is not None else []
    return found or None
