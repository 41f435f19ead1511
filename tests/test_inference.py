"""Schema inference over JSON and XML text columns, against a plain-Python type merge."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from rxingest.operators import inference, nested
from rxingest.operators.xml import xml_options
from rxingest.plans import feeds, schemas
from rxingest.plans import messages as M


# -- plain-Python JSON type inference: infer a type tree per value and merge trees.

def _infer(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return {k: _infer(x) for k, x in v.items()}
    elem = None
    for x in v:
        elem = _merge(elem, _infer(x))
    return ["list", elem]


def _merge(a, b):
    if a is None:
        return b
    if b is None:
        return a
    if a == b:
        return a
    if isinstance(a, str) and isinstance(b, str) and {a, b} == {"bigint", "double"}:
        return "double"
    if isinstance(a, dict) and isinstance(b, dict):
        return {k: _merge(a.get(k), b.get(k)) for k in {**a, **b}}
    if isinstance(a, list) and isinstance(b, list):
        return ["list", _merge(a[1], b[1])]
    return "string"


def _paths(t, prefix=""):
    out = {}
    for k in sorted(t):
        v = t[k]
        out.update(_node(v, prefix + k))
    return out


def _node(v, path):
    wrap = 0
    while isinstance(v, list):
        wrap += 1
        v = v[1]
    base = "struct" if isinstance(v, dict) else (v or "string")
    out = {path: "array<" * wrap + base + ">" * wrap}
    if isinstance(v, dict):
        out.update(_paths(v, path + "."))
    return out


def _python_schema(lines):
    t = {}
    for line in lines:
        try:
            doc = json.loads(line)
        except ValueError:
            continue
        if isinstance(doc, dict):
            t = _merge(t, _infer(doc))
    return _paths(t)


# Made-up lines for the test.
LINES = [
    '{"a": 1, "b": {"c": 1}, "d": [1, 2], "e": null, "f": [], "g": {"x": 1}, "n:s": "x", "h": [[1], [2.5]]}',
    '{"a": 2.5, "b": [{"c": 2}], "d": [3], "e": null, "f": [], "g": {"x": "t"}, "h": [], "k": true}',
    '{"a": 3, "k": false, "m": {"p": {"q": null}}}',
    "[1, 2]",
    '{"cut": ',
]


def test_json_rules_match_python(spark):
    df = spark.createDataFrame([(x,) for x in LINES], "line string")
    objects = df.where(F.json_object_keys("line").isNotNull())
    found = objects.agg(inference.json_schema_text(F.col("line"))).first()[0]
    got = dict(nested.schema_paths(inference.json_struct(found)))
    assert got == _python_schema(LINES)
    assert got["a"] == "double" and got["b"] == "string" and "b.c" not in got
    assert got["e"] == "string" and got["f"] == "array<string>" and got["h"] == "array<array<double>>"
    assert got["g.x"] == "string" and got["n:s"] == "string" and got["m.p.q"] == "string"


def test_side_feed_schemas_match_python(spark, odd_tables):
    got = {(r.feed, r.path): r.type for r in feeds.infer_json_schema(spark, odd_tables).collect()}
    lines = spark.read.parquet(f"{odd_tables}/json_drops.parquet").collect()
    by_feed = {}
    for r in lines:
        by_feed.setdefault(r.source_file.split("/")[-1].split(".")[0], []).append(r.line)
    want = {(f, p): t for f, ls in by_feed.items() for p, t in _python_schema(ls).items()}
    assert got == want


# Made-up messages for the test.
DOCS = [
    '<r xmlns:ns2="urn:x"><h><v>2.0.1</v><n>0012</n><t>2023-09-01T10:00:00</t></h>'
    '<e><id s="A">1</id><id>2</id><p><q>1.5</q><b>true</b></p></e></r>',
    '<r><h><v>x</v><n>-3</n><t>2023-09-01T10:00:00</t></h><e><id>3</id><p><q>2</q><b>false</b></p>'
    '<p><q/></p></e><e/></r>',
]


def test_xml_rules(spark):
    kind = (
        "h struct<v string, n string, t string>, "
        "e array<struct<id array<struct<_VALUE string, _s string>>, p array<struct<q string, b string>>>>"
    )
    df = spark.createDataFrame([(x,) for x in DOCS], "xml string").select(F.from_xml("xml", kind, xml_options()).alias("doc"))
    facts = inference.xml_node_facts(df, [], "doc")
    assert "Python" not in facts._jdf.queryExecution().executedPlan().toString()
    got = {r["node"]: r["t"] for r in facts.select("node", inference.xml_type(F.col("flags")).alias("t")).collect()}
    assert got == {
        "h": "struct", "h.v": "string", "h.n": "bigint", "h.t": "timestamp",
        "e": "array<struct>", "e.id": "array<struct>", "e.id._s": "string", "e.id._VALUE": "bigint",
        "e.p": "array<struct>", "e.p.q": "double", "e.p.b": "boolean",
    }


def test_message_schema_covers_xsd_paths(spark, small_tables):
    inferred = {r.path: r.type for r in schemas.infer_xml_schema(spark, small_tables).collect()}
    xsd = {(r.xsd_name, r.path): r.type for r in schemas.parse_xsd_typed(spark, small_tables).collect()}
    declared = {p for (_, p) in xsd}
    assert set(inferred) <= declared
    assert inferred["unsigned.eventFolder.events.event.dispensedForSamePrescription.product.description.cnk"] == "bigint"
    days = schemas.cumulative_schema_by_day(spark, small_tables)
    last = days.agg(F.max("batch_day")).first()[0]
    assert {r.path: r.type for r in days.where(F.col("batch_day") == last).collect()} == inferred


def _filled(v, path, out):
    if v is None:
        return
    if path:
        out.add(path)
    if isinstance(v, dict):
        for k, x in v.items():
            _filled(x, f"{path}.{k}" if path else k, out)
    elif isinstance(v, list):
        for x in v:
            _filled(x, path, out)


def test_drift_report_matches_python(spark, odd_tables):
    rows = spark.read.parquet(f"{odd_tables}/json_drops.parquet").collect()
    weeks = {}
    for r in rows:
        name = r.source_file.split("/")[-1]
        feed, day = name.split(".")[0], name.split(".")[1]
        weeks.setdefault((feed, "week1" if day <= "20230907" else "week2"), []).append(r.line)
    want = {}
    for (feed, week), lines in weeks.items():
        schema = _python_schema(lines)
        counts = Counter()
        for line in lines:
            try:
                doc = json.loads(line)
            except ValueError:
                continue
            if isinstance(doc, dict):
                found = set()
                _filled(doc, "", found)
                counts.update(found)
        for path, t in schema.items():
            want.setdefault((feed, path), {})[week] = (t, counts[path])
    got = {(r.feed, r.path): r for r in feeds.schema_drift_report(spark, odd_tables).collect()}
    assert set(got) == set(want)
    for key, w in want.items():
        r = got[key]
        t1, n1 = w.get("week1", (None, 0))
        t2, n2 = w.get("week2", (None, 0))
        status = "only_week2" if t1 is None else "only_week1" if t2 is None else "same" if t1 == t2 else "type_changed"
        assert (r.type_week1, r.type_week2, r.rows_week1, r.rows_week2, r.status) == (t1, t2, n1, n2, status)


def _python_xml_schema(docs):
    """Collect every text, child and repeat per path, then type each path by the stated rules."""
    import re
    import xml.etree.ElementTree as ET

    texts, struct, repeated = {}, set(), set()

    def walk(el, path):
        names = [c.tag for c in el]
        for n in set(names):
            if names.count(n) > 1:
                repeated.add(f"{path}.{n}" if path else n)
        if len(el) or el.attrib:
            if path:
                struct.add(path)
            for k, v in el.attrib.items():
                texts.setdefault(f"{path}._{k}", []).append(v.strip())
            if el.attrib and (el.text or "").strip():
                texts.setdefault(f"{path}._VALUE", []).append(el.text.strip())
        elif path:
            texts.setdefault(path, []).append((el.text or "").strip())
        for c in el:
            walk(c, f"{path}.{c.tag}" if path else c.tag)

    for d in docs:
        walk(ET.fromstring(d), "")

    def leaf(values):
        vals = [v for v in values if v]
        if not vals:
            return "string"
        if all(re.fullmatch(r"[+-]?\d+", v) for v in vals):
            return "bigint"
        if all(re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v) for v in vals):
            return "double"
        if all(v in ("true", "false") for v in vals):
            return "boolean"
        if all(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", v) for v in vals):
            return "timestamp"
        return "string"

    out = {}
    for p in set(texts) | struct:
        base = "struct" if p in struct else leaf(texts.get(p, []))
        out[p] = f"array<{base}>" if p in repeated else base
    return out


def test_xml_schema_matches_python(spark, small_tables):
    from rxingest.plans import messages as M

    valid = M.valid_messages(M.validated_envelopes(spark, small_tables, paths=()))
    docs = [r.stripped for r in valid.select("stripped").collect()]
    got = {r.path: r.type for r in schemas.infer_xml_schema(spark, small_tables).collect()}
    assert got == _python_xml_schema(docs)


def test_inferred_schema_load_checks_each_message_once(spark, small_tables, monkeypatch):
    calls, validate = [], M.validate_lines
    monkeypatch.setattr(M, "validate_lines", lambda *args, **more: calls.append(args) or validate(*args, **more))
    assert schemas.ingest_inferred_schema(spark, small_tables).count() > 0
    assert len(calls) == 1
