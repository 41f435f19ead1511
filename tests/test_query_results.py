"""Rows of the message steps, written tables and feed copies against plain-Python rules."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

import brute_force as B
from rxingest.plans import batch, feeds, reports, schemas, steps

PATIENT = ("patient", "patientBirthYear", "patientGender", "patientPostcode")


@pytest.fixture(scope="module")
def messages(judged):
    """(envelope, header, events, products) of every valid message."""
    out = []
    for _, line, outcome in judged:
        if outcome == "valid":
            root, products = B.products(B.strip(B.status(line)[1]))
            events = root.findall("unsigned/eventFolder/events/event")
            out.append((B.envelope(line), root.find("unsigned/header"), events, products))
    return out


@pytest.fixture(scope="module")
def winners(judged):
    return B.winners(judged)


def _key(r):
    return (r.messageID, r.sessionID, r.dispensationGUID)


def test_stripped_text(spark, odd_tables, judged):
    want = Counter((B.sha(line), B.strip(B.status(line)[1])) for _, line, _ in judged if B.status(line)[0] == "ok")
    assert Counter((r.line_sha256, r.stripped) for r in steps.strip_namespace_prefixes(spark, odd_tables).collect()) == want


def test_ids_of_rejected_messages(spark, odd_tables, judged):
    want = Counter()
    for source_file, line, outcome in judged:
        text = B.strip(B.status(line)[1]) if outcome == "invalid_xml" else ""
        if "</messageID>" in text:
            want[source_file.split("/")[-2], text.split("<messageID>")[1].split("</messageID>")[0].strip()] += 1
    got = steps.quarantined_message_ids(spark, odd_tables).collect()
    assert {(f"{r.batch_day:%Y%m%d}", r.messageID): r.envelopes for r in got} == dict(want) and got


def test_product_codes_stay_text(spark, odd_tables, messages):
    want = Counter()
    for _, head, _, products in messages:
        for _, _, _, p, _ in products:
            intended = [x.text for x in p.findall(".//compound/medicinalproduct/intendedProduct")]
            want[head.findtext("messageID"), p.findtext("dispensationGUID"), p.findtext("description/cnk"),
                 str(intended or None)] += 1
    got = steps.parse_with_overrides(spark, odd_tables).collect()
    assert Counter((r.messageID, r.dispensationGUID, r.cnk, str(r.intended_products)) for r in got) == want


def test_one_row_per_event(spark, odd_tables, messages):
    want, wrapped = Counter(), Counter()
    for doc, head, events, _ in messages:
        for e in events:
            want[doc.get("operation"), head.findtext("messageID"), e.findtext("id"),
                 e.findtext("PharmacyID/nihiiPharmacyNumber")] += 1
            wrappers = e.findall("dispensedWithoutPrescription")
            if wrappers:
                wrapped[head.findtext("messageID"), e.findtext("id"), len(wrappers),
                        sum(len(w.findall("product")) for w in wrappers)] += 1
    got = steps.project_nested_keys(spark, odd_tables).collect()
    assert Counter((r.operation, r.messageID, r.sessionID, r.nihiiPharmacyNumber) for r in got) == want
    assert Counter(map(tuple, steps.messages_with_unprescribed_branch(spark, odd_tables).collect())) == wrapped


def test_recipe_signatures(spark, odd_tables, winners):
    want = {k: (len(p.findall("description/magistralPreparation/compound")), B.signature(p))
            for k, (p, _, _) in winners.items()}
    got = steps.compound_signature(spark, odd_tables).collect()
    assert {_key(r): (r.compounds, r.compoundsID) for r in got} == want and len(got) == len(want)


def test_message_and_patient_tables(spark, odd_tables, judged, messages):
    want = {k: (r["pharmacy"], r["prescribed"], r["operation"], r["day"])
            for k, r in B.dedup(B.dispense_rows(judged)).items()}
    for table in (batch.table_messages(spark, odd_tables), batch.sink_parquet_query(spark, odd_tables)):
        got = table.collect()
        assert len(got) == len(want)
        assert {_key(r): (r.nihiiPharmacyNumber, r.dispensedWithPrescription, r.operation, f"{r.batch_day:%Y%m%d}")
                for r in got} == want
    patients = {tuple(doc.get(c) for c in PATIENT) for doc, _, _, products in messages if products}
    rows = batch.table_patient(spark, odd_tables).collect()
    assert {tuple(r[c] for c in PATIENT) for r in rows} == patients and len(rows) == len(patients)
    for r in rows:
        assert r.patientConcat == "||".join(str(r[c]) for c in PATIENT if r[c] is not None)


def test_event_lists_on_each_dispense(spark, odd_tables, winners):
    metadata, problems = {}, {}
    for key, (_, _, event) in winners.items():
        holder = event.find("metaDataList")
        metadata[key] = None if holder is None else [
            (m.findtext("key"), m.findtext("value")) for m in holder.findall("metaData")]
        holder = event.find("pharmaceuticalCareActivities")
        problems[key] = None if holder is None else [
            tuple(B.texts(p, t) for t in ("cause", "intervention", "result")) for p in holder.findall("drugRelatedProblem")]
    got = batch.table_metadata(spark, odd_tables).collect()
    assert {_key(r): r.metaData and [(m.key, m.value) for m in r.metaData] for r in got} == metadata
    got = batch.table_care_activities(spark, odd_tables).collect()
    assert {_key(r): r.drugRelatedProblem and [(p.cause, p.intervention, p.result) for p in r.drugRelatedProblem]
            for r in got} == problems


def test_patients_with_conflicting_attributes(spark, odd_tables, messages):
    seen = defaultdict(list)
    for doc, _, _, _ in messages:
        if doc.get("patient") is not None:
            seen[doc["patient"]].append(tuple(doc.get(c) for c in PATIENT[1:]))
    want = {p: (len(set(t)), len(t)) for p, t in seen.items() if len(set(t)) > 1}
    got = reports.patient_attribute_conflicts(spark, odd_tables).collect()
    assert {r.patient: (r.tuples, r.envelopes) for r in got} == want and got


def test_branch_drift_counts_products(spark, odd_tables, messages):
    filled = {True: Counter(), False: Counter()}

    def walk(el, path, found):
        for child in el:
            found.add((*path, child.tag))
            walk(child, (*path, child.tag), found)

    for _, _, _, products in messages:
        for _, prescribed, _, p, _ in products:
            found = set()
            walk(p, (), found)
            filled[prescribed].update(".".join(f) for f in found)
    got = {r.path: r for r in schemas.branch_schema_drift(spark, odd_tables).collect()}
    assert set(got) == {*filled[True], *filled[False]}
    for path, r in got.items():
        assert (r.rows_prescribed, r.rows_unprescribed) == (filled[True][path], filled[False][path])
        assert (r.type_prescribed is None, r.type_unprescribed is None) == (
            path not in filled[True], path not in filled[False])


def _feed_lines(spark, tables):
    out = defaultdict(list)
    for r in spark.read.parquet(f"{tables}/json_drops.parquet").collect():
        try:
            doc = json.loads(r.line)
        except ValueError:
            doc = None
        out[r.source_file.split("/")[-1].split(".")[0]].append(doc if isinstance(doc, dict) else None)
    return out


def test_feeds_are_copied_whole(spark, odd_tables):
    want = {}
    for feed, docs in _feed_lines(spark, odd_tables).items():
        bad = docs.count(None)
        columns = {k for d in docs if d for k in d} | ({"_corrupt_record"} if bad else set())
        want[feed] = (len(docs), bad, sorted(columns))
    got = feeds.ingest_json_files(spark, odd_tables).collect()
    assert {r.output: (r.rows, r.malformed, r.columns) for r in got} == want


def test_directory_is_flattened_line_by_line(spark, odd_tables):
    docs = [d for d in _feed_lines(spark, odd_tables)["prescriber_directory"] if d]
    want = Counter()
    for d in docs:
        name = d.get("name") or {}
        want[str((None if d.get("id") is None else str(d["id"]), d.get("type"), name.get("given"), name.get("family"),
                  d.get("specialities")))] += 1
    assert Counter(str(tuple(r)) for r in feeds.flatten_structs(spark, odd_tables).collect()) == want
    all_paths = {(r.feed, r.path, r.type) for r in feeds.infer_json_schema(spark, odd_tables).collect()}
    kept = {tuple(r) for r in feeds.drop_namespaced_fields(spark, odd_tables).collect()}
    assert kept == {p for p in all_paths if ":" not in p[1]} and kept != all_paths


def test_prescribers_with_their_directory_entry(spark, odd_tables):
    activity = {r.prescriber_id: r.dispenses for r in reports.prescriber_activity(spark, odd_tables).collect()}
    known = defaultdict(set)
    for d in _feed_lines(spark, odd_tables)["prescriber_directory"]:
        if d and d.get("id") is not None:
            known[str(d["id"])].add((d.get("name") or {}).get("family"))
    got = feeds.prescriber_directory_activity(spark, odd_tables).collect()
    assert {r.prescriber_id: r.dispenses for r in got} == activity and len(got) == len(activity)
    assert all(r.family in known.get(r.prescriber_id, {None}) for r in got)
