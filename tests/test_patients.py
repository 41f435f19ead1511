"""Patient reports, prescriptions, research extract and erasure against plain-Python rules."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import brute_force as B
import pytest
from pyspark.sql import functions as F

from rxingest.functions import payload as P
from rxingest.plans import batch, patients, profile, reports, steps
from rxingest.plans import messages as M
from rxingest.sources import sinks

KEY = list(profile.DISPENSE_KEY)


def test_medication_overview(spark, odd_tables):
    who = {tuple(r[k] for k in KEY): (r.patient, r.prescriber_id) for r in steps.dedup_dispenses(spark, odd_tables).collect()}
    groups = defaultdict(list)
    for r in batch.table_product(spark, odd_tables).collect():
        if r.patient is not None:
            groups[r.patient, r.cnk, r.compoundsID].append(r)
    rows = patients.medication_overview(spark, odd_tables).collect()
    assert {(r.patient, r.cnk, r.compoundsID) for r in rows} == set(groups) and len(rows) == len(groups)
    order = lambda r: [(x is not None, x) for x in (r.sessionDateTime, r.messageCreateDate, *(r[k] for k in KEY))]
    for r in rows:
        own = groups[r.patient, r.cnk, r.compoundsID]
        last = max(own, key=order)
        assert (r.dispenses, r.packs) == (len(own), sum(x.quantity for x in own))
        assert (r.first_session, r.last_session) == (min(x.sessionDateTime for x in own), last.sessionDateTime)
        assert all(r[c] == last[c] for c in ("name", "site", "dayperiod", "instruction_text", "nihiiPharmacyNumber"))
        assert (r.patient, r.prescriber_id) == who[tuple(last[k] for k in KEY)]


def test_repeats_elsewhere(spark):
    draw = random.Random(3)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (i, draw.choice(["a", "b", None]), draw.choice("xy"), "", draw.choice("pqr"), start + dt.timedelta(hours=12 * draw.randrange(120)), draw.randrange(1, 4))
        for i in range(300)
    ]
    columns = "id int, patient string, cnk string, compoundsID string, nihiiPharmacyNumber string, sessionDateTime timestamp, quantity int"
    found = patients.repeats_elsewhere(spark.createDataFrame(rows, columns)).select(
        "id", "other_pharmacies", "earlier_packs", F.unix_seconds("last_elsewhere")
    ).collect()
    want = set()
    for i, patient, cnk, _, pharmacy, at, _ in rows:
        near = [r for r in rows if patient and r[1:3] == (patient, cnk) and r[4] != pharmacy and dt.timedelta(0) < at - r[5] <= dt.timedelta(days=7)]
        if near:
            want.add((i, len({r[4] for r in near}), sum(r[6] for r in near), int(max(r[5] for r in near).timestamp())))
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 50


def test_prescriptions(spark, odd_tables, judged):
    best: dict = {}
    for _, line, outcome in judged:
        if outcome != P.VALID:
            continue
        root, doc = B.products(B.strip(B.status(line)[1]))[0], B.envelope(line)
        head, events = root.find("unsigned/header"), root.findall("unsigned/eventFolder/events/event")
        for session in {e.findtext("id") for e in events}:
            order = (head.findtext("messageCreateDate").strip(), doc.get("operation") is not None, doc.get("operation") or "", line.encode())
            groups = [(e, g) for e in events if e.findtext("id") == session for g in e.findall(profile.PRESCRIBED_BRANCH)]
            key = head.findtext("messageID"), session
            if key not in best or order > best[key][0]:
                best[key] = order, doc.get("patient"), groups
    want = Counter()
    for (message, session), (_, patient, groups) in best.items():
        for no, (event, group) in enumerate(groups, 1):
            made = group.findall("product")
            want[
                message, session, no, event.findtext("PharmacyID/nihiiPharmacyNumber"), patient,
                tuple(p.findtext("description/cnk") for p in made), sum(int(p.findtext("dispensation/quantity")) for p in made),
                sum(p.find("description/magistralPreparation/compound") is not None for p in made),
            ] += 1
    rows = batch.table_prescriptions(spark, odd_tables).collect()
    assert Counter(
        (r.messageID, r.sessionID, r.prescription_no, r.nihiiPharmacyNumber, r.patient, tuple(r.products), r.packs, r.magistral) for r in rows
    ) == want
    known = {r.prescriber_id for r in steps.dispenses_prescribed(spark, odd_tables).collect()}
    assert {r.prescriber_id for r in rows} <= known and all(r.sessionDateTime for r in rows)


def test_prescriber_problem_rates(spark, odd_tables):
    who = {tuple(r[k] for k in KEY): r.prescriber_id for r in steps.dedup_dispenses(spark, odd_tables).collect()}
    problems = defaultdict(list)
    for r in batch.table_product_care(spark, odd_tables).where("problem_no IS NOT NULL").collect():
        problems[who[tuple(r[k] for k in KEY)]].append(r)
    counts = Counter(p for p in who.values() if p is not None)
    rows = reports.prescriber_problem_rates(spark, odd_tables).collect()
    assert {r.prescriber_id: r.dispenses for r in rows} == counts and len(rows) == len(counts)
    for r in rows:
        own = problems[r.prescriber_id]
        assert (r.problems, r.with_intervention) == (len(own), sum(bool(p.intervention) for p in own))
        assert r.with_problem == len({tuple(p[k] for k in KEY) for p in own}) and r.share == r.with_problem / r.dispenses
        assert r.causes == sorted({c for p in own for c in p.cause or []}, key=str.encode)
    assert any(r.causes for r in rows)


@pytest.mark.parametrize("k", [1, 5, 40])
def test_research_extract(spark, odd_tables, k):
    rows = patients.research_extract(spark, odd_tables, k).collect()
    given = steps.dedup_dispenses(spark, odd_tables).where("patient IS NOT NULL").collect()
    left = {r.patient: (r.patientBirthYear, r.patientGender, r.patientPostcode) for r in batch.patient_master(spark, odd_tables).collect()}
    left = {p: v for p, v in left.items() if p in {r.patient for r in given}}
    dispenses, want = Counter(r.patient for r in given), Counter()
    for level in (1, 2, 3, 4):
        shown = {
            p: (None,) * 3 if level == 4 else (y and y // 10 * 10, g, None if level == 3 or c is None else c[: 3 - level]) for p, (y, g, c) in left.items()
        }
        sharing = Counter(shown.values())
        for p in [p for p in left if sharing[shown[p]] >= k]:
            want[(level, *shown[p], dispenses[p])] += 1
            del left[p]
    people = Counter((r.person, r.level, r.birth_decade, r.gender, r.postcode_area) for r in rows)
    assert Counter((*who[1:], n) for who, n in people.items()) == want
    assert len({who[0] for who in people}) == len(people)
    assert not {r.person for r in rows} & set(dispenses)


def test_erasure(spark, odd_tables, tmp_path):
    lines = spark.read.parquet(f"{odd_tables}/envelopes.parquet")
    gone = patients.most_frequent_patients(lines, 3)
    broken = lines.limit(1).withColumn("line", F.lit(f'{{"patient": "{gone[0]}", "smc": '))  # cut off, made up for the test
    tables = str(tmp_path / "tables")
    sinks.sink_parquet(lines.union(broken), f"{tables}/envelopes.parquet")
    sinks.sink_parquet(spark.read.parquet(f"{odd_tables}/xsd_files.parquet"), f"{tables}/xsd_files.parquet")
    first = patients.erase_patients(spark, tables, gone, str(tmp_path / "out")).collect()
    counts = {r.output: (r.rows_before, r.rows_after) for r in first}
    theirs = sum((B.envelope(r.line) or {}).get("patient") in gone for r in lines.collect())
    assert counts["landed"] == (lines.count() + 1, lines.count() - theirs) and theirs > 0
    assert counts[batch.MESSAGES][0] > counts[batch.MESSAGES][1] > 0
    kept = spark.read.parquet(str(tmp_path / "out" / "landed"))
    assert not any(name in r.line for r in kept.collect() for name in gone)
    assert patients.without_patients(kept, gone).count() == kept.count()
    left = spark.read.parquet(str(tmp_path / "out" / batch.PATIENT))
    assert left.where(F.col("patient").isin(gone)).count() == 0


def test_erasure_parses_each_line_once(spark, odd_tables, tmp_path, monkeypatch):
    calls, validate = [], M.validate_lines
    monkeypatch.setattr(M, "validate_lines", lambda *args, **more: calls.append(args) or validate(*args, **more))
    tables = str(tmp_path / "tables")
    sinks.sink_parquet(spark.read.parquet(f"{odd_tables}/envelopes.parquet").limit(50), f"{tables}/envelopes.parquet")
    sinks.sink_parquet(spark.read.parquet(f"{odd_tables}/xsd_files.parquet"), f"{tables}/xsd_files.parquet")
    assert patients.erase_patients(spark, tables).where("output = 'landed'").first().rows_before == 50
    assert len(calls) == 1
