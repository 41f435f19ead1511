"""Follow-up of deliveries, register history and newer reports against plain-Python rules."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import brute_force as B
from rxingest.operators.upsert import read_table
from rxingest.plans import batch, deliveries, feeds, register, reports, steps
from rxingest.plans import messages as M
from rxingest.sources import storage


def _day(source_file):
    return dt.datetime.strptime(source_file.split("/")[-2], "%Y%m%d").date()


def _sender(source_file):
    return source_file.split("/")[-1].split("_")[0]


def test_gaps_are_the_silent_days(spark, odd_tables, judged):
    seen = defaultdict(set)
    for source_file, _, _ in judged:
        seen[_sender(source_file)].add(_day(source_file))
    last = max(d for days in seen.values() for d in days)
    silent = {(s, min(days) + dt.timedelta(n)) for s, days in seen.items()
              for n in range((last - min(days)).days + 1)} - {(s, d) for s, days in seen.items() for d in days}
    covered = Counter()
    gaps = deliveries.delivery_gaps(spark, odd_tables).collect()
    for g in gaps:
        assert g.days == (g.gap_to - g.gap_from).days + 1 and g.ongoing == (g.gap_to == last)
        assert (g.sender, g.gap_from - dt.timedelta(1)) not in silent
        assert (g.sender, g.gap_to + dt.timedelta(1)) not in silent
        covered.update((g.sender, g.gap_from + dt.timedelta(n)) for n in range(g.days))
    assert covered == Counter(silent)


def test_rejected_messages_are_followed_up(spark, odd_tables, judged):
    rejected, delivered = defaultdict(list), defaultdict(list)
    for source_file, line, outcome in judged:
        if outcome not in ("valid", "invalid_xml"):
            continue
        text = B.strip(B.status(line)[1])
        if "</messageID>" in text:
            key = text.split("<messageID>")[1].split("</messageID>")[0].strip()
            (delivered if outcome == "valid" else rejected)[key].append(source_file)
    got = {r.messageID: r for r in deliveries.rejected_message_followup(spark, odd_tables).collect()}
    assert set(got) == set(rejected) and got
    for key, files in rejected.items():
        r, days = got[key], [_day(f) for f in files]
        assert (r.rejected, r.first_rejected, r.last_rejected) == (len(files), min(days), max(days))
        assert r.senders == sorted({_sender(f) for f in files})
        assert r.delivered == (key in delivered)
        assert r.delivered_day == (min(map(_day, delivered[key])) if key in delivered else None)


def test_corrections_list_each_changed_field(spark, odd_tables, judged):
    versions = defaultdict(dict)
    for r in B.dispense_rows(judged):
        order = ((r["operation"] is not None, r["operation"] or ""), -r["position"], r["source_file"], r["sha"])
        known = versions[r["key"]].get(r["created"])
        if known is None or order > known[0]:
            versions[r["key"]][r["created"]] = (order, r)
    want = Counter()
    for key, by_date in versions.items():
        rows = [by_date[d][1] for d in sorted(by_date)]
        for old, new in zip(rows, rows[1:]):
            for field, name in (("nihiiPharmacyNumber", "pharmacy"), ("cnk", "cnk"), ("quantity", "quantity")):
                if old[name] != new[name]:
                    want[(*key, field, str(old[name]), str(new[name]))] += 1
    got = Counter(
        (r.messageID, r.sessionID, r.dispensationGUID, r.field, r.old_value, r.new_value)
        for r in reports.dispense_corrections(spark, odd_tables).collect()
        if r.field in ("nihiiPharmacyNumber", "cnk", "quantity")
    )
    assert got == want and got


def test_patients_are_settled_field_by_field(spark, odd_tables, judged):
    dated, messages = defaultdict(list), defaultdict(set)
    for _, line, outcome in judged:
        doc = B.envelope(line)
        if outcome == "valid" and doc.get("patient") is not None:
            head = B.products(B.strip(B.status(line)[1]))[0].find("unsigned/header")
            dated[doc["patient"]].append((head.findtext("messageCreateDate").strip(), doc))
            messages[doc["patient"]].add(head.findtext("messageID"))
    got = {r.patient: r for r in batch.patient_master(spark, odd_tables).collect()}
    assert set(got) == set(dated)
    for patient, docs in dated.items():
        for field in ("patientGender", "patientPostcode", "patientBirthYear"):
            values = [(created, doc[field]) for created, doc in docs if doc.get(field) is not None]
            assert getattr(got[patient], field) == (max(values)[1] if values else None)
        assert got[patient].messages == len(messages[patient])


def test_product_care_keeps_places_and_texts(spark, odd_tables, judged):
    want = Counter()
    for key, (p, _, _) in B.winners(judged).items():
        for care_no, care in enumerate(p.findall("pharmaceuticalCare"), 1):
            info = B.texts(care, "productInformation")
            problems = care.findall("drugRelatedProblem")
            for problem_no, problem in enumerate(problems, 1) if problems else [(None, None)]:
                lists = [B.texts(problem, t) for t in ("cause", "intervention", "result")]
                want[(*key, care_no, problem_no, str([info, *lists]))] += 1
    got = Counter(
        (r.messageID, r.sessionID, r.dispensationGUID, r.care_no, r.problem_no,
         str([r.productInformation, r.cause, r.intervention, r.result]))
        for r in batch.table_product_care(spark, odd_tables).collect()
    )
    assert got == want and got


def test_substances_add_up(spark, odd_tables, judged):
    want = defaultdict(lambda: [0, 0, set(), Decimal(0)])
    for _, (p, _, event) in B.winners(judged).items():
        seen = set()
        for c in p.findall("description/magistralPreparation/compound"):
            substance, product = c.findtext("substance/substancecode"), c.findtext("medicinalproduct/intendedProduct")
            kind = "substance" if substance is not None else "medicinalproduct"
            key = (kind, substance if substance is not None else product, c.findtext("quantity/unit"))
            w = want[key]
            w[0] += 1
            w[1] += key not in seen
            seen.add(key)
            w[2].add(event.findtext("PharmacyID/nihiiPharmacyNumber"))
            w[3] += Decimal(c.findtext("quantity/decimal").strip())
    got = {(r.kind, r.code, r.unit): r for r in reports.substance_consumption(spark, odd_tables).collect()}
    assert set(got) == set(want) and got
    for key, (components, dispenses, pharmacies, amount) in want.items():
        r = got[key]
        assert (r.components, r.dispenses, r.pharmacies) == (components, dispenses, len(pharmacies))
        assert r.amount == pytest.approx(float(amount))


def test_products_handed_over_together(spark, odd_tables, judged):
    sessions = defaultdict(set)
    for key, (p, _, _) in B.winners(judged).items():
        sessions[key[:2]].add(p.findtext("description/cnk"))
    single = Counter(c for codes in sessions.values() for c in codes)
    pairs = Counter(ab for codes in sessions.values() for ab in combinations(sorted(c for c in codes if c), 2))
    got = {(r.cnk_a, r.cnk_b): r for r in reports.co_dispensed_products(spark, odd_tables).collect()}
    assert {k: r.sessions for k, r in got.items()} == dict(pairs)
    for (a, b), r in got.items():
        assert (r.sessions_a, r.sessions_b) == (single[a], single[b])
        assert r.lift == pytest.approx(r.sessions * len(sessions) / (single[a] * single[b]))


def _register_periods(spark, tables):
    entries = {}
    for r in spark.read.parquet(f"{tables}/json_drops.parquet").collect():
        if not r.source_file.split("/")[-1].startswith("pharmacy_register."):
            continue
        try:
            doc = json.loads(r.line)
        except ValueError:
            continue
        if isinstance(doc, dict) and doc.get("nihii") is not None:
            key = (str(doc["nihii"]), r.file_time.replace(tzinfo=None))
            entries[key] = max(entries.get(key, ""), r.line)
    periods = []
    for (nihii, since), line in sorted(entries.items()):
        doc = json.loads(line)
        a = doc.get("address")
        a = (a[0] if a else {}) if isinstance(a, list) else a or {}
        state = tuple(None if v is None else str(v) for v in (doc.get("name"), a.get("street"), a.get("postcode"), a.get("city")))
        if not periods or periods[-1][0] != nihii or periods[-1][2] != state:
            periods.append((nihii, since, state))
    return periods


def test_register_history_in_one_load_or_several(spark, odd_tables):
    want = _register_periods(spark, odd_tables)
    ends = {(n, s): later for (n, s, _), (m, later, _) in zip(want, want[1:]) if n == m}

    def check(rows):
        got = sorted((r.nihii, r.valid_from, (r.name, r.street, r.postcode, r.city)) for r in rows)
        assert [str(g) for g in got] == [str(w) for w in want] and got
        assert {(r.nihii, r.valid_from): r.valid_to for r in rows if r.valid_to} == ends

    check(register.pharmacy_register_history(spark, odd_tables).collect())
    lines = feeds.side_feed_lines(spark, odd_tables)
    folder = storage.new_run_dir(spark, "register-test")
    early = F.col("file_day") < F.lit("2023-09-08").cast("date")
    for part in (early, ~early, ~early):
        table = register.load_register_history(lines.where(part), folder)
    check(table.collect())


def test_dispenses_get_the_address_of_their_time(spark, odd_tables):
    periods = register.pharmacy_register_history(spark, odd_tables).collect()
    rows = register.dispense_locations(spark, odd_tables).collect()
    assert len(rows) == steps.dedup_dispenses(spark, odd_tables).count()
    for r in rows:
        held = [p for p in periods if p.nihii == r.nihiiPharmacyNumber and p.valid_from <= r.sessionDateTime
                and (p.valid_to is None or r.sessionDateTime < p.valid_to)]
        assert (r.register_name, r.postcode, r.city) == (
            (held[0].name, held[0].postcode, held[0].city) if held else (None, None, None))


def test_replay_recovers_messages_and_loses_none(spark, odd_tables):
    catalog = M.xsd_catalog(spark, odd_tables)
    validated = M.validated_envelopes(spark, odd_tables, paths=M.CORE_PATHS)
    folder = storage.new_run_dir(spark, "replay-test")
    table = f"{folder}/dispenses"
    deliveries.merge_loaded(table, M.dispense_rows(M.valid_messages(validated)), replayed=False)
    keys = ["messageID", "sessionID", "dispensationGUID"]
    before = read_table(spark, table).select(*keys).collect()
    rejected = validated.where(F.col("outcome") == "invalid_xml")

    def replay():
        found = deliveries.replay_rejected(
            spark, rejected, catalog, "xsdv2.xsd", f"{folder}/dispenses", f"{folder}/quarantine")
        return found.drop("replaced").collect(), read_table(spark, table).collect()

    recovered, merged = replay()
    assert recovered and {tuple(r) for r in before} <= {tuple(r[k] for k in keys) for r in merged}
    again, merged_again = replay()
    assert Counter(map(str, again)) == Counter(map(str, recovered))
    assert Counter(map(str, merged_again)) == Counter(map(str, merged))
    # What the newer XSD accepts is exactly what has left the quarantine.
    kept = spark.read.schema("line_sha256 string").json(f"{folder}/quarantine").count()
    passed = deliveries.replay_quarantine(spark, odd_tables)
    assert 0 < kept < rejected.count() and passed.count() == len(recovered)
