"""Side-feed queries against plain-Python readings of the JSON lines."""

from __future__ import annotations

import json

from rxingest.plans import feeds, register, reports


def _feed_lines(spark, tables, feed):
    rows = spark.read.parquet(f"{tables}/json_drops.parquet").collect()
    out = []
    for r in rows:
        name = r.source_file.split("/")[-1]
        if not name.startswith(feed + "."):
            continue
        try:
            doc = json.loads(r.line)
        except ValueError:
            continue
        if isinstance(doc, dict):
            out.append((name.split(".")[1], r.source_file, doc))
    return out


def test_register_latest_entry_joined_to_activity(spark, odd_tables):
    latest = {}
    for day, source, doc in _feed_lines(spark, odd_tables, "pharmacy_register"):
        key = str(doc.get("nihii"))
        if doc.get("nihii") is not None and (key not in latest or (day, source) > latest[key][0]):
            latest[key] = ((day, source), doc)
    got = {r.nihiiPharmacyNumber: r for r in feeds.pharmacy_directory_activity(spark, odd_tables).collect()}
    activity = {r.nihiiPharmacyNumber: r.dispenses for r in reports.unprescribed_share_by_pharmacy(spark, odd_tables).collect()}
    assert set(got) == set(activity)
    for nihii, r in got.items():
        assert r.dispenses == activity[nihii]
        want = latest.get(nihii)
        assert r.name == (None if want is None else want[1].get("name"))


def test_union_stock_levels_keeps_every_line(spark, odd_tables):
    lines = _feed_lines(spark, odd_tables, "stock_levels")
    got = feeds.union_stock_levels(spark, odd_tables).collect()
    assert len(got) == len(lines)
    want = sorted(float(d["onHand"]) for _, _, d in lines if d.get("onHand") is not None)
    assert sorted(r.onHand for r in got if r.onHand is not None) == want
    assert all(r.cnk is None or len(r.cnk) == 7 for r in got)


def test_align_register_weeks_keeps_every_line_and_value(spark, odd_tables):
    lines = _feed_lines(spark, odd_tables, "pharmacy_register")
    got = feeds.align_register_weeks(spark, odd_tables).collect()
    assert len(got) == len(lines)

    def first_postcode(doc):
        a = doc.get("address")
        a = a[0] if isinstance(a, list) and a else a
        return None if not isinstance(a, dict) or a.get("postcode") is None else str(a["postcode"])
    assert sorted(map(str, (first_postcode(d) for _, _, d in lines))) == sorted(map(str, (r.postcode for r in got)))


def test_stock_cover_against_python(spark, odd_tables):
    import datetime as dt

    from rxingest.plans import steps

    latest = {}
    for _, source, doc in _feed_lines(spark, odd_tables, "stock_levels"):
        if doc.get("nihii") is None or doc.get("cnk") is None:
            continue
        key = (str(doc["nihii"]), str(doc["cnk"]))
        as_of = doc.get("asOf")
        order = (as_of is not None, as_of or "", source)
        if key not in latest or order > latest[key][0]:
            latest[key] = (order, doc)
    dispenses = steps.dedup_dispenses(spark, odd_tables).collect()
    got = {(r.nihiiPharmacyNumber, r.cnk): r for r in feeds.stock_cover(spark, odd_tables).collect()}
    assert set(got) == set(latest)
    for key, (_, doc) in latest.items():
        as_of = dt.datetime.fromisoformat(doc["asOf"]) if doc.get("asOf") else None
        since = [d for d in dispenses if (d.nihiiPharmacyNumber, d.cnk) == key and as_of is not None
                 and d.sessionDateTime is not None and d.sessionDateTime >= as_of]
        r = got[key]
        assert r.packs_since == sum(d.quantity or 0 for d in since)
        assert r.dispenses_since == len(since)


def test_absent_feeds_give_empty_tables(spark, odd_tables, tmp_path):
    """Every side-feed query keeps its columns when no side-feed line has landed."""
    for table in ("envelopes", "xsd_files"):
        spark.read.parquet(f"{odd_tables}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    spark.read.parquet(f"{odd_tables}/json_drops.parquet").limit(0).write.parquet(f"{tmp_path}/json_drops.parquet")
    empty = (
        feeds.infer_json_schema, feeds.schema_drift_report, feeds.drop_namespaced_fields, feeds.flatten_structs,
        feeds.align_register_weeks, feeds.union_stock_levels, feeds.ingest_json_files, feeds.stock_cover,
        register.pharmacy_register_history,
    )
    for query in empty:
        assert query(spark, str(tmp_path)).count() == 0
        assert query(spark, str(tmp_path)).columns == query(spark, odd_tables).columns
    activity = feeds.pharmacy_directory_activity(spark, str(tmp_path))
    assert activity.where("name IS NULL").count() == activity.count() > 0
    assert feeds.prescriber_directory_activity(spark, str(tmp_path)).where("given IS NULL").count() > 0
    locations = register.dispense_locations(spark, str(tmp_path))
    assert locations.where("register_name IS NULL").count() == locations.count() > 0


def test_the_register_is_read_in_one_scan(spark, odd_tables):
    plan = feeds.align_register_weeks(spark, odd_tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
