"""Enriched dispenses, compounds and bucketed catalog tables against the plainer tables they build on."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from rxingest.plans import batch, enriched, feeds, profile, register, steps
from rxingest.sources import sinks

KEY = list(profile.DISPENSE_KEY)


def by_key(rows) -> dict:
    return {tuple(r[k] for k in KEY): r for r in rows}


def test_enriched_dispenses(spark, odd_tables):
    earlier = enriched.enriched_dispenses(spark, odd_tables).count()
    rows = enriched.enriched_dispenses(spark, odd_tables).collect()
    assert len(rows) == earlier
    plain = by_key(steps.dedup_dispenses(spark, odd_tables).collect())
    places = by_key(register.dispense_locations(spark, odd_tables).collect())
    people = {r.patient: r for r in batch.patient_master(spark, odd_tables).collect()}
    names: dict = {}
    for r in batch.table_product(spark, odd_tables).collect():
        names.setdefault(r.cnk, Counter())[r["name"]] += r["name"] is not None
    directory: dict = {}
    lines = feeds.parsed_feed(spark, odd_tables, "prescriber_directory", ("file_time", "line")).collect()
    for r in sorted(lines, key=lambda r: (r.file_time, r.line)):
        directory[r.id] = (r.type, *((r.name.given, r.name.family) if r.name else (None, None)))
    assert len(rows) == len(plain) == len(by_key(rows))
    for r in rows:
        key = tuple(r[k] for k in KEY)
        assert all(r[c] == plain[key][c] for c in enriched.DISPENSE_FACTS)
        assert (r.pharmacy_name, r.pharmacy_postcode) == (places[key].register_name, places[key].postcode)
        person = people.get(r.patient)
        assert (r.patientBirthYear, r.patientPostcode) == ((person.patientBirthYear, person.patientPostcode) if person else (None, None))
        seen = {n: c for n, c in names[r.cnk].items() if n is not None}
        assert r.product_name == (min(seen, key=lambda n: (-seen[n], n.encode())) if seen else None)
        assert (r.prescriber_type, r.prescriber_given, r.prescriber_family) == directory.get(r.prescriber_id, (None,) * 3)
    assert len({r.prescriber_given for r in rows}) > 1


def test_tables_of_equal_buckets_join_without_a_shuffle(spark, odd_tables):
    d = steps.dedup_dispenses(spark, odd_tables).select(*KEY, "cnk").where("dispensationGUID IS NOT NULL")
    names = [sinks.sink_catalog_table(spark, d.withColumnRenamed("cnk", c), "bronze", f"bucketed_{c}", KEY, 4) for c in ("a", "b")]
    joined = spark.table(names[0]).join(spark.table(names[1]).hint("merge"), KEY)
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == joined.where("a = b").count() == d.count()


def test_compounds(spark, odd_tables):
    rows = batch.table_compounds(spark, odd_tables)
    signatures = steps.compound_signature(spark, odd_tables).where("compounds > 0")
    found = rows.groupBy(*KEY, "compoundsID").agg(F.count("*").cast("int").alias("compounds")).select(*KEY, "compounds", "compoundsID")
    assert found.exceptAll(signatures).count() == 0 and signatures.exceptAll(found).count() == 0
    assert {r.kind for r in rows.collect()} == {"substance", "medicinalproduct"}
    assert rows.where("amount IS NULL OR `order` IS NULL OR code IS NULL").count() == 0
