"""Laws the queries promise: schema routes agree, schemas only grow, audits add up."""

from __future__ import annotations


import brute_force as B

from rxingest.plans import batch, schemas, steps

_ORDER = {"bigint": 0, "double": 1, "timestamp": 1, "boolean": 1, "string": 2, "struct": 0}


def test_inferred_schema_lands_the_same_product_rows(spark, odd_tables):
    inferred = schemas.ingest_inferred_schema(spark, odd_tables)
    declared = batch.table_product(spark, odd_tables)
    assert inferred.columns == declared.columns
    assert inferred.exceptAll(declared).count() == 0 and declared.exceptAll(inferred).count() == 0


def test_cumulative_schema_only_grows(spark, small_tables):
    rows = schemas.cumulative_schema_by_day(spark, small_tables).collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.batch_day, {})[r.path] = r.type
    days = sorted(by_day)
    for before, after in zip(days, days[1:]):
        a, b = by_day[before], by_day[after]
        assert set(a) <= set(b)
        for path, t in a.items():
            u = b[path]
            if t == u:
                continue
            # single -> list, or bigint -> double -> string
            t_list, u_list = t.startswith("array<"), u.startswith("array<")
            assert not (t_list and not u_list)
            tb, ub = t.removeprefix("array<").removesuffix(">"), u.removeprefix("array<").removesuffix(">")
            # An element first seen empty (a text-less leaf, typed string) becomes a
            # struct once it is seen with children; otherwise types only widen.
            assert tb == ub or (tb, ub) == ("string", "struct") or _ORDER.get(ub, 2) >= _ORDER.get(tb, 0)


def test_validation_audit_adds_up(spark, odd_tables):
    audit = batch.validation_audit(spark, odd_tables).collect()
    assert all(r.valid + r.quarantined == r.envelopes for r in audit)
    total = spark.read.parquet(f"{odd_tables}/envelopes.parquet").count()
    assert sum(r.envelopes for r in audit) == total
    outcomes = {(r.source_file, r.line_sha256): r.outcome for r in steps.validate_messages(spark, odd_tables).collect()}
    without = 0
    for r in spark.read.parquet(f"{odd_tables}/envelopes.parquet").collect():
        if outcomes[(r.source_file, B.sha(r.line))] == "valid":
            _, items = B.products(B.strip(B.status(r.line)[1]))
            without += not items
    assert sum(r.messages_without_products for r in audit) == without
