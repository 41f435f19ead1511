"""Approximate reports stay within their stated error against exact Spark answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from rxingest.plans import messages as M
from rxingest.plans import reports


def test_distinct_patients_estimate_within_bound(spark, odd_tables):
    exact = {
        r.nihiiPharmacyNumber: r.n
        for r in M.dispenses(spark, odd_tables, "nihiiPharmacyNumber", "patient")
        .groupBy("nihiiPharmacyNumber").agg(F.count_distinct("patient").alias("n")).collect()
    }
    for r in reports.approx_distinct_patients_by_pharmacy(spark, odd_tables).collect():
        want = exact[r.nihiiPharmacyNumber]
        assert abs(r.patients_estimate - want) <= 0.05 * want + 2


def test_payload_quantiles_are_actual_sizes_near_target_rank(spark, odd_tables):
    valid = M.valid_messages(M.validated_envelopes(spark, odd_tables))
    sizes = {}
    for r in valid.select("batch_day", F.char_length("xml").alias("n")).collect():
        sizes.setdefault(r.batch_day, []).append(r.n)
    for r in reports.approx_payload_size_quantiles(spark, odd_tables).collect():
        day = sorted(sizes[r.batch_day])
        n = len(day)
        assert r.valid_envelopes == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(day) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_frequent_products_thresholds(spark, odd_tables):
    d = M.dispenses(spark, odd_tables, "cnk")
    total = d.count()
    exact = {r.cnk: r["count"] for r in d.groupBy("cnk").count().collect()}
    got = {r.cnk: r.dispenses_estimate for r in reports.frequent_products(spark, odd_tables).collect()}
    for cnk, n in exact.items():
        if n >= 0.01 * total:
            assert cnk in got
        if n < 0.005 * total:
            assert cnk not in got
    for cnk, est in got.items():
        assert abs(est - exact[cnk]) <= 0.005 * total
