"""Nested reshaping operators: alignment, coercion, flattening, namespaced fields, dedup."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxingest.operators import nested
from rxingest.operators.dedup import keep_latest


def test_union_widens_numbers_then_falls_back_to_string(spark):
    a = spark.createDataFrame([({"x": 1},)], "s struct<x:bigint>")
    b = spark.createDataFrame([({"x": 2.5},)], "s struct<x:double>")
    c = spark.createDataFrame([({"x": "t"},)], "s struct<x:string>")
    ab = nested.union_aligned(a, b)
    assert ab.schema["s"].dataType == T.StructType([T.StructField("x", T.DoubleType())])
    assert sorted(r.s.x for r in ab.collect()) == [1.0, 2.5]
    abc = nested.union_aligned(ab, c)
    assert sorted(r.s.x for r in abc.collect()) == ["1.0", "2.5", "t"]


def test_missing_nested_fields_become_typed_nulls(spark):
    a = spark.createDataFrame([(1, [{"a": 1}], "s", "c")], "k int, arr array<struct<a:int>>, site string, siteCode string")
    b = spark.createDataFrame([(2,)], "k int")
    u = nested.union_aligned(a, b)
    assert u.schema["arr"].dataType == T.ArrayType(T.StructType([T.StructField("a", T.IntegerType())]))
    rows = {r.k: r for r in u.collect()}
    assert rows[2].arr is None and rows[1].site == "s" and rows[1].siteCode == "c"


def test_struct_meets_list_of_structs(spark):
    a = spark.createDataFrame([({"street": "a", "postcode": 1000},)], "address struct<street:string,postcode:bigint>")
    b = spark.createDataFrame([([{"street": "b", "postcode": "2000"}],)], "address array<struct<street:string,postcode:string>>")
    u = nested.union_aligned(a, b)
    got = sorted((r.address[0].street, r.address[0].postcode) for r in u.collect())
    assert got == [("a", "1000"), ("b", "2000")]


def test_coerce_to_array_keeps_null(spark):
    df = spark.createDataFrame(
        [({"id": "1", "tags": {"t": "x"}},), ({"id": None, "tags": None},), (None,)],
        "h struct<id:string,tags:struct<t:string>>",
    )
    out = nested.coerce_to_array(df, ["h.id", "h.tags"]).collect()
    assert out[0].h.id == ["1"] and out[0].h.tags[0].t == "x"
    assert out[1].h.id is None and out[1].h.tags is None
    assert out[2].h is None


def test_explode_one_or_many(spark):
    s = spark.createDataFrame([(1, {"v": 1}), (2, None)], "k int, p struct<v:int>")
    a = spark.createDataFrame([(1, [{"v": 1}, {"v": 2}]), (2, []), (3, None)], "k int, p array<struct<v:int>>")
    assert nested.explode_one_or_many(s, "p", "item").count() == 1
    assert nested.explode_one_or_many(a, "p", "item", pos="i").count() == 2


def test_flatten_names_and_row_count(spark):
    df = spark.createDataFrame(
        [({"code": "x"}, {"code": "y"}, 3, [1, 2]), (None, None, None, None)],
        "a struct<code:string>, b struct<code:string>, unit_price int, items array<int>",
    )
    flat = nested.flatten_structs(df)
    assert flat.columns == ["a_code", "b_code", "unit_price", "items"]
    assert flat.count() == 2


def test_drop_namespaced_fields_everywhere(spark):
    schema = (
        "a array<struct<b:array<struct<`xsi:type`:string,v:int>>>>, tags array<string>, "
        "only struct<`ext:x`:string>, `ext:y` string, keep int"
    )
    df = spark.createDataFrame([([{"b": [{"xsi:type": "t", "v": 1}]}], ["x"], {"ext:x": "z"}, "q", 7)], schema)
    out = nested.drop_namespaced_fields(df)
    assert out.columns == ["a", "tags", "keep"]
    r = out.first()
    assert r.a[0].b[0].asDict() == {"v": 1} and r.tags == ["x"] and r.keep == 7


def test_keep_latest_independent_of_order_and_partitioning(spark):
    rows = []
    for k in range(30):
        for v in range(5):
            rows.append((k % 7 if k % 5 else None, f"2023-09-0{1 + v % 3}", None if v == 4 else ["add", "update"][v % 2], v, k * 10 + v))
    schema = "key int, created string, op string, pos int, payload int"
    results = []
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        df = spark.createDataFrame(rows, schema).repartition(1 + seed * 3)
        best = keep_latest(df, ["key"], [F.col("created"), F.col("op"), -F.col("pos")])
        results.append(sorted((tuple(r) for r in best.collect()), key=repr))
    assert results[0] == results[1] == results[2]
    # Brute force: sort each key's rows by the rule and take the best.
    expected = {}
    for r in rows:
        order = (r[1], (r[2] is not None, r[2] or ""), -r[3], r)
        if r[0] not in expected or order > expected[r[0]][0]:
            expected[r[0]] = (order, r)
    want = {k: v[1] for k, v in expected.items()}
    got = {r[0]: r for r in results[0]}
    for k, r in want.items():
        assert got[k][1:4] == r[1:4]


def test_select_present_fills_or_skips(spark):
    df = spark.createDataFrame([({"a": 1, "b": "x"},)], "s struct<a:int,b:string>")
    cols = nested.select_present(df, "s", ["a", "c", "b"], fill={"c": T.LongType()})
    out = df.select(*cols)
    assert out.columns == ["a", "c", "b"] and out.first().asDict() == {"a": 1, "c": None, "b": "x"}
    assert df.select(*nested.select_present(df, "s", ["a", "zz"])).columns == ["a"]
