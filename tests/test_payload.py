"""Payload decoding, prefix stripping, version routing and key expressions."""

from __future__ import annotations

import base64

from pyspark.sql import functions as F

from rxingest.functions import keys as K
from rxingest.functions import payload as P
from rxingest.functions.timeutil import utc_date, utc_hour_start, utc_timestamp
from rxingest.plans import messages as M
from rxingest.plans import profile


def _b64(text: str) -> str:
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


def test_payload_status_reasons(spark):
    rows = [
        ("bad_envelope", True, None),
        ("missing_payload", False, None),
        ("missing_payload", False, "   "),
        ("missing_payload", False, ""),
        ("bad_encoding", False, "%%%"),
        ("bad_encoding", False, "PHg+PC94Pg"),  # length not a multiple of four
        ("bad_encoding", False, "PHg-PC94Pg=="),  # URL-safe alphabet
        ("bad_encoding", False, base64.b64encode(b"\xff\xfe<x/>").decode()),  # not UTF-8
        ("bad_encoding", False, " " + _b64("<x/>")),
        ("ok", False, _b64("<x>é</x>")),
    ]
    df = spark.createDataFrame(rows, "expected string, malformed boolean, smc string")
    out = df.select("expected", P.payload_status(F.col("malformed"), F.col("smc")).alias("got"),
                    P.decoded_xml(P.payload_status(F.col("malformed"), F.col("smc")), F.col("smc")).alias("xml"))
    for r in out.collect():
        assert r["got"] == r["expected"], r
    assert [r["xml"] for r in out.collect() if r["got"] == "ok"] == ["<x>é</x>"]


def test_strip_prefixes_only_in_tag_names(spark):
    text = '<ns2:a xmlns:ns2="urn:x" note="ns3:keep">see ns2:x</ns2:a><ns5:b/><ns4:c></ns4:c>'
    df = spark.createDataFrame([(text,)], "xml string")
    got = df.select(P.strip_tag_prefixes(F.col("xml"), profile.TAG_PREFIXES)).first()[0]
    assert got == '<a xmlns:ns2="urn:x" note="ns3:keep">see ns2:x</a><ns5:b/><c></c>'


def test_each_payload_step_is_computed_once(spark):
    lines = spark.createDataFrame([("a/20230901/f", None, "{}")], "source_file string, file_time timestamp, line string")
    plan = M.decode_envelopes(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("!--.*?--") == 1  # the pattern that strips prefixes


def test_first_version_trimmed(spark):
    rows = [
        ("<h><version> 2.0.5 </version><x><version>9</version></x></h>", "2.0.5"),
        ("<h><version>\t2.0.1\n</version></h>", "2.0.1"),
        ("<h><messageID>1</messageID></h>", ""),
        ("<h><version>2.0", ""),
    ]
    df = spark.createDataFrame(rows, "xml string, expected string")
    for r in df.select(P.first_element_text(F.col("xml"), "version").alias("v"), "expected").collect():
        assert r["v"] == r["expected"]


def test_route_by_version(spark):
    df = spark.createDataFrame([("2.0.5",), ("2.0.6",), ("",), (" 2.0.1",)], "v string")
    got = [r[0] for r in df.select(P.route_xsd(F.col("v"), profile.VERSION_ROUTES, profile.DEFAULT_XSD)).collect()]
    assert got == ["xsdv1.xsd", "xsdv2.xsd", "xsdv2.xsd", "xsdv2.xsd"]


def test_patient_concat_default_and_null_safe(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None), (None, None, None)], "x string, y string, z string")
    cols = [F.col("x"), F.col("y"), F.col("z")]
    got = df.select(K.patient_concat(cols).alias("d"), K.patient_concat_null_safe(cols).alias("n")).collect()
    assert got[0]["d"] == got[1]["d"] == "a||b"
    assert got[0]["n"] == "a||\\N||b" and got[1]["n"] == "a||b||\\N"
    assert got[2]["d"] == ""


def test_compound_signature_sorted_by_order(spark):
    compounds = [
        {"order": "2", "substance": None, "medicinalproduct": {"intendedProduct": "M7"},
         "quantity": {"decimal": "2.50", "unit": "ml"}},
        {"order": "1", "substance": {"substancecode": "S1"}, "medicinalproduct": None,
         "quantity": {"decimal": "1", "unit": "g"}},
        {"order": "10", "substance": {"substancecode": "S9"}, "medicinalproduct": None,
         "quantity": {"decimal": "148.00", "unit": None}},
    ]
    schema = ("c array<struct<order:string,substance:struct<substancecode:string>,"
              "medicinalproduct:struct<intendedProduct:string>,quantity:struct<decimal:string,unit:string>>>")
    df = spark.createDataFrame([(compounds,), (None,)], schema)
    got = [r[0] for r in df.select(K.compound_signature(F.col("c"))).collect()]
    assert got == ["S1|1.0|g||M7|2.5|ml||S9|148.0", ""]


def test_utc_time_helpers(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Brussels")
    try:
        df = spark.createDataFrame([("2023-09-01T23:30:00",), ("2023-09-01T23:30:00+02:00",)], "t string")
        got = df.select(
            utc_date(utc_timestamp(F.col("t"))).cast("string"),
            F.date_format(utc_hour_start(utc_timestamp(F.col("t"))), "yyyy-MM-dd HH:mm").alias("h"),
        ).collect()
        assert got[0][0] == "2023-09-01"
        assert got[1][0] == "2023-09-01"
        assert got[0]["h"] == "2023-09-02 01:00"  # rendered in the session zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
