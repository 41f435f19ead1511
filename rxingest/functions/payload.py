"""Column expressions that turn an envelope's payload into routable XML text.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen and never fail on bad input: every defect becomes a status value.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload statuses, checked in this order.
BAD_ENVELOPE = "bad_envelope"
MISSING_PAYLOAD = "missing_payload"
BAD_ENCODING = "bad_encoding"
INVALID_XML = "invalid_xml"
OK = "ok"
VALID = "valid"

# Strict standard base64: the standard alphabet, '=' only as trailing padding.
# (Length being a multiple of four is checked separately.)
_BASE64_ALPHABET = r"^[A-Za-z0-9+/]*={0,2}\z"

# Tag prefixes the landing zone puts on header and event elements.
DEFAULT_PREFIXES = ("ns2", "ns3", "ns4")


def _blank(c: Column) -> Column:
    # Ends at the first visible character, where a pattern for white space tries every position.
    return ~c.rlike(r"(?U)\S")


def payload_status(malformed: Column, payload: Column) -> Column:
    """First failing check wins: bad_envelope, missing_payload, bad_encoding, else ok."""
    decoded_text = F.try_to_binary(payload, F.lit("base64")).cast("string")
    return (
        F.when(malformed, F.lit(BAD_ENVELOPE))
        .when(payload.isNull() | _blank(payload), F.lit(MISSING_PAYLOAD))
        .when(~payload.rlike(_BASE64_ALPHABET) | (F.length(payload) % 4 != 0), F.lit(BAD_ENCODING))
        .when(F.try_validate_utf8(decoded_text).isNull(), F.lit(BAD_ENCODING))
        .otherwise(F.lit(OK))
    )


def decoded_xml(status: Column, payload: Column) -> Column:
    """The payload decoded as UTF-8 text where the status is ok, else null."""
    return F.when(status == OK, F.try_to_binary(payload, F.lit("base64")).cast("string"))


def strip_tag_prefixes(xml: Column, prefixes: Iterable[str] = DEFAULT_PREFIXES) -> Column:
    """Remove ``prefix:`` where it begins an element name in a start or end tag.

    Text between tags, CDATA sections, comments, attribute values and ``xmlns:prefix`` declarations keep
    their prefixes, since only the characters right after ``<`` or ``</`` match.  The pattern begins
    with ``<``, so that all other characters are passed over quickly.
    """
    alternatives = "|".join(rf"\Q{p}\E" for p in prefixes)
    kept = r"(!\[CDATA\[.*?\]\]>|!--.*?-->)"
    return F.regexp_replace(xml, rf"(?s)<(?:{kept}|(/?)(?:{alternatives}):)", "<$1$2")


def trim_space(c: Column) -> Column:
    """Trim leading and trailing white space (not only the space character)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def first_element_text(xml: Column, tag: str) -> Column:
    """Text between the first ``<tag>`` and the next ``</tag>``, trimmed; '' if none."""
    return trim_space(F.regexp_extract(xml, rf"(?s)<{tag}>(.*?)</{tag}>", 1))


def has_xml_declaration(xml: Column) -> Column:
    return xml.startswith("<?xml")


def route_xsd(version: Column, routes: Mapping[str, Iterable[str]], default: str) -> Column:
    """Pick the XSD name for a version: exact match against each route's version list."""
    expr = None
    for xsd_name, versions in routes.items():
        cond = version.isin(list(versions))
        expr = F.when(cond, F.lit(xsd_name)) if expr is None else expr.when(cond, F.lit(xsd_name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
