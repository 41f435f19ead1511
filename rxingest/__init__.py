"""Validated ingestion of XML messages carried in JSON envelopes, on Spark.

The package turns landed envelope lines (JSON objects carrying a base64 XML
message) into clean tables: it validates every message against the XSD of its
version, quarantines what fails with a reason, flattens the nested message into
dispense-grain tables, deduplicates resends and publishes Parquet or catalog
tables.  Alongside sit reusable operators for nested data whose schema drifts
(schema inference, drift reports, alignment before a union, flattening) and a
set of reports over the dispense table.

Layout:

* ``sources``   -- readers for landed envelopes, side-feed JSON and XSD files; sinks.
* ``functions`` -- column expressions (payload decoding, keys, timestamps).
* ``operators`` -- DataFrame operators: XML parse/validate, nested reshaping,
  deduplication, schema inference.
* ``plans``     -- the dispensing profile and the jobs/queries built from it.
* ``streaming`` -- the same ingest as Structured Streaming queries.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
