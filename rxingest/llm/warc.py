"""Web archives (WARC 1.1) with an index that comes first.

``write_archives`` writes one gzip member per record and returns the index: for each
record its file, offset, length, URL and payload digest.  ``read_records`` takes any
selection of index rows, sorts it by place, joins ranges that lie close together and
reads only those bytes.

Files are opened through Arrow's file systems, so the folder may be on a shared mount
(``file:``) or in any store that Arrow is built for (``s3:``, ``gs:``, ``hdfs:``).  A task
that runs again writes a file of its own, and only the index rows that Spark commits
point to one, so a lost executor leaves no record twice or missing.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxingest.sources import storage

INDEX = (
    "file string, offset long, length long, record_id long, url string, payload_digest string, record_type string"
)
RECORDS = "record_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_TASK = 1 << 27  # bytes of archives that one task reads, at most about
_GAP, _RUN = 1 << 16, 1 << 23  # ranges this close are read at once, up to this many bytes


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a string or binary column in upper-case base32, as archives write it."""
    digest = F.sha1(payload)  # 40 hex digits: four groups of ten make eight base32 digits each
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_revisits(pages: DataFrame, smallest: int = 0) -> DataFrame:
    """``record_id``, ``url``, ``payload``, ``payload_digest`` and ``refers_to``.

    ``pages`` has ``record_id``, ``url`` and ``payload`` (text; null: empty).  Of equal payloads
    of at least ``smallest`` bytes, that with the least id stands for all: the others refer to it.
    A page without an id refers to none and is archived in full.
    """
    rows = pages.select("record_id", "url", F.coalesce("payload", F.lit("")).alias("payload"))
    rows = rows.withColumn("payload_digest", base32_sha1(F.col("payload")))
    shared = rows.where(F.octet_length("payload") >= smallest).groupBy("payload_digest").agg(
        F.min("record_id").alias("first"), F.count("*").alias("n")
    ).where("n > 1").drop("n")
    return rows.join(shared, "payload_digest", "left").select(
        "record_id", "url", "payload", "payload_digest",
        F.when(F.col("record_id") != F.col("first"), F.col("first")).alias("refers_to"),
    )


def record(record_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit has no payload of its own."""
    kind = "response" if refers_to is None else "revisit"
    block = _HTTP + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{'' if record_id is None else record_id}>",
        "WARC-Date": date,
        # White space, which could end the header line, is no part of a URL and gets encoded.
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}\r\n" for name, value in head.items() if value is not None]
    return b"WARC/1.1\r\n" + "".join(lines).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple:
    """A record's values in the order of RECORDS."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    return (
        _page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
        _page(fields.get("WARC-Refers-To")), fields["WARC-Payload-Digest"][5:], block[len(_HTTP):],
    )


def _page(uri: str | None) -> int | None:
    number = "" if uri is None else uri.removeprefix("<urn:page:").rstrip(">")
    return int(number) if number else None


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", level: int = 1) -> DataFrame:
    """Write the rows of ``with_revisits`` to archives in ``folder``; the index is a table beside them."""
    spark = records.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(f"{folder}/archives")
        store.create_dir(path, recursive=True)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                rows = []
                for key, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    member = gzip.compress(record(key, url, payload, digest, refers_to, date), level, mtime=0)
                    out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                    out.write(member)
                    rows.append((name, offset, len(member), key, url, digest, "revisit" if refers_to is not None else "response"))
                    offset += len(member)
                if rows:
                    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
                    names = ["file", "offset", "length", "record_id", "url", "payload_digest", "record_type"]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
        finally:
            if out:
                out.close()

    payloads = records.select("record_id", "url", F.col("payload").cast("binary"), "payload_digest", "refers_to")
    payloads.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def coalesce_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Sorted (offset, length) pairs as reads: first byte, last byte + 1, number of pairs."""
    reads: list[list[int]] = []
    for offset, length in ranges:
        if reads and offset - reads[-1][1] <= _GAP and offset + length - reads[-1][0] <= _RUN:
            reads[-1][1] = max(reads[-1][1], offset + length)
            reads[-1][2] += 1
        else:
            reads.append([offset, offset + length, 1])
    return [tuple(r) for r in reads]


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the index rows point to, with the columns of RECORDS; a revisit's payload is empty."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(f"{folder}/archives")
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        names = ["record_id", "url", "record_type", "refers_to", "payload_digest", "payload"]
        for batch in batches:
            places: dict[str, list[tuple[int, int]]] = {}
            for name, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                places.setdefault(name, []).append((offset, length))
            for name, ranges in places.items():
                with store.open_input_file(f"{path}/{name}") as file:
                    members = iter(ranges)
                    for start, end, count in coalesce_ranges(ranges):
                        data = file.read_at(end - start, start)
                        cut = [data[o - start : o - start + n] for o, n in (next(members) for _ in range(count))]
                        rows = [parse_record(zlib.decompress(m, wbits=31)) for m in cut]
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    wanted = index.select("file", "offset", "length")
    # The index is small and tells nothing of the work behind it, so the bytes set the number of tasks.
    size = wanted.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // _TASK))
    dealt = wanted.repartition(tasks, "file", F.expr(f"offset div {_RUN // 4}"))
    return dealt.sortWithinPartitions("file", "offset").mapInArrow(read, RECORDS)


def archive_round_trip(pages: DataFrame, folder: str) -> DataFrame:
    """Archive pages (``page_id``, ``url``, ``html``) and report every record as read back.

    Size and digest are those of the payload read, for a revisit that of the record it refers to.
    """
    rows = with_revisits(pages.select(F.col("page_id").alias("record_id"), "url", F.col("html").alias("payload")))
    found = read_records(write_archives(rows, folder), folder).select(
        "record_id", "record_type", "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"),
    )
    path = f"{folder}/read"
    found.write.parquet(path)
    found = pages.sparkSession.read.schema(found.schema).parquet(path)
    full = found.where("refers_to is null").select(F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = found.where("refers_to is not null").drop("payload_bytes", "payload_digest").join(full.distinct(), "refers_to")
    columns = [F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return found.where("refers_to is null").select(columns).union(revisits.select(columns))


def warc_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page below the shared folder and read all records back."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return archive_round_trip(pages, storage.new_run_dir(spark, "archives"))
