"""Web archives: pages written as WARC records and read back in sequence.

Archives are ordinary .warc.gz data, one gzip member per record, in files that
Spark writes and reads, so they can lie in any store the cluster reaches. A
page whose payload another page already has is written as a revisit record
that refers to it and holds headers only.
"""

from __future__ import annotations

import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixedcut.sources.io import scratch_dir

#: Payloads below this size are always stored in full.
REVISIT_BYTES = 1000
#: Records per archive file, which bounds what one reading task holds.
FILE_RECORDS = 2000
CHUNK = 1 << 16
RESULT = (
    "page_id {id}, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to {id}, intact boolean"
)


def _digest(data: bytes) -> str:
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def _member(record: bytes) -> bytes:
    """A gzip member whose last byte, dropped here, is zero: the top byte of
    the record's length. Records of 16 MB or more get an empty member behind
    them for that."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    packed = packer.compress(record) + packer.flush()
    if packed[-1]:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        packed += packer.flush()
    return packed[:-1]


def _record(page_id, url, payload: bytes, length: int, digest: str, refers_to, date: str) -> bytes:
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = head + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").splitlines()) or None,
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _digest(block),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if refers_to else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write a record per row of ``pages`` (page_id, url, html) below ``path``.

    Null html is an empty payload. Of the pages with equal payloads of at
    least ``REVISIT_BYTES``, that with the largest page_id is a response and
    the others revisit it; rows that share that page_id are all responses, and
    so are rows without one when no equal page has one.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    firsts = (
        pages.where(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("first"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    again = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    rows = pages.join(firsts, "digest", "left").select("page_id", "url", "payload", again.cast("string").alias("refers_to"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                members = []
                for page_id, url, data, refers_to in zip(*(c.to_pylist() for c in batch.slice(start, 200).columns)):
                    body = b"" if refers_to else data
                    members.append(_member(_record(page_id, url, body, len(data), _digest(data), refers_to, date)))
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    # Spark's text writer ends every row with the separator, here the zero byte.
    members = rows.mapInArrow(write, "member binary").select(F.col("member").cast("string"))
    members.write.option("lineSep", "\0").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def inflate(data: bytes) -> Iterator[bytes]:
    """The records of an archive, one gzip member at a time, inflated in
    pieces. A member that is cut short raises an error."""
    view, at = memoryview(data), 0
    while at < len(view):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if at >= len(view):
                raise ValueError("archive ends inside a record")
            parts.append(unpacker.decompress(view[at : at + CHUNK]))
            at = min(at + CHUNK, len(view)) - len(unpacker.unused_data)
        if record := b"".join(parts):
            yield record


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def parse_record(record: bytes) -> dict:
    """Fields and payload of one record, framed by its content length."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = int(fields["content-length"])
    block = rest[:length]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    digest = fields["warc-payload-digest"]
    whole = len(block) == length and rest[length:] == b"\r\n\r\n" and _digest(block) == fields["warc-block-digest"]
    return {
        "page_id": fields["warc-record-id"][10:-1] or None,
        "url": fields.get("warc-target-uri"),
        "payload": None if revisit else payload,
        "payload_bytes": int(_fields(http)["content-length"]),
        "digest": digest,
        "record_type": fields["warc-type"],
        "refers_to": fields["warc-refers-to"][10:-1] if revisit else None,
        "intact": whole and (revisit or _digest(payload) == digest),
    }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row per record below ``path``: page_id, url, payload (null for
    revisits), payload_bytes and payload_digest (bare hex SHA-1) of the full
    payload, record_type, refers_to, and intact: whether framing and digests
    hold."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from base64 import b32decode

        names = ("page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")
        kinds = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.bool_())

        def packed(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names)

        for batch in batches:
            for archive in batch.column(0):
                rows = []
                for record in inflate(archive.as_buffer()):
                    row = parse_record(record)
                    row["payload_digest"] = b32decode(row["digest"][5:]).hex()
                    rows.append(row)
                    if len(rows) == 200:
                        yield packed(rows)
                        rows = []
                if rows:
                    yield packed(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(read, RESULT.format(id="string"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as archives, read them back and report every record."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    path = scratch_dir(spark, "archives")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, path).select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind), "intact"
    )
