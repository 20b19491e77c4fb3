"""Web archives: legacy ARC files converted to WARC, with repeated payloads written once.

An ARC file starts with a version block that names the fields of its record lines.
Each record is such a line, as many bytes as its last field declares, and a line
break. The WARC records get the equivalent address, time, digests and an
identifier derived from the record's place, so a rerun writes the same archive.
Of captures with one payload the earliest is a response, and the others are
revisits that refer to it.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.llm.tables import beside_texts, stored

#: Shorter payloads are cheaper to repeat than to refer to.
LEAST_SHARED_BYTES = 100
#: Records in one archive file; readers hold one compressed file at a time.
RECORDS_PER_FILE = 2000

_IDENTICAL = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_FLUSH_BYTES = 8 << 20
_RECORD = ("record_id string, url string, ip string, captured string, content_type string, "
           "head binary, payload binary")
_ARCHIVED = ("record_type string, record_id string, refers_to string, refers_to_date string, url string, "
             "captured string, payload_bytes long, payload_digest string, head binary, payload binary")


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row["payload"] or b"") + 1000
        if size >= _FLUSH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP head, with its blank line, and the payload; other blocks are all payload."""
    if block.startswith(b"HTTP/"):
        ends = [(at + len(gap)) for gap in (b"\r\n\r\n", b"\n\n") if (at := block.find(gap)) >= 0]
        if ends:
            return block[:min(ends)], block[min(ends):]
    return b"", block


def parse_arc(name: str, data: bytes) -> Iterator[dict]:
    """The records of one ARC file of version 1 or 2.

    A record cut off by the end of the file keeps the bytes that are there. Anything
    that doesn't start with a version block or a fitting record line fails.
    """
    at, fields = 0, None
    while at < len(data):
        end = data.find(b"\n", at)
        line = data[at:end if end >= 0 else len(data)].rstrip(b"\r")
        if not line:
            at += 1 + (data[at:at + 1] == b"\r")
            continue
        start = at
        # Addresses may hold blanks; the other fields may not.
        values = line.decode("utf-8", "replace").rsplit(" ", len(fields) - 1 if fields else 4)
        if len(values) != (len(fields) if fields else 5) or not values[-1].isdigit():
            raise ValueError(f"{name}: no record line at byte {at}")
        at = end + 1 + int(values[-1]) if end >= 0 else len(data)
        block = data[end + 1:at] if end >= 0 else b""
        if fields is None:
            version, names = (block.decode("ascii", "replace").splitlines() + ["", ""])[:2]
            fields = names.split()
            if version[:2] not in ("1 ", "2 ") or fields[-1:] != ["Archive-length"]:
                raise ValueError(f"{name}: not a version block of ARC 1 or 2")
            continue
        record = dict(zip(fields, values))
        head, payload = _split_http(block)
        yield {"record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{start}')}>",
               "url": record["URL"], "ip": record.get("IP-address"),
               "captured": datetime.strptime(record["Archive-date"], "%Y%m%d%H%M%S").isoformat() + "Z",
               "content_type": record.get("Content-type"), "head": head, "payload": payload}


def arc_records(files: DataFrame) -> DataFrame:
    """All records of ARC files given as (path, content), as the binaryFile source reads them."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c, pa.binary() if c in ("head", "payload") else pa.string()) for c in
                            ("record_id", "url", "ip", "captured", "content_type", "head", "payload")])
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                yield from _batches(parse_arc(name.as_py() or "", content.as_py() or b""), schema)

    return files.select("path", "content").mapInArrow(parse, _RECORD)


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line breaks in values become blanks."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def write_warc(records: DataFrame, folder: str) -> None:
    """Write records, as ``arc_records`` gives them, as compressed WARC files into a new folder.

    Payloads are compared by SHA-256. Captures of one payload at the same time are
    ordered by record_id.
    """
    records = records.withColumn("digest", F.sha2("payload", 256))
    firsts = (records.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy("digest")
              .agg(F.min(F.struct("captured", "record_id")).alias("first"), F.count("*").alias("captures"))
              .where("captures > 1").select("digest", "first"))
    firsts = stored(firsts, "warc-payloads")
    revisit = F.col("first.record_id") != F.col("record_id")
    again = F.coalesce(revisit, F.lit(False))
    block = F.when(again, F.col("head")).otherwise(F.concat("head", "payload"))
    http = F.octet_length("head") > 0
    head = F.concat(
        F.lit("WARC/1.0\r\n"),
        _line("WARC-Type", F.when(again, "revisit").when(http, "response").otherwise("resource")),
        _line("WARC-Record-ID", F.col("record_id")), _line("WARC-Date", F.col("captured")),
        _line("WARC-Target-URI", F.col("url")), _line("WARC-IP-Address", F.col("ip")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _line("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2(block, 256))),
        _line("WARC-Profile", F.when(again, _IDENTICAL)),
        _line("WARC-Refers-To", F.when(again, F.col("first.record_id"))),
        _line("WARC-Refers-To-Date", F.when(again, F.col("first.captured"))),
        _line("X-Payload-Length", F.octet_length("payload").cast("string")),
        _line("Content-Type", F.when(http, "application/http;msgtype=response").otherwise(F.col("content_type"))),
        _line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    # Two line breaks end every WARC record, so the text writer's separator completes the format.
    (records.join(beside_texts(firsts), "digest", "left")
     .select(F.concat(head.cast("binary"), block).cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def parse_warc(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of each record of an uncompressed stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the compressed WARC files in a folder; a revisit has no payload of its own."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _ARCHIVED.split(", ")]
        schema = pa.schema([(c, pa.binary() if c in ("head", "payload") else
                             pa.int64() if c == "payload_bytes" else pa.string()) for c in names])

        def rows(content: bytes) -> Iterator[dict]:
            for fields, block in parse_warc(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))):
                head, payload = _split_http(block)
                kind = fields["warc-type"]
                yield {"record_type": kind, "record_id": fields["warc-record-id"],
                       "refers_to": fields.get("warc-refers-to"),
                       "refers_to_date": fields.get("warc-refers-to-date"),
                       "url": fields.get("warc-target-uri"), "captured": fields["warc-date"],
                       "payload_bytes": int(fields.get("x-payload-length", len(payload))),
                       "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:"),
                       "head": head, "payload": None if kind == "revisit" else payload}

        for batch in batches:
            for content in batch.column(0):
                yield from _batches(rows(content.as_py()), schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(parse, _ARCHIVED)
