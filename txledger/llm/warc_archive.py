"""Convert legacy ARC archives to WARC, and read WARC files.

An ARC file starts with a description record whose body names the version and
the fields of the header line of every record. Version 1 has five fields,
version 2 ten; the last is always the declared length of the record's body."""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txledger.llm.byte_text import portions

FIELDS = {1: ("url", "ip", "date", "type", "length"),
          2: ("url", "ip", "date", "type", "result", "checksum", "location", "offset", "filename", "length")}
NO_DATE = "1970-01-01T00:00:00Z"
BREAK = "\r\n"
LONGEST_LINE = 1 << 20  # of a header line, in bytes
PORTION = 16 << 20  # bytes of bodies handed on at a time

RECORD = ("archive long, offset long, record_id string, url string, ip string, date string, type string, "
          "head binary, payload binary, payload_bytes long, payload_digest string, problem string")


def warc_date(digits: str) -> str:
    """The WARC form of an ARC date (yyyyMMddHHmmss; missing parts at the end
    count as the earliest); NO_DATE if it is no date."""
    try:
        return datetime.strptime(digits + "00000101000000"[len(digits):], "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return NO_DATE


def opened(content: bytes) -> io.BufferedIOBase:
    """A file's content to read from, decompressed bit by bit where it is gzipped."""
    plain = io.BytesIO(content)
    return gzip.GzipFile(fileobj=plain) if content.startswith(b"\x1f\x8b") else plain


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset (before compression), header fields and body of each record after
    the description. Raises ValueError where the content is no ARC or is damaged."""
    source, at, fields = opened(content), 0, None
    try:
        while line := source.readline(LONGEST_LINE):
            start, at = at, at + len(line)
            if not line.strip(b"\r\n"):  # records are set apart by line breaks
                continue
            # A URL may hold spaces; the fields after it don't.
            text = line.decode("utf-8", "replace").rstrip("\r\n")
            values = text.rsplit(" ", len(fields or FIELDS[1]) - 1)
            length = int(values[-1]) if re.fullmatch("[0-9]{1,18}", values[-1]) and line.endswith(b"\n") else -1
            body = source.read(length) if length >= 0 else b""
            if len(body) != length:
                raise ValueError(f"bad ARC header line or length at byte {start}")
            at += length
            if fields is None:
                version = body[:1]
                if not text.startswith("filedesc:") or version not in (b"1", b"2"):
                    raise ValueError("no ARC version block")
                fields = FIELDS[int(version)]
            elif len(values) != len(fields):
                raise ValueError(f"bad ARC header line at byte {start}")
            else:
                yield start, dict(zip(fields, values)), body
    except (EOFError, OSError, zlib.error) as error:
        raise ValueError(f"damaged gzip data after byte {at}") from error


def _record(archive: int, offset: int, fields: dict[str, str], body: bytes) -> tuple:
    split = re.search(rb"\r?\n\r?\n", body) if body.startswith(b"HTTP/") else None
    head, payload = (body[: split.end()], body[split.end():]) if split else (b"", body)
    name = hashlib.md5(f"{archive}:{offset}:{fields['url']}".encode()).digest()
    return (archive, offset, f"<urn:uuid:{uuid.UUID(bytes=name, version=3)}>", fields["url"], fields["ip"], warc_date(fields["date"]), fields["type"],
            head, payload, len(payload), hashlib.sha1(payload).hexdigest(), None)


def read_arc(archives: DataFrame) -> DataFrame:
    """The records of ARC files, with the fields that a WARC record needs.

    Takes `archive` (an integer that names the file) and `content` (the whole
    file, gzipped or not; null or empty: no records); other columns are left out.
    An HTTP record's `head` is its status line and headers, `payload` what follows.

    A damaged archive gives the records before the damage and one more row, whose
    `problem` says what is wrong and where; it is null for all records."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], _NAMES)
        for batch in portions(batches, "content"):
            rows, size = [], 0
            for archive, content in zip(batch.column("archive").to_pylist(), batch.column("content").to_pylist()):
                try:
                    for offset, fields, body in arc_records(content or b""):
                        rows.append(_record(archive, offset, fields, body))
                        size += len(body)
                        if size > PORTION:
                            yield table(rows)
                            rows, size = [], 0
                except ValueError as damage:
                    rows.append((archive, *[None] * (len(_NAMES) - 2), str(damage)))
            if rows:
                yield table(rows)

    return archives.select(F.col("archive").cast("long"), "content").mapInArrow(parse, RECORD)


_NAMES = [c.split()[0] for c in RECORD.split(", ")]
_TYPES = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]] for c in RECORD.split(", ")]


def with_revisits(records: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Add record_type and `original`. Of records with equal payloads of at
    least `min_bytes`, the one with the largest (archive, offset) stays a
    response, and the others are revisits of it. Records without HTTP headers
    are resources unless they are revisits."""
    largest = F.max(F.struct("archive", "offset", "record_id", "url", "date"))
    originals = records.where(F.col("payload_bytes") >= min_bytes).groupBy(F.col("payload_digest").alias("_digest"), F.col("payload_bytes").alias("_bytes")).agg(largest.alias("original"), F.count("*").alias("_copies"))
    originals = originals.where("_copies > 1").drop("_copies")
    joined = records.join(originals, (records["payload_digest"] == originals["_digest"]) & (records["payload_bytes"] == originals["_bytes"]), "left")
    revisit = F.col("original.record_id") != F.col("record_id")
    return joined.withColumn("record_type", F.when(revisit, "revisit").when(F.length("head") > 0, "response").otherwise("resource")).withColumn(
        "original", F.when(revisit, F.col("original"))).drop("_digest", "_bytes")


def warc_record() -> Column:
    """A WARC record up to the two line breaks that end it. A revisit keeps the
    HTTP headers and leaves out the payload. `WARC-Payload-Length` and the
    `ARC-` fields, which tell where a record came from, are extensions."""
    revisit = F.col("record_type") == "revisit"
    body = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    http = F.length("head") > 0
    fields = [
        ("WARC-Type", F.col("record_type")), ("WARC-Record-ID", F.col("record_id")), ("WARC-Date", F.col("date")), ("WARC-Target-URI", F.col("url")),
        ("WARC-IP-Address", F.when(~F.col("ip").isin("", "-", "0.0.0.0"), F.col("ip"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")), ("WARC-Payload-Length", F.col("payload_bytes").cast("string")),
        ("WARC-Block-Digest", F.concat(F.lit("sha1:"), F.sha1(body))),
        ("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        ("WARC-Refers-To", F.col("original.record_id")), ("WARC-Refers-To-Target-URI", F.col("original.url")), ("WARC-Refers-To-Date", F.col("original.date")),
        ("ARC-Archive", F.col("archive").cast("string")), ("ARC-Offset", F.col("offset").cast("string")), ("ARC-Refers-To-Archive", F.col("original.archive").cast("string")),
        ("Content-Type", F.when(http, F.lit("application/http; msgtype=response")).otherwise(F.col("type"))), ("Content-Length", F.length(body).cast("string")),
    ]
    lines = F.concat_ws(BREAK, F.lit("WARC/1.1"), *(F.concat(F.lit(f"{name}: "), value) for name, value in fields), F.lit(BREAK))
    return F.concat(lines.cast("binary"), body)


def write_warc(records: DataFrame, path: str, min_bytes: int = 1000) -> None:
    """Write ARC records as WARC files to a new folder. Each record is a gzip member
    of its own, so that a reader can jump to it; rows with a `problem` are left out."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "record"):
            members = [gzip.compress(record.as_py() + 2 * BREAK.encode(), 6, mtime=0) for record in batch.column("record")]
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    whole = with_revisits(records.where("problem is null"), min_bytes).select(warc_record().alias("record"))
    # The text writer puts its separator after each value and changes nothing else.
    # An empty gzip member, byte for byte, is one that readers pass over.
    empty = gzip.compress(b"", mtime=0).decode("latin-1")
    members = whole.mapInArrow(compress, "member binary").select(F.col("member").cast("string").alias("value"))
    members.write.mode("errorifexists").option("encoding", "ISO-8859-1").option("lineSep", empty).text(path)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and body of each record of a WARC file,
    gzipped or not. Raises ValueError where it holds something else."""
    source = opened(content)
    while version := source.readline():
        if not version.strip():  # line breaks end a record
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record: {version[:40]!r}")
        lines = iter(lambda: source.readline().decode().removesuffix(BREAK), "")
        fields = {name.lower(): value for name, value in (line.split(": ", 1) for line in lines)}
        yield fields, source.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of a folder of WARC files written from ARC files: archive,
    record_id, record_type, url, payload_bytes, payload_digest and
    refers_to_archive. Raises ValueError if a payload doesn't match its digest."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = []
                for fields, body in warc_records(batch.column("content")[i].as_py()):
                    digest, size, kind = fields["warc-payload-digest"].removeprefix("sha1:"), int(fields["warc-payload-length"]), fields["warc-type"]
                    if kind != "revisit" and hashlib.sha1(body[len(body) - size:]).hexdigest() != digest:
                        raise ValueError(f"damaged payload of {fields['warc-record-id']}")
                    number = lambda name: int(fields[name]) if name in fields else None
                    rows.append((number("arc-archive"), fields["warc-record-id"], kind, fields.get("warc-target-uri"), size, digest, number("arc-refers-to-archive")))
                if rows:
                    kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["archive", "record_id", "record_type", "url", "payload_bytes", "payload_digest", "refers_to_archive"]
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInArrow(parse, "archive long, record_id string, record_type string, url string, payload_bytes long, payload_digest string, refers_to_archive long")
