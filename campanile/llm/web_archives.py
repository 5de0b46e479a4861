"""Convert legacy ARC archives to WARC files, and read WARC files.

An ARC archive starts with a version block that names its header fields; each record is one
header line, whose last field is the declared length, and that many bytes. The converter makes
the identifiers, dates, types and digests that WARC records need.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campanile.session import scratch_path
from campanile.sources.tables import materialize

LEAST_REVISIT_BYTES = 100
#: Packed bytes that a WARC file holds at most, unless single records take over a sixteenth of it.
FILE_BYTES = 64_000_000
RECORD_END = b"\r\n\r\n"
#: Header fields of each version of the format, as the version block declares them.
ARC_FIELDS = {
    "1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    "2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset",
          "Filename", "Archive-length"],
}
RECORD_SCHEMA = "archive string, offset long, url string, date string, content_type string, http_header string, payload binary"
_BATCH_BYTES = 4_000_000
_RUNS_PER_FILE = 16
_DATED = re.compile(r"(?P<url>.*?) (?P<ip>[0-9.]+|[0-9a-fA-F:.]*:[0-9a-fA-F:.]*|-) (?P<date>[0-9]{14}) (?P<rest>.*)")


def _header_fields(line: str, names: list[str]) -> dict[str, str]:
    """The fields of a record's header line; a URL or content type may hold blanks, and fields may be missing."""
    values = line.split(" ")
    if len(values) == len(names):
        return dict(zip(names, values))
    m = _DATED.fullmatch(line)
    if not m:
        extra = max(len(values) - len(names), 0)
        values = [" ".join(values[:extra + 1]), *values[extra + 1:]]
        return dict(zip(names, values)) if extra else {"URL": values[0]}
    after, rest = m["rest"].split(" "), len(names) - names.index("Content-type") - 1
    content_type = " ".join(after[:-rest]) or (after[0] if len(after) > 1 else "")
    return {"URL": m["url"], "IP-address": m["ip"], "Archive-date": m["date"], "Content-type": content_type}


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str] | None, bytes]]:
    """(offset, header fields, body) of every record of one archive after its version block.

    Reading stops at a header line without a length, or at a body that is shorter than declared:
    what follows can't be told apart. It is then the last item, with None for its fields.
    """
    at, fields = 0, None
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at:end if end >= 0 else len(content)].decode("utf-8", "replace").rstrip()
        if not line:
            at = end + 1 if end >= 0 else len(content)
            continue
        length = re.search(r" ([0-9]+)$", line)
        body = content[end + 1:end + 1 + int(length[1])] if length and end >= 0 else b""
        if not length or end < 0 or len(body) < int(length[1]):
            break
        if fields is None:
            version = body.split(b" ", 1)[0].decode("ascii", "replace")
            if not line.startswith("filedesc:") or version not in ARC_FIELDS:
                break
            fields = ARC_FIELDS[version]
        else:
            yield at, _header_fields(line, fields), body
        at = end + 1 + len(body)
    if at < len(content):
        yield at, None, content[at:]


def _split_http(body: bytes) -> tuple[bytes, bytes]:
    """The HTTP header of a response with its empty line, and the payload."""
    if body.startswith(b"HTTP/"):
        m = re.search(rb"\r?\n\r?\n", body)
        if m:
            return body[:m.end()], body[m.end():]
    return b"", body


def _batches(rows: Iterator[tuple], schema: pa.Schema, size_of: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of bounded size; ``size_of`` is the column that takes the most room."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[size_of])
        if size > _BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _unpacked(content: bytes | None) -> bytes:
    content = content or b""
    return gzip.decompress(content) if content.startswith(b"\x1f\x8b") else content


def unread_archives(archives: DataFrame) -> DataFrame:
    """Archives (archive, content) whose reading stops early: archive, offset and unread_bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*(batch.column(c) for c in ("archive", "content"))):
                for offset, fields, rest in arc_records(_unpacked(content.as_py())):
                    if fields is None:
                        yield pa.RecordBatch.from_arrays([pa.array([name.as_py()], pa.string()), pa.array([offset], pa.int64()),
                                                          pa.array([len(rest)], pa.int64())], ["archive", "offset", "unread_bytes"])

    return archives.select(F.col("archive").cast("string").alias("archive"), "content").mapInArrow(
        run, "archive string, offset long, unread_bytes long")


def read_arc(archives: DataFrame) -> DataFrame:
    """The records of ARC archives (archive: name, content: binary, gzip or plain).

    The date is the archive date as WARC writes it, or null if it isn't one. A null or empty
    archive, or one that does not start with a version block, has no records; ``unread_archives``
    has what could not be read.
    """
    schema = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("url", pa.string()), ("date", pa.string()),
                        ("content_type", pa.string()), ("http_header", pa.string()), ("payload", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for name, content in zip(*(batch.column(c) for c in ("archive", "content"))):
                for offset, fields, body in arc_records(_unpacked(content.as_py())):
                    if fields is None:
                        break
                    header, payload = _split_http(body)
                    d = fields.get("Archive-date", "")
                    date = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z" if re.fullmatch(r"\d{14}", d) else None
                    yield (name.as_py(), offset, fields["URL"], date, fields.get("Content-type"),
                           header.decode("utf-8", "replace"), payload)

    return archives.select(F.col("archive").cast("string").alias("archive"), "content").mapInArrow(
        lambda batches: _batches(rows(batches), schema, 6), RECORD_SCHEMA)


def _record_id(*parts: Column) -> Column:
    """A URN that depends on the record's place alone, so a repeated task writes the same one."""
    h = F.sha2(F.concat_ws("\n", *parts).cast("binary"), 256)
    return F.concat(F.lit("urn:uuid:"), F.concat_ws("-", *(F.substring(h, a, n) for a, n in (
        (1, 8), (9, 4), (13, 4), (17, 4), (21, 12)))))


def to_warc_records(records: DataFrame, first: Column) -> DataFrame:
    """Give ARC records identifiers, digests and types.

    Adds record_id, digest (SHA-256 of the payload, lower-case hex), record_type and refers_to.
    Of records with equal payloads of at least ``LEAST_REVISIT_BYTES`` bytes, the one with the
    smallest ``first`` is the response, with ties to the smallest (archive, offset); the others
    revisit it. Null values of ``first`` come last. One row per repeated payload is joined back,
    and the join may split a payload that very many records share.
    """
    named = records.withColumns({
        "digest": F.sha2("payload", 256), "record_id": _record_id(F.col("archive"), F.col("offset").cast("string")),
        "rank": F.struct(first.isNull().alias("none"), first.alias("first"), F.col("archive"), F.col("offset"))})
    repeated = (named.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest")
                .agg(F.min_by("record_id", "rank").alias("response_id"), F.count("*").alias("copies"))
                .where("copies > 1").drop("copies"))
    revisits = F.coalesce(F.col("response_id") != F.col("record_id"), F.lit(False))
    return named.join(repeated, "digest", "left").select(
        *records.columns, "record_id", "digest", F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.when(revisits, F.col("response_id")).alias("refers_to"))


def _packed_records(file_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pack records into runs of gzip members, one a record; a run takes its share of ``file_bytes`` or is one record.

    Spark's text writer ends each run with the separator ``\\0``. That is also the last byte of every
    member of up to 16 MB, which is left out here. After a longer record an empty member follows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            members = b"".join(held)
            if not members.endswith(b"\0"):
                members += gzip.compress(b"", mtime=0)
            return pa.RecordBatch.from_arrays([pa.array([members[:-1]], pa.binary())], ["value"])

        for batch in batches:
            for record in batch.column("value"):
                member = gzip.compress(record.as_py() + RECORD_END, 4, mtime=0)
                if held and (size + len(member)) * _RUNS_PER_FILE > file_bytes:
                    yield flush()
                    held, size = [], 0
                held.append(member)
                size += len(member)
        if held:
            yield flush()

    return run


def write_warc(records: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Write records as WARC files, one gzip member a record, so that tools can read from any record on.

    ``file_bytes`` bounds a file as ``FILE_BYTES`` does. A revisit keeps its HTTP header and leaves out the payload. Spark's writer gives the files
    names that end in ``.txt``; tools that go by names want them to end in ``.warc.gz``. An
    empty table gives no records.
    """
    revisit = F.col("record_type") == "revisit"
    block = F.concat("http_header", F.when(revisit, "").otherwise(F.col("payload").cast("string")))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(name + ": "), value, F.lit("\r\n"))

    http = F.col("http_header") != ""
    header = F.concat_ws(
        "", F.lit("WARC/1.1\r\n"), field("WARC-Type", F.when(http | revisit, F.col("record_type")).otherwise("resource")),
        field("WARC-Record-ID", F.concat(F.lit("<"), F.col("record_id"), F.lit(">"))),
        field("WARC-Date", F.coalesce("date", F.lit("1970-01-01T00:00:00Z"))), field("WARC-Target-URI", F.col("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        field("WARC-Refers-To", F.concat(F.lit("<"), F.col("refers_to"), F.lit(">"))),
        field("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        field("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        field("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    (records.select(F.concat(header, block).cast("binary").alias("value"))
     .mapInArrow(_packed_records(file_bytes), "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", _RUNS_PER_FILE).text(path))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files: record_id, record_type, url, date, refers_to, http_header, payload.

    Files are read by Spark and unpacked as a stream, record by record, by their declared lengths.
    """
    names = ["record_id", "record_type", "url", "date", "refers_to", "http_header", "payload"]
    schema = pa.schema([(n, pa.binary() if n == "payload" else pa.string()) for n in names])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for content in batch.column("content"):
                content = content.as_py()
                file = io.BytesIO(content)
                file = gzip.GzipFile(fileobj=file) if content.startswith(b"\x1f\x8b") else file
                while line := file.readline():
                    if not line.startswith(b"WARC/"):
                        continue
                    fields = {}
                    while (line := file.readline()).strip():
                        name, _, value = line.decode("utf-8", "replace").partition(":")
                        fields[name.lower()] = value.strip()
                    header, payload = _split_http(file.read(int(fields["content-length"])))
                    yield (fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri"),
                           fields.get("warc-date"), fields.get("warc-refers-to", "").strip("<>") or None,
                           header.decode("utf-8", "replace"), payload)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        lambda batches: _batches(rows(batches), schema, 6), ", ".join(
            f"{n} {'binary' if n == 'payload' else 'string'}" for n in names))


def archived_payloads(records: DataFrame, key: Column) -> DataFrame:
    """Size and digest of the full payload of every read record, and what it revisits.

    Returns key, payload_bytes, payload_digest (lower-case hex SHA-256), record_type and
    refers_to (the key of the response); a revisit has the facts of the response it refers to.
    """
    spark = records.sparkSession
    facts = materialize(records.select(
        key.alias("key"), "record_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("bytes"),
        F.sha2("payload", 256).alias("digest")), scratch_path(spark, "archived"))
    responses = facts.where("refers_to is null").select(
        F.col("record_id").alias("refers_to"), F.col("key").alias("response"), F.col("bytes").alias("full_bytes"),
        F.col("digest").alias("full_digest"))
    revisits = facts.where("refers_to is not null").join(responses, "refers_to", "left")
    return facts.where("refers_to is null").select(
        "key", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type",
        F.lit(None).cast(facts.schema["key"].dataType).alias("refers_to")).union(
        revisits.select("key", "full_bytes", "full_digest", "record_type", "response"))


def convert_archives(archives: DataFrame, path: str, first: Column | None = None) -> DataFrame:
    """Convert ARC archives (archive, content) to WARC files under ``path``.

    ``first`` ranks records with equal payloads (see ``to_warc_records``); by default the earliest
    capture is the response. Returns the archives that could not be read to their end (see
    ``unread_archives``); they are read again when that table is used.
    """
    write_warc(to_warc_records(read_arc(archives), F.col("date") if first is None else first), path)
    return unread_archives(archives)
