"""Conversion of legacy ARC web archives to WARC, and reading of WARC files.

An ARC file starts with a record that names its version, and each record with
one line whose fields depend on that version. The line's last field is the
length of what follows. The converter gives every record what WARC asks for: an
identifier, a timestamp, a type and a digest of its payload. Of several records
with the same payload the first stays a response; the others become revisits
that refer to it and hold only their HTTP headers.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.llm.stored import stored

#: Number of fields in a record's first line, by version of the ARC format.
ARC_FIELDS = {"1": 5, "2": 10}
RECORD_END = "\r\n\r\n"
#: WARC files end after so many records.
RECORDS_PER_FILE = 4096
#: Up to so many revisits are sent to all tasks, which then needn't shuffle archives.
SMALL_REVISITS = 500_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


class ArcRecord(NamedTuple):
    offset: int
    url: str
    ip: str
    date: str
    mime: str
    block: bytes
    truncated: bool


def opened(content: bytes) -> BinaryIO:
    """The archive's bytes as a stream, unpacked on the way if they are compressed."""
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content[:2] == b"\x1f\x8b" else stream


def arc_records(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Records of an ARC file in order, without those that describe the file.

    A record cut off by the end of the file is marked as truncated. A line that
    doesn't follow the file's version raises ValueError with its offset.
    """
    n_fields, at = ARC_FIELDS["1"], 0
    while line := stream.readline():
        offset, at = at, at + len(line)
        if not line.strip():
            continue
        is_description = line.startswith(b"filedesc:")
        # Only the URL may hold spaces. The line on the file itself has five fields in any version.
        fields = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", (5 if is_description else n_fields) - 1)
        if len(fields) != (5 if is_description else n_fields) or not fields[-1].isdigit():
            raise ValueError(f"no ARC record at offset {offset}: {line[:100]!r}")
        block = stream.read(int(fields[-1]))
        at += len(block)
        if is_description:
            n_fields = ARC_FIELDS[block.split(maxsplit=1)[0].decode()]
        else:
            yield ArcRecord(offset, *fields[:4], block, len(block) < int(fields[-1]))


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers, with the empty line after them, and payload; no headers if it isn't a response."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, between, payload = block.partition(b"\r\n\r\n")
    return head + between, payload


def header(headers: bytes, name: str) -> str | None:
    found = re.search(rb"^" + re.escape(name.encode()) + rb":[ \t]*([^\r\n]*)", headers, re.IGNORECASE | re.MULTILINE)
    return found[1].decode("utf-8", "replace").strip() if found else None


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(file: str, offset: int) -> str:
    """The same identifier whenever the record at this place is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}#{offset}')}>"


def warc_date(date: str) -> str:
    """ISO form of an ARC date, whose missing last parts are taken as the earliest possible."""
    d = date + "00000101000000"[len(date) :]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def warc_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """A record without the two line ends that follow it. Fields of None are left out."""
    lines = [f"{k}: {v}" for k, v in {**fields, "Content-Length": str(len(block))}.items() if v is not None]
    return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode("utf-8") + block


def converted(file: str, record: ArcRecord, original: str | None) -> bytes:
    """The WARC record for an ARC record; ``original``: the response it revisits, if any."""
    headers, payload = http_parts(record.block)
    kind = "revisit" if original else "response" if headers else "resource"
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id(file, record.offset),
        "WARC-Date": warc_date(record.date),
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": record.ip,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": original,
        "WARC-Profile": SAME_PAYLOAD if original else None,
        "WARC-Truncated": "length" if record.truncated else None,
        "Content-Type": "application/http; msgtype=response" if headers else record.mime,
    }
    return warc_record(fields, headers if original else record.block)


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``content`` of the files in ``folder``; each must fit in a task's memory."""
    return spark.read.format("binaryFile").load(folder).select("path", "content")


def convert_arc_folder(spark: SparkSession, arc_folder: str, warc_folder: str, order_header: str = "", records_per_file: int = RECORDS_PER_FILE) -> None:
    """Writes the records of all ARC files in a folder as WARC files to a new folder.

    Among HTTP responses with equal payloads the first is the one with the smallest
    number in the HTTP header ``order_header``, then the earliest date. Records
    without that header come before others. An empty folder gives no records. Each WARC
    file has ``records_per_file`` records at most, the one that describes it included.
    """

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows = []
                for r in arc_records(opened(content)):
                    headers, payload = http_parts(r.block)
                    number = header(headers, order_header) if order_header else None
                    if headers:
                        rows.append((path, record_id(path, r.offset), payload_digest(payload), int(number) if number else None, r.date))
                yield pd.DataFrame(rows, columns=["path", "id", "digest", "number", "date"]).astype({"number": "Int64"})

    archives = archive_files(spark, arc_folder)
    index = stored(archives.mapInPandas(indexed, "path string, id string, digest string, number bigint, date string"), "arc-index")
    firsts = index.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct("number", "date", "id"))["id"].alias("original"))
    repeated = stored(firsts.where("n > 1"), "arc-originals")
    revisits = (
        index.join(repeated, "digest").where("id != original").groupBy("path").agg(F.map_from_entries(F.collect_list(F.struct("id", "original"))).alias("originals"))
    )  # a map has no more entries than its archive has records
    if (repeated.agg(F.sum("n")).first()[0] or 0) <= SMALL_REVISITS:
        revisits = F.broadcast(revisits)

    def rewritten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        about = b"software: cobasket\r\nformat: WARC File Format 1.0\r\n"
        info = {"WARC-Type": "warcinfo", "WARC-Record-ID": "", "WARC-Date": "1970-01-01T00:00:00Z", "Content-Type": "application/warc-fields"}
        written = 0
        for batch in batches:
            for path, content, originals in zip(batch["path"], batch["content"], batch["originals"], strict=True):
                known = dict(originals or {})
                rows, size = [], 0
                for r in arc_records(opened(content)):
                    if written % records_per_file == 0:
                        info["WARC-Record-ID"] = f"<urn:uuid:{uuid.uuid4()}>"
                        rows.append(warc_record(info, about))
                        written += 1
                    written += 1
                    rows.append(converted(path, r, known.get(record_id(path, r.offset))))
                    size += len(rows[-1])
                    if size > 8 << 20:
                        yield pd.DataFrame({"record": rows})
                        rows, size = [], 0
                yield pd.DataFrame({"record": rows})

    records = archives.join(revisits, "path", "left").mapInPandas(rewritten, "record binary")
    # A cast from binary keeps all bytes, and the two line ends that close a record are the writer's separator.
    lines = records.select(F.col("record").cast("string")).write.option("lineSep", RECORD_END).option("compression", "gzip")
    lines.option("maxRecordsPerFile", records_per_file).text(warc_folder)


def read_warc_folder(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """Records of all WARC files in ``folder`` but those that describe a file.

    ``http_headers`` and ``payload`` are the two parts of the block. A revisit has no
    payload of its own: ``payload_bytes`` and ``payload_digest`` are those of the
    response it refers to by ``refers_to``. ``payload`` False leaves that column out.
    """

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                stream, rows, size = opened(content), [], 0
                while line := stream.readline():
                    if not line.strip():
                        continue
                    head = b"".join(iter(stream.readline, b"\r\n"))
                    block = stream.read(int(header(head, "Content-Length") or 0))
                    kind = header(head, "WARC-Type")
                    if kind == "warcinfo":
                        continue
                    http, body = http_parts(block)
                    length = int(header(http, "Content-Length") or 0) if kind == "revisit" else len(body)
                    digest = (header(head, "WARC-Payload-Digest") or "").removeprefix("sha1:")
                    names = ("WARC-Record-ID", "WARC-Refers-To", "WARC-Target-URI", "WARC-Date")
                    rows.append((kind, *(header(head, n) for n in names), digest, length, http.decode("utf-8", "replace"), *[body] * payload))
                    size += len(block)
                    if size > 8 << 20:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns)

    columns = ["record_type", "id", "refers_to", "url", "date", "payload_digest", "payload_bytes", "http_headers", *["payload"] * payload]
    kinds = {"payload_bytes": "bigint", "payload": "binary"}
    return archive_files(spark, folder).mapInPandas(parsed, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns))
