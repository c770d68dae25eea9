"""Web archives (WARC 1.1) as a Spark data source, and an archive of unique payloads.

Reading: each archive file is one partition. A record's headers are parsed first; filters on
``type`` and on the other header columns are pushed into the source, and the payload of a
record that they exclude is skipped, not decoded. The path may be a file or a folder,
compressed (``.warc.gz``) or not. With option ``payloads`` set to ``false`` no payload is
decoded at all.

Writing: every task writes one file of gzip members, one per record, each with its length in
the gzip header's "sl" field, so that readers can jump over it. The job's commit lists the
files of successful tasks in a manifest, and readers of the folder go by it; files of failed
or repeated attempts are therefore never read. Paths may be in any store that
``pyarrow.fs`` opens.

``write_archives`` stores each payload once: of records with equal payloads the one with the
smallest id is a response and the others are revisits that refer to it. Null payloads count
as empty. Ids should be unique; a null id is written as such and never referred to unless
all ids of its payload are null.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)

from orchard.llm.joins import broadcast_if_small
from orchard.sources.storage import materialize, read_table, run_folder

MANIFEST = "_manifest.json"
HEADERS = {
    "type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "payload_length": "X-Payload-Length",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload binary"
BATCH_BYTES = 8 << 20
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def format_record(fields: dict[str, str | None], payload: bytes | None) -> bytes:
    """One record; ``fields`` go by column name. Line breaks in header values are escaped."""
    lines = [f"{HEADERS[c]}: {re.sub('[\\x00-\\x1f]', lambda m: f'%{ord(m[0]):02X}', v)}"
             for c, v in fields.items() if v is not None]
    block = b"" if payload is None else _HTTP + payload
    if fields["type"] == "revisit":
        lines.append(f"WARC-Profile: {_REVISIT_PROFILE}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return b"\r\n".join([b"WARC/1.1", *(x.encode() for x in lines), b"", block, b"", b""])


def gzip_member(data: bytes) -> bytes:
    """``data`` as a gzip member that says its own length."""
    deflate = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    head = struct.pack("<4sIBBH2sHII", b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, 24 + len(body) + 8, len(data))
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def _headers(text: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in text.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _payload(headers: dict[str, str], block: bytes) -> bytes | None:
    """What follows the HTTP headers, or the whole block of a record without them."""
    if headers.get("warc-type") == "revisit":
        return None
    return block.partition(b"\r\n\r\n")[2] if "application/http" in headers.get("content-type", "") else block


def _measured_members(file, wanted) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Records of a file whose gzip members say their length."""
    while head := file.read(24):
        at, size = file.tell() - 24, struct.unpack("<I", head[16:20])[0]
        inflate, text, left = zlib.decompressobj(-15), b"", size - 32
        while b"\r\n\r\n" not in text and left > 0:
            part = file.read(min(left, 4096))
            left -= len(part)
            text += inflate.decompress(part)
        head_text, _, block = text.partition(b"\r\n\r\n")
        headers = _headers(head_text)
        want, payload = wanted(headers)
        if want and payload:
            block += inflate.decompress(file.read(left)) + inflate.flush()
            yield headers, _payload(headers, block[: int(headers["content-length"])])
        elif want:
            yield headers, None
        file.seek(at + size)


def _plain_records(file, wanted) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Records of an uncompressed stream."""
    while line := file.readline():
        if not line.strip():
            continue
        text = line
        while (line := file.readline()).strip():
            text += line
        headers = _headers(text)
        length = int(headers.get("content-length", 0))
        want, payload = wanted(headers)
        if want and payload:
            yield headers, _payload(headers, file.read(length))
        else:
            file.seek(length, 1)
            if want:
                yield headers, None


def read_records(file, wanted) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """(headers, payload) of the records for which ``wanted(headers)`` gives (True, whether
    the payload is needed)."""
    start = file.read(16)
    file.seek(0)
    if start[:4] == b"\x1f\x8b\x08\x04" and start[12:14] == b"sl":
        return _measured_members(file, wanted)
    plain = gzip.GzipFile(fileobj=file) if start[:2] == b"\x1f\x8b" else io.BufferedReader(file)
    return _plain_records(plain, wanted)


@dataclass
class ArchiveFile(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.payloads = options.get("payloads", "true").lower() != "false"
        self.allowed: list[tuple[str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute[0] in HEADERS:
                self.allowed.append((f.attribute[0], tuple(f.value) if isinstance(f, In) else (f.value,)))
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        store, path = fs.FileSystem.from_uri(self.path)
        if store.get_file_info(path).type == fs.FileType.File:
            return [ArchiveFile(path)]
        if store.get_file_info(f"{path}/{MANIFEST}").type == fs.FileType.File:
            with store.open_input_stream(f"{path}/{MANIFEST}") as f:
                return [ArchiveFile(f"{path}/{name}") for name in json.loads(f.read())]
        found = store.get_file_info(fs.FileSelector(path, recursive=True))
        return [ArchiveFile(f.path) for f in found if f.path.endswith((".warc", ".warc.gz"))]

    def _wanted(self, headers: dict[str, str]) -> tuple[bool, bool]:
        return all(headers.get(HEADERS[c].lower()) in values for c, values in self.allowed), self.payloads

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*((c, pa.string()) for c in HEADERS), ("payload", pa.binary())])
        rows, size = [], 0
        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(partition.path) as file:
            for headers, payload in read_records(file, self._wanted):
                rows.append({c: headers.get(name.lower()) for c, name in HEADERS.items()} | {"payload": payload})
                size += len(payload or b"") + 500
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.path = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, path = fs.FileSystem.from_uri(self.path)
        store.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{path}/{name}", compression=None) as file:
            for batch in iterator:
                for row in range(batch.num_rows):
                    fields = {c: batch.column(c)[row].as_py() for c in HEADERS}
                    file.write(gzip_member(format_record(fields, batch.column("payload")[row].as_py())))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, path = fs.FileSystem.from_uri(self.path)
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{MANIFEST}", compression=None) as file:
            file.write(json.dumps([m.name for m in messages if m]).encode())


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make format ``warc`` known to the session and let filters reach Python sources."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def read_archives(spark: SparkSession, path: str, **headers: str) -> DataFrame:
    """The records of an archive whose headers have the given values, such as
    ``type="response"``.

    Each call loads the archive anew: Spark keeps pushed filters with a loaded source, so one
    loaded table must not be read with different filters.
    """
    register(spark)
    records = spark.read.format("warc").load(path)
    for column, value in headers.items():
        records = records.where(F.col(column) == value)
    return records


def write_archives(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 0,
    id_column: str = "page_id", uri_column: str = "url", payload_column: str = "html",
) -> None:
    """Write ``pages`` to ``folder/archives``. Payloads of fewer than ``min_revisit_bytes``
    bytes are stored each time. Record ids are ``<urn:page:ID>``."""
    register(pages.sparkSession)
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    given = pages.select(
        F.col(id_column).alias("id"), F.col(uri_column).alias("target_uri"), payload.alias("payload"),
        F.octet_length(payload).alias("length"), F.sha1(payload).alias("sha1"),
    )
    # Only payloads that occur twice or more take part in the lookup.
    shared = materialize(
        pages.sparkSession,
        given.where(F.col("length") >= min_revisit_bytes).groupBy("sha1").agg(
            F.min("id").alias("first"), F.count(F.lit(1)).alias("n")
        ).where("n > 1").select("sha1", "first"),
        f"{folder}/shared",
    )
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    urn = lambda c: F.format_string("<urn:page:%s>", c.cast("string"))
    given.join(broadcast_if_small(shared), "sha1", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("type"),
        urn(F.col("id")).alias("record_id"),
        "target_uri",
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.concat(F.lit("sha1:"), _base32("sha1")).alias("payload_digest"),
        F.when(revisit, urn(F.col("first"))).alias("refers_to"),
        F.col("length").cast("string").alias("payload_length"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(f"{folder}/archives")


def _base32(sha1: str):
    """Base32 of a hexadecimal SHA-1, five bits to a letter."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    bits = F.concat(*[F.lpad(F.conv(F.substring(sha1, 1 + 10 * i, 10), 16, 2), 40, "0") for i in range(4)])
    return F.concat(*[
        F.substring(F.lit(letters), F.conv(F.substring(bits, 1 + 5 * i, 5), 2, 10).cast("int") + 1, F.lit(1))
        for i in range(32)
    ])


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page and report each record as read back from the archives.

    Length and digest of a response are those of the payload read; a revisit has those of the
    response that it refers to in its headers.
    """
    folder = run_folder(spark, "warc")
    pages = read_table(spark, tables, "pages")
    write_archives(pages, folder)
    id_type = pages.schema["page_id"].dataType.simpleString()
    page = lambda c: F.regexp_extract(c, "^<urn:page:(.*)>$", 1).cast(id_type)
    digest = F.when(F.col("payload").isNull(), F.substring_index("payload_digest", ":", -1)).otherwise(
        _base32("payload_sha1")
    )
    return read_archives(spark, f"{folder}/archives").withColumn("payload_sha1", F.sha1("payload")).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload"), F.col("payload_length")).cast("long").alias("payload_bytes"),
        digest.alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )
