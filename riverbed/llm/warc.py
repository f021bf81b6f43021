"""Web archives (WARC 1.1) as a Spark data source, read header first, written without copies.

Every record is a gzip member of its own. Members written here carry their compressed length
in the gzip extra field ``sl``, so a reader that has seen a record's headers can jump over its
payload; archives without it, and uncompressed ones, are read as well.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    In,
    InputPartition,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from riverbed.llm.storage import filesystem
from riverbed.session import materialise

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type",
           "target_uri": "warc-target-uri", "refers_to": "warc-refers-to",
           "payload_digest": "warc-payload-digest"}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_AHEAD = 4096


def parse_headers(block: bytes) -> dict[str, str]:
    """Named fields of a header block, names in lower case; the first line is skipped."""
    fields = (line.partition(b":") for line in block.split(b"\r\n")[1:])
    return {name.strip().lower().decode(): value.strip().decode("utf-8", "replace")
            for name, _, value in fields if name}


class Record:
    """The record at the position of an open archive: first its headers, then its block."""

    def __init__(self, source: io.BufferedReader):
        self.source, self.end, self.held = source, None, b""
        start = source.tell()
        self.packed = source.peek(2)[:2] == b"\x1f\x8b"
        self.inflate = None
        if self.packed:
            flags = source.read(10)[3]
            extra = source.read(struct.unpack("<H", source.read(2))[0]) if flags & 4 else b""
            if extra[:2] == b"sl":
                self.end = start + struct.unpack("<I", extra[4:8])[0]
            for flag in (8, 16):  # file name and comment end with a zero byte
                while flags & flag and source.read(1) != b"\0":
                    pass
            source.read(2 if flags & 2 else 0)
            self.inflate = zlib.decompressobj(-zlib.MAX_WBITS)
        while b"\r\n\r\n" not in self.held and self.more():
            pass
        head, _, self.held = self.held.partition(b"\r\n\r\n")
        self.headers = parse_headers(head.lstrip())

    def more(self) -> bool:
        """Read on; false at the end of the member or file."""
        if self.packed:
            if self.inflate.eof:
                return False
            data = self.source.read(READ_AHEAD)
            self.held += self.inflate.decompress(data)
            if self.inflate.eof:
                self.source.seek(8 - len(self.inflate.unused_data), io.SEEK_CUR)
            return bool(data)
        data = self.source.read(READ_AHEAD)
        self.held += data
        return bool(data)

    def block(self) -> bytes:
        """The record's content; the archive then stands at the next record."""
        length = int(self.headers["content-length"])
        parts, have = [self.held], len(self.held)
        while have < length + 4:
            self.held = b""
            if not self.more():
                break
            parts.append(self.held)
            have += len(self.held)
        self.held = b"".join(parts)
        content = self.held[:length]
        self.skip()
        return content

    def http_head(self) -> bytes:
        """The HTTP headers at the start of the block, without the rest of it."""
        while b"\r\n\r\n" not in self.held and self.more():
            pass
        return self.held.partition(b"\r\n\r\n")[0]

    def skip(self) -> None:
        """Move the archive to the next record."""
        if self.end is not None:
            self.source.seek(self.end)
        elif self.packed:
            while self.more():
                self.held = b""
        else:
            self.source.seek(int(self.headers["content-length"]) + 4 - len(self.held), io.SEEK_CUR)


@dataclass
class ArchiveFile(InputPartition):
    name: str


class WarcReader(DataSourceReader):
    """One partition per file. Predicates on header fields are checked before any payload."""

    def __init__(self, schema: StructType, options: dict[str, str]):
        self.columns, self.path = schema.names, options["path"]
        self.verify = options.get("verify", "false").lower() == "true"
        self.wanted: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list) -> Iterator:
        for f in filters:
            name = f.attribute[0]
            if name not in HEADERS or not isinstance(f, (EqualTo, In, StringStartsWith)):
                yield f
            elif isinstance(f, StringStartsWith):
                self.wanted.append(("starts", name, f.value))
            else:
                self.wanted.append(("in", name, f.value if isinstance(f, In) else (f.value,)))

    def partitions(self) -> list[ArchiveFile]:
        store, folder = filesystem(self.path)
        found = store.get_file_info(fs.FileSelector(folder))
        return [ArchiveFile(f.path) for f in sorted(found, key=lambda f: f.path)
                if f.is_file and f.base_name.endswith((".warc", ".warc.gz"))]

    def fields(self, headers: dict[str, str]) -> dict[str, str | None]:
        found = {name: headers.get(header) for name, header in HEADERS.items()}
        for name in ("record_id", "refers_to"):
            found[name] = found[name] and found[name].strip("<>")
        if found["payload_digest"]:
            found["payload_digest"] = found["payload_digest"].rpartition(":")[2]
        return found

    def passes(self, row: dict[str, str | None]) -> bool:
        return all(row[name] is not None and (row[name].startswith(value) if kind == "starts"
                                              else row[name] in value)
                   for kind, name, value in self.wanted)

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        store, _ = filesystem(self.path)
        rows, held = [], 0
        with io.BufferedReader(store.open_input_file(partition.name), 1 << 20) as source:
            while source.peek(1):
                record = Record(source)
                row = self.fields(record.headers)
                if not self.passes(row):
                    record.skip()
                    continue
                payload = None
                if row["record_type"] == "response" and (self.verify or "payload" in self.columns):
                    head, _, payload = record.block().partition(b"\r\n\r\n")
                    if self.verify and digest(payload) != row["payload_digest"]:
                        raise ValueError(f"payload of {row['record_id']} does not match its digest")
                else:
                    head = record.http_head() if "payload_bytes" in self.columns else b""
                    record.skip()
                size = parse_headers(head).get("content-length")
                rows.append(row | {"payload_bytes": size and int(size), "payload": payload})
                held += len(payload or b"") * ("payload" in self.columns)
                if len(rows) >= 5000 or held > 8 << 20:
                    yield self.as_batch(rows)
                    rows, held = [], 0
        if rows:
            yield self.as_batch(rows)

    def as_batch(self, rows: list[dict]) -> pa.RecordBatch:
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        return pa.RecordBatch.from_arrays(
            [pa.array([r[c] for r in rows], kinds.get(c, pa.string())) for c in self.columns],
            self.columns)


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives note it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def member(data: bytes) -> bytes:
    """One gzip member with its lengths in the extra field."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = packer.compress(data) + packer.flush()
    length = 10 + 2 + 12 + len(body) + 8
    return (struct.pack("<4BI2B", 0x1F, 0x8B, 8, 4, 0, 0, 255) + struct.pack("<H", 12) + b"sl"
            + struct.pack("<HII", 8, length, len(data) & 0xFFFFFFFF) + body
            + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str | None


class WarcWriter(DataSourceArrowWriter):
    """Each task writes a file under a pending name; the commit puts the files in place."""

    def __init__(self, path: str):
        self.path, self.run = path, uuid.uuid4().hex[:8]
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def record(self, row: dict) -> bytes:
        payload = row["payload"] or b""
        http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                f"Content-Length: {len(payload)}\r\n\r\n").encode()
        block = http + (payload if row["record_type"] == "response" else b"")
        headers = {"WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"] and f"<{row['record_id']}>",
                   "WARC-Date": self.date, "WARC-Target-URI": row["target_uri"],
                   "WARC-Payload-Digest": f"sha1:{digest(payload)}"}
        if row["refers_to"] is not None:
            headers |= {"WARC-Refers-To": f"<{row['refers_to']}>", "WARC-Profile": PROFILE}
        headers |= {"Content-Type": "application/http;msgtype=response",
                    "Content-Length": str(len(block))}
        lines = [f"{k}: {' '.join(v.split())}\r\n" for k, v in headers.items() if v is not None]
        return f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + block + b"\r\n\r\n"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        store, folder = filesystem(self.path)
        name, out = f"part-{self.run}-{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            for at in range(0, batch.num_rows, 200):
                if out is None:
                    store.create_dir(f"{folder}/_pending", recursive=True)
                    out = store.open_output_stream(f"{folder}/_pending/{name}", compression=None)
                for row in batch.slice(at, 200).to_pylist():
                    out.write(member(self.record(row)))
        if out is None:
            return WrittenFile(None)
        out.close()
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        store, folder = filesystem(self.path)
        store.create_dir(folder, recursive=True)
        for name in (m.name for m in messages if m and m.name):
            store.move(f"{folder}/_pending/{name}", f"{folder}/{name}")

    def abort(self, messages: list[WrittenFile | None]) -> None:
        store, folder = filesystem(self.path)
        for name in (m.name for m in messages if m and m.name):
            store.delete_file(f"{folder}/_pending/{name}")


class WarcDataSource(DataSource):
    """``format("warc")``: reads and appends archives in the folder ``path``.

    A read schema without ``payload`` leaves payloads undecoded; option ``verify`` checks
    every payload read against its digest.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, dict(self.options))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives can only be appended to")
        return WarcWriter(self.options["path"])


def page_urn(column: str) -> Column:
    return F.concat(F.lit("urn:page:"), F.col(column).cast("string"))


def mark_revisits(pages: DataFrame, id_col: str, url_col: str, body_col: str,
                  min_bytes: int = 0) -> DataFrame:
    """Records to archive: of equal payloads the smallest id is a response, the others revisit it.

    Payloads under ``min_bytes`` are always responses; a null body is an empty payload. Record
    ids are ``urn:page:<id>``.
    """
    payload = F.coalesce(F.col(body_col), F.lit("")).cast("binary")
    hashed = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("target_uri"),
                          payload.alias("payload"), F.sha1(payload).alias("_sha"))
    copies = materialise(
        hashed.filter(F.octet_length("payload") >= min_bytes).groupBy("_sha")
        .agg(F.min("_id").alias("_first"), F.count("*").alias("_n")).filter("_n > 1")
        .select(F.col("_sha").alias("_copied"), "_first"), "equal-payloads")
    revisit = F.col("_first") != F.col("_id")
    return hashed.join(copies, F.col("_sha") == F.col("_copied"), "left").select(
        page_urn("_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(revisit, page_urn("_first")).alias("refers_to"), "payload")


def write_archives(records: DataFrame, path: str) -> None:
    """Append records, as of ``mark_revisits``, to the archives in ``path``."""
    records.sparkSession.dataSource.register(WarcDataSource)
    records.write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, schema: str = SCHEMA,
                  verify: bool = False) -> DataFrame:
    """Records of the archives in ``path`` with the columns of ``schema``.

    Filters on record type, ids, URI and digest are pushed to the reader, for which this
    switches on the session's predicate pushdown for Python sources.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return (spark.read.format("warc").schema(schema).option("verify", str(verify).lower())
            .load(path))
