"""A Spark data source that writes and reads web archives (WARC 1.1)."""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition,
                                    StringStartsWith, WriterCommitMessage)

SCHEMA = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
HEADER_OF = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
             "date": "warc-date", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
# Each write adds an index of its own, whose name starts so.
INDEX = "_index"
READ_BYTES = 1 << 20
BATCH_BYTES = 8 << 20


def _escaped(value: str | None) -> str:
    """A header's value on one line: control characters as percent escapes."""
    return "".join(f"%{ord(c):02X}" if ord(c) < 32 or ord(c) == 127 else c for c in value or "")


def record_bytes(record: dict) -> bytes:
    """One record, compressed as a gzip member of its own.

    The block is an HTTP response. A revisit keeps the response's headers, with the payload's full length,
    and leaves the payload out.
    """
    payload = record["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['payload_bytes']}\r\n\r\n"
    block = http.encode() + (b"" if record["record_type"] == "revisit" else payload)
    lines = ["WARC/1.1", f"WARC-Type: {record['record_type']}", f"WARC-Record-ID: <{_escaped(record['record_id'])}>",
             f"WARC-Date: {_escaped(record['date'])}", f"WARC-Payload-Digest: {_escaped(record['payload_digest'])}"]
    if record["target_uri"] is not None:
        lines.append(f"WARC-Target-URI: {_escaped(record['target_uri'])}")
    if record["refers_to"] is not None:
        lines += [f"WARC-Refers-To: <{_escaped(record['refers_to'])}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packer.flush()


class ByteStream:
    """Reads an archive forwards, plain or compressed, and passes over bytes without keeping them."""

    def __init__(self, file):
        self.file, self.held, self.at = file, b"", 0
        start = file.read(2)
        self.packed = start == b"\x1f\x8b"
        self.raw = start
        self.unpacker = zlib.decompressobj(31) if self.packed else None
        # Bytes of all lines taken so far, with their ends.
        self.line_bytes = 0

    def _more(self) -> bool:
        data = b""
        while not data:
            self.raw = self.raw or self.file.read(READ_BYTES)
            if not self.raw:
                return False
            if not self.packed:
                data, self.raw = self.raw, b""
                break
            if self.unpacker.eof:
                self.unpacker = zlib.decompressobj(31)
            data = self.unpacker.decompress(self.raw, READ_BYTES)
            self.raw = self.unpacker.unused_data if self.unpacker.eof else self.unpacker.unconsumed_tail
        self.held, self.at = self.held[self.at:] + data, 0
        return True

    def line(self, most: int | None = None) -> bytes | None:
        """The next line without its end, cut after ``most`` bytes; None at the end of the archive."""
        while (end := self.held.find(b"\n", self.at, None if most is None else self.at + most)) < 0:
            if most is not None and len(self.held) - self.at >= most:
                end = self.at + most - 1
                break
            if not self._more():
                return None
        line = self.held[self.at: end + 1].rstrip(b"\r\n")
        self.line_bytes += end + 1 - self.at
        self.at = end + 1
        return line

    def take(self, size: int) -> bytes:
        """The next ``size`` bytes."""
        parts = []
        while size:
            if self.at == len(self.held) and not self._more():
                raise ValueError("the archive ends within a record")
            part = self.held[self.at: self.at + size]
            parts.append(part)
            self.at, size = self.at + len(part), size - len(part)
        return b"".join(parts)

    def skip(self, size: int) -> None:
        """Pass over ``size`` bytes; in a plain archive, without reading those that aren't held."""
        held = min(size, len(self.held) - self.at)
        self.at, size = self.at + held, size - held
        if size and not self.packed:
            self.file.seek(size - len(self.raw), 1)
            self.raw = b""
            return
        while size:
            if not self._more():
                raise ValueError("the archive ends within a record")
            held = min(size, len(self.held))
            self.at, size = held, size - held


def _headers(stream: ByteStream) -> dict[str, str]:
    headers = {}
    while line := stream.line():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


def read_records(file, wanted, payload: bool) -> Iterator[dict]:
    """The records of one archive that ``wanted`` accepts by their headers.

    The headers come first. The block of a record that isn't wanted, and payloads if ``payload`` is false,
    are passed over without being gathered or decoded.
    """
    stream = ByteStream(file)
    while (line := stream.line()) is not None:
        if not line.startswith(b"WARC/"):
            if line:
                raise ValueError(f"not a WARC record: {line[:40]!r}")
            continue
        headers = _headers(stream)
        left = int(headers["content-length"])
        row = {column: headers.get(name) for column, name in HEADER_OF.items()}
        row |= {c: row[c][1:-1] for c in ("record_id", "refers_to") if row[c] and row[c][0] == "<"}
        if not wanted(row, headers):
            stream.skip(left)
            continue
        row |= {"payload_bytes": left, "payload": None}
        if left and headers.get("content-type", "").lower().startswith("application/http"):
            http, block_end = {}, stream.line_bytes + left
            stream.line(left)  # the status
            while (left := block_end - stream.line_bytes) and (line := stream.line(left)):
                name, _, value = line.decode("latin-1").partition(":")
                http[name.strip().lower()] = value.strip()
            row["payload_bytes"] = left = block_end - stream.line_bytes
            # A revisit leaves its payload out. For others the header may be wrong, and the block tells the length.
            if row["record_type"] == "revisit" and (told := http.get("content-length", "")).isascii() and told.isdigit():
                row["payload_bytes"] = int(told)
        if payload and row["record_type"] != "revisit":
            row["payload"] = stream.take(left)
        else:
            stream.skip(left)
        yield row


def _indexes(store: fs.FileSystem, root: str) -> dict[str, dict]:
    """The indexes in a folder by name, without those that a later one replaces."""
    found = {}
    for info in store.get_file_info(fs.FileSelector(root, allow_not_found=True)):
        if info.type == fs.FileType.File and info.base_name.startswith(INDEX) and info.base_name.endswith(".json"):
            with store.open_input_stream(info.path) as f:
                index = json.loads(f.read())
            # A plain list is the only index of a folder's first write.
            found[info.base_name] = index if isinstance(index, dict) else {"archives": index, "replaces": []}
    replaced = {name for index in found.values() for name in index["replaces"]}
    return {name: index for name, index in found.items() if name not in replaced}


@dataclass
class ArchiveFile(InputPartition):
    """One archive, read by one task."""

    path: str


@dataclass
class Written(WriterCommitMessage):
    """The archive that a task has finished, or None if it had no rows."""

    name: str | None


class WarcReader(DataSourceReader):
    """Plans one partition per archive and applies what filters it can to the headers."""

    def __init__(self, options: dict):
        self.path, self.payload = options["path"], str(options.get("payload", "true")).lower() != "false"
        # "Header: value" that records must have, whatever the columns.
        self.header = [part.strip().lower() for part in options.get("header", "").partition(":")[::2]]
        self.filters: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters):
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column in HEADER_OF and isinstance(f, EqualTo):
                self.filters.append(("in", column, (f.value,)))
            elif column in HEADER_OF and isinstance(f, In):
                self.filters.append(("in", column, tuple(f.value)))
            elif column in HEADER_OF and isinstance(f, StringStartsWith):
                self.filters.append(("starts", column, (f.value,)))
            else:
                yield f

    def partitions(self):
        store, root = fs.FileSystem.from_uri(self.path)
        info = store.get_file_info(root)
        if info.type == fs.FileType.File:
            return [ArchiveFile(root)]
        if indexes := _indexes(store, root):
            return [ArchiveFile(f"{root}/{name}") for index in indexes.values() for name in index["archives"]]
        return [ArchiveFile(x.path) for x in store.get_file_info(fs.FileSelector(root))
                if x.type == fs.FileType.File and x.path.endswith((".warc", ".warc.gz"))]

    def _wanted(self, row: dict, headers: dict) -> bool:
        if self.header[0] and headers.get(self.header[0], "").lower() != self.header[1]:
            return False
        return all(row[column] is not None and (row[column] in values if kind == "in" else row[column].startswith(values))
                   for kind, column, values in self.filters)

    def read(self, partition):
        if partition is None:
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        names = [field.partition(" ")[::2] for field in SCHEMA.split(", ")]
        schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in names])
        rows, held = [], 0
        with store.open_input_file(partition.path) as file:
            for row in read_records(file, self._wanted, self.payload):
                rows.append(row)
                held += len(row["payload"] or b"") + 200
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class WarcWriter(DataSourceArrowWriter):
    """Writes one compressed archive per task; the index written at the end names those that count.

    Archives of earlier writes stay. Overwriting deletes nothing: its index names the indexes that it replaces.
    A task that is lost or runs twice leaves an archive that the index doesn't name and no reader opens.
    """

    def __init__(self, options: dict, overwrite: bool = False):
        self.path, self.overwrite = options["path"], overwrite

    def write(self, iterator):
        store, root = fs.FileSystem.from_uri(self.path)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(record_bytes(row))
        if out is None:
            return Written(None)
        out.close()
        return Written(name)

    def commit(self, messages):
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        index = {"archives": [m.name for m in messages if m and m.name],
                 "replaces": sorted(_indexes(store, root)) if self.overwrite else []}
        with store.open_output_stream(f"{root}/{INDEX}-{uuid.uuid4().hex}.json") as f:
            f.write(json.dumps(index).encode())

    def abort(self, messages):
        store, root = fs.FileSystem.from_uri(self.path)
        for message in messages:
            if message and message.name:
                store.delete_file(f"{root}/{message.name}")


class WarcDataSource(DataSource):
    """Spark format ``warc``. Options: ``path``; for reading ``payload`` (false: leave payloads out) and
    ``header`` ("Name: value", which records must have)."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite):
        return WarcWriter(dict(self.options), overwrite)


def register_warc(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session and let Spark hand filters to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_pages(pages: DataFrame, least_bytes: int = 100, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """The WARC records of ``page_id, url, html``, with repeated payloads as revisits.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the smallest page_id is the
    response and the others revisit it; smaller payloads are all responses. Payloads are grouped by
    digest, and only ids and digests are shuffled for it. A null html is an empty payload, a null url has no header. A page
    without a page_id is a response that nothing refers to. Repeated rows of the response's page_id stay responses.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").alias("target_uri"),
                        payload.alias("payload"))
    digest = F.sha2("payload", 256)
    large = rows.where((F.length("payload") >= least_bytes) & F.col("page_id").isNotNull()) \
        .select("page_id", digest.alias("digest"))
    first = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")) \
        .where("first < last")
    revisits = large.join(first, "digest").where("page_id != first").select(
        F.col("page_id").alias("copy_id"), F.col("digest").alias("copy_digest"), "first").distinct()
    joined = rows.withColumn("own_digest", digest).join(
        revisits.hint("shuffle_hash"),
        (F.col("page_id") == F.col("copy_id")) & (F.col("own_digest") == F.col("copy_digest")), "left")
    revisit = F.col("first").isNotNull()
    name = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    return joined.select(
        F.coalesce(name("page_id"), F.concat(F.lit("urn:payload:"), "own_digest")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri", F.lit(date).alias("date"),
        name("first").alias("refers_to"), F.concat(F.lit("sha256:"), "own_digest").alias("payload_digest"),
        F.length("payload").cast("long").alias("payload_bytes"), F.when(~revisit, F.col("payload")).alias("payload"))
