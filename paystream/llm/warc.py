"""Write web pages to WARC archives and read archives back as a chunked record table.

Method: a record is never held in memory as a whole. Writing takes rows of
(record, chunk number, bytes) and streams them to the archive; reading streams
each archive and returns such rows again, each with the digest of the payload up
to and including that chunk, so the last chunk carries that of the whole.

Records with equal payloads are stored once: the smallest page id is a
``response``, the others are ``revisit`` records that refer to it and carry the
payload's length and digest in their headers.

Archives are compressed record by record, as is usual for web archives, and lie in the cluster's shared folder. Every task attempt writes files of
its own, and the list of written files, committed by Spark, names those that
count; a retried task leaves at most an unlisted file.

Defined results: null html is an empty payload; null urls are written empty; a
null page id is kept, is never referred to while another copy has an id, and
reads back as null; rows that repeat id and payload are all responses; an empty
table gives an empty result.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm import tables
from paystream.session import checkpoint_root

CHUNK = 1 << 20
_RECORD = "urn:page:"

CHUNKS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "chunk long, last boolean, data binary"
)


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """The store and the path in it; a plain path is a local one."""
    return fs.FileSystem.from_uri(uri if ":" in uri else f"file://{uri}")


def page_chunks(pages: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Pages as chunk rows ready to be written, each copy of a payload marked as a revisit of the first."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("_payload")).withColumn("_key", F.sha2("_payload", 256))
    firsts = rows.groupBy("_key").agg(F.min("page_id").alias("_first"))
    rows = rows.join(firsts, "_key").withColumn("_again", ~F.col("page_id").eqNullSafe(F.col("_first")))
    size = F.octet_length("_payload").cast("long")
    chunks = F.when(F.col("_again"), F.lit(0).cast("long")).otherwise(F.floor(F.greatest(size - 1, F.lit(0)) / chunk))
    return rows.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), chunks))).select(
        "page_id",
        "url",
        F.when(F.col("_again"), "revisit").otherwise("response").alias("record_type"),
        F.when(F.col("_again"), F.col("_first")).alias("refers_to"),
        size.alias("payload_bytes"),
        F.sha1("_payload").alias("payload_digest"),
        "chunk",
        (F.col("chunk") == chunks).alias("last"),
        F.when(~F.col("_again"), F.substring("_payload", F.col("chunk").cast("int") * chunk + 1, F.lit(chunk))).alias("data"),
    )


def _head(row: dict) -> bytes:
    """The record's header and the HTTP header before its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    revisit = row["record_type"] == "revisit"
    name = "" if row["page_id"] is None else row["page_id"]
    lines = [
        "WARC/1.1",
        f"WARC-Type: {row['record_type']}",
        f"WARC-Record-ID: <{_RECORD}{name}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        "WARC-Target-URI: " + " ".join((row["url"] or "").split()),
        "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode(),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else row['payload_bytes'])}",
    ]
    if revisit:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <{_RECORD}{row['refers_to']}>",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Stream chunk rows (those of a record in order, in one partition) to archives; returns the ``path`` of each."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = _located(folder)
        path, out = f"{at}/{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if out is None:
                    store.create_dir(at)
                    out = store.open_output_stream(path, compression=None)
                if row["chunk"] == 0:
                    packer = zlib.compressobj(4, wbits=31)
                    out.write(packer.compress(_head(row)))
                out.write(packer.compress(row["data"] or b""))
                if row["last"]:
                    out.write(packer.compress(b"\r\n\r\n") + packer.flush())
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path.rsplit("/", 1)[1]]})

    names = chunks.mapInArrow(write, "path string")
    return names.select(F.concat(F.lit(f"{folder}/"), "path").alias("path"))


def _fields(stream) -> dict[str, str]:
    """Header lines up to the empty one; the first line has no name."""
    found, line = {}, stream.readline()
    while line not in (b"\r\n", b""):
        name, _, value = line.decode("utf-8", "replace").strip().partition(":")
        found[name.lower()] = value.strip()
        line = stream.readline()
    return found


class _Counted:
    """A buffered reader that knows how far it has come within a record."""

    def __init__(self, stream):
        self._stream, self.read_bytes = stream, 0

    def readline(self) -> bytes:
        line = self._stream.readline()
        self.read_bytes += len(line)
        return line

    def read(self, n: int) -> bytes:
        data = self._stream.read(n)
        self.read_bytes += len(data)
        return data


def _page(reference: str | None) -> int | None:
    name = (reference or "").strip("<>").removeprefix(_RECORD)
    return int(name) if name else None


def _records(stream, chunk: int, with_data: bool) -> Iterator[tuple]:
    stream = _Counted(stream)
    while fields := _fields(stream):
        left = int(fields["content-length"])
        begun = stream.read_bytes
        http = _fields(stream)
        left -= stream.read_bytes - begun
        revisit = fields["warc-type"] == "revisit"
        about = (_page(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"], _page(fields.get("warc-refers-to")))
        digest, seen, number = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(chunk, left))
            left, seen = left - len(data), seen + len(data)
            digest.update(data)
            last = left == 0 or not data
            said = fields["warc-payload-digest"].removeprefix("sha1:") if revisit else base64.b32encode(digest.copy().digest()).decode()
            yield (*about, int(http["content-length"]) if revisit else seen, said, number, last, data if with_data else None)
            number += 1
            if last:
                break
        stream.read(4)


def read_archives(archives: DataFrame, chunk: int = CHUNK, with_data: bool = True) -> DataFrame:
    """The chunked record table of archives named by ``path``: lengths and digests are those up to each chunk."""
    names = [part.split()[0] for part in CHUNKS.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.bool_(), pa.binary()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, at = _located(path)
                rows, held = [], 0
                with io.BufferedReader(gzip.open(store.open_input_file(at)), 1 << 16) as stream:
                    for row in _records(stream, chunk, with_data):
                        rows.append(row)
                        held += len(row[-1] or b"")
                        if held >= 8 * chunk or len(rows) >= 2000:
                            yield table(rows)
                            rows, held = [], 0
                if rows:
                    yield table(rows)

    return archives.repartition(max(1, archives.count())).mapInArrow(read, CHUNKS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and return what each record says."""
    folder = f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"
    written = tables.keep(write_archives(page_chunks(tables.read(spark, tables_dir, "pages")), folder), "warc-files")
    records = read_archives(written, with_data=False).where("last")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
