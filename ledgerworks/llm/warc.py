"""Web pages as WARC archives: writing, normalising monolithic gzip files, and reading by offset.

Many archives arrive as one gzip stream around all records, which can only be
read from the start. The normaliser inflates such a file once, rewrites every
record as a gzip member of its own and writes a sidecar index with the offset
and length of each, so that any record can be read alone.

Pages with equal payloads are stored once: the page with the largest id has the
response, the others are revisit records that refer to it and carry its digest
and, in their HTTP header, its length.

Defined results: a null payload is empty; a null URL is replaced by the record's
own URI; line breaks in URLs are escaped; an empty table gives no archives.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.llm import files
from ledgerworks.llm.scratch import checkpointed

CHUNK = 1 << 20
LEVEL = 4
GZIP = 31
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def _uri(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def _page(uri: str) -> int:
    return int(uri.rpartition(":")[2].rstrip(">"))


def record(page_id: int, url: str | None, payload: bytes, original: int) -> bytes:
    """One WARC record; a revisit if another page holds the payload."""
    revisit = original != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url) if url else _uri(page_id)[1:-1]
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _uri(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        fields |= {"WARC-Refers-To": _uri(original), "WARC-Profile": SAME_PAYLOAD}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.0\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:] if line)
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def write_monolithic(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Store all pages, each file one gzip stream; one row per file: path.

    Records are named by their pages, so a page without an id has none; repeated rows
    of a page give a record each.
    """
    pages = pages.where(F.col(page_id).isNotNull()).select(
        F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html")
    ).withColumn("digest", F.unhex(F.sha1(F.col("html").cast("binary"))))
    originals = pages.groupBy("digest").agg(F.max("page_id").alias("original"))

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = files.attempt_name(folder, TaskContext.get().partitionId(), ".warc.gz")
        out = None
        for batch in batches:
            if out is None:
                out, packer = files.writer(path), zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
            for key, target, text, original in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                out.write(packer.compress(record(key, target, text.encode(), original)))
        if out is not None:
            out.write(packer.flush())
            out.close()
            yield pa.record_batch({"path": [path]})

    placed = pages.join(originals, "digest").select("page_id", "url", "html", "original")
    return checkpointed(placed.mapInArrow(store, "path string"))


def _inflated(source) -> Iterator[bytes]:
    """The content of a gzip file of any number of members, piece by piece."""
    unpacker = zlib.decompressobj(GZIP)
    while data := source.read(CHUNK):
        more = True
        while more:
            piece = unpacker.decompress(data, CHUNK)
            yield piece
            if unpacker.eof:
                data, unpacker = unpacker.unused_data, zlib.decompressobj(GZIP)
                more = bool(data)
            else:
                data = unpacker.unconsumed_tail
                more = bool(data) or len(piece) == CHUNK


def records(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and full bytes of each record of a gzip-compressed archive, read once from start to end."""
    held, wanted, fields = bytearray(), None, {}
    for piece in _inflated(source):
        held += piece
        while True:
            if wanted is None:
                stop = held.find(b"\r\n\r\n")
                if stop < 0:
                    break
                fields = _fields(bytes(held[:stop]))
                wanted = stop + 4 + int(fields["content-length"]) + 4
            if len(held) < wanted:
                break
            yield fields, bytes(held[:wanted])
            del held[:wanted]
            wanted = None
    if held:
        raise ValueError("the archive ends inside a record")


def _one_per_task(archives: DataFrame) -> DataFrame:
    return archives.repartition(max(1, archives.count()))


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives record by record; one row per file: path, index (its sidecar), n_records."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                new = files.attempt_name(folder, TaskContext.get().partitionId(), ".warc.gz")
                offset = n = 0
                with files.reader(path) as source, files.writer(new) as out, files.writer(new + ".idx") as index:
                    for fields, content in records(source):
                        packer = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
                        member = packer.compress(content) + packer.flush()
                        out.write(member)
                        entry = {"id": fields["warc-record-id"], "uri": fields["warc-target-uri"], "offset": offset, "length": len(member)}
                        index.write(json.dumps(entry).encode() + b"\n")
                        offset += len(member)
                        n += 1
                yield pa.record_batch({"path": [new], "index": [new + ".idx"], "n_records": pa.array([n], pa.int64())})

    spread = _one_per_task(archives.select("path"))
    return checkpointed(spread.mapInArrow(rewrite, "path string, index string, n_records long"))


def read_record(source, offset: int, length: int) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of the record at an offset."""
    source.seek(offset)
    head, _, block = zlib.decompress(source.read(length), GZIP).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields, _fields(http), payload


def read_pages(archives: DataFrame) -> DataFrame:
    """Every record through the sidecar indexes: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, index in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with files.reader(path) as source, files.reader(index) as entries:
                    rows = [_summary(source, json.loads(line)) for line in entries.read().splitlines()]
                columns = zip(*rows, strict=True)
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return _one_per_task(archives.select("path", "index")).mapInArrow(
        load, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def _summary(source, entry: dict) -> tuple:
    fields, http, payload = read_record(source, entry["offset"], entry["length"])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    original = fields.get("warc-refers-to")
    if original is None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
    size = len(payload) if original is None else int(http["content-length"])
    return _page(fields["warc-record-id"]), size, digest, fields["warc-type"], original and _page(original)
