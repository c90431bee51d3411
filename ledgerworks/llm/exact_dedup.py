"""Exact duplicates by an extendible-hash index in shared files.

Texts are equal when they are identical after lower-casing A-Z. Their hash gives
each a 64-bit key. Tasks that scan the documents send on one entry for all copies
they meet; the tasks that own a range of keys compare the texts of equal keys
byte by byte, so a shared key never makes two texts equal. Each owner keeps its
texts in buckets: the last bits of a key choose a slot of the directory, and a
bucket that grows too large is split by one more bit, doubling the directory where
needed. The buckets are stored, so that texts which arrive later can be looked up.

Defined results: a null text counts as empty; a null doc_id is smaller than any
other; of repeated rows one stays. Very long texts are whole entries like others.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerworks.llm import files
from ledgerworks.llm.scratch import checkpointed, new_dir

#: Bytes of text in a bucket before it is split, in the key range of one owner, and that a scanning task remembers.
BUCKET_BYTES, RANGE_BYTES, REMEMBERED_BYTES = 1 << 20, 32 << 20, 32 << 20

STORED = pa.schema([("key", pa.uint64()), ("entry", pa.int64()), ("text", pa.binary())])


def text_key(digest: bytes) -> int:
    """The key of a text, from its SHA-256 digest."""
    return int.from_bytes(digest[:8], "big")


class Buckets:
    """An extendible-hash table of texts; the texts of equal keys form a chain."""

    def __init__(self, capacity: int = BUCKET_BYTES):
        self.capacity, self.depth = capacity, 0
        self.slots: list[dict] = [{"depth": 0, "bytes": 0, "chains": {}}]

    def _bucket(self, key: int) -> dict:
        return self.slots[key & ((1 << self.depth) - 1)]

    def find(self, key: int, text: bytes) -> int | None:
        """The entry that holds ``text``."""
        return next((entry for entry, known in self._bucket(key)["chains"].get(key, ()) if known == text), None)

    def add(self, key: int, text: bytes, entry: int) -> int:
        """The entry that holds ``text``: an earlier one, else ``entry``."""
        found = self.find(key, text)
        if found is not None:
            return found
        bucket = self._bucket(key)
        bucket["chains"].setdefault(key, []).append((entry, text))
        bucket["bytes"] += len(text)
        while bucket["bytes"] > self.capacity and len(bucket["chains"]) > 1:
            self._split(bucket)
            bucket = self._bucket(key)
        return entry

    def _split(self, bucket: dict) -> None:
        bit = 1 << bucket["depth"]
        if bucket["depth"] == self.depth:
            self.slots += self.slots
            self.depth += 1
        halves = [{"depth": bucket["depth"] + 1, "bytes": 0, "chains": {}} for _ in range(2)]
        for key, chain in bucket["chains"].items():
            half = halves[bool(key & bit)]
            half["chains"][key] = chain
            half["bytes"] += sum(len(text) for _, text in chain)
        first = next(iter(bucket["chains"])) & (bit - 1)
        for slot in range(first, len(self.slots), bit):
            self.slots[slot] = halves[bool(slot & bit)]

    def store(self, path: str) -> None:
        """One record batch per bucket; the directory, from slots to batches, is kept with the schema."""
        numbers = {}
        for bucket in self.slots:
            numbers.setdefault(id(bucket), (len(numbers), bucket))
        directory = json.dumps([numbers[id(b)][0] for b in self.slots])
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with files.writer(path) as sink, pa.ipc.new_file(
            sink, STORED.with_metadata({"directory": directory}), options=options
        ) as out:
            for _, bucket in numbers.values():
                rows = [(key, *held) for key, chain in bucket["chains"].items() for held in chain]
                columns = zip(*rows, strict=True) if rows else ([], [], [])
                out.write_batch(pa.record_batch([pa.array(c, t.type) for c, t in zip(columns, STORED)], schema=STORED))


class StoredBuckets:
    """A stored table; a look-up reads only the bucket of its key."""

    def __init__(self, source):
        self.stored = pa.ipc.open_file(source)
        self.directory = json.loads(self.stored.schema.metadata[b"directory"])
        self.read: dict[int, dict] = {}

    def find(self, key: int, text: bytes) -> int | None:
        number = self.directory[key & (len(self.directory) - 1)]
        if number not in self.read:
            columns = self.stored.get_batch(number).to_pydict()
            self.read = {number: {}}  # one bucket at a time
            for k, entry, known in zip(*columns.values(), strict=True):
                self.read[number].setdefault(k, []).append((entry, known))
        return next((entry for entry, known in self.read[number].get(key, ()) if known == text), None)


def scan(docs: DataFrame, key: Callable[[bytes], int] = text_key, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its ``entry``; the first row of an entry carries the text.

    A task gives all copies among the texts it remembers one entry, so a text that
    fills a third of the corpus reaches its owner a few times per task only.
    Columns: doc_id, row (unique), entry, key (as a signed number), sha256, text.
    """
    schema = pa.schema(
        [("doc_id", pa.int64()), ("row", pa.int64()), ("entry", pa.int64()), ("key", pa.int64()),
         ("sha256", pa.binary()), ("text", pa.binary())]
    )

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        seen, held = {}, 0
        for batch in batches:
            for first in range(0, batch.num_rows, 1024):
                part = batch.slice(first, 1024)
                out = []
                for content in part.column(1).to_pylist():
                    content = (content or b"").lower()
                    digest = hashlib.sha256(content).digest()
                    number = key(digest)
                    entry, known = seen.get(digest, (None, None))
                    copy = known == content
                    if not copy:
                        entry = row
                        if held > REMEMBERED_BYTES:
                            seen, held = {}, 0
                        seen[digest] = entry, content
                        held += len(content)
                    signed = number - (1 << 64) if number >> 63 else number
                    out.append((row, entry, signed, digest, None if copy else content))
                    row += 1
                columns = [pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), list(schema)[1:])]
                yield pa.record_batch([part.column(0), *columns], schema=schema)

    given = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return given.mapInArrow(collapse, "doc_id long, row long, entry long, key long, sha256 binary, text binary")


def _range_of(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")


def build_index(entries: DataFrame, folder: str, bits: int, capacity: int = BUCKET_BYTES) -> DataFrame:
    """Store the texts of ``entries`` (entry, key, text) by key range; one row per entry.

    ``same_as`` is the first entry with that text. ``range`` is made of the first
    ``bits`` bits of the key; one row of each range names its file as ``path``. A task holds the distinct texts of
    one range at a time, and repeats of a text are compared and let go.
    """

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = table = path = None
        for batch in batches:
            ranges, *columns = (c.to_pylist() for c in batch.columns)
            same, paths = [], []
            for place, entry, key, text in zip(ranges, *columns, strict=True):
                if place == current:
                    paths.append(None)
                else:
                    if table:
                        table.store(path)
                    current, table, path = place, Buckets(capacity), files.attempt_name(folder, place, ".arrow")
                    paths.append(path)
                same.append(table.add(key & (1 << 64) - 1, text, entry))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(same, pa.int64()), pa.array(paths, pa.string())],
                                  names=["range", "entry", "same_as", "path"])
        if table:
            table.store(path)

    owned = entries.select(_range_of(F.col("key"), bits).alias("range"), "entry", "key", "text")
    return owned.repartition("range").sortWithinPartitions("range").mapInArrow(
        own, "range long, entry long, same_as long, path string"
    )


def range_bits(entries: DataFrame) -> int:
    """How many leading key bits cut the texts into ranges of about RANGE_BYTES."""
    total = entries.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    return max(0, (total // RANGE_BYTES).bit_length())


def exact_duplicates(
    docs: DataFrame, key: Callable[[bytes], int] = text_key, doc_id: str = "doc_id", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Groups of equal texts, and the index of all texts.

    The first result has a row per document: doc_id, keep_id (largest doc_id of the
    group), group_size, kept, text_sha256. The second lists the files of the index:
    bits, range, path.
    """
    spark = docs.sparkSession
    scanned = new_dir(spark, "texts")
    scan(docs, key, doc_id, text).write.parquet(scanned)
    rows = spark.read.parquet(scanned)
    entries = rows.where(F.col("text").isNotNull())
    bits = range_bits(entries)
    owned = checkpointed(build_index(entries, new_dir(spark, "text-index"), bits))

    best = F.max(F.struct("doc_id", "row"))
    per_entry = rows.groupBy("entry").agg(best.alias("best"), F.count(F.lit(1)).alias("n")).join(owned, "entry")
    groups = per_entry.groupBy("same_as").agg(F.max("best").alias("keep"), F.sum("n").alias("group_size"))
    resolved = per_entry.select("entry", "same_as").join(groups, "same_as")
    found = rows.drop("text", "key").join(resolved, "entry").select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )
    return found, owned.where(F.col("path").isNotNull()).select(F.lit(bits).alias("bits"), "range", "path")


def look_up(docs: DataFrame, index: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Whether each document's text is in an index: doc_id, known."""
    bits = index.agg(F.coalesce(F.max("bits"), F.lit(0))).first()[0]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = table = None
        for batch in batches:
            known = []
            for path, key, content in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
                if path != current:
                    current, table = path, path and StoredBuckets(files.reader(path))
                known.append(bool(table) and table.find(key & (1 << 64) - 1, content) is not None)
            yield pa.record_batch([batch.column(0), pa.array(known, pa.bool_())], names=["row", "known"])

    scanned = new_dir(docs.sparkSession, "texts")
    scan(docs, text_key, doc_id, text).write.parquet(scanned)
    rows = docs.sparkSession.read.parquet(scanned)
    asked = rows.where(F.col("text").isNotNull()).withColumn("range", _range_of(F.col("key"), bits))
    placed = asked.join(index, "range", "left").select("entry", "path", "key", "text")
    found = placed.repartition("path").sortWithinPartitions("path", "key").mapInArrow(find, "row long, known boolean")
    return rows.select("doc_id", "entry").join(found.withColumnRenamed("row", "entry"), "entry").select("doc_id", "known")
