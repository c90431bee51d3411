"""Encoding documents into Arrow files of equal-length token sequences.

The ids of all documents, each closed by an end id, form one stream in ascending
order of doc_id. The stream is cut into sequences of a fixed length and stored
in the Arrow file format (uncompressed, random access). Each row holds

* ``ids``: fixed-size list of token ids, 16 or 32 bits wide as the vocabulary needs;
* ``mask``: fixed-size list, true for tokens and false for the padding that ends a file;
* ``doc_starts`` and ``doc_ids``: where in the sequence documents begin, and which.

A memory-mapped file gives any sequence without copying or decoding.

Defined results: a null or blank text has only its end id; a null doc_id comes
first; repeated rows are repeated in the stream; an empty table gives no files.
"""

from __future__ import annotations

import unicodedata
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer, pre_tokenizers

from ledgerworks.llm import files
from ledgerworks.llm.scratch import checkpointed

SEQUENCES_PER_BATCH = 256
#: Words whose ids a worker process remembers; further words are encoded anew for each batch.
REMEMBERED_WORDS = 400_000
#: Closing marks that are cut off a word before it is looked up. Apostrophes stay, as some bind to letters.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def _id_type(vocabulary: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def _encoder(tokenizer: Tokenizer, kind: np.dtype) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to the bytes of their ids."""

    def encode(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, kind).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    probe = ["one", "Two,", "3"]
    if b"".join(encode(probe)) != encode([" ".join(probe)])[0]:
        return encode  # white space matters to this tokenizer

    letters = _letter_encoder(tokenizer, kind)
    if any(letters(w) != encode([w])[0] for w in ("one", "two", "été", "ёлка", "...")):
        letters = None
    known: dict[bytes, bytes] = {}
    parts: dict[str, bytes] = {}

    def ids_of(words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        rest = []
        for w in words:
            text = w.decode()
            stem = text.rstrip(MARKS)
            low = stem.lower()
            if letters and low.isalpha() and "\u03a3" not in stem and unicodedata.is_normalized("NFC", low):
                found = b""
                for part in (low, text[len(stem) :]):
                    ids = parts.get(part)
                    if ids is None:
                        ids = letters(part) if part else b""
                        if len(parts) < REMEMBERED_WORDS:
                            parts[part] = ids
                    found += ids
                yield w, found
            else:
                rest.append(w)
        yield from zip(rest, encode([w.decode() for w in rest]), strict=True)

    def encode_by_word(texts: list[str]) -> list[bytes]:
        split = [t.encode().split() for t in texts]
        ids = dict(ids_of(list({w for words in split for w in words if w not in known})))
        if len(known) + len(ids) <= REMEMBERED_WORDS:
            known.update(ids)
            return [b"".join(map(known.__getitem__, words)) for words in split]
        return [b"".join([known.get(w) or ids.get(w, b"") for w in words]) for words in split]

    return encode_by_word


@lru_cache(maxsize=1)
def _worker_encoder(definition: str, kind: np.dtype) -> Callable[[list[str]], list[bytes]]:
    """The encoder of a worker process; later tasks there know the words of earlier ones."""
    return _encoder(Tokenizer.from_str(definition), kind)


def _letter_encoder(tokenizer: Tokenizer, kind: np.dtype) -> Callable[[str], bytes]:
    """Ids of a run of lower-case letters or of marks, from the vocabulary's merges alone.

    Such a run is one piece to the tokenizer, so normalising and splitting it would change nothing.
    """
    spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    symbols = {}
    for point in (*range(1, 0x800), *range(0x800, 0xD800, 0x400), *range(0xE000, 0x110000, 0x1000)):
        shown = spell(chr(point))[0][0]
        symbols.update(zip(chr(point).encode(), shown, strict=True))
    model, code = tokenizer.model, "H" if kind.itemsize == 2 else "I"

    def encode(part: str) -> bytes:
        spelled = part if part.isascii() else part.encode().decode("latin-1").translate(symbols)
        return array(code, [token.id for token in model.tokenize(spelled)]).tobytes()

    return encode


def _schema(kind: np.dtype, length: int) -> pa.Schema:
    return pa.schema(
        [
            ("ids", pa.list_(pa.from_numpy_dtype(kind), length)),
            ("mask", pa.list_(pa.bool_(), length)),
            ("doc_starts", pa.list_(pa.int32())),
            ("doc_ids", pa.list_(pa.int64())),
        ]
    )


def _to_batch(stream: np.ndarray, at: np.ndarray, doc_ids: list, length: int, schema: pa.Schema) -> pa.RecordBatch:
    """Sequences from a stretch of the stream; ``at`` tells where in it documents begin."""
    rows = -(-len(stream) // length)
    ids = np.zeros(rows * length, stream.dtype)
    ids[: len(stream)] = stream
    mask = np.arange(rows * length) < len(stream)
    cuts = pa.array(np.searchsorted(at, np.arange(rows + 1) * length), pa.int32())
    return pa.record_batch(
        [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
            pa.ListArray.from_arrays(cuts, pa.array((at % length).astype(np.int32))),
            pa.ListArray.from_arrays(cuts, pa.array(doc_ids, pa.int64())),
        ],
        schema=schema,
    )


def write(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1, length: int = 2048,
          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and store all documents; one row per file: part, path, n_tokens, start (tokens in earlier files)."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    kind = _id_type(Tokenizer.from_str(definition).get_vocab_size())
    schema = _schema(kind, length)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], kind).tobytes()

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        part = TaskContext.get().partitionId()
        path, total = files.attempt_name(folder, part, ".arrow"), 0
        out = sink = None
        pieces, starts, ids, held = [], [], [], 0

        def flush(last: bool) -> None:
            nonlocal pieces, starts, ids, held
            stream = np.frombuffer(b"".join(pieces), kind)
            whole = len(stream) if last else len(stream) // length * length
            at = np.array(starts, np.int64)
            n = int(np.searchsorted(at, whole))
            step = SEQUENCES_PER_BATCH * length
            for a in range(0, whole, step):
                b = min(a + step, whole)
                i, j = np.searchsorted(at, (a, b))
                out.write_batch(_to_batch(stream[a:b], at[i:j] - a, ids[i:j], length, schema))
            pieces, held = [stream[whole:].tobytes()], len(stream) - whole
            starts, ids = [s - whole for s in starts[n:]], ids[n:]

        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                if encode is None:
                    encode = _worker_encoder(shared.value, kind)
                    sink = files.writer(path)
                    out = pa.ipc.new_file(sink, schema)
                encoded = encode(rows.column(1).fill_null("").to_pylist())
                for key, piece in zip(rows.column(0).to_pylist(), encoded, strict=True):
                    starts.append(held)
                    ids.append(key)
                    pieces += (piece, end)
                    held += len(piece) // kind.itemsize + 1
                    total += len(piece) // kind.itemsize + 1
                if held >= SEQUENCES_PER_BATCH * length:
                    flush(False)
        if out is not None:
            flush(True)
            out.close()
            sink.close()
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "path": [path], "n_tokens": pa.array([total], pa.int64())})

    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = checkpointed(ordered.mapInArrow(store, "part int, path string, n_tokens long"))
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return written.withColumn("start", F.coalesce(before, F.lit(0)))


def read_documents(written: DataFrame) -> DataFrame:
    """Read stored files back; one row per document: doc_id, start, n_tokens, ids_crc32 (ids as 32-bit integers)."""

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(c).to_pylist() for c in ("path", "start")), strict=True):
                with files.reader(path) as source:
                    yield from _documents(pa.ipc.open_file(source), start)

    # A task per file: the few rows would otherwise end up in one.
    return written.select("path", "start").repartition(max(1, written.count())).mapInArrow(
        load, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def _documents(stored: pa.ipc.RecordBatchFileReader, start: int) -> Iterator[pa.RecordBatch]:
    open_doc = None  # [doc_id, start, n_tokens, crc] of the document that the next batch may go on with
    for k in range(stored.num_record_batches):
        batch = stored.get_batch(k)
        ids, mask = batch.column(0).flatten().to_numpy(), batch.column(1).flatten().to_numpy(zero_copy_only=False)
        length = batch.schema.field(0).type.list_size
        wide = ids[: np.count_nonzero(mask)].astype("<u4")
        firsts = batch.column(2)
        row = np.repeat(np.arange(batch.num_rows), firsts.value_lengths().to_numpy())
        at = row * length + firsts.flatten().to_numpy()
        done = []
        if open_doc:
            head = wide[: at[0]] if len(at) else wide
            open_doc = [*open_doc[:2], open_doc[2] + len(head), zlib.crc32(head.tobytes(), open_doc[3])]
        for key, a, b in zip(batch.column(3).flatten().to_pylist(), at, [*at, len(wide)][1:], strict=True):
            if open_doc:
                done.append(open_doc)
            open_doc = [key, start + int(a), int(b - a), zlib.crc32(wide[a:b].tobytes())]
        start += len(wide)
        if k == stored.num_record_batches - 1 and open_doc:
            done.append(open_doc)
        if done:
            columns = zip(*done, strict=True)
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def sequence(path: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a local file, mapped into memory rather than read."""
    stored = pa.ipc.open_file(pa.memory_map(path))
    batch = stored.get_batch(number // SEQUENCES_PER_BATCH)
    row = number % SEQUENCES_PER_BATCH
    return batch.column(0)[row].values.to_numpy(), batch.column(1)[row].values.to_numpy(zero_copy_only=False)
