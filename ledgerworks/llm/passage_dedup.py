"""Removing passages that occur more than once in a corpus.

Every window of a fixed number of words gets a Rabin-Karp hash, and Spark counts
the hashes of the whole corpus. Windows that occur again, anywhere, are merged
into maximal intervals and cut out.

Windows outnumber documents by far, so they travel packed. Documents are dealt
into packs of bounded size; a pack sends each different hash once, as 8 bytes in
a block for the range it falls in. However often a passage occurs, it adds one
hash per pack. The task of a range answers with one bit per hash, and the pack
turns the bits into intervals.

Two different windows are taken for equal about once in 2**64 pairs. Defined
results: null texts have no words; texts shorter than a window lose nothing;
repeated rows repeat each other, so all their windows are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.llm.wordhash import windows, word_runs

WINDOW = 35
PACK_BYTES = 6 << 20
#: Text bytes whose windows one range task compares, at about 6 bytes a word.
RANGE_BYTES = 12 << 20


def _window_hashes(texts: pa.Array, window: int) -> tuple[np.ndarray, list[tuple]]:
    """Hashes of all windows inside one text, and per run of texts: (run, first words of its windows)."""
    hashes, runs = [np.zeros(0, np.uint64)], []
    for run in word_runs(texts):
        owner = np.repeat(np.arange(len(run.at) - 1), np.diff(run.at))
        first = np.flatnonzero(owner[: max(0, len(owner) - window + 1)] == owner[window - 1 :])
        hashes.append(windows(run.hashes, window)[first])
        runs.append((run, first))
    return np.concatenate(hashes), runs


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table.column(name).combine_chunks()
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _covered(first: np.ndarray, n_words: int, window: int) -> np.ndarray:
    """Which words lie in a window that starts at one of ``first``."""
    change = np.zeros(n_words + 1, np.int32)
    np.add.at(change, first, 1)
    np.add.at(change, first + window, -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, removed (intervals of words, ends exclusive), kept_text."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packs, ranges = size // PACK_BYTES + 1, size // RANGE_BYTES + 1
    edges = np.array([(r << 64) // ranges for r in range(1, ranges)], np.uint64)
    packed = docs.withColumn("pack", F.pmod(F.xxhash64("doc_id"), F.lit(packs)).cast("int"))

    def send(table: pa.Table) -> pa.Table:
        hashes = np.unique(_window_hashes(_column(table, "text"), window)[0])
        cuts = [0, *np.searchsorted(hashes, edges), len(hashes)]
        blocks = [(r, hashes[a:b].tobytes()) for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
        pack = table.column("pack")[0].as_py()
        return pa.table(
            {
                "range": pa.array([r for r, _ in blocks], pa.int32()),
                "pack": pa.array([pack] * len(blocks), pa.int32()),
                "hashes": pa.array([b for _, b in blocks], pa.binary()),
            }
        )

    def compare(table: pa.Table) -> pa.Table:
        blocks = [np.frombuffer(b, np.uint64) for b in table.column("hashes").to_pylist()]
        every = np.concatenate(blocks)
        order = np.argsort(every, kind="stable")
        equal = every[order[1:]] == every[order[:-1]]
        again = np.zeros(len(every), bool)
        again[order[1:][equal]] = True
        again[order[:-1][equal]] = True
        cuts = np.cumsum([0, *map(len, blocks)])
        bits = [np.packbits(again[a:b]).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return pa.table(
            {
                "pack": table.column("pack"),
                "range": table.column("range"),
                "n": pa.array(np.diff(cuts), pa.int32()),
                "bits": pa.array(bits, pa.binary()),
            }
        )

    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        hashes, runs = _window_hashes(_column(texts, "text"), window)
        _, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
        parts = sorted(zip(*(answers.column(c).to_pylist() for c in ("range", "n", "bits")), strict=True))
        bits = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for _, n, b in parts]
        again = (np.concatenate([np.zeros(0, np.uint8), *bits]).astype(bool) | (count > 1))[place]
        rows, offset = [], 0
        for run, first in runs:
            gone = _covered(first[again[offset : offset + len(first)]], len(run.hashes), window)
            offset += len(first)
            for a, b in zip(run.at[:-1], run.at[1:], strict=True):
                rows.append(_kept(run, a, b, gone[a:b]))
        n_words, n_removed, removed, kept = zip(*rows, strict=True)
        spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
        return pa.table(
            {
                "doc_id": texts.column("doc_id"),
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
                "removed": spans,
                "kept_text": pa.array(kept, pa.string()),
            }
        )

    answers = (
        packed.groupBy("pack")
        .applyInArrow(send, "range int, pack int, hashes binary")
        .groupBy("range")
        .applyInArrow(compare, "pack int, range int, n int, bits binary")
    )
    schema = "doc_id long, n_words long, n_removed long, removed array<struct<start:int,end:int>>, kept_text string"
    return packed.groupBy("pack").cogroup(answers.groupBy("pack")).applyInArrow(cut, schema)


def _kept(run, a: int, b: int, gone: np.ndarray) -> tuple[int, int, list[dict[str, int]], str]:
    if a == b:
        return 0, 0, [], ""
    words = run.data[run.starts[a] : run.ends[b - 1]].tobytes().split()
    spans = []
    if gone.any():
        turns = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])))).tolist()
        spans = [{"start": s, "end": e} for s, e in zip(turns[::2], turns[1::2], strict=True)]
        words = [w for w, out in zip(words, gone.tolist(), strict=True) if not out]
    return int(b - a), int(np.count_nonzero(gone)), spans, b" ".join(words).decode()
