"""Compressing vectors to short codes: each part of a vector becomes the number of a codebook entry.

The nearest entry is found by equal-average search. Entries are sorted by the sum
of their components. Starting where a part's own sum belongs, the search goes
outward in both directions; the squared gap between the sums, divided by the
number of components, is never above the squared distance, so a direction ends
once this bound is strictly above the best distance found.

All arithmetic is on whole numbers: a component x counts as floor(1024 * x).

Defined results: vectors that are null, hold null or non-finite components or
differ in length from the first one are left out. Components that could overflow
64 bits are limited, for 16 to a part at 65,536 in size. Repeated rows get equal
codes; an empty table gives no codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
#: Parts searched together: few enough to stay in the processor's cache.
BLOCK = 4096


def usable(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` of the rows whose components are all finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & finite & (F.size(vector) > 0)).select(
        F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")
    )


def whole_parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Scaled whole components of (n, dimension) vectors as (parts, n, dimension / parts)."""
    width = vectors.shape[1] // parts
    limit = (1 << 30) // width
    scaled = np.clip(np.floor(vectors * SCALE), -limit, limit).astype(np.int64)
    return scaled.reshape(len(vectors), parts, width).transpose(1, 0, 2)


def nearest(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point its nearest entry (the lowest of equally near ones) and the squared distance."""
    order = np.argsort(book.sum(1), kind="stable")
    found = [_search(points[i : i + BLOCK], book[order], order) for i in range(0, len(points), BLOCK)]
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, int), np.zeros(0, int))


def _search(points: np.ndarray, entries: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = points.shape[1]
    sums, own = entries.sum(1), points.sum(1)
    largest = max(np.abs(points).max(), np.abs(entries).max())
    narrow = np.int32 if width * (2 * largest) ** 2 < 1 << 31 else np.int64
    points, entries = points.astype(narrow), entries.astype(narrow)
    best = np.full(len(points), np.iinfo(np.int64).max // width)
    code = np.full(len(points), len(entries))
    start = np.searchsorted(sums, own)
    ways = {1: (np.arange(len(points)), start), -1: (np.arange(len(points)), start - 1)}
    while ways:
        for step, (rows, at) in list(ways.items()):
            inside = (at >= 0) & (at < len(entries))
            rows, at = rows[inside], at[inside]
            near = (sums[at] - own[rows]) ** 2 <= width * best[rows]
            rows, at = rows[near], at[near]
            if not len(rows):
                del ways[step]
                continue
            gap = points[rows] - entries[at]
            distance = np.einsum("ij,ij->i", gap, gap).astype(np.int64)
            better = (distance < best[rows]) | ((distance == best[rows]) & (numbers[at] < code[rows]))
            best[rows[better]], code[rows[better]] = distance[better], numbers[at[better]]
            ways[step] = rows, at + step
    return code, best


def _matrix(batch: pa.RecordBatch, column: int, length: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(-1, length)


def fit(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray | None:
    """Codebooks as (parts, entries, dimension / parts) for rows of :func:`usable`, None without any.

    They start from the vectors of the smallest ids. A round assigns every part and
    replaces each entry by the floored mean of its parts; tasks send sums, so what
    reaches the driver has the size of the codebooks.
    """
    first = vectors.orderBy("vec_id", "vector").limit(entries).collect()
    if not first:
        return None
    length = len(first[0].vector)
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    books = whole_parts(np.array([r.vector for r in first if len(r.vector) == length]), parts)
    alike = vectors.where(F.size("vector") == length).select("vector")
    for _ in range(rounds):
        books = _improved(alike, books)
    return books


def _improved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for part, points in enumerate(whole_parts(_matrix(batch, 0, parts * width), parts)):
                code, _ = nearest(points, books[part])
                np.add.at(sums[part], code, points)
                counts[part] += np.bincount(code, minlength=entries)
        part, entry = np.nonzero(counts)
        yield pa.record_batch(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
            names=["part", "entry", "n", "sums"],
        )

    partial = vectors.mapInArrow(add_up, "part long, entry long, n long, sums array<long>")
    totals = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"sum{i}") for i in range(width)]
    changed = books.copy()
    for part, entry, n, *sums in partial.groupBy("part", "entry").agg(F.sum("n"), *totals).collect():
        changed[part, entry] = [int(s) // n for s in sums]
    return changed


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``codes`` (one number per part) and ``error`` (squared distances added up) of rows of :func:`usable`."""
    parts, _, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(p, b) for p, b in zip(whole_parts(_matrix(batch, 1, parts * width), parts), books, strict=True)]
            codes = np.stack([c for c, _ in found], axis=1).astype(np.int32)
            error = sum(e for _, e in found)
            ends = pa.array(np.arange(len(codes) + 1) * parts, pa.int32())
            yield pa.record_batch(
                [batch.column(0), pa.ListArray.from_arrays(ends, pa.array(codes.ravel())), pa.array(error)],
                names=["vec_id", "codes", "error"],
            )

    alike = vectors.where(F.size("vector") == parts * width)
    return alike.mapInArrow(assign, "vec_id long, codes array<int>, error long")


def decode(codes: np.ndarray, books: np.ndarray) -> np.ndarray:
    """Approximate vectors from (n, parts) codes."""
    return np.concatenate([book[code] for book, code in zip(books, codes.T, strict=True)], axis=1) / SCALE
