"""Near-duplicate documents by one-permutation MinHash.

A document's set holds the hashes of its distinct five-word shingles (of all its
words at once if it has fewer). One hash function serves the whole signature:
its range is cut into bins and each bin keeps its smallest hash. An empty bin
copies the first filled bin in a random order of its own (optimal
densification). Documents that agree in all bins of a band meet in a bucket.

Documents with equal sets are represented by one. All pairs that meet in a small
bucket are compared on their full sets. Larger buckets with common members are
joined into groups, and in a group everyone is compared with everyone: it is cut
into blocks, and each task compares the sets of two blocks by matrix products. So
no similar pair that shares a bucket is missed, and a large group is spread over
many tasks. The work in a group grows with the square of its size.

Defined results: texts that are null or have no words have an empty set and are
linked with nothing. Repeated rows share a component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.llm.scratch import checkpointed
from ledgerworks.llm.wordhash import mix, sequence, windows, word_runs
from ledgerworks.operators.components import connected_components

SHINGLE = 5
BANDS, ROWS = 42, 3
BINS = BANDS * ROWS
#: Pairs are listed one by one in buckets of at most so many members.
SMALL = 8
#: A block of a group holds about so many sets and so many shingles at most.
BLOCK_SETS, BLOCK_SHINGLES = 400, 1_000_000
#: Shingles in one matrix product.
WIDTH = 4096

_seeded = np.random.default_rng(20)
#: For each bin, all bins in an order of its own.
_DONORS = np.argsort(_seeded.random((BINS, BINS)), axis=1)
_SALTS = _seeded.integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
_EDGES = np.array([(b << 64) // BINS for b in range(1, BINS)], np.uint64)


def shingles(words: np.ndarray) -> np.ndarray:
    """The sorted set of shingle hashes of a document's word hashes."""
    if len(words) < SHINGLE:
        return sequence(words) if len(words) else words
    return np.unique(windows(words, SHINGLE))


def bands(members: np.ndarray) -> np.ndarray:
    """The bucket of a non-empty sorted set in each band."""
    cuts = np.concatenate(([0], np.searchsorted(members, _EDGES), [len(members)]))
    filled = cuts[:-1] < cuts[1:]
    least = members[np.minimum(cuts[:-1], len(members) - 1)]
    if not filled.all():
        donor = _DONORS[np.arange(BINS), filled[_DONORS].argmax(axis=1)]
        least = np.where(filled, least, least[donor])
    salted = mix(least.reshape(BANDS, ROWS) * _SALTS)
    return mix(salted.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _each_set(texts: pa.Array) -> Iterator[np.ndarray]:
    for run in word_runs(texts, lower=True):
        for a, b in zip(run.at[:-1], run.at[1:], strict=True):
            yield shingles(run.hashes[a:b])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, keys = [], [], []
        for members in _each_set(batch.column(1)):
            sizes.append(len(members))
            digests.append((members.sum(dtype=np.uint64), mix(members).sum(dtype=np.uint64)))
            keys.append(bands(members) if len(members) else np.zeros(0, np.uint64))
        digest = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
        ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        flat = np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)
        yield pa.record_batch(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digest[:, 0]), pa.array(digest[:, 1]),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
            names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            found = list(_each_set(part.column(1)))
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            flat = pa.array(np.concatenate(found).view(np.int64))
            yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(pa.array(ends), flat)], names=["id", "members"])


def _similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    one = sets.select(F.col("id").alias("a"), F.col("members").alias("of_a"))
    other = sets.select(F.col("id").alias("b"), F.col("members").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    compared = pairs.join(one, "a").join(other, "b")
    compared = compared.select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b") - shared).alias("all"))
    return compared.where(100 * F.col("shared") >= round(100 * similarity) * F.col("all")).select("a", "b")


def shared_counts(members: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many members each two sets share, but 0 for a set with itself; ``members`` holds the sets one after another."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(members, kind="stable")
    ordered = members[order]
    again = ordered[1:] == ordered[:-1]
    common = np.concatenate((again, [False])) | np.concatenate(([False], again))
    owner, ordered = owner[order][common], ordered[common]
    column = np.cumsum(np.concatenate(([False], ordered[1:] != ordered[:-1])))[: len(ordered)]
    counts = np.zeros((len(sizes), len(sizes)), np.float32)  # exact up to 2 ** 24
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, WIDTH):
        a, b = np.searchsorted(column, (first, first + WIDTH))
        held = np.zeros((len(sizes), int(column[b - 1]) - first + 1), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        counts += held @ held.T
    np.fill_diagonal(counts, 0)
    return counts.astype(np.int64)


def _linked(similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Compares all sets of a table; links (a, b) join each set to the first one that it is connected with."""
    percent = round(100 * similarity)

    def link(table: pa.Table) -> pa.Table:
        ids, members = table["id"].to_numpy(), table["members"].combine_chunks()
        sizes = pc.list_value_length(members).to_numpy()
        shared = shared_counts(members.flatten().to_numpy(), sizes)
        similar = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
        first, before = np.arange(len(ids)), None
        while before is None or (first != before).any():
            before = first
            first = np.minimum(first, np.where(similar, first, len(ids)).min(axis=1))
            first = first[first]
        moved = first != np.arange(len(ids))
        return pa.table({"a": ids[first[moved]], "b": ids[moved]})

    return link


def _links_in_groups(groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links within groups (id, n_shingles, group). Every two blocks of a group meet in one table."""
    n_blocks = F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
    sized = groups.join(groups.groupBy("group").agg(n_blocks.cast("int").alias("blocks")), "group")
    block = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: (i != F.col("block")) | (F.col("blocks") == 1))
    placed = sized.withColumn("block", block).select("id", "group", "block", F.explode(others).alias("other"))
    placed = placed.select("id", "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    tables = placed.join(sets, "id").groupBy("group", "low", "high")
    return tables.applyInArrow(_linked(similarity), "a long, b long")


def links(docs: DataFrame, representatives: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between representatives (id, n_shingles, bands) that connect all similar ones that share a bucket."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = representatives.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("count"), F.min("id").alias("first")).where("count > 1")
    met = checkpointed(placed.join(shared, "bucket"))
    large = met.where(F.col("count") > SMALL)
    joined = connected_components(large.select(F.col("first").alias("a"), F.col("id").alias("b")))
    joined = joined.select("id", F.col("component").alias("group"))
    groups = checkpointed(large.select("id", "n_shingles").distinct().join(joined, "id"))

    small = met.where(F.col("count") <= SMALL).join(joined, "id", "left").select("bucket", "id", "n_shingles", "group")
    one, other = small.alias("one"), small.alias("other")
    near = F.least("one.n_shingles", "other.n_shingles") >= similarity * F.greatest("one.n_shingles", "other.n_shingles")
    apart = F.coalesce(F.col("one.group") != F.col("other.group"), F.lit(True))
    same = (F.col("one.bucket") == F.col("other.bucket")) & (F.col("one.id") < F.col("other.id"))
    pairs = one.join(other, same & near & apart).select(F.col("one.id").alias("a"), F.col("other.id").alias("b")).distinct()

    texts = docs.join(met.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = texts.select("doc_id", "text").mapInArrow(_sets, "id long, members array<long>")
    # Stored by id, so that the pairs move to the sets and not the sets to the pairs.
    sets = checkpointed(sets.repartition(partitions, "id"))
    return _similar_pairs(pairs, sets, similarity).union(_links_in_groups(groups, sets, similarity))


def near_duplicates(docs: DataFrame, similarity: float = 0.75, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest doc_id reachable), kept."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    signed = checkpointed(docs.mapInArrow(_signatures, schema))
    same = ["set_a", "set_b", "n_shingles"]
    representatives = checkpointed(
        signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    )
    component = connected_components(links(docs, representatives, similarity))
    named = representatives.join(component, "id", "left").select(*same, F.coalesce("component", "id").alias("component"))
    component_id = F.coalesce("component", "doc_id")
    return signed.join(named, same, "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"), (component_id == F.col("doc_id")).alias("kept")
    )
