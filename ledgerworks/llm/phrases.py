"""Collocations: phrases whose words occur together more often than they would by chance.

Phrases are counted level by level. A phrase of k words can only be frequent if
both phrases of k - 1 words inside it are, so each level needs just the frequent
phrases of the one before. Frequent words and phrases have numbers, which tasks
look up for all positions of a stretch of text at once, by 64-bit hashes. A
longer phrase is counted as the number of its first words and its last word, and
Spark adds up the counts of all tasks.

The numbers are files in the shared folder, cut into pieces of bounded size. A
task holds one piece at a time, so they need not fit in memory.

Defined results: null texts have no words, a null language counts as ``und``.
Repeated rows count again; very long texts are read whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerworks.llm import files
from ledgerworks.llm.scratch import checkpointed, new_dir
from ledgerworks.llm.wordhash import Run, byte_class, mix, windows, word_runs

#: What ends a piece of text (no phrase goes across), and what separates words.
BREAKS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
LONGEST = 5
#: Most words of the vocabulary, and phrases of a level, that a task holds at a time.
WORDS_HELD, PHRASES_HELD = 2_000_000, 1_000_000
#: Words of text taken together, and most different words or phrases counted before they are handed on.
WORDS_AT_ONCE, COUNTED_AT_ONCE = 1 << 18, 1 << 19
#: Parts of a language's phrases that are ranked on their own before all are.
RANKED_APART = 64

_BETWEEN, _BREAK = byte_class(BREAKS + BLANKS), byte_class(BREAKS)
#: A counted phrase is one whole number: that of its first words, and in the last bits that of its last word.
_WORD_BITS = 31


def _salts(langs: list[str]) -> np.ndarray:
    return np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs], np.uint64)


def _keyed(langs: pa.Array, texts: pa.Array) -> Iterator[tuple[Run, np.ndarray, np.ndarray]]:
    """Runs of texts, with the text that each word belongs to and a hash of its language and itself."""
    coded = langs.dictionary_encode()
    salts = _salts(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
    for run in word_runs(texts, lower=True, between=_BETWEEN):
        text = run.first + np.repeat(np.arange(len(run.at) - 1), np.diff(run.at))
        yield run, text, mix(run.hashes + salts[text])


def _added(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different keys of all (keys, counts), a place of each in the joined keys, and its counts added up."""
    keys, counts = (np.concatenate(c) for c in zip(*held, strict=True))
    found, first, place = np.unique(keys, return_index=True, return_inverse=True)
    return found, first, np.bincount(place, counts, len(found)).astype(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``n`` of all words; ``docs`` has lang and text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, named = [], []

        def counted() -> pa.RecordBatch:
            _, first, n = _added(held)
            names = pa.Table.from_batches(named).take(pa.array(first)).combine_chunks()
            held.clear(), named.clear()
            columns = [c.combine_chunks() for c in names.columns]
            return pa.record_batch([*columns, pa.array(n)], names=["lang", "word", "n"])

        for batch in batches:
            for run, text, keys in _keyed(*batch.columns):
                _, first, n = np.unique(keys, return_index=True, return_counts=True)
                order = np.argsort(first)
                first = first[order]
                held.append((keys[first], n[order]))
                named.append(pa.record_batch([batch.column(0).take(pa.array(text[first])), run.words(first)], names=["lang", "word"]))
                if sum(len(k) for k, _ in held) > COUNTED_AT_ONCE:
                    yield counted()
        if held:
            yield counted()

    parts = docs.mapInArrow(count, "lang string, word string, n long")
    return parts.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def numbered(phrases: DataFrame, held: int) -> DataFrame:
    """Phrases (lang, phrase) with an ``id`` from 1 on and the ``piece`` that holds it, of about ``held`` phrases."""
    pieces = -(-phrases.count() // held) or 1
    piece = F.pmod(F.xxhash64("lang", "phrase"), F.lit(pieces)).cast("int")
    place = F.row_number().over(Window.partitionBy("piece").orderBy("lang", "phrase"))
    return phrases.withColumn("piece", piece).withColumn("id", (place.cast("long") - 1) * pieces + F.col("piece") + 1)


def _store_numbers(rows: DataFrame, keys_of: Callable[[pa.Table], np.ndarray]) -> list[str]:
    """Store the numbers (piece, id, and what ``keys_of`` makes keys from), one file for each piece."""
    folder = new_dir(rows.sparkSession, "numbers")

    def write(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        held = pa.Table.from_batches(parts).combine_chunks()
        keys = keys_of(held)
        order = np.argsort(keys)
        table = pa.table({"key": keys[order], "id": held.column("id").to_numpy()[order]})
        path = files.attempt_name(folder, parts[0].column(0)[0].as_py(), ".arrow")
        with files.writer(path) as sink, pa.ipc.new_file(sink, table.schema) as out:
            out.write_table(table)
        return pa.record_batch([pa.array([path])], names=["path"])

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            ends = np.flatnonzero(np.diff(batch.column(0).to_numpy())) + 1
            for a, b in zip([0, *ends], [*ends, batch.num_rows], strict=True):
                part = batch.slice(a, b - a)
                if held and b > a and part.column(0)[0] != held[0].column(0)[0]:
                    yield write(held)
                    held = []
                if b > a:
                    held.append(part)
        if held:
            yield write(held)

    stored = rows.repartition("piece").sortWithinPartitions("piece").mapInArrow(store, "path string")
    return [r.path for r in checkpointed(stored).collect()]


class Numbers:
    """Looks up the numbers of 64-bit keys in files, of which it holds one at a time."""

    def __init__(self, paths: list[str]):
        self.paths, self.path = paths, None

    def _load(self, path: str) -> None:
        with files.reader(path) as source:
            table = pa.ipc.open_file(source).read_all()
        self.path, self.keys, self.ids = path, table.column("key").to_numpy(), table.column("id").to_numpy()
        # Tells most keys that have no number by their first bits.
        bits = min(24, max(10, len(self.keys).bit_length() + 3))
        self.shift = np.uint64(64 - bits)
        self.maybe = np.zeros(1 << bits, bool)
        self.maybe[self.keys >> self.shift] = True

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, 0 if it has none."""
        numbers = np.zeros(len(keys), np.int64)
        for path in self.paths:
            if path != self.path:
                self._load(path)
            likely = np.flatnonzero(self.maybe[keys >> self.shift])
            wanted = keys[likely]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            found = self.keys[at] == wanted
            numbers[likely[found]] = self.ids[at[found]]
        return numbers


def _word_keys(table: pa.Table) -> np.ndarray:
    langs, words = (table.column(c).combine_chunks() for c in ("lang", "phrase"))
    return np.concatenate([keys for _, _, keys in _keyed(langs, words)])


def _phrase_keys(ids: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` word numbers from each position on."""
    return windows(mix(ids.astype(np.uint64)), length)


def store_phrases(rows: DataFrame) -> list[str]:
    """Files of the numbers of phrases: piece, id, and the numbers of their words."""

    def keys_of(table: pa.Table) -> np.ndarray:
        ids = np.stack([c.to_numpy() for c in table.columns[2:]], axis=1)
        return _phrase_keys(ids.ravel(), ids.shape[1])[:: ids.shape[1]]

    return _store_numbers(rows, keys_of)


def number_texts(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """The texts as ``ids`` of their frequent words; 0 stands for all that lies between them."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Numbers(vocabulary)
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def taken() -> pa.RecordBatch:
            keys, apart = (np.concatenate(c) for c in zip(*held, strict=True))
            held.clear()
            ids = np.zeros(len(keys) + np.count_nonzero(apart) + 1, np.int32)
            ids[np.arange(len(keys)) + np.cumsum(apart)] = known.of(keys)
            ids = ids[(ids != 0) | (np.roll(ids, 1) != 0)]
            return pa.record_batch([pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.array(ids))], names=["ids"])

        for batch in batches:
            for run, text, keys in _keyed(*batch.columns):
                breaks = np.cumsum(_BREAK[run.data])[run.starts]
                apart = np.ones(len(keys), bool)
                apart[1:] = (breaks[1:] != breaks[:-1]) | (text[1:] != text[:-1])
                held.append((keys, apart))
                if sum(len(k) for k, _ in held) > WORDS_AT_ONCE:
                    yield taken()
        if held:
            yield taken()

    return docs.mapInArrow(encode, "ids array<int>")


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The word numbers of each row."""
    for batch in batches:
        ends = batch.column(0).offsets.to_numpy()
        numbers = batch.column(0).values.to_numpy()
        for first, end in zip(ends[:-1], ends[1:], strict=True):
            yield numbers[first:end]


def count_longer(texts: DataFrame, numbers: list[str], length: int) -> DataFrame:
    """Occurrences ``n`` of phrases of ``length`` + 1 words: ``id`` of the first words and ``last``.

    A phrase counts only where its first and its last ``length`` words have numbers.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Numbers(numbers)
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def counted() -> pa.RecordBatch:
            codes, _, n = _added(held)
            held.clear()
            return pa.record_batch([pa.array(codes), pa.array(n)], names=["code", "n"])

        for ids in _stretches(batches):
            found = known.of(_phrase_keys(ids, length))
            both = np.flatnonzero((found[:-1] > 0) & (found[1:] > 0))
            held.append(np.unique((found[both] << _WORD_BITS) | ids[both + length], return_counts=True))
            if sum(len(c) for c, _ in held) > COUNTED_AT_ONCE:
                yield counted()
        if held:
            yield counted()

    parts = texts.mapInArrow(count, "code long, n long")
    last = F.col("code").bitwiseAND(F.lit((1 << _WORD_BITS) - 1))
    return parts.groupBy("code").agg(F.sum("n").alias("n")).select(F.shiftright("code", _WORD_BITS).alias("id"), last.alias("last"), "n")


def frequent_phrases(docs: DataFrame, min_count: int = 100, lang: str = "lang", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Words and phrases found at least ``min_count`` times: lang, phrase, length, n; and lang, n of all words."""
    spark = docs.sparkSession
    given = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").alias("text"))
    words = checkpointed(count_words(given))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = words.where(F.col("n") >= min_count).withColumnRenamed("word", "phrase")
    known = checkpointed(numbered(frequent, WORDS_HELD).withColumn("w0", F.col("id")))
    encoded = new_dir(spark, "word-numbers")
    number_texts(given, _store_numbers(known.select("piece", "id", "lang", "phrase"), _word_keys)).write.parquet(encoded)
    texts = spark.read.parquet(encoded)

    spelled = known.select(F.col("id").alias("last"), F.col("phrase").alias("word"))
    levels = []
    for length in range(1, LONGEST + 1):
        levels.append(known.select("lang", "phrase", F.lit(length).alias("length"), "n"))
        if length == LONGEST:
            break
        numbers = [f"w{i}" for i in range(length)]
        stored = store_phrases(known.select("piece", "id", *numbers))
        found = checkpointed(count_longer(texts, stored, length).where(F.col("n") >= min_count))
        longer = found.join(known.drop("n", "piece"), "id").join(spelled, "last").select(
            *numbers, F.col("last").alias(f"w{length}"), "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "n"
        )
        known = checkpointed(numbered(longer, PHRASES_HELD))
    counts = levels[0]
    for level in levels[1:]:
        counts = counts.unionByName(level)
    return counts, totals


def _floor_ratio(top: Column, bottom: Column) -> Column:
    """Floor of a ratio of positive whole numbers, exact up to 38 digits."""
    return ((top - top % bottom) / bottom).cast("decimal(38,0)")


def collocations(docs: DataFrame, min_count: int = 100, best: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``best`` phrases of two to five words per language: lang, rank, phrase, a, l, r, n, score.

    Cut in two, a phrase found a times scores floor(1000 * a * n / (l * r)): l and r
    count its parts, n all words of the language. The cut with the lowest score
    counts. A phrase that never occurs outside a longer one is left out.
    """
    counts, totals = frequent_phrases(docs, min_count, lang, text)
    phrases = counts.where("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"))
    words = F.split("phrase", " ")
    parts = counts.select("lang", "phrase", "n")

    # A phrase one word longer is enough to look at: if a still longer one occurs as often, so does that.
    inside = phrases.where("length > 2").select(
        "lang",
        F.explode(F.array(*(F.array_join(F.slice(words, i, F.col("length") - 1), " ") for i in (1, 2)))).alias("phrase"),
        F.col("a").alias("longer"),
    )
    absorbed = phrases.join(inside, ["lang", "phrase"]).where("longer >= a").select("lang", "phrase").distinct()
    cuts = (
        phrases.join(absorbed, ["lang", "phrase"], "left_anti")
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
        .withColumn("left", F.array_join(F.slice(words, F.lit(1), F.col("k")), " "))
        .withColumn("right", F.array_join(F.slice(words, F.col("k") + 1, F.col("length") - F.col("k")), " "))
        .join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .join(totals, "lang")
    )
    a, n, l, r = (F.col(c).cast("decimal(18,0)") for c in ("a", "n", "l", "r"))
    top, bottom = (1000 * a * n).cast("decimal(38,0)"), (l * r).cast("decimal(38,0)")
    scored = (
        cuts.groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(_floor_ratio(top, bottom).alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"))
    )
    order = F.desc("score"), F.desc("a"), "phrase"
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_APART))
    for among in (["lang", part], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*among).orderBy(*order))
        scored = scored.withColumn("rank", rank).where(F.col("rank") <= best)
    return scored.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
