"""Finding passages of benchmark items in training documents by winnowing.

A window is ``window`` consecutive words of an item (the whole item if it is
shorter). From the k-grams inside each window only the smallest hash is kept as
its fingerprint, so neighbouring windows mostly share one and few are stored,
yet any window that a document shares with an item has the same fingerprint in
both: no shared span of a window's length can be missed. Documents and items
are joined on fingerprints, and each hit is extended to the windows it stands
for, which are compared word by word.

Defined results: null texts have no words and hit nothing. Items without an id
mark words as hit but are not listed. Repeated rows of documents give repeated
result rows with equal values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerworks.llm.arrays import covered, grams, let, starts, words
from ledgerworks.llm.scratch import checkpointed

#: Everything that is no digit, letter a-z or character beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEPARATOR_CHARACTERS = "".join(chr(c) for c in range(128) if not (chr(c).isdigit() or chr(c).islower()))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def item_words(text: Column) -> Column:
    """Words of a text with A-Z folded to lower case."""
    return words(F.translate(text, UPPER, LOWER), SEPARATORS, SEPARATOR_CHARACTERS)


def fingerprints(all_words: Column, length: int, gram: int) -> Column:
    """(length, first, print) where the smallest k-gram hash of a window differs from that of the window before.

    It is repeated at least every ``length - gram + 1`` windows, and null for the
    windows between. With ``gram == length`` every window is its own k-gram.
    """
    reach = length - gram + 1

    def changes(least: Column) -> Column:
        return F.transform(
            least,
            lambda h, i: F.when(
                (i % reach == 0) | (h != F.get(least, i - 1)),
                F.struct(F.lit(length).alias("length"), i.alias("first"), h.alias("print")),
            ),
        )

    def smallest(g: Column) -> Column:
        if reach == 1:
            return g
        return F.transform(starts(g, reach), lambda h, i: F.least(h, *(F.get(g, i + j) for j in range(1, reach))))

    return let(grams(all_words, gram), lambda g: let(smallest(g), changes))


def _windows(all_words: Column, hit: Column, reach: Column) -> Column:
    """The windows, with their text, that a fingerprint may stand for."""
    beyond = F.least(hit["first"] + reach, F.size(all_words) - hit["length"] + 1)
    return F.transform(
        F.sequence(hit["first"], beyond - 1),
        lambda i: F.struct(
            i.alias("start"),
            (i + hit["length"]).alias("end"),
            F.array_join(F.slice(all_words, i + 1, hit["length"]), " ").alias("window"),
        ),
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    gram: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, items (ids as sorted strings), contaminated."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = items.select(
        F.col(item_id).cast("string").alias("item_id"),
        F.col(item_text).alias("text"),
        item_words(F.col(item_text)).alias("words"),
    )
    items = items.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window)))
    # At most ``window`` different numbers, whatever the number of items.
    lengths = sorted(r[0] for r in items.select("length").distinct().collect()) or [window]
    schemes = [(n, gram if n == window else n) for n in lengths]

    def printed(all_words: Column) -> Column:
        parts = [fingerprints(all_words, n, k) for n, k in schemes]
        return F.concat(*parts) if len(parts) > 1 else parts[0]

    def windows_at(all_words: Column, hit: Column) -> Column:
        return _windows(all_words, hit, F.when(hit["length"] == window, window - gram + 1).otherwise(1))

    def coarse_words(text: Column) -> Column:
        """Also folds letters beyond ASCII: faster, the same positions, and it only adds hits to check.

        A capital sigma is lowered by its neighbours, so both small ones count as one.
        """
        return words(F.replace(F.lower(text), F.lit("\u03c2"), F.lit("\u03c3")), SEPARATORS, SEPARATOR_CHARACTERS)

    items = items.withColumn("coarse", coarse_words(F.col("text")))
    known = (
        items.select("length", F.explode(let(F.col("coarse"), printed)).alias("run"))
        .where("run.length = length")
        .select("run.length", "run.print")
        .distinct()
    )
    item_windows = items.select(
        "item_id",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size("words") - F.col("length") + 1),
                lambda i: F.array_join(F.slice("words", i, F.col("length")), " "),
            )
        ).alias("window"),
    ).distinct()

    found = (
        docs.select("doc_id", F.explode(let(coarse_words(F.col("text")), printed)).alias("run"))
        .where(F.col("run").isNotNull())
        .select("doc_id", "run.*")
        .join(known, ["length", "print"], "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("length", "first")).alias("hits"))
    )
    extended = (
        docs.join(found, "doc_id")
        .select(
            "doc_id",
            F.explode(
                let(item_words(F.col("text")), lambda w: F.flatten(F.transform("hits", lambda h: windows_at(w, h))))
            ).alias("w"),
        )
        .select("doc_id", "w.*")
    )
    shared = checkpointed(extended.join(item_windows.select("window").distinct(), "window", "left_semi"))
    hits = shared.groupBy("doc_id").agg(covered(F.collect_set(F.struct("start", "end"))).cast("long").alias("n_hit"))
    named = (
        shared.select("doc_id", "window")
        .distinct()
        .join(item_windows, "window")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    return (
        docs.select("doc_id", F.size(coarse_words(F.col("text"))).cast("long").alias("n_words"))
        .join(hits.join(named, "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )
