"""Line-first cleaning: drop the lines that are not prose, then the documents that lose too much.

Every line is judged on its own, by its punctuation, by marks of navigation and
by boilerplate phrases that make up much of it. Lines that fail are removed. A document is rejected if
too little of its text is left, or if it is very short or mostly repeats itself.
All of it is built-in column expressions, so a document is cleaned where it is
read and nothing is shuffled.

Defined results: a null or blank text has no words and is rejected. Blank lines
are neither judged nor counted, and stay. Repeated rows are judged one by one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerworks.llm.arrays import covered, grams, let, words

SYMBOLS = r"[#*$%&|<>]"
SEPARATORS = r"[|<>»·]"
SENTENCE_MARKS = r"[.!?…。！？؟।]"
#: Letters and the signs written above or below them.
LETTERS = r"[\p{L}\p{M}]"
#: A line without any of these passes the limits on separators, symbols and exclamation marks.
COUNTED_MARKS = r"[#*$%&|<>»·!]"
#: Phrases of page furniture and licence notices, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "privacy policy",
    "accept cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "click here",
    "licensed under",
    "general public license",
    "lorem ipsum",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the document verdict."""

    max_separators_per_word: float = 0.25
    max_symbols_per_word: float = 0.5
    max_exclamations_per_word: float = 0.5
    max_boilerplate_share: float = 0.1
    min_unmarked_words: int = 4
    min_unmarked_length: int = 20
    min_letter_share: float = 0.5
    max_lost_share: float = 0.5
    min_words: int = 50
    max_repeated_share: float = 0.5


def line_passes(line: Column, rules: LineRules = LineRules()) -> Column:
    """Whether a line reads like running text.

    A line without a sentence mark, such as a verse or a line of a script that has
    none, passes if it is longer than a menu entry and mostly letters.
    """
    n = F.greatest(F.size(words(line)), F.lit(1))
    marked = line.endswith(".") | line.rlike(SENTENCE_MARKS)
    long_enough = (F.length(line) >= rules.min_unmarked_length) | (n >= rules.min_unmarked_words)
    letters = F.regexp_count(line, F.lit(LETTERS)) >= rules.min_letter_share * F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]"))

    def per_word(pattern: str) -> Column:
        return F.regexp_count(line, F.lit(pattern)) / n

    overloaded = (
        (per_word("!") > rules.max_exclamations_per_word)
        | (per_word(SEPARATORS) > rules.max_separators_per_word)
        | (per_word(SYMBOLS) > rules.max_symbols_per_word)
    )
    return (marked | (long_enough & letters)) & ~(line.rlike(COUNTED_MARKS) & overloaded) & ~(
        _has_boilerplate(line) & (_boilerplate_words(line) > rules.max_boilerplate_share * n)
    )


def _has_boilerplate(text: Column) -> Column:
    folded = F.lower(text)
    return reduce(or_, (folded.contains(phrase) for phrase in BOILERPLATE))


def _boilerplate_words(text: Column) -> Column:
    folded = F.lower(text)
    return reduce(add, (F.regexp_count(folded, F.lit(phrase)) * len(phrase.split()) for phrase in BOILERPLATE))


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def clean_text(text: Column, rules: LineRules = LineRules()) -> Column:
    """The text without the lines that fail; blank lines stay."""
    kept = F.filter(F.split(text, "\n"), lambda line: line_passes(line, rules) | ~_has_word(line))
    return F.array_join(kept, "\n")


def _repeated_words(all_words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""

    def all_places(g: Column) -> Column:
        """First words of the windows that occur twice: equal hashes are neighbours once sorted."""
        ordered = F.sort_array(F.transform(g, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return let(
            ordered,
            lambda s: F.transform(
                F.filter(
                    s,
                    lambda x, i: F.coalesce(F.get(s, i + 1)["hash"] == x["hash"], F.lit(False))
                    | F.coalesce(F.get(s, i - 1)["hash"] == x["hash"], F.lit(False)),
                ),
                lambda x: x["at"],
            ),
        )

    def few_places(g: Column, twice: Column) -> Column:
        """The same, quicker where few windows repeat."""
        return F.filter(F.transform(g, lambda h, i: F.when(F.array_contains(twice, h), i)), lambda i: i.isNotNull())

    def count(g: Column) -> Column:
        def of(twice: Column) -> Column:
            at = F.when(F.size(twice) <= 8, few_places(g, twice)).otherwise(all_places(g))
            spans = F.transform(at, lambda i: F.struct(i.alias("start"), (i + 3).alias("end")))
            return F.when(F.size(twice) == 0, 0).otherwise(covered(spans))

        repeated = let(F.sort_array(g), lambda s: F.filter(s, lambda h, i: F.get(s, i + 1) == h))
        return let(F.array_distinct(repeated), of)

    return let(grams(all_words, 3), count)


def judge(
    docs: DataFrame,
    rules: LineRules = LineRules(),
    doc_id: str = "doc_id",
    text: str = "text",
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per document with its measures, its verdict and its cleaned text.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, lost_share (of the characters in words),
    clean_text, and with ``carry`` a struct ``source`` of these columns as they were.
    """
    carried = [F.struct(*(F.col(c) for c in carry)).alias("source")] if carry else []
    source = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), *carried)
    lines = F.filter(F.split("text", "\n"), _has_word)

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        )

    def of_cleaned(cleaned: Column) -> Column:
        left = F.when(cleaned == F.col("text"), None).otherwise(F.length(F.array_join(words(cleaned), "")))
        return F.struct(cleaned.alias("text"), left.alias("word_chars"))

    measured = source.select(
        "doc_id",
        let(words(F.col("text")), of_words).alias("all"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(clean_text(F.col("text"), rules), of_cleaned).alias("clean"),
        *(["source"] if carry else []),
    )
    n, repeated, chars = F.col("all.n_words"), F.col("all.n_repeat_words"), F.col("all.word_chars")
    lost = F.when(chars == 0, 1.0).otherwise(1 - F.coalesce(F.col("clean.word_chars"), chars) / chars)
    return measured.select(
        "doc_id",
        n.alias("n_words"),
        chars.alias("word_chars"),
        "n_symbols",
        "n_dup_lines",
        repeated.alias("n_repeat_words"),
        ((n < rules.min_words) | (repeated > rules.max_repeated_share * n)).alias("base_failed"),
        lost.alias("lost_share"),
        F.col("clean.text").alias("clean_text"),
        *(["source"] if carry else []),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= rules.max_lost_share))
