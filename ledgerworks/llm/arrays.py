"""Small building blocks for array expressions, evaluated inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What separates words: space, tab and the line breaks.
BLANKS = r"[\x20\x09-\x0D]+"
BLANK_CHARACTERS = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it.

    An expression named only by ``withColumn`` may be inlined into a lambda and
    then runs again for every element; a lambda's own variable never does.
    """
    return F.transform(F.array(value), body).getItem(0)


def words(text: Column, separators: str = BLANKS, edges: str = BLANK_CHARACTERS) -> Column:
    """The words of a text; none where it is null. ``edges`` holds the characters that ``separators`` matches."""
    return let(
        F.btrim(F.coalesce(text, F.lit("")), F.lit(edges)),
        lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, separators)),
    )


def grams(items: Column, k: int) -> Column:
    """64-bit hashes of every run of k consecutive items, by its first item."""
    return F.transform(starts(items, k), lambda _, i: F.xxhash64(*(F.get(items, i + j) for j in range(k))))


def starts(items: Column, k: int) -> Column:
    """The items that begin a run of k."""
    if k == 1:
        return items
    return F.slice(items, 1, F.greatest(F.size(items) - (k - 1), F.lit(0)))


def covered(spans: Column) -> Column:
    """How many positions lie in at least one of the (start, end) spans, ends exclusive."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
    return F.aggregate(
        F.sort_array(spans),
        zero,
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(acc["upto"], s["start"]))).alias("n"),
            F.greatest(acc["upto"], s["end"]).alias("upto"),
        ),
        lambda acc: acc["n"],
    )
