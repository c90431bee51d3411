"""Distinct rows of a table and how often each occurs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: About how many rows a task compares.
ROWS_AT_ONCE = 500_000


def count_copies(rows: DataFrame, name: str) -> DataFrame:
    """The distinct rows, NULLs being equal, with their number in column ``name``.

    Hardly any row has copies, so counting them before the shuffle would only make
    each task hold most rows of its part of the files. Rows go to as many
    tasks as they need instead, which bounds what one task holds.
    """
    parts = -(-rows.count() // ROWS_AT_ONCE) or 1
    # Spark brings doubles into one form when it groups by them, so they can't place a row.
    placing = [f.name for f in rows.schema if f.dataType.typeName() not in ("double", "float")]
    return rows.repartition(parts, *placing).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(name))
