"""Base tables that keep their declared keys, and the rows that break them.

Tables are treated parents first. In each, copies of a row go first, then rows
whose parent is missing or was itself removed, then all but one row per
primary key. What is left keeps every declared key, so treating it again
removes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerworks.operators.copies import count_copies
from ledgerworks.schemas import BASE_TABLES, FOREIGN_KEYS, Table

KEPT, REPEATED, ORPHAN, CONFLICTING = "kept_rows", "repeated_rows", "orphan_rows", "conflicting_rows"


def parents_first() -> list[Table]:
    """The base tables, each after those that its foreign keys point at."""
    order: list[Table] = []
    waiting = list(BASE_TABLES.values())
    while waiting:
        known = {t.name for t in order}
        free = [t for t in waiting if all(p in known for c, _, p, _ in FOREIGN_KEYS if c == t.name)]
        order += free
        waiting = [t for t in waiting if t not in free]
    return order


def _without_parent(rows: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """The non-NULL values of ``column`` that no parent row has."""
    children = rows.where(F.col(column).isNotNull()).select(column).distinct()
    return children.join(parent.select(F.col(parent_column).alias(column)).distinct(), column, "left_anti")


def judge_rows(rows: DataFrame, table: Table, kept: Callable[[str], DataFrame]) -> DataFrame:
    """Distinct rows of ``table`` with their number of ``copies`` and ``verdict``.

    ``kept(name)`` gives the consistent rows of a parent table. NULLs are equal when
    rows are compared; a NULL foreign key needs no parent and rows with a NULL
    primary key conflict with none.

    Missing parents and conflicting keys are rare, so they are found from the key
    columns alone, and the rows then meet two short lists instead of being shuffled
    by each key.
    """
    names = table.column_names
    judged = count_copies(rows.select(*names), "copies")
    orphan = F.lit(False)
    for n, (_, column, parent, parent_column) in enumerate(k for k in FOREIGN_KEYS if k[0] == table.name):
        missing = _without_parent(rows, column, kept(parent), parent_column).withColumn(f"_missing{n}", F.lit(True))
        judged = judged.join(missing, column, "left")
        orphan = orphan | F.col(f"_missing{n}").isNotNull()
    judged = judged.withColumn("_orphan", orphan)
    conflicting: Column = F.lit(False)
    if table.primary_key:
        key = table.primary_key
        whole = F.struct(*names)
        rivals = (
            judged.where(F.col(key).isNotNull() & ~F.col("_orphan"))
            .groupBy(key)
            .agg(F.min(whole).alias("_first"), F.count(F.lit(1)).alias("_rivals"))
            .where("_rivals > 1")
            .drop("_rivals")
        )
        judged = judged.join(rivals, key, "left")
        conflicting = F.col("_first").isNotNull() & ~F.col("_first").eqNullSafe(whole)
    verdict = F.when(F.col("_orphan"), ORPHAN).when(conflicting, CONFLICTING).otherwise(KEPT)
    return judged.select(*names, "copies", verdict.alias("verdict"))


def kept_rows(judged: DataFrame, table: Table) -> DataFrame:
    return judged.where(F.col("verdict") == KEPT).select(*table.column_names)


def removed_rows(judged: DataFrame, table: Table) -> DataFrame:
    """Rows that were set aside, with table, ``reason`` and how many ``copies`` of them."""
    first = judged.where(F.col("verdict") != KEPT).withColumn("copies", F.lit(1).cast("bigint"))
    further = judged.where("copies > 1").withColumns({"copies": F.col("copies") - 1, "verdict": F.lit(REPEATED)})
    return first.unionByName(further).select(
        F.lit(table.name).alias("table_name"), F.col("verdict").alias("reason"), "copies", *table.column_names
    )


def consistency_counts(judged: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows given, copies, orphans, conflicting rows and rows kept."""

    def counted(name: str, rows: DataFrame) -> DataFrame:
        def number(verdict: str) -> Column:
            return F.count_if(F.col("verdict") == verdict).cast("bigint").alias(verdict)

        total = F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint")
        return rows.agg(
            total.alias("row_count"), (total - F.count(F.lit(1))).alias(REPEATED), *map(number, (ORPHAN, CONFLICTING, KEPT))
        ).select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, [counted(name, rows) for name, rows in judged.items()])


# Reference SQL (DuckDB, over the base tables as views).
def _consistent_sql() -> str:
    steps, counts = [], []
    for t in parents_first():
        fks = [(column, parent, key) for child, column, parent, key in FOREIGN_KEYS if child == t.name]
        lost = " OR ".join(
            f"({c} IS NOT NULL AND {c} NOT IN (SELECT {k} FROM kept_{p} WHERE {k} IS NOT NULL))" for c, p, k in fks
        )
        one = f"QUALIFY {t.primary_key} IS NULL OR row_number() OVER (PARTITION BY {t.primary_key}) = 1" if t.primary_key else ""
        steps += [
            f"once_{t.name} AS MATERIALIZED (SELECT DISTINCT * FROM {t.name})",
            f"owned_{t.name} AS MATERIALIZED (SELECT * FROM once_{t.name} WHERE NOT ({lost or 'false'}))",
            f"kept_{t.name} AS MATERIALIZED (SELECT * FROM owned_{t.name} {one})",
        ]
        given, once, owned, kept = (f"(SELECT count(*) FROM {p}{t.name})" for p in ("", "once_", "owned_", "kept_"))
        counts.append(
            f"SELECT '{t.name}' AS table_name, {given} AS row_count, {given} - {once} AS repeated_rows, "
            f"{once} - {owned} AS orphan_rows, {owned} - {kept} AS conflicting_rows, {kept} AS kept_rows"
        )
    return f"WITH {', '.join(steps)} {' UNION ALL '.join(counts)}"


CONSISTENT_BASE_TABLES_SQL = _consistent_sql()
