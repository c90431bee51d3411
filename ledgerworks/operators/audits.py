"""Audits of the declared but unenforced keys.

The loaders enforce no key, so any table may hold repeated rows, repeated
keys and children without a parent. Each audit reduces a table to per-key
counts first (a map-side partial aggregate), so a key that holds a third of
all rows is counted on many tasks before one small row per key is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.operators.copies import count_copies
from ledgerworks.schemas import BASE_TABLES, FOREIGN_KEYS, PRIMARY_KEYS


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """``null_count``, ``duplicated_keys`` and ``excess_rows`` of one key column."""
    per_key = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count_if(F.col("_k").isNotNull() & (F.col("_n") >= 2)).cast("bigint").alias("duplicated_keys"),
        F.coalesce(F.sum(F.when(F.col("_k").isNotNull(), F.col("_n") - 1)), F.lit(0))
        .cast("bigint")
        .alias("excess_rows"),
    )


def primary_key_audit(tables: dict[str, DataFrame], keys: list[tuple[str, str]] = PRIMARY_KEYS) -> DataFrame:
    """One row per audited key: NULL keys, keys on two or more rows, and surplus rows."""
    parts = [
        key_counts(tables[t], k).select(F.lit(t).alias("table_name"), F.lit(k).alias("key_column"), "*")
        for t, k in keys
    ]
    return reduce(DataFrame.unionByName, parts)


def _parent_keys(parent: DataFrame, column: str) -> DataFrame:
    return parent.where(F.col(column).isNotNull()).select(F.col(column).alias("_parent")).distinct()


def orphan_count(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent value, as a one-row count.

    The child is first reduced to (key, rows) so the anti join sees each key once.
    """
    per_key = child.where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("_k")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    orphans = per_key.join(_parent_keys(parent, parent_col), F.col("_k") == F.col("_parent"), "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"))


def foreign_key_audit(
    tables: dict[str, DataFrame], foreign_keys: list[tuple[str, str, str, str]] = FOREIGN_KEYS
) -> DataFrame:
    """One row per declared foreign key with its number of orphan child rows."""
    parts = [
        orphan_count(tables[c], cc, tables[p], pc).select(
            F.lit(c).alias("child_table"),
            F.lit(cc).alias("child_column"),
            F.lit(p).alias("parent_table"),
            F.lit(pc).alias("parent_column"),
            "orphan_rows",
        )
        for c, cc, p, pc in foreign_keys
    ]
    return reduce(DataFrame.unionByName, parts)


def orphan_rows(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """Rows of one table with at least one non-NULL foreign key that has no parent.

    The table is reduced to distinct foreign-key tuples with their row counts;
    each key is then flagged by a left join to its parent's distinct keys.
    """
    fks = [(cc, p, pc) for c, cc, p, pc in FOREIGN_KEYS if c == name]
    if not fks:
        return tables[name].sparkSession.range(1).select(F.lit(0).cast("bigint").alias("orphan_rows"))
    cols = [cc for cc, _, _ in fks]
    combos = tables[name].groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    orphan_flags = []
    for i, (cc, p, pc) in enumerate(fks):
        parents = _parent_keys(tables[p], pc).withColumn(f"_found{i}", F.lit(True))
        combos = combos.join(parents, F.col(cc) == F.col("_parent"), "left").drop("_parent")
        orphan_flags.append(F.col(cc).isNotNull() & F.col(f"_found{i}").isNull())
    any_orphan = reduce(lambda a, b: a | b, orphan_flags)
    return combos.agg(F.coalesce(F.sum(F.when(any_orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"))


def data_quality_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One load-report line per base table: size, exact repeats, key problems, orphans.

    Each aggregate is a one-row scalar subquery (a struct when it yields two
    figures, so it runs once), and the line is assembled without joining the
    aggregates to each other.
    """
    parts = []
    for name, spec in BASE_TABLES.items():
        df = tables[name]
        key = spec.key_column
        per_row = count_copies(df, "_n")
        size = per_row.select(
            F.struct(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("repeats"),
            )
        ).scalar()
        keys = key_counts(df, key).select(F.struct("null_count", "duplicated_keys")).scalar()
        parts.append(
            df.sparkSession.range(1).select(
                F.lit(name).alias("table_name"),
                size.getField("rows").alias("row_count"),
                size.getField("repeats").alias("repeated_rows"),
                F.lit(key).alias("key_column"),
                keys.getField("null_count").alias("key_nulls"),
                keys.getField("duplicated_keys").alias("duplicated_keys"),
                orphan_rows(tables, name).scalar().alias("orphan_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB, over the base tables as views).
PRIMARY_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column,
       (SELECT count(*) FROM {t} WHERE {k} IS NULL) AS null_count,
       (SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicated_keys,
       (SELECT count({k}) - count(DISTINCT {k}) FROM {t}) AS excess_rows"""
    for t, k in PRIMARY_KEYS
)

FOREIGN_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table, '{pc}' AS parent_column,
       (SELECT count(*) FROM {c} x WHERE x.{cc} IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc})) AS orphan_rows"""
    for c, cc, p, pc in FOREIGN_KEYS
)


def _orphan_predicate_sql(name: str) -> str:
    fks = [(cc, p, pc) for c, cc, p, pc in FOREIGN_KEYS if c == name]
    if not fks:
        return "FALSE"
    return " OR ".join(
        f"(x.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc}))" for cc, p, pc in fks
    )


DATA_QUALITY_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name,
       (SELECT count(*) FROM {name}) AS row_count,
       (SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows,
       '{spec.key_column}' AS key_column,
       (SELECT count(*) FROM {name} WHERE {spec.key_column} IS NULL) AS key_nulls,
       (SELECT count(*) FROM (SELECT {spec.key_column} FROM {name} WHERE {spec.key_column} IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS duplicated_keys,
       (SELECT count(*) FROM {name} x WHERE {_orphan_predicate_sql(name)}) AS orphan_rows"""
    for name, spec in BASE_TABLES.items()
)
