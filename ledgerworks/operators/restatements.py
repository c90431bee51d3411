"""What changes between two versions of a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Doubles that differ by no more than this share of the larger one are the same figure.
TOLERANCE = 1e-9


def _all(conditions: list[Column]) -> Column:
    return reduce(Column.__and__, conditions, F.lit(True))


def changed_rows(old: DataFrame, new: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Rows found in one version only, with ``change``: ``withdrawn`` (old) or ``added`` (new).

    A row that occurs m times in one version and n times in the other is unchanged
    min(m, n) times. NULLs are equal. A changed figure gives one withdrawn and one
    added row.

    Equal rows cancel out in one aggregate. Only what is left is compared again for
    doubles that differ within the tolerance: rows that agree in all other columns
    are paired in the order of their doubles.
    """
    columns = old.columns
    doubles = [f.name for f in old.schema if f.dataType.typeName() == "double"]
    others = [c for c in columns if c not in doubles]
    # With texts last, what many rows have in common lies together and is compressed as one piece in the shuffle.
    texts = [f.name for f in old.schema if f.dataType.typeName() == "string"]
    by = [c for c in others if c not in texts] + doubles + texts
    surplus = (
        old.withColumn("surplus", F.lit(1)).unionByName(new.withColumn("surplus", F.lit(-1)))
        .groupBy(*by).agg(F.sum("surplus").alias("surplus")).where("surplus <> 0")
    )
    left = surplus.select(
        *columns,
        F.when(F.col("surplus") > 0, "withdrawn").otherwise("added").alias("change"),
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.abs("surplus"))).alias("copy"),
    ).drop("copy")
    if not doubles:
        return left
    same_side = Window.partitionBy("change", *others).orderBy(*doubles)
    placed = left.withColumn("place", F.row_number().over(same_side))
    # The partner is the row of the other side at the same place, if there is one.
    pair = Window.partitionBy(*others, "place")

    def close(name: str) -> Column:
        low, high = F.min(name).over(pair), F.max(name).over(pair)
        near = high - low <= tolerance * F.greatest(F.abs(low), F.abs(high))
        return (F.count(name).over(pair) == 0) | ((F.count(name).over(pair) == 2) & near)

    same = (F.count(F.lit(1)).over(pair) == 2) & _all([close(name) for name in doubles])
    return placed.withColumn("same", same).where(~F.col("same")).select(*columns, "change")


def restatement(name: str, old: DataFrame, new: DataFrame, changes: DataFrame) -> DataFrame:
    """One row: the sizes of both versions, and their unchanged, withdrawn and added rows."""
    kinds = [old.select(F.lit("old").alias("kind")), new.select(F.lit("new").alias("kind")), changes.select(F.col("change").alias("kind"))]

    def rows(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind)

    return reduce(DataFrame.union, kinds).agg(
        F.lit(name).alias("mart_name"),
        rows("old").alias("old_rows"),
        rows("new").alias("new_rows"),
        (rows("old") - rows("withdrawn")).alias("unchanged_rows"),
        rows("withdrawn").alias("withdrawn_rows"),
        rows("added").alias("added_rows"),
    )
