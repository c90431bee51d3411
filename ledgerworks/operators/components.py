"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerworks.plans.storage import new_run_dir

#: Rounds that go by the ids themselves, before drawn orders.
ROUNDS_BY_ID = 4


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared checkpoint folder and read back.

    A checkpoint remembers how its rows are partitioned, in terms that double with each round of joins.
    """
    path = new_run_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a and b); the component is its smallest id.

    Each round every vertex moves to its first neighbour, unless it comes before them
    itself, and the links follow. The first rounds go by the ids, which ends groups
    whose members share a neighbour. Later ones draw their order: whatever the ids, a
    fixed share of the vertices is then expected to go, also in a long chain, so the
    rounds grow with the logarithm of the largest component. Only links are shuffled.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct())
    place, number = None, 0

    def drawn(column: str) -> Column:
        return F.struct(F.xxhash64(F.lit(number), column).alias("draw"), F.col(column).alias("id"))

    while not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        if number >= ROUNDS_BY_ID:
            first = F.least(F.min(drawn("b")), drawn("a")).getField("id")
        else:
            first = F.least(F.min("b"), F.col("a"))
        moves = stored(both.groupBy("a").agg(first.alias("to")))
        number += 1
        links = stored(
            links.join(moves, "a")
            .select("b", F.col("to").alias("from"))
            .join(moves.withColumnRenamed("a", "b"), "b")
            .select(F.col("from").alias("a"), F.col("to").alias("b"))
            .where("a <> b")
            .distinct()
        )
        if place is None:
            place = moves.select(F.col("a").alias("id"), F.col("to").alias("component"))
        else:
            later = moves.select(F.col("a").alias("component"), "to")
            place = place.join(later, "component", "left").select("id", F.coalesce("to", "component").alias("component"))
        place = stored(place)
    if place is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    smallest = place.groupBy("component").agg(F.min("id").alias("smallest"))
    return place.join(smallest, "component").select("id", F.col("smallest").alias("component"))
