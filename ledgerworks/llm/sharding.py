"""Placing rows in shards by a weighted hash tree of regions, racks and shards.

A row descends the tree. At every node each child draws a number from the hash
of the row's key and the child's path, divided by the child's weight, and the
smallest draw wins. So children get rows in proportion to their weights, any
task places a row alike, and when the weight of one subtree changes, rows only
move into it or out of it. A shard added as a region of its own takes rows only
into itself; one added to an existing region also changes places within that region.

Defined results: a null key is a key like any other; equal keys share a shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    number: int
    weight: float = 1.0


def layout(shards: int, per_region: int = 10, per_rack: int = 5) -> list[Shard]:
    """Equal shards in racks and regions of fixed size; the last region may be smaller."""
    return [Shard(f"region{i // per_region}", f"rack{i % per_region // per_rack}", i) for i in range(shards)]


def _draw(key: Column, child: Column, seed: int) -> Column:
    """An exponential variable with the child's weight as its rate."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, child["path"], F.lit(seed)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return -F.log(uniform) / child["weight"]


def place(key: Column, shards: list[Shard], seed: int = 0) -> Column:
    """The shard number of a key."""
    weights: dict[tuple[str, ...], float] = {}
    leaf: dict[tuple[str, ...], int] = {}
    for s in shards:
        path = (s.region, s.rack, str(s.number))
        leaf[path] = s.number
        for depth in (1, 2, 3):
            weights[path[:depth]] = weights.get(path[:depth], 0.0) + s.weight

    def descend(path: tuple[str, ...]) -> tuple[Column, list[tuple[str, ...]]]:
        below = [p for p in weights if len(p) == len(path) + 1 and p[: len(path)] == path and weights[p] > 0]
        drawn = []
        for i, p in enumerate(below):
            child = {"path": F.lit("/".join(p)), "weight": F.lit(weights[p])}
            drawn.append(F.struct(_draw(key, child, seed).alias("draw"), F.lit(i).alias("child")))
        return F.array_min(F.array(*drawn))["child"], below

    def shard(path: tuple[str, ...]) -> Column:
        if path in leaf:
            return F.lit(leaf[path])
        winner, below = descend(path)
        if len(below) == 1:
            return shard(below[0])
        if all(p in leaf for p in below):
            return F.get(F.array(*(F.lit(leaf[p]) for p in below)), winner)
        # The draw is a lambda variable, so only the winning branch is worked out.
        return F.transform(F.array(winner), lambda w: _choose(w, [shard(p) for p in below])).getItem(0)

    return shard(()).cast("int")


def _choose(winner: Column, branches: list[Column]) -> Column:
    chosen = F.when(winner == 0, branches[0])
    for i, branch in enumerate(branches[1:], 1):
        chosen = chosen.when(winner == i, branch)
    return chosen


def number_rows(df: DataFrame, group: str, key: str, slices: int = 256) -> DataFrame:
    """Add ``slot``: 0, 1, 2... within each group, without gaps.

    A group is numbered in hash slices that run side by side; only the counts of
    the slices are summed up in order.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(key), F.lit(slices)))
    counts = sliced.groupBy(group, "_slice").count()
    before = F.sum("count").over(Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(group, "_slice", F.coalesce(before, F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(key))
    return (
        sliced.withColumn("_within", within)
        .join(offsets, [group, "_slice"])
        .withColumn("slot", F.col("_before") + F.col("_within") - 1)
        .drop("_slice", "_before", "_within")
    )
