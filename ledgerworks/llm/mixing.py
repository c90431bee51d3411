"""Choosing documents so that sources share a token budget by target weights.

Sources form a tree, such as domain, language and source. The budget runs down
the tree: children of a node share its budget by their weights. A child that
holds fewer tokens than its share (times the allowed epochs) gives all it has,
and its siblings take up the shortage; only what a whole subtree cannot supply
goes to the relatives of its parent. Each leaf then reads its documents in
seeded epochs, each in an order of its own, up to its budget.

Whole documents are used, so a leaf may exceed its budget by part of its last
document. Defined results: null labels form a branch of their own; documents
without tokens are never chosen; repeated rows count as often as they occur; an
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerworks.llm.arrays import words
from ledgerworks.llm.scratch import checkpointed

#: A leaf's documents are put in order in so many slices, side by side.
SLICES = 1024

#: A tree for documents without a domain: the form of the text, by its length in words, stands for it.
FORM_LEVELS = ("form", "lang", "source")
FORM_WEIGHTS = {("long",): 2.0, ("article",): 2.0, ("note",): 1.0}


def with_form(docs: DataFrame) -> DataFrame:
    """doc_id, form, lang, source and n_tokens (words) of documents."""
    n = F.col("n_tokens")
    form = F.when(n < 200, "note").when(n < 2000, "article").otherwise("long")
    counted = docs.select("doc_id", "lang", "source", F.size(words(F.col("text"))).cast("long").alias("n_tokens"))
    return counted.withColumn("form", form)


def _weight(path: Sequence[Column], weights: Mapping[tuple[str, ...], float]) -> Column:
    """Weight of a node by its labels from the top; 1 where none is given."""
    own = {k: v for k, v in weights.items() if len(k) == len(path)}
    if not own:
        return F.lit(1.0)
    table = F.create_map(*chain.from_iterable((F.array(*map(F.lit, k)), F.lit(float(v))) for k, v in own.items()))
    return F.coalesce(F.try_element_at(table, F.array(*(F.coalesce(p.cast("string"), F.lit("")) for p in path))), F.lit(1.0))


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], budget: Column, weights: Mapping[tuple[str, ...], float], max_epochs: int
) -> DataFrame:
    """Add ``budget`` to a table of leaves with their ``n_tokens``; ``budget`` may refer to ``total``, the tokens of all."""
    nodes = leaves.withColumn("_capacity", F.col("n_tokens") * F.lit(float(max_epochs)))
    total = nodes.agg(F.sum("n_tokens").alias("total"), F.sum("_capacity").alias("_capacity"))
    given = total.select(F.least(budget.cast("double"), F.col("_capacity")).alias("_given"))
    for depth in range(1, len(levels) + 1):
        parent, own = list(levels[: depth - 1]), list(levels[:depth])
        children = nodes.groupBy(*own).agg(F.sum("_capacity").alias("_capacity"))
        children = children.withColumn("_weight", _weight([F.col(c) for c in own], weights)).where("_weight > 0")
        if parent:
            same = [F.col(f"c.{c}").eqNullSafe(F.col(f"g.{c}")) for c in parent]
            children = children.alias("c").join(given.alias("g"), same).select("c.*", "g._given")
        else:
            # The one-row total is a scalar subquery, not a join.
            children = children.withColumn("_given", given.scalar())
        by_need = Window.partitionBy(*parent).orderBy(F.col("_capacity") / F.col("_weight"), *own)
        before = F.coalesce(F.sum("_capacity").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        weight_left = F.sum("_weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
        # Tokens per weight if all smaller siblings are used up; the true value is the largest of these.
        share = F.max("_share").over(Window.partitionBy(*parent))
        given = children.withColumn("_share", (F.col("_given") - before) / weight_left).select(
            *own, F.least(F.col("_capacity"), F.col("_weight") * share).alias("_given")
        )
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"g.{c}")) for c in levels]
    return leaves.alias("l").join(given.alias("g"), same).select("l.*", F.round("g._given").cast("long").alias("budget"))


def mix(
    docs: DataFrame,
    levels: Sequence[str],
    budget: Column,
    weights: Mapping[tuple[str, ...], float] | None = None,
    max_epochs: int = 4,
    seed: int = 0,
    doc_id: str = "doc_id",
    n_tokens: str = "n_tokens",
) -> DataFrame:
    """One row per use of a document: doc_id, the levels, n_tokens, epoch, start (tokens before it in the epoch), budget."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), *levels, F.col(n_tokens).cast("long").alias("n_tokens"))
    rows = checkpointed(rows.where("n_tokens > 0"))
    leaves = leaf_budgets(
        rows.groupBy(*levels).agg(F.sum("n_tokens").alias("n_tokens")), levels, budget, weights or {}, max_epochs
    ).select(
        *levels,
        "budget",
        F.floor(F.col("budget") / F.col("n_tokens")).alias("_full"),
        (F.col("budget") % F.col("n_tokens")).alias("_rest"),
    )
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"l.{c}")) for c in levels]
    uses = (
        rows.alias("r")
        .join(leaves.alias("l"), same)
        .select("r.*", "l.budget", "l._full", "l._rest")
        .withColumn("epoch", F.explode(F.expr("sequence(0, int(_full))")))
        .withColumn("_order", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
        .withColumn("_slice", F.floor(F.shiftrightunsigned("_order", 1) / F.lit(2.0**63 / SLICES)))
    )
    group = [*levels, "epoch"]
    slices = uses.groupBy(*group, "_slice").agg(F.sum("n_tokens").alias("_tokens"))
    earlier = F.sum("_tokens").over(Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.select(*group, "_slice", F.coalesce(earlier, F.lit(0)).alias("_before"))
    in_slice = F.sum("n_tokens").over(
        Window.partitionBy(*group, "_slice").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    same = [F.col(f"u.{c}").eqNullSafe(F.col(f"s.{c}")) for c in [*group, "_slice"]]
    return (
        uses.withColumn("_within", F.coalesce(in_slice, F.lit(0)))
        .alias("u")
        .join(slices.alias("s"), same)
        .select("u.*", (F.col("s._before") + F.col("u._within")).alias("start"))
        .where((F.col("epoch") < F.col("_full")) | (F.col("start") < F.col("_rest")))
        .select("doc_id", *levels, "n_tokens", "epoch", "start", "budget")
    )
