"""Postings and exact distinct transaction counts per account and bank.

Reports that join transactions to other tables by account and then count
distinct ``trans_id`` per group would normally need every joined row. Here a
transaction id is almost always owned by one account, and then it is counted
by adding per-account counts. Only ids found on two or more accounts (under
the same bank) are expanded explicitly, so the result stays exact without a
join that grows with the square of an account's history.

Most ids stand on one posting only and are counted with the postings. Ids have
to meet only to find the others, so they are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def repeated_ids(txns: DataFrame) -> DataFrame:
    """Transaction ids found on several postings under a bank, once for each of their accounts.

    Columns: ``trans_id, account_id, bank, copies`` (postings of that account) and
    ``shared``, whether other accounts have the id too. Postings with a NULL id or
    account are skipped.
    """
    same_id = Window.partitionBy("trans_id", "bank")
    return (
        txns.where(F.col("trans_id").isNotNull() & F.col("account_id").isNotNull())
        .select("trans_id", "account_id", "bank")
        .repartition("trans_id", "bank")
        .groupBy("trans_id", "account_id", "bank")
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("shared", F.count(F.lit(1)).over(same_id) > 1)
        .where(F.col("shared") | (F.col("copies") > 1))
    )


def account_banks(txns: DataFrame, repeated: DataFrame) -> DataFrame:
    """Per (account_id, bank): postings ``_n``, credits ``_c``, withdrawals ``_w`` and ``single_ids``.

    ``single_ids`` counts the ids that no other account has under the bank: one for
    each posting with an id, less what ``repeated`` ids count too much.
    """
    surplus = F.when(F.col("shared"), F.col("copies")).otherwise(F.col("copies") - 1)
    none = F.lit(0)
    postings = txns.where(F.col("account_id").isNotNull()).select(
        "account_id",
        "bank",
        F.lit(1).alias("_n"),
        F.when(F.col("type") == "Credit", 1).otherwise(0).alias("_c"),
        F.when(F.col("type") == "Withdrawal", 1).otherwise(0).alias("_w"),
        F.when(F.col("trans_id").isNotNull(), 1).otherwise(0).cast("bigint").alias("single_ids"),
    )
    corrections = repeated.select(
        "account_id", "bank", none.alias("_n"), none.alias("_c"), none.alias("_w"), (-surplus).alias("single_ids")
    )
    figures = ("_n", "_c", "_w", "single_ids")
    return postings.unionByName(corrections).groupBy("account_id", "bank").agg(*[F.sum(x).alias(x) for x in figures])


def shared_ids(repeated: DataFrame) -> DataFrame:
    """``trans_id, bank, account_id``: one row per account of every id found on two or more accounts."""
    return repeated.where("shared").select("trans_id", "bank", "account_id")


def count_by_owner(txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The results of :func:`account_banks` and :func:`shared_ids` for ``txns``."""
    repeated = repeated_ids(txns)
    return account_banks(txns, repeated), shared_ids(repeated)
