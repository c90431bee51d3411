"""Standing payment orders: what leaves the bank's accounts, and to which banks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.functions.exact import cents, round_ratio
from ledgerworks.functions.sql_text import exact_ratio_sql


def payment_order_summary(payment_order: DataFrame) -> DataFrame:
    """Per payee bank (exact text, NULL a value): orders, paying accounts, total and mean amount.

    Amounts are summed in cents, so the totals do not depend on summation order;
    the mean is rounded to 2 places half away from zero.
    """
    return (
        payment_order.groupBy("bank_to")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            F.countDistinct("account_id").cast("bigint").alias("paying_accounts"),
            F.sum(cents("amount").cast("decimal(38,0)")).alias("_cents"),
            F.count("amount").alias("_n"),
        )
        .select(
            "bank_to",
            "orders",
            "paying_accounts",
            (F.col("_cents") / F.lit(100)).cast("double").alias("total_amount"),
            round_ratio(F.col("_cents"), F.col("_n") * 100, 2).alias("avg_amount"),
        )
        .orderBy(F.col("total_amount").desc_nulls_last(), F.col("bank_to").asc_nulls_last())
    )


# Reference SQL (DuckDB, over the base tables as views).
PAYMENT_ORDER_SUMMARY_SQL = f"""SELECT bank_to, count(*) AS orders, count(DISTINCT account_id) AS paying_accounts,
       CAST(sum(CAST(round(amount * 100) AS HUGEINT)) AS DOUBLE) / 100 AS total_amount,
       {exact_ratio_sql('sum(CAST(round(amount * 100) AS HUGEINT))', 'count(amount) * 100', 2)} AS avg_amount
FROM bank_payment_order GROUP BY 1"""
