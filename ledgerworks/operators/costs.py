"""What each transaction costs to process, and what channels and account types cost in total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.functions import tariff
from ledgerworks.operators.accounts import SALARY_BONUS_SQL, tier_bonus, yearly_balances
from ledgerworks.operators.balances import account_types
from ledgerworks.operators.cleaning import CLEAN_TXN_CTE


def processing_cost(clean_txns: DataFrame, rates: tariff.Tariff = tariff.STANDARD) -> DataFrame:
    """Price every posting with the three-part tariff; one row per posting, no shuffle."""
    return clean_txns.select(
        "trans_id",
        "type",
        "operation",
        "amount",
        tariff.processing_cost(F.col("type"), F.col("amount"), F.col("operation"), rates).alias("processing_cost"),
    )


def processing_cost_summary(clean_txns: DataFrame, rates: tariff.Tariff = tariff.STANDARD) -> DataFrame:
    """Postings, total and mean cost per (bank, operation), NULL being a value.

    Standard costs are multiples of 0.5, so their double sums are exact and independent
    of the order of addition.
    """
    cost = tariff.processing_cost(F.col("type"), F.col("amount"), F.col("operation"), rates)
    return (
        clean_txns.groupBy("bank", "operation")
        .agg(F.count(F.lit(1)).cast("bigint").alias("txn_count"), F.sum(cost).alias("total_cost"))
        .withColumn("avg_cost", F.col("total_cost") / F.col("txn_count"))
    )


def account_type_costs(clean_txns: DataFrame, account: DataFrame, rates: tariff.Tariff = tariff.STANDARD) -> DataFrame:
    """What each account type costs in a year, beside the balances that it holds.

    ``held_balance`` sums the yearly mean balances of the accounts, and ``cost_ratio``
    is the cost of postings and salary bonuses per unit held (NULL if nothing is
    held). Repeated account rows don't repeat costs; an account listed under two
    types counts in both. Postings are added up per account before they meet the types.
    """
    cost = tariff.processing_cost(F.col("type"), F.col("amount"), F.col("operation"), rates)
    spent = (
        clean_txns.where(F.col("account_id").isNotNull())
        .groupBy("account_id", F.year("date").cast("bigint").alias("txn_year"))
        .agg(F.sum(cost).alias("cost"))
        .join(account_types(account), F.col("account_id") == F.col("_acc"))
        .select("account_type", "txn_year", "cost")
    )
    held = yearly_balances(clean_txns, account).select(
        "account_type", F.col("year_x").alias("txn_year"), F.lit(1).alias("one"), "avg_balance", tier_bonus().alias("bonus")
    )
    totals = held.unionByName(spent, allowMissingColumns=True).groupBy("account_type", "txn_year").agg(
        F.count("one").alias("accounts"),
        F.sum("avg_balance").cast("double").alias("held_balance"),
        F.sum("cost").alias("processing_cost"),
        F.coalesce(F.sum("bonus").cast("double"), F.lit(0.0)).alias("salary_bonus"),
    )
    ratio = (F.col("processing_cost") + F.col("salary_bonus")) / F.col("held_balance")
    return totals.withColumn("cost_ratio", F.when(F.col("held_balance") > 0, ratio))


# Reference SQL (DuckDB, over the base tables as views).
PROCESSING_COST_CTE = """priced AS (
    SELECT trans_id, type, operation, amount, bank, account_id, date,
           CASE WHEN type = 'Withdrawal' THEN 3 ELSE 2 END
           + CASE WHEN amount <= 1000 THEN 0.5 WHEN amount <= 10000 THEN 1
                  WHEN amount <= 50000 THEN 2 ELSE 3 END
           + CASE operation WHEN 'Withdrawal in cash' THEN 1 WHEN 'Remittance to Another Bank' THEN 2
                            WHEN 'Interest Credit' THEN -1 WHEN 'Electronic funds transfer (EFT)' THEN 0.5
                            WHEN 'Credit in cash' THEN 1 WHEN 'Credit card withdrawal' THEN 2 ELSE 0 END
             AS processing_cost
    FROM clean_txn)"""

PROCESSING_COST_SQL = f"""WITH {CLEAN_TXN_CTE}, {PROCESSING_COST_CTE}
SELECT trans_id, type, operation, amount, CAST(processing_cost AS DOUBLE) AS processing_cost FROM priced"""

PROCESSING_COST_SUMMARY_SQL = f"""WITH {CLEAN_TXN_CTE}, {PROCESSING_COST_CTE}
SELECT bank, operation, count(*) AS txn_count, CAST(sum(processing_cost) AS DOUBLE) AS total_cost,
       CAST(sum(processing_cost) AS DOUBLE) / count(*) AS avg_cost
FROM priced GROUP BY 1, 2"""

ACCOUNT_TYPE_COSTS_SQL = f"""WITH {CLEAN_TXN_CTE}, {PROCESSING_COST_CTE},
b AS (
    SELECT account_type, year_x AS txn_year, count(*) AS accounts, sum(CAST(avg_balance AS DECIMAL(38, 2))) AS held,
           sum(CASE WHEN account_type = 'Salary account' AND avg_balance > 20000
                    THEN CAST(bonus_salaried_account AS DECIMAL(38, 4)) ELSE 0 END) AS bonus
    FROM ({SALARY_BONUS_SQL}) GROUP BY 1, 2),
c AS (
    SELECT account_type, year(date) AS txn_year, sum(processing_cost) AS cost
    FROM priced JOIN (SELECT DISTINCT account_id, account_type FROM bank_account) USING (account_id) GROUP BY 1, 2)
SELECT b.account_type, b.txn_year, accounts, CAST(held AS DOUBLE) AS held_balance, CAST(cost AS DOUBLE) AS processing_cost,
       CAST(bonus AS DOUBLE) AS salary_bonus,
       CASE WHEN held > 0 THEN (CAST(cost AS DOUBLE) + CAST(bonus AS DOUBLE)) / CAST(held AS DOUBLE) END AS cost_ratio
FROM b JOIN c ON b.account_type IS NOT DISTINCT FROM c.account_type AND b.txn_year IS NOT DISTINCT FROM c.txn_year"""
