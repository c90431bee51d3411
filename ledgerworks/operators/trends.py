"""Bank performance over time, read off the banking KPI.

The KPI has one row per (year, month, bank, account type), a table whose size
grows with months x banks x types but not with the number of postings, so
the per-bank windows here shuffle only that small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerworks.functions.exact import growth_pct, growth_pct_of_means, round_ratio
from ledgerworks.functions.sql_text import exact_ratio_sql, growth_sql
from ledgerworks.operators.balances import BANKING_KPI_CTE
from ledgerworks.operators.cleaning import CLEAN_TXN_CTE


def bank_performance(kpi: DataFrame) -> DataFrame:
    """Rounded, chronological view of the KPI; a bank and month repeat per account type.

    Needs ``tot_balance_cents`` (from ``banking_kpi_exact``) to round exactly.
    """
    return kpi.select(
        "bank",
        "txn_month",
        "txn_year",
        "tot_account",
        round_ratio(F.col("tot_balance_cents"), F.lit(100), 2).alias("total_balance"),
        F.coalesce(round_ratio(F.col("tot_balance_cents"), F.col("tot_account") * 100, 2), F.lit(0.0)).alias(
            "average_balance"
        ),
        "tpa",
    ).orderBy(
        F.col("txn_year").asc_nulls_last(), F.col("txn_month").asc_nulls_last(), F.col("bank").asc_nulls_last()
    )


def mom_txn_growth(kpi: DataFrame) -> DataFrame:
    """Change in ``tot_txns`` from the previous KPI row of the same bank.

    Rows of a bank are ordered by year, month, then account type (NULL last), so
    the previous row is often another account type of the same month, and gaps
    in the calendar are not filled.
    """
    w = Window.partitionBy("bank").orderBy(
        F.col("txn_year").asc_nulls_last(),
        F.col("txn_month").asc_nulls_last(),
        F.col("account_type").asc_nulls_last(),
    )
    return kpi.select(
        "txn_month", "txn_year", "bank", "account_type", "tot_txns",
        F.lag("tot_txns").over(w).alias("prev_month_txn"),
    ).withColumn("mom_growth_pct", growth_pct("tot_txns", "prev_month_txn"))


def _yearly(kpi: DataFrame) -> DataFrame:
    """Per (year, bank): transactions, balances, and their growth over the bank's previous year present.

    The mean balance is of ``tot_balance`` (not ``avg_balance``), NULLs ignored. Its
    growth is computed from the exact sums (in cents) and counts, not from rounded means.
    """
    yearly = kpi.groupBy("txn_year", "bank").agg(
        F.sum("tot_txns").cast("bigint").alias("yearly_trxn"),
        F.sum("tot_balance_cents").cast("decimal(38,0)").alias("_s"),
        F.count("tot_balance_cents").alias("_n"),
    )
    w = Window.partitionBy("bank").orderBy(F.col("txn_year").asc_nulls_last())

    def mean(total: str, count: str) -> Column:
        return F.col(total).cast("double") / (F.nullif(F.col(count), F.lit(0)) * 100).cast("double")

    return (
        yearly.withColumns({
            "prev_year_txn": F.lag("yearly_trxn").over(w),
            "_ps": F.lag("_s").over(w),
            "_pn": F.lag("_n").over(w),
        })
        .select(
            "txn_year",
            "bank",
            "yearly_trxn",
            "prev_year_txn",
            growth_pct("yearly_trxn", "prev_year_txn").alias("yoy_growth_pct"),
            mean("_s", "_n").alias("yearly_balance"),
            mean("_ps", "_pn").alias("prev_year_avg_balance"),
            growth_pct_of_means(F.col("_s"), F.col("_n"), F.col("_ps"), F.col("_pn")).alias(
                "yoy_avg_balance_growth_pct"
            ),
        )
        .orderBy(F.col("bank").asc_nulls_last(), F.col("txn_year").asc_nulls_last())
    )


def yoy_txn_growth(kpi: DataFrame) -> DataFrame:
    """Yearly transactions per bank and growth over the bank's previous year present."""
    return _yearly(kpi).select("txn_year", "bank", "yearly_trxn", "prev_year_txn", "yoy_growth_pct")


def yoy_balance_growth(kpi: DataFrame) -> DataFrame:
    """Yearly mean of the KPI's total balance per bank, and its growth."""
    return _yearly(kpi).select(
        "txn_year", "bank", "yearly_balance", "prev_year_avg_balance", "yoy_avg_balance_growth_pct"
    )


def bank_yearly_trends(kpi: DataFrame) -> DataFrame:
    """One yearly line per bank with transaction and balance growth side by side."""
    return _yearly(kpi).select(
        "txn_year", "bank", "yearly_trxn", "yoy_growth_pct", "yearly_balance", "yoy_avg_balance_growth_pct"
    )


# Reference SQL (DuckDB, over the base tables as views).
_KPI = f"WITH {CLEAN_TXN_CTE}, {BANKING_KPI_CTE}"

BANK_PERFORMANCE_SQL = f"""{_KPI}
SELECT bank, txn_month, txn_year, tot_account,
       {exact_ratio_sql('tot_balance_cents', '100', 2)} AS total_balance,
       COALESCE({exact_ratio_sql('tot_balance_cents', 'tot_account * 100', 2)}, 0.0) AS average_balance,
       tpa
FROM banking_kpi ORDER BY txn_year, txn_month, bank NULLS LAST"""

MOM_TXN_GROWTH_SQL = f"""{_KPI},
l AS (SELECT txn_month, txn_year, bank, account_type, tot_txns,
             lag(tot_txns) OVER (PARTITION BY bank ORDER BY txn_year, txn_month, account_type NULLS LAST)
               AS prev_month_txn
      FROM banking_kpi)
SELECT *, {growth_sql('tot_txns', 'prev_month_txn')} AS mom_growth_pct FROM l"""

YOY_TXN_GROWTH_CTE = """yearly_txn AS (
    SELECT txn_year, bank, sum(tot_txns) AS yearly_trxn FROM banking_kpi GROUP BY 1, 2),
yoy_txn AS (
    SELECT txn_year, bank, yearly_trxn,
           lag(yearly_trxn) OVER (PARTITION BY bank ORDER BY txn_year) AS prev_year_txn
    FROM yearly_txn)"""

YOY_BALANCE_GROWTH_CTE = """yearly_bal AS (
    SELECT txn_year, bank, sum(tot_balance_cents) AS s, count(tot_balance_cents) AS n
    FROM banking_kpi GROUP BY 1, 2),
yoy_bal AS (
    SELECT txn_year, bank, s, n,
           lag(s) OVER (PARTITION BY bank ORDER BY txn_year) AS ps,
           lag(n) OVER (PARTITION BY bank ORDER BY txn_year) AS pn
    FROM yearly_bal)"""

YOY_TXN_GROWTH_SQL = f"""{_KPI}, {YOY_TXN_GROWTH_CTE}
SELECT txn_year, bank, yearly_trxn, prev_year_txn, {growth_sql('yearly_trxn', 'prev_year_txn')} AS yoy_growth_pct
FROM yoy_txn ORDER BY bank NULLS LAST, txn_year"""

_BAL_GROWTH = exact_ratio_sql("(s * pn - ps * n) * 100", "ps * n", 2)

YOY_BALANCE_GROWTH_SQL = f"""{_KPI}, {YOY_BALANCE_GROWTH_CTE}
SELECT txn_year, bank,
       CAST(s AS DOUBLE) / (n * 100) AS yearly_balance,
       CAST(ps AS DOUBLE) / (pn * 100) AS prev_year_avg_balance,
       {_BAL_GROWTH} AS yoy_avg_balance_growth_pct
FROM yoy_bal ORDER BY bank NULLS LAST, txn_year"""

BANK_YEARLY_TRENDS_SQL = f"""{_KPI}, {YOY_TXN_GROWTH_CTE}, {YOY_BALANCE_GROWTH_CTE}
SELECT t.txn_year, t.bank, t.yearly_trxn, {growth_sql('t.yearly_trxn', 't.prev_year_txn')} AS yoy_growth_pct,
       CAST(b.s AS DOUBLE) / (b.n * 100) AS yearly_balance,
       {exact_ratio_sql("(b.s * b.pn - b.ps * b.n) * 100", "b.ps * b.n", 2)} AS yoy_avg_balance_growth_pct
FROM yoy_txn t LEFT JOIN yoy_bal b
  ON t.txn_year IS NOT DISTINCT FROM b.txn_year AND t.bank IS NOT DISTINCT FROM b.bank"""
