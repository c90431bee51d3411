"""Repairs applied to the base tables before any KPI reads them.

The three steps run in a fixed order because each depends on the one before:
client ages use the transaction dates as delivered, the date shift moves
2016-2021 postings one year on, and missing banks are filled by the shifted
year. Each step returns a new DataFrame; nothing is updated in place, so
rebuilding from the base tables is always safe to repeat.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.functions.dates import SHIFT_FIRST_YEAR, SHIFT_LAST_YEAR, shift_years

# Bank assigned to a posting with no bank, by the year of its shifted date.
# 2016 and 2020 have no rule and stay NULL.
BANK_BY_YEAR = {
    2017: "ADB Bank",
    2018: "Southern Bank",
    2019: "Northern Bank",
    2021: "DBS Bank",
    2022: "Sky Bank",
}


def add_column_if_missing(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """Add an all-NULL column unless one of that name (any case) exists."""
    if name.lower() in (c.lower() for c in df.columns):
        return df
    return df.withColumn(name, F.lit(None).cast(dtype))


def client_age(client: DataFrame, txns: DataFrame) -> DataFrame:
    """Clients with ``age`` = year of the latest transaction minus the birth year.

    Age counts calendar years, not birthdays (born 2000-12-31, latest posting in
    2021 gives 21). The latest date is taken from the transactions as delivered,
    before the date shift. Rows without a birth date keep their old age, which is
    NULL when the column is new. The latest year is a global aggregate used as
    a scalar subquery: computed once with partial aggregation, then a constant.
    """
    client = add_column_if_missing(client, "age", "bigint")
    latest_year = txns.select(F.year(F.max("date")).cast("bigint")).scalar()
    age = F.when(
        F.col("birth_date").isNotNull(), latest_year - F.year("birth_date").cast("bigint")
    ).otherwise(F.col("age").cast("bigint"))
    return client.withColumn("age", age)


def shift_txn_years(
    txns: DataFrame, first: int = SHIFT_FIRST_YEAR, last: int = SHIFT_LAST_YEAR, by: int = 1
) -> DataFrame:
    """Move posting dates in ``first``..``last`` forward ``by`` years, once (29 Feb becomes 28 Feb)."""
    return txns.withColumn("date", shift_years(F.col("date"), first, last, by))


def imputed_bank(bank: F.Column, date: F.Column, by_year: Mapping[int, str] = BANK_BY_YEAR) -> F.Column:
    """``bank``, or when NULL the bank that ``by_year`` names for the year of ``date``."""
    return F.coalesce(bank, *(F.when(F.year(date) == year, F.lit(name)) for year, name in by_year.items()))


def impute_missing_bank(shifted_txns: DataFrame, by_year: Mapping[int, str] = BANK_BY_YEAR) -> DataFrame:
    """Fill NULL banks by the year of the (already shifted) date; other banks stay exactly."""
    return shifted_txns.withColumn("bank", imputed_bank(F.col("bank"), F.col("date"), by_year))


def clean_transactions(txns: DataFrame) -> DataFrame:
    """Date shift, then bank imputation: one projection, no shuffle."""
    return impute_missing_bank(shift_txn_years(txns))


def clean_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply the repairs to a dict of base tables; tables not repaired pass through."""
    out = dict(tables)
    out["bank_client"] = client_age(tables["bank_client"], tables["bank_txn"])
    out["bank_txn"] = clean_transactions(tables["bank_txn"])
    return out

# Reference SQL (DuckDB, over the base tables as views) for the cleaning steps.
SHIFTED_TXN_CTE = """shifted_txn AS (
    SELECT trans_id, account_id,
           CASE WHEN year(date) BETWEEN 2016 AND 2021
                THEN CAST(date + INTERVAL 1 YEAR AS DATE) ELSE date END AS date,
           type, operation, amount, balance, purpose, bank, account
    FROM bank_txn)"""

CLEAN_TXN_CTE = SHIFTED_TXN_CTE + """,
clean_txn AS (
    SELECT trans_id, account_id, date, type, operation, amount, balance, purpose,
           COALESCE(bank, CASE year(date) WHEN 2017 THEN 'ADB Bank' WHEN 2018 THEN 'Southern Bank'
                                          WHEN 2019 THEN 'Northern Bank' WHEN 2021 THEN 'DBS Bank'
                                          WHEN 2022 THEN 'Sky Bank' END) AS bank,
           account
    FROM shifted_txn)"""

CLIENT_AGE_CTE = """client_aged AS (
    SELECT c.client_id, c.sex, c.birth_date, c.district_id,
           CAST((SELECT year(max(date)) FROM bank_txn) - year(c.birth_date) AS BIGINT) AS age
    FROM bank_client c)"""

CLIENT_AGE_SQL = f"WITH {CLIENT_AGE_CTE} SELECT * FROM client_aged"
SHIFT_TXN_YEARS_SQL = f"WITH {SHIFTED_TXN_CTE} SELECT * FROM shifted_txn"
IMPUTE_MISSING_BANK_SQL = f"WITH {CLEAN_TXN_CTE} SELECT * FROM clean_txn"
