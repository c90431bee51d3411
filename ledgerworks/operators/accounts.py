"""How account types are used, how active accounts are, and the yearly bonus of salary accounts.

The reports join transactions to accounts by id. Transactions are reduced
per account first (a partial aggregate that splits a very active account over
many tasks), and only then joined to the account rows, whose repeats multiply
the sums exactly as repeated rows in a plain join would.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerworks.functions.exact import cents, round_ratio, wide_sum
from ledgerworks.functions.sql_text import exact_ratio_sql
from ledgerworks.operators.cleaning import CLEAN_TXN_CTE
from ledgerworks.operators.balances import account_types

# Salary-account bonus bands: (lower limit exclusive, rate), highest first. The
# limit is compared with the yearly mean balance rounded to cents; an account
# at or below the lowest limit, or with no mean, gets its mean as the "bonus".
SALARY_ACCOUNT = "Salary account"
BONUS_BANDS = [(80000, "0.05"), (60000, "0.04"), (40000, "0.03"), (20000, "0.02")]

# Activity segments by postings in a year: (fewest postings, segment), highest first.
ACTIVITY_LIMITS = [(52, "very_active"), (12, "regular"), (1, "low"), (0, "dormant")]


def account_usage(clean_txns: DataFrame, account: DataFrame) -> DataFrame:
    """Per account type: joined rows, summed balance and summed amount."""
    per_account = (
        clean_txns.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            wide_sum(cents("balance")).alias("_b"),
            wide_sum(F.col("amount")).alias("_v"),
        )
    )
    joined = per_account.join(account_types(account), F.col("account_id") == F.col("_acc"), "inner")
    r = F.col("_r").cast("decimal(38,0)")
    return (
        joined.groupBy("account_type")
        .agg(
            F.sum(F.col("_n") * r).cast("bigint").alias("trxn_count_by_account"),
            (F.sum(F.col("_b") * r) / F.lit(100)).cast("double").alias("total_balance_by_acc"),
            F.sum(F.col("_v") * r).cast("bigint").alias("trxn_volume_by_acc"),
        )
    )


def yearly_balances(clean_txns: DataFrame, account: DataFrame) -> DataFrame:
    """Mean and sum of the balances of each account's postings in a year, as exact decimals.

    Columns: account_id, year_x, account_type, ``avg_balance`` (rounded to cents) and
    ``year_blnc``. A repeated account row doubles the sum but not the mean.
    """
    per_year = (
        clean_txns.where(F.col("account_id").isNotNull())
        .groupBy("account_id", F.year("date").alias("year_x"))
        .agg(wide_sum(cents("balance")).alias("_s"), F.count("balance").alias("_c"))
    )
    joined = per_year.join(account_types(account), F.col("account_id") == F.col("_acc"), "inner")
    avg_cents = round_ratio(F.col("_s"), F.col("_c"), 0)  # NULL when no balance
    sum_cents = F.col("_s") * F.col("_r").cast("decimal(38,0)")
    return joined.select(
        F.col("account_id").cast("bigint"),
        F.col("year_x").cast("bigint"),
        "account_type",
        (avg_cents.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)").alias("avg_balance"),
        (sum_cents / F.lit(100)).cast("decimal(38,2)").alias("year_blnc"),
    )


def tier_bonus(tiers: Sequence[tuple[int, str]] = BONUS_BANDS) -> Column:
    """The bonus of a row of :func:`yearly_balances`, NULL if it falls in no tier."""
    salaried = F.col("account_type") == SALARY_ACCOUNT
    earned = [
        F.when(salaried & (F.col("avg_balance") > F.lit(limit)), F.col("year_blnc") * F.lit(Decimal(rate)))
        for limit, rate in tiers
    ]
    return F.coalesce(*earned) if earned else F.lit(None).cast("decimal(38,2)")


def salary_bonus(
    clean_txns: DataFrame, account: DataFrame, tiers: Sequence[tuple[int, str]] = BONUS_BANDS
) -> DataFrame:
    """Yearly bonus per salary account from its transaction balances.

    Salary accounts earn a share of ``year_blnc`` by band of ``avg_balance``; every
    other row gets its ``avg_balance`` as the bonus. ``tiers`` are (lower limit
    exclusive, rate as text), highest first.
    """
    average = F.col("avg_balance").cast("double")
    return yearly_balances(clean_txns, account).select(
        "account_id",
        "year_x",
        average.alias("avg_balance"),
        F.col("year_blnc").cast("double").alias("year_blnc"),
        "account_type",
        F.coalesce(tier_bonus(tiers).cast("double"), average).alias("bonus_salaried_account"),
    )


def account_activity(
    clean_txns: DataFrame, account: DataFrame, limits: Sequence[tuple[int, str]] = ACTIVITY_LIMITS
) -> DataFrame:
    """Postings of every account in every year, 0 included, and the activity segment they put it in.

    Years are those in which any posting is dated. An account counts from the year
    it was opened on (always, if that is unknown) and in earlier years only if it
    has postings. Rows of an account that differ in district or type give a line
    each; of several opening dates, an unknown one wins, then the earliest.
    ``limits`` are (fewest postings, segment), highest first.

    The years are one short array beside each account, so no account meets
    another's rows, and postings are counted before they meet the accounts.
    """
    dated = clean_txns.where(F.col("date").isNotNull())
    year = F.year("date").cast("bigint")
    years = dated.select(F.array_sort(F.collect_set(year))).scalar()
    counted = (
        dated.where(F.col("account_id").isNotNull())
        .groupBy("account_id", year.alias("year"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("account_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("year", "n"))).alias("counts"))
    )
    opened = (
        account.where(F.col("account_id").isNotNull())
        .groupBy("account_id", "district_id", "account_type")
        .agg(F.when(F.count("date") == F.count(F.lit(1)), F.year(F.min("date"))).alias("opened"))
    )
    lines = (
        opened.join(counted, "account_id", "left")
        .withColumn("years", years)
        .withColumn("txn_year", F.explode("years"))
        .withColumn("postings", F.coalesce(F.col("counts")[F.col("txn_year")], F.lit(0)).cast("bigint"))
        .where(F.col("opened").isNull() | (F.col("opened") <= F.col("txn_year")) | (F.col("postings") > 0))
    )
    segment = F.coalesce(*(F.when(F.col("postings") >= least, F.lit(name)) for least, name in limits))
    return lines.select("txn_year", "account_id", "district_id", "account_type", "postings", segment.alias("segment"))


def account_activity_segments(activity: DataFrame) -> DataFrame:
    """Accounts and their postings per year, district, account type and activity segment."""
    return activity.groupBy("txn_year", "district_id", "account_type", "segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"), F.sum("postings").cast("bigint").alias("postings")
    )


# Reference SQL (DuckDB, over the base tables as views), in the plain join form.
ACCOUNT_USAGE_SQL = f"""WITH {CLEAN_TXN_CTE}
SELECT a.account_type, count(*) AS trxn_count_by_account,
       CAST(sum(CAST(round(t.balance * 100) AS HUGEINT)) AS DOUBLE) / 100 AS total_balance_by_acc,
       CAST(sum(t.amount) AS BIGINT) AS trxn_volume_by_acc
FROM clean_txn t JOIN bank_account a ON t.account_id = a.account_id
GROUP BY 1 ORDER BY 1 NULLS LAST"""

SALARY_BONUS_SQL = f"""WITH {CLEAN_TXN_CTE},
g AS (
    SELECT t.account_id, a.account_type, year(t.date) AS year_x,
           sum(CAST(round(t.balance * 100) AS HUGEINT)) AS s, count(t.balance) AS c
    FROM clean_txn t JOIN bank_account a ON t.account_id = a.account_id
    GROUP BY 1, 2, 3),
r AS (
    SELECT account_id, year_x, account_type, s,
           {exact_ratio_sql('s', 'c', 0)} / 100 AS avg_balance,
           CAST(s AS DOUBLE) / 100 AS year_blnc
    FROM g)
SELECT account_id, year_x, avg_balance, year_blnc, account_type,
       CASE WHEN account_type = 'Salary account' AND avg_balance > 80000 THEN CAST(s * 5 AS DOUBLE) / 10000
            WHEN account_type = 'Salary account' AND avg_balance > 60000 THEN CAST(s * 4 AS DOUBLE) / 10000
            WHEN account_type = 'Salary account' AND avg_balance > 40000 THEN CAST(s * 3 AS DOUBLE) / 10000
            WHEN account_type = 'Salary account' AND avg_balance > 20000 THEN CAST(s * 2 AS DOUBLE) / 10000
            ELSE avg_balance END AS bonus_salaried_account
FROM r ORDER BY avg_balance DESC"""

ACCOUNT_ACTIVITY_SEGMENTS_SQL = f"""WITH {CLEAN_TXN_CTE},
years AS (SELECT DISTINCT year(date) AS txn_year FROM clean_txn WHERE date IS NOT NULL),
acc AS (SELECT account_id, district_id, account_type, min(year(date)) AS opened, bool_or(date IS NULL) AS unknown
        FROM bank_account WHERE account_id IS NOT NULL GROUP BY 1, 2, 3),
p AS (SELECT account_id, year(date) AS txn_year, count(*) AS postings FROM clean_txn GROUP BY 1, 2),
lines AS (
    SELECT y.txn_year, a.district_id, a.account_type, COALESCE(p.postings, 0) AS postings
    FROM years y CROSS JOIN acc a LEFT JOIN p ON p.account_id = a.account_id AND p.txn_year = y.txn_year
    WHERE a.unknown OR y.txn_year >= a.opened OR p.postings > 0)
SELECT txn_year, district_id, account_type,
       CASE WHEN postings = 0 THEN 'dormant' WHEN postings < 12 THEN 'low'
            WHEN postings < 52 THEN 'regular' ELSE 'very_active' END AS segment,
       count(*) AS accounts, CAST(sum(postings) AS BIGINT) AS postings
FROM lines GROUP BY 1, 2, 3, 4"""
