"""Loans: the portfolio per bank, loan month, account type and status, a summary per
status, and the portfolio per segment of the clients who own the accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.functions.exact import round_ratio
from ledgerworks.functions.sql_text import exact_ratio_sql
from ledgerworks.operators.balances import account_types
from ledgerworks.operators.cleaning import CLEAN_TXN_CTE, CLIENT_AGE_CTE


def loan_portfolio(
    loan: DataFrame, clean_txns: DataFrame, account: DataFrame, per_bank: DataFrame | None = None
) -> DataFrame:
    """Loan amounts per (bank, loan year, loan month, account type, status).

    Reproduces the plain join, in which a loan is added once per posting on its
    account and once per repeated account row. Loans are summed per (year, month,
    account, status), postings counted per (account, bank) and account rows per
    (account, type); the three are joined on the account and the loan sum is
    weighted by the two counts, so no posting-level row is ever joined. ``per_bank``
    holds the postings ``_n`` per (account_id, bank), if they are stored already.
    """
    loans = loan.where(F.col("account_id").isNotNull()).groupBy(
        F.year("date").alias("loan_year"), F.month("date").alias("loan_month"), "account_id", "status"
    ).agg(F.sum("amount").cast("decimal(38,0)").alias("_amount"))
    if per_bank is None:
        per_bank = clean_txns.where(F.col("account_id").isNotNull()).groupBy("account_id", "bank").agg(
            F.count(F.lit(1)).alias("_n")
        )
    postings = per_bank.select(F.col("account_id").alias("_ta"), "bank", "_n")
    joined = loans.join(postings, F.col("account_id") == F.col("_ta"), "inner").join(
        account_types(account), F.col("account_id") == F.col("_acc"), "inner"
    )
    weight = F.col("_n").cast("decimal(38,0)") * F.col("_r").cast("decimal(38,0)")
    return (
        joined.groupBy("bank", "loan_year", "loan_month", "account_type", F.col("status").alias("loan_status"))
        .agg(F.sum(F.col("_amount") * weight).cast("bigint").alias("loan_aggregate"))
        .select(
            "bank",
            F.col("loan_year").cast("bigint"),
            F.col("loan_month").cast("bigint"),
            "account_type",
            "loan_status",
            "loan_aggregate",
        )
    )

# Reference SQL (DuckDB, over the base tables as views), in the plain join form.
LOAN_PORTFOLIO_SQL = f"""WITH {CLEAN_TXN_CTE},
l AS (SELECT year(date) AS loan_year, month(date) AS loan_month, account_id, status, sum(amount) AS amount
      FROM bank_loan GROUP BY ALL)
SELECT t.bank, l.loan_year, l.loan_month, a.account_type, l.status AS loan_status,
       CAST(sum(l.amount) AS BIGINT) AS loan_aggregate
FROM l JOIN clean_txn t ON l.account_id = t.account_id
       JOIN bank_account a ON l.account_id = a.account_id
GROUP BY ALL
ORDER BY bank NULLS LAST, loan_year NULLS LAST, loan_month NULLS LAST, loan_aggregate NULLS LAST"""


def loan_status_summary(loan: DataFrame) -> DataFrame:
    """Loans per status and loan year, each loan counted once.

    ``loans`` rows, ``total_amount``, ``avg_duration`` (months, unrounded),
    ``avg_amount`` rounded to 2 places, and ``inconsistent_loans``: loans whose
    amount differs from duration x monthly payment (NULLs never count as
    different). Unlike the loan portfolio, no posting multiplies a loan.
    """
    consistent = F.col("amount") == F.col("duration") * F.col("payments")
    return (
        loan.groupBy(F.col("status").alias("loan_status"), F.year("date").cast("bigint").alias("loan_year"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("loans"),
            F.sum("amount").cast("bigint").alias("total_amount"),
            F.avg("duration").alias("avg_duration"),
            F.sum("amount").cast("decimal(38,0)").alias("_amount_sum"),
            F.count("amount").alias("_amount_n"),
            F.count_if(~consistent).cast("bigint").alias("inconsistent_loans"),
        )
        .select(
            "loan_status",
            "loan_year",
            "loans",
            "total_amount",
            "avg_duration",
            round_ratio(F.col("_amount_sum"), F.col("_amount_n"), 2).alias("avg_amount"),
            "inconsistent_loans",
        )
        .orderBy(F.col("loan_status").asc_nulls_last(), F.col("loan_year").asc_nulls_last())
    )


LOAN_STATUS_SUMMARY_SQL = f"""SELECT status AS loan_status, year(date) AS loan_year, count(*) AS loans,
       CAST(sum(amount) AS BIGINT) AS total_amount, avg(duration) AS avg_duration,
       {exact_ratio_sql('sum(amount)', 'count(amount)', 2)} AS avg_amount,
       count(*) FILTER (WHERE amount <> duration * payments) AS inconsistent_loans
FROM bank_loan GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST"""


# Segments of the clients who own the loan's account.

SEGMENT = ["region", "sex", "age_group"]


def client_segments(client: DataFrame, district: DataFrame) -> DataFrame:
    """(client_id, region, sex, age_group) of clients with ``age``; differing rows of a client give several."""
    regions = district.select(F.col("district_code").alias("district_id"), "region").distinct()
    return (
        client.join(regions, "district_id", "left")
        .select("client_id", "region", "sex", (F.col("age") - F.pmod("age", F.lit(10))).alias("age_group"))
        .distinct()
    )


def loan_client_segments(loan: DataFrame, disposition: DataFrame, client: DataFrame, district: DataFrame) -> DataFrame:
    """Loans and their amount per region, sex and ten-year age group of their owners, and loan status.

    A loan counts once in each different segment among its owners, and once in the
    segment that is NULL throughout if it has no owner. Repeated loan rows count
    once. ``client`` must have the column ``age``.

    Loans are added up per account and status before they meet the segments.
    """
    owners = disposition.where(F.col("type") == "Owner").select("client_id", "account_id").distinct()
    segments = owners.join(client_segments(client, district), "client_id").select("account_id", *SEGMENT).distinct()
    per_account = loan.distinct().groupBy("account_id", F.col("status").alias("loan_status")).agg(
        F.count(F.lit(1)).alias("loans"), F.sum("amount").alias("total_amount")
    )
    return (
        per_account.join(segments, "account_id", "left")
        .groupBy(*SEGMENT, "loan_status")
        .agg(F.sum("loans").cast("bigint").alias("loans"), F.sum("total_amount").cast("bigint").alias("total_amount"))
    )


LOAN_CLIENT_SEGMENTS_SQL = f"""WITH {CLIENT_AGE_CTE},
l AS (SELECT row_number() OVER () AS loan_row, * FROM (SELECT DISTINCT * FROM bank_loan)),
owned AS (
    SELECT DISTINCT l.loan_row, r.region, c.sex, CAST(floor(c.age / 10) * 10 AS BIGINT) AS age_group
    FROM l JOIN bank_disposition d ON d.account_id = l.account_id AND d.type = 'Owner'
    JOIN client_aged c ON c.client_id = d.client_id
    LEFT JOIN bank_district r ON r.district_code = c.district_id)
SELECT region, sex, age_group, status AS loan_status, count(*) AS loans, CAST(sum(amount) AS BIGINT) AS total_amount
FROM l LEFT JOIN owned USING (loan_row) GROUP BY 1, 2, 3, 4"""
