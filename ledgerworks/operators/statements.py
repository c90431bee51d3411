"""Account statements at the frequency chosen for each account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerworks.operators.cleaning import CLEAN_TXN_CTE

DAILY, WEEKLY, MONTHLY = range(3)
#: Statement periods by the text in ``frequency``; any other text, or none, gives monthly statements.
PERIODS = {"After transaction": DAILY, "Weekly": WEEKLY}


def statement_periods(account: DataFrame) -> DataFrame:
    """(account_id, period): the shortest period that any row of the account asks for."""
    chosen = F.coalesce(*(F.when(F.col("frequency") == text, period) for text, period in PERIODS.items()), F.lit(MONTHLY))
    return account.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(F.min(chosen).alias("period"))


def account_statements(clean_txns: DataFrame, account: DataFrame) -> DataFrame:
    """One row per account and period with postings: turnover, opening and closing balance.

    Equal postings count once, undated ones not at all. The closing balance is
    that of the last posting with a balance, by date, id and balance; a period
    without one closes as it opened. Every statement opens as the one before closed.

    Postings are reduced to one row per account and day before they meet the
    accounts, so what one task orders is bounded by the days of the calendar,
    however active an account is.
    """
    dated = clean_txns.where(F.col("account_id").isNotNull() & F.col("date").isNotNull()).distinct()
    days = dated.groupBy("account_id", "date").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum(F.when(F.col("type") == "Credit", F.col("amount"))).alias("credits"),
        F.sum(F.when(F.col("type") == "Withdrawal", F.col("amount"))).alias("withdrawals"),
        F.max(F.when(F.col("balance").isNotNull(), F.struct("date", "trans_id", "balance"))).alias("last"),
    )
    daily, weekly = F.col("period") == DAILY, F.col("period") == WEEKLY
    start = F.when(daily, F.col("date")).when(weekly, F.trunc("date", "week")).otherwise(F.trunc("date", "month"))
    end = F.when(daily, F.col("date")).when(weekly, F.date_add(start, 6)).otherwise(F.last_day("date"))
    periods = (
        days.join(statement_periods(account), "account_id")
        .groupBy("account_id", start.alias("period_start"), end.alias("period_end"))
        .agg(
            F.sum("postings").alias("postings"),
            F.coalesce(F.sum("credits"), F.lit(0)).alias("credits"),
            F.coalesce(F.sum("withdrawals"), F.lit(0)).alias("withdrawals"),
            F.max("last").getField("balance").alias("balance"),
        )
    )
    earlier = Window.partitionBy("account_id").orderBy("period_start")
    known = F.last("balance", ignorenulls=True)
    return periods.select(
        "account_id",
        "period_start",
        "period_end",
        "postings",
        "credits",
        "withdrawals",
        known.over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("opening_balance"),
        known.over(earlier.rowsBetween(Window.unboundedPreceding, 0)).alias("closing_balance"),
    )


# Reference SQL (DuckDB, over the base tables as views): every balance is looked up among the postings.
def _balance_sql(until: str) -> str:
    return f"""(SELECT balance FROM t WHERE t.account_id = s.account_id AND t.balance IS NOT NULL AND t.date {until}
        ORDER BY t.date DESC, t.trans_id DESC NULLS LAST, t.balance DESC LIMIT 1)"""


ACCOUNT_STATEMENTS_SQL = f"""WITH {CLEAN_TXN_CTE},
t AS (SELECT DISTINCT * FROM clean_txn WHERE date IS NOT NULL),
unit AS (
    SELECT account_id, CASE WHEN bool_or(frequency = 'After transaction') THEN 'day'
                            WHEN bool_or(frequency = 'Weekly') THEN 'week' ELSE 'month' END AS unit
    FROM bank_account GROUP BY 1),
s AS (
    SELECT account_id, unit, CAST(date_trunc(unit, date) AS DATE) AS period_start, count(*) AS postings,
           sum(CASE WHEN type = 'Credit' THEN amount END) AS credits,
           sum(CASE WHEN type = 'Withdrawal' THEN amount END) AS withdrawals
    FROM t JOIN unit USING (account_id) GROUP BY 1, 2, 3),
e AS (
    SELECT *, CAST(period_start + CASE unit WHEN 'day' THEN INTERVAL 1 DAY WHEN 'week' THEN INTERVAL 7 DAY
                                            ELSE INTERVAL 1 MONTH END AS DATE) AS next_start
    FROM s)
SELECT account_id, period_start, CAST(next_start - 1 AS DATE) AS period_end, postings,
       CAST(COALESCE(credits, 0) AS BIGINT) AS credits, CAST(COALESCE(withdrawals, 0) AS BIGINT) AS withdrawals,
       {_balance_sql('< s.period_start')} AS opening_balance, {_balance_sql('< s.next_start')} AS closing_balance
FROM e AS s"""
