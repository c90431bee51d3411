"""Reports per client: a profile across all products, and clients who would save by cheaper channels.

Clients reach facts through links to accounts, and an account may have several
clients. Facts are reduced per account first and links to distinct (client,
account) pairs, so repeated links multiply nothing and a very active account is
added up on many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.functions import tariff
from ledgerworks.operators.cleaning import CLEAN_TXN_CTE, CLIENT_AGE_CTE
from ledgerworks.operators.costs import PROCESSING_COST_CTE

#: From this cost on a posting counts as high-cost; so many in a year make a client worth a call.
HIGH_COST = 6.0
MANY_HIGH_COSTS = 12
CHEAP_CHANNEL = "Electronic funds transfer (EFT)"


def client_accounts(disposition: DataFrame) -> DataFrame:
    """Distinct (client_id, account_id) pairs, whatever the kind of link."""
    return disposition.where("client_id IS NOT NULL AND account_id IS NOT NULL").select("client_id", "account_id").distinct()


def _account_totals(loan: DataFrame, clean_txns: DataFrame, rates: tariff.Tariff) -> DataFrame:
    """Loans and postings added up per account, in one frame."""
    cost = tariff.processing_cost(F.col("type"), F.col("amount"), F.col("operation"), rates)
    loans = loan.distinct().groupBy("account_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("amount").alias("loan_amount")
    )
    postings = clean_txns.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("postings"), F.max("date").alias("last_posting"), F.sum(cost).alias("processing_cost")
    )
    return loans.unionByName(postings, allowMissingColumns=True).where(F.col("account_id").isNotNull())


def client_profile(
    client: DataFrame,
    disposition: DataFrame,
    card: DataFrame,
    loan: DataFrame,
    payment_order: DataFrame,
    clean_txns: DataFrame,
    rates: tariff.Tariff = tariff.STANDARD,
) -> DataFrame:
    """Accounts, cards, loans, standing orders and postings of every distinct row of ``client`` (with ``age``).

    A shared account counts fully for each of its clients. Repeated loan rows
    count once, repeated postings each time. With nothing to count, counts are 0
    and ``loan_amount``, ``last_posting`` and ``processing_cost`` NULL.
    """
    links = client_accounts(disposition)
    totals = (
        links.join(_account_totals(loan, clean_txns, rates), "account_id", "left")
        .groupBy("client_id")
        .agg(
            F.count_distinct("account_id").alias("accounts"),
            F.sum("loans").alias("loans"),
            F.sum("loan_amount").alias("loan_amount"),
            F.sum("postings").alias("postings"),
            F.max("last_posting").alias("last_posting"),
            F.sum("processing_cost").alias("processing_cost"),
        )
    )
    orders = (
        links.join(payment_order.select("account_id", "order_id").distinct(), "account_id")
        .groupBy("client_id")
        .agg(F.count_distinct("order_id").alias("payment_orders"))
    )
    cards = (
        disposition.select("client_id", "disp_id").distinct()
        .join(card.select("disp_id", "card_id").distinct(), "disp_id")
        .groupBy("client_id")
        .agg(F.count_distinct("card_id").alias("cards"))
    )
    joined = reduce(lambda left, right: left.join(right, "client_id", "left"), [totals, orders, cards], client.distinct())

    def count(name: str):
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)

    return joined.select(
        "client_id", "sex", "birth_date", "district_id", "age",
        count("accounts"), count("cards"), count("loans"), F.col("loan_amount").cast("bigint"),
        count("payment_orders"), count("postings"), "last_posting", "processing_cost",
    )


def high_cost_clients(
    clean_txns: DataFrame,
    disposition: DataFrame,
    rates: tariff.Tariff = tariff.STANDARD,
    min_cost: float = HIGH_COST,
    min_count: int = MANY_HIGH_COSTS,
    channel: str = CHEAP_CHANNEL,
) -> DataFrame:
    """Clients and years with at least ``min_count`` postings that cost ``min_cost`` or more.

    ``eft_saving`` is what these postings would cost less as ``channel``; one that
    would not become cheaper saves 0.
    """
    def cost(operation):
        return tariff.processing_cost(F.col("type"), F.col("amount"), operation, rates)

    priced = clean_txns.where(F.col("date").isNotNull() & F.col("account_id").isNotNull()).select(
        "account_id",
        F.year("date").cast("bigint").alias("txn_year"),
        cost(F.col("operation")).alias("cost"),
        cost(F.lit(channel)).alias("other_cost"),
    )
    per_account = (
        priced.where(F.col("cost") >= min_cost)
        .groupBy("account_id", "txn_year")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("cost").alias("cost"),
            F.sum(F.greatest(F.col("cost") - F.col("other_cost"), F.lit(0.0))).alias("saving"),
        )
    )
    return (
        client_accounts(disposition).join(per_account, "account_id")
        .groupBy("client_id", "txn_year")
        .agg(
            F.sum("n").cast("bigint").alias("high_cost_txns"),
            F.sum("cost").alias("total_cost"),
            F.sum("saving").alias("eft_saving"),
        )
        .where(F.col("high_cost_txns") >= min_count)
    )


# Reference SQL (DuckDB, over the base tables as views), one correlated look-up per figure.
_LINKED = "(SELECT DISTINCT account_id FROM bank_disposition d WHERE d.client_id = c.client_id AND account_id IS NOT NULL)"

CLIENT_PROFILE_SQL = f"""WITH {CLEAN_TXN_CTE}, {PROCESSING_COST_CTE}, {CLIENT_AGE_CTE},
links AS (SELECT DISTINCT client_id, account_id FROM bank_disposition WHERE account_id IS NOT NULL),
l AS (SELECT client_id, count(*) AS loans, sum(amount) AS amount
      FROM links JOIN (SELECT DISTINCT * FROM bank_loan) USING (account_id) GROUP BY 1),
t AS (SELECT client_id, count(*) AS postings, max(date) AS last_posting, sum(processing_cost) AS cost
      FROM links JOIN priced USING (account_id) GROUP BY 1)
SELECT c.client_id, c.sex, c.birth_date, c.district_id, c.age,
       (SELECT count(*) FROM {_LINKED}) AS accounts,
       (SELECT count(DISTINCT card_id) FROM bank_card k JOIN bank_disposition d USING (disp_id)
        WHERE d.client_id = c.client_id) AS cards,
       COALESCE(l.loans, 0) AS loans, CAST(l.amount AS BIGINT) AS loan_amount,
       (SELECT count(DISTINCT order_id) FROM bank_payment_order o
        JOIN bank_disposition d USING (account_id) WHERE d.client_id = c.client_id) AS payment_orders,
       COALESCE(t.postings, 0) AS postings, t.last_posting, CAST(t.cost AS DOUBLE) AS processing_cost
FROM (SELECT DISTINCT * FROM client_aged) c
LEFT JOIN l ON l.client_id = c.client_id LEFT JOIN t ON t.client_id = c.client_id"""

HIGH_COST_CLIENTS_SQL = f"""WITH {CLEAN_TXN_CTE},
parts AS (
    SELECT account_id, year(date) AS txn_year,
           CASE operation WHEN 'Withdrawal in cash' THEN 1 WHEN 'Remittance to Another Bank' THEN 2
                          WHEN 'Interest Credit' THEN -1 WHEN '{CHEAP_CHANNEL}' THEN 0.5
                          WHEN 'Credit in cash' THEN 1 WHEN 'Credit card withdrawal' THEN 2 ELSE 0 END AS channel,
           CASE WHEN type = 'Withdrawal' THEN 3 ELSE 2 END
           + CASE WHEN amount <= 1000 THEN 0.5 WHEN amount <= 10000 THEN 1
                  WHEN amount <= 50000 THEN 2 ELSE 3 END AS rest
    FROM clean_txn WHERE date IS NOT NULL)
SELECT client_id, txn_year, count(*) AS high_cost_txns, CAST(sum(rest + channel) AS DOUBLE) AS total_cost,
       CAST(sum(greatest(channel - 0.5, 0)) AS DOUBLE) AS eft_saving
FROM parts JOIN (SELECT DISTINCT client_id, account_id FROM bank_disposition WHERE client_id IS NOT NULL)
     USING (account_id)
WHERE rest + channel >= 6 GROUP BY 1, 2 HAVING count(*) >= 12"""
