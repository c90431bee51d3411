"""Credit risk: over-indebted accounts, connected borrowers, and loans likely to end unpaid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerworks.functions.exact import cents
from ledgerworks.operators.cleaning import CLEAN_TXN_CTE
from ledgerworks.operators.components import connected_components

LOAN_COLUMNS = ["loan_id", "account_id", "date", "amount", "duration", "payments", "status"]
#: Loan status of a finished loan, by how it ended.
REPAID, UNPAID = "A", "B"
#: Upper limits of the bands of the monthly payment as a share of the account's mean balance before the loan.
BURDEN_LIMITS = (0.05, 0.15, 0.5)
#: So many outcomes of a wider group weigh as much as those of the narrower one.
PRIOR_OUTCOMES = 50


def _month(date: Column | str) -> Column:
    """Calendar months since year 0."""
    return (F.year(date) * 12 + F.month(date) - 1).cast("bigint")


def loan_payment_shortfalls(loan: DataFrame, payment_order: DataFrame, clean_txns: DataFrame) -> DataFrame:
    """Accounts and months in which instalments and standing orders exceed the credits that came in.

    A loan costs its ``payments`` in each of the ``duration`` months after the
    month of its date. Standing orders have no dates and count every month.
    Equal rows of each table count once. Months without any posting are left out.

    The months are one short array beside each loan. Only credits on accounts
    with a loan are compared with each other and added up.
    """
    whole = F.col("account_id").isNotNull() & F.col("date").isNotNull()
    dated = clean_txns.where(whole)
    months = dated.select(F.array_sort(F.collect_set(_month("date")))).scalar()
    since = F.col("start")
    instalments = (
        loan.where(whole & F.col("duration").isNotNull() & F.col("payments").isNotNull()).distinct()
        .select("account_id", "payments", "duration", _month("date").alias("start"), months.alias("months"))
        .select(
            "account_id", "payments",
            F.explode(F.filter("months", lambda m: (m > since) & (m - since <= F.col("duration")))).alias("month"),
        )
        .groupBy("account_id", "month").agg(F.sum("payments").alias("instalments"))
    )
    orders = payment_order.distinct().groupBy("account_id").agg(F.sum(cents("amount")).alias("order_cents"))
    incoming = (
        dated.where(F.col("type") == "Credit")
        .join(loan.select("account_id").distinct(), "account_id", "left_semi")
        .distinct()
        .groupBy("account_id", _month("date").alias("month")).agg(F.sum("amount").alias("incoming"))
    )

    def known(name: str) -> Column:
        return F.coalesce(name, F.lit(0))

    short = (known("instalments") - known("incoming")) * 100 + known("order_cents")
    joined = instalments.join(incoming, ["account_id", "month"], "left").join(orders, "account_id", "left")
    return joined.where(short > 0).select(
        "account_id",
        F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1)).alias("due_month"),
        "instalments",
        (known("order_cents") / 100).alias("standing_orders"),
        known("incoming").alias("incoming"),
        (short / 100).alias("shortfall"),
    )


def _links(disposition: DataFrame) -> DataFrame:
    """Clients and the smallest client of each of their accounts."""
    links = disposition.where("client_id IS NOT NULL AND account_id IS NOT NULL").select("client_id", "account_id")
    return links.distinct().join(links.groupBy("account_id").agg(F.min("client_id").alias("first_client")), "account_id")


def client_groups(disposition: DataFrame) -> DataFrame:
    """(client_id, group_id): clients tied together by shared accounts, through any number of others.

    The group's id is its smallest client. Each account ties its clients to one of
    them, so an account with many clients adds no more links than it has clients.
    """
    links = _links(disposition)
    tied = connected_components(links.select(F.col("first_client").alias("a"), F.col("client_id").alias("b")))
    return (
        links.select("client_id").distinct()
        .join(tied.withColumnRenamed("id", "client_id"), "client_id", "left")
        .select("client_id", F.coalesce("component", "client_id").alias("group_id"))
    )


def connected_client_loans(groups: DataFrame, disposition: DataFrame, loan: DataFrame) -> DataFrame:
    """Clients, accounts, loans and borrowed amount of each group of :func:`client_groups`.

    An account belongs to one group, so each distinct loan row counts once. Loans
    on accounts without a client are left out.
    """
    owed = loan.distinct().groupBy("account_id").agg(F.count(F.lit(1)).alias("loans"), F.sum("amount").alias("loan_amount"))
    per_account = _links(disposition).select("account_id", F.col("first_client").alias("client_id")).distinct()
    accounts = (
        per_account.join(groups, "client_id").join(owed, "account_id", "left")
        .groupBy("group_id")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.coalesce(F.sum("loans"), F.lit(0)).alias("loans"),
            F.sum("loan_amount").alias("loan_amount"),
        )
    )
    members = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("clients"))
    return members.join(accounts, "group_id").select("group_id", "clients", "accounts", "loans", "loan_amount")


def loan_history(loan: DataFrame, clean_txns: DataFrame, burden_limits: Sequence[float] = BURDEN_LIMITS) -> DataFrame:
    """Distinct loans with what their account did before: ``overdrawn`` and ``burden``.

    ``overdrawn`` tells whether any balance dated before the loan was negative (NULL
    if there is none); ``burden`` is the band of the payment against the mean
    balance (NULL if either is unknown, the highest band if the mean is not above 0).

    Postings are reduced to account and day, and loans to account and date, before
    they meet, so a pair of days is the most that one account adds.
    """
    loans = loan.select(LOAN_COLUMNS).distinct()
    asked = loans.where("account_id IS NOT NULL AND date IS NOT NULL").select("account_id", "date").distinct()
    days = (
        clean_txns.where("account_id IS NOT NULL AND date IS NOT NULL AND balance IS NOT NULL")
        .groupBy("account_id", F.col("date").alias("day"))
        .agg(F.min("balance").alias("low"), F.sum(cents("balance")).alias("cents"), F.count(F.lit(1)).alias("n"))
    )
    before = (
        asked.join(days, "account_id").where("day < date")
        .groupBy("account_id", "date")
        .agg((F.min("low") < 0).alias("overdrawn"), (F.sum("cents") / F.sum("n") / 100).alias("mean"))
    )
    share = F.when(F.col("mean") > 0, F.col("payments") / F.col("mean"))
    band = F.coalesce(*(F.when(share <= limit, number) for number, limit in enumerate(burden_limits)), F.lit(len(burden_limits)))
    burden = F.when(F.col("mean").isNotNull() & F.col("payments").isNotNull(), band)
    return loans.join(before, ["account_id", "date"], "left").select(*LOAN_COLUMNS, "overdrawn", burden.alias("burden"))


def loan_default_risk(
    history: DataFrame, repaid: str = REPAID, unpaid: str = UNPAID, prior: float = PRIOR_OUTCOMES
) -> DataFrame:
    """The rows of :func:`loan_history` with ``risk``, the estimated probability that the loan ends unpaid.

    The risk is the unpaid share among known outcomes of loans alike in
    ``overdrawn`` and ``burden``, drawn towards the share of all that are alike in
    ``overdrawn``, and that towards the share of all. Outcomes on the loan's own
    account (NULL is one account) are taken out first, so no loan is judged by
    itself. Without other outcomes the risk is NULL.

    Outcomes are counted per account and kind of loan; totals have one row per kind.
    """
    kinds = ["overdrawn", "burden"]
    known = F.col("status").isin(repaid, unpaid)
    own = history.groupBy("account_id", *kinds).agg(
        F.count_if(known).alias("n"), F.count_if(F.col("status") == unpaid).alias("bad")
    )
    entry = F.struct(*kinds, "n", "bad")
    # At most one entry for each kind of loan, both in an account's list and in the list of all.
    per_account = own.groupBy("account_id").agg(F.collect_list(entry).alias("own"))
    totals = own.groupBy(*kinds).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).select(F.collect_list(entry)).scalar()

    def others(field: str, *same: str) -> Column:
        def added(entries: str) -> Column:
            def step(total: Column, e: Column) -> Column:
                alike = F.lit(True)
                for name in same:
                    alike = alike & e[name].eqNullSafe(F.col(name))
                return total + F.when(alike, e[field]).otherwise(F.lit(0))

            return F.aggregate(entries, F.lit(0).cast("bigint"), step)

        return added("totals") - added("own")

    overall = F.when(others("n") > 0, (others("bad") + 0.5) / (others("n") + 1))
    risk = overall
    for same in (kinds[:1], kinds):
        risk = (others("bad", *same) + prior * risk) / (others("n", *same) + prior)
    # Risks are the same for all loans of a kind on one account: work them out once.
    judged = (
        own.alias("o").join(per_account.alias("p"), F.col("o.account_id").eqNullSafe(F.col("p.account_id")))
        .select("o.account_id", *kinds, "own", totals.alias("totals"))
        .select("account_id", *kinds, risk.alias("risk"))
    )
    keys = ["account_id", *kinds]
    same_kind = F.lit(True)
    for name in keys:
        same_kind = same_kind & F.col(f"h.{name}").eqNullSafe(F.col(f"j.{name}"))
    return history.alias("h").join(judged.alias("j"), same_kind).select(*(f"h.{c}" for c in LOAN_COLUMNS), "j.risk")


# Reference SQL (DuckDB, over the base tables as views).
LOAN_PAYMENT_SHORTFALLS_SQL = f"""WITH {CLEAN_TXN_CTE},
t AS (SELECT DISTINCT * FROM clean_txn WHERE account_id IS NOT NULL AND date IS NOT NULL),
months AS (SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS due_month FROM t),
i AS (
    SELECT account_id, due_month, sum(payments) AS instalments
    FROM (SELECT DISTINCT * FROM bank_loan WHERE account_id IS NOT NULL) l
    JOIN months ON date_diff('month', l.date, due_month) BETWEEN 1 AND l.duration
    WHERE payments IS NOT NULL GROUP BY 1, 2),
o AS (SELECT account_id, sum(CAST(round(amount * 100) AS BIGINT)) AS cents
      FROM (SELECT DISTINCT * FROM bank_payment_order) GROUP BY 1),
c AS (SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS due_month, sum(amount) AS incoming
      FROM t WHERE type = 'Credit' GROUP BY 1, 2)
SELECT account_id, due_month, CAST(instalments AS BIGINT) AS instalments,
       CAST(COALESCE(cents, 0) AS DOUBLE) / 100 AS standing_orders, CAST(COALESCE(incoming, 0) AS BIGINT) AS incoming,
       CAST(100 * (instalments - COALESCE(incoming, 0)) + COALESCE(cents, 0) AS DOUBLE) / 100 AS shortfall
FROM i LEFT JOIN o USING (account_id) LEFT JOIN c USING (account_id, due_month)
WHERE 100 * (instalments - COALESCE(incoming, 0)) + COALESCE(cents, 0) > 0"""

CONNECTED_CLIENT_LOANS_SQL = """WITH RECURSIVE
d AS (SELECT DISTINCT client_id, account_id FROM bank_disposition WHERE client_id IS NOT NULL AND account_id IS NOT NULL),
pair AS (SELECT DISTINCT x.client_id AS a, y.client_id AS b FROM d x JOIN d y USING (account_id)),
reach AS (SELECT a, b FROM pair UNION SELECT r.a, p.b FROM reach r JOIN pair p ON r.b = p.a),
g AS (SELECT a AS client_id, min(b) AS group_id FROM reach GROUP BY 1),
acc AS (SELECT DISTINCT group_id, account_id FROM g JOIN d USING (client_id)),
l AS (SELECT group_id, count(*) AS loans, sum(amount) AS loan_amount
      FROM acc JOIN (SELECT DISTINCT * FROM bank_loan) USING (account_id) GROUP BY 1)
SELECT group_id, count(*) AS clients, (SELECT count(*) FROM acc WHERE acc.group_id = g.group_id) AS accounts,
       COALESCE(any_value(loans), 0) AS loans, CAST(any_value(loan_amount) AS BIGINT) AS loan_amount
FROM g LEFT JOIN l USING (group_id) GROUP BY 1"""
