"""Randomized tables dense in the awkward cases, checked against the plain-join SQL.

Each seed builds small made-up bank tables where transaction ids are shared by
several accounts, banks, types and dates are often NULL, account and card rows
repeat, and many postings fall on the same day, then compares the weighted Spark
reports with the literal joins in DuckDB.
"""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pytest

from ledgerworks.operators import accounts, balances, cards, cleaning, loans, trends
from ledgerworks.schemas import ACCOUNT, CARD, CLIENT, DISPOSITION, LOAN, TRANSACTIONS
from tests.compare import normalize


def _tables(seed: int):
    rnd = random.Random(seed)
    banks = ["Bank A", "Bank B", None]
    types = ["Credit", "Withdrawal", "CREDIT", None]
    txns = []
    for i in range(rnd.randint(30, 80)):
        day = None if rnd.random() < 0.05 else dt.date(rnd.choice([2015, 2016, 2020, 2021]), rnd.randint(1, 2), rnd.randint(1, 3))
        txns.append((
            None if rnd.random() < 0.05 else rnd.randint(1, 40),  # ids repeat across accounts
            None if rnd.random() < 0.05 else rnd.randint(1, 6),
            day,
            rnd.choice(types),
            None,
            rnd.choice([None, 5, 500, 5000]),
            None if rnd.random() < 0.1 else round(rnd.uniform(-100, 1000), 2),
            None,
            rnd.choice(banks),
            None,
        ))
    txns += txns[: rnd.randint(0, 5)]  # exact repeats
    acct = [(a, 1, "M", dt.date(2014, 1, 1), rnd.choice(["Salary account", "Savings account", None]), None)
            for a in range(1, 6)]
    acct += acct[: rnd.randint(0, 2)]
    clients = [(c, "Male", dt.date(1980, 1, 1), 1) for c in range(1, 8)] + [(1, "Male", dt.date(1980, 1, 1), 1)]
    disp = [(d, rnd.randint(1, 8), rnd.randint(1, 6), "Owner") for d in range(1, 9)]
    card = [(k, rnd.randint(1, 9), rnd.choice(["Gold", "Silver", None]), dt.date(2020, 1, 1)) for k in range(1, 8)]
    card += card[:1]
    loan = [(l, rnd.randint(1, 6), dt.date(2019, rnd.randint(1, 2), 1), rnd.choice([None, 100, 250]), 12, 10,
             rnd.choice(["A", "B", None])) for l in range(1, 6)]
    return {"bank_txn": (txns, TRANSACTIONS), "bank_account": (acct, ACCOUNT), "bank_client": (clients, CLIENT),
            "bank_disposition": (disp, DISPOSITION), "bank_card": (card, CARD), "bank_loan": (loan, LOAN)}


def _frames(spark, tables):
    return {name: spark.createDataFrame(rows, spec.struct) for name, (rows, spec) in tables.items()}


def _duck(spark_frames):
    con = duckdb.connect()
    for name, df in spark_frames.items():
        pdf = df.toPandas()
        con.register(f"{name}_df", pdf)
        cols = ", ".join(f"CAST({f.name} AS {_duck_type(f.dataType.simpleString())}) AS {f.name}" for f in df.schema.fields)
        con.execute(f"CREATE VIEW {name} AS SELECT {cols} FROM {name}_df")
    return con


def _duck_type(t: str) -> str:
    return {"bigint": "BIGINT", "double": "DOUBLE", "date": "DATE", "string": "VARCHAR"}[t]


@pytest.mark.parametrize("seed", range(6))
def test_weighted_reports_equal_plain_joins(spark, seed):
    frames = _frames(spark, _tables(seed))
    con = _duck(frames)
    txns = cleaning.clean_transactions(frames["bank_txn"])
    account = frames["bank_account"]
    month_end = balances.month_end_balances(txns)
    kpi = balances.banking_kpi_exact(txns, month_end, account)
    checks = {
        balances.BANKING_KPI_SQL: kpi.drop("tot_balance_cents"),
        trends.YOY_BALANCE_GROWTH_SQL: trends.yoy_balance_growth(kpi),
        trends.MOM_TXN_GROWTH_SQL: trends.mom_txn_growth(kpi),
        accounts.SALARY_BONUS_SQL: accounts.salary_bonus(txns, account),
        loans.LOAN_PORTFOLIO_SQL: loans.loan_portfolio(frames["bank_loan"], txns, account),
        cards.CARD_CLIENT_ACTIVITY_SQL: cards.card_client_activity(
            txns, frames["bank_disposition"], frames["bank_card"], frames["bank_client"]),
        cards.CARD_TXNS_PER_CLIENT_SQL: cards.card_txns_per_client(
            txns, frames["bank_disposition"], frames["bank_card"], frames["bank_client"]),
        cards.CARD_TXN_COUNTS_SQL: cards.card_txn_counts(txns, frames["bank_disposition"], frames["bank_card"]),
    }
    for sql, df in checks.items():
        got = normalize(map(tuple, df.collect()))
        want = normalize(con.sql(sql).fetchall())
        assert got == want, sql[:80]
