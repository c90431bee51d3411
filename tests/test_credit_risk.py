"""Statements, shortfalls, connected clients and default risk on small worked cases. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from ledgerworks.operators import credit_risk, statements
from ledgerworks.schemas import BASE_TABLES

DAY = dt.date(2021, 3, 1)  # a Monday


def _rows(spark, name, rows):
    """Rows of a base table from their leading columns; the others are NULL."""
    struct = BASE_TABLES[name].struct
    return spark.createDataFrame([(*r, *[None] * (len(struct) - len(r))) for r in rows], struct)


def _posting(number, account, day, kind="Credit", amount=10, balance=None):
    return (number, account, day, kind, None, amount, balance)


def test_statements_follow_on_each_other(spark):
    account = _rows(spark, "bank_account", [(1, 1, "Monthly"), (1, 1, "Weekly"), (2, 1, None), (3, 1, "Monthly"), (None, 1, "Weekly")])
    txns = _rows(spark, "bank_txn", [
        _posting(5, 1, DAY, balance=7.0), _posting(5, 1, DAY, balance=7.0), _posting(None, 1, DAY, balance=9.0),
        _posting(6, 1, DAY + dt.timedelta(6), "Withdrawal", 3), _posting(7, 1, DAY + dt.timedelta(7), "credit", 4),
        _posting(8, 1, DAY + dt.timedelta(14), balance=1.5), _posting(8, 1, None), _posting(9, 2, DAY), _posting(9, 4, DAY),
    ])
    got = sorted(tuple(r) for r in statements.account_statements(txns, account).collect())
    week = [(DAY + dt.timedelta(7 * n), DAY + dt.timedelta(7 * n + 6)) for n in range(3)]
    assert got == [
        (1, *week[0], 3, 20, 3, None, 7.0),
        (1, *week[1], 1, 0, 0, 7.0, 7.0),
        (1, *week[2], 1, 10, 0, 7.0, 1.5),
        (2, DAY, dt.date(2021, 3, 31), 1, 10, 0, None, None),
    ]


def test_shortfalls_need_more_owed_than_incoming(spark):
    loan = _rows(spark, "bank_loan", [
        (1, 1, DAY, 90, 2, 30), (1, 1, DAY, 90, 2, 30), (2, 1, DAY, 90, 2**62, 5), (3, 2, DAY, 90, 9, None), (4, 3, DAY, 90, 9, 10),
    ])
    order = _rows(spark, "bank_payment_order", [(1, 1, "AB", 1, 0.1), (2, 1, "AB", 1, 0.2), (2, 1, "AB", 1, 0.2), (3, 3, "AB", 1, None)])
    april, may, july = dt.date(2021, 4, 1), dt.date(2021, 5, 1), dt.date(2021, 7, 1)
    txns = _rows(spark, "bank_txn", [
        _posting(1, 1, april, amount=35), _posting(1, 1, april, amount=35), _posting(2, 1, may, amount=36),
        _posting(3, 9, july), _posting(4, 3, april), _posting(5, 3, may, "Withdrawal"), _posting(6, 3, july, amount=11),
    ])
    got = {(r.account_id, r.due_month): tuple(r)[2:] for r in credit_risk.loan_payment_shortfalls(loan, order, txns).collect()}
    assert got == {
        (1, april): (35, 0.3, 35, 0.3),  # the equal posting counts once
        (1, july): (5, 0.3, 0, 5.3),  # the short loan has ended, and nobody posted in June
        (3, may): (10, 0.0, 0, 10.0),
    }


def test_a_long_chain_of_shared_accounts_is_one_group(spark):
    n = 300
    links = [(None, c, c) for c in range(1, n)] + [(None, c + 1, c) for c in range(1, n)]
    links += [(None, 900, 901), (None, None, 5), (None, 901, None), (None, 900, 901)]
    links = _rows(spark, "bank_disposition", links).fillna(0, ["disp_id"])
    loan = _rows(spark, "bank_loan", [(1, 7, DAY, 5), (1, 7, DAY, 5), (2, 299, DAY, 6), (3, 901, DAY), (4, 1000, DAY, 8), (5, None, DAY, 9)])
    groups = credit_risk.client_groups(links)
    assert {tuple(r) for r in groups.collect()} == {(c, 1) for c in range(1, n + 1)} | {(900, 900)}
    got = credit_risk.connected_client_loans(groups, links, loan)
    assert {tuple(r) for r in got.collect()} == {(1, n, n - 1, 2, 11), (900, 1, 1, 1, None)}


@pytest.fixture(scope="module")
def risks(spark):
    """1,500 finished loans; exactly those on accounts with an earlier negative balance ended unpaid."""
    drawn = random.Random(4)
    loans, txns = [], []
    for n in range(1500):
        bad = drawn.random() < 0.12
        loans.append((n, n, DAY, 1000, 12, drawn.randint(1, 200), "B" if bad else "A"))
        for back in (10, 20):
            txns.append(_posting(n, n, DAY - dt.timedelta(back), balance=-5.0 if bad and back == 20 else drawn.uniform(0, 900)))
        txns.append(_posting(n, n, DAY, balance=-9.0))  # on the day of the loan: too late to count
    loans += [(None, None, None, None, None, None, None), (None, None, DAY, 5, 5, 5, "B"), (9000, 3, DAY, 5, 5, 5, "C")]
    history = credit_risk.loan_history(_rows(spark, "bank_loan", loans), _rows(spark, "bank_txn", txns))
    return credit_risk.loan_default_risk(history).collect(), loans


def test_risk_ranks_unpaid_loans_above_repaid_ones(risks):
    rows, loans = risks
    assert len(rows) == len(loans) and all(0 <= r.risk <= 1 for r in rows)
    unpaid = [r.risk for r in rows if r.status == "B" and r.account_id is not None]
    repaid = [r.risk for r in rows if r.status == "A"]
    right = sum(u > p for u in unpaid for p in repaid)
    assert right >= 0.9 * len(unpaid) * len(repaid)
    share = len(unpaid) / (len(unpaid) + len(repaid))
    loss = -sum(map(math.log, unpaid)) - sum(math.log(1 - p) for p in repaid)
    assert loss < -len(unpaid) * math.log(share) - len(repaid) * math.log(1 - share)


def test_own_outcome_does_not_change_the_risk(spark):
    def risk(status):
        loans = [(1, 1, DAY, 5, 5, 5, status), (2, 1, DAY, 5, 5, 5, "B"), (3, 2, DAY, 5, 5, 5, "A"), (4, None, DAY, 5, 5, 5, "B")]
        history = credit_risk.loan_history(_rows(spark, "bank_loan", loans), _rows(spark, "bank_txn", []))
        return {r.loan_id: r.risk for r in credit_risk.loan_default_risk(history).collect()}

    first, second = risk("A"), risk("B")
    assert first[1] == second[1] == first[2] and first[3] != second[3]
    alone = credit_risk.loan_history(_rows(spark, "bank_loan", [(1, 1, DAY, 5, 5, 5, "A")]), _rows(spark, "bank_txn", []))
    assert credit_risk.loan_default_risk(alone).first().risk is None
