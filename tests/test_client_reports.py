"""Client, loan-segment, activity and rule-change reports on small worked cases. All rows are made up."""

from __future__ import annotations

import datetime as dt

from ledgerworks.functions import tariff
from ledgerworks.operators import accounts, clients, loans, rule_changes
from ledgerworks.schemas import BASE_TABLES

CLIENT = "client_id long, sex string, birth_date date, district_id long, age long"
TXN = "trans_id long, account_id long, date date, type string, operation string, amount long, balance double, bank string"


def _rows(spark, name, rows):
    """Rows of a base table from their leading columns; the others are NULL."""
    struct = BASE_TABLES[name].struct
    return spark.createDataFrame([(*r, *[None] * (len(struct) - len(r))) for r in rows], struct)


def _posting(account, day, kind="Withdrawal", operation="Credit card withdrawal", amount=20000, balance=10.0):
    return (1, account, day, kind, operation, amount, balance, None)


def test_loan_counts_once_per_segment(spark):
    day = dt.date(1990, 1, 1)
    client = spark.createDataFrame(
        [(1, "Male", day, 1, 39), (2, "Male", day, 1, 31), (3, "Female", day, 9, -1), (3, "Female", day, 9, -1)], CLIENT
    )
    district = _rows(spark, "bank_district", [(1, "A", "north"), (1, "B", "north")])
    owner = [(n, n, 7, "Owner") for n in (1, 2, 3)] + [(4, 1, 8, "User"), (5, 99, 8, "Owner")]
    loan = _rows(spark, "bank_loan", [(1, 7, day, 100), (1, 7, day, 100), (None, 7, day, None), (2, 8, day, 5), (3, None, day, 6)])
    got = loans.loan_client_segments(loan, _rows(spark, "bank_disposition", owner), client, district)
    assert {tuple(r) for r in got.collect()} == {
        ("north", "Male", 30, None, 2, 100),  # two owners, one segment
        (None, "Female", -10, None, 2, 100),  # no such district
        (None, None, None, None, 2, 11),  # no known owner, and no account
    }


def test_profile_multiplies_nothing(spark):
    day = dt.date(2020, 1, 1)
    client = spark.createDataFrame([(1, "Male", day, 1, 3), (1, "Male", day, 1, 3), (2, None, None, None, None)], CLIENT)
    links = [(1, 1, 7, "Owner"), (1, 1, 7, "Owner"), (2, 1, 7, "User"), (3, 1, 8, "User"), (4, 2, None, "Owner")]
    args = {
        "disposition": _rows(spark, "bank_disposition", links),
        "card": _rows(spark, "bank_card", [(5, 1), (5, 1), (5, 2), (6, 3), (None, 3)]),
        "loan": _rows(spark, "bank_loan", [(1, 7, day, 100), (1, 7, day, 100), (2, 8, day, 5)]),
        "payment_order": _rows(spark, "bank_payment_order", [(1, 7), (1, 8), (2, 8), (3, 9)]),
        "clean_txns": spark.createDataFrame([_posting(7, day), _posting(7, day), _posting(None, day)], TXN),
    }
    got = {tuple(r) for r in clients.client_profile(client, **args).collect()}
    assert got == {
        (1, "Male", day, 1, 3, 2, 2, 2, 105, 2, 2, day, 14.0),
        (2, None, None, None, None, 0, 0, 0, None, 0, 0, None, None),
    }


def test_high_cost_limits(spark):
    day = dt.date(2020, 1, 1)
    txns = spark.createDataFrame([_posting(7, day), _posting(7, day), _posting(8, day), _posting(7, None)], TXN)
    links = _rows(spark, "bank_disposition", [(1, 1, 7), (2, 1, 7), (3, 2, 7), (4, 2, 8), (5, None, 7)])
    got = clients.high_cost_clients(txns, links, min_count=3)
    assert [tuple(r) for r in got.collect()] == [(2, 2020, 3, 21.0, 4.5)]
    assert clients.high_cost_clients(txns, links, min_count=1, min_cost=7.5).count() == 0
    dearer = clients.high_cost_clients(txns, links, min_count=3, channel="Remittance to Another Bank").first()
    assert dearer.eft_saving == 0


def test_dormant_accounts_and_unknown_opening(spark):
    account = _rows(spark, "bank_account", [
        (1, 5, "m", dt.date(2021, 1, 1), "x"), (2, 5, "m", None, "x"), (2, 5, "m", dt.date(2021, 1, 1), "x"),
        (3, None, "m", dt.date(2022, 1, 1), "x"), (3, None, "m", dt.date(2020, 5, 1), "x"),
    ])
    days = [dt.date(2019, 1, 1)] * 2 + [dt.date(2020, 1, 1)]
    txns = spark.createDataFrame([_posting(1, d) for d in days] + [_posting(9, dt.date(2021, 1, 1))], TXN)
    got = accounts.account_activity(txns, account, [(2, "busy"), (1, "low"), (0, "idle")])
    assert {(r.account_id, r.txn_year, r.postings, r.segment) for r in got.collect()} == {
        (1, 2019, 2, "busy"), (1, 2020, 1, "low"), (1, 2021, 0, "idle"),
        (2, 2019, 0, "idle"), (2, 2020, 0, "idle"), (2, 2021, 0, "idle"),
        (3, 2020, 0, "idle"), (3, 2021, 0, "idle"),
    }
    assert accounts.account_activity(txns.limit(0), account).count() == 0


def test_rule_changes(spark):
    account = _rows(spark, "bank_account", [(7, 1, "m", None, "Salary account"), (8, 1, "m", None, "Current account")])
    txns = spark.createDataFrame(
        [_posting(7, dt.date(2020, 1, 1), balance=30000.0), _posting(8, None, balance=90000.0)], TXN
    )
    same = rule_changes.rule_change_impact(txns, account, proposed=rule_changes.CURRENT)
    assert {r.change for r in same.collect()} == {0.0}
    free = rule_changes.Rules(tariff.Tariff(0, 0, [], 0, {}), [])
    got = {tuple(r) for r in rule_changes.rule_change_impact(txns, account, proposed=free).collect()}
    assert got == {
        ("processing_cost", 2020, 7.0, 0.0, -7.0), ("processing_cost", None, 7.0, 0.0, -7.0),
        ("salary_bonus", 2020, 600.0, 0.0, -600.0), ("salary_bonus", None, 0.0, 0.0, 0.0),
    }
