"""Hand-worked cases for the reports, built from a few rows each.

The expected values are worked out by hand from each report's definition,
including the places where the definition counts rows more than once.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerworks.functions import tariff
from ledgerworks.operators import accounts, balances, cards, cleaning, demographics, loans, trends
from ledgerworks.schemas import ACCOUNT, CARD, CLIENT, DISPOSITION, DISTRICT, LOAN, TRANSACTIONS

D = dt.date


def txn(spark, rows):
    return spark.createDataFrame(rows, TRANSACTIONS.struct)


def one_account(spark, extra=()):
    """Account 1, a salary account at Bank A with five postings (two tied credits on 31 Jan)."""
    rows = [
        (1, 1, D(2021, 1, 5), "Withdrawal", None, 100, 900.0, None, "Bank A", None),
        (2, 1, D(2021, 1, 31), "Credit", None, 50, 950.0, None, "Bank A", None),
        (3, 1, D(2021, 1, 31), "Credit", None, 50, 1000.0, None, "Bank A", None),
        (4, 1, D(2021, 2, 10), "Credit", None, 200, 1200.0, None, "Bank A", None),
        (5, 1, D(2021, 2, 20), "Withdrawal", None, 300, 900.0, None, "Bank A", None),
        *extra,
    ]
    t = txn(spark, rows)
    account = spark.createDataFrame([(1, 1, "Monthly", D(2014, 1, 1), "Salary account", None)], ACCOUNT.struct)
    client = spark.createDataFrame(
        [(10, "Male", D(1980, 1, 1), 1), (11, "Female", D(1985, 1, 1), 1)], CLIENT.struct
    )
    disposition = spark.createDataFrame([(20, 10, 1, "Owner"), (21, 11, 1, "User")], DISPOSITION.struct)
    card = spark.createDataFrame([(30, 20, "Gold", D(2019, 1, 1)), (31, 21, "Gold", D(2020, 1, 1))], CARD.struct)
    loan = spark.createDataFrame([(40, 1, D(2020, 5, 1), 1200, 12, 100, "A")], LOAN.struct)
    return t, account, client, disposition, card, loan


def test_month_end_keeps_tied_credits_and_drops_months_without_credit(spark):
    t, *_ = one_account(spark)
    rows = sorted(balances.month_end_balances(t).collect(), key=lambda r: r.balance)
    assert [(r.txn_year, r.txn_month, r.latest_txn_date, r.balance) for r in rows] == [
        (2021, 1, D(2021, 1, 31), 950.0),
        (2021, 1, D(2021, 1, 31), 1000.0),
    ]


def test_banking_kpi_counts_whole_history_against_each_month_row(spark):
    t, account, *_ = one_account(spark)
    kpi = balances.banking_kpi(t, balances.month_end_balances(t), account).collect()
    assert len(kpi) == 1
    r = kpi[0]
    assert (r.tot_account, r.tot_txns, r.deposit_count, r.withdrawal_count) == (1, 5, 6, 4)
    assert r.tot_balance == 9750.0
    assert (r.deposit_perc, r.withdrawal_perc, r.avg_balance, r.tpa) == (120.0, 80.0, 9750.0, 5.0)


def test_banking_kpi_keeps_postings_without_account_row(spark):
    t, account, *_ = one_account(spark)
    orphan = txn(spark, [(9, 2, D(2021, 3, 3), "Credit", None, 10, 10.0, None, "Bank A", None)])
    all_t = t.unionByName(orphan)
    kpi = balances.banking_kpi(all_t, balances.month_end_balances(all_t), account)
    row = kpi.where(F.col("account_type").isNull()).collect()
    assert len(row) == 1 and row[0].tot_account == 1 and row[0].tot_txns == 1


def test_banking_kpi_counts_an_id_shared_by_two_accounts_once(spark):
    rows = [
        (1, 1, D(2021, 1, 5), "Credit", None, 10, 10.0, None, "Bank A", None),
        (1, 2, D(2021, 1, 5), "Credit", None, 10, 20.0, None, "Bank A", None),
        (2, 2, D(2021, 1, 6), "Credit", None, 10, 30.0, None, "Bank A", None),
    ]
    t = txn(spark, rows)
    account = spark.createDataFrame(
        [(1, 1, "Monthly", D(2014, 1, 1), "X", None), (2, 1, "Monthly", D(2014, 1, 1), "X", None)], ACCOUNT.struct
    )
    r = balances.banking_kpi(t, balances.month_end_balances(t), account).collect()[0]
    assert (r.tot_account, r.tot_txns) == (2, 2)


def test_account_usage_and_salary_bonus(spark):
    t, account, *_ = one_account(spark)
    u = accounts.account_usage(t, account).collect()[0]
    assert (u.trxn_count_by_account, u.total_balance_by_acc, u.trxn_volume_by_acc) == (5, 4950.0, 700)
    b = accounts.salary_bonus(t, account).collect()[0]
    assert (b.avg_balance, b.year_blnc, b.bonus_salaried_account) == (990.0, 4950.0, 990.0)


@pytest.mark.parametrize(
    "balance, account_type, bonus",
    [
        (20000.0, "Salary account", 20000.0),
        (20000.01, "Salary account", 400.0002),
        (40000.0, "Salary account", 800.0),
        (60000.0, "Salary account", 1800.0),
        (80000.0, "Salary account", 3200.0),
        (80000.01, "Salary account", 4000.0005),
        (90000.0, "Savings account", 90000.0),
    ],
)
def test_salary_bonus_bands(spark, balance, account_type, bonus):
    t = txn(spark, [(1, 1, D(2021, 1, 5), "Credit", None, 1, balance, None, "Bank A", None)])
    account = spark.createDataFrame([(1, 1, "Monthly", D(2014, 1, 1), account_type, None)], ACCOUNT.struct)
    r = accounts.salary_bonus(t, account).collect()[0]
    assert r.bonus_salaried_account == pytest.approx(bonus, abs=1e-9)


def test_card_reports_count_every_posting_for_every_card(spark):
    t, account, client, disposition, card, loan = one_account(spark)
    assert cards.card_users(t, disposition, card, client).collect()[0].card_user == 2
    assert cards.card_client_activity(t, disposition, card, client).collect()[0].card_user == 10
    assert cards.card_txn_counts(t, disposition, card).collect()[0].transaction_count == 10
    p = cards.card_txns_per_client(t, disposition, card, client).collect()[0]
    assert (p.unique_clients, p.transaction_count, p.avg_transactions_per_client) == (2, 5, 5.0)


def test_card_reports_after_a_copy_with_a_new_id(spark):
    copy = (6, 1, D(2021, 2, 20), "Withdrawal", None, 300, 900.0, None, "Bank A", None)
    t, account, client, disposition, card, loan = one_account(spark, extra=[copy])
    assert cards.card_users(t, disposition, card, client).collect()[0].card_user == 2
    assert cards.card_client_activity(t, disposition, card, client).collect()[0].card_user == 10
    assert cards.card_txn_counts(t, disposition, card).collect()[0].transaction_count == 12


def test_loan_counts_once_per_posting(spark):
    t, account, client, disposition, card, loan = one_account(spark)
    assert loans.loan_portfolio(loan, t, account).collect()[0].loan_aggregate == 6000


def test_client_age_counts_calendar_years_before_the_shift(spark):
    client = spark.createDataFrame([(1, "Male", D(2000, 12, 31), 1), (2, "Male", None, 1)], CLIENT.struct)
    t = txn(spark, [(1, 1, D(2021, 1, 1), "Credit", None, 1, 1.0, None, None, None)])
    ages = {r.client_id: r.age for r in cleaning.client_age(client, t).collect()}
    assert ages == {1: 21, 2: None}


def test_client_age_keeps_existing_age_without_birth_date(spark):
    client = spark.createDataFrame([(2, "Male", None, 1, 44)], CLIENT.struct.add("age", "long"))
    t = txn(spark, [(1, 1, D(2021, 1, 1), "Credit", None, 1, 1.0, None, None, None)])
    assert cleaning.client_age(client, t).collect()[0].age == 44


@pytest.mark.parametrize(
    "before, after",
    [
        (D(2016, 2, 29), D(2017, 2, 28)),
        (D(2019, 2, 28), D(2020, 2, 28)),
        (D(2021, 12, 31), D(2022, 12, 31)),
        (D(2015, 6, 1), D(2015, 6, 1)),
        (D(2022, 6, 1), D(2022, 6, 1)),
        (None, None),
    ],
)
def test_shift_moves_each_date_once(spark, before, after):
    t = txn(spark, [(1, 1, before, "Credit", None, 1, 1.0, None, None, None)])
    assert cleaning.shift_txn_years(t).collect()[0].date == after


def test_bank_imputation_uses_the_shifted_year(spark):
    rows = [
        (1, 1, D(2016, 5, 1), "Credit", None, 1, 1.0, None, None, None),
        (2, 1, D(2019, 5, 1), "Credit", None, 1, 1.0, None, None, None),
        (3, 1, D(2018, 5, 1), "Credit", None, 1, 1.0, None, " kept ", None),
        (4, 1, None, "Credit", None, 1, 1.0, None, None, None),
    ]
    got = {r.trans_id: r.bank for r in cleaning.clean_transactions(txn(spark, rows)).collect()}
    assert got == {1: "ADB Bank", 2: None, 3: " kept ", 4: None}


def test_district_demographics_with_no_women(spark):
    client = spark.createDataFrame(
        [(i, "Male", D(1980, 1, 1), 1, 41) for i in range(3)], CLIENT.struct.add("age", "long")
    )
    district = spark.createDataFrame(
        [(1, "Town", "North", 1, 1, 1, 1, 1, 1, 50.0, 9000, 1, 1, 1)], DISTRICT.struct
    )
    r = demographics.district_demographics(client, district).collect()[0]
    assert (r.male_client, r.female_client, r.female_to_male_ratio, r.total_client) == (3, None, None, 3)


def _kpi_rows(spark, rows):
    schema = "txn_year BIGINT, txn_month BIGINT, bank STRING, account_type STRING, tot_txns BIGINT, tot_balance_cents BIGINT"
    return spark.createDataFrame(rows, schema)


def test_mom_growth_follows_account_type_within_a_month(spark):
    kpi = _kpi_rows(spark, [(2021, 1, "B", "Current account", 10, 0), (2021, 1, "B", "Salary account", 15, 0)])
    got = {r.account_type: r.mom_growth_pct for r in trends.mom_txn_growth(kpi).collect()}
    assert got == {"Current account": None, "Salary account": 50.0}


def test_yoy_growth_skips_missing_years_and_zero_bases(spark):
    kpi = _kpi_rows(spark, [(2017, 1, "B", "X", 10, 0), (2019, 1, "B", "X", 0, 0), (2020, 1, "B", "X", 5, 0)])
    got = {r.txn_year: r.yoy_growth_pct for r in trends.yoy_txn_growth(kpi).collect()}
    assert got == {2017: None, 2019: -100.0, 2020: None}


@pytest.mark.parametrize(
    "type_, amount, operation, cost",
    [
        ("Credit", 1000, "Interest Credit", 1.5),
        ("Withdrawal", 1001, "Withdrawal in cash", 5.0),
        ("Credit", 10000, "Electronic funds transfer (EFT)", 3.5),
        ("Withdrawal", 50000, "Remittance to Another Bank", 7.0),
        ("Withdrawal", 50001, "Credit card withdrawal", 8.0),
        (None, None, None, 5.0),
    ],
)
def test_processing_tariff(spark, type_, amount, operation, cost):
    df = spark.createDataFrame([(type_, amount, operation)], "type STRING, amount BIGINT, operation STRING")
    got = df.select(tariff.processing_cost(F.col("type"), F.col("amount"), F.col("operation"))).collect()[0][0]
    assert got == cost
