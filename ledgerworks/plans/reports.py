"""KPI and report jobs over a directory of base tables.

Jobs whose result is a stored mart write it under :func:`marts_dir` and return
the stored table, read back and sorted as the report specifies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.operators import (
    accounts,
    balances,
    cards,
    cleaning,
    clients,
    costs,
    credit_risk,
    demographics,
    loans,
    payment_orders,
    rule_changes,
    statements,
    trends,
)
from ledgerworks.plans.storage import marts_dir, materialize
from ledgerworks.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _clean_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_transactions(_t(spark, tables_dir, "bank_txn"))


def _store(spark: SparkSession, tables_dir: str, name: str, df: DataFrame) -> DataFrame:
    return materialize(df, f"{marts_dir(spark, tables_dir)}/{name}")


def _kpi_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns = _clean_txns(spark, tables_dir)
    return balances.banking_kpi_exact(txns, balances.month_end_balances(txns), _t(spark, tables_dir, "bank_account"))


def _aged_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.client_age(_t(spark, tables_dir, "bank_client"), _t(spark, tables_dir, "bank_txn"))


# Demographics


def gender_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Male and female client totals in one row."""
    return demographics.gender_distribution(_t(spark, tables_dir, "bank_client"))


def district_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-district age, sex split and client totals; stored as a mart."""
    df = demographics.district_demographics(_aged_clients(spark, tables_dir), _t(spark, tables_dir, "bank_district"))
    return _store(spark, tables_dir, "district_demographics", df).orderBy(F.col("district_id").asc_nulls_last())


# Balances and bank performance


def month_end_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credits on each account's last active day of each month; stored as a mart."""
    return _store(spark, tables_dir, "month_end_balances", balances.month_end_balances(_clean_txns(spark, tables_dir)))


def banking_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine measures per year, month, bank and account type; stored as a mart."""
    df = _kpi_exact(spark, tables_dir).drop("tot_balance_cents")
    return _store(spark, tables_dir, "banking_kpi", df)


def approx_banking_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Banking KPI with a sketched distinct transaction count."""
    txns = _clean_txns(spark, tables_dir)
    return balances.approx_banking_kpi(txns, balances.month_end_balances(txns), _t(spark, tables_dir, "bank_account"))


def bank_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded chronological view of the banking KPI."""
    return trends.bank_performance(_kpi_exact(spark, tables_dir))


def mom_txn_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change in transactions per bank."""
    return trends.mom_txn_growth(_kpi_exact(spark, tables_dir))


def yoy_txn_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly transactions per bank and their growth."""
    return trends.yoy_txn_growth(_kpi_exact(spark, tables_dir))


def yoy_balance_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly mean total balance per bank and its growth."""
    return trends.yoy_balance_growth(_kpi_exact(spark, tables_dir))


def bank_yearly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction and balance growth per bank and year, side by side."""
    return trends.bank_yearly_trends(_kpi_exact(spark, tables_dir))


# Accounts


def account_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings, balance and volume per account type; stored as a mart."""
    df = accounts.account_usage(_clean_txns(spark, tables_dir), _t(spark, tables_dir, "bank_account"))
    return _store(spark, tables_dir, "account_usage", df).orderBy(F.col("account_type").asc_nulls_last())


def salary_bonus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiered yearly bonus of salary accounts; stored as a mart."""
    df = accounts.salary_bonus(_clean_txns(spark, tables_dir), _t(spark, tables_dir, "bank_account"))
    return _store(spark, tables_dir, "salary_bonus", df).orderBy(F.col("avg_balance").desc_nulls_last())


def account_activity_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts per year, district, type and activity segment, from the stored lines of each account."""
    activity = accounts.account_activity(_clean_txns(spark, tables_dir), _t(spark, tables_dir, "bank_account"))
    return accounts.account_activity_segments(_store(spark, tables_dir, "account_activity", activity))


def account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's statements at its chosen frequency; stored as a mart."""
    df = statements.account_statements(_clean_txns(spark, tables_dir), _t(spark, tables_dir, "bank_account"))
    return _store(spark, tables_dir, "account_statements", df)


def rule_change_impact(
    spark: SparkSession,
    tables_dir: str,
    current: rule_changes.Rules = rule_changes.CURRENT,
    proposed: rule_changes.Rules = rule_changes.PROPOSED,
) -> DataFrame:
    """Yearly processing cost and salary bonus under today's rules and under proposed ones."""
    account = _t(spark, tables_dir, "bank_account")
    return rule_changes.rule_change_impact(_clean_txns(spark, tables_dir), account, current, proposed)


# Clients


def client_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per client across accounts, cards, loans, standing orders and postings."""
    others = ("bank_disposition", "bank_card", "bank_loan", "bank_payment_order")
    return clients.client_profile(
        _aged_clients(spark, tables_dir), *(_t(spark, tables_dir, n) for n in others), _clean_txns(spark, tables_dir)
    )


def high_cost_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients with many high-cost postings in a year, and what electronic transfers would save."""
    return clients.high_cost_clients(_clean_txns(spark, tables_dir), _t(spark, tables_dir, "bank_disposition"))


# Costs


def processing_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every posting priced with the processing tariff; stored as a mart."""
    return _store(spark, tables_dir, "processing_cost", costs.processing_cost(_clean_txns(spark, tables_dir)))


def processing_cost_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings, total and mean cost per bank and operation."""
    return costs.processing_cost_summary(_clean_txns(spark, tables_dir))


def account_type_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly cost of each account type beside the balances it holds."""
    return costs.account_type_costs(_clean_txns(spark, tables_dir), _t(spark, tables_dir, "bank_account"))


# Loans


def loan_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan amounts per bank, loan month, account type and status; stored as a mart."""
    df = loans.loan_portfolio(
        _t(spark, tables_dir, "bank_loan"), _clean_txns(spark, tables_dir), _t(spark, tables_dir, "bank_account")
    )
    return _store(spark, tables_dir, "loan_portfolio", df).orderBy(
        F.col("bank").asc_nulls_last(),
        F.col("loan_year").asc_nulls_last(),
        F.col("loan_month").asc_nulls_last(),
        F.col("loan_aggregate").asc_nulls_last(),
    )


def loan_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans per status and year, each counted once, with inconsistent amounts flagged."""
    return loans.loan_status_summary(_t(spark, tables_dir, "bank_loan"))


def loan_client_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans and amounts per region, sex and age group of the owners, each loan once per segment."""
    return loans.loan_client_segments(
        _t(spark, tables_dir, "bank_loan"),
        _t(spark, tables_dir, "bank_disposition"),
        _aged_clients(spark, tables_dir),
        _t(spark, tables_dir, "bank_district"),
    )


def loan_payment_shortfalls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts and months that owe more in instalments and standing orders than came in."""
    return credit_risk.loan_payment_shortfalls(
        _t(spark, tables_dir, "bank_loan"), _t(spark, tables_dir, "bank_payment_order"), _clean_txns(spark, tables_dir)
    )


def connected_client_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each group of clients tied by shared accounts has borrowed; every client's group is stored as a mart."""
    disposition = _t(spark, tables_dir, "bank_disposition")
    groups = _store(spark, tables_dir, "client_groups", credit_risk.client_groups(disposition))
    return credit_risk.connected_client_loans(groups, disposition, _t(spark, tables_dir, "bank_loan"))


def loan_default_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loan with the estimated probability that it ends unpaid, from the stored history of its account."""
    history = credit_risk.loan_history(_t(spark, tables_dir, "bank_loan"), _clean_txns(spark, tables_dir))
    return credit_risk.loan_default_risk(_store(spark, tables_dir, "loan_history", history))


# Payment orders


def payment_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standing orders, paying accounts and amounts per payee bank."""
    return payment_orders.payment_order_summary(_t(spark, tables_dir, "bank_payment_order"))


# Cards


def _card_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (
        _clean_txns(spark, tables_dir),
        _t(spark, tables_dir, "bank_disposition"),
        _t(spark, tables_dir, "bank_card"),
        _t(spark, tables_dir, "bank_client"),
    )


def card_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cardholders with postings per card type and bank."""
    return cards.card_users(*_card_inputs(spark, tables_dir))


def card_client_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cardholder and activity combinations per card type and bank."""
    return cards.card_client_activity(*_card_inputs(spark, tables_dir))


def card_txn_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting and card pairs per card type and bank."""
    txns, disposition, card, _ = _card_inputs(spark, tables_dir)
    return cards.card_txn_counts(txns, disposition, card)


def card_txns_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cardholders, distinct transactions and rows per holder; stored as a mart."""
    df = cards.card_txns_per_client(*_card_inputs(spark, tables_dir))
    return _store(spark, tables_dir, "card_txns_per_client", df).orderBy(F.col("transaction_count").desc_nulls_last())


def card_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One card report line per card type and bank."""
    txns, disposition, card, client = _card_inputs(spark, tables_dir)
    return cards.card_activity_summary(
        cards.card_txn_counts(txns, disposition, card),
        cards.card_txns_per_client(txns, disposition, card, client),
    )


def approx_card_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct cardholders per card type and bank."""
    return cards.approx_card_users(*_card_inputs(spark, tables_dir))


def approx_card_txns_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated cardholders and distinct transactions per card type and bank."""
    return cards.approx_card_txns_per_client(*_card_inputs(spark, tables_dir))
