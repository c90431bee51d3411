"""Reports come back in the order they promise, with missing values last."""

from __future__ import annotations

import pytest

from ledgerworks.plans import profiling, reports
from tests.conftest import data_dir

# A leading minus marks a descending column.
ORDERS = {
    profiling.txns_per_year: ["txn_year"],
    profiling.card_issue_years: ["issue_year"],
    reports.district_demographics: ["district_id"],
    reports.bank_performance: ["txn_year", "txn_month", "bank"],
    reports.yoy_txn_growth: ["bank", "txn_year"],
    reports.account_usage: ["account_type"],
    reports.salary_bonus: ["-avg_balance"],
    reports.loan_portfolio: ["bank", "loan_year", "loan_month", "loan_aggregate"],
    reports.card_users: ["card_type", "-card_user"],
    reports.card_client_activity: ["card_type", "-card_user"],
    reports.card_txn_counts: ["-transaction_count"],
    reports.card_txns_per_client: ["-transaction_count"],
}


def _place(row, column):
    value = row[column.lstrip("-")]
    if value is None:
        return (1,)
    return 0, -value if column.startswith("-") else value


@pytest.mark.parametrize("job", ORDERS, ids=lambda job: job.__name__)
def test_order(spark, job):
    places = [tuple(_place(row, column) for column in ORDERS[job]) for row in job(spark, data_dir("odd")).collect()]
    assert len(places) > 1
    assert places == sorted(places)
