"""Sketched distinct counts stay within 5% (or 1) of the exact reports, on the same groups."""

from __future__ import annotations

import pytest

from ledgerworks.plans import reports
from tests.conftest import data_dir


def _close(estimate, exact):
    return abs(estimate - exact) <= max(1, 0.05 * exact)


def _by_key(df, key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_card_users(spark, scale):
    key = ["card_type", "bank"]
    exact = _by_key(reports.card_users(spark, data_dir(scale)), key)
    approx = _by_key(reports.approx_card_users(spark, data_dir(scale)), key)
    assert set(exact) == set(approx)
    assert all(_close(approx[k].card_user, exact[k].card_user) for k in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_card_txns_per_client(spark, scale):
    key = ["card_type", "bank"]
    exact = _by_key(reports.card_txns_per_client(spark, data_dir(scale)), key)
    approx = _by_key(reports.approx_card_txns_per_client(spark, data_dir(scale)), key)
    assert set(exact) == set(approx)
    for k, e in exact.items():
        a = approx[k]
        assert _close(a.unique_clients, e.unique_clients)
        assert _close(a.transaction_count, e.transaction_count)
        assert a.avg_transactions_per_client == pytest.approx(e.avg_transactions_per_client, rel=0.06, abs=0.01)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_banking_kpi(spark, scale):
    key = ["txn_year", "txn_month", "bank", "account_type"]
    exact = _by_key(reports.banking_kpi(spark, data_dir(scale)), key)
    approx = _by_key(reports.approx_banking_kpi(spark, data_dir(scale)), key)
    assert set(exact) == set(approx)
    for k, e in exact.items():
        a = approx[k]
        assert (a.deposit_count, a.withdrawal_count) == (e.deposit_count, e.withdrawal_count)
        assert a.tot_balance == e.tot_balance
        assert _close(a.tot_account, e.tot_account) and _close(a.tot_txns, e.tot_txns)


def test_sketches_meet_the_months_at_their_bank_and_type(spark):
    plan = reports.approx_banking_kpi(spark, data_dir("odd"))._jdf.queryExecution().optimizedPlan().toString()
    months = plan.index("explode(_months")
    assert "RepartitionByExpression [bank" in plan[months:]
