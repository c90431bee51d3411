"""Plan shape: no Python in the hot path, no cross joins, pushed-down filters,
and results that do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from ledgerworks.operators import balances, cleaning, profiling
from ledgerworks.plans import cleaning as cleaning_jobs
from ledgerworks.plans import landing as landing_jobs
from ledgerworks.plans import profiling as profiling_jobs
from ledgerworks.plans import reports as report_jobs
from ledgerworks.sources.tables import read_table
from tests.compare import normalize
from tests.conftest import data_dir

JOBS = {
    **{n: getattr(report_jobs, n) for n in [
        "banking_kpi", "bank_performance", "mom_txn_growth", "yoy_balance_growth", "bank_yearly_trends",
        "account_usage", "salary_bonus", "processing_cost_summary", "loan_portfolio", "card_users",
        "card_client_activity", "card_txn_counts", "card_txns_per_client", "card_activity_summary",
        "approx_banking_kpi", "approx_card_users", "approx_card_txns_per_client", "gender_distribution",
    ]},
    **{n: getattr(profiling_jobs, n) for n in [
        "primary_key_audit", "foreign_key_audit", "data_quality_summary", "cleaning_year_audit", "kpi_grain_check",
    ]},
    "client_age": cleaning_jobs.client_age,
    "conform_transaction_lines": landing_jobs.conform_transaction_lines,
    "landing_quarantine_report": landing_jobs.landing_quarantine_report,
    "redelivered_files_audit": landing_jobs.redelivered_files_audit,
}

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]
CROSS_NODES = ["CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plans_stay_in_the_jvm_and_avoid_cross_joins(spark, name):
    plan = _plan(JOBS[name](spark, data_dir("sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]
    assert not [n for n in CROSS_NODES if n in plan]


def test_year_filter_reaches_the_parquet_scan(spark):
    txns = cleaning.clean_transactions(read_table(spark, data_dir("sf0.001"), "bank_txn"))
    plan = _plan(profiling.banks_in_year(txns, 2022))
    assert "PushedFilters" in plan and "date" in plan.split("PushedFilters")[1][:400]


def test_kpi_scan_reads_only_needed_columns(spark):
    txns = cleaning.clean_transactions(read_table(spark, data_dir("sf0.001"), "bank_txn"))
    plan = _plan(balances.month_end_balances(txns))
    assert "purpose" not in plan and "operation" not in plan


def test_results_do_not_depend_on_partitioning(spark):
    tables = data_dir("sf0.01")
    raw = read_table(spark, tables, "bank_txn")
    account = read_table(spark, tables, "bank_account")
    results = []
    for parts in (1, 7):
        txns = cleaning.clean_transactions(raw.repartition(parts))
        kpi = balances.banking_kpi(txns, balances.month_end_balances(txns), account)
        results.append(normalize(map(tuple, kpi.collect())))
    assert results[0] == results[1]
