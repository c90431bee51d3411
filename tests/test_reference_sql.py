"""Every job against its DuckDB reference query, on clean and on dirty tables.

The reference queries use the plain joins of each report, so they check the
pre-aggregated Spark plans independently.
"""

from __future__ import annotations

import pytest

from ledgerworks.operators import (
    accounts,
    audits,
    balances,
    cards,
    cleaning,
    clients,
    consistency,
    costs,
    credit_risk,
    demographics,
    landing_audits,
    loans,
    payment_orders,
    profiling,
    rule_changes,
    statements,
    trends,
)
from ledgerworks.plans import cleaning as cleaning_jobs
from ledgerworks.plans import consistency as consistency_jobs
from ledgerworks.plans import landing as landing_jobs
from ledgerworks.plans import marts as mart_jobs
from ledgerworks.plans import streams as stream_jobs
from ledgerworks.plans import profiling as profiling_jobs
from ledgerworks.plans import reports as report_jobs
from ledgerworks.sources import loader, raw_exports
from tests.compare import diff, duck
from tests.conftest import data_dir

CASES = {
    "client_age": (cleaning_jobs.client_age, cleaning.CLIENT_AGE_SQL),
    "shift_txn_years": (cleaning_jobs.shift_txn_years, cleaning.SHIFT_TXN_YEARS_SQL),
    "impute_missing_bank": (cleaning_jobs.impute_missing_bank, cleaning.IMPUTE_MISSING_BANK_SQL),
    "clean_base_tables": (cleaning_jobs.clean_base_tables, cleaning.IMPUTE_MISSING_BANK_SQL),
    "table_row_counts": (profiling_jobs.table_row_counts, profiling.TABLE_ROW_COUNTS_SQL),
    "txn_date_range": (profiling_jobs.txn_date_range, profiling.TXN_DATE_RANGE_SQL),
    "txns_per_year": (profiling_jobs.txns_per_year, profiling.TXNS_PER_YEAR_SQL),
    "missing_bank_per_year": (profiling_jobs.missing_bank_per_year, profiling.MISSING_BANK_PER_YEAR_SQL),
    "missing_bank_rows": (profiling_jobs.missing_bank_rows, profiling.MISSING_BANK_ROWS_SQL),
    "banks_in_year": (profiling_jobs.banks_in_year, profiling.BANKS_IN_YEAR_SQL),
    "card_issue_years": (profiling_jobs.card_issue_years, profiling.CARD_ISSUE_YEARS_SQL),
    "distinct_client_count": (profiling_jobs.distinct_client_count, profiling.DISTINCT_CLIENT_COUNT_SQL),
    "cleaning_year_audit": (profiling_jobs.cleaning_year_audit, profiling.CLEANING_YEAR_AUDIT_SQL),
    "primary_key_audit": (profiling_jobs.primary_key_audit, audits.PRIMARY_KEY_AUDIT_SQL),
    "foreign_key_audit": (profiling_jobs.foreign_key_audit, audits.FOREIGN_KEY_AUDIT_SQL),
    "data_quality_summary": (profiling_jobs.data_quality_summary, audits.DATA_QUALITY_SUMMARY_SQL),
    "consistent_base_tables": (consistency_jobs.consistent_base_tables, consistency.CONSISTENT_BASE_TABLES_SQL),
    "kpi_grain_check": (profiling_jobs.kpi_grain_check, balances.KPI_GRAIN_CHECK_SQL),
    "gender_distribution": (report_jobs.gender_distribution, demographics.GENDER_DISTRIBUTION_SQL),
    "district_demographics": (report_jobs.district_demographics, demographics.DISTRICT_DEMOGRAPHICS_SQL),
    "month_end_balances": (report_jobs.month_end_balances, balances.MONTH_END_BALANCES_SQL),
    "banking_kpi": (report_jobs.banking_kpi, balances.BANKING_KPI_SQL),
    "bank_performance": (report_jobs.bank_performance, trends.BANK_PERFORMANCE_SQL),
    "mom_txn_growth": (report_jobs.mom_txn_growth, trends.MOM_TXN_GROWTH_SQL),
    "yoy_txn_growth": (report_jobs.yoy_txn_growth, trends.YOY_TXN_GROWTH_SQL),
    "yoy_balance_growth": (report_jobs.yoy_balance_growth, trends.YOY_BALANCE_GROWTH_SQL),
    "bank_yearly_trends": (report_jobs.bank_yearly_trends, trends.BANK_YEARLY_TRENDS_SQL),
    "account_usage": (report_jobs.account_usage, accounts.ACCOUNT_USAGE_SQL),
    "salary_bonus": (report_jobs.salary_bonus, accounts.SALARY_BONUS_SQL),
    "processing_cost": (report_jobs.processing_cost, costs.PROCESSING_COST_SQL),
    "processing_cost_summary": (report_jobs.processing_cost_summary, costs.PROCESSING_COST_SUMMARY_SQL),
    "loan_portfolio": (report_jobs.loan_portfolio, loans.LOAN_PORTFOLIO_SQL),
    "loan_status_summary": (report_jobs.loan_status_summary, loans.LOAN_STATUS_SUMMARY_SQL),
    "payment_order_summary": (report_jobs.payment_order_summary, payment_orders.PAYMENT_ORDER_SUMMARY_SQL),
    "loan_client_segments": (report_jobs.loan_client_segments, loans.LOAN_CLIENT_SEGMENTS_SQL),
    "account_activity_segments": (report_jobs.account_activity_segments, accounts.ACCOUNT_ACTIVITY_SEGMENTS_SQL),
    "client_profile": (report_jobs.client_profile, clients.CLIENT_PROFILE_SQL),
    "high_cost_clients": (report_jobs.high_cost_clients, clients.HIGH_COST_CLIENTS_SQL),
    "rule_change_impact": (report_jobs.rule_change_impact, rule_changes.RULE_CHANGE_IMPACT_SQL),
    "account_statements": (report_jobs.account_statements, statements.ACCOUNT_STATEMENTS_SQL),
    "account_type_costs": (report_jobs.account_type_costs, costs.ACCOUNT_TYPE_COSTS_SQL),
    "loan_payment_shortfalls": (report_jobs.loan_payment_shortfalls, credit_risk.LOAN_PAYMENT_SHORTFALLS_SQL),
    "connected_client_loans": (report_jobs.connected_client_loans, credit_risk.CONNECTED_CLIENT_LOANS_SQL),
    "card_users": (report_jobs.card_users, cards.CARD_USERS_SQL),
    "card_client_activity": (report_jobs.card_client_activity, cards.CARD_CLIENT_ACTIVITY_SQL),
    "card_txn_counts": (report_jobs.card_txn_counts, cards.CARD_TXN_COUNTS_SQL),
    "card_txns_per_client": (report_jobs.card_txns_per_client, cards.CARD_TXNS_PER_CLIENT_SQL),
    "card_activity_summary": (report_jobs.card_activity_summary, cards.CARD_ACTIVITY_SUMMARY_SQL),
    "landing_manifest": (landing_jobs.landing_manifest, landing_audits.LANDING_MANIFEST_SQL),
    "redelivered_files_audit": (landing_jobs.redelivered_files_audit, landing_audits.REDELIVERED_FILES_AUDIT_SQL),
    "kpi_marts_build": (mart_jobs.kpi_marts_build, mart_jobs.KPI_MARTS_BUILD_SQL),
    "stream_clean_transactions": (stream_jobs.stream_clean_transactions, cleaning.IMPUTE_MISSING_BANK_SQL),
    "stream_month_end_balances": (stream_jobs.stream_month_end_balances, balances.MONTH_END_BALANCES_SQL),
    "stream_card_txns_per_client": (stream_jobs.stream_card_txns_per_client, cards.CARD_TXNS_PER_CLIENT_SQL),
    "stream_banking_kpi": (stream_jobs.stream_banking_kpi, balances.BANKING_KPI_SQL),
    "read_landing_csv_text": (landing_jobs.read_landing_csv_text, landing_jobs.READ_LANDING_CSV_TEXT_SQL),
    "conform_transaction_lines": (landing_jobs.conform_transaction_lines, landing_jobs.CONFORM_TRANSACTION_LINES_SQL),
    "landing_quarantine_report": (landing_jobs.landing_quarantine_report, landing_audits.LANDING_QUARANTINE_REPORT_SQL),
    "landing_rejects": (landing_jobs.landing_rejects, landing_audits.LANDING_REJECTS_SQL),
    "landing_corrections": (stream_jobs.landing_corrections, stream_jobs.LANDING_CORRECTIONS_SQL),
    "landing_batch_load": (landing_jobs.landing_batch_load, loader.LANDING_BATCH_LOAD_SQL),
    "landing_stream_ingest": (stream_jobs.landing_stream_ingest, stream_jobs.LANDING_STREAM_INGEST_SQL),
    "landing_backfill": (stream_jobs.landing_backfill, stream_jobs.LANDING_BACKFILL_SQL),
    "stream_landed_txn_costs": (stream_jobs.stream_landed_txn_costs, stream_jobs.STREAM_LANDED_TXN_COSTS_SQL),
    "prepare_card": (landing_jobs.prepare_card, raw_exports.PREPARE_CARD_SQL),
    "prepare_loan": (landing_jobs.prepare_loan, raw_exports.PREPARE_LOAN_SQL),
    "prepare_district": (landing_jobs.prepare_district, raw_exports.PREPARE_DISTRICT_SQL),
    "landing_csv_round_trip": (landing_jobs.landing_csv_round_trip, raw_exports.PREPARE_CARD_SQL),
    "raw_export_conversion": (landing_jobs.raw_export_conversion, landing_jobs.RAW_EXPORT_CONVERSION_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, scale, name):
    job, sql = CASES[name]
    tables = data_dir(scale)
    problem = diff(job(spark, tables), duck(tables), sql)
    assert problem == "", problem
