"""Profiling and key-audit jobs over a directory of base tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerworks.operators import audits, balances, cleaning, profiling
from ledgerworks.schemas import BASE_TABLES
from ledgerworks.sources.tables import read_table, read_tables


def _clean_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_transactions(read_table(spark, tables_dir, "bank_txn"))


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each of the eight base tables, repeats included."""
    return profiling.row_counts(read_tables(spark, tables_dir, list(BASE_TABLES)))


def txn_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest posting date before and after the date shift."""
    raw = read_table(spark, tables_dir, "bank_txn")
    return profiling.txn_date_range(raw, cleaning.shift_txn_years(raw))


def txns_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per calendar year as delivered."""
    return profiling.txns_per_year(read_table(spark, tables_dir, "bank_txn"))


def missing_bank_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings with no bank per calendar year as delivered."""
    return profiling.missing_bank_per_year(read_table(spark, tables_dir, "bank_txn"))


def missing_bank_rows(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Cleaned postings still without a bank, optionally for one year."""
    return profiling.missing_bank_rows(_clean_txns(spark, tables_dir), year)


def banks_in_year(spark: SparkSession, tables_dir: str, year: int = 2022) -> DataFrame:
    """Distinct banks among the cleaned postings of one year."""
    return profiling.banks_in_year(_clean_txns(spark, tables_dir), year)


def card_issue_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct years of card issue."""
    return profiling.card_issue_years(read_table(spark, tables_dir, "bank_card"))


def distinct_client_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct client ids next to client rows."""
    return profiling.distinct_client_count(read_table(spark, tables_dir, "bank_client"))


def cleaning_year_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per year before and after cleaning, with banks still missing."""
    return profiling.cleaning_year_audit(read_table(spark, tables_dir, "bank_txn"))


def primary_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and repeated values of the declared keys and the transaction id."""
    return audits.primary_key_audit(read_tables(spark, tables_dir))


def foreign_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan child rows of each declared foreign key."""
    return audits.foreign_key_audit(read_tables(spark, tables_dir))


def data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One load-report line per base table."""
    return audits.data_quality_summary(read_tables(spark, tables_dir))


def kpi_grain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the banking KPI has one row per (year, month, bank, account type)."""
    txns = _clean_txns(spark, tables_dir)
    account = read_table(spark, tables_dir, "bank_account")
    month_end = balances.month_end_balances(txns)
    kpi = balances.banking_kpi(txns, month_end, account)
    return balances.kpi_grain_check(kpi, txns, month_end, account)
