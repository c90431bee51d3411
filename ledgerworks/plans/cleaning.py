"""Cleaning jobs over a directory of base tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerworks.operators import cleaning
from ledgerworks.plans.storage import materialize, tables_out_dir
from ledgerworks.sources.tables import read_table


def client_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients with their age in calendar years at the latest posting."""
    return cleaning.client_age(read_table(spark, tables_dir, "bank_client"), read_table(spark, tables_dir, "bank_txn"))


def shift_txn_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings with 2016-2021 dates moved one year on."""
    return cleaning.shift_txn_years(read_table(spark, tables_dir, "bank_txn"))


def impute_missing_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shifted postings with missing banks filled by year: the cleaned transactions."""
    return cleaning.impute_missing_bank(cleaning.shift_txn_years(read_table(spark, tables_dir, "bank_txn")))


def clean_base_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the cleaned client and transaction tables from the base tables.

    Always starts from the base tables, so running it again gives the same
    tables (the shift is never applied twice). Writes ``bank_client`` (with
    ``age``) and ``bank_txn`` under ``out_dir`` and returns the cleaned postings.
    """
    out = out_dir or tables_out_dir(spark, tables_dir, "clean")
    tables = {n: read_table(spark, tables_dir, n) for n in ("bank_client", "bank_txn")}
    cleaned = cleaning.clean_tables(tables)
    materialize(cleaned["bank_client"], f"{out}/bank_client.parquet")
    return materialize(cleaned["bank_txn"], f"{out}/bank_txn.parquet")
