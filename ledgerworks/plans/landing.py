"""Landing jobs: reading, checking, converting and loading landed files.

The landing store is read from the ``landing_lines`` table of the input
directory: one row per line of each delivered file version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.operators import landing_audits
from ledgerworks.functions.sql_text import conformed_lines_sql, csv_field_sql, csv_fields_sql, latest_lines_sql
from ledgerworks.plans.storage import new_run_dir, tables_out_dir
from ledgerworks.schemas import CARD, DISTRICT, LOAN, TRANSACTIONS
from ledgerworks.sources import landing, loader, raw_exports
from ledgerworks.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines")


def _current_txn_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.latest_versions(landing.under_prefix(_lines(spark, tables_dir), TRANSACTIONS.landing_prefix))


def read_landing_csv_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed transaction lines split into ten text fields, NULL spellings mapped to NULL."""
    fields = landing.landing_text(_current_txn_lines(spark, tables_dir), TRANSACTIONS)
    return fields.select("file_path", "line_no", *TRANSACTIONS.column_names)


def conform_transaction_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed transaction lines typed by position, with the fields that failed."""
    return landing.conform_lines(_current_txn_lines(spark, tables_dir), TRANSACTIONS)


def landing_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing landed lines per target table and field."""
    return landing_audits.landing_quarantine_report(_lines(spark, tables_dir))


def landing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected landed line with its text and the reason."""
    return landing_audits.landing_rejects(_lines(spark, tables_dir))


def landing_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file with its table, latest arrival, data rows and bytes."""
    return landing_audits.landing_manifest(_lines(spark, tables_dir))


def redelivered_files_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files rewritten in place or re-sent under a new name."""
    return landing_audits.redelivered_files_audit(_lines(spark, tables_dir))


def prepare_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw district export as district rows."""
    return raw_exports.prepare_district(_lines(spark, tables_dir))


def prepare_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw card export as card rows, recoded and re-dated."""
    return raw_exports.prepare_card(_lines(spark, tables_dir))


def prepare_loan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw loan export as loan rows."""
    return raw_exports.prepare_loan(_lines(spark, tables_dir))


def landing_batch_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every landed file into the eight base tables plus a quarantine."""
    out = out_dir or tables_out_dir(spark, tables_dir, "landed")
    return loader.batch_load(spark, _lines(spark, tables_dir), out)


def landing_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared card rows written as landing CSV and read back as a landing load."""
    path = f"{new_run_dir(spark, 'round-trip')}/landing/card"
    landing.write_landing_csv(raw_exports.prepare_card(_lines(spark, tables_dir)), path)
    back = landing.read_csv_files(spark, path, CARD)
    return _all_accepted(back, CARD.name).select(*CARD.column_names)


def _all_accepted(rows: DataFrame, table: str) -> DataFrame:
    """The rows as they are, or an error that names some of those that the table's schema rejects."""
    rejected = rows.where(F.col("error_fields").isNotNull()).take(5)
    if rejected:
        raise ValueError(f"{table} rows that cannot be loaded again: {[r.asDict() for r in rejected]}")
    return rows


def raw_export_conversion(spark: SparkSession, tables_dir: str, target_root: str | None = None) -> DataFrame:
    """Raw card, loan and district exports written as landing CSV under ``target_root``.

    Returns the rows each landing folder holds when read back as a landing load.
    """
    root = (target_root or tables_out_dir(spark, tables_dir, "converted")).rstrip("/")
    lines = _lines(spark, tables_dir)
    outputs = {
        "bank_card": (raw_exports.prepare_card(lines), CARD),
        "bank_loan": (raw_exports.prepare_loan(lines), LOAN),
        "bank_district": (raw_exports.prepare_district(lines), DISTRICT),
    }
    parts = []
    for name, (rows, spec) in outputs.items():
        path = f"{root}/{spec.landing_prefix.rstrip('/')}"
        landing.write_landing_csv(rows, path)
        back = landing.read_csv_files(spark, path, spec)
        parts.append(
            _all_accepted(back, name)
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows_written"))
            .select(F.lit(name).alias("table_name"), "rows_written")
        )
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB, over landing_lines as a view).
READ_LANDING_CSV_TEXT_SQL = (
    "SELECT file_path, line_no, "
    + ", ".join(f"{csv_field_sql('_f', i)} AS {c}" for i, c in enumerate(TRANSACTIONS.column_names))
    + f" FROM (SELECT file_path, line_no, {csv_fields_sql('line')} AS _f"
    + f" FROM {latest_lines_sql(TRANSACTIONS.landing_prefix)})"
)

CONFORM_TRANSACTION_LINES_SQL = conformed_lines_sql(TRANSACTIONS, latest_lines_sql(TRANSACTIONS.landing_prefix))

RAW_EXPORT_CONVERSION_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_written FROM ({sql})"
    for name, sql in [
        ("bank_card", raw_exports.PREPARE_CARD_SQL),
        ("bank_loan", raw_exports.PREPARE_LOAN_SQL),
        ("bank_district", raw_exports.PREPARE_DISTRICT_SQL),
    ]
)

