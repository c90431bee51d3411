"""Streaming jobs over a directory of tables: each reads its input table as a
stream, runs until caught up, and returns what its sink holds.

Checkpoints and stream state go into a fresh folder under
``spark.checkpoint.dir`` per run; a long-running deployment passes fixed
folders to the functions of :mod:`ledgerworks.streaming` instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerworks.functions.sql_text import conformed_lines_sql, first_lines_sql, latest_lines_sql, load_counts_sql
from ledgerworks.plans.storage import new_run_dir
from ledgerworks.schemas import BASE_TABLES, TRANSACTIONS
from ledgerworks.sources.loader import load_counts
from ledgerworks.sources.tables import read_table, read_table_stream
from ledgerworks.streaming import card_report, corrections, ingest, kpi_state, marts

KPI_COLUMNS = [
    "txn_year", "txn_month", "bank", "account_type", "tot_account", "tot_txns", "deposit_count",
    "withdrawal_count", "tot_balance", "deposit_perc", "withdrawal_perc", "avg_balance", "tpa",
]

LINES_SCHEMA = "file_path STRING, arrived_at TIMESTAMP_NTZ, line_no BIGINT, line STRING"

# Arrival time up to which the landing streams ran before a backfill.
DEFAULT_BACKFILL_CUTOFF = dt.datetime(2022, 4, 1, 0, 0, 0)


def _await(q) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream failed: {q.exception()}")


def _lines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_stream(spark, tables_dir, "landing_lines", LINES_SCHEMA)


def landing_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight table streams over the landed lines; per-table loaded and quarantined rows."""
    run = new_run_dir(spark, "landing-streams")
    ingest.ingest_streams(spark, _lines_stream(spark, tables_dir), f"{run}/tables", f"{run}/state")
    return load_counts(spark, f"{run}/tables")


def landing_backfill(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_BACKFILL_CUTOFF
) -> DataFrame:
    """Streams run over files that arrived before ``cutoff``; the backfill then loads
    the rest (latest version of each new path) and stops. Final per-table counts."""
    run = new_run_dir(spark, "landing-backfill")
    out, state = f"{run}/tables", f"{run}/state"
    ingest.ingest_streams(spark, _lines_stream(spark, tables_dir), out, state, until=cutoff)
    ingest.backfill(spark, read_table(spark, tables_dir, "landing_lines"), out, state)
    return load_counts(spark, out)


def landing_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed files by streams, then replace the rows of files that were delivered again.

    One row per such file: rows removed, added and quarantined.
    """
    run = new_run_dir(spark, "landing-corrections")
    out, state = f"{run}/tables", f"{run}/state"
    ingest.ingest_streams(spark, _lines_stream(spark, tables_dir), out, state)
    return corrections.apply_corrections(spark, read_table(spark, tables_dir, "landing_lines"), out, state)


def stream_clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings cleaned as they arrive and appended to the cleaned table."""
    run = new_run_dir(spark, "clean-stream")
    out = f"{run}/clean_txn"
    _await(marts.start_clean_stream(read_table_stream(spark, tables_dir, "bank_txn"), out, f"{run}/checkpoint"))
    return spark.read.schema(TRANSACTIONS.struct).parquet(out)


def stream_month_end_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end credit balances kept current as postings arrive."""
    run = new_run_dir(spark, "month-end-stream")
    mart = f"{run}/month_end_balances"
    _await(
        marts.start_month_end_stream(read_table_stream(spark, tables_dir, "bank_txn"), mart, f"{run}/checkpoint")
    )
    return marts.read_month_end_mart(spark, mart)


def stream_banking_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Banking KPI maintained batch by batch as postings arrive."""
    run = new_run_dir(spark, "kpi-stream")
    kpi = f"{run}/banking_kpi"
    _await(
        kpi_state.start_banking_kpi_stream(
            read_table_stream(spark, tables_dir, "bank_txn"),
            read_table(spark, tables_dir, "bank_account"),
            kpi,
            f"{run}/checkpoint",
        )
    )
    return spark.read.parquet(kpi).select(*KPI_COLUMNS)


def stream_card_txns_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card transactions per client, kept current batch by batch as postings arrive."""
    run = new_run_dir(spark, "card-stream")
    static = (read_table(spark, tables_dir, n) for n in ("bank_disposition", "bank_card", "bank_client"))
    _await(
        card_report.start_card_report_stream(
            read_table_stream(spark, tables_dir, "bank_txn"), *static, f"{run}/report", f"{run}/checkpoint"
        )
    )
    return spark.read.parquet(f"{run}/report")


def stream_landed_txn_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed transaction lines conformed, cleaned and priced as files arrive."""
    run = new_run_dir(spark, "landed-costs")
    out = f"{run}/priced"
    _await(marts.start_landed_cost_stream(_lines_stream(spark, tables_dir), f"{run}/state", out, f"{run}/checkpoint"))
    columns = ["file_path", "line_no", "trans_id", "type", "operation", "amount", "processing_cost"]
    return spark.read.schema(
        "file_path STRING, line_no BIGINT, trans_id BIGINT, type STRING, operation STRING, amount BIGINT, "
        "processing_cost DOUBLE"
    ).parquet(out).select(*columns)


# Reference SQL (DuckDB, over landing_lines as a view).
_CUTOFF = DEFAULT_BACKFILL_CUTOFF.isoformat(sep=" ")

LANDING_STREAM_INGEST_SQL = load_counts_sql(BASE_TABLES.values(), first_lines_sql)


def _corrections_sql(table) -> str:
    first, latest = (
        f"(SELECT file_path, count(*) FILTER (WHERE error_fields IS NULL) AS good, "
        f"count(*) FILTER (WHERE error_fields IS NOT NULL) AS bad "
        f"FROM ({conformed_lines_sql(table, lines(table.landing_prefix))}) GROUP BY 1)"
        for lines in (first_lines_sql, latest_lines_sql)
    )
    return (
        f"SELECT v.file_path, '{table.name}' AS table_name, COALESCE(f.good, 0) AS removed_rows, "
        f"COALESCE(l.good, 0) AS added_rows, COALESCE(l.bad, 0) AS quarantined_rows "
        f"FROM (SELECT file_path FROM landing_lines WHERE starts_with(file_path, '{table.landing_prefix}') "
        f"GROUP BY 1 HAVING count(DISTINCT arrived_at) > 1) v "
        f"LEFT JOIN {first} f USING (file_path) LEFT JOIN {latest} l USING (file_path)"
    )


LANDING_CORRECTIONS_SQL = " UNION ALL ".join(map(_corrections_sql, BASE_TABLES.values()))


def _backfilled_lines_sql(prefix: str) -> str:
    late_latest = latest_lines_sql(prefix)
    return (
        f"(SELECT * FROM {first_lines_sql(prefix, _CUTOFF)} UNION ALL "
        f"SELECT * FROM {late_latest} WHERE file_path NOT IN "
        f"(SELECT file_path FROM landing_lines WHERE arrived_at < TIMESTAMP '{_CUTOFF}'))"
    )


LANDING_BACKFILL_SQL = load_counts_sql(BASE_TABLES.values(), _backfilled_lines_sql)

STREAM_LANDED_TXN_COSTS_SQL = f"""SELECT file_path, line_no, trans_id, type, operation, amount,
       CAST(CASE WHEN type = 'Withdrawal' THEN 3 ELSE 2 END
            + CASE WHEN amount <= 1000 THEN 0.5 WHEN amount <= 10000 THEN 1 WHEN amount <= 50000 THEN 2 ELSE 3 END
            + CASE operation WHEN 'Withdrawal in cash' THEN 1 WHEN 'Remittance to Another Bank' THEN 2
                             WHEN 'Interest Credit' THEN -1 WHEN 'Electronic funds transfer (EFT)' THEN 0.5
                             WHEN 'Credit in cash' THEN 1 WHEN 'Credit card withdrawal' THEN 2 ELSE 0 END
            AS DOUBLE) AS processing_cost
FROM ({conformed_lines_sql(TRANSACTIONS, first_lines_sql(TRANSACTIONS.landing_prefix))})
WHERE error_fields IS NULL"""

