"""Full rebuilds: the eight KPI marts, and the end-to-end refresh from landed files.

Data moves one way: landing (append-only) -> base -> clean -> marts, and each
stage is rebuilt from the one before, so a rerun gives the same marts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.operators import (
    accounts,
    balances,
    cards,
    cleaning,
    costs,
    demographics,
    loans,
    profiling,
    restatements,
    shared_ids,
)
from ledgerworks.plans.storage import materialize, tables_out_dir
from ledgerworks.schemas import BASE_TABLES
from ledgerworks.sources.tables import read_table
from ledgerworks.streaming import ingest


# The marts, in build order.
MART_NAMES = [
    "district_demographics",
    "month_end_balances",
    "banking_kpi",
    "account_usage",
    "salary_bonus",
    "card_txns_per_client",
    "processing_cost",
    "loan_portfolio",
]


def build_marts(spark: SparkSession, base_dir: str, clean_dir: str, marts_dir: str) -> DataFrame:
    """Clean the base tables under ``base_dir``, then rebuild every mart.

    Cleaned client and transaction tables are written to ``clean_dir`` first;
    the marts read them back. So are the postings and transaction ids counted per
    account and bank, which three marts need. The banking KPI reads the stored month-end mart.
    Each mart is replaced in full. Returns (mart_name, row_count).
    """
    base = {n: read_table(spark, base_dir, n) for n in BASE_TABLES}
    cleaned = cleaning.clean_tables(base)
    client = materialize(cleaned["bank_client"], f"{clean_dir}/bank_client.parquet")
    txns = materialize(cleaned["bank_txn"], f"{clean_dir}/bank_txn.parquet")
    repeated = materialize(shared_ids.repeated_ids(txns), f"{clean_dir}/repeated_ids")
    per_bank = materialize(shared_ids.account_banks(txns, repeated), f"{clean_dir}/account_banks")
    counted = per_bank, shared_ids.shared_ids(repeated)
    account = base["bank_account"]

    def store(name: str, df: DataFrame) -> DataFrame:
        return materialize(df, f"{marts_dir}/{name}")

    stored = {}
    stored["district_demographics"] = store(
        "district_demographics", demographics.district_demographics(client, base["bank_district"])
    )
    stored["month_end_balances"] = store("month_end_balances", balances.month_end_balances(txns))
    stored["banking_kpi"] = store(
        "banking_kpi", balances.banking_kpi(txns, stored["month_end_balances"], account, counted)
    )
    stored["account_usage"] = store("account_usage", accounts.account_usage(txns, account))
    stored["salary_bonus"] = store("salary_bonus", accounts.salary_bonus(txns, account))
    stored["card_txns_per_client"] = store(
        "card_txns_per_client",
        cards.card_txns_per_client(txns, base["bank_disposition"], base["bank_card"], client, counted),
    )
    stored["processing_cost"] = store("processing_cost", costs.processing_cost(txns))
    stored["loan_portfolio"] = store("loan_portfolio", loans.loan_portfolio(base["bank_loan"], txns, account, per_bank))
    return reduce(
        DataFrame.unionByName,
        [
            stored[n].agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(n).alias("mart_name"), "row_count"
            )
            for n in MART_NAMES
        ],
    )


def kpi_marts_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the eight marts from the base tables in ``tables_dir``."""
    out = tables_out_dir(spark, tables_dir, "build")
    return build_marts(spark, tables_dir, f"{out}/clean", f"{out}/marts")


def end_to_end_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up landed files, rebuild base tables, clean, and rebuild every mart.

    The registry of loaded files is kept under the refresh folder and compared with
    all landed lines, so a second refresh loads only files that are new.
    Base tables are the given tables plus every good landed row, appended and
    never merged. The per-table row counts after the catch-up are stored as a
    load report beside the marts.
    """
    return _refresh(spark, tables_dir, tables_out_dir(spark, tables_dir, "refresh"))


def _refresh(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    landed, state = f"{root}/landed", f"{root}/landing_state"
    ingest.backfill(spark, read_table(spark, tables_dir, "landing_lines"), landed, state, pick="first")
    extended = {}
    for name in BASE_TABLES:
        given = read_table(spark, tables_dir, name)
        extended[name] = materialize(given.unionByName(read_table(spark, landed, name)), f"{root}/base/{name}.parquet")
    materialize(profiling.row_counts(extended), f"{root}/load_report")
    return build_marts(spark, f"{root}/base", f"{root}/clean", f"{root}/marts")


def mart_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mart, how many published rows change once the landed files are loaded.

    Builds both versions in folders of its own, so published marts stay as they are.
    The withdrawn and added rows of each mart are stored beside them, under ``changes``.
    """
    root = tables_out_dir(spark, tables_dir, "restatement")
    build_marts(spark, tables_dir, f"{root}/old/clean", f"{root}/old/marts")
    _refresh(spark, tables_dir, f"{root}/new")
    lines = []
    for name in MART_NAMES:
        old, new = (spark.read.parquet(f"{root}/{version}/marts/{name}") for version in ("old", "new"))
        changes = materialize(restatements.changed_rows(old, new), f"{root}/changes/{name}")
        lines.append(restatements.restatement(name, old, new, changes))
    return reduce(DataFrame.unionByName, lines)


# Reference SQL (DuckDB, over the base tables as views): the row count of each mart.
KPI_MARTS_BUILD_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS mart_name, count(*) AS row_count FROM ({sql})"
    for name, sql in [
        ("district_demographics", demographics.DISTRICT_DEMOGRAPHICS_SQL),
        ("month_end_balances", balances.MONTH_END_BALANCES_SQL),
        ("banking_kpi", balances.BANKING_KPI_SQL),
        ("account_usage", accounts.ACCOUNT_USAGE_SQL),
        ("salary_bonus", accounts.SALARY_BONUS_SQL),
        ("card_txns_per_client", cards.CARD_TXNS_PER_CLIENT_SQL),
        ("processing_cost", costs.PROCESSING_COST_SQL),
        ("loan_portfolio", loans.LOAN_PORTFOLIO_SQL),
    ]
)

