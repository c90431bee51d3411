"""Profiles used to check loading and cleaning: counts, ranges, years, banks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.functions.dates import in_year, shift_years
from ledgerworks.operators.cleaning import CLEAN_TXN_CTE, SHIFTED_TXN_CTE, imputed_bank


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``row_count`` (repeats and NULL rows included)."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def date_range(df: DataFrame, column: str = "date") -> DataFrame:
    """Earliest and latest non-NULL value of a date column."""
    return df.agg(F.min(column).alias("earliest_date"), F.max(column).alias("latest_date"))


def txn_date_range(raw_txns: DataFrame, shifted_txns: DataFrame) -> DataFrame:
    """Date range before (``raw``) and after (``clean``) the date shift, one row each."""
    return date_range(raw_txns).select(F.lit("raw").alias("stage"), "*").unionByName(
        date_range(shifted_txns).select(F.lit("clean").alias("stage"), "*")
    )


def txns_per_year(txns: DataFrame, missing_bank_only: bool = False) -> DataFrame:
    """Postings per calendar year (NULL dates are one NULL year), in year order."""
    if missing_bank_only:
        txns = txns.where(F.col("bank").isNull())
    return (
        txns.groupBy(F.year("date").cast("bigint").alias("txn_year"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("txn_count"))
        .orderBy(F.col("txn_year").asc_nulls_last())
    )


def missing_bank_per_year(txns: DataFrame) -> DataFrame:
    """Postings with a NULL bank per calendar year; years without any are absent."""
    return (
        txns.where(F.col("bank").isNull())
        .groupBy(F.year("date").cast("bigint").alias("txn_year"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("missing_bank_count"))
    )


def missing_bank_rows(clean_txns: DataFrame, year: int | None = None) -> DataFrame:
    """Cleaned postings that still have no bank, optionally only those of one year."""
    rows = clean_txns.where(F.col("bank").isNull())
    if year is not None:
        rows = rows.where(in_year(F.col("date"), year))
    return rows


def banks_in_year(clean_txns: DataFrame, year: int = 2022) -> DataFrame:
    """Distinct bank values (exact text, NULL included) among one year's postings."""
    return clean_txns.where(in_year(F.col("date"), year)).select("bank").distinct()


def card_issue_years(card: DataFrame) -> DataFrame:
    """Distinct years of card issue, ascending, NULL last."""
    return (
        card.select(F.year("issued").cast("bigint").alias("issue_year"))
        .distinct()
        .orderBy(F.col("issue_year").asc_nulls_last())
    )


def distinct_client_count(client: DataFrame) -> DataFrame:
    """Distinct non-NULL client ids next to the number of client rows."""
    return client.agg(
        F.countDistinct("client_id").cast("bigint").alias("distinct_clients"),
        F.count(F.lit(1)).cast("bigint").alias("client_rows"),
    )


def cleaning_year_audit(raw_txns: DataFrame) -> DataFrame:
    """Per year: postings before and after the date shift, and banks still missing.

    One scan of the raw postings: each row is reduced to (raw year, cleaned
    year, bank still missing after imputation) and counted with a map-side
    partial aggregate. That result has at most a few hundred rows, which are
    then unfolded into one row per year. NULL dates form one NULL year.
    """
    clean_date = shift_years(F.col("date"))
    combos = raw_txns.groupBy(
        F.year("date").alias("raw_year"),
        F.year(clean_date).alias("clean_year"),
        imputed_bank(F.col("bank"), clean_date).isNull().alias("missing"),
    ).agg(F.count(F.lit(1)).alias("n"))
    zero = F.lit(0).cast("bigint")
    n = F.col("n").cast("bigint")
    unfolded = combos.select(
        F.explode(
            F.array(
                F.struct(F.col("raw_year").alias("txn_year"), n.alias("raw_count"),
                         zero.alias("clean_count"), zero.alias("clean_missing_bank")),
                F.struct(F.col("clean_year").alias("txn_year"), zero.alias("raw_count"),
                         n.alias("clean_count"),
                         F.when(F.col("missing"), n).otherwise(zero).alias("clean_missing_bank")),
            )
        ).alias("r")
    ).select("r.*")
    return unfolded.groupBy(F.col("txn_year").cast("bigint").alias("txn_year")).agg(
        F.sum("raw_count").cast("bigint").alias("raw_count"),
        F.sum("clean_count").cast("bigint").alias("clean_count"),
        F.sum("clean_missing_bank").cast("bigint").alias("clean_missing_bank"),
    )

# Reference SQL (DuckDB, over the base tables as views).
TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("bank_district", "bank_account", "bank_client", "bank_disposition", "bank_card",
              "bank_loan", "bank_payment_order", "bank_txn")
)

TXN_DATE_RANGE_SQL = f"""WITH {SHIFTED_TXN_CTE}
SELECT 'raw' AS stage, min(date) AS earliest_date, max(date) AS latest_date FROM bank_txn
UNION ALL
SELECT 'clean', min(date), max(date) FROM shifted_txn"""

TXNS_PER_YEAR_SQL = """SELECT year(date) AS txn_year, count(*) AS txn_count
FROM bank_txn GROUP BY 1 ORDER BY 1 NULLS LAST"""

MISSING_BANK_PER_YEAR_SQL = """SELECT year(date) AS txn_year, count(*) AS missing_bank_count
FROM bank_txn WHERE bank IS NULL GROUP BY 1"""

MISSING_BANK_ROWS_SQL = f"WITH {CLEAN_TXN_CTE} SELECT * FROM clean_txn WHERE bank IS NULL"

BANKS_IN_YEAR_SQL = f"WITH {CLEAN_TXN_CTE} SELECT DISTINCT bank FROM clean_txn WHERE year(date) = 2022"

CARD_ISSUE_YEARS_SQL = "SELECT DISTINCT year(issued) AS issue_year FROM bank_card ORDER BY 1 NULLS LAST"

DISTINCT_CLIENT_COUNT_SQL = """SELECT count(DISTINCT client_id) AS distinct_clients, count(*) AS client_rows
FROM bank_client"""

CLEANING_YEAR_AUDIT_SQL = f"""WITH {CLEAN_TXN_CTE},
raw_y AS (SELECT year(date) AS y, count(*) AS n FROM bank_txn GROUP BY 1),
clean_y AS (SELECT year(date) AS y, count(*) AS n, count(*) FILTER (WHERE bank IS NULL) AS m
            FROM clean_txn GROUP BY 1)
SELECT COALESCE(r.y, c.y) AS txn_year, COALESCE(r.n, 0) AS raw_count,
       COALESCE(c.n, 0) AS clean_count, COALESCE(c.m, 0) AS clean_missing_bank
FROM raw_y r FULL OUTER JOIN clean_y c ON r.y IS NOT DISTINCT FROM c.y"""
