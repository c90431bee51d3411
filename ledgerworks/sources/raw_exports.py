"""Raw exports turned into landing-ready rows.

Card and loan exports are semicolon-separated with double-quoted strings and
compact ``yyMMdd`` dates of the 1990s; the district export has 16 columns
``A1``..``A16``, of which two are not part of the district table. Each export
is read from the latest version of its files; its data lines become rows of
the matching base table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerworks.functions.sql_text import (
    csv_field_sql,
    csv_fields_sql,
    latest_lines_sql,
    typed_sql,
    whole_number_sql,
)
from ledgerworks.schemas import CARD, DISTRICT, LOAN
from ledgerworks.sources.landing import decimal_number, latest_versions, split_fields, under_prefix, whole_number

# Raw card tiers and the names they carry in the card table (case-sensitive).
CARD_TIERS = {"classic": "Gold", "junior": "Silver", "gold": "Diamond"}

# Years added to raw card issue dates.
CARD_YEARS_SHIFT = 24

# District export columns, in file order, and the district column each becomes
# (None for the two statistics the district table does not keep).
DISTRICT_EXPORT_COLUMNS = {
    "A1": "district_code",
    "A2": "district_name",
    "A3": "region",
    "A4": "inhabitants",
    "A5": "municipalities_under_500",
    "A6": "municipalities_500_1999",
    "A7": "municipalities_2000_9999",
    "A8": "municipalities_over_10000",
    "A9": "cities",
    "A10": "urban_ratio",
    "A11": "average_salary",
    "A12": None,
    "A13": None,
    "A14": "entrepreneurs_per_1000",
    "A15": "crimes_2017",
    "A16": "crimes_2018",
}


def compact_date_19xx(text: Column) -> Column:
    """``yyMMdd`` (optionally followed by a time) as a date in 19yy."""
    return F.try_to_date(F.concat(F.lit("19"), F.substring(text, 1, 6)), "yyyyMMdd")


def _typed(text: Column, dtype: str) -> Column:
    if dtype == "bigint":
        return whole_number(text)
    if dtype == "double":
        return decimal_number(text)
    return text


def prepare_district(lines: DataFrame, prefix: str = "raw/district/") -> DataFrame:
    """Raw 16-column district export to the 14-column district schema, values unchanged."""
    fields = split_fields(latest_versions(under_prefix(lines, prefix)), list(DISTRICT_EXPORT_COLUMNS))
    dtypes = {c.name: c.dtype for c in DISTRICT.columns}
    return fields.select(
        *[
            _typed(F.col(a), dtypes[name]).cast(dtypes[name]).alias(name)
            for a, name in DISTRICT_EXPORT_COLUMNS.items()
            if name is not None
        ]
    )


def recode(value: Column, names: Mapping[str, str]) -> Column:
    """One case-sensitive recoding step; values without a new name pass unchanged."""
    return F.coalesce(*(F.when(value == raw, F.lit(name)) for raw, name in names.items()), value)


def prepare_card(lines: DataFrame, prefix: str = "raw/card/", years: int = CARD_YEARS_SHIFT) -> DataFrame:
    """Raw card export to card rows: tiers recoded, issue dates moved ``years`` on.

    ``add_months`` keeps 29 February when the target year is a leap year and
    gives 28 February otherwise.
    """
    fields = split_fields(latest_versions(under_prefix(lines, prefix)), CARD.column_names, sep=";")
    return fields.select(
        whole_number(F.col("card_id")).alias("card_id"),
        whole_number(F.col("disp_id")).alias("disp_id"),
        recode(F.col("type"), CARD_TIERS).alias("type"),
        F.add_months(compact_date_19xx(F.col("issued")), 12 * years).alias("issued"),
    )


def prepare_loan(
    lines: DataFrame, prefix: str = "raw/loan/", years: int = 0, status_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Raw loan export to the loan schema: dates moved ``years`` on, statuses renamed by ``status_map``.

    By default both stay as they are. Payments written as ``8033.00`` are rounded half away from zero.
    """
    fields = split_fields(latest_versions(under_prefix(lines, prefix)), LOAN.column_names, sep=";")
    return fields.select(
        whole_number(F.col("loan_id")).alias("loan_id"),
        whole_number(F.col("account_id")).alias("account_id"),
        F.add_months(compact_date_19xx(F.col("date")), 12 * years).alias("date"),
        whole_number(F.col("amount")).alias("amount"),
        whole_number(F.col("duration")).alias("duration"),
        whole_number(F.col("payments")).alias("payments"),
        recode(F.col("status"), status_map or {}).alias("status"),
    )


# Reference SQL (DuckDB, over landing_lines as a view).
def _raw_fields_sql(prefix: str, sep: str) -> str:
    return f"(SELECT {csv_fields_sql('line', sep)} AS _f FROM {latest_lines_sql(prefix)})"


def _compact_date_sql(text: str, years: int = 0) -> str:
    day = f"CAST(try_strptime('19' || substr({text}, 1, 6), '%Y%m%d') AS DATE)"
    return f"CAST({day} + INTERVAL {years} YEAR AS DATE)" if years else day


_CARD_TYPE = csv_field_sql("_f", 2)

PREPARE_CARD_SQL = f"""SELECT {whole_number_sql(csv_field_sql('_f', 0))} AS card_id,
       {whole_number_sql(csv_field_sql('_f', 1))} AS disp_id,
       CASE {_CARD_TYPE} WHEN 'classic' THEN 'Gold' WHEN 'junior' THEN 'Silver' WHEN 'gold' THEN 'Diamond'
            ELSE {_CARD_TYPE} END AS type,
       {_compact_date_sql(csv_field_sql('_f', 3), CARD_YEARS_SHIFT)} AS issued
FROM {_raw_fields_sql('raw/card/', ';')}"""

PREPARE_LOAN_SQL = f"""SELECT {whole_number_sql(csv_field_sql('_f', 0))} AS loan_id,
       {whole_number_sql(csv_field_sql('_f', 1))} AS account_id,
       {_compact_date_sql(csv_field_sql('_f', 2))} AS date,
       {whole_number_sql(csv_field_sql('_f', 3))} AS amount,
       {whole_number_sql(csv_field_sql('_f', 4))} AS duration,
       {whole_number_sql(csv_field_sql('_f', 5))} AS payments,
       {csv_field_sql('_f', 6)} AS status
FROM {_raw_fields_sql('raw/loan/', ';')}"""

_DISTRICT_TYPES = {c.name: c.dtype for c in DISTRICT.columns}

PREPARE_DISTRICT_SQL = (
    "SELECT "
    + ", ".join(
        f"{typed_sql(csv_field_sql('_f', i), _DISTRICT_TYPES[name], None)} AS {name}"
        for i, name in enumerate(DISTRICT_EXPORT_COLUMNS.values())
        if name is not None
    )
    + f" FROM {_raw_fields_sql('raw/district/', ',')}"
)

