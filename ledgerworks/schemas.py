"""Declared schemas of the eight base tables, their keys and landing prefixes.

Columns are listed in load order: landed CSV files are read by position, so
the order here is the order of fields in the files, whatever their header says.
Keys are declared but not enforced; the audits in
:mod:`ledgerworks.operators.audits` report how far the data strays from them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str  # "bigint", "double", "date" or "string"
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    primary_key: str | None
    landing_prefix: str

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, _SPARK_TYPES[c.dtype], True) for c in self.columns])

    @property
    def text_struct(self) -> T.StructType:
        """The same columns, all read as text, for parsing before conforming."""
        return T.StructType([T.StructField(c.name, T.StringType(), True) for c in self.columns])

    @property
    def key_column(self) -> str:
        """The first column: the primary key, or the id that stands in for one."""
        return self.columns[0].name


_SPARK_TYPES = {
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "string": T.StringType(),
}


def _c(name: str, dtype: str, max_length: int | None = None) -> Column:
    return Column(name, dtype, max_length)


DISTRICT = Table(
    "bank_district",
    (
        _c("district_code", "bigint"),
        _c("district_name", "string", 100),
        _c("region", "string", 100),
        _c("inhabitants", "bigint"),
        _c("municipalities_under_500", "bigint"),
        _c("municipalities_500_1999", "bigint"),
        _c("municipalities_2000_9999", "bigint"),
        _c("municipalities_over_10000", "bigint"),
        _c("cities", "bigint"),
        _c("urban_ratio", "double"),
        _c("average_salary", "bigint"),
        _c("entrepreneurs_per_1000", "bigint"),
        _c("crimes_2017", "bigint"),
        _c("crimes_2018", "bigint"),
    ),
    "district_code",
    "landing/district/",
)

ACCOUNT = Table(
    "bank_account",
    (
        _c("account_id", "bigint"),
        _c("district_id", "bigint"),
        _c("frequency", "string", 40),
        _c("date", "date"),
        _c("account_type", "string", 40),
        _c("card_assigned", "string", 20),
    ),
    "account_id",
    "landing/Account/",
)

PAYMENT_ORDER = Table(
    "bank_payment_order",
    (
        _c("order_id", "bigint"),
        _c("account_id", "bigint"),
        _c("bank_to", "string", 45),
        _c("account_to", "bigint"),
        _c("amount", "double"),
    ),
    "order_id",
    "landing/order/",
)

LOAN = Table(
    "bank_loan",
    (
        _c("loan_id", "bigint"),
        _c("account_id", "bigint"),
        _c("date", "date"),
        _c("amount", "bigint"),
        _c("duration", "bigint"),
        _c("payments", "bigint"),
        _c("status", "string", 35),
    ),
    None,
    "landing/loan/",
)

TRANSACTIONS = Table(
    "bank_txn",
    (
        _c("trans_id", "bigint"),
        _c("account_id", "bigint"),
        _c("date", "date"),
        _c("type", "string", 30),
        _c("operation", "string", 40),
        _c("amount", "bigint"),
        _c("balance", "double"),
        _c("purpose", "string", 40),
        _c("bank", "string", 45),
        _c("account", "bigint"),
    ),
    None,
    "landing/trnx/",
)

CLIENT = Table(
    "bank_client",
    (
        _c("client_id", "bigint"),
        _c("sex", "string", 10),
        _c("birth_date", "date"),
        _c("district_id", "bigint"),
    ),
    "client_id",
    "landing/client/",
)

DISPOSITION = Table(
    "bank_disposition",
    (
        _c("disp_id", "bigint"),
        _c("client_id", "bigint"),
        _c("account_id", "bigint"),
        _c("type", "string", 15),
    ),
    "disp_id",
    "landing/disp/",
)

CARD = Table(
    "bank_card",
    (
        _c("card_id", "bigint"),
        _c("disp_id", "bigint"),
        _c("type", "string", 10),
        _c("issued", "date"),
    ),
    "card_id",
    "landing/card/",
)

# All eight base tables, in the order the load report lists them.
BASE_TABLES: dict[str, Table] = {
    t.name: t for t in (DISTRICT, ACCOUNT, CLIENT, DISPOSITION, CARD, LOAN, PAYMENT_ORDER, TRANSACTIONS)
}

# Tables whose declared primary key the key audit checks, plus the transaction
# id that the reports treat as unique although nothing declares it.
PRIMARY_KEYS: list[tuple[str, str]] = [
    ("bank_district", "district_code"),
    ("bank_account", "account_id"),
    ("bank_payment_order", "order_id"),
    ("bank_client", "client_id"),
    ("bank_disposition", "disp_id"),
    ("bank_card", "card_id"),
    ("bank_txn", "trans_id"),
]

# The eight declared foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("bank_account", "district_id", "bank_district", "district_code"),
    ("bank_client", "district_id", "bank_district", "district_code"),
    ("bank_payment_order", "account_id", "bank_account", "account_id"),
    ("bank_loan", "account_id", "bank_account", "account_id"),
    ("bank_txn", "account_id", "bank_account", "account_id"),
    ("bank_disposition", "account_id", "bank_account", "account_id"),
    ("bank_disposition", "client_id", "bank_client", "client_id"),
    ("bank_card", "disp_id", "bank_disposition", "disp_id"),
]

# Landing prefixes and the base table each one feeds.
LANDING_PREFIXES: dict[str, str] = {t.landing_prefix: t.name for t in BASE_TABLES.values()}


def table(name: str) -> Table:
    return BASE_TABLES[name]
