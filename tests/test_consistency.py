"""Keeping the declared keys: removals reach children, and a second run removes nothing. All rows are made up."""

from __future__ import annotations

import os
import tempfile

from ledgerworks.operators.consistency import parents_first
from ledgerworks.operators.audits import foreign_key_audit, primary_key_audit
from ledgerworks.plans.consistency import consistent_base_tables
from ledgerworks.schemas import BASE_TABLES, PRIMARY_KEYS
from ledgerworks.sources.tables import read_table, read_tables
from tests.conftest import data_dir

ROWS = {
    "bank_district": [(1, "a"), (1, "b")],
    "bank_account": [(1, 1), (1, 1), (2, 9), (3, None), (None, 1)],
    "bank_client": [(1, "Male", None, 1), (1, "Female", None, 1), (2, None, None, 8)],
    "bank_disposition": [(1, 1, 1), (2, 2, 1), (3, 1, 2), (4, None, None), (4, 1, 3)],
    "bank_card": [(1, 1), (2, 2), (3, None)],
    "bank_loan": [(1, 2), (1, 1), (1, 3), (1, 1), (1, 1)],
    "bank_payment_order": [],
    "bank_txn": [(1, 2), (1, 2), (None, None), (1, 3), (1, 1)],
}


def _store(spark, folder):
    for name, rows in ROWS.items():
        struct = BASE_TABLES[name].struct
        full = [(*r, *[None] * (len(struct) - len(r))) for r in rows]
        spark.createDataFrame(full, struct).write.parquet(f"{folder}/{name}.parquet")


def _counts(report):
    return {r.table_name: tuple(r)[1:] for r in report.collect()}


def test_removals_cascade(spark):
    given, out, again = (tempfile.mkdtemp() for _ in range(3))
    _store(spark, given)
    #                        given, copies, orphans, conflicting, kept
    assert _counts(consistent_base_tables(spark, given, out)) == {
        "bank_district": (2, 0, 0, 1, 1),
        "bank_account": (5, 1, 1, 0, 3),
        "bank_client": (3, 0, 1, 1, 1),
        "bank_disposition": (5, 0, 2, 1, 2),
        "bank_card": (3, 0, 1, 0, 2),
        "bank_loan": (5, 2, 1, 0, 2),
        "bank_payment_order": (0, 0, 0, 0, 0),
        "bank_txn": (5, 1, 1, 0, 3),
    }
    loans = read_table(spark, f"{out}/removed", "bank_loan")
    removed = spark.read.parquet(f"{out}/removed/bank_loan.parquet").select("table_name", "reason", "copies", "account_id")
    assert loans.count() == 2
    assert {tuple(r) for r in removed.collect()} == {
        ("bank_loan", "repeated_rows", 2, 1), ("bank_loan", "orphan_rows", 1, 2),
    }
    second = _counts(consistent_base_tables(spark, out, again))
    assert all(c[0] == c[4] and c[1:4] == (0, 0, 0) for c in second.values())


def test_result_passes_the_audits(spark):
    out = tempfile.mkdtemp()
    given = data_dir("odd")
    consistent_base_tables(spark, given, out)
    tables = read_tables(spark, out)
    assert foreign_key_audit(tables).where("orphan_rows > 0").count() == 0
    declared = [(t, k) for t, k in PRIMARY_KEYS if BASE_TABLES[t].primary_key]
    assert primary_key_audit(tables, declared).where("duplicated_keys > 0").count() == 0
    for name in BASE_TABLES:
        before, after = read_table(spark, given, name), read_table(spark, out, name)
        removed = spark.read.parquet(os.path.join(out, "removed", f"{name}.parquet"))
        assert before.count() == after.count() + (removed.groupBy().sum("copies").first()[0] or 0)
        assert after.subtract(before).count() == 0


def test_parents_come_first():
    names = [t.name for t in parents_first()]
    assert sorted(names) == sorted(BASE_TABLES)
    assert names.index("bank_client") < names.index("bank_disposition") < names.index("bank_card")
