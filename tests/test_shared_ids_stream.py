"""The streamed banking KPI where accounts share transaction ids, under one bank after the other. Rows are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

from ledgerworks.operators import balances, cleaning
from ledgerworks.schemas import ACCOUNT, TRANSACTIONS
from ledgerworks.streaming import kpi_state
from tests.compare import normalize
from tests.test_streams import _txn_stream, _write_txn


def test_ids_shared_under_two_banks_are_counted_once_in_each(spark):
    root = tempfile.mkdtemp(prefix="shared-ids-")
    opened = dt.date(2014, 1, 1)
    account = spark.createDataFrame([(a, 1, "Monthly", opened, "Salary account", None) for a in (1, 2)], ACCOUNT.struct)
    seen = []
    for day, bank in enumerate(("A", "B", None), 1):
        rows = [(7, a, dt.date(2021, 5, day), "Credit", "Interest Credit", 10, 5.0, None, bank, None) for a in (1, 2)]
        seen += rows
        _write_txn(spark, f"{root}/src", f"batch{day}", rows)
        stream = _txn_stream(spark, f"{root}/src")
        kpi_state.start_banking_kpi_stream(stream, account, f"{root}/kpi", f"{root}/checkpoint").awaitTermination()
    txns = cleaning.clean_transactions(spark.createDataFrame(seen, TRANSACTIONS.struct))
    want = balances.banking_kpi(txns, balances.month_end_balances(txns), account)
    got = spark.read.parquet(f"{root}/kpi").select(*want.columns)
    assert normalize(map(tuple, got.collect())) == normalize(map(tuple, want.collect()))


def test_a_batch_adds_only_ids_that_are_new(spark):
    figures = f"{tempfile.mkdtemp(prefix='figures-')}/f"
    rows = [(i, a, dt.date(2021, 5, 3), "Credit", "Interest Credit", 10, 5.0, None, None, None) for i, a in ((1, 1), (2, 1), (2, 2), (1, 1))]
    for key, given in (("s1", rows[:2]), ("s2", rows), ("s2", rows)):
        kpi_state.add_batch(spark.createDataFrame(given, TRANSACTIONS.struct), figures, key)
    assert sorted((r.trans_id, r.account_id) for r in spark.read.parquet(f"{figures}/ids").collect()) == [(1, 1), (2, 1), (2, 2)]
    assert sorted((r.trans_id, r.account_id) for r in spark.read.parquet(f"{figures}/shared").collect()) == [(2, 1), (2, 2)]
