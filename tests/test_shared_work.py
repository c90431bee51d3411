"""Work that several outputs need is done once. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from ledgerworks.functions.exact import wide_sum
from ledgerworks.operators import balances, shared_ids
from ledgerworks.schemas import TRANSACTIONS


def test_transactions_are_shuffled_once_to_find_ids_of_several_accounts(spark):
    day = dt.date(2021, 5, 3)
    held = [(1, 1, "A"), (1, 1, "A"), (2, 1, "A"), (2, 2, "A"), (2, 2, "A"), (3, 1, None), (3, 2, None), (3, 2, "A"), (None, 1, "A"), (4, None, "A")]
    rows = [(i, a, day, "Credit", None, 1, 1.0, None, bank, None) for i, a, bank in held]
    txns = spark.createDataFrame(rows, TRANSACTIONS.struct)
    per_bank, shared = shared_ids.count_by_owner(txns)
    assert Counter((r.account_id, r.bank, r._n, r.single_ids) for r in per_bank.collect()) == Counter(
        [(1, "A", 4, 1), (2, "A", 3, 1), (1, None, 1, 0), (2, None, 1, 0)]
    )
    assert Counter(map(tuple, shared.collect())) == Counter([(2, "A", 1), (2, "A", 2), (3, None, 1), (3, None, 2)])
    plan = shared_ids.repeated_ids(txns)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_month_ends_shuffle_the_latest_days_once(spark):
    plan = balances.month_end_balances(spark.createDataFrame([], TRANSACTIONS.struct).union(
        spark.createDataFrame([(1, 1, dt.date(2021, 5, 3), "Credit", None, 1, 1.0, None, None, None)], TRANSACTIONS.struct)
    ))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2


def test_wide_sum_passes_64_bits(spark):
    values = [2**63 - 1, 2**63 - 1, -5, None, -(2**62)]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    total = sum(v for v in values if v is not None)
    assert rows.agg(wide_sum(rows.v)).first()[0] == total
    assert rows.where("v is null").agg(wide_sum(rows.v)).first()[0] is None
