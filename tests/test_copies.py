"""Counting the copies of rows in parts of bounded size. All rows are made up."""

from __future__ import annotations

from ledgerworks.operators import copies


def test_rows_are_compared_in_parts_after_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(copies, "ROWS_AT_ONCE", 2)
    given = [(1, 0.0, "a"), (1, -0.0, "a"), (None, None, None), (None, None, None), (2, 1.5, None), (3, 1.5, "a"), (3, 2.5, "a")]
    counted = copies.count_copies(spark.createDataFrame(given, "k long, x double, s string"), "n")
    found = sorted(counted.collect(), key=str)
    assert sorted(((r.k, r.x, r.s, r.n) for r in found), key=str) == sorted(
        [(1, 0.0, "a", 2), (None, None, None, 2), (2, 1.5, None, 1), (3, 1.5, "a", 1), (3, 2.5, "a", 1)], key=str
    )
    plan = counted._jdf.queryExecution().sparkPlan().toString() + counted._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(k" in plan and ", 4)" in plan
    assert counted._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1
