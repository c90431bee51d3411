"""Changes between two versions of a table, and of all marts. Rows of the first test are made up."""

from __future__ import annotations

from collections import Counter

from ledgerworks.operators import restatements
from ledgerworks.plans import marts
from ledgerworks.plans.storage import tables_out_dir
from tests.conftest import data_dir


def test_equal_rows_cancel_out(spark):
    schema = "bank string, n long, x double, y double"
    kept = [("a", 1, 1e9, None), ("a", 1, 1e9, None), (None, None, None, None)]
    old = kept + [("b", 1, 1e9, 2.0), ("b", 1, 5.0, 2.0), ("c", 1, 1.0, None), ("d", 1, 0.0, 0.0), ("a", 1, 1e9, None)]
    new = kept + [("b", 1, 1e9 + 0.5, 2.0), ("b", 1, 5.1, 2.0), ("c", 1, 1.0, 1.0), ("e", 1, 0.0, 0.0), ("e", 1, 0.0, 0.0)]
    versions = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    changes = restatements.changed_rows(*versions)
    assert Counter(map(tuple, changes.collect())) == Counter([
        ("a", 1, 1e9, None, "withdrawn"),  # three copies became two
        ("b", 1, 5.0, 2.0, "withdrawn"), ("b", 1, 5.1, 2.0, "added"),
        ("c", 1, 1.0, None, "withdrawn"), ("c", 1, 1.0, 1.0, "added"),
        ("d", 1, 0.0, 0.0, "withdrawn"), ("e", 1, 0.0, 0.0, "added"), ("e", 1, 0.0, 0.0, "added"),
    ])
    assert tuple(restatements.restatement("m", *versions, changes).first()) == ("m", 8, 8, 4, 4, 4)


def test_restated_marts_equal_a_plain_comparison(spark):
    tables = data_dir("sf0.001")
    got = {r.mart_name: r for r in marts.mart_restatements(spark, tables).collect()}
    root = tables_out_dir(spark, tables, "restatement")
    assert list(got) == marts.MART_NAMES
    for name, r in got.items():
        old, new = (Counter(map(tuple, spark.read.parquet(f"{root}/{v}/marts/{name}").collect())) for v in ("old", "new"))
        same = (old & new).total()
        assert tuple(r)[1:] == (old.total(), new.total(), same, old.total() - same, new.total() - same)
    assert got["processing_cost"].withdrawn_rows == 0 < got["processing_cost"].added_rows
