"""Rebuilds are safe to repeat, and a table is never overwritten by a plan that reads it."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerworks.plans import cleaning as cleaning_jobs
from ledgerworks.plans import marts
from ledgerworks.plans.storage import materialize
from tests.compare import normalize
from tests.conftest import data_dir


def test_materialize_refuses_to_overwrite_its_own_input(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="mart-"), "t")
    first = materialize(spark.range(5), path)
    with pytest.raises(ValueError):
        materialize(first.where("id > 1"), path)
    assert first.count() == 5


def test_clean_base_tables_twice_gives_the_same_table(spark):
    out = tempfile.mkdtemp(prefix="clean-")
    once = normalize(map(tuple, cleaning_jobs.clean_base_tables(spark, data_dir("odd"), out).collect()))
    twice = normalize(map(tuple, cleaning_jobs.clean_base_tables(spark, data_dir("odd"), out).collect()))
    assert once == twice


def test_end_to_end_refresh_twice_gives_the_same_marts(spark):
    tables = data_dir("sf0.001")
    first = sorted(map(tuple, marts.end_to_end_refresh(spark, tables).collect()))
    second = sorted(map(tuple, marts.end_to_end_refresh(spark, tables).collect()))
    assert first == second
    assert [name for name, _ in first] == sorted(marts.MART_NAMES)
