"""Enforcing the declared keys of the base tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerworks.operators import consistency
from ledgerworks.plans.storage import materialize, new_run_dir, tables_out_dir
from ledgerworks.sources.tables import read_table, table_path


def consistent_base_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write base tables that keep their keys, and beside them the rows that break them; count both.

    The tables go to ``out_dir``, removed rows to tables of the same names under
    ``out_dir/removed``. Each table's rows are judged once and stored, then written
    from there, so a parent's verdicts are fixed before its children are judged.
    """
    out = out_dir or tables_out_dir(spark, tables_dir, "consistent")
    run = new_run_dir(spark, "consistency")
    judged = {}
    for table in consistency.parents_first():
        verdicts = consistency.judge_rows(
            read_table(spark, tables_dir, table.name), table, lambda name: read_table(spark, out, name)
        )
        judged[table.name] = materialize(verdicts, table_path(run, table.name))
        materialize(consistency.kept_rows(judged[table.name], table), table_path(out, table.name))
        materialize(consistency.removed_rows(judged[table.name], table), table_path(f"{out}/removed", table.name))
    return consistency.consistency_counts(judged)
