"""Batch loading of landed files into typed base tables, with a quarantine.

Good lines are appended to the base table of their prefix; lines that fail
the declared schema go, with their path, line number, text and failed
fields, to one quarantine table partitioned by target table. Nothing is
deduplicated: a file re-sent under a new name loads twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions.sql_text import latest_lines_sql, load_counts_sql
from ledgerworks.schemas import BASE_TABLES
from ledgerworks.sources.landing import (
    bad_lines,
    conform_split,
    good_rows,
    latest_versions,
    split_landing,
    under_landing,
)

QUARANTINE = "_quarantine"


def write_loaded(conformed: dict[str, DataFrame], out_dir: str, mode: str = "overwrite") -> None:
    """Write the good rows of each table and the quarantined lines under ``out_dir``."""
    for name, df in conformed.items():
        good_rows(df, BASE_TABLES[name]).write.mode(mode).parquet(f"{out_dir}/{name}.parquet")
    bad = reduce(DataFrame.unionByName, [bad_lines(df, name) for name, df in conformed.items()])
    bad.write.mode(mode).partitionBy("table_name").parquet(f"{out_dir}/{QUARANTINE}")


def load_lines(lines: DataFrame, out_dir: str, mode: str = "overwrite") -> None:
    """Load landed lines into the eight base tables and the quarantine.

    The lines are scanned, version-picked and parsed once; the parsed lines
    are kept (memory, then disk) while the nine outputs are written, and a lost
    block is recomputed from the landed lines.
    """
    split = split_landing(latest_versions(under_landing(lines))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_loaded({name: conform_split(split, spec) for name, spec in BASE_TABLES.items()}, out_dir, mode)
    finally:
        split.unpersist()


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def load_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows now in each of the eight tables and in their quarantine, zeros included."""
    loaded = reduce(
        DataFrame.unionByName,
        [
            _read_or_empty(spark, f"{out_dir}/{n}.parquet", BASE_TABLES[n].struct)
            .agg(F.count(F.lit(1)).alias("loaded_rows"))
            .select(F.lit(n).alias("table_name"), "loaded_rows")
            for n in BASE_TABLES
        ],
    )
    quarantine_path = f"{out_dir}/{QUARANTINE}"
    quarantined = (
        _read_or_empty(spark, quarantine_path, "line STRING, table_name STRING")
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("quarantined_rows"))
    )
    return loaded.join(quarantined, "table_name", "left").select(
        "table_name",
        F.col("loaded_rows").cast("bigint"),
        F.coalesce(F.col("quarantined_rows"), F.lit(0)).cast("bigint").alias("quarantined_rows"),
    )


def batch_load(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Load the files now present (latest version of each path) into ``out_dir``
    and return per-table counts of loaded and quarantined lines."""
    load_lines(lines, out_dir)
    return load_counts(spark, out_dir)


# Reference SQL (DuckDB, over landing_lines as a view): lines loaded and quarantined per table.
LANDING_BATCH_LOAD_SQL = load_counts_sql(BASE_TABLES.values(), latest_lines_sql)

