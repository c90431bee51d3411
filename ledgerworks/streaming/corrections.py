"""Corrected files: the rows of a file's first delivery give way to those of its latest one.

The landing streams load a path once and ignore it when it is delivered again.
This job brings their tables up to date. Stored rows know their file, so only
the batch folders that hold a corrected file are written anew, from a stored
copy of their new content. A run that died is finished by the next one, which
arrives at the same content; versions already applied are noted and left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.plans.storage import materialize, new_run_dir
from ledgerworks.schemas import BASE_TABLES, Table
from ledgerworks.sources.landing import bad_lines, conform_split, good_rows, split_landing, table_of_path, under_landing
from ledgerworks.sources.tables import table_path
from ledgerworks.streaming.batches import exists, read_batches, write_batch
from ledgerworks.streaming.ingest import quarantine_path, registry_path

VERSION = ["file_path", "arrived_at"]
VERSION_SCHEMA = "file_path STRING, arrived_at TIMESTAMP_NTZ"
BAD_LINE_SCHEMA = "file_path STRING, line_no BIGINT, line STRING, error_fields STRING"


def redelivered(lines: DataFrame) -> DataFrame:
    """``file_path``, ``first`` and ``latest`` arrival of every landed path that arrived more than once."""
    return (
        under_landing(lines)
        .groupBy("file_path")
        .agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("latest"))
        .where(F.col("first") < F.col("latest"))
    )


def _replace_files(stored: str, schema: str, homes: DataFrame, new_rows: DataFrame, scratch: str) -> None:
    """Put ``new_rows`` in place of the rows that the table at ``stored`` holds of the same files.

    ``homes`` lists (file_path, _batch): where each corrected file was loaded. Its new
    rows go to the first of these folders; rows of other files there stay.
    """
    spark = homes.sparkSession
    touched = homes.select("_batch").distinct()
    first_home = homes.groupBy("file_path").agg(F.min("_batch").alias("_batch"))
    staying = (
        spark.read.schema(f"{schema}, _batch STRING").parquet(stored)
        .join(touched, "_batch", "left_semi")
        .join(homes.select("file_path").distinct(), "file_path", "left_anti")
    )
    content = materialize(staying.unionByName(new_rows.join(first_home, "file_path")), scratch)
    content.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(stored)
    # Folders that lost all their rows are not part of the content, so they are emptied by name.
    for row in touched.join(content.select("_batch").distinct(), "_batch", "left_anti").collect():
        write_batch(spark.createDataFrame([], schema), stored, row["_batch"])


def _correct_table(table: Table, versions: DataFrame, latest: DataFrame, out_dir: str, state_dir: str, run: str) -> None:
    """Apply the ``versions`` of one table that are not applied yet; ``latest`` holds their conformed lines."""
    spark = versions.sparkSession
    registry, log = registry_path(state_dir, table.name), f"{state_dir.rstrip('/')}/{table.name}/corrections"
    if not exists(spark, registry):
        return
    applied = read_batches(spark, log, VERSION_SCHEMA)
    due = versions.select("file_path", F.col("latest").alias("arrived_at")).join(applied, VERSION, "left_anti")
    loaded = spark.read.schema(f"{VERSION_SCHEMA}, _batch STRING").parquet(registry).select("file_path", "_batch")
    homes = materialize(loaded.distinct().join(due, "file_path"), f"{run}/{table.name}/homes")
    if homes.isEmpty():
        return
    latest = latest.join(homes.select("file_path").distinct(), "file_path", "left_semi")
    columns = ", ".join(f"{c.name} {c.dtype}" for c in table.columns)
    places = homes.select("file_path", "_batch")
    _replace_files(
        table_path(out_dir, table.name), f"{columns}, file_path STRING", places,
        good_rows(latest, table, ["file_path"]), f"{run}/{table.name}/good",
    )
    _replace_files(
        quarantine_path(out_dir, table.name), BAD_LINE_SCHEMA, places,
        bad_lines(latest, table.name).drop("table_name"), f"{run}/{table.name}/bad",
    )
    write_batch(homes.select(*VERSION).distinct(), log, run.rpartition("/")[2])


def apply_corrections(spark: SparkSession, lines: DataFrame, out_dir: str, state_dir: str) -> DataFrame:
    """Bring the tables that the landing streams keep in ``out_dir`` to the latest version of each loaded path.

    Returns a row per path that arrived more than once: its table, good lines of the
    first version (``removed_rows``), good and bad lines of the latest one
    (``added_rows``, ``quarantined_rows``). Paths not loaded yet are left to the streams.
    """
    run = new_run_dir(spark, "corrections")
    versions = materialize(redelivered(lines), f"{run}/versions")
    ends = versions.select("file_path", F.explode(F.array("first", "latest")).alias("arrived_at"))
    split = split_landing(lines.join(ends, VERSION, "left_semi")).join(versions.select("file_path", "latest"), "file_path")
    split = materialize(split, f"{run}/lines")
    counts = None
    for table in BASE_TABLES.values():
        conformed = conform_split(split, table, ["file_path", "arrived_at", "line_no", "line", "latest"])
        latest = conformed.where(F.col("arrived_at") == F.col("latest"))
        _correct_table(table, versions.where(table_of_path(F.col("file_path")) == table.name), latest, out_dir, state_dir, run)
        is_latest, good = F.col("arrived_at") == F.col("latest"), F.col("error_fields").isNull()
        counted = conformed.groupBy("file_path").agg(
            F.count_if(~is_latest & good).alias("removed_rows"),
            F.count_if(is_latest & good).alias("added_rows"),
            F.count_if(is_latest & ~good).alias("quarantined_rows"),
        )
        counts = counted if counts is None else counts.unionByName(counted)
    measures = ["removed_rows", "added_rows", "quarantined_rows"]
    return versions.join(counts, "file_path", "left").select(
        "file_path",
        table_of_path(F.col("file_path")).alias("table_name"),
        *(F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in measures),
    )
