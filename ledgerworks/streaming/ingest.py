"""Landing ingestion: one file stream per base table, plus a catch-up backfill.

Each table's stream reads the landing lines of its prefix. A path is loaded
once: the first version seen of a path is conformed and appended (good rows
to the base table, bad lines to the quarantine), and the path goes into the
stream's registry of loaded paths. A later rewrite under the same path is
ignored; a copy under a new name is a new path and loads again.

The registry lives beside the stream's checkpoint. The backfill reads it too:
it loads the latest version of every path not yet loaded, then stops, and a
second run finds nothing left to load.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.schemas import BASE_TABLES, Table
from ledgerworks.sources.landing import bad_lines, conform_lines, good_rows, under_prefix
from ledgerworks.sources.loader import QUARANTINE
from ledgerworks.sources.tables import table_path
from ledgerworks.streaming.batches import STREAM_PREFIX, read_batches, run_until_caught_up, stream_batch_key, write_batch

REGISTRY_SCHEMA = "file_path STRING, arrived_at TIMESTAMP_NTZ"


def registry_path(state_dir: str, table: str) -> str:
    return f"{state_dir.rstrip('/')}/{table}/loaded_paths"


def checkpoint_path(state_dir: str, table: str) -> str:
    return f"{state_dir.rstrip('/')}/{table}/checkpoint"


def new_versions(lines: DataFrame, registry: str, batch_key: str, pick: str = "first") -> DataFrame:
    """The file versions (file_path, arrived_at) in ``lines`` that this batch should load.

    These are one version of each path that the registry does not hold yet, and
    for a stream also versions that its earlier batches began: a file's lines
    may reach it in several batches. The batch's own entries are ignored, so
    replaying a batch gives the same result.
    """
    spark = lines.sparkSession
    loaded = read_batches(spark, registry, REGISTRY_SCHEMA, exclude=batch_key).select("file_path").distinct()
    versions = lines.select("file_path", "arrived_at").distinct()
    chooser = F.min if pick == "first" else F.max
    chosen = versions.join(loaded, "file_path", "left_anti").groupBy("file_path").agg(chooser("arrived_at").alias("arrived_at"))
    if not batch_key.startswith(STREAM_PREFIX):
        return chosen
    begun = read_batches(spark, registry, REGISTRY_SCHEMA, exclude=batch_key, prefix=STREAM_PREFIX)
    return chosen.unionByName(versions.join(begun, ["file_path", "arrived_at"], "left_semi"))


def quarantine_path(out_dir: str, table: str) -> str:
    return f"{out_dir}/{QUARANTINE}/table_name={table}"


def write_loaded_batch(conformed: DataFrame, table: Table, out_dir: str, batch_key: str) -> None:
    """Add good lines to the base table and the others to the quarantine, in a folder of this batch.

    Rows keep the path of their file, so that a corrected file can replace them.

    The parsed lines are kept (memory, then disk) for both writes. That also keeps Spark
    from moving the test for errors below the parser, which would parse a line once per field.
    """
    conformed = conformed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(good_rows(conformed, table, ["file_path"]), table_path(out_dir, table.name), batch_key)
        write_batch(bad_lines(conformed, table.name).drop("table_name"), quarantine_path(out_dir, table.name), batch_key)
    finally:
        conformed.unpersist()


def load_new_paths(
    lines: DataFrame, table: Table, out_dir: str, state_dir: str, batch_key: str, pick: str = "first"
) -> None:
    """Load the paths in ``lines`` that are new to the registry.

    ``pick`` chooses which version of a new path loads: ``first`` (a stream
    sees versions in arrival order) or ``latest`` (a backfill loads the files as
    they are now).
    """
    chosen = new_versions(lines, registry_path(state_dir, table.name), batch_key, pick)
    accepted = lines.join(chosen, ["file_path", "arrived_at"], "left_semi")
    write_loaded_batch(conform_lines(accepted, table, ["file_path", "line_no", "line"]), table, out_dir, batch_key)
    run = F.lit(batch_key.rpartition("-")[2])
    write_batch(chosen.withColumn("run", run), registry_path(state_dir, table.name), batch_key)


def start_table_stream(
    lines_stream: DataFrame,
    table: Table,
    out_dir: str,
    state_dir: str,
    until: dt.datetime | None = None,
):
    """Start the ingestion stream of one table over a stream of landing lines."""
    own = under_prefix(lines_stream, table.landing_prefix)
    if until is not None:
        own = own.where(F.col("arrived_at") < F.lit(until.isoformat(sep=" ")).cast("timestamp_ntz"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_new_paths(batch, table, out_dir, state_dir, stream_batch_key(batch_id), pick="first")

    return run_until_caught_up(own, checkpoint_path(state_dir, table.name), handle)


def ingest_streams(
    spark: SparkSession,
    lines_stream: DataFrame,
    out_dir: str,
    state_dir: str,
    until: dt.datetime | None = None,
) -> None:
    """Run the eight independent table streams until they have caught up."""
    running = [start_table_stream(lines_stream, t, out_dir, state_dir, until) for t in BASE_TABLES.values()]
    for q in running:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream failed: {q.exception()}")


def backfill(spark: SparkSession, lines: DataFrame, out_dir: str, state_dir: str, pick: str = "latest") -> None:
    """Load every landed path that is not loaded yet, by default in its latest version.

    Runs one batch per table against the streams' registries and stops. Runs are
    numbered by the registry, so one that died before it registered its files is
    replaced by the next, and a rerun finds every path registered.
    """
    for table in BASE_TABLES.values():
        own = under_prefix(lines, table.landing_prefix)
        registry = registry_path(state_dir, table.name)
        done = read_batches(spark, registry, f"{REGISTRY_SCHEMA}, run STRING", prefix="backfill-")
        number = done.agg(F.coalesce(F.max("run"), F.lit("0"))).first()[0]
        load_new_paths(own, table, out_dir, state_dir, f"backfill-{int(number) + 1:06d}", pick)
