"""Landing CSV files read straight from a landing root (a bucket or any
Hadoop-compatible folder), in batch or as file streams.

``root`` holds one folder per table prefix (``landing/trnx/`` and so on, or the
prefixes without ``landing/`` when ``root`` is the landing folder itself).
Files are read as lines with their numbers and conformed as landed lines are: the
header of each file is skipped and fields are taken by position. The file stream's checkpoint remembers loaded paths, so a rerun loads
nothing twice, a new file loads once and a file rewritten under a loaded path
is ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerworks.schemas import BASE_TABLES, Table
from ledgerworks.sources.landing import bad_lines, conform_lines, read_csv_files, split_fields
from ledgerworks.sources.tables import MAX_FILE_AGE, is_directory
from ledgerworks.sources.text_files import number_lines, raw_lines, read_lines
from ledgerworks.streaming.batches import stream_batch_key
from ledgerworks.streaming.ingest import write_loaded_batch

REJECT_SCHEMA = "table_name STRING, file_path STRING, line_no BIGINT, line STRING, error_fields STRING"


def prefix_path(root: str, table: Table) -> str:
    """Folder of a table's files: ``root/landing/<prefix>``, or ``root/<prefix>``
    when ``root`` is itself the ``landing`` folder."""
    base = root.rstrip("/")
    prefix = table.landing_prefix.rstrip("/")
    if base.rsplit("/", 1)[-1] == "landing":
        prefix = prefix.split("/", 1)[1]
    return f"{base}/{prefix}"


def read_raw_export(spark: SparkSession, path: str, names: list[str], sep: str = ";") -> DataFrame:
    """Read raw export files as text: header skipped, fields named by position.

    Card and loan exports use semicolons and double-quoted strings; the
    district export uses commas.
    """
    return split_fields(read_lines(spark, path), names, sep).select(*names)


def load_landing(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Conformed lines of every table whose landing folder exists under ``root``."""
    paths = {name: prefix_path(root, spec) for name, spec in BASE_TABLES.items()}
    return {n: read_csv_files(spark, path, BASE_TABLES[n]) for n, path in paths.items() if is_directory(spark, path)}


def landing_file_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Table, file, line number, text and failed fields of every rejected line of the files under ``root``."""
    rejects = [bad_lines(lines, name) for name, lines in load_landing(spark, root).items()]
    return reduce(DataFrame.unionByName, rejects, spark.createDataFrame([], REJECT_SCHEMA))


def landing_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Table, file, size in bytes and data rows of every landed file under ``root``."""
    parts = []
    for name, spec in BASE_TABLES.items():
        path = prefix_path(root, spec)
        if not is_directory(spark, path):
            continue
        raw = spark.read.option("header", True).schema("_line STRING").option("sep", "\u0001").csv(path)
        parts.append(
            raw.groupBy(
                F.col("_metadata.file_path").alias("file_path"),
                F.col("_metadata.file_size").alias("file_bytes"),
            )
            .agg(F.count(F.lit(1)).cast("bigint").alias("data_rows"))
            .select(F.lit(name).alias("table_name"), "file_path", "file_bytes", "data_rows")
        )
    if not parts:
        return spark.createDataFrame([], "table_name STRING, file_path STRING, file_bytes BIGINT, data_rows BIGINT")
    return reduce(DataFrame.unionByName, parts)


def stream_landing_files(
    spark: SparkSession,
    root: str,
    table: Table,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append each newly landed file of ``table`` to its base table, exactly once.

    Good rows go to ``out_dir/<table>.parquet`` and bad lines to the quarantine,
    each in a folder per micro-batch that a replayed batch overwrites. With
    ``available_now`` the stream loads what is present and stops (a backfill);
    otherwise it keeps running on ``processing_time`` triggers. Both share the
    checkpoint, so they must not run at the same time.
    """
    raw = raw_lines(spark.readStream.option("maxFileAge", MAX_FILE_AGE), prefix_path(root, table))

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = conform_lines(number_lines(batch), table, ["file_path", "line_no", "line"])
        write_loaded_batch(lines, table, out_dir, stream_batch_key(batch_id))

    writer = raw.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def backfill_landing_files(spark: SparkSession, root: str, table: Table, out_dir: str, checkpoint: str) -> None:
    """Load the files that landed while the stream was stopped, then stop."""
    q = stream_landing_files(spark, root, table, out_dir, checkpoint, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"backfill of {table.name} failed: {q.exception()}")
