"""Stored tables: one Parquet dataset per table under a root directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgerworks.schemas import BASE_TABLES


# Files older than this, relative to the newest file, are still picked up by a
# stream starting late (the file source ignores older files by default after a week).
MAX_FILE_AGE = "36500d"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a whole stored table. Base tables are read with their declared schema,
    so a column the files lack comes back as NULL instead of failing later."""
    if name in BASE_TABLES:
        spec = BASE_TABLES[name]
        # Tables appended batch by batch carry a partition column; keep only
        # the declared columns.
        return spark.read.schema(spec.struct).parquet(table_path(root, name)).select(*spec.column_names)
    return spark.read.parquet(table_path(root, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_table_stream(spark: SparkSession, root: str, name: str, schema=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a stream of its Parquet files, oldest first.

    A table stored as a directory is streamed as it grows. A table stored as a
    single file is streamed from its parent directory, filtered to that file.
    """
    path = table_path(root, name)
    if schema is None:
        schema = BASE_TABLES[name].struct if name in BASE_TABLES else spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def read_tables(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Read several tables (by default the eight base tables) into a dict by name."""
    return {n: read_table(spark, root, n) for n in (names or BASE_TABLES)}
