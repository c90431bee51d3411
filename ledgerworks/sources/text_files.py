"""Lines of text files with their numbers, read in parallel however large a file is.

Spark cuts a large file into blocks that different tasks read, so no task knows
how many lines lie before its block. The lines are stored once in the order
they were read; counting them per block then gives every line its number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerworks.plans.storage import new_run_dir

BLOCK = ["file_path", "block_start"]


def raw_lines(reader, path: str) -> DataFrame:
    """Lines of the files at ``path`` and where they come from; ``reader`` is that of a session or of its streams."""
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )


def number_lines(raw: DataFrame) -> DataFrame:
    """Lines of :func:`raw_lines` with ``line_no``, counted from 1 in each file.

    The numbers are derived from a stored copy: a second read could cut the files
    elsewhere. The list of blocks has one row per block, not per line.
    """
    spark = raw.sparkSession
    stored = f"{new_run_dir(spark, 'lines')}/lines"
    # Increases by one from line to line within a block, as one task reads a block from start to end.
    raw.withColumn("position", F.monotonically_increasing_id()).write.parquet(stored)
    lines = spark.read.schema(
        "file_path STRING, arrived_at TIMESTAMP_NTZ, block_start BIGINT, line STRING, position BIGINT"
    ).parquet(stored)
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy(*BLOCK)
        .agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
        .select(*BLOCK, "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    return lines.join(blocks, BLOCK).select(
        "file_path", "arrived_at", (F.col("before") + F.col("position") - F.col("first") + 1).alias("line_no"), "line"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_path``, ``arrived_at``, ``line_no`` and ``line`` of every line of the files at ``path``."""
    return number_lines(raw_lines(spark.read, path))
