"""Helpers for batch-keyed, replay-safe writes from ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def batch_path(table_path: str, batch_key: str) -> str:
    return f"{table_path.rstrip('/')}/_batch={batch_key}"


STREAM_PREFIX = "s"


def stream_batch_key(batch_id: int) -> str:
    """Folder key of a stream's micro-batch (zero-padded so keys sort like ids)."""
    return f"{STREAM_PREFIX}{batch_id:012d}"


def write_batch(df: DataFrame, table_path: str, batch_key: str, partition_by: list[str] | None = None) -> None:
    """Write one batch's rows into its own folder, replacing it if the batch runs again."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(table_path, batch_key))


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_batches(
    spark: SparkSession, table_path: str, schema: str, exclude: str | None = None, prefix: str = ""
) -> DataFrame:
    """Rows written by all batches but ``exclude`` (the batch now running, which
    may be a replay and must not see its own earlier output), or by those whose
    keys start with ``prefix``."""
    if not exists(spark, table_path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(f"{schema}, _batch STRING").parquet(table_path)
    if exclude is not None:
        df = df.where(df["_batch"] != exclude)
    if prefix:
        df = df.where(df["_batch"].startswith(prefix))
    return df.drop("_batch")


def run_until_caught_up(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], name: str | None = None
) -> StreamingQuery:
    """Start ``stream`` with ``handler`` per micro-batch, processing what is available now."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(availableNow=True).start()
