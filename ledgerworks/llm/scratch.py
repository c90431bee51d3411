"""Intermediate results in storage that all executors share.

The folder is the one the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerworks.plans.storage import checkpoint_dir


def shared_dir(spark: SparkSession) -> str:
    """The shared folder, also set as the place of ``checkpoint()``."""
    path = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_dir(spark: SparkSession, purpose: str) -> str:
    """A path below the shared folder that nothing else uses."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, stored once, so that later steps neither repeat the work nor depend on an executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
