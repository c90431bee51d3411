"""Where jobs keep what they write, and how a derived table is replaced.

Locations come from the session, never from a machine-local default:

* marts and rebuilt tables go under ``ledgerworks.warehouse.dir`` if set, else
  under ``spark.sql.warehouse.dir`` (shared storage on a cluster);
* stream checkpoints and intermediate tables go under ``spark.checkpoint.dir``.

Each input directory gets its own subfolder (a digest of its path), so jobs run
over different inputs never overwrite each other's marts.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _digest(text: str) -> str:
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def warehouse_dir(spark: SparkSession) -> str:
    own = spark.conf.get("ledgerworks.warehouse.dir", None)
    return (own or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Where that is unset, a session on a single machine gets a new temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[[^,]*(,[^,]*)?\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        path = tempfile.mkdtemp(prefix="ledgerworks-checkpoints-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def marts_dir(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the marts built from one input directory."""
    return f"{warehouse_dir(spark)}/ledgerworks/{_digest(tables_dir)}/marts"


def tables_out_dir(spark: SparkSession, tables_dir: str, stage: str) -> str:
    """Folder of the tables a job rebuilds from one input directory (``clean``, ``base``...)."""
    return f"{warehouse_dir(spark)}/ledgerworks/{_digest(tables_dir)}/{stage}"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint dir for one run's streams and scratch tables."""
    return f"{checkpoint_dir(spark)}/ledgerworks/{purpose}-{uuid.uuid4().hex[:12]}"


def normalize_path(path: str) -> str:
    """Compare local paths with and without a ``file:`` scheme alike."""
    p = path.rstrip("/")
    if p.startswith("file:"):
        p = "/" + p[len("file:"):].lstrip("/")
    return p


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Create or replace the table at ``path`` from ``df`` and return it, read back.

    Refuses when ``df`` reads the target itself: overwriting deletes the input
    files before the plan has read them. Tables are packed with Zstandard, as they are
    written once and read by several jobs.
    """
    target = normalize_path(path)
    for f in df.inputFiles():
        source = normalize_path(f)
        if source == target or source.startswith(target + "/"):
            raise ValueError(f"refusing to overwrite {path}: the plan reads it")
    df.write.mode("overwrite").option("compression", "zstd").parquet(target)
    return df.sparkSession.read.parquet(target)
