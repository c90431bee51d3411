"""The streamed card report equals the batch report after every batch and across restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from ledgerworks.operators import cards, cleaning
from ledgerworks.schemas import TRANSACTIONS
from ledgerworks.sources.tables import read_table
from ledgerworks.streaming.card_report import start_card_report_stream
from tests.compare import normalize
from tests.conftest import data_dir


def test_batches_and_restarts(spark):
    tables, root = data_dir("odd"), tempfile.mkdtemp()
    txns = read_table(spark, tables, "bank_txn")
    static = [read_table(spark, tables, n) for n in ("bank_disposition", "bank_card", "bank_client")]
    # Repeated rows and shared ids end up in different batches.
    parts = txns.withColumn("_part", F.pmod(F.xxhash64("trans_id", F.rand(5)), F.lit(3)))
    parts.write.partitionBy("_part").parquet(f"{root}/parts")
    parts = spark.read.schema(TRANSACTIONS.struct.add("_part", "integer")).parquet(f"{root}/parts")
    for number in range(3):
        parts.where(F.col("_part") == number).drop("_part").coalesce(2).write.mode("append").parquet(f"{root}/in")
        stream = spark.readStream.schema(TRANSACTIONS.struct).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
        query = start_card_report_stream(stream, *static, f"{root}/report", f"{root}/checkpoint")
        query.awaitTermination()
        assert query.exception() is None
        received = cleaning.clean_transactions(parts.where(F.col("_part") <= number).drop("_part"))
        got = normalize(tuple(r) for r in spark.read.parquet(f"{root}/report").collect())
        assert got == normalize(tuple(r) for r in cards.card_txns_per_client(received, *static).collect())
