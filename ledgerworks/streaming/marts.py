"""Marts kept current by streams of transactions.

* Cleaned transactions: each posting is cleaned on its own and appended.
* Month-end balances: a posting can only change its own account-month, so a
  batch writes the account's days that it changed, and no others.
* Banking KPI: see :mod:`ledgerworks.streaming.kpi_state`.
* Landed transaction costs: landed files are conformed, cleaned and priced
  line by line as they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerworks.functions import tariff
from ledgerworks.operators import cleaning
from ledgerworks.schemas import TRANSACTIONS
from ledgerworks.sources.landing import bad_lines, conform_lines, under_prefix
from ledgerworks.sources.loader import QUARANTINE
from ledgerworks.streaming.batches import exists, run_until_caught_up, stream_batch_key, write_batch
from ledgerworks.streaming.ingest import new_versions



# Cleaned transactions


def start_clean_stream(txn_stream: DataFrame, out_path: str, checkpoint: str):
    """Append each arriving posting, cleaned row by row, to ``out_path``.

    The Parquet file sink records each batch in its log, so a batch replayed
    after a failure is not appended twice.
    """
    cleaned = cleaning.clean_transactions(txn_stream)
    return (
        cleaned.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# Month-end balances

CREDIT_DAYS_SCHEMA = "account_id BIGINT, date DATE, credits ARRAY<STRUCT<balance: DOUBLE>>"


def start_month_end_stream(txn_stream: DataFrame, mart_path: str, checkpoint: str) -> StreamingQuery:
    """Keep month-end credit balances current as postings arrive in any order.

    Spark's streaming state holds the credits of each account's days. A batch
    writes the days that it changed, whole, and :func:`read_month_end_mart` takes
    the last day of each month in its latest form. So a late posting replaces or
    extends the rows of its account-month, and no earlier posting is read again.
    """
    postings = cleaning.clean_transactions(txn_stream).where("account_id IS NOT NULL AND date IS NOT NULL")
    credit = F.when(F.col("type") == "Credit", F.struct("balance"))
    days = postings.groupBy("account_id", "date").agg(F.collect_list(credit).alias("credits"))

    def store(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, mart_path, stream_batch_key(batch_id))

    writer = days.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def read_month_end_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    """The current month-end balances kept by :func:`start_month_end_stream`."""
    schema = f"{CREDIT_DAYS_SCHEMA}, _batch STRING"
    days = spark.read.schema(schema).parquet(mart_path) if exists(spark, mart_path) else spark.createDataFrame([], schema)
    month = [F.year("date").cast("bigint").alias("txn_year"), F.month("date").cast("bigint").alias("txn_month")]
    last = days.groupBy("account_id", *month).agg(F.max(F.struct("date", "_batch", "credits")).alias("last"))
    return last.select(
        "account_id", "txn_year", "txn_month", F.col("last.date").alias("latest_txn_date"), F.inline("last.credits")
    )


# Landed transaction costs


def start_landed_cost_stream(lines_stream: DataFrame, state_dir: str, out_path: str, checkpoint: str):
    """Conform, clean and price each newly landed transaction file, line by line.

    A path is priced once, in its first version; a copy under a new name is
    priced again. Bad lines go to a quarantine beside the priced rows.
    """
    registry = f"{state_dir.rstrip('/')}/loaded_paths"
    own = under_prefix(lines_stream, TRANSACTIONS.landing_prefix)

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = stream_batch_key(batch_id)
        chosen = new_versions(batch, registry, key)
        accepted = batch.join(chosen, ["file_path", "arrived_at"], "left_semi")
        conformed = conform_lines(accepted, TRANSACTIONS, ["file_path", "line_no", "line"])
        good = cleaning.clean_transactions(conformed.where(F.col("error_fields").isNull()))
        priced = good.select(
            "file_path", "line_no", "trans_id", "type", "operation", "amount",
            tariff.processing_cost(F.col("type"), F.col("amount"), F.col("operation")).alias("processing_cost"),
        )
        write_batch(priced, out_path, key)
        write_batch(bad_lines(conformed, TRANSACTIONS.name), f"{state_dir.rstrip('/')}/{QUARANTINE}", key)
        write_batch(chosen, registry, key)

    return run_until_caught_up(own, checkpoint, handle)
