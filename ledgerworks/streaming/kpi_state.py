"""The banking KPI kept current as postings arrive.

A posting changes every month of its account (months join the account's whole
history), but the KPI only needs a few figures. Each batch adds its own to
append-only tables:

* ``banks``: per account and bank, postings, credits, withdrawals and new transaction ids;
* ``days``: per account and day, the number and summed balance of the credits;
* ``ids``: the transaction ids that are new under their bank and account;
* ``shared``: the ids held by several accounts, one row per account.

The KPI is put together from ``banks``, ``days`` and ``shared``, which are small
beside the postings. Of the ids, which distinct counts need one by one, a batch
only looks up its own. No earlier posting is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerworks.functions.exact import cents
from ledgerworks.operators import balances, cleaning
from ledgerworks.operators.shared_ids import repeated_ids, shared_ids
from ledgerworks.streaming.batches import batch_path, read_batches, run_until_caught_up, stream_batch_key, write_batch

ID_COLUMNS = ["trans_id", "bank", "account_id"]
SCHEMAS = {
    "banks": "account_id BIGINT, bank STRING, _n BIGINT, _c BIGINT, _w BIGINT, _ids BIGINT",
    "days": "account_id BIGINT, date DATE, _k BIGINT, _b DECIMAL(38,0)",
    "ids": "trans_id BIGINT, bank STRING, account_id BIGINT",
    "shared": "trans_id BIGINT, bank STRING, account_id BIGINT",
}


def _matching(ids: DataFrame, others: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Rows of ``ids`` with (``left_semi``) or without (``left_anti``) a row in ``others``; NULL banks are equal."""
    others = others.select(*(F.col(c).alias(f"_{c}") for c in columns))
    match = F.lit(True)
    for c in columns:
        match = match & (F.col(c).eqNullSafe(F.col(f"_{c}")) if c == "bank" else F.col(c) == F.col(f"_{c}"))
    return ids.join(others, match, how)


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(column)


def add_batch(batch: DataFrame, figures: str, batch_key: str) -> None:
    """Add the figures of a batch of postings to the tables under ``figures``, replacing those of an earlier try."""
    spark = batch.sparkSession
    postings = cleaning.clean_transactions(batch).where(F.col("account_id").isNotNull())
    credit, withdrawal = (F.coalesce(F.col("type") == t, F.lit(False)) for t in ("Credit", "Withdrawal"))

    ids = postings.where(F.col("trans_id").isNotNull()).select(*ID_COLUMNS).distinct()
    earlier = read_batches(spark, f"{figures}/ids", SCHEMAS["ids"], exclude=batch_key)
    first = earlier.isEmpty()
    write_batch(ids if first else _matching(ids, earlier, ID_COLUMNS, "left_anti"), f"{figures}/ids", batch_key)
    new = spark.read.schema(SCHEMAS["ids"]).parquet(batch_path(f"{figures}/ids", batch_key))
    held = new if first else new.unionByName(_matching(earlier, new, ["trans_id", "bank"], "left_semi"))
    write_batch(shared_ids(repeated_ids(held)), f"{figures}/shared", batch_key)

    zero = F.lit(0).cast("bigint")
    per_bank = postings.groupBy("account_id", "bank").agg(
        F.count("*").alias("_n"), F.count_if(credit).alias("_c"), F.count_if(withdrawal).alias("_w")
    )
    new_ids = new.groupBy("account_id", "bank").agg(F.count("*").alias("_ids"))
    write_batch(
        per_bank.withColumn("_ids", zero).unionByName(new_ids.withColumns({"_n": zero, "_c": zero, "_w": zero})),
        f"{figures}/banks", batch_key,
    )
    # Days without credits count too: the last day of a month decides.
    per_day = postings.where(F.col("date").isNotNull()).groupBy("account_id", "date").agg(
        F.count_if(credit).alias("_k"), F.sum(F.when(credit, cents("balance"))).cast("decimal(38,0)").alias("_b")
    )
    write_batch(per_day, f"{figures}/days", batch_key)


def kpi_from_figures(spark: SparkSession, figures: str, account: DataFrame) -> DataFrame:
    """The banking KPI of all postings whose figures are stored under ``figures``."""
    banks, days, shared = (read_batches(spark, f"{figures}/{name}", SCHEMAS[name]) for name in ("banks", "days", "shared"))
    shared = shared.distinct()
    shared_per_bank = shared.groupBy("account_id", "bank").agg(F.count("*").alias("_shared_ids"))
    per_bank = banks.groupBy("account_id", "bank").agg(*map(_total, ("_n", "_c", "_w", "_ids")))
    per_bank = balances.join_on_account_bank(per_bank, shared_per_bank).withColumn(
        "single_ids", F.col("_ids") - F.coalesce("_shared_ids", F.lit(0))
    )
    months = (
        days.groupBy("account_id", "date").agg(F.sum("_k").alias("_k"), F.sum("_b").cast("decimal(38,0)").alias("_b"))
        .groupBy("account_id", F.year("date").alias("txn_year"), F.month("date").alias("txn_month"))
        .agg(F.max(F.struct("date", "_k", "_b")).alias("last"))
        .where("last._k > 0")
        .select("account_id", "txn_year", "txn_month", "last._k", "last._b")
    )
    return balances.kpi_from_account_parts(per_bank, months, shared, account).drop("tot_balance_cents")


def start_banking_kpi_stream(txn_stream: DataFrame, account: DataFrame, kpi_path: str, checkpoint: str) -> StreamingQuery:
    """Keep the KPI at ``kpi_path`` equal to the batch KPI over all postings received so far.

    Postings may arrive late, repeated and in any grouping. Started again with the
    same ``checkpoint``, the stream goes on where it stopped; a batch that is run
    again gives the same KPI. The figures are kept beside the checkpoint.
    """
    figures = f"{checkpoint.rstrip('/')}-figures"

    def store(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, figures, stream_batch_key(batch_id))
        kpi_from_figures(batch.sparkSession, figures, account).write.mode("overwrite").parquet(kpi_path)

    return run_until_caught_up(txn_stream, checkpoint, store)
