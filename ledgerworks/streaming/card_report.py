"""The report of card transactions per client, kept current as postings arrive.

All figures live in Spark's own streaming state: the number of postings per
account and bank, and the transaction ids already counted for a card type and
bank. After each batch the report is put together from these figures, whose
number grows with accounts, not with postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerworks.operators import cards, cleaning

# Figures of an account have no card type, those of a card type no account.
FIGURE_KEY = ["account_id", "card_type", "bank"]


def card_figures(txn_stream: DataFrame, holdings: DataFrame) -> DataFrame:
    """Running figures: postings ``_n`` per account and bank, and ids ``_ids`` per card type and bank."""
    postings = cleaning.clean_transactions(txn_stream).where(F.col("account_id").isNotNull())
    rows = postings.select(
        "account_id", F.lit(None).cast("string").alias("card_type"), "bank", F.lit(1).alias("_n"), F.lit(0).alias("_ids")
    )
    types = holdings.select("account_id", "card_type").distinct()
    new_ids = (
        postings.where(F.col("trans_id").isNotNull())
        .join(types, "account_id")
        .select("card_type", "bank", "trans_id")
        .dropDuplicates()
        .select(F.lit(None).cast("bigint").alias("account_id"), "card_type", "bank", F.lit(0).alias("_n"), F.lit(1).alias("_ids"))
    )
    return rows.unionByName(new_ids).groupBy(*FIGURE_KEY).agg(F.sum("_n").alias("_n"), F.sum("_ids").alias("_ids"))


def start_card_report_stream(
    txn_stream: DataFrame,
    disposition: DataFrame,
    card: DataFrame,
    client: DataFrame,
    report_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the report at ``report_path`` equal to the batch report over all postings received so far.

    Postings may arrive late, repeated and in any grouping. Started again with the
    same ``checkpoint``, the stream goes on where it stopped; a batch that is run
    again gives the same report.
    """
    holdings = cards.card_holdings(disposition, card, client)

    def store(figures: DataFrame, _: int) -> None:
        figures = figures.persist()
        accounts = figures.where(F.col("account_id").isNotNull()).drop("card_type")
        types = figures.where(F.col("account_id").isNull()).drop("account_id")
        cards.per_client_report(accounts, types, holdings).write.mode("overwrite").parquet(report_path)
        figures.unpersist()

    writer = card_figures(txn_stream, holdings).writeStream.outputMode("complete").foreachBatch(store)
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
