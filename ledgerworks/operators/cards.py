"""Card usage: cardholders and their transactions per card type and bank.

The reports join transactions to dispositions by account, then to cards and
clients, so every posting on an account counts for every card on it. Card
holdings are a small table per account; transactions are reduced per
(account, bank) before they meet it, so no report joins posting-level rows
and the result is exact, repeats multiplying as in the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.functions.exact import round_ratio
from ledgerworks.functions.sql_text import exact_ratio_sql
from ledgerworks.operators.cleaning import CLEAN_TXN_CTE
from ledgerworks.operators.shared_ids import count_by_owner

CARD_KEY = ["card_type", "bank"]


def card_holdings(disposition: DataFrame, card: DataFrame, client: DataFrame | None = None) -> DataFrame:
    """Joined disposition, card (and client) rows with their multiplicity ``_h``.

    Columns: account_id, disp_id, client_id, card_id, card_type, issued, _h.
    """
    d = disposition.where(F.col("account_id").isNotNull() & F.col("disp_id").isNotNull()).select(
        "account_id", "disp_id", "client_id"
    )
    c = card.where(F.col("disp_id").isNotNull()).select(
        F.col("disp_id").alias("_cd"), "card_id", F.col("type").alias("card_type"), "issued"
    )
    held = d.join(c, F.col("disp_id") == F.col("_cd"), "inner").drop("_cd")
    if client is not None:
        clients = client.where(F.col("client_id").isNotNull()).groupBy(F.col("client_id").alias("_cl")).agg(
            F.count(F.lit(1)).alias("_cr")
        )
        held = held.join(clients, F.col("client_id") == F.col("_cl"), "inner").drop("_cl")
    else:
        held = held.withColumn("_cr", F.lit(1))
    return held.groupBy("account_id", "disp_id", "client_id", "card_id", "card_type", "issued").agg(
        F.sum("_cr").alias("_h")
    )


def _account_banks(clean_txns: DataFrame) -> DataFrame:
    """Per (account_id, bank): postings ``_n`` and postings with a transaction id ``_nt``."""
    return (
        clean_txns.where(F.col("account_id").isNotNull())
        .groupBy("account_id", "bank")
        .agg(F.count(F.lit(1)).alias("_n"), F.count("trans_id").alias("_nt"))
    )


def _holders_by_type(holdings: DataFrame) -> DataFrame:
    """Per (account_id, card_type): joined rows ``_hr``."""
    return holdings.groupBy(F.col("account_id").alias("_ha"), "card_type").agg(F.sum("_h").alias("_hr"))


def _distinct_clients(clean_txns: DataFrame, holdings: DataFrame) -> DataFrame:
    """Distinct non-NULL clients per (card_type, bank)."""
    banks = clean_txns.where(F.col("account_id").isNotNull()).select("account_id", "bank").distinct()
    holders = holdings.where(F.col("client_id").isNotNull()).select(
        F.col("account_id").alias("_ha"), "card_type", "client_id"
    ).distinct()
    return (
        banks.join(holders, F.col("account_id") == F.col("_ha"), "inner")
        .select(*CARD_KEY, "client_id")
        .distinct()
        .groupBy(*CARD_KEY)
        .agg(F.count(F.lit(1)).alias("_clients"))
    )


def _fold(*frames: DataFrame) -> DataFrame:
    """Merge per-(card_type, bank) frames that each carry their own measure columns.

    Frames are stacked and folded by key (NULL is a key value), so a key missing
    from a frame gives NULL measures, like a NULL-safe full outer join.
    """
    measure_cols: list[str] = []
    for f in frames:
        measure_cols += [c for c in f.columns if c not in CARD_KEY]
    stacked = None
    for f in frames:
        own = [c for c in f.columns if c not in CARD_KEY]
        sel = [F.col(k) for k in CARD_KEY] + [
            (F.col(c) if c in own else F.lit(None)).alias(c) for c in measure_cols
        ]
        part = f.select(*sel)
        stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=True)
    return stacked.groupBy(*CARD_KEY).agg(*[F.max(c).alias(c) for c in measure_cols])


def card_users(clean_txns: DataFrame, disposition: DataFrame, card: DataFrame, client: DataFrame) -> DataFrame:
    """Distinct cardholding clients with postings, per card type and bank."""
    holdings = card_holdings(disposition, card, client)
    return (
        _distinct_clients(clean_txns, holdings)
        .select(*CARD_KEY, F.col("_clients").cast("bigint").alias("card_user"))
        .orderBy(F.col("card_type").asc_nulls_last(), F.col("card_user").desc_nulls_last())
    )


def card_client_activity(
    clean_txns: DataFrame, disposition: DataFrame, card: DataFrame, client: DataFrame
) -> DataFrame:
    """Distinct (client, account, disposition, card, type, issued, bank, balance, amount)
    tuples per card type and bank.

    Both halves of the tuple are keyed by the account, so the number of distinct
    tuples is the product, per account, of its distinct (bank, balance, amount)
    postings and its distinct card holdings.
    """
    postings = (
        clean_txns.where(F.col("account_id").isNotNull())
        .select("account_id", "bank", "balance", "amount")
        .distinct()
        .groupBy("account_id", "bank")
        .agg(F.count(F.lit(1)).alias("_p"))
    )
    holdings = (
        card_holdings(disposition, card, client)
        .groupBy(F.col("account_id").alias("_ha"), "card_type")
        .agg(F.count(F.lit(1)).alias("_d"))
    )
    joined = postings.join(holdings, F.col("account_id") == F.col("_ha"), "inner")
    return (
        joined.groupBy(*CARD_KEY)
        .agg(F.sum(F.col("_p").cast("decimal(38,0)") * F.col("_d")).cast("bigint").alias("card_user"))
        .orderBy(F.col("card_type").asc_nulls_last(), F.col("card_user").desc_nulls_last())
    )


def card_txn_counts(clean_txns: DataFrame, disposition: DataFrame, card: DataFrame) -> DataFrame:
    """Joined (posting, card) pairs with a transaction id, per card type and bank."""
    joined = _account_banks(clean_txns).join(
        _holders_by_type(card_holdings(disposition, card)), F.col("account_id") == F.col("_ha"), "inner"
    )
    return (
        joined.groupBy(*CARD_KEY)
        .agg(F.sum(F.col("_nt").cast("decimal(38,0)") * F.col("_hr")).cast("bigint").alias("transaction_count"))
        .orderBy(F.col("transaction_count").desc_nulls_last())
    )


def card_txns_per_client(
    clean_txns: DataFrame,
    disposition: DataFrame,
    card: DataFrame,
    client: DataFrame,
    counted: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Cardholders, distinct transactions and joined rows per holder, per card type and bank.

    The mean divides the joined rows (every posting once per card holding), not
    the distinct transaction count.
    ``counted`` is the stored result of :func:`~ledgerworks.operators.shared_ids.count_by_owner`
    for these transactions, if there is one.
    """
    holdings = card_holdings(disposition, card, client)
    per_bank, shared = counted or count_by_owner(clean_txns)
    types = _holders_by_type(holdings).select("_ha", "card_type")
    single_counts = (
        per_bank.join(types, F.col("account_id") == F.col("_ha"), "inner")
        .groupBy(*CARD_KEY)
        .agg(F.sum("single_ids").alias("_ids"))
    )
    shared_counts = (
        shared.join(types, F.col("account_id") == F.col("_ha"), "inner")
        .select(*CARD_KEY, "trans_id")
        .distinct()
        .groupBy(*CARD_KEY)
        .agg(F.count(F.lit(1)).alias("_ids"))
    )
    return per_client_report(per_bank, single_counts.unionByName(shared_counts), holdings)


def per_client_report(account_banks: DataFrame, id_counts: DataFrame, holdings: DataFrame) -> DataFrame:
    """The report from postings ``_n`` per (account_id, bank) and distinct transactions ``_ids``,
    which add up per card type and bank."""
    rows = (
        account_banks.join(_holders_by_type(holdings), F.col("account_id") == F.col("_ha"), "inner")
        .groupBy(*CARD_KEY)
        .agg(F.sum(F.col("_n").cast("decimal(38,0)") * F.col("_hr")).alias("_rows"))
    )
    ids = id_counts.groupBy(*CARD_KEY).agg(F.sum("_ids").alias("_ids"))
    clients = F.col("_clients").cast("bigint")
    return _fold(rows, _distinct_clients(account_banks, holdings), ids).select(
        *CARD_KEY,
        clients.alias("unique_clients"),
        F.coalesce("_ids", F.lit(0)).cast("bigint").alias("transaction_count"),
        round_ratio(F.col("_rows"), clients, 2).alias("avg_transactions_per_client"),
    )


def card_activity_summary(txn_counts: DataFrame, per_client: DataFrame) -> DataFrame:
    """One line per (card_type, bank) of the pair counts or the per-client report.

    The cardholders of the user report are the unique clients of the per-client report.
    """
    folded = _fold(txn_counts.select(*CARD_KEY, F.col("transaction_count").alias("card_txn_pairs")), per_client)
    return folded.where(F.col("card_txn_pairs").isNotNull() | F.col("unique_clients").isNotNull()).select(
        *CARD_KEY,
        F.col("unique_clients").alias("card_user"),
        "card_txn_pairs",
        "unique_clients",
        F.col("transaction_count").alias("distinct_transactions"),
        "avg_transactions_per_client",
    )


def approx_card_users(
    clean_txns: DataFrame, disposition: DataFrame, card: DataFrame, client: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Estimated distinct cardholders per card type and bank, from HLL sketches.

    Each (account, card type) keeps a sketch of its holders; a group's estimate
    is the union of the sketches of its accounts, so no distinct list of
    (group, client) pairs is shuffled.
    """
    sketches = _holder_sketches(card_holdings(disposition, card, client), lg_config_k)
    banks = clean_txns.where(F.col("account_id").isNotNull()).select("account_id", "bank").distinct()
    return (
        banks.join(sketches, F.col("account_id") == F.col("_ha"), "inner")
        .groupBy(*CARD_KEY)
        .agg(F.hll_sketch_estimate(F.hll_union_agg("_holders", True)).cast("bigint").alias("card_user"))
        .orderBy(F.col("card_type").asc_nulls_last(), F.col("card_user").desc_nulls_last())
    )


def _holder_sketches(holdings: DataFrame, lg_config_k: int) -> DataFrame:
    return holdings.groupBy(F.col("account_id").alias("_ha"), "card_type").agg(
        F.hll_sketch_agg("client_id", lg_config_k).alias("_holders"),
        F.sum("_h").alias("_hr"),
        F.count("client_id").alias("_has_client"),
    )


def approx_card_txns_per_client(
    clean_txns: DataFrame, disposition: DataFrame, card: DataFrame, client: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Estimated cardholders and distinct transactions per card type and bank.

    The joined row count is exact; the per-holder mean divides it by the
    estimated number of holders.
    """
    sketches = _holder_sketches(card_holdings(disposition, card, client), lg_config_k)
    banks = (
        clean_txns.where(F.col("account_id").isNotNull())
        .groupBy("account_id", "bank")
        .agg(F.count(F.lit(1)).alias("_n"), F.hll_sketch_agg("trans_id", lg_config_k).alias("_ids"))
    )
    grouped = (
        banks.join(sketches, F.col("account_id") == F.col("_ha"), "inner")
        .groupBy(*CARD_KEY)
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("_holders", True)).alias("_clients"),
            F.hll_sketch_estimate(F.hll_union_agg("_ids", True)).alias("_ids"),
            F.sum(F.col("_n").cast("decimal(38,0)") * F.col("_hr")).alias("_rows"),
        )
    )
    clients = F.col("_clients").cast("bigint")
    return grouped.select(
        *CARD_KEY,
        clients.alias("unique_clients"),
        F.col("_ids").cast("bigint").alias("transaction_count"),
        round_ratio(F.col("_rows"), clients, 2).alias("avg_transactions_per_client"),
    ).orderBy(F.col("transaction_count").desc_nulls_last())

# Reference SQL (DuckDB, over the base tables as views), in the plain join form.
CARD_JOIN_CTE = """card_joined AS (
    SELECT t.trans_id, t.account_id, t.bank, t.balance, t.amount, d.disp_id, d.client_id,
           c.card_id, c.type AS card_type, c.issued
    FROM clean_txn t
    JOIN bank_disposition d ON t.account_id = d.account_id
    JOIN bank_card c ON d.disp_id = c.disp_id
    JOIN bank_client cl ON d.client_id = cl.client_id)"""

CARD_USERS_SQL = f"""WITH {CLEAN_TXN_CTE}, {CARD_JOIN_CTE}
SELECT card_type, bank, count(DISTINCT client_id) AS card_user
FROM card_joined GROUP BY 1, 2 ORDER BY card_type NULLS LAST, card_user DESC"""

CARD_CLIENT_ACTIVITY_SQL = f"""WITH {CLEAN_TXN_CTE}, {CARD_JOIN_CTE}
SELECT card_type, bank, count(*) AS card_user
FROM (SELECT DISTINCT client_id, account_id, disp_id, card_id, card_type, issued, bank, balance, amount
      FROM card_joined)
GROUP BY 1, 2 ORDER BY card_type NULLS LAST, card_user DESC"""

CARD_TXN_COUNTS_CTE = """card_pairs AS (
    SELECT c.type AS card_type, t.bank, count(t.trans_id) AS transaction_count
    FROM clean_txn t
    JOIN bank_disposition d ON t.account_id = d.account_id
    JOIN bank_card c ON d.disp_id = c.disp_id
    GROUP BY 1, 2)"""

CARD_TXN_COUNTS_SQL = f"""WITH {CLEAN_TXN_CTE}, {CARD_TXN_COUNTS_CTE}
SELECT * FROM card_pairs ORDER BY transaction_count DESC"""

CARD_TXNS_PER_CLIENT_CTE = f"""per_client AS (
    SELECT card_type, bank, count(DISTINCT client_id) AS unique_clients,
           count(DISTINCT trans_id) AS transaction_count,
           {exact_ratio_sql('count(*)', 'count(DISTINCT client_id)', 2)} AS avg_transactions_per_client
    FROM card_joined GROUP BY 1, 2)"""

CARD_TXNS_PER_CLIENT_SQL = f"""WITH {CLEAN_TXN_CTE}, {CARD_JOIN_CTE}, {CARD_TXNS_PER_CLIENT_CTE}
SELECT * FROM per_client ORDER BY transaction_count DESC"""

CARD_ACTIVITY_SUMMARY_SQL = f"""WITH {CLEAN_TXN_CTE}, {CARD_JOIN_CTE}, {CARD_TXN_COUNTS_CTE},
{CARD_TXNS_PER_CLIENT_CTE}
SELECT COALESCE(p.card_type, q.card_type) AS card_type, COALESCE(p.bank, q.bank) AS bank,
       q.unique_clients AS card_user, p.transaction_count AS card_txn_pairs, q.unique_clients,
       q.transaction_count AS distinct_transactions, q.avg_transactions_per_client
FROM card_pairs p FULL OUTER JOIN per_client q
  ON p.card_type IS NOT DISTINCT FROM q.card_type AND p.bank IS NOT DISTINCT FROM q.bank"""
