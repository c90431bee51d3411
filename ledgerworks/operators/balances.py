"""Month-end balances and the banking KPI built on them.

The banking KPI joins every cleaned transaction to every month-end row of
its account (there is no month condition), then to the account's rows. Done
literally, that join emits transactions x months for each account. Here both
sides are first reduced per account, and the measures are recombined with
exact weights:

* per (account, bank) from transactions: rows ``n``, credits ``c``, withdrawals ``w``;
* per (account, year, month) from month-end rows: rows ``k`` and summed balance ``b``;
* per (account, account type) from accounts: rows ``r`` (a missing account is one
  row with a NULL type, as a left join gives).

Then deposits are ``sum(c*k*r)``, withdrawals ``sum(w*k*r)``, the balance
``sum(n*r*b)``, and accounts the number of combined rows. Distinct transaction
ids come from :mod:`ledgerworks.operators.shared_ids`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.functions.exact import cents, round_ratio
from ledgerworks.functions.sql_text import exact_ratio_sql
from ledgerworks.operators.cleaning import CLEAN_TXN_CTE
from ledgerworks.operators.shared_ids import count_by_owner

KPI_KEY = ["txn_year", "txn_month", "bank", "account_type"]
#: Tasks that share the sketches of one bank and account type.
SKETCH_PARTS = 4


def month_end_balances(clean_txns: DataFrame) -> DataFrame:
    """Credits posted on each account's last active day of each month.

    The last day is the latest date among all postings of the account-month,
    of any type; the Credit filter applies afterwards, so a month whose last day
    has no credit gives no row and tied credits give several rows.

    The latest date is a partial aggregate per account-month, which the credits of that
    month then meet. So no window has to hold the month of a very active account.
    """
    month = F.trunc("date", "month")
    valid = clean_txns.where(F.col("account_id").isNotNull() & F.col("date").isNotNull())
    latest = valid.groupBy("account_id", month.alias("_month")).agg(F.max("date").alias("latest_txn_date"))
    credits = valid.where(F.col("type") == "Credit").select(
        F.col("account_id").alias("_a"), month.alias("_m"), F.col("date").alias("_d"), "balance"
    )
    # No date is later than the latest. An equality would become a join key and shuffle ``latest`` again.
    last_day = F.col("_d") >= F.col("latest_txn_date")
    return credits.join(
        latest, (F.col("_a") == F.col("account_id")) & (F.col("_m") == F.col("_month")) & last_day, "inner"
    ).select(
        F.col("account_id").cast("bigint"),
        F.year("latest_txn_date").cast("bigint").alias("txn_year"),
        F.month("latest_txn_date").cast("bigint").alias("txn_month"),
        "latest_txn_date",
        "balance",
    )


def join_on_account_bank(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join two per-(account_id, bank) frames; a NULL bank matches a NULL bank."""
    r = right.withColumnRenamed("account_id", "_ra").withColumnRenamed("bank", "_rb")
    cond = (F.col("account_id") == F.col("_ra")) & F.col("bank").eqNullSafe(F.col("_rb"))
    return left.join(r, cond, how).drop("_ra", "_rb")


def account_types(account: DataFrame) -> DataFrame:
    """(account_id, account_type, r): how many account rows carry each type."""
    return (
        account.where(F.col("account_id").isNotNull())
        .groupBy(F.col("account_id").alias("_acc"), "account_type")
        .agg(F.count(F.lit(1)).alias("_r"))
    )


def with_account_type(df: DataFrame, account: DataFrame) -> DataFrame:
    """Left-join account types by ``account_id``; a missing account gets type NULL and r = 1."""
    return (
        df.join(account_types(account), F.col("account_id") == F.col("_acc"), "left")
        .drop("_acc")
        .withColumn("_r", F.coalesce(F.col("_r"), F.lit(1)))
    )


def month_end_per_account(month_end: DataFrame) -> DataFrame:
    """Per (account, year, month): month-end rows ``_k`` and their balance in cents ``_b``."""
    return month_end.groupBy("account_id", "txn_year", "txn_month").agg(
        F.count(F.lit(1)).alias("_k"),
        F.sum(cents("balance")).cast("decimal(38,0)").alias("_b"),
    )


def banking_kpi_exact(
    clean_txns: DataFrame, month_end: DataFrame, account: DataFrame, counted: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """Banking KPI with the total balance also in exact cents (``tot_balance_cents``).

    Downstream reports use the cents column to average balances exactly.
    ``counted`` is the stored result of :func:`~ledgerworks.operators.shared_ids.count_by_owner`
    for these transactions, if there is one.
    """
    per_bank, shared = counted or count_by_owner(clean_txns)
    return kpi_from_account_parts(per_bank, month_end_per_account(month_end), shared, account)


def kpi_from_account_parts(per_bank: DataFrame, months: DataFrame, shared: DataFrame, account: DataFrame) -> DataFrame:
    """Assemble the banking KPI from per-account parts.

    * ``per_bank``: account_id, bank, ``_n``, ``_c``, ``_w`` (rows, credits,
      withdrawals) and ``single_ids`` (ids under the bank held by no other account);
    * ``months``: account_id, txn_year, txn_month, ``_k`` (month-end rows) and
      ``_b`` (their balance in cents);
    * ``shared``: trans_id, bank, account_id of ids held by several accounts.
    """
    combined = with_account_type(per_bank.join(months, "account_id", "inner"), account)
    n, c, w, k, r, b = (F.col(x).cast("decimal(38,0)") for x in ("_n", "_c", "_w", "_k", "_r", "_b"))
    measures = combined.groupBy(*KPI_KEY).agg(
        F.count(F.lit(1)).alias("tot_account"),
        F.sum("single_ids").alias("_single"),
        F.sum(c * k * r).alias("deposit_count"),
        F.sum(w * k * r).alias("withdrawal_count"),
        F.sum(n * r * b).alias("tot_balance_cents"),
    )
    # Ids on several accounts: one row per (id, account), expanded to the
    # account's months and types, then counted distinctly per group.
    shared_counts = (
        with_account_type(shared.join(months.select("account_id", "txn_year", "txn_month"), "account_id"), account)
        .select(*KPI_KEY, "trans_id")
        .distinct()
        .groupBy(*KPI_KEY)
        .agg(F.count(F.lit(1)).alias("_shared"))
        .select(*[F.col(x).alias(f"_s_{x}") for x in KPI_KEY], "_shared")
    )
    on = [F.col(x).eqNullSafe(F.col(f"_s_{x}")) for x in KPI_KEY]
    cond = on[0] & on[1] & on[2] & on[3]
    full = measures.join(shared_counts, cond, "left").select(
        *KPI_KEY,
        "tot_account",
        (F.col("_single") + F.coalesce(F.col("_shared"), F.lit(0))).alias("tot_txns"),
        "deposit_count",
        "withdrawal_count",
        "tot_balance_cents",
    )
    return kpi_columns(full)


def kpi_columns(measures: DataFrame) -> DataFrame:
    """Derive the ratio columns from exact counts and the balance in cents."""
    tot_account = F.col("tot_account").cast("bigint")
    tot_txns = F.col("tot_txns").cast("bigint")
    tot_balance = (F.col("tot_balance_cents") / F.lit(100)).cast("double")
    return measures.select(
        F.col("txn_year").cast("bigint"),
        F.col("txn_month").cast("bigint"),
        "bank",
        "account_type",
        tot_account.alias("tot_account"),
        tot_txns.alias("tot_txns"),
        F.col("deposit_count").cast("bigint").alias("deposit_count"),
        F.col("withdrawal_count").cast("bigint").alias("withdrawal_count"),
        tot_balance.alias("tot_balance"),
        round_ratio(F.col("deposit_count") * 100, tot_txns, 2).alias("deposit_perc"),
        round_ratio(F.col("withdrawal_count") * 100, tot_txns, 2).alias("withdrawal_perc"),
        F.coalesce(tot_balance / F.nullif(tot_account, F.lit(0)).cast("double"), F.lit(0.0)).alias("avg_balance"),
        round_ratio(tot_txns, tot_account, 0).alias("tpa"),
        F.col("tot_balance_cents").cast("decimal(38,0)").alias("tot_balance_cents"),
    )


def banking_kpi(
    clean_txns: DataFrame, month_end: DataFrame, account: DataFrame, counted: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """Nine measures per (year, month) of the month-end rows, bank and account type.

    Reproduces the plain join's numbers, which count each month's row against
    the account's whole history: balances are multiplied by the number of
    postings, and tied month-end credits can push a percentage past 100.
    """
    return banking_kpi_exact(clean_txns, month_end, account, counted).drop("tot_balance_cents")


def kpi_grain_check(kpi: DataFrame, clean_txns: DataFrame, month_end: DataFrame, account: DataFrame) -> DataFrame:
    """Does the KPI hold one row per (year, month, bank, account type) of the joined rows?

    The groups are counted independently of the KPI, from distinct keys only:
    account-months, account-banks and account types, joined on the account.
    """
    months = month_end.select("account_id", "txn_year", "txn_month").distinct()
    banks = clean_txns.where(F.col("account_id").isNotNull()).select("account_id", "bank").distinct()
    groups = with_account_type(months.join(banks, "account_id"), account).select(*KPI_KEY).distinct()
    return kpi.sparkSession.range(1).select(
        kpi.select(F.count(F.lit(1)).cast("bigint")).scalar().alias("kpi_rows"),
        groups.select(F.count(F.lit(1)).cast("bigint")).scalar().alias("grain_groups"),
    ).withColumn("matches", F.col("kpi_rows") == F.col("grain_groups"))


def approx_banking_kpi(
    clean_txns: DataFrame, month_end: DataFrame, account: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Banking KPI with an estimated distinct transaction count.

    Each (account, bank) keeps an HLL sketch of its transaction ids; a group's
    count is the estimate of the union of its accounts' sketches, so no shuffle
    by transaction id is needed. ``lg_config_k=14`` gives a relative standard
    error near 0.8%, and small sets are counted exactly. Accounts per group are
    counted exactly, which the weighted join gives for free.

    A sketch goes once to the task of its bank and account type, with the months of
    its account, and only there meets each month. So a task unites sketches of few
    groups, and the united ones that are shuffled don't grow with the number of tasks.
    """
    postings = clean_txns.where(F.col("account_id").isNotNull())
    per_bank = postings.groupBy("account_id", "bank").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("type") == "Credit").alias("_c"),
        F.count_if(F.col("type") == "Withdrawal").alias("_w"),
    )
    months = month_end_per_account(month_end)
    combined = with_account_type(per_bank.join(months, "account_id", "inner"), account)
    n, c, w, k, r, b = (F.col(x).cast("decimal(38,0)") for x in ("_n", "_c", "_w", "_k", "_r", "_b"))
    measures = combined.groupBy(*KPI_KEY).agg(
        F.count(F.lit(1)).alias("tot_account"),
        F.sum(c * k * r).alias("deposit_count"),
        F.sum(w * k * r).alias("withdrawal_count"),
        F.sum(n * r * b).alias("tot_balance_cents"),
    )
    month = (12 * F.col("txn_year") + F.col("txn_month") - 1).cast("int")
    active = month_end.groupBy("account_id").agg(F.collect_set(month).alias("_months"))
    sketches = postings.groupBy("account_id", "bank").agg(F.hll_sketch_agg("trans_id", lg_config_k).alias("_ids"))
    placed = with_account_type(sketches.join(active, "account_id"), account).repartition(
        "bank", "account_type", F.pmod(F.xxhash64("account_id"), F.lit(SKETCH_PARTS))
    )
    estimates = (
        placed.select("bank", "account_type", "_ids", F.explode("_months").alias("_month"))
        .groupBy("_month", "bank", "account_type")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("_ids", True)).alias("tot_txns"))
        .select("_month", F.col("bank").alias("_bank"), F.col("account_type").alias("_type"), "tot_txns")
    )
    same = (month == F.col("_month")) & F.col("bank").eqNullSafe(F.col("_bank")) & F.col("account_type").eqNullSafe(F.col("_type"))
    return kpi_columns(measures.join(estimates, same)).drop("tot_balance_cents")


# Reference SQL (DuckDB, over the base tables as views), in the plain join form.
MONTH_END_CTE = """month_end AS (
    SELECT t.account_id, CAST(year(t.date) AS BIGINT) AS txn_year, CAST(month(t.date) AS BIGINT) AS txn_month,
           t.date AS latest_txn_date, t.balance
    FROM clean_txn t
    JOIN (SELECT account_id, max(date) AS d FROM clean_txn
          WHERE account_id IS NOT NULL AND date IS NOT NULL
          GROUP BY account_id, year(date), month(date)) l
      ON t.account_id = l.account_id AND t.date = l.d
    WHERE t.type = 'Credit')"""

BANKING_KPI_CTE = MONTH_END_CTE + f""",
kpi_joined AS (
    SELECT m.txn_year, m.txn_month, t.bank, a.account_type, t.account_id, t.trans_id, t.type, m.balance
    FROM clean_txn t
    JOIN month_end m ON t.account_id = m.account_id
    LEFT JOIN bank_account a ON t.account_id = a.account_id),
kpi_sums AS (
    SELECT txn_year, txn_month, bank, account_type,
           count(DISTINCT account_id) AS tot_account, count(DISTINCT trans_id) AS tot_txns,
           count(*) FILTER (WHERE type = 'Credit') AS deposit_count,
           count(*) FILTER (WHERE type = 'Withdrawal') AS withdrawal_count,
           sum(CAST(round(balance * 100) AS HUGEINT)) AS tot_balance_cents
    FROM kpi_joined GROUP BY ALL),
banking_kpi AS (
    SELECT txn_year, txn_month, bank, account_type, tot_account, tot_txns, deposit_count, withdrawal_count,
           CAST(tot_balance_cents AS DOUBLE) / 100 AS tot_balance,
           {exact_ratio_sql('deposit_count * 100', 'tot_txns', 2)} AS deposit_perc,
           {exact_ratio_sql('withdrawal_count * 100', 'tot_txns', 2)} AS withdrawal_perc,
           COALESCE(CAST(tot_balance_cents AS DOUBLE) / 100 / tot_account, 0) AS avg_balance,
           {exact_ratio_sql('tot_txns', 'tot_account', 0)} AS tpa,
           tot_balance_cents
    FROM kpi_sums)"""

MONTH_END_BALANCES_SQL = f"WITH {CLEAN_TXN_CTE}, {MONTH_END_CTE} SELECT * FROM month_end"

BANKING_KPI_SQL = f"""WITH {CLEAN_TXN_CTE}, {BANKING_KPI_CTE}
SELECT * EXCLUDE (tot_balance_cents) FROM banking_kpi"""

KPI_GRAIN_CHECK_SQL = f"""WITH {CLEAN_TXN_CTE}, {BANKING_KPI_CTE}
SELECT (SELECT count(*) FROM banking_kpi) AS kpi_rows,
       (SELECT count(*) FROM (SELECT DISTINCT txn_year, txn_month, bank, account_type FROM kpi_joined)) AS grain_groups,
       (SELECT count(*) FROM banking_kpi)
         = (SELECT count(*) FROM (SELECT DISTINCT txn_year, txn_month, bank, account_type FROM kpi_joined)) AS matches"""
