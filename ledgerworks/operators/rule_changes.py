"""What a change of business rules would do to yearly costs and bonuses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.functions import tariff
from ledgerworks.operators.accounts import BONUS_BANDS, SALARY_BONUS_SQL, tier_bonus, yearly_balances
from ledgerworks.operators.cleaning import CLEAN_TXN_CTE


@dataclass(frozen=True)
class Rules:
    """A tariff and the tiers of the salary bonus: (lower limit exclusive, rate as text), highest first."""

    rates: tariff.Tariff = tariff.STANDARD
    tiers: Sequence[tuple[int, str]] = tuple(BONUS_BANDS)


CURRENT = Rules()

# Both dear channels at the fee of electronic transfers, and every bonus rate one point lower.
PROPOSED = Rules(
    replace(
        tariff.STANDARD,
        operations=tariff.OPERATION_FEES | {"Remittance to Another Bank": 0.5, "Credit card withdrawal": 0.5},
    ),
    ((80000, "0.04"), (60000, "0.03"), (40000, "0.02"), (20000, "0.01")),
)


def rule_change_impact(
    clean_txns: DataFrame, account: DataFrame, current: Rules = CURRENT, proposed: Rules = PROPOSED
) -> DataFrame:
    """Processing cost and salary bonus per year under two rule sets, and the difference.

    Both sets are evaluated side by side, so each measure reads the postings once.
    Accounts outside the bonus tiers add 0; a NULL year is a year.
    """
    def totals(rows: DataFrame, measure: str, year, value) -> DataFrame:
        sums = [
            F.coalesce(F.sum(value(rules)), F.lit(0)).alias(name)
            for name, rules in (("current_total", current), ("proposed_total", proposed))
        ]
        change = F.col("proposed_total") - F.col("current_total")
        return rows.groupBy(year.cast("bigint").alias("txn_year")).agg(*sums).select(
            F.lit(measure).alias("measure"),
            "txn_year",
            F.col("current_total").cast("double").alias("current_total"),
            F.col("proposed_total").cast("double").alias("proposed_total"),
            change.cast("double").alias("change"),
        )

    def cost(rules: Rules):
        return tariff.processing_cost(F.col("type"), F.col("amount"), F.col("operation"), rules.rates)

    costs = totals(clean_txns, "processing_cost", F.year("date"), cost)
    bonuses = totals(yearly_balances(clean_txns, account), "salary_bonus", F.col("year_x"), lambda r: tier_bonus(r.tiers))
    return costs.unionByName(bonuses)


# Reference SQL (DuckDB, over the base tables as views).
RULE_CHANGE_IMPACT_SQL = f"""WITH {CLEAN_TXN_CTE},
c AS (SELECT year(date) AS txn_year,
             CASE WHEN type = 'Withdrawal' THEN 3 ELSE 2 END
             + CASE WHEN amount <= 1000 THEN 0.5 WHEN amount <= 10000 THEN 1
                    WHEN amount <= 50000 THEN 2 ELSE 3 END
             + CASE operation WHEN 'Withdrawal in cash' THEN 1 WHEN 'Remittance to Another Bank' THEN 2
                              WHEN 'Interest Credit' THEN -1 WHEN 'Electronic funds transfer (EFT)' THEN 0.5
                              WHEN 'Credit in cash' THEN 1 WHEN 'Credit card withdrawal' THEN 2 ELSE 0 END AS now,
             CASE WHEN operation IN ('Remittance to Another Bank', 'Credit card withdrawal')
                  THEN 1.5 ELSE 0 END AS less
      FROM clean_txn),
b AS (SELECT year_x AS txn_year,
             CASE WHEN account_type <> 'Salary account' OR account_type IS NULL OR avg_balance IS NULL
                       OR avg_balance <= 20000 THEN 0
                  WHEN avg_balance > 80000 THEN 5 WHEN avg_balance > 60000 THEN 4
                  WHEN avg_balance > 40000 THEN 3 ELSE 2 END AS points,
             CAST(round(year_blnc * 100) AS HUGEINT) AS cents
      FROM ({SALARY_BONUS_SQL}))
SELECT 'processing_cost' AS measure, txn_year, CAST(sum(now) AS DOUBLE) AS current_total,
       CAST(sum(now - less) AS DOUBLE) AS proposed_total, CAST(-sum(less) AS DOUBLE) AS change
FROM c GROUP BY 2
UNION ALL
SELECT 'salary_bonus', txn_year, CAST(sum(COALESCE(cents, 0) * points) AS DOUBLE) / 10000,
       CAST(sum(COALESCE(cents, 0) * greatest(points - 1, 0)) AS DOUBLE) / 10000,
       -CAST(sum(CASE WHEN points > 0 THEN COALESCE(cents, 0) ELSE 0 END) AS DOUBLE) / 10000
FROM b GROUP BY 2"""
