"""Who the clients are: gender split and per-district demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.functions.exact import round_ratio
from ledgerworks.functions.sql_text import exact_ratio_sql
from ledgerworks.operators.cleaning import CLIENT_AGE_CTE


def gender_distribution(client: DataFrame) -> DataFrame:
    """Clients whose sex is exactly ``Male`` / ``Female`` (case and spaces matter).

    A count with no matching row is NULL, not 0, as ``SUM(CASE ...)`` gives.
    """
    return client.agg(
        F.sum(F.when(F.col("sex") == "Male", F.lit(1))).cast("bigint").alias("male_client"),
        F.sum(F.when(F.col("sex") == "Female", F.lit(1))).cast("bigint").alias("female_client"),
    )


def district_demographics(client_with_age: DataFrame, district: DataFrame) -> DataFrame:
    """Per district: mean age, clients by sex, female-to-male ratio, client total.

    Clients are reduced to one row per district id before the join, so the
    join sees at most one row per district on the client side. A repeated
    district row multiplies its clients, as the plain join would.
    """
    per_district = client_with_age.where(F.col("district_id").isNotNull()).groupBy("district_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("sex") == "Male").alias("_male"),
        F.count_if(F.col("sex") == "Female").alias("_female"),
        F.sum("age").cast("decimal(38,0)").alias("_age_sum"),
        F.count("age").alias("_age_n"),
    )
    joined = per_district.join(district, F.col("district_id") == F.col("district_code"), "inner")
    grouped = joined.groupBy("district_id", "district_name", "average_salary").agg(
        F.sum("_rows").alias("_rows"),
        F.sum("_male").alias("_male"),
        F.sum("_female").alias("_female"),
        F.sum("_age_sum").alias("_age_sum"),
        F.sum("_age_n").alias("_age_n"),
    )
    male = F.nullif(F.col("_male"), F.lit(0)).cast("bigint")
    female = F.nullif(F.col("_female"), F.lit(0)).cast("bigint")
    return grouped.select(
        F.col("district_id").cast("bigint"),
        "district_name",
        F.col("average_salary").cast("bigint"),
        round_ratio(F.col("_age_sum"), F.col("_age_n"), 0).alias("average_age"),
        male.alias("male_client"),
        female.alias("female_client"),
        round_ratio(female * 100, male, 2).alias("female_to_male_ratio"),
        F.col("_rows").cast("bigint").alias("total_client"),
    )

# Reference SQL (DuckDB, over the base tables as views).
GENDER_DISTRIBUTION_SQL = """SELECT sum(CASE WHEN sex = 'Male' THEN 1 END) AS male_client,
       sum(CASE WHEN sex = 'Female' THEN 1 END) AS female_client
FROM bank_client"""

DISTRICT_DEMOGRAPHICS_SQL = f"""WITH {CLIENT_AGE_CTE},
g AS (
    SELECT c.district_id, d.district_name, d.average_salary,
           sum(c.age) AS age_sum, count(c.age) AS age_n,
           sum(CASE WHEN c.sex = 'Male' THEN 1 END) AS male_client,
           sum(CASE WHEN c.sex = 'Female' THEN 1 END) AS female_client,
           count(*) AS total_client
    FROM client_aged c JOIN bank_district d ON c.district_id = d.district_code
    GROUP BY 1, 2, 3)
SELECT district_id, district_name, average_salary,
       {exact_ratio_sql('age_sum', 'age_n', 0)} AS average_age,
       male_client, female_client,
       {exact_ratio_sql('female_client * 100', 'male_client', 2)} AS female_to_male_ratio,
       total_client
FROM g ORDER BY district_id"""
