"""Exact rounding helpers against Python's decimal arithmetic."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerworks.functions.exact import cents, growth_pct, growth_pct_of_means, round_ratio


def _expected(n: int, d: int, scale: int):
    if d == 0:
        return None
    # Exact half-away-from-zero rounding of the rational n / d.
    sign = -1 if (n < 0) != (d < 0) else 1
    n, d = abs(n), abs(d)
    f = 10**scale
    q = (2 * f * n + d) // (2 * d)
    return float(Decimal(sign * q) / Decimal(f)) + 0.0


def test_round_ratio_matches_exact_rational_rounding(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(400):
        d = rnd.choice([1, 2, 3, 7, 8, 40, 200, 1000, 10**9 + 7, -3, 0])
        n = rnd.randint(-10**12, 10**12)
        if rnd.random() < 0.3 and d:
            # Exact ties at the rounding position.
            n = d * rnd.randint(-1000, 1000) + (d // 2 if d % 2 == 0 else 0)
        rows.append((n, d))
    rows += [(5, 2), (-5, 2), (1, 8), (-1, 8), (285, 1000), (0, 5), (10**30 // 10**12, 3)]
    df = spark.createDataFrame(rows, "n BIGINT, d BIGINT")
    got = df.select("n", "d", round_ratio("n", "d", 0).alias("r0"), round_ratio("n", "d", 2).alias("r2")).collect()
    for r in got:
        assert r.r0 == _expected(r.n, r.d, 0), (r.n, r.d)
        assert r.r2 == _expected(r.n, r.d, 2), (r.n, r.d)


def test_half_values_round_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 2), (-5, 2), (285, 1000)], "n BIGINT, d BIGINT")
    got = [tuple(r) for r in df.select(round_ratio("n", "d", 2), round_ratio("n", "d", 0)).collect()]
    assert got == [(0.13, 0.0), (-0.13, 0.0), (2.5, 3.0), (-2.5, -3.0), (0.29, 0.0)]


def test_growth_helpers(spark):
    df = spark.createDataFrame([(15, 10), (0, 10), (5, 0), (5, None)], "x BIGINT, p BIGINT")
    assert [r[0] for r in df.select(growth_pct("x", "p")).collect()] == [50.0, -100.0, None, None]
    means = spark.createDataFrame([(300, 2, 100, 1), (100, 1, 0, 3)], "s1 BIGINT, n1 BIGINT, s0 BIGINT, n0 BIGINT")
    got = [r[0] for r in means.select(growth_pct_of_means(F.col("s1"), F.col("n1"), F.col("s0"), F.col("n0"))).collect()]
    assert got == [50.0, None]


def test_cents_is_exact_for_two_decimal_amounts(spark):
    rnd = random.Random(3)
    values = [round(rnd.uniform(-10**9, 10**9), 2) for _ in range(500)] + [20762.09, 0.29, -0.01, 1e11 + 0.07]
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE")
    for r in df.select("v", cents("v").alias("c")).collect():
        assert r.c == int(Decimal(repr(r.v)).scaleb(2).quantize(Decimal(1), rounding=ROUND_HALF_UP))
