"""Exact arithmetic for reported figures.

Reports round ratios half away from zero. Doing that on doubles gives the
wrong answer whenever the quotient lands just beside a tie (``0.285`` is
stored as ``0.28499...``), and summing doubles depends on row order. These
helpers keep the inputs integral (counts, or money in cents) and do the
division and rounding in integer arithmetic, so a figure is the same whatever
the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(num: Column | str, den: Column | str, scale: int) -> Column:
    """``round(num / den, scale)`` half away from zero, exactly, as a double.

    ``num`` and ``den`` must be integral. NULL when either is NULL or ``den`` is 0.
    Uses ``floor((2 * 10^scale * |num| + |den|) / (2 * |den|))`` with the sign of
    the quotient, all in 38-digit decimals so large sums cannot overflow.
    """
    n = _col(num).cast("decimal(38,0)")
    d = F.nullif(_col(den).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    factor = F.lit(10**scale).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    top = two * factor * F.abs(n) + F.abs(d)
    bottom = two * F.abs(d)
    # top - pmod(top, bottom) is an exact multiple of bottom, so this division is
    # exact: an integer floor division without going through a rounded quotient.
    q = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    sign = F.when((n < 0) != (d < 0), F.lit(-1.0)).otherwise(F.lit(1.0))
    magnitude = q.cast("double") / F.lit(float(10**scale))
    # Adding 0.0 turns a negative zero into a positive one.
    return sign * magnitude + F.lit(0.0)


def growth_pct(current: Column | str, previous: Column | str) -> Column:
    """``round((x - p) * 100 / p, 2)``; NULL when ``p`` is NULL or 0. Integral inputs."""
    x = _col(current)
    p = _col(previous)
    return round_ratio((x.cast("decimal(38,0)") - p.cast("decimal(38,0)")) * 100, p, 2)


def growth_pct_of_means(
    sum_now: Column, n_now: Column, sum_before: Column, n_before: Column, scale_digits: int = 2
) -> Column:
    """Growth between two means given as exact integer sums and counts.

    With means ``a = s1 / n1`` and ``b = s0 / n0`` the growth ``(a - b) * 100 / b``
    equals ``(s1 * n0 - s0 * n1) * 100 / (s0 * n1)``, a ratio of integers, so it
    is rounded exactly. NULL when the previous mean is NULL or 0.
    """
    s1 = sum_now.cast("decimal(38,0)")
    s0 = sum_before.cast("decimal(38,0)")
    c1 = n_now.cast("decimal(38,0)")
    c0 = n_before.cast("decimal(38,0)")
    return round_ratio((s1 * c0 - s0 * c1) * 100, s0 * c1, scale_digits)


def cents(amount: Column | str) -> Column:
    """A money amount with at most two decimals as whole cents (bigint).

    ``amount * 100`` in double arithmetic is within far less than half a cent of
    the true value for amounts below 2^53 / 100, so rounding it gives the exact
    cents without per-row decimal arithmetic.
    """
    return F.round(_col(amount).cast("double") * 100).cast("bigint")


def wide_sum(whole: Column) -> Column:
    """The sum of bigints as a 38-digit decimal, NULL if there are none.

    The upper and the lower bits are added up apart, so neither sum leaves 64 bits
    within a billion rows, and no row needs decimal arithmetic.
    """
    upper = F.sum(F.shiftright(whole, 30)).cast("decimal(38,0)")
    lower = F.sum(whole.bitwiseAND(F.lit(2**30 - 1).cast("bigint")))
    return (upper * F.lit(2**30) + lower).cast("decimal(38,0)")
