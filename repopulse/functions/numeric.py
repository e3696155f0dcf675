"""Exact rounding for averages, ratios and display values.

Averages in the marts are means of values that carry two decimals (hours
rounded to hundredths, whole counters).  Averaging them as doubles and then
rounding can land either side of a half, so the means are computed on whole
hundredths with integer arithmetic and rounded half away from zero.  This is
exact at any row count, and the sums and counts are plain additive
aggregates, so Spark combines them map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from repopulse.functions.time import idiv


def hundredths(x: Column) -> Column:
    """A value with at most two decimals as a whole number of hundredths."""
    return F.round(x.cast("double") * F.lit(100.0)).cast("long")


def round_half_away(num: Column, den: Column) -> Column:
    """``num / den`` rounded to a whole number, halves away from zero.

    Integer arithmetic on BIGINTs; ``den`` must be positive.
    """
    q = idiv(F.abs(num) * 2 + den, den * 2)
    return F.when(num < 0, -q).otherwise(q)


def mean_aggs(h: Column, name: str) -> list[Column]:
    """Aggregates feeding :func:`rounded_mean`: sum and count of hundredths."""
    return [F.sum(h).alias(f"{name}__sum"), F.count(h).alias(f"{name}__n")]


def rounded_mean(name: str) -> Column:
    """Mean to 2 places (half away from zero) from the columns that
    :func:`mean_aggs` produced under ``name``; NULL when nothing was
    averaged.  Integer arithmetic: ``(2 * |sum| + n) div (2 * n)``
    hundredths, with the sign of the sum."""
    s, n = f"`{name}__sum`", f"`{name}__n`"
    return F.expr(
        f"CASE WHEN {n} > 0 THEN signum({s}) * CAST((2 * abs({s}) + {n}) div (2 * {n}) AS DOUBLE) / 100.0 END"
    )


def ratio_to_hundredths(num: Column, den: int) -> Column:
    """``num / den`` rounded to 2 places half away from zero, as a double
    (426 / 12 gives 35.5, 7 / 12 gives 0.58)."""
    return round_half_away(num.cast("long") * 100, F.lit(int(den)).cast("long")).cast(
        "double"
    ) / F.lit(100.0)


def display_round1(x: Column) -> Column:
    """One decimal for display: ten times the double to the nearest integer,
    halves to even, divided by ten (26.25 becomes 26.2)."""
    return F.rint(x * F.lit(10.0)) / F.lit(10.0)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
