"""Exact money arithmetic.

Amounts travel as doubles but are summed and averaged as decimals, so that a
total is the same however the rows are partitioned, and rounding is half away
from zero on the exact value (``round(1.005, 2) = 1.01``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for cent amounts summed over very large groups.
EXACT = "decimal(24,6)"


def exact(c: Column) -> Column:
    return c.cast(EXACT)


def sum_exact(c: Column) -> Column:
    """Sum of amounts as a decimal (NULL when every input is NULL)."""
    return F.sum(exact(c))


def avg_exact(c: Column) -> Column:
    return F.avg(exact(c))


def to_double(c: Column) -> Column:
    return c.cast("double")


def round_half_up(c: Column, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals and return a double.

    Doubles are first taken at their shortest decimal form, so the tie rule
    applies to the value a person reads, not to its binary neighbour.
    """
    return F.round(c.try_cast("decimal(38,10)"), digits).cast("double")


def to_cents(c: Column, precision: int = 12) -> Column:
    """Decimal money rounded half up to cents. An amount too large for its type is an error."""
    return F.round(c.cast("decimal(38,10)"), 2).cast(f"decimal({precision},2)")


def pct(numer: Column, denom: Column, digits: int = 2) -> Column:
    """numer x 100 / denom rounded; NULL when denom is NULL or 0."""
    return ratio(numer, denom, digits, times=100)


def ratio(numer: Column, denom: Column, digits: int, times: int = 1) -> Column:
    """numer x times / denom, rounded half away from zero once, on the exact quotient.

    A decimal division would round to its own scale first. Here the quotient is a whole number
    of units of the last digit: (2 x numer + denom) div (2 x denom).
    """
    n, d = exact(numer), exact(denom)
    doubled = F.abs(n) * F.lit(2 * times * 10 ** digits)
    by = F.nullif(F.abs(d), F.lit(0).cast(EXACT))
    units = F.call_function("div", doubled + by, by * F.lit(2))
    return F.when(F.signum(n) * F.signum(d) < 0, -units).otherwise(units).cast("double") / F.lit(10 ** digits)


def mean(c: Column, digits: int, times: int = 1, per: int = 1) -> Column:
    """Average of amounts x times / per, rounded once; NULL without any."""
    return ratio(sum_exact(c), F.count(c) * F.lit(per), digits, times)
