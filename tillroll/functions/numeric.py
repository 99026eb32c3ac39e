"""Exact money arithmetic and rounding rules shared by every mart.

Amounts are summed as decimals (exact and independent of partitioning),
rounded half away from zero as decimals, and only then turned into doubles.
Ratios are divided and rounded as decimals too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDED_MONEY_TYPE = "decimal(38,2)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_amount(col: Column | str, places: int = 2) -> Column:
    """Round an exact decimal amount half away from zero, then as double."""
    return F.round(_c(col), places).cast("double")


def round_whole(col: Column | str) -> Column:
    """Round a decimal to a whole number before casting to bigint.

    Casting alone would truncate toward zero.
    """
    return F.round(_c(col), 0).cast("bigint")


def round_ratio(col: Column | str, places: int) -> Column:
    """Round a double ratio half away from zero with the scaled form."""
    scale = 10.0 ** places
    return F.round(_c(col) * F.lit(scale), 0) / F.lit(scale)


def ratio(numerator: Column | str, denominator: Column | str, places: int) -> Column:
    """numerator / denominator, rounded half away from zero; null on a zero or null side.

    The division has 18 decimal places, so a quotient that lies exactly between
    two results is seen as such.  Amounts beyond 13 digits are divided as doubles.
    """
    top, bottom = (_c(x).try_cast("decimal(20,7)") for x in (numerator, denominator))
    exact = F.round(F.try_divide(top, bottom), places).cast("double")
    rough = F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))
    return F.coalesce(exact, round_ratio(rough, places))


def exact_amount(col: Column | str) -> Column:
    """A rounded double amount back as an exact two-place decimal for re-summing."""
    return _c(col).cast(ROUNDED_MONEY_TYPE)
