"""Numeric expressions: exact decimal arithmetic, safe ratios and board rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used when points travel through decimal arithmetic. Points are sums of
# integer stats times weights with at most a few decimals, so six places hold
# them exactly.
POINTS_DECIMAL = "decimal(38,6)"


def weight_literal(weight: float | int | str | Decimal) -> Column:
    """A scoring weight as an exact decimal literal (0.1 stays exactly 0.1)."""
    value = Decimal(str(weight))
    sign, digits, exponent = value.as_tuple()
    scale = max(0, -exponent)
    precision = max(len(digits), scale) + 1
    return F.lit(str(value)).cast(f"decimal({precision},{scale})")


def as_points_decimal(column: Column | str) -> Column:
    """Carry a points value into exact decimal arithmetic."""
    c = F.col(column) if isinstance(column, str) else column
    return c.cast(POINTS_DECIMAL)


def exact_difference(left: Column | str, right: Column | str) -> Column:
    """``left - right`` computed in decimal and returned as double."""
    return (as_points_decimal(left) - as_points_decimal(right)).cast("double")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator``; null when either is null or the denominator is 0."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))


def round_half_even_tenth(column: Column | str) -> Column:
    """Round to one decimal with halves to even on the double ``x * 10``.

    ``rint(x * 10) / 10``: 0.25 gives 0.2 and 12.25 gives 12.2, where Spark's
    ``round`` (half up) would give 0.3 and 12.3.
    """
    c = F.col(column) if isinstance(column, str) else column
    return F.rint(c.cast("double") * F.lit(10.0)) / F.lit(10.0)
