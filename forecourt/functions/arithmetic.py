"""Exact sums, flags and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_money(amount: Column | str) -> Column:
    """Return the exact decimal sum of an amount column, or 0 if all values are null."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TYPE)


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.expr(f"sum(`{name}`) AS `{name}`") for name in names]


def rounded_ratio(numerator: Column, count: Column, decimal_places: int) -> Column:
    """Return the exact ratio rounded half away from zero, or null if the count is 0.

    Rounding uses integer arithmetic. A floating-point quotient such as 23/40 falls just below the midpoint,
    and a decimal quotient is rounded twice, so either could leave a feature off by one in its last decimal place.
    """
    scale = 10**decimal_places
    rounding_offset = F.when(numerator < 0, -count).otherwise(count)
    scaled_ratio = F.call_function(
        "div", numerator * (2 * scale) + rounding_offset, F.nullifzero(count) * 2
    )
    return scaled_ratio / scale
