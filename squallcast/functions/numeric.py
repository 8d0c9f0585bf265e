"""Deterministic arithmetic that does not depend on row order or floating-point noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMALS = 6
MILLION = 10**DECIMALS


def is_finite(value: Column) -> Column:
    """Return whether the value is finite, or null for null. NaN gives false because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, else null."""
    return F.when(is_finite(value), value)


def in_range_or_null(value: Column, low: float, high: float) -> Column:
    """Return the value if it is between ``low`` and ``high`` inclusive, else null."""
    return F.when(value.between(low, high), value)


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if it is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def round6(sql_expr: str) -> Column:
    """Round a column or SQL expression to six decimals, half away from zero.

    Spark's ``round`` converts each double to a string first. That only matters near a tie, so other values take a
    fast path through ``rint``.
    """
    scaled = f"({sql_expr}) * {MILLION}"
    can_use_rint = f"abs({scaled} - rint({scaled})) < 0.45D AND abs({scaled}) < 1e13"
    return F.expr(
        f"if({can_use_rint}, rint({scaled}) / {MILLION} + 0D, round({sql_expr}, {DECIMALS}))"
    )


def to_millionths(sql_expr: str) -> Column:
    """Convert to whole millionths, stored as a double. Sums are exact up to nine billion in the original unit."""
    return F.rint(round6(sql_expr) * MILLION)


def from_millionths(millionths: Column) -> Column:
    """Convert millionths back to the original unit; the inverse of ``to_millionths``."""
    return millionths / MILLION


def step_reached(value: Column, num_steps: int) -> Column:
    """Return the largest integer ``k`` with ``value >= k / num_steps``, compared in double precision."""
    nearest = F.rint(value * num_steps)
    return (nearest - indicator(value < nearest / num_steps)).cast("int")


def fraction_digits(numerator: Column, denominator: Column) -> Column:
    """Return the first 60 decimals of an integer ratio, as an array that sorts like the exact fraction.

    Doubles lack the precision to distinguish ratios of very large counts. Distinct fractions with denominators of up
    to 26 digits always differ within these decimals. A zero denominator gives null.
    """
    divisor = F.nullif(denominator.cast("decimal(38,0)"), F.lit(0))
    remainder = numerator.cast("decimal(38,0)")
    digit_groups = []
    for _ in range(5):
        shifted = remainder * F.lit(10**12)
        digit_groups.append(F.call_function("div", shifted, divisor))
        remainder = shifted % divisor
    return F.when(denominator != 0, F.array(*digit_groups))
