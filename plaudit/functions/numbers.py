"""Rounding and exact weighted arithmetic.

Weights have two decimal places. They are summed as integer hundredths (``cents``), and weighted
scores as ``points``, so that a mean does not depend on the order in which Spark aggregates rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, floor, lit, pmod, when


def to_hundredths(value: Column) -> Column:
    """Convert to the nearest integer number of hundredths, rounding ties up."""
    return floor(value * 100.0 + 0.5)


def round2(value: Column) -> Column:
    """Round the binary floating-point value to two decimals for storage: 1.005 gives 1.0."""
    return to_hundredths(value) / 100.0


def round1(value: Column | str) -> Column:
    """Round the value's decimal representation to one decimal for reports: 39.95 gives 40.0."""
    return F.round(value, 1)


def round1_quotient(numerator: Column, denominator: Column) -> Column:
    """Return ``round1`` of the exact quotient of two integers, or null if the denominator is 0."""
    dividend = F.abs(numerator).cast("decimal(20,0)")
    divisor = F.abs(denominator).cast("decimal(20,0)")
    tenths = call_function("div", dividend * 20 + divisor, divisor * 2)
    is_negative = (numerator < 0) != (denominator < 0)
    return when(denominator != 0, when(is_negative, -tenths).otherwise(tenths) / 10.0)


def cents() -> Column:
    """Return ``weight`` in integer hundredths."""
    return to_hundredths(col("weight"))


def points() -> Column:
    """Return ``sentiment_score`` multiplied by the weight in hundredths."""
    return col("sentiment_score") * cents()


def band(value: Column, boundaries: Sequence[float]) -> Column:
    """Return the bucket index (the number of boundaries <= value), or null for a null value."""
    return sum(((value >= boundary).cast("int") for boundary in boundaries), lit(0))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))
