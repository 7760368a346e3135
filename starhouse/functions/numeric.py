"""Rounding and fixed-point expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def round_half_even(c: Column, to: T.DataType = T.IntegerType()) -> Column:
    """Round a double to an integer, ties to even (10.5 -> 10, 3.5 -> 4)."""
    return F.bround(c, 0).cast(to)


def round_half_away(c: Column, to: T.DataType = T.IntegerType()) -> Column:
    """Round to an integer, ties away from zero (2.5 -> 3, -2.5 -> -3)."""
    return F.round(c, 0).cast(to)


def to_scale(c: Column, precision: int = 20, scale: int = 16) -> Column:
    """Round half away from zero to ``scale`` decimals and store as decimal(precision, scale)."""
    return F.round(c, scale).cast(T.DecimalType(precision, scale))
