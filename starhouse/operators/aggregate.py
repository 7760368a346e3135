"""Aggregations: collapsing GPS samples per ZIP, distinct members with counts, per-key totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.functions.numeric import to_scale


def exact_mean(c: str) -> Column:
    """Mean of a decimal column as sum / count, kept exact to well below the 16th decimal."""
    return F.sum(F.col(c).cast(T.DecimalType(38, 16))) / F.count(F.col(c)).cast(T.DecimalType(20, 0))


def collapse_points(df: DataFrame, key: str, lat: str, lng: str, city: str, state: str) -> DataFrame:
    """One row per key (NULL is one group): mean position rounded to 16 decimals, smallest city and state.

    City and state are chosen independently, each the minimum non-NULL value
    in binary (code point) order; ``samples`` counts the rows of the key.
    """
    return df.groupBy(key).agg(
        to_scale(exact_mean(lat)).alias(lat),
        to_scale(exact_mean(lng)).alias(lng),
        F.min(city).alias(city),
        F.min(state).alias(state),
        F.count(F.lit(1)).alias("samples"),
    )


def distinct_members(df: DataFrame, expr: Column, name: str, count_name: str = "orders") -> DataFrame:
    """Distinct values of ``expr``, NULL included, with the number of rows carrying each."""
    return df.groupBy(expr.alias(name)).agg(F.count(F.lit(1)).alias(count_name))


def key_totals(df: DataFrame, key: str, amounts: dict[str, str], count_name: str = "items") -> DataFrame:
    """Per key: the number of rows and the exact sum of each amount column."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name),
        *[F.sum(src).alias(dst) for dst, src in amounts.items()],
    )
