"""Value cleaning: defaults, labels for missing text, alias-based spelling correction, training filters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions.text import blank_to_label, null_to_label, strip_spaces


def fill_defaults(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """NULL in each named column becomes its default; other values, negatives included, stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def label_blank(df: DataFrame, cols: list[str], label: str = "n/a") -> DataFrame:
    """Trim; NULL or blank becomes ``label``."""
    return df.withColumns({c: blank_to_label(c, label) for c in cols})


def label_null(df: DataFrame, cols: list[str], label: str = "n/a") -> DataFrame:
    """NULL becomes ``label``; other values are trimmed, so a blank becomes ''."""
    return df.withColumns({c: null_to_label(c, label) for c in cols})


def alias_map(aliases: DataFrame, scope: str) -> DataFrame:
    """One row per alias of ``scope`` with its target; an alias with two targets fails the job."""
    conflict = F.raise_error(F.concat(F.lit(f"city alias with conflicting targets ({scope}): "), F.col("alias")))
    return (aliases.where(F.col("scope") == scope)
            .groupBy("alias")
            .agg(F.when(F.count_distinct("city") > 1, conflict).otherwise(F.min("city")).alias("_canonical")))


def canonicalize(df: DataFrame, col: str, aliases: DataFrame, scope: str, trim_key: bool) -> DataFrame:
    """Replace a known wrong spelling once (never chained); otherwise trim and keep the case.

    The lookup key is the lower-cased value, trimmed first when ``trim_key``.
    """
    amap = alias_map(aliases, scope)
    key = F.lower(strip_spaces(col) if trim_key else F.col(col))
    keyed = df.withColumn("_alias_key", key)
    joined = keyed.join(amap, keyed["_alias_key"] == amap["alias"], "left")
    return joined.withColumn(col, F.coalesce(F.col("_canonical"), strip_spaces(col))).select(*df.columns)


def complete_cases(df: DataFrame, cols: list[str], positive: bool = False, increasing: bool = False) -> DataFrame:
    """Rows fit to learn from: all ``cols`` non-NULL, optionally all above 0 or strictly increasing."""
    conds: list[Column] = [F.col(c).isNotNull() for c in cols]
    if positive:
        conds += [F.col(c) > 0 for c in cols]
    if increasing:
        conds += [F.col(a) < F.col(b) for a, b in zip(cols, cols[1:])]
    return df.where(reduce(lambda a, b: a & b, conds))
