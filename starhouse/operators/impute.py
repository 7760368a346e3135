"""Imputation: group medians, origin slopes, a global median and the milestone timeline repair.

Statistics are fitted and applied in one lazy plan, so no value is collected
to the driver: per-group statistics are small aggregates joined back on the
group, and table-wide ones are scalar subqueries, which Spark evaluates once
and hands to every task as a literal (and prunes when a query does not use
the repaired column at all).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.functions.numeric import round_half_away, round_half_even
from starhouse.operators.clean import complete_cases
from starhouse.operators.stats import exact_medians

def group_medians(df: DataFrame, by: str, cols: list[str], prefix: str = "median_") -> DataFrame:
    """Interpolated median of each column per group, over rows where all ``cols`` are non-NULL.

    Spark's ``median`` buffers the distinct values of a group, which suits
    bounded measurements such as sizes in centimetres.
    """
    rows = complete_cases(df, cols)
    return rows.groupBy(by).agg(*[F.median(c).cast("double").alias(prefix + c) for c in cols])


def impute_group_median(df: DataFrame, by: str, cols: list[str], medians: DataFrame,
                        prefix: str = "median_", raw_prefix: str = "raw_", keep: list[str] = ()) -> DataFrame:
    """A NULL or zero value takes its group median, rounded half to even; negatives stay.

    Also adds ``raw_<col>``: the unrounded value used later (a double), equal to
    the original where it was kept.  A group without a median leaves NULL.
    ``keep`` names further columns of ``medians`` to carry along (e.g. a slope
    fitted in the same aggregation), so one join serves several imputations.
    """
    joined = df.join(medians, by, "left")
    raw = {raw_prefix + c: F.coalesce(F.nullif(F.col(c), F.lit(0)).cast("double"), F.col(prefix + c))
           for c in cols}
    out = joined.withColumns(raw)
    out = out.withColumns({c: round_half_even(F.col(raw_prefix + c)) for c in cols})
    return out.select(*df.columns, *raw.keys(), *keep)


def _volume(cols: list[str]) -> F.Column:
    """Product of integer columns as an exact decimal, so it cannot overflow."""
    return reduce(lambda a, b: a * b, [F.col(c).cast(T.DecimalType(38, 0)) for c in cols])


def fit_origin_slope(df: DataFrame, by: str, x_cols: list[str], y: str) -> DataFrame:
    """Per group, the least-squares slope through the origin of ``y`` on the product of ``x_cols``.

    ``slope = sum(v * y) / sum(v * v)`` over rows whose ``y`` and ``x_cols`` are
    all above 0; ``training_rows`` is how many rows were used.
    """
    rows = complete_cases(df, [y, *x_cols], positive=True)
    v = _volume(x_cols).cast("double")
    return (rows.groupBy(by)
            .agg((F.sum(v * F.col(y).cast("double")) / F.sum(v * v)).alias("slope"),
                 F.count(F.lit(1)).alias("training_rows")))


def impute_by_slope(df: DataFrame, by: str, raw_cols: list[str], y: str, slopes: DataFrame | None) -> DataFrame:
    """A NULL or non-positive ``y`` becomes round(slope * product of ``raw_cols``), half away from zero.

    With ``slopes`` None, ``df`` already carries its group's ``slope`` column.
    """
    joined = df if slopes is None else df.join(slopes.select(by, "slope"), by, "left")
    v = reduce(lambda a, b: a * b, [F.col(c) for c in raw_cols])
    fixed = F.when(F.col(y).isNull() | (F.col(y) <= 0), round_half_away(F.col("slope") * v)).otherwise(F.col(y))
    return joined.withColumn(y, fixed.cast("int")).select(*[c for c in df.columns if c != "slope"])


def impute_global_median(df: DataFrame, col: str, invalid: F.Column | None = None) -> DataFrame:
    """A NULL takes the median of all non-NULL values of the column, rounded half away from zero.

    With ``invalid`` (e.g. ``score <= 0``), values matching it are replaced
    too; the median is still taken over all non-NULL values.  The median is a
    scalar subquery, computed once and handed to every task as a literal;
    ``median`` buffers distinct values, which suits bounded scores.
    """
    median = df.agg(F.median(col)).scalar()
    dtype = df.schema[col].dataType
    fill = round_half_away(median, dtype)
    replace = F.col(col).isNull() if invalid is None else (F.col(col).isNull() | invalid)
    return df.withColumn(col, F.when(replace, fill).otherwise(F.col(col)))


MILESTONES = ["order_purchase_timestamp", "order_approved_at",
              "order_delivered_carrier_date", "order_delivered_customer_date"]
GAPS = ["approve_gap", "carrier_gap", "delivery_gap"]


def training_orders(orders: DataFrame, milestones: list[str] = MILESTONES, status: str = "delivered") -> DataFrame:
    """Delivered orders whose milestones are all present and strictly increasing."""
    return complete_cases(orders.where(F.col("order_status") == status), milestones, increasing=True)


def _micros(a: str, b: str) -> F.Column:
    return F.expr(f"timestampdiff(MICROSECOND, `{a}`, `{b}`)")


def median_gaps_micros(orders: DataFrame, milestones: list[str] = MILESTONES) -> DataFrame:
    """One row: the exact median gap between consecutive milestones, in microseconds (doubles).

    The three gaps are medians of one grouped computation; without training rows they are NULL.
    """
    rows = training_orders(orders, milestones)
    gaps = F.array(*[F.struct(F.lit(g).alias("gap"), _micros(a, b).alias("us"))
                     for g, (a, b) in zip(GAPS, zip(milestones, milestones[1:]))])
    med = exact_medians(rows.select(F.inline(gaps)), "gap", "us")
    return med.agg(*[F.max(F.when(F.col("gap") == g, F.col("median"))).alias(g) for g in GAPS])


def median_gaps(orders: DataFrame, milestones: list[str] = MILESTONES) -> DataFrame:
    """One row with the three median gaps as day-to-second intervals (NULL without training rows)."""
    us = median_gaps_micros(orders, milestones)
    return us.select(*[
        F.expr(f"make_dt_interval(0, 0, 0, CAST(round({g}) / 1000000 AS DECIMAL(18, 6)))").alias(g) for g in GAPS
    ])


def repair_timeline(orders: DataFrame, gaps_micros: DataFrame, milestones: list[str] = MILESTONES,
                    apply_where: F.Column | None = None) -> DataFrame:
    """Left to right, a milestone that is NULL or not after the repaired previous one becomes that one plus its gap.

    A comparison with a NULL side keeps the value; NULL plus a gap is NULL.
    The first milestone never changes.  Every order is repaired unless
    ``apply_where`` restricts the repair (e.g. to delivered orders).
    """
    out = orders.withColumn("_gaps", gaps_micros.select(F.struct(*GAPS)).scalar())
    prev = milestones[0]
    for gap, m in zip(GAPS, milestones[1:]):
        shifted = F.timestamp_add("MICROSECOND", F.round(F.col("_gaps").getField(gap)).cast("long"), F.col(prev))
        bad = F.col(m).isNull() | (F.col(m) <= F.col(prev))
        if apply_where is not None:
            bad = bad & apply_where
        out = out.withColumn(m, F.when(bad, shifted).otherwise(F.col(m)))
        prev = m
    return out.drop("_gaps")
