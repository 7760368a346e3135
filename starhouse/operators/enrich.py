"""Lookups and joins that enrich rows: state names, ZIP positions, order context."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.numeric import to_scale
from starhouse.functions.text import strip_spaces


def expand_code(df: DataFrame, col: str, lookup: DataFrame, abbr_col: str, trim: bool,
                code: str = "state_code", name: str = "state_name") -> DataFrame:
    """Swap a code for its name and keep the code in ``abbr_col``; rows with an unknown code drop out.

    Exact, case-sensitive inner join; a code listed k times yields k rows.
    """
    lk = lookup.select(F.col(code).alias("_code"), F.col(name).alias("_name"))
    joined = df.join(lk, df[col] == lk["_code"], "inner")
    fix = strip_spaces if trim else (lambda c: F.col(c))
    out = [fix("_name").alias(col) if c == col else F.col(c) for c in df.columns]
    return joined.select(*out, fix("_code").alias(abbr_col))


def attach_coordinates(df: DataFrame, zip_col: str, points: DataFrame, lat_name: str, lng_name: str,
                       zip_key: str = "zip", lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Add the position of each row's ZIP; an unknown or NULL ZIP gets (0, 0), never NULL.

    ``points`` must hold one row per ZIP (aggregate first), so the join never multiplies rows.
    """
    p = points.select(F.col(zip_key).alias("_zip"), F.col(lat).alias("_lat"), F.col(lng).alias("_lng"))
    joined = df.join(p, df[zip_col] == p["_zip"], "left")
    return joined.select(
        *df.columns,
        to_scale(F.coalesce(F.col("_lat"), F.lit(0))).alias(lat_name),
        to_scale(F.coalesce(F.col("_lng"), F.lit(0))).alias(lng_name),
    )


ORDER_CONTEXT = ["customer_id", "order_status", "order_purchase_timestamp"]


def join_order_lines(items: DataFrame, orders: DataFrame, context: list[str] = ORDER_CONTEXT) -> DataFrame:
    """Give each item line its order's context; orphan items and empty orders drop out."""
    return items.join(orders.select("order_id", *context), "order_id", "inner")


def resolve_keys(df: DataFrame, lookups: list[tuple[DataFrame, str, str, str]]) -> DataFrame:
    """Map natural keys to surrogate keys with left joins; a miss keeps the row with a NULL key.

    ``lookups`` holds (dimension, natural key column in the dimension, column in
    ``df``, surrogate key column).  A natural key present k times in a
    dimension yields k rows, exactly as a join on the key would.
    """
    out = df
    for dim, natural, col, key in lookups:
        m = dim.select(F.col(natural).alias(f"_nk_{key}"), key)
        out = out.join(m, out[col] == m[f"_nk_{key}"], "left").drop(f"_nk_{key}")
    return out
