"""Forecast each product category's monthly sales by exponential smoothing, with the memory chosen by a back-test.

The forecast is a mean of the category's months in which each month weighs ``memory`` times the one after it.  A memory of 0 repeats
the last month; one near 1 takes the mean of all.  Which memory suits the shop is learned from the months before the cutoff: each is
tried at several earlier dates, and the one whose forecasts missed least over all categories is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.text import blank_to_label
from starhouse.session import scratch_path

HORIZON = 3
MEMORIES = [0.0, 0.3, 0.5, 0.65, 0.8, 0.9, 0.97]
#: How many months before the cutoff the back-tests start.
TRIALS = [3, 4, 5, 6, 7, 8]


def category_sales(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per cleaned category and purchase time (``category``, ``at``, ``total``), one row per item and order.

    A product listed under several categories counts under the smallest, an unknown one under 'n/a'.
    """
    known = products.groupBy("product_id").agg(F.min(blank_to_label("product_category_name")).alias("category"))
    lines = items.select("order_id", "product_id", (F.col("price") + F.col("freight_value")).alias("total"))
    sold = lines.join(orders.select("order_id", F.col("order_purchase_timestamp").alias("at")), "order_id")
    return sold.join(known, "product_id", "left").select(F.coalesce("category", F.lit("n/a")).alias("category"), "at", "total")


def forecast_sales(sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """Forecast the three months from ``cutoff``, the first of a month, for each category with earlier ``sales``.

    ``actual`` holds what was sold in the month, 0 if nothing; nothing else depends on sales after the cutoff.
    """
    if cutoff.day != 1:
        raise ValueError("the cutoff must be the first day of a month")
    spark = sales.sparkSession
    monthly = sales.where("at IS NOT NULL").groupBy("category", F.trunc("at", "month").alias("month")).agg(F.sum("total").alias("sales"))
    path = scratch_path(spark, "monthly-sales")
    monthly.write.parquet(path)
    monthly = spark.read.parquet(path)

    back = F.explode(F.array(*map(F.lit, [0, *TRIALS])))
    learned = monthly.where(F.col("month") < F.lit(cutoff)).select("category", F.col("sales").cast("double").alias("sales"),
                                                                   F.months_between(F.lit(cutoff), "month").cast("int").alias("ago"), back.alias("back"))
    learned = learned.withColumn("memory", F.explode(F.array(*map(F.lit, MEMORIES))))
    age = F.col("ago") - F.col("back") - 1  # months between this one and the last known at the time of the forecast
    weight = F.when(age == 0, 1.0).when(age > 0, F.pow("memory", age))
    later = [F.sum(F.when(age == -1 - h, F.col("sales")).otherwise(0.0)).alias(f"later_{h}") for h in range(HORIZON)]
    levels = learned.groupBy("category", "back", "memory").agg(F.sum(F.col("sales") * weight).alias("weighed"), F.max(age).alias("oldest"), *later)
    weights = (1 - F.pow("memory", F.col("oldest") + 1)) / (1 - F.col("memory"))
    levels = levels.where("oldest >= 0").withColumn("forecast", F.greatest(F.col("weighed") / weights, F.lit(0.0)))

    missed = sum(F.abs(F.col("forecast") - F.col(f"later_{h}")) for h in range(HORIZON))
    tried = levels.groupBy("memory").agg(F.sum(F.when(F.col("back") > 0, missed)).alias("missed"))
    best = tried.orderBy(F.col("missed").asc_nulls_last(), "memory").limit(1).select("memory").scalar()
    months = F.explode(F.array(*[F.add_months(F.lit(cutoff), h) for h in range(HORIZON)]))
    wanted = levels.where((F.col("back") == 0) & (F.col("memory") == best)).select("category", months.alias("month_start"), "forecast")
    actual = monthly.select("category", F.col("month").alias("month_start"), F.col("sales").alias("actual"))
    return wanted.join(actual, ["category", "month_start"], "left").select(
        "category", "month_start", "forecast", F.coalesce("actual", F.lit(0)).cast("decimal(21,2)").alias("actual"))
