"""What is known of people over time: their addresses, and how many of them bought in any range of days."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.streaming.commits import committed_folders, record_commit

#: Size of a day's sketch as a power of two; 13 gives a relative error of about 0.9%.
SKETCH_BITS = 13


def purchases_by_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order's person, time and ZIP prefix; orders without a known person or time are left out."""
    joined = orders.select("customer_id", "order_purchase_timestamp").join(
        customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix"), "customer_id")
    return joined.where("customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL")


def address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Where each person lived and when, read from the ZIP prefixes of their successive orders.

    A period starts with the first order and with each order from another ZIP than the one before, and ends where the next one
    starts; the last is open (NULL).  Of several ZIPs at the very same time, the smallest counts.  Orders without a ZIP tell nothing.
    """
    bought = purchases_by_person(orders, customers).where("customer_zip_code_prefix IS NOT NULL")
    at = bought.groupBy("customer_unique_id", F.col("order_purchase_timestamp").alias("valid_from")).agg(
        F.min("customer_zip_code_prefix").alias("customer_zip_code_prefix"))
    by_time = Window.partitionBy("customer_unique_id").orderBy("valid_from")
    moved = at.withColumn("before", F.lag("customer_zip_code_prefix").over(by_time)).where(
        ~F.col("before").eqNullSafe(F.col("customer_zip_code_prefix")))
    return moved.select("customer_unique_id", "customer_zip_code_prefix", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"))


def store_daily_buyers(orders: DataFrame, customers: DataFrame, path: str) -> None:
    """Store a sketch of the people who bought on each day that ``path`` does not hold yet.

    Days already stored are neither read nor written again, so a new day costs only its own orders.  Sketches can be merged: a
    person who bought on several days counts once in a range.
    """
    spark = orders.sparkSession
    day = F.to_date("order_purchase_timestamp")
    folders = committed_folders(spark, path)
    if folders:
        orders = orders.join(spark.read.parquet(*folders).select("day"), day == F.col("day"), "left_anti")
    sketches = purchases_by_person(orders, customers).groupBy(day.alias("day")).agg(
        F.hll_sketch_agg("customer_unique_id", F.lit(SKETCH_BITS)).alias("buyers"))
    attempt = f"days-{uuid.uuid4().hex}"
    sketches.write.parquet(f"{path}/{attempt}")
    record_commit(spark, path, len(folders), attempt)


def month_ranges(spark: SparkSession, path: str) -> DataFrame:
    """All ranges of whole months (``first_day``, ``last_day``) between the first and the last stored day."""
    ends = spark.read.parquet(*committed_folders(spark, path)).agg(F.trunc(F.min("day"), "month").alias("first"), F.trunc(F.max("day"), "month").alias("last"))
    months = lambda a, b: F.sequence(F.col(a), F.col(b), F.expr("INTERVAL 1 MONTH"))
    started = ends.where("first IS NOT NULL").select("last", F.explode(months("first", "last")).alias("first_day"))
    ended = started.select("first_day", F.explode(months("first_day", "last")).alias("last_month"))
    return ended.select("first_day", F.last_day("last_month").alias("last_day"))


def buyers_in_ranges(spark: SparkSession, path: str, ranges: DataFrame) -> DataFrame:
    """About how many distinct people bought in each range of days, both ends included, from the stored sketches alone.

    A range is matched to its days by their dates, so only stored days, never orders, are combined.
    """
    days = spark.read.parquet(*committed_folders(spark, path))
    wanted = ranges.select("first_day", "last_day").distinct()
    inside = wanted.withColumn("day", F.explode(F.expr("sequence(first_day, last_day)"))).join(days, "day")
    found = inside.groupBy("first_day", "last_day").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"))
    return wanted.join(found, ["first_day", "last_day"], "left").select("first_day", "last_day", F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"))
