"""Daily revenue kept up to date as item lines stream in.

Each micro-batch joins its lines to the (static) orders, reduces them to one
row per (purchase date, order) and writes that partial result under its own
batch id.  Spark replays an unfinished batch with the same id and the same
lines; each attempt writes its own folder and is recorded once complete, and readers take one recorded
attempt per batch id, so neither a replay nor a stopped attempt distorts the figures.  The daily figures are a
small aggregation over the partial results, which stays exact for distinct orders because every
partial row keeps its order id.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.streaming.commits import read_committed, record_commit


def order_dates(orders: DataFrame) -> DataFrame:
    """(order_id, purchase_date) of every order row; repeated order rows stay repeated."""
    return orders.select("order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))


def _partial(lines: DataFrame, dates: DataFrame) -> DataFrame:
    joined = lines.select("order_id", "price", "freight_value").join(dates, "order_id", "inner")
    return (joined.groupBy("purchase_date", "order_id")
            .agg(F.sum(F.col("price") + F.col("freight_value")).alias("revenue"),
                 F.count(F.lit(1)).alias("items")))


def stream_daily_sales(spark: SparkSession, items_source: str, items_schema: T.StructType, orders: DataFrame,
                       state_path: str, checkpoint_path: str, source_format: str = "parquet",
                       max_files_per_trigger: int | None = None) -> None:
    """Fold every new item file into the per-batch partial results, then stop.

    The orders side is reduced to (order_id, purchase_date), hash-partitioned
    on order_id and persisted once for the run, so each micro-batch shuffles
    only its own lines instead of the whole orders table.
    """
    reader = spark.readStream.schema(items_schema).format(source_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(items_source)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dates = order_dates(orders).repartition(partitions, "order_id").persist(StorageLevel.MEMORY_AND_DISK)

    def fold(batch: DataFrame, batch_id: int) -> None:
        attempt = f"batch-{batch_id}-{uuid.uuid4().hex}"
        _partial(batch, dates).write.parquet(f"{state_path}/{attempt}")
        record_commit(spark, state_path, batch_id, attempt)

    try:
        query = (lines.writeStream.foreachBatch(fold)
                 .option("checkpointLocation", checkpoint_path)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        dates.unpersist()


def daily_sales(spark: SparkSession, state_path: str) -> DataFrame:
    """Current daily figures: revenue, joined item rows and distinct orders per purchase date."""
    parts = read_committed(spark, state_path)
    if parts is None:
        parts = spark.createDataFrame([], "purchase_date date, order_id string, revenue decimal(21,2), items bigint")
    return (parts.groupBy("purchase_date")
            .agg(F.sum("revenue").cast(T.DecimalType(21, 2)).alias("revenue"),
                 F.sum("items").alias("items"),
                 F.count_distinct("order_id").alias("orders")))


def daily_sales_batch(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """The same figures computed in one batch, for comparison with the streamed result."""
    p = _partial(lines, order_dates(orders))
    return (p.groupBy("purchase_date")
            .agg(F.sum("revenue").cast(T.DecimalType(21, 2)).alias("revenue"),
                 F.sum("items").alias("items"), F.count_distinct("order_id").alias("orders")))
