"""Report item lines that reached the carrier after their shipping limit, while orders and lines both keep arriving.

The two streams are joined as they come.  Whichever row of a pair arrives first waits in the join's state for the other, for as long as
that takes, and a late line is reported in the batch that completes its pair.  The state, and with it the progress of both streams, lies
in the checkpoint folder, so a stopped job goes on where it was and reports nothing twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse import schemas

REPORT = ["order_id", "order_item_id", "seller_id", "shipping_limit_date", "order_delivered_carrier_date"]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def late_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each late line once, from tables or streams.  Orders that have not reached the carrier are left out before the join."""
    lines = items.select("order_id", "order_item_id", "seller_id", "shipping_limit_date").where("order_id IS NOT NULL AND shipping_limit_date IS NOT NULL")
    sent = orders.select("order_id", "order_delivered_carrier_date").where("order_id IS NOT NULL AND order_delivered_carrier_date IS NOT NULL")
    late = lines.join(sent, "order_id").where(F.col("order_delivered_carrier_date") > F.col("shipping_limit_date"))
    return late.select(*REPORT).dropDuplicates()


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on the executors' disks, not in their memory."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)


def stream_late_dispatches(spark: SparkSession, items_source: str, orders_source: str, table_path: str, checkpoint_path: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Append the late lines that the files arrived since the last run reveal to ``table_path``, then stop.

    The number of state partitions is that of ``spark.sql.shuffle.partitions`` in the first run.
    """
    def arriving(table: str, source: str) -> DataFrame:
        reader = spark.readStream.schema(schemas.schema(table))
        return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(source)

    late = late_lines(arriving("order_items", items_source), arriving("shop_orders", orders_source))
    with _state_on_disk(spark):
        query = (late.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path)
                 .trigger(availableNow=True).start(table_path))
        query.awaitTermination()


def read_late_dispatches(spark: SparkSession, table_path: str) -> DataFrame:
    """The lines reported so far; rows of unfinished batches stay hidden."""
    return spark.read.parquet(table_path)
