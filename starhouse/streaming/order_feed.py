"""Append order feed files to bronze as they arrive, each row exactly once.

A Structured Streaming file source lists new files in the watched folder and
records which ones it has taken in its checkpoint; the Parquet file sink
commits each micro-batch through its own metadata log.  Together they give
exactly-once appends across stops and restarts: a processed file is never read
again and a half-written batch is never visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse import schemas
from starhouse.sources.csv import NULL_SENTINEL, TIMESTAMP_FORMAT


def order_file_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = (spark.readStream.schema(schemas.schema("shop_orders"))
              .option("header", True).option("sep", ",").option("quote", '"').option("escape", '"')
              .option("nullValue", NULL_SENTINEL).option("mode", "FAILFAST")
              .option("timestampNTZFormat", TIMESTAMP_FORMAT))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(source_dir)


def stream_order_feed(spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Process every file now in ``source_dir`` that earlier runs have not taken, then stop."""
    query = (order_file_stream(spark, source_dir, max_files_per_trigger).writeStream
             .format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True)
             .start(table_path))
    query.awaitTermination()


def read_bronze_orders(spark: SparkSession, table_path: str) -> DataFrame:
    """The appended table; the sink's metadata log hides files of uncommitted batches."""
    return spark.read.schema(schemas.schema("shop_orders")).parquet(table_path)
