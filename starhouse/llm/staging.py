"""Intermediate tables, written once to the cluster's shared checkpoint folder and read back.

A written table cuts the lineage: a lost executor costs only the running tasks, never the stages
that came before, and every later reader sees the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.session import scratch_path


def stage(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet to a new folder below ``spark.checkpoint.dir`` and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


BATCH_SIZE, BATCH_BYTES, UNSET = "spark.sql.execution.arrow.maxBytesPerBatch", "4m", "1b"


def bound_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of 4 MB instead of 64 MB, unless the session has a size of its own.

    Executors and their Python workers hold several batches each and keep what memory they once took.
    """
    if spark.conf.get(BATCH_SIZE, UNSET) == UNSET:
        spark.conf.set(BATCH_SIZE, BATCH_BYTES)
