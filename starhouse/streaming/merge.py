"""Upsert batches of rows into a table keyed by one column, the latest row per key winning.

A merge only appends its batch, each row with its position in the feed (batch number, row number); readers take, per
key, the row with the greatest position.  ``max_by`` is a partial aggregation, so even a key holding a large share
of the rows is reduced before the shuffle.  Because the winner depends only on positions, merging a batch again
changes nothing, and only batches whose write was completed and recorded are read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.streaming.commits import read_committed, record_commit

BATCH, POS = "_merge_batch", "_merge_pos"


def latest_rows(rows: DataFrame, key: str) -> DataFrame:
    """Per key, the row with the greatest position."""
    return rows.groupBy(key).agg(F.max_by(F.struct(*rows.columns), F.struct(BATCH, POS)).alias("_w")).select("_w.*")


def read_merged(spark: SparkSession, table_path: str, key: str) -> DataFrame | None:
    """The current row of every key; None before the first merge."""
    stored = read_committed(spark, table_path)
    return None if stored is None else latest_rows(stored, key).drop(BATCH, POS)


def merge_batch(spark: SparkSession, table_path: str, batch: DataFrame, key: str, batch_no: int, position: str) -> None:
    """Merge ``batch`` (rows ordered by column ``position``, those without a key ignored) as batch number ``batch_no``."""
    cols = [c for c in batch.columns if c != position]
    incoming = (batch.where(F.col(key).isNotNull())
                .select(*cols, F.lit(batch_no).cast("long").alias(BATCH), F.col(position).cast("long").alias(POS)))
    attempt = f"batch-{batch_no}-{uuid.uuid4().hex}"
    latest_rows(incoming, key).write.parquet(f"{table_path}/{attempt}")
    record_commit(spark, table_path, batch_no, attempt)
