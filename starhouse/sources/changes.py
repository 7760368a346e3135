"""Stored versions of a table, and what changed between two of them.

A version is stored in buckets, each with a digest of its rows.  A comparison first compares the digests and then reads only the buckets
whose digests differ, so what it costs follows the size of the change and not that of the table.  This pays when rows that change
together share buckets; orders, for example, change in the weeks after their purchase, so they are bucketed by purchase month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "_bucket"


def _hash(columns: list[str], seed: int) -> Column:
    """A hash of whole rows.  Spark's hash skips NULLs, so each value is preceded by whether it is missing."""
    return F.xxhash64(F.lit(seed), *[part for c in columns for part in (F.col(c).isNull(), F.col(c))])


def store_version(rows: DataFrame, path: str, group: Column) -> None:
    """Store ``rows`` at the new ``path`` with a bucket, and its digest, for each value of ``group``, a short text.

    Both versions of a comparison must be stored with the same ``group``.
    """
    spark, columns = rows.sparkSession, rows.columns
    bucket = F.concat(F.lit("b-"), F.coalesce(group, F.lit("")))
    # Rebalancing gathers a bucket in few files and yet splits one that is too large for a task.
    rows.withColumn(BUCKET, bucket).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{path}/rows")
    rows.limit(0).write.parquet(f"{path}/columns")  # a version without rows has no files that tell its columns
    total = lambda seed: F.sum(_hash(columns, seed).cast("decimal(20,0)"))
    stored = spark.read.schema(rows.withColumn(BUCKET, bucket).schema).parquet(f"{path}/rows")
    stored.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("rows"), total(1).alias("first"), total(2).alias("second")).write.parquet(f"{path}/digests")


def changed_buckets(spark: SparkSession, old: str, new: str) -> tuple[list[str], list[str]]:
    """The folders of the old and of the new version whose rows differ.  Their number depends on the buckets, not on the rows."""
    digests = [spark.read.parquet(f"{path}/digests") for path in (old, new)]
    sides = [d.select(BUCKET, F.struct("rows", "first", "second").alias(side)) for d, side in zip(digests, ("old", "new"))]
    differ = sides[0].join(sides[1], BUCKET, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    found = differ.select(BUCKET, F.col("old").isNotNull().alias("old"), F.col("new").isNotNull().alias("new")).orderBy(BUCKET).collect()
    return tuple([f"{path}/rows/{BUCKET}={r[BUCKET]}" for r in found if r[side]] for path, side in ((old, "old"), (new, "new")))


def changes_between(spark: SparkSession, old: str, new: str) -> DataFrame:
    """The distinct rows that the stored versions ``old`` and ``new`` hold a different number of times.

    ``change`` is 'added' or 'removed' and ``copies`` how many more or fewer there are.  NULLs are equal to each other.  The old version
    without the removed copies and with the added ones is the new version.
    """
    schema = spark.read.parquet(f"{new}/columns").schema
    sides = [spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
             for folders in changed_buckets(spark, old, new)]
    counted = sides[0].withColumn("_copies", F.lit(-1)).unionByName(sides[1].withColumn("_copies", F.lit(1)))
    net = counted.groupBy(*schema.names).agg(F.sum("_copies").alias("_copies")).where("_copies != 0")
    return net.select(*schema.names, F.when(F.col("_copies") > 0, "added").otherwise("removed").alias("change"), F.abs("_copies").alias("copies"))
