"""Read the raw feeds kept as Parquet tables, one ``<name>.parquet`` per feed under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse import schemas

KNOWN = set(schemas.BRONZE_FEEDS) | set(schemas.LOOKUPS)


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A feed as a lazy DataFrame; Catalyst prunes its columns and pushes filters into the scan.

    Known feeds are read with their declared schema, which also spares the
    footer-reading job Spark would otherwise run to infer it.
    """
    reader = spark.read.schema(schemas.schema(name)) if name in KNOWN else spark.read
    return reader.parquet(feed_path(root, name))


def read_feeds(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    return {name: read_feed(spark, root, name) for name in names}
