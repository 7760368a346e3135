"""Which attempts of which batches were written to the end.

A batch may be written more than once, and an attempt may stop half-way.  A record is added only after a write has
succeeded, and readers use nothing but recorded attempts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

RECORD = "batch bigint, attempt string"


def record_commit(spark: SparkSession, path: str, batch: int, attempt: str) -> None:
    """Note that ``attempt`` (a folder below ``path``) holds all of ``batch``."""
    spark.createDataFrame([(batch, attempt)], RECORD).coalesce(1).write.mode("append").json(f"{path}/commits")


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """One complete attempt's folder per batch; none before the first commit.  Any error but a missing path is raised."""
    try:
        records = spark.read.schema(RECORD).option("mode", "FAILFAST").json(f"{path}/commits")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    chosen: dict[int, str] = {}
    for row in records.orderBy("batch", "attempt").collect():  # a row per batch and attempt
        chosen.setdefault(row["batch"], f"{path}/{row['attempt']}")
    return list(chosen.values())


def read_committed(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of all committed batches; None before the first commit."""
    folders = committed_folders(spark, path)
    return spark.read.parquet(*folders) if folders else None
