"""Exact medians that stay bounded in memory at any scale.

Spark's ``median`` keeps every distinct value of a group in one buffer, which
is fine for centimetres or review scores but not for durations measured in
microseconds over billions of orders.  ``exact_medians`` instead counts rows
per distinct (group, value) — a partial aggregation, so hot values collapse
map-side — and narrows down on the two middle ranks of each group with value
histograms: each round keeps, per group and rank, the one bucket out of
``BUCKETS`` that holds the rank.  After ``ROUNDS`` rounds a group's candidate
values are few and a small window finds the exact values at those ranks.
The two bands of each group are broadcast, so the counts are never shuffled on a group key that has few values.
Everything stays one lazy Spark plan; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 65536
ROUNDS = 2


def _at_rank(hits: DataFrame, keys: list[str], order: str, weight: str) -> DataFrame:
    """Rows of ``hits`` whose cumulative ``weight`` (in ``order``, per ``keys``) first reaches rank ``r``."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hits.withColumn("_cum", F.sum(weight).over(w))
    return cum.where((F.col("_cum") - F.col(weight) < F.col("r")) & (F.col("_cum") >= F.col("r")))


def exact_medians(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group, the exact median of a long-valued column (mean of the two middle values).

    NULL values are ignored; groups without values are absent.  Columns: ``group``, ``median`` (double).
    """
    counts = (df.select(group, F.col(value).cast("long").alias("v")).where(F.col("v").isNotNull())
              .groupBy(group, "v").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy(group).agg(F.sum("n").alias("total"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    ranks = F.array(F.struct(F.lit(0).alias("which"), F.floor((F.col("total") + 1) / 2).cast("long").alias("r")),
                    F.struct(F.lit(1).alias("which"), F.ceil((F.col("total") + 1) / 2).cast("long").alias("r")))
    bands = totals.select(group, "lo", "hi", F.inline(ranks))
    keys = [group, "which"]
    for _ in range(ROUNDS):
        j = counts.join(F.broadcast(bands), group).where(F.col("v").between(F.col("lo"), F.col("hi")))
        width = (F.col("hi") - F.col("lo") + 1).cast("double")
        j = j.withColumn("b", F.floor((F.col("v") - F.col("lo")).cast("double") / width * BUCKETS).cast("long"))
        per_bucket = j.groupBy(group, "which", "r", "b").agg(
            F.sum("n").alias("c"), F.min("v").alias("blo"), F.max("v").alias("bhi"))
        picked = _at_rank(per_bucket, keys, "b", "c")
        bands = picked.select(group, "which", F.col("blo").alias("lo"), F.col("bhi").alias("hi"),
                              (F.col("r") - (F.col("_cum") - F.col("c"))).alias("r"))
    final = counts.join(F.broadcast(bands), group).where(F.col("v").between(F.col("lo"), F.col("hi")))
    middle = _at_rank(final.select(group, "which", "r", "v", "n"), keys, "v", "n")
    return middle.groupBy(group).agg(F.avg(F.col("v").cast("double")).alias("median"))
