"""A star schema that grows by loads and never renumbers: every surrogate key, once issued, stays valid.

Each load appends its facts, and to each dimension the members that its facts name for the first time.  New members are numbered in
ascending order from the highest key issued before.  All of a load lies in one folder that counts only once it is recorded as complete: a
load that stopped half-way leaves nothing to be seen and is simply run again, and running a complete one again changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.dates import calendar_columns
from starhouse.operators.keys import surrogate_key
from starhouse.plans import gold
from starhouse.session import scratch_path
from starhouse.streaming.commits import committed_folders, record_commit

#: Natural key in the facts, by dimension; the surrogate key is named ``<dimension>_key``.
DIMENSIONS = {"customer": "customer_id", "seller": "seller_id", "product": "product_id", "status": "order_status", "date_purchase": "purchase_date"}
#: The number of the load that takes orders without a purchase time, after all years.
UNDATED = 9999


def members(silver: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """One row of attributes for each customer, seller and product of the silver tables (the smallest, if an id has several)."""
    positions = silver["silver_geolocation"]
    rows = {"customer": gold.customer_rows(silver["silver_customers"], positions), "seller": gold.seller_rows(silver["silver_sellers"], positions),
            "product": gold.product_rows(silver["silver_products"])}
    one = lambda df, key: df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min(F.struct(*[c for c in df.columns if c != key])).alias("row")).select(key, "row.*")
    return {name: one(df, DIMENSIONS[name]) for name, df in rows.items()}


class GrowingStar:
    """The stored star below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def table(self, name: str) -> DataFrame | None:
        """``facts`` or a dimension, over all complete loads; None before the first."""
        folders = committed_folders(self.spark, self.path)
        return self.spark.read.parquet(*[f"{f}/{name}" for f in folders]) if folders else None

    def loaded(self, number: int) -> bool:
        return any(f"/load-{number}-" in folder for folder in committed_folders(self.spark, self.path))

    def _add_members(self, name: str, facts: DataFrame, known: DataFrame | None, folder: str) -> DataFrame:
        """Store the members that ``facts`` name first, and return the keys of all so far."""
        natural, key = DIMENSIONS[name], f"{name}_key"
        stored = self.table(name)
        new = facts.select(natural).where(F.col(natural).isNotNull()).distinct()
        last = 0
        if stored is not None:
            new = new.join(stored.select(natural), natural, "left_anti")
            last = stored.agg(F.max(key)).first()[0] or 0
        if known is not None:
            new = new.join(known, natural)
        elif name == "status":
            new = new.withColumn("status_group", gold.status_group(F.col(natural)))
        else:
            new = new.select(natural, *calendar_columns(F.col(natural)))
        numbered = surrogate_key(new, [natural], key).withColumn(key, F.col(key) + last)
        numbered.write.parquet(f"{folder}/{name}")
        keys = self.spark.read.parquet(f"{folder}/{name}").select(natural, key)
        return keys if stored is None else keys.union(stored.select(natural, key))

    def load(self, number: int, lines: DataFrame, known: Mapping[str, DataFrame]) -> None:
        """Add ``lines`` (items with their order's columns) as load ``number``, unless that load is complete already.

        Customers, sellers and products that are not ``known`` get no key.
        """
        if self.loaded(number):
            return
        attempt = f"load-{number}-{uuid.uuid4().hex}"
        folder = f"{self.path}/{attempt}"
        lines.write.parquet(f"{folder}/lines")
        facts = lines = self.spark.read.schema(lines.schema).parquet(f"{folder}/lines")
        for name, natural in DIMENSIONS.items():
            facts = facts.join(self._add_members(name, lines, known.get(name), folder), natural, "left")
        facts.select("load_year", "order_id", "order_item_id", *[f"{name}_key" for name in DIMENSIONS], "price", "freight_value",
                     (F.col("price") + F.col("freight_value")).alias("total")).write.parquet(f"{folder}/facts")
        record_commit(self.spark, self.path, number, attempt)


def load_by_year(star: GrowingStar, items: DataFrame, orders: DataFrame, silver: Mapping[str, DataFrame]) -> None:
    """Load the sales of each purchase year in turn, then those of orders without a purchase time."""
    year = F.year("order_purchase_timestamp")
    years = [r[0] for r in orders.select(year).distinct().collect()]  # a row per year
    known = {}
    for name, rows in members(silver).items():  # stored, as every load reads them
        path = scratch_path(star.spark, f"known-{name}")
        rows.write.parquet(path)
        known[name] = star.spark.read.schema(rows.schema).parquet(path)
    for y in sorted(years, key=lambda y: UNDATED if y is None else y):
        placed = orders.where(year.eqNullSafe(F.lit(y))).select("order_id", "customer_id", "order_status", F.to_date("order_purchase_timestamp").alias("purchase_date"))
        lines = items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value").join(placed, "order_id")
        star.load(UNDATED if y is None else y, lines.withColumn("load_year", F.lit(y).cast("int")), known)
