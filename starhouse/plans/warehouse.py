"""Layer jobs: CSV feeds to bronze, bronze to silver, silver to gold, and the whole refresh.

Each job writes its tables as new versions and publishes them only after
every write succeeded (``LayerStore``), so a failed or stopped run leaves the
published layers as they were, and a rerun completes the refresh.  Row counts
are observed while writing, not by a second scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse import dictionary, schemas
from starhouse.plans.gold import GOLD_TABLES, build_gold
from starhouse.plans.silver import LOAD_DATE_SUFFIX, SILVER_TABLES, build_silver
from starhouse.sources.contract import enforce_contract
from starhouse.sources.csv import ingest_feed
from starhouse.sources.store import LayerStore, Written
from starhouse.plans.reports import union_all


def _counts(spark: SparkSession, written: list[Written], with_layer: bool = False) -> DataFrame:
    rows = [((w.layer,) if with_layer else ()) + (w.table, w.rows) for w in written]
    ddl = ("layer string, " if with_layer else "") + "table_name string, rows bigint"
    return spark.createDataFrame(rows, ddl)


def _write(store: LayerStore, layer: str, table: str, df: DataFrame, run: str) -> Written:
    """Write a new version of a table with its entries in the data dictionary."""
    return store.write(layer, table, df, run, *dictionary.describe(layer, table))


def csv_feed_path(feeds_dir: str, feed: str) -> str:
    return f"{feeds_dir.rstrip('/')}/{feed}.csv"


def write_bronze(spark: SparkSession, feeds_dir: str, store: LayerStore, run: str) -> list[Written]:
    """Read, validate and write the ten feeds; raises on the first bad feed, before anything is published."""
    written = []
    for feed in schemas.BRONZE_FEEDS:
        df = enforce_contract(ingest_feed(spark, csv_feed_path(feeds_dir, feed), feed), feed)
        written.append(_write(store, "bronze", feed, df, run))
    return written


def write_silver(bronze: dict[str, DataFrame], store: LayerStore, run: str,
                 as_of: dt.date | str | None) -> list[Written]:
    silver = build_silver(bronze, as_of)
    return [_write(store, "silver", name, silver[name], run) for name in SILVER_TABLES]


def write_gold(silver: dict[str, DataFrame], store: LayerStore, run: str) -> list[Written]:
    gold = build_gold(silver)
    return [_write(store, "gold", name, gold[name], run) for name in GOLD_TABLES]


def _read(store: LayerStore, written: list[Written]) -> dict[str, DataFrame]:
    return {w.table: store.spark.read.parquet(w.path) for w in written}


def load_bronze(spark: SparkSession, feeds_dir: str, store: LayerStore) -> DataFrame:
    """Refresh the ten bronze tables from ``<feeds_dir>/<feed>.csv``; all or nothing. Rows per table."""
    run = store.new_run()
    written = write_bronze(spark, feeds_dir, store, run)
    store.publish(written, run)
    return _counts(spark, written)


def load_silver(bronze: dict[str, DataFrame], store: LayerStore, as_of: dt.date | str | None) -> DataFrame:
    """Build and publish the nine silver tables from bronze (plus the city alias list). Rows per table."""
    run = store.new_run()
    written = write_silver(bronze, store, run, as_of)
    store.publish(written, run)
    return _counts(store.spark, written)


def replace_silver_table(bronze: Mapping[str, DataFrame], store: LayerStore, table: str,
                         as_of: dt.date | str | None) -> DataFrame:
    """Build one silver table from bronze and put it in place of the stored one; returns the stored rows.

    The other tables stay as they are, and so does this one if the build fails.
    """
    run = store.new_run()
    written = _write(store, "silver", table, build_silver(bronze, as_of)[table], run)
    store.publish([written], run)
    return store.spark.read.parquet(written.path)


def reload_silver_table(bronze: Mapping[str, DataFrame], store: LayerStore, table: str,
                        as_of: dt.date | str | None) -> DataFrame:
    """Replace one stored silver table; returns the rows and load date of every stored silver table."""
    replace_silver_table(bronze, store, table, as_of)
    return silver_state(store)


def silver_state(store: LayerStore) -> DataFrame:
    """(table_name, rows, load_date) of every stored silver table; NULL for tables without a load date."""
    states = []
    for row in store.current().where("layer = 'silver'").collect():  # a row per table
        df = store.spark.read.parquet(row["path"])
        stamped = [c for c in df.columns if c.endswith(LOAD_DATE_SUFFIX)]
        load_date = F.max(stamped[0]).cast("date") if stamped else F.lit(None).cast("date")
        states.append(df.agg(F.count(F.lit(1)).alias("rows"), load_date.alias("load_date"))
                      .select(F.lit(row["table_name"]).alias("table_name"), "rows", "load_date"))
    return union_all(states)


def publish_gold(silver: dict[str, DataFrame], store: LayerStore) -> DataFrame:
    """Build the star schema from silver and publish all six tables together. Rows per table."""
    run = store.new_run()
    written = write_gold(silver, store, run)
    store.publish(written, run)
    return _counts(store.spark, written)


def refresh_warehouse(spark: SparkSession, feeds_dir: str, aliases: DataFrame, store: LayerStore,
                      as_of: dt.date | str | None) -> DataFrame:
    """CSV feeds to bronze, silver and gold; each layer starts only after the previous one is written.

    All three layers are published at the end of one successful run, so a
    stop anywhere leaves every published table unchanged, and running again
    gives the same tables as an uninterrupted run.
    """
    run = store.new_run()
    bronze_w = write_bronze(spark, feeds_dir, store, run)
    bronze = {**_read(store, bronze_w), "city_aliases": aliases}
    silver_w = write_silver(bronze, store, run, as_of)
    gold_w = write_gold(_read(store, silver_w), store, run)
    store.publish(bronze_w + silver_w + gold_w, run)
    return _counts(spark, bronze_w + silver_w + gold_w, with_layer=True)


def load_audit(store: LayerStore) -> DataFrame:
    """Recount the rows of every published table: (layer, table_name, rows), one Spark job."""
    current = store.current().select("layer", "table_name", "path").collect()
    return union_all([
        store.spark.read.parquet(r["path"]).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(r["layer"]).alias("layer"), F.lit(r["table_name"]).alias("table_name"), "rows")
        for r in current
    ])


def describe_layers(store: LayerStore) -> DataFrame:
    """The data dictionary as stored: type and meaning of every column of every published table."""
    catalog, rows = store.spark.catalog, []
    for layer, table in store.current().select("layer", "table_name").collect():  # a row per table
        name = f"{layer}.{table}"
        comment = catalog.getTable(name).description
        rows += [(layer, table, f.name, i, f.dataType.simpleString(), comment, f.metadata.get("comment"))
                 for i, f in enumerate(store.spark.table(name).schema, 1)]
    return store.spark.createDataFrame(rows, "layer string, table_name string, column_name string, position int, "
                                             "data_type string, table_comment string, column_comment string")
