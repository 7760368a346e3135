"""CSV ingestion, the load contract, layer publishing, streaming appends and upserts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starhouse import schemas
from starhouse.plans import warehouse
from starhouse.sources.feeds import read_feed
from starhouse.sources.store import LayerStore, overwrite_table
from starhouse.streaming.daily_sales import daily_sales, daily_sales_batch, stream_daily_sales
from starhouse.streaming.merge import merge_batch, read_merged
from starhouse.streaming.order_feed import read_bronze_orders, stream_order_feed


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-io-", dir="/tmp")


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def _csv_feeds(spark, root: str) -> str:
    out = f"{_scratch()}/feeds"
    for feed in schemas.BRONZE_FEEDS:
        (read_feed(spark, root, feed).write
         .option("header", True).option("sep", ";" if feed == "states" else ",").option("escape", '"')
         .option("nullValue", "").option("emptyValue", '""')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
         .csv(f"{out}/{feed}.csv"))
    return out


def test_bronze_round_trip_rerun_and_failed_load(spark, odd):
    feeds = _csv_feeds(spark, odd)
    store = LayerStore(spark, f"{_scratch()}/wh")
    first = {r["table_name"]: r["rows"] for r in warehouse.load_bronze(spark, feeds, store).collect()}
    for feed in schemas.BRONZE_FEEDS:
        src = read_feed(spark, odd, feed)
        assert first[feed] == src.count()
        assert store.table("bronze", feed).exceptAll(src).count() == 0
    again = {r["table_name"]: r["rows"] for r in warehouse.load_bronze(spark, feeds, store).collect()}
    assert again == first
    # a feed with a NULL in a required item column fails the whole load; the published bronze stays
    _write(f"{feeds}/order_items.csv/part-bad.csv",
           "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
           "o,1,p,,2022-01-01 00:00:00,1.00,1.00\n")
    with pytest.raises(Exception):
        warehouse.load_bronze(spark, feeds, store)
    assert store.table("bronze", "order_items").count() == first["order_items"]


def test_overwrite_table_replaces_rows_and_keeps_comments(spark, sf001):
    sellers = read_feed(spark, sf001, "sellers")
    path = f"{_scratch()}/bronze_sellers"
    for _ in range(2):
        overwrite_table(sellers, "testing_bronze.sellers", path=path, table_comment="Sellers",
                        column_comments=schemas.column_comments("sellers"))
    back = spark.table("testing_bronze.sellers")
    assert back.count() == sellers.count() and back.exceptAll(sellers).count() == 0
    described = {r["col_name"]: r["comment"] for r in spark.sql("DESCRIBE TABLE testing_bronze.sellers").collect()}
    assert described["seller_id"] == "Seller key"


def test_order_feed_appends_each_row_once_across_restarts(spark, odd):
    orders = read_feed(spark, odd, "shop_orders")
    d = _scratch()
    pieces = orders.withColumn("_p", F.abs(F.hash("order_id")) % 3)
    for i in range(3):
        (pieces.where(F.col("_p") == i).drop("_p").write.option("header", True).option("escape", '"')
         .option("nullValue", "").option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
         .csv(f"{d}/in/piece={i}"))
        stream_order_feed(spark, f"{d}/in/*", f"{d}/bronze", f"{d}/ckpt")
    stream_order_feed(spark, f"{d}/in/*", f"{d}/bronze", f"{d}/ckpt")
    got = read_bronze_orders(spark, f"{d}/bronze")
    assert got.count() == orders.count() and got.exceptAll(orders).count() == 0


def test_daily_sales_stream_equals_batch(spark, odd):
    items = read_feed(spark, odd, "order_items")
    orders = read_feed(spark, odd, "shop_orders")
    d = _scratch()
    for i in range(3):
        items.where(F.abs(F.hash("order_id", "order_item_id")) % 3 == i).write.parquet(f"{d}/items/p={i}")
        stream_daily_sales(spark, f"{d}/items/*", schemas.schema("order_items"), orders, f"{d}/state", f"{d}/ckpt")
    stream_daily_sales(spark, f"{d}/items/*", schemas.schema("order_items"), orders, f"{d}/state", f"{d}/ckpt")
    streamed = daily_sales(spark, f"{d}/state")
    batch = daily_sales_batch(items, orders)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_merge_latest_wins_and_remerge_is_harmless(spark):
    rows = [("a", "v1", 0), ("b", "v1", 1), ("a", "v2", 2), (None, "x", 3), ("c", "v1", 4), ("b", "v2", 5)]
    df = spark.createDataFrame(rows, "order_id string, val string, pos long")
    table = f"{_scratch()}/merged"
    merge_batch(spark, table, df.where("pos < 3"), "order_id", 0, "pos")
    merge_batch(spark, table, df.where("pos >= 3"), "order_id", 1, "pos")
    merge_batch(spark, table, df.where("pos < 3"), "order_id", 0, "pos")
    got = sorted(tuple(r) for r in read_merged(spark, table, "order_id").collect())
    assert got == [("a", "v2"), ("b", "v2"), ("c", "v1")]


def test_publishing_refuses_to_replace_a_managed_table(spark):
    from starhouse.sources.store import point_table
    spark.sql("CREATE NAMESPACE IF NOT EXISTS testing_managed")
    spark.range(3).write.mode("errorifexists").saveAsTable("testing_managed.t")
    with pytest.raises(RuntimeError, match="managed"):
        point_table(spark, "testing_managed.t", f"{_scratch()}/elsewhere")
    assert spark.table("testing_managed.t").count() == 3


def test_refresh_then_reports_on_published_star(spark, odd):
    from starhouse import jobs
    from starhouse.plans import gold, reports
    feeds = _csv_feeds(spark, odd)
    store = LayerStore(spark, f"{_scratch()}/wh")
    counts = {(r["layer"], r["table_name"]): r["rows"] for r in warehouse.refresh_warehouse(
        spark, feeds, read_feed(spark, odd, "city_aliases"), store, "2024-01-15").collect()}
    audit = {(r["layer"], r["table_name"]): r["rows"] for r in warehouse.load_audit(store).collect()}
    assert counts == audit and len(counts) == 25
    star = {name: store.table("gold", name) for name in gold.GOLD_TABLES}
    published = [tuple(r) for r in reports.top_sellers(gold.star_sales_rows(star)).collect()]
    assert published == [tuple(r) for r in jobs.top_sellers(spark, odd).collect()]
    assert spark.table("gold.fact_sales").count() == counts[("gold", "fact_sales")]
