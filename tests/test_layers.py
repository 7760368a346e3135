"""Stored layers: single tables are replaced in place, described in full, and the latest publish is the one read."""

import os
import tempfile
from types import SimpleNamespace

import pytest

from starhouse import jobs, schemas
from starhouse.plans import warehouse
from starhouse.plans.gold import GOLD_TABLES
from starhouse.sources.feeds import read_feed
from starhouse.sources.store import LayerStore


@pytest.fixture
def store(spark):
    return LayerStore(spark, tempfile.mkdtemp(prefix="run-layers-", dir="/tmp"))


def test_one_silver_table_is_reloaded_and_a_failed_reload_changes_nothing(spark, odd, store):
    bronze = {name: read_feed(spark, odd, name) for name in [*schemas.BRONZE_FEEDS, "city_aliases"]}
    warehouse.load_silver(bronze, store, "2024-01-15")
    before = {r.table_name: (r.rows, str(r.load_date)) for r in warehouse.silver_state(store).collect()}
    for _ in range(2):
        report = warehouse.reload_silver_table(bronze, store, "silver_orders", "2024-01-16")
        after = {r.table_name: (r.rows, str(r.load_date)) for r in report.collect()}
        assert after == before | {"silver_orders": (before["silver_orders"][0], "2024-01-16")}
    assert after["silver_order_items"][1] == "None" and len(after) == 9
    broken = bronze | {"order_items": bronze["order_items"].selectExpr("* EXCEPT (price)", "CAST(NULL AS DECIMAL(10,2)) AS price")}
    with pytest.raises(Exception):
        warehouse.reload_silver_table(broken, store, "silver_order_items", "2024-01-16")
    assert spark.table("silver.silver_order_items").count() == before["silver_order_items"][0]


def test_the_last_publish_wins_however_early_its_run_began(spark, store):
    early, late = "20240101T000000-a", "20240102T000000-b"
    store.publish([store.write("layers_test", "t", spark.range(1), late, "numbers", {"id": "a number"})], late)
    store.publish([store.write("layers_test", "t", spark.range(2), early, "all numbers", {"id": "any number"})], early)
    assert store.table("layers_test", "t").count() == spark.table("layers_test.t").count() == 2
    assert spark.catalog.getTable("layers_test.t").description == "all numbers"
    assert spark.table("layers_test.t").schema["id"].metadata["comment"] == "any number"


def test_the_fact_is_published_with_its_dimensions_and_every_column_is_described(spark, odd):
    rows = jobs.fact_sales(spark, odd).count()
    assert jobs.fact_sales(spark, odd).count() == rows
    star = LayerStore(spark, jobs.warehouse_root(spark))
    runs = {r.table_name: r.run for r in star.current().where("layer = 'gold'").collect()}
    assert set(runs) == set(GOLD_TABLES) and len(set(runs.values())) == 1
    jobs.load_silver(spark, odd)
    described = warehouse.describe_layers(star).collect()
    assert {r.table_name for r in described} >= set(GOLD_TABLES) | {"silver_orders"}
    assert not [r for r in described if not r.table_comment or not r.column_comment]


def test_time_reports_move_item_lines_only_to_their_order(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100KB")  # orders exceed it, repeated keys do not
    try:
        plan = jobs.sales_over_time(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not [line for line in moved if "hashpartitioning(seller_id" in line or "hashpartitioning(product_id" in line]
    assert not [line for line in moved if "hashpartitioning(order_id" in line and "grain" in line]


@pytest.mark.parametrize("job", [
    "fact_sales",
    "load_silver",
    "load_gold_incrementally",
    "overwrite_table_rerun",
    "publish_gold",
    "silver_category_translation",
    "silver_customers",
    "silver_geolocation",
    "silver_order_items",
    "silver_orders",
    "silver_payments",
    "silver_products",
    "silver_reviews",
    "silver_sellers",
])
def test_without_a_warehouse_dir_a_cluster_keeps_tables_in_the_shared_folder(job, monkeypatch, tmp_path):
    class Stored(Exception):
        pass

    def store_at(*args, **_):
        raise Stored(next(a for a in args if isinstance(a, str) and "/" in a))

    monkeypatch.chdir(tmp_path)
    for writer in ("jobs.LayerStore", "jobs.overwrite_table", "plans.star_loads.GrowingStar"):
        monkeypatch.setattr(f"starhouse.{writer}", store_at)
    monkeypatch.setattr(jobs, "read_feed", lambda *_: None)
    cluster = SimpleNamespace(sparkContext=SimpleNamespace(master="spark://cluster:7077", getCheckpointDir=lambda: "/shared/of-this-session"), conf={
        "spark.sql.warehouse.dir": f"file:{tmp_path}/spark-warehouse", "spark.checkpoint.dir": "hdfs://store/shared"})
    with pytest.raises(Stored, match="^hdfs://store/shared/starhouse"):
        getattr(jobs, job)(cluster, "feeds")


def test_a_cluster_keeps_tables_in_the_shared_folder_after_the_process_moved(spark, monkeypatch, tmp_path):
    conf = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse", "spark.checkpoint.dir": "hdfs://store/shared"}
    cluster = SimpleNamespace(sparkContext=SimpleNamespace(master="spark://cluster:7077", _jvm=spark.sparkContext._jvm), conf=conf)
    monkeypatch.chdir(tmp_path)
    assert jobs.warehouse_root(cluster) == "hdfs://store/shared/starhouse"
    conf["spark.sql.warehouse.dir"] = "file:/mnt/shared/spark-warehouse"
    assert jobs.warehouse_root(cluster) == "file:/mnt/shared/spark-warehouse/starhouse"
