"""Unfinished writes, read errors and bad rows must never lose, hide or distort data."""

import datetime as dt
import tempfile

import pytest

from starhouse.operators.stats import exact_medians
from starhouse.plans import reports
from starhouse.sources.store import overwrite_table
from starhouse.streaming.commits import committed_folders
from starhouse.streaming.daily_sales import daily_sales
from starhouse.streaming.merge import merge_batch, read_merged


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-safe-", dir="/tmp")


def merged(spark, path):
    return sorted(tuple(r) for r in read_merged(spark, path, "id").collect())


def test_merge_ignores_unfinished_attempts_and_keeps_earlier_rows(spark, folder):
    rows = lambda *r: spark.createDataFrame(list(r), "id string, v int, pos int")
    assert read_merged(spark, folder, "id") is None
    merge_batch(spark, folder, rows(("a", 1, 0), ("b", 1, 1), ("a", 2, 2), (None, 9, 3)), "id", 0, "pos")
    rows(("a", 99, 0)).write.parquet(f"{folder}/batch-7-unfinished")
    merge_batch(spark, folder, rows(("c", 3, 0), ("b", 5, 1)), "id", 1, "pos")
    assert merged(spark, folder) == [("a", 2), ("b", 5), ("c", 3)]


def test_a_damaged_record_fails_the_job(spark, folder):
    merge_batch(spark, folder, spark.createDataFrame([("a", 1, 0)], "id string, v int, pos int"), "id", 0, "pos")
    with open(f"{folder}/commits/part-damaged.json", "w") as record:  # deliberately broken, made up for this test
        record.write('{"batch": ')
    with pytest.raises(Exception):
        committed_folders(spark, folder)


def test_daily_sales_reads_only_recorded_attempts(spark, folder):
    from starhouse.streaming.commits import record_commit
    part = lambda revenue: spark.createDataFrame([(dt.date(2022, 1, 1), "o", revenue, 1)],
                                                 "purchase_date date, order_id string, revenue int, items bigint")
    assert daily_sales(spark, folder).count() == 0
    part(1).write.parquet(f"{folder}/batch-0-a")
    part(3).write.parquet(f"{folder}/batch-0-b")
    record_commit(spark, folder, 0, "batch-0-b")
    assert [float(r.revenue) for r in daily_sales(spark, folder).collect()] == [3.0]


def test_republishing_a_table_never_drops_it(spark, folder, monkeypatch):
    overwrite_table(spark.createDataFrame([(1,)], "a int"), "safe_loads.kept", folder, "first", {"a": "a number"})
    run, seen = type(spark).sql, []
    monkeypatch.setattr(type(spark), "sql", lambda self, query, *a, **k: (seen.append(query), run(self, query, *a, **k))[1])
    overwrite_table(spark.createDataFrame([(2,)], "a int"), "safe_loads.kept", folder, "first", {"a": "a number"})
    assert not [q for q in seen if q.startswith("DROP")]
    assert [r.a for r in spark.table("safe_loads.kept").collect()] == [2]


def test_delivery_on_the_promised_day_is_on_time(spark):
    day = lambda d, h=0: dt.datetime(2022, 3, d, h)
    orders = spark.createDataFrame(
        [("delivered", day(1), day(10, 15), day(10)), ("delivered", day(1), day(12, 1), day(10)), ("delivered", day(1), None, day(10))],
        "order_status string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz")
    assert [tuple(r) for r in reports.delivery_delays(orders).collect()] == [(dt.date(2022, 3, 1), 2, 1.0, 0.5)]


def test_medians_never_shuffle_values_on_the_group(spark):
    plan = exact_medians(spark.range(100).selectExpr("id % 3 AS gap", "id AS v"), "gap", "v")._jdf.queryExecution().toString()
    assert "SortMergeJoin" not in plan
