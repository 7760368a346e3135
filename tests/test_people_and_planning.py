"""Hand-worked cases: unpaid orders, address periods, buyers of any range, stable keys and the sales forecast."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starhouse.plans import forecast, people, reports, star_loads
from starhouse.session import scratch_path


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


ORDERS = "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz"
CUSTOMERS = "customer_id string, customer_unique_id string, customer_zip_code_prefix string"


def test_orders_with_only_null_payments_do_not_add_up(spark):
    items = spark.createDataFrame([("a", Decimal("2.00"), Decimal("1.00")), ("b", Decimal("2.00"), Decimal("1.00"))],
                                  "order_id string, price decimal(10,2), freight_value decimal(10,2)")
    payments = spark.createDataFrame([("a", None), ("a", None), ("b", Decimal("3.00")), ("c", None)], "order_id string, payment_value decimal(10,2)")
    found = {r.order_id: (r.items_total, r.paid, r.difference, r.issue) for r in reports.reconcile_payments(items, payments).collect()}
    assert found == {"a": (Decimal("3.00"), None, None, "mismatch"), "c": (None, None, None, "no_items")}


def test_address_periods(spark):
    customers = spark.createDataFrame([("c1", "ana", "01000"), ("c2", "ana", "1000"), ("c3", "ana", None), ("c4", "bo", "5"), ("c5", None, "5"), ("c4", "bo", "5")], CUSTOMERS)
    orders = spark.createDataFrame([
        ("1", "c1", day("2022-01-01")), ("2", "c1", day("2022-02-01")), ("3", "c2", day("2022-03-01")), ("4", "c1", day("2022-03-01")),
        ("5", "c2", day("2022-04-01")), ("6", "c3", day("2022-05-01")), ("7", "c1", day("2022-06-01")), ("7", "c1", day("2022-06-01")),
        ("8", "c4", None), ("9", "c4", day("2022-01-01")), ("10", "c5", day("2022-01-01"))], ORDERS)
    found = sorted(tuple(r) for r in people.address_history(orders, customers).collect())
    assert found == sorted([("ana", "01000", day("2022-01-01"), day("2022-04-01")), ("ana", "1000", day("2022-04-01"), day("2022-06-01")),
                            ("ana", "01000", day("2022-06-01"), None), ("bo", "5", day("2022-01-01"), None)], key=lambda r: r[:3])


def test_buyers_of_a_range_after_a_new_day(spark):
    customers = spark.createDataFrame([("c1", "ana", "1"), ("c2", "ana", "2"), ("c3", "bo", "3"), ("c4", None, "3")], CUSTOMERS)
    orders = spark.createDataFrame([("1", "c1", day("2022-01-30T23:59:59")), ("2", "c2", day("2022-02-01")), ("3", "c3", day("2022-02-02")),
                                    ("4", "c4", day("2022-02-02")), ("5", "c3", None)], ORDERS)
    path = scratch_path(spark, "test-buyers")
    people.store_daily_buyers(orders.where("order_id < '3'"), customers, path)
    people.store_daily_buyers(orders, customers, path)
    ranges = [(dt.date(2022, 1, 30), dt.date(2022, 2, 1), 1), (dt.date(2022, 1, 1), dt.date(2022, 2, 28), 2), (dt.date(2022, 2, 2), dt.date(2022, 2, 2), 1),
              (dt.date(2022, 1, 31), dt.date(2022, 1, 31), 0)]
    found = people.buyers_in_ranges(spark, path, spark.createDataFrame([r[:2] for r in ranges], "first_day date, last_day date"))
    assert sorted(map(tuple, found.collect())) == sorted(ranges)
    assert {r.first_day.month * 10 + r.last_day.month for r in people.month_ranges(spark, path).collect()} == {11, 12, 22}


def star_lines(spark, rows):
    return spark.createDataFrame([(year, order, 1, product, seller, Decimal("1.00"), Decimal("0.50"), customer, status, date) for
                                  year, order, product, seller, customer, status, date in rows],
                                 "load_year int, order_id string, order_item_id int, product_id string, seller_id string, price decimal(10,2), "
                                 "freight_value decimal(10,2), customer_id string, order_status string, purchase_date date")


def test_issued_keys_stay(spark):
    known = {name: spark.createDataFrame([(i, "x") for i in ids], f"{name}_id string, city string")
             for name, ids in (("customer", "abc"), ("seller", "s"), ("product", "pq"))}
    star = star_loads.GrowingStar(spark, scratch_path(spark, "test-star"))
    assert star.table("facts") is None
    one, two = dt.date(2021, 5, 1), dt.date(2022, 5, 1)
    first = star_lines(spark, [(2021, "1", "q", "s", "c", "sent", one), (2021, "1", "q", "s", "c", "sent", one), (2021, "2", "q", "gone", "b", None, one)])
    second = star_lines(spark, [(2022, "3", "p", "s", "a", "sent", two), (2022, "4", "q", "s", "c", "new", None)])
    star.load(2021, first, known)
    keys = lambda: sorted((r.order_id, r.customer_key, r.seller_key, r.product_key, r.status_key, r.date_purchase_key) for r in star.table("facts").collect())
    before = keys()
    assert before == [("1", 2, 1, 1, 1, 1), ("1", 2, 1, 1, 1, 1), ("2", 1, None, 1, None, 1)]

    broken = {**known, "product": known["product"].selectExpr("product_id", "CAST(raise_error('stopped') AS STRING) AS city")}
    with pytest.raises(Exception, match="stopped"):
        star.load(2022, second, broken)
    assert keys() == before
    for _ in range(2):
        star.load(2022, second, known)
        assert sorted(keys(), key=str) == before + [("3", 3, 1, 2, 1, 2), ("4", 2, 1, 1, 2, None)]
    assert sorted((r.customer_id, r.customer_key, r.city) for r in star.table("customer").collect()) == [("a", 3, "x"), ("b", 1, "x"), ("c", 2, "x")]


def test_forecast_follows_each_category_and_ignores_the_future(spark):
    months = [dt.date(2022 + m // 12, m % 12 + 1, 9) for m in range(24)]
    steady = [("steady", day(f"{m}"), Decimal("10.00")) for m in months]
    swinging = [("swinging", day(f"{m}"), Decimal(100 + 50 * (-1) ** i)) for i, m in enumerate(months)]
    sales = spark.createDataFrame(steady + swinging + [("late", day("2023-10-05"), Decimal("5.00")), ("steady", None, Decimal("9.00"))],
                                  "category string, at timestamp_ntz, total decimal(11,2)")
    cutoff = dt.date(2023, 10, 1)
    found = {(r.category, r.month_start.month): r for r in forecast.forecast_sales(sales, cutoff).collect()}
    assert set(found) == {(c, m) for c in ("steady", "swinging") for m in (10, 11, 12)}
    assert all(abs(found["steady", m].forecast - 10) < 1e-9 and found["steady", m].actual == 10 for m in (10, 11, 12))
    assert all(85 < found["swinging", m].forecast < 115 for m in (10, 11, 12))
    past = {(r.category, r.month_start.month): r for r in forecast.forecast_sales(sales.where("at < '2023-10-01'"), cutoff).collect()}
    assert {k: r.forecast for k, r in past.items()} == {k: r.forecast for k, r in found.items()} and all(r.actual == 0 for r in past.values())
    with pytest.raises(ValueError):
        forecast.forecast_sales(sales, dt.date(2023, 10, 2))
