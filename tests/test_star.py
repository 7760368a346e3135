"""Star invariants: gap-free ordered keys, fact keys that resolve to matching dimension rows, revenue kept."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from starhouse import jobs
from starhouse.plans import gold


@pytest.fixture(scope="module")
def star(spark, odd):
    silver = jobs._gold_silver(spark, odd)
    g = gold.build_gold(silver)
    return {name: [r.asDict() for r in df.collect()] for name, df in g.items()}


def _keys_gap_free_in_order(rows, key, natural):
    ordered = sorted(rows, key=lambda r: r[key])
    assert [r[key] for r in ordered] == list(range(1, len(rows) + 1))
    def part(v):
        return (v is None, v.encode() if isinstance(v, str) else (0 if v is None else v))
    nat = [tuple(part(r[n]) for n in natural) for r in ordered]
    assert nat == sorted(nat)


def test_dimension_and_fact_keys(star):
    _keys_gap_free_in_order(star["dim_customers"], "customer_key", ["customer_id"])
    _keys_gap_free_in_order(star["dim_sellers"], "seller_key", ["seller_id"])
    _keys_gap_free_in_order(star["dim_products"], "product_key", ["product_id"])
    _keys_gap_free_in_order(star["dim_status"], "status_key", ["status"])
    _keys_gap_free_in_order(star["dim_calendar"], "date_key", ["date_ymd"])
    _keys_gap_free_in_order(star["fact_sales"], "order_key", ["order_id", "order_item_id"])


def test_fact_rows_and_revenue(star, odd):
    items = pq.read_table(f"{odd}/order_items.parquet").to_pylist()
    orders = pq.read_table(f"{odd}/shop_orders.parquet").to_pylist()
    per_order = Counter(o["order_id"] for o in orders)
    dims = {d: Counter(r[n] for r in star[t]) for d, t, n in [
        ("customer", "dim_customers", "customer_id"), ("seller", "dim_sellers", "seller_id"),
        ("product", "dim_products", "product_id")]}
    cust_of = {}
    for o in orders:
        cust_of.setdefault(o["order_id"], []).append(o["customer_id"])
    expected_rows, expected_revenue = 0, Decimal(0)
    for i in items:
        for c in cust_of.get(i["order_id"], []):
            def mult(dim, key):
                return 1 if key is None else max(dims[dim][key], 1)
            k = mult("customer", c) * mult("seller", i["seller_id"]) * mult("product", i["product_id"])
            expected_rows += k
            expected_revenue += k * (i["price"] + i["freight_value"])
    fact = star["fact_sales"]
    assert len(fact) == expected_rows
    assert sum(r["total"] for r in fact) == expected_revenue
    assert all(r["total"] == r["price"] + r["freight_value"] for r in fact)
    assert sum(per_order.values()) == len(orders)


def test_fact_keys_name_matching_rows(star):
    by_key = {t: {r[k]: r for r in star[t]} for t, k in [
        ("dim_customers", "customer_key"), ("dim_sellers", "seller_key"), ("dim_products", "product_key"),
        ("dim_status", "status_key"), ("dim_calendar", "date_key")]}
    for r in star["fact_sales"]:
        for t, k in [("dim_sellers", "seller_key"), ("dim_products", "product_key")]:
            if r[k] is not None:
                assert by_key[t][r[k]]
        if r["status_key"] is not None:
            assert by_key["dim_status"][r["status_key"]]["status"] is not None
