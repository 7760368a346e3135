"""Queries whose result SQL cannot state exactly, checked against a plain-Python brute force."""

from __future__ import annotations

import pyarrow.parquet as pq

from starhouse import jobs


def _edit_distance(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _table(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _brute_suggestions(root: str, max_edits: int = 2) -> set[tuple]:
    customers, geo = _table(root, "customers"), _table(root, "geolocation")
    geo_cities = {g["geolocation_city"] for g in geo if g["geolocation_city"] is not None}
    by_zip: dict[str, set[str]] = {}
    for g in geo:
        if g["geolocation_city"] is not None and g["geolocation_zip_code_prefix"] is not None:
            by_zip.setdefault(g["geolocation_zip_code_prefix"], set()).add(g["geolocation_city"])
    out = set()
    pairs = {(c["customer_zip_code_prefix"], c["customer_city"]) for c in customers
             if c["customer_city"] is not None and c["customer_zip_code_prefix"] is not None
             and c["customer_city"] not in geo_cities}
    for z, city in pairs:
        key = city.strip(" ").lower()
        scored = sorted((_edit_distance(key, s.lower()), s.encode()) for s in by_zip.get(z, ()))
        if scored and scored[0][0] <= max_edits:
            out.add((z, city, scored[0][1].decode(), scored[0][0]))
    return out


def test_suggest_city_fixes_matches_brute_force(spark, sf001, odd):
    for root in (sf001, odd):
        got = {tuple(r) for r in jobs.suggest_city_fixes(spark, root).collect()}
        assert got == _brute_suggestions(root)


def test_approx_aggregates_within_bounds(spark, sf001):
    import datetime as dt
    import statistics
    orders, customers = _table(sf001, "shop_orders"), _table(sf001, "customers")
    person = {}
    for c in customers:
        person.setdefault(c["customer_id"], []).append(c["customer_unique_id"])
    exact: dict = {}
    for o in orders:
        ts = o["order_purchase_timestamp"]
        month = None if ts is None else dt.date(ts.year, ts.month, 1)
        for p in person.get(o["customer_id"], []):
            if p is not None:
                exact.setdefault(month, set()).add(p)
    got = {r["month_start"]: r["buyers"] for r in jobs.approx_monthly_buyers(spark, sf001).collect()}
    for month, people in exact.items():
        assert abs(got[month] - len(people)) <= 0.05 * len(people)
    # approximate median gaps lie between the exact 49th and 51st percentiles
    rows = [o for o in orders if o["order_status"] == "delivered" and None not in (
        o["order_purchase_timestamp"], o["order_approved_at"], o["order_delivered_carrier_date"],
        o["order_delivered_customer_date"])]
    cols = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
            "order_delivered_customer_date"]
    rows = [o for o in rows if all(o[a] < o[b] for a, b in zip(cols, cols[1:]))]
    approx = jobs.approx_milestone_gaps(spark, sf001).first()
    for gap, (a, b) in zip(["approve_gap", "carrier_gap", "delivery_gap"], zip(cols, cols[1:])):
        diffs = sorted((o[b] - o[a]).total_seconds() for o in rows)
        lo, hi = diffs[int(0.49 * (len(diffs) - 1))], diffs[int(0.51 * (len(diffs) - 1)) + 1]
        assert lo <= approx[gap] <= hi
        assert statistics.median(diffs) > 0
