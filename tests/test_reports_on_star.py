"""Reports give the same answer on the published star as on the silver tables."""

from __future__ import annotations

from starhouse import jobs
from starhouse.plans import gold, reports
from tests.compare import diff


def test_reports_match_on_star_and_silver(spark, odd):
    g = gold.build_gold(jobs._gold_silver(spark, odd))
    s = jobs._star_silver(spark, odd)
    cases = [
        (lambda rows: reports.sales_over_time(rows), {"with_date": True}),
        (lambda rows: reports.sales_by(rows, ["customer_state"]), {"customer_attrs": ["customer_state"]}),
        (lambda rows: reports.sales_by(rows, ["order_status", "status_group"]), {"with_status": True}),
        (lambda rows: reports.sales_by_customer(rows), {"customer_attrs": ["customer_unique_id"]}),
        (lambda rows: reports.seller_customer_state_flows(rows),
         {"seller_attrs": ["seller_state", "seller_city_lat", "seller_city_lng"],
          "customer_attrs": ["customer_state", "customer_city_lat", "customer_city_lng"]}),
    ]
    on_silver = reports.top_sellers(gold.sales_rows(s, match=["seller"])).collect()
    assert not diff(reports.top_sellers(gold.star_sales_rows(g)).collect(), on_silver)
    for report, attrs in cases:
        on_star = report(gold.star_sales_rows(g, **attrs)).collect()
        on_silver = report(gold.sales_rows(s, **attrs)).collect()
        assert len(on_star) == len(on_silver)
        assert not diff(on_star, on_silver)
