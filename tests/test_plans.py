"""Physical plans stay in the JVM and read only the columns they need."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from starhouse import jobs

LAZY_JOBS = [
    "top_sellers", "sales_over_time", "sales_by_customer_state", "silver_products", "silver_orders",
    "silver_customers", "silver_reviews", "reconcile_payments", "suggest_city_fixes", "repeat_customers",
    "quality_report", "sales_by_category", "seller_customer_state_flows", "check_value_ranges",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_evaluation_in_plan(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)


def test_item_scan_is_pruned_for_top_sellers(spark, sf001):
    plan = _plan(jobs.top_sellers(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    item_scans = [s for s in schemas if "freight_value" in s]
    assert item_scans and all("shipping_limit_date" not in s for s in item_scans)


def test_training_filter_reaches_the_order_scan(spark, sf001):
    plan = _plan(jobs.milestone_median_gaps(spark, sf001))
    assert "EqualTo(order_status,delivered)" in plan
