"""Hand-worked cases for rounding, NULL handling, chained repair and calendar attributes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starhouse import schemas
from starhouse.operators.aggregate import collapse_points
from starhouse.operators.clean import canonicalize, label_null
from starhouse.operators.impute import impute_global_median, median_gaps_micros, repair_timeline
from starhouse.plans import gold, reports, silver
from starhouse.operators import quality


def test_products_impute_sizes_then_weight(spark):
    rows = [
        ("p1", "a", 100, 10, 2, 5),
        ("p2", "a", 300, 11, 5, 4),
        ("p3", "a", None, None, 0, 2),
        ("p4", "   ", None, None, None, None),
        ("p5", "a", 50, -1, None, 3),
    ]
    df = spark.createDataFrame(
        [(i, c, 1, 1, 1, w, l, h, wd) for i, c, w, l, h, wd in rows], schemas.schema("products"))
    out = {r["product_id"]: r for r in silver.silver_products(df, "2024-01-15").collect()}
    pick = lambda r: (r["product_weight_g"], r["product_length_cm"], r["product_height_cm"], r["product_width_cm"])
    assert pick(out["p1"]) == (100, 10, 2, 5)
    assert pick(out["p2"]) == (300, 11, 5, 4)
    # sizes round half to even (10.5 -> 10, 3.5 -> 4); weight uses the unrounded sizes: 73.5 * 76000/58400
    assert pick(out["p3"]) == (96, 10, 4, 2)
    assert pick(out["p4"]) == (None, None, None, None)
    assert out["p4"]["product_category_name"] == "n/a"
    assert pick(out["p5"]) == (50, -1, 4, 3)
    assert out["p1"]["product_created_date"] == dt.datetime(2024, 1, 15)


def _orders(spark, rows):
    base = dt.datetime(2022, 1, 1)
    h = lambda x: None if x is None else base + dt.timedelta(hours=x)
    data = [(o, "c", s, h(p), h(a), h(c), h(d), h(500)) for o, s, p, a, c, d in rows]
    return spark.createDataFrame(data, schemas.schema("shop_orders"))


def test_timeline_repair_is_chained(spark):
    df = _orders(spark, [
        ("o1", "delivered", 0, 1, 25, 73),
        ("o2", "delivered", 0, 3, 51, 147),
        ("o3", "delivered", 0, None, 1, 200),
        ("o4", "canceled", 0, None, None, None),
        ("o5", "delivered", 0, 0, 10, 10),
        ("o6", "delivered", None, None, 5, 4),
    ])
    gaps = median_gaps_micros(df).first()
    assert [gaps[g] / 3.6e9 for g in ("approve_gap", "carrier_gap", "delivery_gap")] == [2, 36, 72]
    out = {r["order_id"]: r for r in repair_timeline(df, median_gaps_micros(df)).collect()}
    base = dt.datetime(2022, 1, 1)
    hours = lambda r: tuple(None if r[c] is None else (r[c] - base) / dt.timedelta(hours=1)
                            for c in ("order_purchase_timestamp", "order_approved_at",
                                      "order_delivered_carrier_date", "order_delivered_customer_date"))
    assert hours(out["o1"]) == (0, 1, 25, 73)
    assert hours(out["o3"]) == (0, 2, 38, 200)
    assert hours(out["o4"]) == (0, 2, 38, 110)
    assert hours(out["o5"]) == (0, 2, 10, 82)
    assert hours(out["o6"]) == (None, None, 5, 77)


def test_no_training_rows_makes_repairs_null(spark):
    df = _orders(spark, [("o1", "canceled", 0, None, 5, 9)])
    r = repair_timeline(df, median_gaps_micros(df)).first()
    assert r["order_approved_at"] is None and r["order_delivered_carrier_date"] is not None


def test_review_score_median_rounds_half_away(spark):
    df = spark.createDataFrame([("r1", 2), ("r2", 3), ("r3", None)], "review_id string, review_score int")
    assert sorted(r["review_score"] for r in impute_global_median(df, "review_score").collect()) == [2, 3, 3]


def test_null_label_then_trim(spark):
    df = spark.createDataFrame([(None,), ("  ",), (" ok ",)], "t string")
    assert [r["t"] for r in label_null(df, ["t"]).collect()] == ["n/a", "", "ok"]


def test_alias_key_trimmed_for_sellers_not_customers(spark):
    aliases = spark.createDataFrame([("seller", "cyty", "city"), ("customer", "cyty", "city")],
                                    "scope string, alias string, city string")
    df = spark.createDataFrame([(" CYTY ",), (None,)], "c string")
    seller = [r["c"] for r in canonicalize(df, "c", aliases, "seller", trim_key=True).collect()]
    customer = [r["c"] for r in canonicalize(df, "c", aliases, "customer", trim_key=False).collect()]
    assert seller == ["city", None] and customer == ["CYTY", None]


def test_conflicting_aliases_fail(spark):
    aliases = spark.createDataFrame([("seller", "x", "a"), ("seller", "x", "b")], "scope string, alias string, city string")
    df = spark.createDataFrame([("X",)], "c string")
    with pytest.raises(Exception, match="conflicting"):
        canonicalize(df, "c", aliases, "seller", trim_key=True).collect()


def test_collapse_points_mean_and_independent_minimums(spark):
    d = Decimal
    df = spark.createDataFrame(
        [("z", d(-10), d(-40), "b", "AA"), ("z", d(-10), d(-40), "b", "AA"), ("z", d(-13), d(-43), "a", "BB")],
        "zip string, lat decimal(20,16), lng decimal(20,16), city string, state string")
    r = collapse_points(df, "zip", "lat", "lng", "city", "state").first()
    assert (r["lat"], r["lng"], r["city"], r["state"], r["samples"]) == (d(-11), d(-41), "a", "AA", 3)


def test_status_dimension_order_and_groups(spark):
    df = spark.createDataFrame([("created",), ("delivered",), ("shipped",), (None,), ("shipped",)],
                               "order_status string")
    rows = [tuple(r) for r in gold.dim_status(df).orderBy("status_key").collect()]
    assert rows == [(1, "created", "canceled"), (2, "delivered", "final"), (3, "shipped", "in_progress"),
                    (4, None, "canceled")]


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.datetime(2017, 11, 24, 13),), (dt.datetime(2017, 1, 1, 8),)],
                               "order_purchase_timestamp timestamp_ntz")
    rows = {r["iso_date"]: r for r in gold.dim_calendar(df).collect()}
    a, b = rows["2017-01-01"], rows["2017-11-24"]
    assert (a["date_key"], a["month_name"], a["date_weekday"], a["weekday_iso_number"], a["week_of_year"],
            a["day_of_year"], a["quarter"], a["is_weekend"], a["is_holiday"]) == \
        (1, "January  ", "Sunday   ", 7, 52, 1, 1, True, False)
    assert (b["date_key"], b["month_name"], b["date_weekday"], b["weekday_iso_number"], b["week_of_year"],
            b["day_of_year"], b["quarter"], b["is_weekend"], b["yyyymmdd"], b["yyyymm"]) == \
        (2, "November ", "Friday   ", 5, 47, 328, 4, False, "20171124", "201711")


def test_payment_check_exempts_vouchers_and_null_types(spark):
    df = spark.createDataFrame([("o1", "voucher", Decimal("0")), ("o2", "card", Decimal("0")), ("o3", None, Decimal("0"))],
                               "order_id string, payment_type string, payment_value decimal(10,2)")
    flagged = quality.non_positive_except(df, "payment_value", "payment_type", ["voucher", "not_defined"])
    assert [r["order_id"] for r in flagged.collect()] == ["o2"]


def test_order_totals_example(spark):
    items = spark.createDataFrame([("o", i, Decimal("21.33"), Decimal("15.10")) for i in (1, 2, 3)],
                                  "order_id string, order_item_id int, price decimal(10,2), freight_value decimal(10,2)")
    r = reports.order_totals(items).first()
    assert (r["items"], r["goods"], r["freight"], r["total"]) == (3, Decimal("63.99"), Decimal("45.30"), Decimal("109.29"))


def test_orphans_ignore_nulls_in_reference(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "c string")
    ref = spark.createDataFrame([("a",), (None,)], "r string")
    assert [r["c"] for r in quality.orphans(df, "c", ref, "r").collect()] == ["b"]


def test_unknown_seller_state_drops_row_and_leaves_fact_key_null(spark):
    states = spark.createDataFrame([(1, "SA", "Alpha")], schemas.schema("states"))
    aliases = spark.createDataFrame([], schemas.schema("city_aliases"))
    sellers = spark.createDataFrame([("s1", "01000", "x", "SA"), ("s2", "02000", "y", "ZZ")], schemas.schema("sellers"))
    geo = spark.createDataFrame([], schemas.schema("geolocation"))
    silver_sellers = silver.silver_sellers(sellers, states, aliases, "2024-01-15")
    dim = gold.dim_sellers(silver_sellers, silver.silver_geolocation(geo, "2024-01-15")).collect()
    assert [(r["seller_key"], r["seller_id"], r["seller_state"]) for r in dim] == [(1, "s1", "Alpha")]
    assert (dim[0]["seller_city_lat"], dim[0]["seller_city_lng"]) == (Decimal(0), Decimal(0))


def test_repair_can_be_restricted_to_delivered(spark):
    df = _orders(spark, [
        ("o1", "delivered", 0, 1, 25, 73),
        ("o2", "delivered", 0, 3, 51, 147),
        ("o4", "canceled", 0, None, None, None),
    ])
    out = {r["order_id"]: r for r in repair_timeline(df, median_gaps_micros(df),
                                                    apply_where=F.col("order_status") == "delivered").collect()}
    assert out["o4"]["order_approved_at"] is None and out["o4"]["order_delivered_customer_date"] is None


def test_invalid_scores_can_be_imputed_too(spark):
    df = spark.createDataFrame([("r1", 2), ("r2", 4), ("r3", 0), ("r4", None)], "review_id string, review_score int")
    got = sorted(r["review_score"] for r in impute_global_median(df, "review_score", F.col("review_score") <= 0).collect())
    assert got == [2, 2, 2, 4]


def test_status_groups_are_parameters(spark):
    df = spark.createDataFrame([("delivered",), ("lost",)], "order_status string")
    rows = {r["status"]: r["status_group"] for r in gold.dim_status(
        df, {"final": ["delivered"]}, default="in_progress").collect()}
    assert rows == {"delivered": "final", "lost": "in_progress"}


def test_sales_by_with_filter(spark):
    rows = spark.createDataFrame(
        [("o1", "delivered", "SP", Decimal("10.00")), ("o1", "delivered", "SP", Decimal("5.00")),
         ("o2", "canceled", "SP", Decimal("7.00")), ("o3", "delivered", None, Decimal("1.00"))],
        "order_id string, order_status string, customer_state string, total decimal(11,2)")
    got = {r["customer_state"]: (r["revenue"], r["items"], r["orders"])
           for r in reports.sales_by(rows, ["customer_state"], F.col("order_status") == "delivered").collect()}
    assert got == {"SP": (Decimal("15.00"), 2, 1), None: (Decimal("1.00"), 1, 1)}


def test_generic_statistics_agree_with_fused_product_statistics(spark, odd):
    from starhouse.operators.impute import fit_origin_slope, group_medians
    from starhouse.sources.feeds import read_feed
    from tests.compare import diff
    products = silver.clean_category(read_feed(spark, odd, "products"))
    medians = group_medians(products, silver.CATEGORY, silver.MEASURES).collect()
    slopes = fit_origin_slope(products, silver.CATEGORY, silver.SIZES, silver.WEIGHT).collect()
    raw = read_feed(spark, odd, "products")
    assert not diff(medians, silver.size_medians(raw).collect())
    assert not diff(slopes, silver.weight_slopes(raw).collect())
