"""Named jobs: each takes a session and the folder holding the feeds as ``<name>.parquet`` tables.

These are the entry points a scheduler or a notebook calls.  They read the
feeds they need, compose the operators and plans, and return a DataFrame (lazy
unless the job's purpose is to write).  Silver jobs stamp the load date
``as_of``, by default the current date.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse import schemas
from starhouse.operators.aggregate import collapse_points, distinct_members
from starhouse.operators.clean import canonicalize, fill_defaults, label_blank, label_null
from starhouse.operators.enrich import attach_coordinates, expand_code, join_order_lines as join_lines
from starhouse.operators.impute import MILESTONES, impute_global_median, median_gaps as gaps_of, repair_timeline, \
    median_gaps_micros, training_orders
from starhouse.operators.keys import surrogate_key
from starhouse.plans import breaks, forecast, gold, people, positions, quality, reports, service, silver, star_loads, warehouse
from starhouse.plans.silver import LazyTables
from starhouse.session import CHECKPOINT_CONF, checkpoint_dir, scratch_path
from starhouse.sources.feeds import read_feed
from starhouse.sources.store import LayerStore, new_version, overwrite_table

ALL_FEEDS = schemas.BRONZE_FEEDS + schemas.LOOKUPS


def _feeds(spark: SparkSession, root: str) -> Mapping[str, DataFrame]:
    return LazyTables({name: (lambda n=name: read_feed(spark, root, n)) for name in ALL_FEEDS})


def warehouse_root(spark: SparkSession) -> str:
    """Where the layer jobs keep their tables: a ``starhouse`` folder in the session's warehouse dir.

    Unless set, ``spark.sql.warehouse.dir`` is a folder where the driver was started, which executors on other machines
    do not see.  There the tables go below the shared checkpoint folder instead, also if this process has moved to another
    folder since.
    """
    folder, sc = spark.conf.get("spark.sql.warehouse.dir").rstrip("/"), spark.sparkContext
    if not re.match(r"local($|\[)", sc.master):
        here = "/" + folder.removeprefix("file:").lstrip("/") == os.path.abspath("spark-warehouse")
        if here or folder == sc._jvm.java.io.File("spark-warehouse").getCanonicalFile().toURI().toString().rstrip("/"):
            folder = (spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_dir(spark)).rstrip("/")
    return folder + "/starhouse"


# cleaning operators ------------------------------------------------------------

def fill_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Products with a missing name length, description length or photo count set to 0."""
    p = read_feed(spark, root, "products")
    return fill_defaults(p, {c: 0 for c in silver.COUNTS}).select("product_id", *silver.COUNTS)


def label_blank_categories(spark: SparkSession, root: str) -> DataFrame:
    """Product categories trimmed, with NULL or blank ones labelled 'n/a'."""
    return label_blank(read_feed(spark, root, "products"), [silver.CATEGORY]).select("product_id", silver.CATEGORY)


def label_missing_comments(spark: SparkSession, root: str) -> DataFrame:
    """Review titles and messages with NULL labelled 'n/a' and the rest trimmed."""
    r = read_feed(spark, root, "order_reviews")
    cols = ["review_comment_title", "review_comment_message"]
    return label_null(r, cols).select("review_id", "order_id", *cols)


def canonicalize_seller_cities(spark: SparkSession, root: str) -> DataFrame:
    """Seller cities corrected from the seller alias list (key: trimmed, lower-cased city)."""
    s = read_feed(spark, root, "sellers")
    out = canonicalize(s, "seller_city", read_feed(spark, root, "city_aliases"), "seller", trim_key=True)
    return out.select("seller_id", "seller_city")


def canonicalize_customer_cities(spark: SparkSession, root: str) -> DataFrame:
    """Customer cities corrected from the customer alias list (key: lower-cased, untrimmed city)."""
    c = read_feed(spark, root, "customers")
    out = canonicalize(c, "customer_city", read_feed(spark, root, "city_aliases"), "customer", trim_key=False)
    return out.select("customer_id", "customer_city")


def product_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Product rows fit to learn size medians ('medians') and the weight slope ('slope') from."""
    return silver.training_products(read_feed(spark, root, "products"))


def order_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders with four present, strictly increasing milestones: the rows gaps are learned from."""
    return training_orders(read_feed(spark, root, "shop_orders")).select("order_id", *MILESTONES)


def expand_seller_states(spark: SparkSession, root: str) -> DataFrame:
    """Sellers with the state code swapped for its name (code kept); unknown codes drop out."""
    return expand_code(read_feed(spark, root, "sellers"), "seller_state", read_feed(spark, root, "states"),
                       "seller_state_abbr", trim=False)


def expand_customer_states(spark: SparkSession, root: str) -> DataFrame:
    """Customers with the state code swapped for its trimmed name (trimmed code kept); unknown codes drop out."""
    return expand_code(read_feed(spark, root, "customers"), "customer_state", read_feed(spark, root, "states"),
                       "customer_state_abbr", trim=True)


def _zip_positions(spark: SparkSession, root: str) -> DataFrame:
    g = read_feed(spark, root, "geolocation")
    return collapse_points(g, "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                           "geolocation_city", "geolocation_state").select(
        F.col("geolocation_zip_code_prefix").alias("zip"), F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"))


def attach_customer_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Each customer with the mean GPS position of its ZIP prefix, (0, 0) when the ZIP is unknown."""
    c = read_feed(spark, root, "customers").select("customer_id", "customer_zip_code_prefix")
    return attach_coordinates(c, "customer_zip_code_prefix", _zip_positions(spark, root), "lat", "lng")


def attach_seller_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Each seller with the mean GPS position of its ZIP prefix, (0, 0) when the ZIP is unknown."""
    s = read_feed(spark, root, "sellers").select("seller_id", "seller_zip_code_prefix")
    return attach_coordinates(s, "seller_zip_code_prefix", _zip_positions(spark, root), "lat", "lng")


def collapse_geolocation(spark: SparkSession, root: str) -> DataFrame:
    """One row per ZIP prefix: mean position, smallest city and state, number of samples."""
    g = read_feed(spark, root, "geolocation")
    c = collapse_points(g, "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                        "geolocation_city", "geolocation_state")
    return c.select(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
                    F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"),
                    F.col("geolocation_city").alias("city"), F.col("geolocation_state").alias("state"), "samples")


def distinct_order_statuses(spark: SparkSession, root: str) -> DataFrame:
    """The order statuses seen, NULL included, with their order rows."""
    o = read_feed(spark, root, "shop_orders")
    return distinct_members(o, F.col("order_status"), "order_status")


def distinct_purchase_dates(spark: SparkSession, root: str) -> DataFrame:
    """The calendar dates orders were placed on, with order rows per date."""
    o = read_feed(spark, root, "shop_orders")
    return distinct_members(o, F.to_date("order_purchase_timestamp"), "purchase_date")


def join_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Item lines with their order's customer, status and purchase time."""
    items = read_feed(spark, root, "order_items").select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    return join_lines(items, read_feed(spark, root, "shop_orders"))


def ordered_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Item lines numbered 1..N without gaps in (order_id, order_item_id) order."""
    return surrogate_key(read_feed(spark, root, "order_items"), ["order_id", "order_item_id"], "line_key")


# imputation -------------------------------------------------------------------

def category_size_medians(spark: SparkSession, root: str) -> DataFrame:
    """Per cleaned category, medians of weight and sizes over rows with all four present."""
    m = silver.size_medians(read_feed(spark, root, "products"))
    return m.select(silver.CATEGORY, *[F.col(f"median_{c}").alias(c.replace("product_", "median_"))
                                       for c in silver.MEASURES])


def category_weight_slopes(spark: SparkSession, root: str) -> DataFrame:
    """Per cleaned category, the least-squares slope through the origin of weight on volume."""
    return silver.weight_slopes(read_feed(spark, root, "products"))


def impute_product_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Product sizes with NULL or 0 filled by the category median, plus the unrounded values."""
    s = silver.impute_sizes(read_feed(spark, root, "products"))
    return s.select("product_id", *silver.SIZES, F.col("raw_product_length_cm").alias("raw_length"),
                    F.col("raw_product_height_cm").alias("raw_height"),
                    F.col("raw_product_width_cm").alias("raw_width"))


def impute_product_weights(spark: SparkSession, root: str) -> DataFrame:
    """Product weights NULL or at most 0 filled by the category slope times the imputed volume."""
    return silver.impute_weights(read_feed(spark, root, "products")).select("product_id", silver.WEIGHT)


def impute_review_scores(spark: SparkSession, root: str) -> DataFrame:
    """Review scores with NULL filled by the median of all scores."""
    r = read_feed(spark, root, "order_reviews").select("review_id", "order_id", "review_score")
    return impute_global_median(r, "review_score")


def milestone_median_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Exact median gaps purchase-approval, approval-carrier and carrier-delivery over clean orders."""
    return gaps_of(read_feed(spark, root, "shop_orders"))


def repair_order_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every order with missing or out-of-order milestones repaired by the median gaps."""
    o = read_feed(spark, root, "shop_orders")
    return repair_timeline(o, median_gaps_micros(o)).select(
        "order_id", "order_status", *MILESTONES, "order_estimated_delivery_date")


def approx_milestone_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median gaps in seconds, from mergeable quantile sketches."""
    return reports.approx_milestone_gaps(read_feed(spark, root, "shop_orders"))


def stamp_load_date(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Payments with the load day at midnight added (today unless ``as_of`` is given)."""
    return silver.stamp_load_date(read_feed(spark, root, "order_payments"), "payments_created_date", as_of)


# silver tables: each job builds its table, replaces the stored one and returns the stored rows ------------

def _replace_silver(spark: SparkSession, root: str, table: str, as_of: dt.date | str | None = None) -> DataFrame:
    return warehouse.replace_silver_table(_feeds(spark, root), LayerStore(spark, warehouse_root(spark)), table, as_of)


def silver_products(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Silver products: labelled category, zero-filled counts, sizes by median, weight by slope."""
    return _replace_silver(spark, root, "silver_products", as_of)


def silver_orders(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Silver orders: every order's timeline repaired, with the load date."""
    return _replace_silver(spark, root, "silver_orders", as_of)


def silver_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Silver item lines: unchanged, failing on a NULL in any column."""
    return _replace_silver(spark, root, "silver_order_items")


def silver_payments(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Silver payments: unchanged, with the load date."""
    return _replace_silver(spark, root, "silver_payments", as_of)


def silver_reviews(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Silver reviews: scores imputed by the median, comments labelled, with the load date."""
    return _replace_silver(spark, root, "silver_reviews", as_of)


def silver_sellers(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Silver sellers: state names, corrected cities, load date; unknown state codes drop out."""
    return _replace_silver(spark, root, "silver_sellers", as_of)


def silver_customers(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Silver customers: state names, corrected cities, load date; unknown state codes drop out."""
    return _replace_silver(spark, root, "silver_customers", as_of)


def silver_geolocation(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Silver geolocation: one position, city and state per ZIP prefix, with the load date."""
    return _replace_silver(spark, root, "silver_geolocation", as_of)


def silver_category_translation(spark: SparkSession, root: str) -> DataFrame:
    """Silver translation list: unchanged."""
    return _replace_silver(spark, root, "silver_category_translation")


def _silver(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> dict[str, DataFrame]:
    return silver.build_silver(_feeds(spark, root), as_of)


# gold star --------------------------------------------------------------------

def _star_silver(spark: SparkSession, root: str) -> Mapping[str, DataFrame]:
    """Silver inputs for the fact rows when silver is not stored.

    Fact rows read only the order id, customer, status and purchase time of an
    order, which the silver timeline repair never changes, and the product id
    and cleaned category of a product, which imputation never changes; both
    tables keep every row.  So these come straight from the feeds, and the
    plans skip fitting gap medians and size statistics they would not use.
    """
    f = _feeds(spark, root)
    s = silver.build_silver(f)
    return LazyTables({
        **{name: (lambda n=name: s[n]) for name in s},
        "silver_orders": lambda: f["shop_orders"],
        "silver_products": lambda: silver.clean_category(f["products"]),
    })


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension keyed in customer_id order, with state name and ZIP position."""
    s = _silver(spark, root)
    return gold.dim_customers(s["silver_customers"], s["silver_geolocation"])


def dim_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Seller dimension keyed in seller_id order, with state name and ZIP position."""
    s = _silver(spark, root)
    return gold.dim_sellers(s["silver_sellers"], s["silver_geolocation"])


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension keyed in product_id order, with imputed weight and sizes."""
    return gold.dim_products(_silver(spark, root)["silver_products"])


def dim_status(spark: SparkSession, root: str) -> DataFrame:
    """Order status dimension with status groups."""
    return gold.dim_status(read_feed(spark, root, "shop_orders"))


def dim_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension: one keyed row per purchase date with fourteen attributes."""
    return gold.dim_calendar(read_feed(spark, root, "shop_orders"))


def _gold_silver(spark: SparkSession, root: str) -> Mapping[str, DataFrame]:
    """Silver inputs for the star: as ``_star_silver`` for orders, but with the imputed products the
    product dimension shows."""
    f = _feeds(spark, root)
    s = silver.build_silver(f)
    return LazyTables({**{name: (lambda n=name: s[n]) for name in s}, "silver_orders": lambda: f["shop_orders"]})


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact: one row per item and order, five dimension keys, price, freight and total.

    Keys hold only within one run, so the fact is published together with the five dimensions it was built from.
    """
    store = LayerStore(spark, warehouse_root(spark))
    warehouse.publish_gold(_gold_silver(spark, root), store)
    return store.table("gold", "fact_sales")


def shipping_distance(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle distance in km from seller to customer for every fact row."""
    g = gold.build_gold(_gold_silver(spark, root))
    return reports.shipping_distance(g["fact_sales"], g["dim_sellers"], g["dim_customers"])


# sales reports ------------------------------------------------------------------

def _rows(spark: SparkSession, root: str, **attrs) -> DataFrame:
    return gold.sales_rows(_star_silver(spark, root), **attrs)


def top_sellers(spark: SparkSession, root: str) -> DataFrame:
    """The ten sellers with most revenue."""
    return reports.top_sellers(_rows(spark, root, match=["seller"]))


def monthly_top_sellers(spark: SparkSession, root: str) -> DataFrame:
    """The ten sellers with most revenue in each purchase month."""
    return reports.monthly_top_sellers(_rows(spark, root, with_date=True, match=["seller"]))


def sales_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Sales by year, quarter, four-month period, month and day of purchase."""
    return reports.sales_over_time(_rows(spark, root, with_date=True))


def sales_by_customer_state(spark: SparkSession, root: str) -> DataFrame:
    """Sales by the customer's state."""
    return reports.sales_by(_rows(spark, root, customer_attrs=["customer_state"]), ["customer_state"])


def sales_by_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Sales by order status and status group."""
    rows = _rows(spark, root, with_status=True).withColumnRenamed("order_status", "status")
    return reports.sales_by(rows, ["status", "status_group"])


def sales_by_seller_city(spark: SparkSession, root: str) -> DataFrame:
    """Sales by the seller's cleaned city and state."""
    rows = _rows(spark, root, seller_attrs=["seller_city", "seller_state"])
    return reports.sales_by(rows, ["seller_city", "seller_state"])


def sales_by_seller(spark: SparkSession, root: str) -> DataFrame:
    """Sales per seller, with its city and state."""
    rows = _rows(spark, root, seller_attrs=["seller_city", "seller_state"])
    return reports.sales_by(rows.withColumn("seller_id", F.when(F.col("matched_seller"), F.col("seller_id"))),
                            ["seller_id", "seller_city", "seller_state"])


def sales_by_customer_city(spark: SparkSession, root: str) -> DataFrame:
    """Sales by the customer's cleaned city and state."""
    rows = _rows(spark, root, customer_attrs=["customer_city", "customer_state"])
    return reports.sales_by(rows, ["customer_city", "customer_state"])


def delivery_delays(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase month: delivered orders, mean delay against the promised date, late share."""
    return reports.delivery_delays(read_feed(spark, root, "shop_orders"))


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per payment type: payments, orders, value and share of all payment value."""
    return reports.payment_mix(read_feed(spark, root, "order_payments"))


def review_scores_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean review score and review count per English category of the reviewed items."""
    f = _feeds(spark, root)
    return reports.review_scores_by_category(silver.silver_reviews(f["order_reviews"]),
                                             f["order_items"], f["products"], f["category_translation"])


def sales_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Sales per person (customer_unique_id)."""
    return reports.sales_by_customer(_rows(spark, root, customer_attrs=["customer_unique_id"]))


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Sales by English product category."""
    rows = _rows(spark, root, product_attrs=["product_category_name"])
    return reports.sales_by_category(rows, read_feed(spark, root, "category_translation"))


def sales_peak(spark: SparkSession, root: str) -> DataFrame:
    """The month with most revenue and the best day inside it."""
    over = reports.sales_over_time(_rows(spark, root, with_date=True), ["month", "day"])
    return reports.sales_peak(over)


def sales_change(spark: SparkSession, root: str) -> DataFrame:
    """Revenue change from the previous observed month and year."""
    over = reports.sales_over_time(_rows(spark, root, with_date=True), ["month", "year"])
    return reports.sales_change(over)


def sales_vs_indicator(spark: SparkSession, root: str, indicator: str = "inflation_12m") -> DataFrame:
    """Monthly revenue beside a monthly economic indicator (inflation by default)."""
    over = reports.sales_over_time(_rows(spark, root, with_date=True), ["month"])
    return reports.sales_vs_indicator(over, read_feed(spark, root, "monthly_indicators"), indicator)


def seller_customer_state_flows(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and mean shipping distance between seller and customer states."""
    rows = _rows(spark, root, seller_attrs=["seller_state", "seller_city_lat", "seller_city_lng"],
                 customer_attrs=["customer_state", "customer_city_lat", "customer_city_lng"])
    return reports.seller_customer_state_flows(rows)


def translate_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each product's English category, falling back to the cleaned Portuguese name."""
    return reports.translate_categories(read_feed(spark, root, "products"),
                                        read_feed(spark, root, "category_translation"))


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Goods, freight and grand total per order."""
    return reports.order_totals(read_feed(spark, root, "order_items"))


def reconcile_payments(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose payments miss goods plus freight, or that lack payments or items."""
    return reports.reconcile_payments(read_feed(spark, root, "order_items"), read_feed(spark, root, "order_payments"))


def repair_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments with zero instalments set to one and non-positive sequence numbers flagged."""
    return reports.repair_payments(read_feed(spark, root, "order_payments"))


def repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    """People with more than one order, with first and last purchase."""
    return reports.repeat_customers(read_feed(spark, root, "shop_orders"), read_feed(spark, root, "customers"))


def approx_monthly_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase month: approximate distinct buyers and exact distinct orders."""
    return reports.approx_monthly_buyers(read_feed(spark, root, "shop_orders"), read_feed(spark, root, "customers"))


def suggest_city_fixes(spark: SparkSession, root: str, max_edits: int = 2) -> DataFrame:
    """For each customer city unknown to geolocation, the closest spelling in the same ZIP."""
    return reports.suggest_city_fixes(read_feed(spark, root, "customers"), read_feed(spark, root, "geolocation"),
                                      max_edits)


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Service record of every seller: late dispatches and review scores."""
    f = _feeds(spark, root)
    return service.seller_scorecard(f["order_items"], f["shop_orders"], f["order_reviews"])


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per month of first purchase, how many people buy again in each later month."""
    return service.customer_retention(read_feed(spark, root, "shop_orders"), read_feed(spark, root, "customers"))


def categories_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of product categories in the same order, and how much more often than by chance."""
    return service.categories_bought_together(read_feed(spark, root, "order_items"), read_feed(spark, root, "products"))


def suggest_state_fixes(spark: SparkSession, root: str) -> DataFrame:
    """State codes for customers and sellers whose own code is missing or contradicts their ZIP."""
    f = _feeds(spark, root)
    return service.suggest_state_fixes(f["customers"], f["sellers"], f["geolocation"], f["states"])


# data quality -------------------------------------------------------------------

def check_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bronze against silver row counts for the tables whose load keeps every row."""
    f = _feeds(spark, root)
    return quality.check_row_counts(f, silver.build_silver(f))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Product and order ids that occur more than once, and missing product ids."""
    return quality.check_unique_keys(_feeds(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a NULL in a required column, naming the columns."""
    return quality.check_not_null(_feeds(spark, root))


def check_delivered_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders missing any of their five timestamps."""
    return quality.check_delivered_timestamps(read_feed(spark, root, "shop_orders"))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every column of every feed."""
    return quality.null_profile(_feeds(spark, root))


def check_value_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Values outside their allowed range, one row per row and broken rule."""
    return quality.check_value_ranges(_feeds(spark, root))


def check_payment_values(spark: SparkSession, root: str) -> DataFrame:
    """Payments of zero or less that are not vouchers or undefined."""
    return quality.check_payment_values(read_feed(spark, root, "order_payments"))


def check_chronology(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders whose milestones go backwards, and reviews answered before creation."""
    return quality.check_chronology(read_feed(spark, root, "shop_orders"), read_feed(spark, root, "order_reviews"))


def check_trimmed_text(spark: SparkSession, root: str) -> DataFrame:
    """Review texts and translation names with leading or trailing spaces."""
    return quality.check_trimmed_text(read_feed(spark, root, "order_reviews"),
                                      read_feed(spark, root, "category_translation"))


def check_orphan_seller_cities(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned seller cities that never appear in the geolocation samples."""
    return quality.check_orphan_seller_cities(_silver(spark, root)["silver_sellers"], read_feed(spark, root, "geolocation"))


def check_orphan_customer_zips(spark: SparkSession, root: str) -> DataFrame:
    """Customer ZIP prefixes without any geolocation sample."""
    return quality.check_orphan_customer_zips(read_feed(spark, root, "customers"),
                                              read_feed(spark, root, "geolocation"))


def find_repairable_zips(spark: SparkSession, root: str) -> DataFrame:
    """ZIPs of customers whose city is unknown to geolocation although the ZIP is known."""
    return quality.find_repairable_zips(read_feed(spark, root, "customers"), read_feed(spark, root, "geolocation"))


def check_lookup_key_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys in every lookup a join relies on."""
    return quality.check_lookup_key_fanout(_feeds(spark, root))


def enforce_bronze_contract(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the bronze load contract, per table, column and problem."""
    return quality.enforce_bronze_contract(_feeds(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole quality suite as one report: violations, severity and pass/fail per table and rule."""
    f = _feeds(spark, root)
    return quality.quality_report(f, silver.build_silver(f))


# layer jobs over Parquet feeds ------------------------------------------------------

def overwrite_table_rerun(spark: SparkSession, root: str, table: str = "bronze.sellers") -> DataFrame:
    """Write the sellers feed to a documented bronze table twice; the rerun replaces, never appends."""
    sellers = read_feed(spark, root, "sellers")
    path = f"{warehouse_root(spark)}/tables/{table.replace('.', '/')}"
    for _ in range(2):
        overwrite_table(sellers, table, path, table_comment=schemas.TABLE_COMMENTS["sellers"],
                        column_comments=schemas.column_comments("sellers"))
    return spark.table(table)


def load_silver(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Build and publish the nine silver tables from the feeds in ``root``; rows written per table."""
    checkpoint_dir(spark)
    return warehouse.load_silver(_feeds(spark, root), LayerStore(spark, warehouse_root(spark)), as_of)


def publish_gold(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Publish silver, then build and publish the six star tables from the stored silver; rows per table."""
    store = LayerStore(spark, warehouse_root(spark))
    run = store.new_run()
    written = warehouse.write_silver(_feeds(spark, root), store, run, as_of)
    store.publish(written, run)
    stored = {w.table: spark.read.parquet(w.path) for w in written}
    return warehouse.publish_gold(stored, store)


# history and planning ---------------------------------------------------------------

def load_gold_incrementally(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Add the sales of each purchase year to a star whose keys never change; the facts of all loads.

    ``path`` names an existing star to go on with; by default a new one is started in the warehouse folder.
    """
    star = star_loads.GrowingStar(spark, path or f"{warehouse_root(spark)}/growing-star/{new_version()}")
    star_loads.load_by_year(star, read_feed(spark, root, "order_items"), read_feed(spark, root, "shop_orders"), _gold_silver(spark, root))
    facts = star.table("facts")
    if facts is None:
        raise ValueError("there are no orders to load")
    return facts


def customer_address_history(spark: SparkSession, root: str) -> DataFrame:
    """Where each person lived and when, as periods without gaps."""
    return people.address_history(read_feed(spark, root, "shop_orders"), read_feed(spark, root, "customers"))


def buyers_in_any_range(spark: SparkSession, root: str, ranges: DataFrame | None = None) -> DataFrame:
    """Distinct buyers in each range of days, by default all ranges of whole months, from stored daily sketches."""
    path = scratch_path(spark, "daily-buyers")
    people.store_daily_buyers(read_feed(spark, root, "shop_orders"), read_feed(spark, root, "customers"), path)
    return people.buyers_in_ranges(spark, path, people.month_ranges(spark, path) if ranges is None else ranges)


def forecast_category_sales(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2023, 10, 1)) -> DataFrame:
    """The next three months' sales of each product category, beside what was sold."""
    sales = forecast.category_sales(*(read_feed(spark, root, t) for t in ("order_items", "shop_orders", "products")))
    return forecast.forecast_sales(sales, cutoff)


def find_sales_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Weeks in which a product category's sales moved to a new level, with mean weekly sales before and after."""
    return breaks.sales_breaks(forecast.category_sales(*(read_feed(spark, root, t) for t in ("order_items", "shop_orders", "products"))))


def locate_zips(spark: SparkSession, root: str) -> DataFrame:
    """A position for every ZIP prefix of customers and sellers that stray GPS samples do not move."""
    return positions.locate_zips(*(read_feed(spark, root, t) for t in ("customers", "sellers", "geolocation")))
