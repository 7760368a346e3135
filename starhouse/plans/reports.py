"""Sales reports over the star schema and order-level reports over the silver tables.

"Sales" means ``revenue = sum(total)`` (price plus freight), ``items`` = fact
rows and ``orders`` = distinct order ids, over all statuses.  Reports are
aggregations of ``sales_rows`` (fact rows joined to dimension attributes on
natural keys); grouped results are small, so the final ranking or lag
windows run over a bounded number of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.dates import period_start
from starhouse.functions.geo import haversine_km
from starhouse.functions.text import blank_to_label, strip_spaces
from starhouse.operators.aggregate import key_totals
from starhouse.operators.impute import GAPS, MILESTONES, training_orders
from starhouse.operators.quality import orphans

GRAINS = ["year", "quarter", "four_month", "month", "day"]


def sales_measures() -> list[Column]:
    return [F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("items"),
            F.count_distinct("order_id").alias("orders")]


def sales_by(rows: DataFrame, attrs: list[str], where: Column | None = None) -> DataFrame:
    """Sales grouped by dimension attributes (a NULL attribute, e.g. an unmatched key, is its own group).

    ``where`` restricts the fact rows first, e.g. ``F.col("order_status") == "delivered"``.
    """
    if where is not None:
        rows = rows.where(where)
    return rows.groupBy(*attrs).agg(*sales_measures())


def top_sellers(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with most revenue, ties broken by seller_id; facts without a seller are left out.

    ``orderBy().limit()`` keeps the top k per partition before merging, so no
    window over all sellers is needed; the ranks are numbered over those k rows.
    """
    by_seller = sales_by(rows.where("matched_seller"), ["seller_id"])
    top = by_seller.orderBy(F.desc("revenue"), F.asc("seller_id")).limit(k)
    w = Window.orderBy(F.desc("revenue"), F.asc("seller_id"))
    return top.select(F.row_number().over(w).alias("sales_rank"), "seller_id", "revenue", "items", "orders")


def monthly_top_sellers(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with most revenue in each purchase month."""
    monthly = (rows.where(F.col("matched_seller") & F.col("purchase_date").isNotNull())
               .groupBy(F.trunc("purchase_date", "month").alias("month_start"), "seller_id")
               .agg(F.sum("total").alias("revenue")))
    w = Window.partitionBy("month_start").orderBy(F.desc("revenue"), F.asc("seller_id"))
    return (monthly.withColumn("sales_rank", F.row_number().over(w)).where(F.col("sales_rank") <= k)
            .select("month_start", "sales_rank", "seller_id", "revenue"))


def sales_over_time(rows: DataFrame, grains: list[str] = GRAINS) -> DataFrame:
    """Sales per period for each grain; facts without a purchase date are left out.

    Rows are reduced to one per order and date, and then to one per order and
    period, where the order already lies; only each task's sums per period are
    moved to add them up.
    """
    per_order_day = (rows.where(F.col("purchase_date").isNotNull())
                     .groupBy("order_id", "purchase_date")
                     .agg(F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("items")))
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), period_start(F.col("purchase_date"), g).alias("period_start"))
                        for g in grains])
    placed = per_order_day.select(F.inline(periods), "order_id", "revenue", "items")
    per_order = placed.groupBy("order_id", "grain", "period_start").agg(
        F.sum("revenue").alias("revenue"), F.sum("items").alias("items"))
    return (per_order.groupBy("grain", "period_start")
            .agg(F.sum("revenue").cast("decimal(21,2)").alias("revenue"), F.sum("items").alias("items"),
                 F.count("order_id").alias("orders")))


def sales_peak(over_time: DataFrame) -> DataFrame:
    """The month with most revenue (earliest on ties), then the best day inside it."""
    month = (over_time.where(F.col("grain") == "month").orderBy(F.desc("revenue"), "period_start").limit(1)
             .select(F.col("period_start").alias("peak_month"), F.col("revenue").alias("month_revenue")))
    days = over_time.where(F.col("grain") == "day").select(
        F.col("period_start").alias("peak_day"), F.col("revenue").alias("day_revenue"))
    in_month = days.join(F.broadcast(month), F.trunc("peak_day", "month") == F.col("peak_month"))
    return (in_month.orderBy(F.desc("day_revenue"), "peak_day").limit(1)
            .select("peak_month", "month_revenue", "peak_day", "day_revenue"))


def sales_change(over_time: DataFrame, grains: list[str] = ("month", "year")) -> DataFrame:
    """Revenue change from the previous observed period of the same grain (gaps are skipped)."""
    w = Window.partitionBy("grain").orderBy("period_start")
    s = over_time.where(F.col("grain").isin(list(grains))).select("grain", "period_start", "revenue")
    s = s.withColumn("prev_revenue", F.lag("revenue").over(w))
    change = F.col("revenue") - F.col("prev_revenue")
    ratio = F.when(F.col("prev_revenue") != 0, change.cast("double") / F.col("prev_revenue").cast("double"))
    return s.select("grain", "period_start", "revenue", "prev_revenue", change.alias("change"),
                    ratio.alias("change_ratio"))


def sales_vs_indicator(over_time: DataFrame, indicators: DataFrame, indicator: str = "inflation_12m") -> DataFrame:
    """Monthly revenue beside one indicator's value for the month (NULL when missing).

    Repeated identical indicator rows collapse; two different values for one
    month fail the job rather than repeat the month.
    """
    conflict = F.raise_error(F.concat(F.lit(f"{indicator} has several values for "), F.col("yyyymm")))
    ind = (indicators.where(F.col("indicator") == indicator).groupBy("yyyymm")
           .agg(F.when(F.count_distinct("value") > 1, conflict).otherwise(F.min("value")).alias("indicator_value")))
    months = over_time.where(F.col("grain") == "month").select(
        F.date_format("period_start", "yyyyMM").alias("yyyymm"), "revenue")
    return months.join(ind, "yyyymm", "left").select("yyyymm", "revenue", "indicator_value")


def sales_by_category(rows: DataFrame, translation: DataFrame) -> DataFrame:
    """Sales by English category; facts without a product form the NULL group."""
    t = category_names(translation)
    j = rows.join(t, "product_category_name", "left")
    cat = F.when(F.col("matched_product"), F.coalesce(F.col("_english"), F.col("product_category_name")))
    return j.groupBy(cat.alias("category_english")).agg(*sales_measures())


def sales_by_customer(rows: DataFrame) -> DataFrame:
    """Sales per person; facts without a customer row form the NULL group."""
    return rows.groupBy("customer_unique_id").agg(
        *sales_measures(), F.count_distinct(F.when(F.col("matched_customer"), F.col("customer_id"))).alias("customer_ids"))


def with_distance(rows: DataFrame) -> DataFrame:
    """Adds distance_km between seller and customer; NULL when either end is missing or the (0, 0) default."""
    def known(lat: str, lng: str) -> Column:
        return F.col(lat).isNotNull() & ~((F.col(lat) == 0) & (F.col(lng) == 0))
    ok = known("seller_city_lat", "seller_city_lng") & known("customer_city_lat", "customer_city_lng")
    d = haversine_km(F.col("seller_city_lat"), F.col("seller_city_lng"),
                     F.col("customer_city_lat"), F.col("customer_city_lng"))
    return rows.withColumn("distance_km", F.when(ok, d))


def seller_customer_state_flows(rows: DataFrame) -> DataFrame:
    """Revenue, items and mean distance per (seller state, customer state)."""
    return (with_distance(rows).groupBy("seller_state", "customer_state")
            .agg(F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("items"),
                 F.avg("distance_km").alias("mean_distance_km")))


def shipping_distance(fact: DataFrame, dim_sellers: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Great-circle km from seller to customer for every fact row (by surrogate keys)."""
    s = dim_sellers.select("seller_key", "seller_city_lat", "seller_city_lng")
    c = dim_customers.select("customer_key", "customer_city_lat", "customer_city_lng")
    rows = fact.select("order_key", "seller_key", "customer_key") \
        .join(s, "seller_key", "left").join(c, "customer_key", "left")
    return with_distance(rows).select("order_key", "distance_km")


# order-level reports ----------------------------------------------------------

def order_totals(items: DataFrame) -> DataFrame:
    """Per order: lines, goods, freight and grand total, all exact decimals."""
    t = key_totals(items, "order_id", {"goods": "price", "freight": "freight_value"})
    return t.select("order_id", "items", "goods", "freight", (F.col("goods") + F.col("freight")).alias("total"))


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments miss their goods plus freight, or that lack payments or items.

    An order whose payments have no value at all does not add up either; what it paid and the difference are NULL.
    Both sides are aggregated per order before the full outer join, so a
    hot order never multiplies rows.
    """
    goods = order_totals(items).select("order_id", F.col("total").alias("items_total"), F.lit(True).alias("_i"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid")).withColumn("_p", F.lit(True))
    j = goods.join(paid, "order_id", "full")
    issue = (F.when(F.col("_p").isNull(), "no_payment")
             .when(F.col("_i").isNull(), "no_items")
             .when(~F.col("paid").eqNullSafe(F.col("items_total")), "mismatch"))
    return (j.select("order_id", "items_total", "paid", (F.col("paid") - F.col("items_total")).alias("difference"),
                     issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def repair_payments(payments: DataFrame) -> DataFrame:
    """Zero instalments become one; bad_sequence flags a sequence number of 0 or less."""
    return payments.withColumn(
        "payment_installments",
        F.when(F.col("payment_installments") == 0, F.lit(1)).otherwise(F.col("payment_installments"))
    ).withColumn("bad_sequence", F.col("payment_sequential") <= 0)


def repeat_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """People (customer_unique_id) with more than one distinct order, with first and last purchase."""
    j = orders.select("order_id", "customer_id", "order_purchase_timestamp") \
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    return (j.where(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.min("order_purchase_timestamp").alias("first_purchase"),
                 F.max("order_purchase_timestamp").alias("last_purchase"))
            .where(F.col("orders") > 1))


def approx_monthly_buyers(orders: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per purchase month: approximate distinct people (HyperLogLog++) and exact distinct orders."""
    month = F.trunc(F.to_date("order_purchase_timestamp"), "month")
    j = (orders.select("order_id", "customer_id", month.alias("month_start"))
         .join(customers.select("customer_id", "customer_unique_id"), "customer_id"))
    # Apart, since next to an exact distinct count Spark would keep a sketch for every order.
    buyers = j.groupBy("month_start").agg(F.approx_count_distinct("customer_unique_id", rsd).alias("buyers"))
    counted = j.groupBy(F.col("month_start").alias("month")).agg(F.count_distinct("order_id").alias("orders"))
    return buyers.join(counted, F.col("month_start").eqNullSafe(F.col("month"))).select("month_start", "buyers", "orders")


def approx_milestone_gaps(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median gaps in seconds from mergeable quantile sketches (no exact sort)."""
    rows = training_orders(orders)
    secs = [F.expr(f"timestampdiff(MICROSECOND, `{a}`, `{b}`)") / 1e6 for a, b in zip(MILESTONES, MILESTONES[1:])]
    return rows.agg(*[F.percentile_approx(s, 0.5, accuracy).alias(g) for g, s in zip(GAPS, secs)])


def category_names(translation: DataFrame) -> DataFrame:
    """One English name per Portuguese category (the binary-smallest if several)."""
    return translation.groupBy("product_category_name").agg(F.min("product_category_name_english").alias("_english"))


def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Each product's cleaned category and its English name, falling back to the cleaned name."""
    p = products.select("product_id", blank_to_label("product_category_name").alias("product_category_name"))
    j = p.join(category_names(translation), "product_category_name", "left")
    return j.select("product_id", "product_category_name",
                    F.coalesce(F.col("_english"), F.col("product_category_name")).alias("category_english"))


def suggest_city_fixes(customers: DataFrame, geo: DataFrame, max_edits: int = 2) -> DataFrame:
    """For each customer city unknown to geolocation, the closest spelling sampled in the same ZIP.

    Only distinct (ZIP, spelling) pairs are compared.  Two spellings within
    ``max_edits`` edits differ in length by at most ``max_edits``, so the join
    is on (ZIP, length) with each unknown spelling offered at the lengths it
    could match: no pair that could qualify is skipped, and the many spellings
    of a busy ZIP are not all paired with each other.  Spark's thresholded
    ``levenshtein`` then stops early on pairs beyond ``max_edits``.
    """
    unknown = (orphans(customers.where(F.col("customer_zip_code_prefix").isNotNull()), "customer_city",
                       geo, "geolocation_city")
               .select("customer_zip_code_prefix", "customer_city").distinct())
    key = F.lower(strip_spaces("customer_city"))
    unknown = unknown.withColumn("_len", F.explode(F.sequence(F.length(key) - max_edits,
                                                              F.length(key) + max_edits)))
    known = (geo.where(F.col("geolocation_city").isNotNull() & F.col("geolocation_zip_code_prefix").isNotNull())
             .select(F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"),
                     F.col("geolocation_city").alias("suggestion")).distinct()
             .withColumn("_len", F.length(F.lower(F.col("suggestion")))))
    pairs = unknown.join(known, ["customer_zip_code_prefix", "_len"])
    dist = F.levenshtein(key, F.lower(F.col("suggestion")), max_edits)
    close = pairs.withColumn("distance", dist).where(F.col("distance") >= 0)
    best = close.groupBy("customer_zip_code_prefix", "customer_city").agg(
        F.min(F.struct("distance", "suggestion")).alias("_best"))
    return best.select("customer_zip_code_prefix", "customer_city", "_best.suggestion",
                       F.col("_best.distance").cast("int").alias("distance"))


def delivery_delays(orders: DataFrame) -> DataFrame:
    """Per purchase month, delivered orders and how many days after the promised date they arrived.

    Promises are made by the day, so an order that arrives on the promised day is on time.  Orders without a recorded
    delivery are left out; ``late_share`` is the share of orders that arrived on a later day.
    """
    delay = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date"))
    known = orders.where(F.col("order_status") == "delivered").withColumn("delay", delay).where("delay IS NOT NULL")
    return (known.groupBy(F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("delivered"), F.avg("delay").alias("mean_delay_days"),
                 F.avg((F.col("delay") > 0).cast("double")).alias("late_share")))


def payment_mix(payments: DataFrame) -> DataFrame:
    """Per payment type: payment rows, distinct orders, total value and its share of all payments."""
    per_type = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("value"))
    total = payments.agg(F.sum("payment_value")).scalar()
    share = F.when(total != 0, F.col("value").cast("double") / total.cast("double"))
    return per_type.select("payment_type", "payments", "orders", "value", share.alias("value_share"))


def review_scores_by_category(reviews: DataFrame, items: DataFrame, products: DataFrame,
                              translation: DataFrame) -> DataFrame:
    """Mean review score and review count per English category of the reviewed order's items.

    A review counts once for each distinct category among its order's items;
    (order, category) pairs are made distinct before the join, so an order with
    many lines of one category never multiplies its reviews.
    """
    cats = translate_categories(products, translation).select("product_id", "category_english")
    order_cats = items.select("order_id", "product_id").join(cats, "product_id") \
        .select("order_id", "category_english").distinct()
    scored = reviews.select("order_id", "review_score").join(order_cats, "order_id")
    return scored.groupBy("category_english").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("mean_score"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
